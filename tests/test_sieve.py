"""Tests that join pre-filtering avoids shuffling rows unaffected by corrections."""

import pytest

from pricewright.functions.expressions import with_expr_columns
from pricewright.operators import changes
from pricewright.plans.joins import MAX_BROADCAST_BYTES_KEY, split_join_candidates
from pricewright.schemas import DAILY_SALES
from tests.support import assert_same_rows, settings, values

LINES = 20_000


@pytest.fixture
def lines(spark):
    return spark.range(LINES).selectExpr(
        "string(id div 2) AS order_id",
        "id % 2 AS order_item_id",
        "string(id % 5000) AS product_id",
        "double(id % 9) AS price",
        "DATE '2024-01-01' AS sale_date",
    )


def collect_with_shuffle_count(df) -> tuple[list, int]:
    """Return the collected rows and shuffle record count, with auto-broadcast joins disabled."""

    def count_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_records = sum(
            count_shuffle_records(children.apply(n)) for n in range(children.size())
        )
        return child_records + (metric.get().value() if metric.isDefined() else 0)

    with settings(df.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        return values(df), count_shuffle_records(
            df._jdf.queryExecution().executedPlan().executedPlan()
        )


@pytest.mark.parametrize(("limit", "most"), [(0, LINES), (4800, 3000), (1 << 20, 1000)])
def test_prefilter_preserves_rows_and_matches_at_any_broadcast_limit(
    spark, lines, limit, most
):
    join_keys = ["order_id", "order_item_id"]
    df = with_expr_columns(lines, order_item_id="if(price = 0, NULL, 1)")
    lookup_df = lines.filter("int(order_id) % 30 = 0")
    with settings(spark, {MAX_BROADCAST_BYTES_KEY: str(limit)}):
        candidates_df, unmatched_df = split_join_candidates(df, lookup_df, join_keys)
    assert_same_rows(values(candidates_df) + values(unmatched_df), values(df))
    assert (
        unmatched_df.join(lookup_df, join_keys).isEmpty()
        and candidates_df.count() <= most
    )
    assert split_join_candidates(df, lookup_df.limit(0), join_keys)[1].count() == LINES


def test_recompute_shuffles_only_lines_of_affected_days(lines):
    reassigned_df = lines.filter("int(order_id) % 101 = 0")
    ledger_df = with_expr_columns(
        reassigned_df, product_id="'7'", file_name="'a.csv'", line_no="1L", drop_no="1L"
    )
    corrections_df = ledger_df.filter("order_item_id = 0")
    daily_rows, shuffle_records = collect_with_shuffle_count(
        changes.recompute_affected_days(lines, ledger_df, corrections_df)
    )
    expected_df = changes.compute_corrected_daily_sales(
        lines, ledger_df, corrections_df
    ).filter("is_touched")
    assert_same_rows(daily_rows, values(expected_df))
    assert len(daily_rows) == 101 and 0 < shuffle_records < LINES / 4


def test_sparse_changes_are_applied_without_full_table_shuffle(store, lines):
    daily_df = with_expr_columns(
        lines, product_id="concat(order_id, '-', order_item_id)", units_sold="1L"
    )
    store.replace(DAILY_SALES, daily_df)
    for units, updated_id, deleted_id in (2, 5, 6), (3, 7, 5):
        rows = with_expr_columns(
            daily_df.filter(f"order_id = '{updated_id}'"), units_sold=f"{units}L"
        )
        store.upsert(DAILY_SALES, rows, daily_df.filter(f"order_id = '{deleted_id}'"))
    rows, shuffle_records = collect_with_shuffle_count(
        store.read(DAILY_SALES, sparse_changes=True)
    )
    assert_same_rows(rows, values(store.read(DAILY_SALES)))
    assert len(rows) == LINES - 4 and 0 < shuffle_records < LINES / 4


def test_merge_shuffles_only_candidate_lines(lines):
    sample_df = lines.filter("int(order_id) % 100 = 0")
    corrections_df = with_expr_columns(
        sample_df, order_item_id="order_item_id + 1", price="99D"
    )
    merged_rows, shuffle_records = collect_with_shuffle_count(
        changes.merge_order_lines(lines, corrections_df)
    )
    merge_actions = [row[-1] for row in merged_rows]
    assert list(map(merge_actions.count, ("kept", "updated", "inserted"))) == [
        LINES - 100,
        100,
        100,
    ]
    assert 0 < shuffle_records < LINES / 4
