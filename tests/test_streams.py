"""Tests that streams match batch results despite out-of-order input and mid-batch failures."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pricewright import schemas
from pricewright.jobs.pricing import retrain_demand_model
from pricewright.operators.curves import fit_demand_curves
from pricewright.queries import streams_sql
from pricewright.schemas import COMPETITOR_INTELLIGENCE, CORE_TABLES, SALES_HISTORY
from pricewright.sources.inputs import read_table, read_tables, stream_table
from pricewright.streaming import (
    aggregates,
    daily_sales,
    quotes,
    recommendations,
    undercuts,
)
from tests.faults import stopped_before_commit
from tests.support import (
    assert_matches_sql,
    day,
    create_df,
    make_timestamp,
    create_sales_history,
    values,
    write_table,
)

# Maps each stream to its inputs (streaming first, then static), target table and reference SQL.
STREAMS = {
    daily_sales.maintain_daily_sales: (
        schemas.ORDER_TABLES,
        replace(daily_sales.LIVE_DAILY_SALES, schema=schemas.DAILY_SALES.schema),
        streams_sql.STREAM_DAILY_SALES,
    ),
    aggregates.maintain_competitor_weeks: (
        [COMPETITOR_INTELLIGENCE],
        aggregates.COMPETITOR_WEEKS,
        streams_sql.STREAM_COMPETITOR_WEEKLY,
    ),
    aggregates.maintain_latest_sales: (
        [SALES_HISTORY],
        aggregates.LATEST_SALES,
        streams_sql.STREAM_LATEST_SALES,
    ),
    quotes.answer_quotes: (
        [schemas.QUOTE_MESSAGES],
        quotes.QUOTES,
        streams_sql.STREAM_QUOTES,
    ),
    recommendations.maintain_recommendations: (
        CORE_TABLES,
        recommendations.LIVE_RECOMMENDATIONS,
        streams_sql.STREAM_RECOMMENDATIONS,
    ),
    undercuts.maintain_undercut_spells: (
        [COMPETITOR_INTELLIGENCE, SALES_HISTORY],
        undercuts.UNDERCUT_SPELLS,
        streams_sql.STREAM_UNDERCUT_ALERTS,
    ),
}
MODEL_DEPENDENT_STREAMS = (
    quotes.answer_quotes,
    recommendations.maintain_recommendations,
)


@pytest.mark.parametrize("start", STREAMS)
def test_stream_matches_batch_result_across_micro_batches_and_restarts(
    spark, store, tmp_path, odd_dir, start
):
    (source_table, *static_inputs), target_table, reference_sql = STREAMS[start]
    static_inputs = [read_table(spark, odd_dir, table) for table in static_inputs]
    if start in MODEL_DEPENDENT_STREAMS:
        retrain_demand_model(store, *read_tables(spark, odd_dir, *CORE_TABLES))
    source_rows = pq.read_table(
        Path(odd_dir, f"{source_table.name}.parquet")
    ).to_pylist()

    def write_batch(batch_id: int) -> None:
        write_table(
            tmp_path,
            source_table,
            [row.values() for row in source_rows[batch_id::3]],
            f"drop{batch_id}",
        )

    def run_stream() -> None:
        start(
            store, stream_table(spark, str(tmp_path), source_table, 1), *static_inputs
        ).awaitTermination()

    write_batch(0)
    run_stream()
    write_batch(1)
    with stopped_before_commit(target_table.name), pytest.raises(
        StreamingQueryException
    ):
        run_stream()
    run_stream()
    # Simulate a crash after the batch is written to the sink but before the checkpoint commit.
    for commit_file in Path(store.root, "_streams", target_table.name, "commits").glob(
        "*1*"
    ):
        commit_file.unlink()
    write_batch(2)
    run_stream()
    assert store.last_tag(target_table.name) == "batch_2"
    assert_matches_sql(store.read(target_table), odd_dir, reference_sql)


def test_late_observation_merges_two_undercut_sessions(spark, store, tmp_path):
    sales_df = create_sales_history(spark, a=[(19.0, 2), (20.0, 1)])

    def process_batch(batch_name, *observations):
        rows = [
            (0, "a", "x", price, recorded_at) for recorded_at, price in observations
        ]
        write_table(tmp_path, COMPETITOR_INTELLIGENCE, rows, batch_name)
        stream_df = stream_table(spark, str(tmp_path), COMPETITOR_INTELLIGENCE)
        undercuts.maintain_undercut_spells(
            store, stream_df, sales_df
        ).awaitTermination()
        return sorted(row[1:] for row in values(store.read(undercuts.UNDERCUT_SPELLS)))

    initial_observations = [
        (make_timestamp(0), 16.0),
        (make_timestamp(14), 15.0),
        (make_timestamp(21, 1), 16.0),
        (make_timestamp(7), 17.0),
    ]
    assert len(process_batch("first", *initial_observations)) == 3
    assert process_batch("late", (make_timestamp(7), 16.5)) == [
        (make_timestamp(0), make_timestamp(14), 3, 5),
        (make_timestamp(21, 1), make_timestamp(21, 1), 1, 4),
    ]


def test_late_sale_can_retract_recommendation(spark, store, tmp_path):
    price_change_rows = [
        (1, day(0), "a", 9, 10.0, None),
        (2, day(2), "a", 7, 11.0, None),
    ]
    store.replace(
        schemas.DEMAND_CURVES,
        fit_demand_curves(create_df(spark, SALES_HISTORY, price_change_rows)),
    )
    static_inputs = [create_df(spark, table, []) for table in CORE_TABLES[1:]]

    def process_batch(batch_name, rows):
        write_table(tmp_path, SALES_HISTORY, rows, batch_name)
        stream_df = stream_table(spark, str(tmp_path), SALES_HISTORY)
        recommendations.maintain_recommendations(
            store, stream_df, *static_inputs
        ).awaitTermination()
        return values(store.read(recommendations.LIVE_RECOMMENDATIONS), "product_id")

    assert process_batch("first", price_change_rows) == ["a"]
    assert process_batch("late", [(3, day(1), "a", 8, None, None)]) == []


def test_micro_batch_skips_history_files_of_other_products(spark, store, tmp_path):
    sales_df = create_sales_history(
        spark, a=[(10.0, 9), (11.0, 7), (12.0, 6)], b=[(10.0, 9), (11.0, 7)]
    )
    store.replace(schemas.DEMAND_CURVES, fit_demand_curves(sales_df))
    static_inputs = [create_df(spark, table, []) for table in CORE_TABLES[1:]]

    def process_batch(batch_name: str, condition: str) -> None:
        write_table(
            tmp_path, SALES_HISTORY, values(sales_df.filter(condition)), batch_name
        )
        stream_df = stream_table(spark, str(tmp_path), SALES_HISTORY)
        recommendations.maintain_recommendations(
            store, stream_df, *static_inputs
        ).awaitTermination()

    process_batch("first", "sale_id != 3")
    other_product_df = store.read(recommendations.RECEIVED_SALES).filter(
        "product_id = 'b'"
    )
    # Corrupt the other product's files so that any batch that reads them fails.
    for file_uri in set(
        values(other_product_df.selectExpr("input_file_name() AS name"), "name")
    ):
        Path(file_uri.removeprefix("file://")).write_text("unreadable")
    process_batch("second", "sale_id = 3")
    current_prices = values(
        store.read(recommendations.LIVE_RECOMMENDATIONS), "product_id", "current_price"
    )
    assert sorted(current_prices) == [("a", 12.0), ("b", 11.0)]
