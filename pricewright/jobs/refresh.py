"""Incremental refresh jobs that apply corrections to stored tables without a full rebuild.

Every step is idempotent, so an interrupted job can simply be rerun.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from pricewright.functions.expressions import with_expr_columns, to_aliased_columns
from pricewright.jobs.outcome import Outcome, finish_job
from pricewright.jobs.pricing import (
    MODEL_TABLES,
    REPRICED,
    get_common_run_tag,
    read_price_book,
)
from pricewright.operators import changes
from pricewright.operators.curves import fit_curves
from pricewright.operators.features import FEATURE_COLUMNS
from pricewright.operators.orders import attach_order_date
from pricewright.operators.raw_feeds import parse_order_lines
from pricewright.operators.sales import filter_dated_sales, sales_series, split_by_age
from pricewright.plans.joins import split_join_candidates
from pricewright.plans.staging import (
    run_concurrently,
    create_local_dataframe,
    materialize,
)
from pricewright.policy import STANDARD_POLICY, PricingPolicy
from pricewright.schemas import (
    DAILY_SALES,
    DATE,
    DEMAND_CURVES,
    DOUBLE,
    INVENTORY_COST,
    INVENTORY_UPDATES,
    LONG,
    ORDER_FILE_LINES,
    ORDER_HEADERS,
    ORDER_ITEMS,
    RECOMMENDATIONS,
    SALES_HISTORY,
    STRING,
    Table,
    columns,
)
from pricewright.sources.inputs import compute_content_digest, source_digest
from pricewright.sources.layouts import build_date_layout, build_hash_layout
from pricewright.sources.store import Store

REFRESH_DAYS = 7

MERGED_ORDER_ITEMS = Table(
    ORDER_ITEMS.name, columns(*ORDER_ITEMS.schema, origin=STRING)
)
MERGED_INVENTORY = Table(
    INVENTORY_COST.name, columns(*INVENTORY_COST.schema, last_update_id=LONG)
)
INVENTORY_LEDGER = replace(
    INVENTORY_UPDATES, name="inventory_ledger", key=("product_id",)
)
REJECTED_UPDATES = replace(
    INVENTORY_UPDATES, name="rejected_inventory_updates", key=("update_id",)
)
# The price book with the costs that the stored recommendations were computed from.
REPRICING_BOOK = Table(
    "repricing_book",
    columns(product_id=STRING, **dict.fromkeys((*FEATURE_COLUMNS, "a", "b"), DOUBLE)),
    key=("product_id",),
)

# State for the daily sales refresh: the original order lines and headers, all corrections to date,
# and the previous units of the product-days affected by the last batch.
BY_DAY = build_date_layout("sale_date")
BY_ORDER = build_hash_layout("order_id")
_DATED_LINE_SCHEMA = columns(*ORDER_ITEMS.schema, sale_date=DATE)
STORED_DAILY_SALES = BY_DAY.table(DAILY_SALES)
ORIGINAL_LINES = BY_DAY.table(Table("original_order_lines", _DATED_LINE_SCHEMA))
ORIGINAL_HEADERS = BY_ORDER.table(replace(ORDER_HEADERS, name="original_order_headers"))
CORRECTION_LEDGER = BY_DAY.table(
    Table(
        "correction_ledger",
        columns(*_DATED_LINE_SCHEMA, file_name=STRING, line_no=LONG, drop_no=LONG),
    )
)
UNITS_BEFORE_REFRESH = Table(
    "units_before_refresh",
    columns(product_id=STRING, sale_date=DATE, units_before=LONG),
)


def _parse_latest_corrections(file_lines: DataFrame) -> DataFrame:
    return changes.get_latest_corrections(
        parse_order_lines(ORDER_FILE_LINES.conform(file_lines))
    )


def merge_order_files(store: Store, items: DataFrame, file_lines: DataFrame) -> Outcome:
    """Merge late-arriving and corrected lines from raw order files into ``items`` and store them."""
    merged = changes.merge_order_lines(
        ORDER_ITEMS.conform(items), _parse_latest_corrections(file_lines)
    )
    return finish_job("merge", store.replace(MERGED_ORDER_ITEMS, merged))


def refresh_daily_sales(
    store: Store, items: DataFrame, headers: DataFrame, file_lines: DataFrame
) -> Outcome:
    """Recompute the stored product-days affected by raw order files, regardless of their age.

    The table always equals the daily sales of ``items`` and ``headers`` with all files so far
    applied. The first run builds it and stores partitioned copies of those inputs; later runs read
    only the affected dates and orders, and rebuild only if the inputs have changed. Returns the
    refreshed table with each row's ``previous_units``, which is stable across reruns with the same
    files.
    """
    items, headers = ORDER_ITEMS.conform(items), ORDER_HEADERS.conform(headers)
    corrections, *source_digests = run_concurrently(
        store.spark,
        partial(_parse_latest_corrections, file_lines),
        *(partial(source_digest, df) for df in (items, headers)),
    )
    source_tag = "_".join(source_digests)
    batch_tag = compute_content_digest(corrections)
    derived_tables = ORIGINAL_LINES, ORIGINAL_HEADERS, STORED_DAILY_SALES
    if any(store.last_tag(table.name) != source_tag for table in derived_tables):
        _rebuild_daily_sales(store, items, headers, source_tag)

    orders, _ = split_join_candidates(
        BY_ORDER.near(store.read(ORIGINAL_HEADERS), corrections),
        corrections,
        ["order_id"],
    )
    dated_corrections = materialize(_with_date_partition(corrections, orders))
    batch_no = (
        store.read(CORRECTION_LEDGER)
        .selectExpr("zeroifnull(max(drop_no)) + 1")
        .first()[0]
    )
    store.append(
        CORRECTION_LEDGER,
        with_expr_columns(dated_corrections, drop_no=f"{batch_no}L"),
        batch_tag,
    )
    lines, ledger = (
        BY_DAY.near(store.read(t), dated_corrections)
        for t in (ORIGINAL_LINES, CORRECTION_LEDGER)
    )
    affected_days = materialize(
        changes.recompute_affected_days(lines, ledger, corrections)
    )

    join_keys = list(DAILY_SALES.key)
    if store.last_tag(UNITS_BEFORE_REFRESH.name) != f"{source_tag}_{batch_tag}":
        pruned_sales = BY_DAY.near(
            store.read(STORED_DAILY_SALES, sparse_changes=True), affected_days
        )
        stored, _ = split_join_candidates(pruned_sales, affected_days, join_keys)
        units_before = affected_days.join(
            stored.selectExpr(*join_keys, "units_sold AS units_before"),
            join_keys,
            "left",
        )
        store.replace(UNITS_BEFORE_REFRESH, units_before, f"{source_tag}_{batch_tag}")
    affected_days = BY_DAY.place(affected_days)
    store.upsert(
        STORED_DAILY_SALES,
        affected_days.filter("lines > 0"),
        affected_days.filter("lines = 0"),
        source_tag,
    )

    history = with_expr_columns(store.read(UNITS_BEFORE_REFRESH), is_touched="true")
    candidates, unaffected = split_join_candidates(
        store.read(STORED_DAILY_SALES, sparse_changes=True), history, join_keys
    )
    refreshed = candidates.join(history, join_keys, "left")
    refreshed = refreshed.unionByName(unaffected, allowMissingColumns=True)
    previous_units_expr = "if(is_touched, units_before, units_sold) AS previous_units"
    return finish_job(
        "refresh daily sales",
        refreshed.selectExpr(*DAILY_SALES.columns, previous_units_expr),
    )


def _with_date_partition(lines: DataFrame, headers: DataFrame) -> DataFrame:
    return BY_DAY.place(
        attach_order_date(lines, headers).filter("sale_date IS NOT NULL")
    )


def _rebuild_daily_sales(
    store: Store, items: DataFrame, headers: DataFrame, tag: str
) -> None:
    if not store.has(CORRECTION_LEDGER.name):
        store.replace(
            CORRECTION_LEDGER,
            create_local_dataframe(store.spark, [], CORRECTION_LEDGER.schema),
        )
    lines, _ = run_concurrently(
        store.spark,
        partial(
            store.replace, ORIGINAL_LINES, _with_date_partition(items, headers), tag
        ),
        partial(store.replace, ORIGINAL_HEADERS, BY_ORDER.place(headers), tag),
    )
    ledger = store.read(CORRECTION_LEDGER)
    daily_sales = changes.compute_corrected_daily_sales(
        lines, ledger, offered=ledger.limit(0)
    )
    store.replace(
        STORED_DAILY_SALES, BY_DAY.place(daily_sales.filter("lines > 0")), tag
    )


def upsert_inventory_cost(
    store: Store, inventory: DataFrame, updates: DataFrame
) -> Outcome:
    """Store the inventory with this batch of updates and all earlier batches applied.

    A stored ledger tracks the latest update per product, so batches may arrive out of order or be
    replayed. Updates with no product id or timestamp are quarantined.
    """
    inventory = INVENTORY_COST.conform(inventory)
    updates = INVENTORY_UPDATES.conform(updates)
    latest_updates = changes.get_latest_updates(updates)
    if store.has(INVENTORY_LEDGER.name):
        latest_updates = changes.filter_newer_updates(
            latest_updates, store.read(INVENTORY_LEDGER)
        )
    rejected_updates = updates.filter(
        f"NOT ({changes.IS_APPLICABLE_UPDATE})"
    ).distinct()
    run_concurrently(
        store.spark,
        partial(store.upsert, INVENTORY_LEDGER, latest_updates),
        partial(store.upsert, REJECTED_UPDATES, rejected_updates),
    )
    merged = changes.apply_inventory_ledger(inventory, store.read(INVENTORY_LEDGER))
    duplicate = merged.groupBy("product_id").count().filter("count > 1").first()
    if duplicate:
        raise ValueError(
            f"the inventory has several rows for product {duplicate.product_id!r}"
        )
    return finish_job("upsert inventory", store.replace(MERGED_INVENTORY, merged))


def refresh_demand_curves(
    store: Store, sales: DataFrame, new_sales: DataFrame | None = None
) -> Outcome:
    """Refit products with new sales on their full history and upsert their curves.

    ``new_sales`` is the subset of ``sales`` that is new, by default the last seven days. Returns
    every stored curve with its ``refresh_state``: ``kept`` if the product has no new rows,
    ``added`` if it has only new rows, and ``refitted`` otherwise.
    """
    sales = SALES_HISTORY.conform(sales)
    if not store.has(DEMAND_CURVES.name):
        raise FileNotFoundError(f"{store.root} holds no curves to bring up to date")
    if new_sales is None:
        _, new_sales = split_by_age(filter_dated_sales(sales), REFRESH_DAYS)
    agg_columns = to_aliased_columns(new_rows="count(*)")
    affected_products = materialize(
        filter_dated_sales(new_sales).groupBy("product_id").agg(*agg_columns)
    )
    history = sales_series(sales).only(affected_products)
    curves = materialize(fit_curves(history.rows_by_group, ["product_id"]))
    # Reuse the run tag so the refreshed curves still match the features from the last retraining.
    store.upsert(DEMAND_CURVES, curves, tag=store.last_tag(DEMAND_CURVES.name))
    states = curves.join(affected_products, "product_id").selectExpr(
        "product_id", "if(sales_rows > new_rows, 'refitted', 'added') AS refresh_state"
    )
    refreshed = store.read(DEMAND_CURVES).join(states, "product_id", "left")
    return finish_job("refresh curves", refreshed.fillna({"refresh_state": "kept"}))


def reprice_after_cost_changes(
    store: Store,
    inventory: DataFrame,
    policy: PricingPolicy = STANDARD_POLICY,
    book: DataFrame | None = None,
) -> Outcome:
    """Upsert new recommendations for the products whose cost in ``inventory`` has changed.

    The first call after a full pricing run uses that run's ``book`` as the baseline, by default the
    stored model's price book. Later calls compare against the costs stored by the previous call.
    Returns the old and new cost and recommendation for each repriced product.
    """
    inventory = INVENTORY_COST.conform(inventory)
    if not store.has(RECOMMENDATIONS.name):
        raise FileNotFoundError(
            f"{store.root} holds no recommendations to bring up to date"
        )
    tag = (
        get_common_run_tag(
            store, RECOMMENDATIONS, *(MODEL_TABLES if book is None else ())
        )
        + REPRICED
    )
    if store.last_tag(RECOMMENDATIONS.name) != tag:
        store.replace(
            REPRICING_BOOK, read_price_book(store, policy) if book is None else book
        )
    repriced = changes.reprice_changed_costs(
        store.read(REPRICING_BOOK), inventory, policy
    )
    repriced = materialize(repriced)
    store.upsert(RECOMMENDATIONS, repriced, tag=tag)
    store.upsert(REPRICING_BOOK, repriced)
    price_changes = repriced.selectExpr(
        "product_id",
        "old_cost",
        "cost_price AS new_cost",
        "current_price",
        "old_optimal_price",
        "optimal_price AS new_optimal_price",
        "old_decision",
        "decision AS new_decision",
    )
    return finish_job("reprice", price_changes)
