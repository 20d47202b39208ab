"""Queries that incrementally refresh stored results or measure the impact of stale ones."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pricewright.functions.expressions import string
from pricewright.jobs import pricing as pricing_jobs
from pricewright.jobs import refresh as jobs
from pricewright.operators import pricing
from pricewright.operators.changes import get_latest_updates, apply_inventory_ledger
from pricewright.operators.features import build_current_snapshot
from pricewright.operators.sales import filter_dated_sales, split_by_age
from pricewright.plans.staging import run_concurrently, materialize
from pricewright.queries.shared import create_store_with_curves
from pricewright.schemas import (
    CORE_TABLES,
    INVENTORY_COST,
    INVENTORY_UPDATES,
    ORDER_FILE_LINES,
    ORDER_ITEMS,
    ORDER_TABLES,
    RECOMMENDATIONS,
    SALES_HISTORY,
)
from pricewright.sources.inputs import read_table, read_tables
from pricewright.sources.store import Store

STALE_MODEL_AGE_DAYS = 28


def merge_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving and corrected order lines, tagging each row with its origin."""
    tables = read_tables(spark, data_dir, ORDER_ITEMS, ORDER_FILE_LINES)
    return jobs.merge_order_files(Store.scratch(spark), *tables).rows


def refresh_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh daily sales with late-arriving and corrected lines, including previous unit counts."""
    tables = read_tables(spark, data_dir, *ORDER_TABLES, ORDER_FILE_LINES)
    return jobs.refresh_daily_sales(Store.scratch(spark), *tables).rows


def upsert_inventory_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stock and cost change feed to the inventory table."""
    tables = read_tables(spark, data_dir, INVENTORY_COST, INVENTORY_UPDATES)
    return jobs.upsert_inventory_cost(Store.scratch(spark), *tables).rows


def refresh_demand_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh last week's demand curves, refitting only products with new sales."""
    sales = read_table(spark, data_dir, SALES_HISTORY)
    old_sales, new_sales = split_by_age(filter_dated_sales(sales), jobs.REFRESH_DAYS)
    return jobs.refresh_demand_curves(
        create_store_with_curves(old_sales), sales, new_sales
    ).rows


def reprice_after_cost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare old and new recommendations for products with cost changes in the inventory feed."""
    tables = read_tables(spark, data_dir, *CORE_TABLES, INVENTORY_UPDATES)
    sales, competitors, inventory, updates = tables
    price_book = materialize(
        pricing.build_current_price_book(sales, competitors, inventory)
    )
    store = Store.scratch(spark)
    store.replace(RECOMMENDATIONS, pricing.recommend_prices(price_book))
    updated_inventory = apply_inventory_ledger(inventory, get_latest_updates(updates))
    return jobs.reprice_after_cost_changes(
        store, updated_inventory, book=price_book
    ).rows


def reprice_with_stored_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price the current snapshot with four-week-old demand curves; newer products have no curve."""
    sales, competitors, inventory = read_tables(spark, data_dir, *CORE_TABLES)
    store, snapshot = run_concurrently(
        spark,
        lambda: create_store_with_curves(split_by_age(sales, STALE_MODEL_AGE_DAYS)[0]),
        lambda: build_current_snapshot(sales, competitors, inventory),
    )
    return pricing_jobs.reprice_with_stored_curves(store, snapshot).rows.selectExpr(
        "product_id",
        "has_curve",
        "current_price",
        "optimal_price",
        "predicted_demand",
        "decision",
        "old_revenue",
        "new_revenue",
        "revenue_change",
    )


def revenue_loss_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List products that lose weekly revenue, for both fresh and four-week-old demand curves."""
    sales, competitors, inventory = read_tables(spark, data_dir, *CORE_TABLES)
    snapshot, fresh_store, stale_store = run_concurrently(
        spark,
        lambda: materialize(build_current_snapshot(sales, competitors, inventory)),
        lambda: create_store_with_curves(sales),
        lambda: create_store_with_curves(split_by_age(sales, STALE_MODEL_AGE_DAYS)[0]),
    )

    def find_losses(model_run: str, store: Store) -> DataFrame:
        impact = materialize(
            pricing_jobs.reprice_with_stored_curves(store, snapshot).rows
        )
        losses = pricing_jobs.check_revenue_losses(
            store, impact, f"the {model_run}"
        ).rows
        return losses.selectExpr(f"{string(model_run)} AS model_run", "*")

    loss_dfs = run_concurrently(
        spark,
        partial(find_losses, "fresh", fresh_store),
        partial(find_losses, "stored", stale_store),
    )
    return DataFrame.unionByName(*loss_dfs)
