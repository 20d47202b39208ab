"""Build the three core tables from order exports."""

import logging
from functools import partial
from itertools import product

from pyspark.sql import DataFrame

from pricewright import schemas
from pricewright.functions.draws import DEFAULT_SEED
from pricewright.functions.expressions import with_expr_columns, to_aliased_columns
from pricewright.functions.numeric import money_mean
from pricewright.jobs.outcome import Outcome, finish_job, scalar_metric
from pricewright.operators import orders, stand_ins
from pricewright.operators.quality import history_coverage_by_setting, mean_correlation
from pricewright.plans.ranking import with_global_row_number
from pricewright.plans.staging import run_concurrently, materialize
from pricewright.schemas import (
    COMPETITOR_INTELLIGENCE,
    DOUBLE,
    INVENTORY_COST,
    SALES_HISTORY,
    STRING,
)
from pricewright.sources.store import Store

log = logging.getLogger(__name__)

# Synthetic demand should have a price correlation below this threshold to be worth fitting.
CORRELATION_TARGET = -0.4
HYBRID_WEEKS = 52
HYBRID_COMPETITOR_SPREAD = 0.12
# Preset min_days and top_products values compared before a load; 0 keeps all products.
USUAL_MIN_DAYS = (1, 30, 60)
USUAL_TOP_PRODUCTS = (0, 30, 50)

DEMAND_ASSUMPTIONS = schemas.Table(
    "demand_assumptions",
    schemas.columns(
        product_id=STRING, category=STRING, real_avg_price=DOUBLE, elasticity=DOUBLE
    ),
)


def build_sales_history(
    items: DataFrame,
    headers: DataFrame,
    min_days: int = orders.MIN_HISTORY_DAYS,
    top_products: int | None = None,
) -> DataFrame:
    """Build daily sales for products with enough history, numbered by product and date.

    If ``top_products`` is positive, keep only that many best-selling products.
    """
    return _build_numbered_history(
        _aggregate_daily_sales(items, headers), min_days, top_products
    )


def _aggregate_daily_sales(items: DataFrame, headers: DataFrame) -> DataFrame:
    return orders.daily_sales(
        *map(schemas.Table.conform, schemas.ORDER_TABLES, (items, headers))
    )


def _build_numbered_history(
    daily_sales: DataFrame, min_days: int, top_products: int | None
) -> DataFrame:
    if not top_products:
        filtered_df = orders.filter_by_min_history(daily_sales, min_days)
    else:
        filtered_df = orders.top_products_by_units(daily_sales, top_products, min_days)
    history = with_global_row_number(
        materialize(filtered_df), ["product_id", "sale_date"], "sale_id"
    )
    return SALES_HISTORY.conform(with_expr_columns(history, promotion_status="'no'"))


def load_market_tables(
    store: Store,
    items: DataFrame,
    headers: DataFrame,
    min_days: int = orders.MIN_HISTORY_DAYS,
    top_products: int | None = None,
    seed: int = DEFAULT_SEED,
) -> Outcome:
    """Overwrite the core tables with real daily sales and synthetic competitors and inventory."""
    return _load_history(
        store, build_sales_history(items, headers, min_days, top_products), seed
    )


def _load_history(store: Store, history: DataFrame, seed: int) -> Outcome:
    sales = store.replace(SALES_HISTORY, history)
    panel = stand_ins.generate_competitor_panel(sales, seed=seed)
    estimated_inventory = stand_ins.estimate_inventory_cost(
        stand_ins.product_averages(sales), seed
    )
    competitors, inventory = run_concurrently(
        store.spark,
        partial(
            store.replace,
            COMPETITOR_INTELLIGENCE,
            _build_competitor_observations(panel, "first_sale_id"),
        ),
        partial(store.replace, INVENTORY_COST, estimated_inventory),
    )
    return finish_job(
        "load", sales, **_build_load_metrics(sales, competitors, inventory)
    )


def choose_load_settings(
    store: Store,
    items: DataFrame,
    headers: DataFrame,
    min_days: int = orders.MIN_HISTORY_DAYS,
    top_products: int | None = None,
    seed: int = DEFAULT_SEED,
) -> Outcome:
    """Load the core tables with the given settings and compare history coverage to the presets."""
    daily_sales = materialize(_aggregate_daily_sales(items, headers))
    top_products = top_products or 0
    settings = sorted(
        {*product(USUAL_MIN_DAYS, USUAL_TOP_PRODUCTS), (min_days, top_products)}
    )
    coverage = history_coverage_by_setting(daily_sales, settings)
    result = _load_history(
        store, _build_numbered_history(daily_sales, min_days, top_products), seed
    )
    is_loaded = f"min_days = {min_days} AND top_n = {top_products}"
    return Outcome(with_expr_columns(coverage, loaded=is_loaded), result.report)


def load_hybrid_market_tables(
    store: Store,
    items: DataFrame,
    headers: DataFrame,
    products: DataFrame,
    translation: DataFrame,
    top_products: int | None = None,
    seed: int = DEFAULT_SEED,
) -> Outcome:
    """Overwrite the core tables with a year of synthetic demand based on real products and prices.

    Use this when order history is too sparse to fit. Returns one row of diagnostics per product.
    """
    tables = (*schemas.ORDER_TABLES, *schemas.CATALOG_TABLES)
    input_dfs = map(
        schemas.Table.conform, tables, (items, headers, products, translation)
    )
    profiles = orders.product_profiles(*input_dfs)
    if top_products:
        profiles = orders.top_product_profiles(profiles, top_products)
    assumptions = materialize(stand_ins.demand_assumptions(profiles, seed))
    numbered_products = with_global_row_number(
        assumptions, ["product_id"], "product_no"
    )

    scenario = with_expr_columns(
        stand_ins.generate_sales_scenario(numbered_products, seed=seed),
        sale_id=f"(product_no - 1) * {stand_ins.SCENARIO_DAYS} + day_no + 1",
        promotion_status="'no'",
    )
    start_date = f"DATE '{stand_ins.SCENARIO_START}'"
    markets = numbered_products.selectExpr(
        "product_id",
        "product_no",
        "real_avg_price AS avg_price",
        f"{start_date} AS first_day",
        f"date_add({start_date}, {7 * (HYBRID_WEEKS - 1)}) AS last_day",
    )
    panel = stand_ins.generate_weekly_competitor_prices(
        markets, HYBRID_COMPETITOR_SPREAD, seed
    )
    sales, competitors, _ = run_concurrently(
        store.spark,
        partial(store.replace, SALES_HISTORY, scenario),
        partial(
            store.replace,
            COMPETITOR_INTELLIGENCE,
            _build_competitor_observations(panel, "product_no"),
        ),
        partial(store.replace, DEMAND_ASSUMPTIONS, assumptions),
    )

    sales_stats = sales.groupBy("product_id").agg(
        *to_aliased_columns(sales_rows="count(*)", mean_units="avg(units_sold)")
    )
    sales_stats = materialize(assumptions.join(sales_stats, "product_id"))
    averages = with_expr_columns(
        sales_stats, avg_price="real_avg_price", avg_daily_units="mean_units"
    )
    inventory = store.replace(
        INVENTORY_COST, stand_ins.estimate_inventory_cost(averages, seed)
    )

    competitor_stats = competitors.groupBy("product_id").agg(
        *to_aliased_columns(
            competitor_rows="count(*)",
            mean_competitor_price=money_mean("competitor_price"),
        )
    )
    diagnostics = (
        sales_stats.join(competitor_stats, "product_id")
        .join(inventory, "product_id")
        .selectExpr(
            "product_id",
            "category",
            "real_avg_price",
            "sales_rows",
            "competitor_rows",
            "mean_units",
            "mean_competitor_price",
            "current_stock",
            "base_cost",
        )
    )
    result = finish_job(
        "hybrid load", diagnostics, **_build_load_metrics(sales, competitors, inventory)
    )
    _log_correlation_check(result.report["mean_correlation"])
    return result


def _build_competitor_observations(
    panel: DataFrame, product_number_col: str
) -> DataFrame:
    """Add competitor names and row ids. Ids are derived from a number unique to each product."""
    return with_expr_columns(
        panel,
        intel_id=f"({product_number_col} - 1) * panel_size + panel_no",
        competitor_name="concat('competitor_', competitor_no)",
    )


def _build_load_metrics(
    sales: DataFrame, competitors: DataFrame, inventory: DataFrame
) -> dict:
    return {
        "sales_rows": sales.count,
        "competitor_rows": competitors.count,
        "inventory_rows": inventory.count,
        "mean_correlation": scalar_metric(mean_correlation(sales)),
    }


def _log_correlation_check(correlation: float | None) -> None:
    meets_target = correlation is not None and correlation < CORRELATION_TARGET
    log.log(
        logging.INFO if meets_target else logging.WARNING,
        "the mean price-demand correlation of %s %s its target, below %s",
        correlation,
        "meets" if meets_target else "misses",
        CORRELATION_TARGET,
    )
