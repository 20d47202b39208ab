"""Features for pricing decisions: cost, price level, elasticity and competitor price gap."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from pricewright.functions.expressions import (
    with_expr_columns,
    double,
    to_aliased_columns,
)
from pricewright.functions.numeric import last_non_null, mean_from_sums, money_sums
from pricewright.operators.competitors import competitor_average
from pricewright.operators.sales import (
    CLIPPED_ELASTICITY,
    PRODUCT_MEANS,
    SALE_KEY,
    previous_sale_columns,
    sales_series,
    with_previous_sale,
)
from pricewright.plans.ranking import with_global_row_number
from pricewright.plans.slices import Slices
from pricewright.plans.staging import materialize
from pricewright.policy import STANDARD_POLICY, PricingPolicy
from pricewright.schemas import LATEST_FEATURES, PRICING_FEATURES

log = logging.getLogger(__name__)

FEATURE_COLUMNS = tuple(
    name for name in PRICING_FEATURES.columns if name not in SALE_KEY
)
_PRICE_RATIO = "try_divide(price, avg_price)"
# Aggregates that select a product's latest price change. They can also merge partial results.
LAST_MOVE_AGGS = {
    "move_no": "max(move_no)",
    **{
        name: f"max_by({name}, move_no)"
        for name in ("move_date", "move_price", "move_elasticity")
    },
}

LookupFn = Callable[[DataFrame, DataFrame], DataFrame]


def _join_on_product(rows: DataFrame, table: DataFrame) -> DataFrame:
    return rows.join(table, "product_id", "left")


def _assumed_cost(policy: PricingPolicy) -> str:
    return f"price * {double(policy.assumed_cost_share)}"


def with_cost(
    rows: DataFrame,
    inventory: DataFrame,
    policy: PricingPolicy = STANDARD_POLICY,
    lookup: LookupFn = _join_on_product,
) -> DataFrame:
    """Set ``cost_price`` to the product's base cost, falling back to a fraction of the price."""
    joined = lookup(rows, inventory.select("product_id", "base_cost"))
    cost_expr = f"coalesce(base_cost, {_assumed_cost(policy)})"
    return with_expr_columns(joined, cost_price=cost_expr).drop("base_cost")


def with_market_price(
    rows: DataFrame, competitor_averages: DataFrame, lookup: LookupFn = _join_on_product
) -> DataFrame:
    """Add ``competitor_price``, defaulting to the row's own price, and ``price_gap``."""
    joined = lookup(rows, competitor_averages.select("product_id", "competitor_price"))
    market_price_expr = "coalesce(competitor_price, price)"
    return with_expr_columns(
        joined,
        competitor_price=market_price_expr,
        price_gap=f"price - {market_price_expr}",
    )


def pricing_base(
    sales: DataFrame,
    competitors: DataFrame,
    inventory: DataFrame,
    policy: PricingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return every dated sale with its product's mean competitor price and unit cost."""
    series = sales_series(sales)
    rows = with_market_price(
        series.rows, competitor_average(competitors), series.lookup
    )
    rows = with_cost(rows, inventory, policy, series.lookup)
    return rows.select(
        *SALE_KEY, "price", "units_sold", "competitor_price", "cost_price"
    )


def with_price_ratio(series: Slices, rows: DataFrame) -> DataFrame:
    """Add the product's full-history means and the ratio of each row's price to the mean price."""
    product_aggs = money_sums("price") | {"base_demand": PRODUCT_MEANS["base_demand"]}
    with_means = with_expr_columns(
        series.with_group_totals(rows, **product_aggs), avg_price=mean_from_sums()
    )
    return with_expr_columns(with_means, price_ratio=_PRICE_RATIO)


def price_ratio(sales: DataFrame) -> DataFrame:
    """Return every dated sale with the ratio of its price to the product's mean price."""
    series = sales_series(sales)
    rows = with_price_ratio(series, series.rows)
    return rows.select(*SALE_KEY, "price", *PRODUCT_MEANS, "price_ratio")


def pricing_features(
    sales: DataFrame | Slices,
    competitors: DataFrame,
    inventory: DataFrame | None,
    policy: PricingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Build pricing features for every sale with a defined elasticity.

    Product means are computed over all rows before those with an unchanged price are filtered out.
    If ``inventory`` is None, the cost column is omitted.
    """
    series = sales_series(sales)
    with_elasticity = with_expr_columns(
        with_previous_sale(series), price_elasticity=CLIPPED_ELASTICITY
    )
    rows = with_price_ratio(series, with_elasticity).filter(
        "price_elasticity IS NOT NULL"
    )
    rows = with_market_price(rows, competitor_average(competitors), series.lookup)
    if inventory is not None:
        rows = with_cost(rows, inventory, policy, series.lookup)
    return rows.selectExpr(
        *(name for name in PRICING_FEATURES.columns if name in rows.columns)
    )


def with_default_cost(
    features: DataFrame, policy: PricingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add an assumed ``cost_price`` and log a warning if the column is missing."""
    LATEST_FEATURES.require_columns(features.columns)
    if "cost_price" in features.columns:
        return features
    log.warning(
        "the pricing features have no cost_price; assuming %.0f%% of the price",
        100 * policy.assumed_cost_share,
    )
    return with_expr_columns(features, cost_price=_assumed_cost(policy))


def latest_snapshot(features: DataFrame) -> DataFrame:
    """Return one row per product with the latest non-null value of each feature.

    Same-day ties are broken by the highest ``sale_id``, or the highest value if there are no ids.
    """
    has_sale_id = "sale_id" in features.columns
    latest_aggs = {
        name: last_non_null(name, f"sale_date, {'sale_id' if has_sale_id else name}")
        for name in FEATURE_COLUMNS
    }
    return features.groupBy("product_id").agg(
        *to_aliased_columns(sale_date="max(sale_date)", **latest_aggs)
    )


def with_price_moves(series: Slices) -> DataFrame:
    """Add the ``LAST_MOVE_AGGS`` input columns; ``move_no`` is null if elasticity is undefined."""
    window_columns = previous_sale_columns(series.window) | {
        "move_no": series.sequence_no
    }
    rows = series.with_window_columns(window_columns, before=1)
    rows = with_expr_columns(rows, move_elasticity=CLIPPED_ELASTICITY)
    move_no_expr = "if(move_elasticity IS NULL, NULL, move_no)"
    return with_expr_columns(
        rows, move_no=move_no_expr, move_date="sale_date", move_price="price"
    )


def derive_snapshot_columns(product_stats: DataFrame) -> DataFrame:
    """Derive snapshot columns from per-product ``LAST_MOVE_AGGS`` and ``PRODUCT_MEANS`` results."""
    column_mapping = {
        "move_date": "sale_date",
        "move_price": "price",
        "move_elasticity": "price_elasticity",
    }
    latest = (
        product_stats.filter("move_no IS NOT NULL")
        .drop("move_no")
        .withColumnsRenamed(column_mapping)
    )
    return with_expr_columns(latest, price_ratio=_PRICE_RATIO)


def get_latest_prices(sales: DataFrame | Slices) -> DataFrame:
    """Compute the snapshot columns that depend only on sales.

    The aggregation reuses the window's partitioning, so the sales are shuffled only once.
    """
    price_changes = with_price_moves(sales_series(sales))
    return derive_snapshot_columns(
        price_changes.groupBy("product_id").agg(
            *to_aliased_columns(**LAST_MOVE_AGGS, **PRODUCT_MEANS)
        )
    )


def enrich_snapshot(
    prices: DataFrame,
    competitor_averages: DataFrame,
    inventory: DataFrame,
    policy: PricingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Add the gap to ``competitor_average`` and the unit cost to ``get_latest_prices`` output."""
    return with_cost(with_market_price(prices, competitor_averages), inventory, policy)


def build_current_snapshot(
    sales: DataFrame,
    competitors: DataFrame,
    inventory: DataFrame,
    policy: PricingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Compute ``latest_snapshot(pricing_features(...))``, joining per product, not per sale."""
    competitor_averages = competitor_average(competitors)
    rows = enrich_snapshot(
        get_latest_prices(sales), competitor_averages, inventory, policy
    )
    return rows.selectExpr("product_id", "sale_date", *FEATURE_COLUMNS)


def product_catalog(snapshot: DataFrame) -> DataFrame:
    """List the products available for quoting, numbered in id order, with the total count."""
    products = materialize(snapshot.select("product_id"))
    product_count = products.count()
    numbered = with_global_row_number(
        products, ["product_id"], "list_position", product_count
    )
    return with_expr_columns(numbered, products_loaded=f"{product_count}L")
