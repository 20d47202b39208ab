"""Synthetic competitor, inventory and demand data for a shop that only has order data.

Each table is derived from the shop's real products and prices, and is deterministic given a seed.
"""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame

from pricewright.functions.draws import DEFAULT_SEED, Draws
from pricewright.functions.expressions import (
    with_expr_columns,
    double,
    to_aliased_columns,
)
from pricewright.functions.numeric import clip, money_mean, round_exact
from pricewright.operators.sales import filter_dated_sales
from pricewright.plans.staging import repartition_for_explode

COMPETITOR_COUNT = 3
# Inventory: days of stock cover, cost-to-price ratio, and the default daily units for products
# with no known units.
STOCK_COVER_DAYS_RANGE = (30, 89)
COST_RATIO_RANGE = (0.50, 0.65)
DEFAULT_DAILY_UNITS = 10

# Demand: real order volume is tripled, with a minimum of five units a day. Higher-priced products
# are more elastic; each tier is (exclusive minimum mean price, min elasticity, max elasticity).
VOLUME_FACTOR = 3
MIN_DAILY_UNITS = 5
ELASTICITY_TIERS = ((100, -2.0, -1.2), (50, -1.8, -0.9), (0, -1.5, -0.7))

# Sales scenario: date range, probability of each price multiplier, and relative noise in units.
SCENARIO_START = dt.date(2017, 1, 1)
SCENARIO_DAYS = 365
PRICE_STEP_PROBABILITIES = {
    0.85: 0.05,
    0.90: 0.10,
    0.95: 0.20,
    1.00: 0.30,
    1.05: 0.20,
    1.10: 0.10,
    1.15: 0.05,
}
DEMAND_NOISE = 0.04


def product_averages(sales: DataFrame) -> DataFrame:
    """Return each product's mean price, mean daily units and first sale ID."""
    return (
        filter_dated_sales(sales)
        .groupBy("product_id")
        .agg(
            *to_aliased_columns(
                avg_price=money_mean("price"),
                avg_daily_units=f"coalesce(avg(units_sold), {double(DEFAULT_DAILY_UNITS)})",
                first_sale_id="min(sale_id)",
            )
        )
    )


def generate_weekly_competitor_prices(
    products: DataFrame, spread: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate weekly prices within ``spread`` of ``avg_price`` from ``first_day`` to ``last_day``.

    ``panel_no`` numbers a product's rows from 1 to ``panel_size``.
    """
    priced = repartition_for_explode(products.filter("avg_price > 0"), "product_id")
    with_panel_size = with_expr_columns(
        priced,
        panel_size=f"(datediff(last_day, first_day) div 7 + 1) * {COMPETITOR_COUNT}",
    )
    panel = with_expr_columns(
        with_expr_columns(
            with_panel_size, panel_no="explode(sequence(1L, panel_size))"
        ),
        day=f"date_add(first_day, int((panel_no - 1) div {COMPETITOR_COUNT}) * 7)",
        competitor_no=f"int(pmod(panel_no - 1, {COMPETITOR_COUNT})) + 1",
    )
    factor = Draws("product_id, day, competitor_no", seed).uniform(
        "market", 1 - spread, 1 + spread
    )
    raw_prices = with_expr_columns(
        panel, drawn=f"avg_price * {factor}", recorded_at="CAST(day AS TIMESTAMP_NTZ)"
    )
    return with_expr_columns(raw_prices, competitor_price=round_exact("drawn")).drop(
        "drawn", "day"
    )


def generate_competitor_panel(
    sales: DataFrame, spread: float = 0.15, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate weekly competitor prices around each mean price, over the full sales date range."""
    date_range = (
        filter_dated_sales(sales)
        .selectExpr("array(min(sale_date), max(sale_date))")
        .scalar()
    )
    products = product_averages(sales).withColumn("span", date_range)
    with_dates = with_expr_columns(
        products, first_day="span[0]", last_day="span[1]"
    ).drop("span")
    return generate_weekly_competitor_prices(with_dates, spread, seed)


def estimate_inventory_cost(averages: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add a synthetic stock level and unit cost to the output of ``product_averages``."""
    draws = Draws("product_id", seed)
    inventory_params = with_expr_columns(
        averages,
        cover_days=f"int({draws.integer('cover', *STOCK_COVER_DAYS_RANGE)})",
        cost_share=draws.uniform("cost", *COST_RATIO_RANGE),
    )
    return with_expr_columns(
        inventory_params,
        current_stock="bigint(avg_daily_units * cover_days)",
        base_cost=round_exact("avg_price * cost_share"),
    )


def demand_assumptions(profiles: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Keep profiles with a positive mean price and add a synthetic base demand and elasticity."""
    draws = Draws("product_id", seed)
    tier_clauses = " ".join(
        f"WHEN real_avg_price > {price} THEN {draws.uniform('elasticity', low, high)}"
        for price, low, high in ELASTICITY_TIERS
    )
    demand_params = with_expr_columns(
        profiles.filter("real_avg_price > 0"),
        daily_level=f"greatest({MIN_DAILY_UNITS}, total_orders * {VOLUME_FACTOR} div 365)",
        elasticity=f"CASE {tier_clauses} END",
    )
    min_demand = f"greatest({MIN_DAILY_UNITS}, daily_level - 2)"
    return with_expr_columns(
        demand_params,
        base_demand=draws.integer("demand", min_demand, "daily_level + 9"),
        elasticity=round_exact("elasticity"),
    )


def generate_sales_scenario(
    assumptions: DataFrame,
    start: dt.date = SCENARIO_START,
    days: int = SCENARIO_DAYS,
    price_steps: Mapping[float, float] = PRICE_STEP_PROBABILITIES,
    noise: float = DEMAND_NOISE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate one row per product and day, with a random price and a linear demand response.

    Prices are clipped to at most 10% outside the product's observed price range.
    """
    draws = Draws("product_id, day_no", seed)
    df = with_expr_columns(
        repartition_for_explode(assumptions, "product_id"),
        day_no=f"explode(sequence(0, {days - 1}))",
    )
    df = with_expr_columns(
        df,
        sale_date=f"date_add(DATE '{start.isoformat()}', day_no)",
        multiplier=draws.choice("price step", price_steps),
    )
    df = with_expr_columns(df, price=round_exact("real_avg_price * multiplier"))
    df = with_expr_columns(
        df, price=clip("price", "0.9D * real_min_price", "1.1D * real_max_price")
    )
    demand_response = "1 + elasticity * (price - real_avg_price) / real_avg_price"
    df = with_expr_columns(df, expected_units=f"base_demand * ({demand_response})")
    noisy_units = (
        f"expected_units * (1 + {double(noise)} * {draws.standard_normal('units')})"
    )
    return with_expr_columns(df, units_sold=f"greatest(1, floor({noisy_units}))")
