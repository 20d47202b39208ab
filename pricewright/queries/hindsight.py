"""Queries that backtest the pricing model on historical data."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.jobs import backfill
from pricewright.operators import hindsight, pricing
from pricewright.operators.curves import fit_demand_curves
from pricewright.operators.sales import sales_series
from pricewright.schemas import CORE_TABLES, SALES_HISTORY
from pricewright.sources.inputs import read_table, read_tables
from pricewright.sources.store import Store


def backfill_pricing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill price recommendations as of each month end."""
    tables = read_tables(spark, data_dir, *CORE_TABLES)
    return backfill.backfill_pricing_runs(Store.scratch(spark), *tables).rows


def price_change_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the actual and curve-predicted weekly revenue impact of each past price change."""
    sales = read_table(spark, data_dir, SALES_HISTORY)
    return hindsight.price_change_outcomes(sales, fit_demand_curves(sales))


def recommendation_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag recommended price changes whose elasticity differs significantly from -1."""
    sales, competitors, inventory = read_tables(spark, data_dir, *CORE_TABLES)
    series = sales_series(sales)
    recommendations = pricing.recommend_prices(
        pricing.build_current_price_book(series, competitors, inventory)
    )
    return hindsight.recommendation_confidence(series, recommendations)
