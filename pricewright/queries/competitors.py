"""Competitor price queries."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.operators import competitors
from pricewright.operators.features import get_latest_prices
from pricewright.schemas import COMPETITOR_INTELLIGENCE, CORE_TABLES, SALES_HISTORY
from pricewright.sources.inputs import read_table, read_tables


def competitor_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time mean competitor price for each product."""
    return competitors.competitor_average(
        read_table(spark, data_dir, COMPETITOR_INTELLIGENCE)
    )


def approx_competitor_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate competitor price quantiles, which are more robust to outliers than the mean."""
    return competitors.competitor_bands(
        read_table(spark, data_dir, COMPETITOR_INTELLIGENCE)
    )


def market_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales to all competitor observations by product, adding price gaps, stock and cost."""
    return competitors.market_observations(*read_tables(spark, data_dir, *CORE_TABLES))


def price_gap_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sale's price with the latest competitor price as of the sale date."""
    sales, observations = read_tables(
        spark, data_dir, SALES_HISTORY, COMPETITOR_INTELLIGENCE
    )
    return competitors.price_gap_as_of(sales, observations)


def competitor_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's price with the latest price from each competitor."""
    sales, observations = read_tables(
        spark, data_dir, SALES_HISTORY, COMPETITOR_INTELLIGENCE
    )
    return competitors.competitor_position(get_latest_prices(sales), observations)
