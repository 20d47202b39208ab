"""Queries that build pricing features."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.operators import features
from pricewright.operators.competitors import with_price_gap
from pricewright.schemas import CORE_TABLES, SALES_HISTORY
from pricewright.sources.inputs import read_table, read_tables


def pricing_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each sale with mean competitor price and unit cost, using fallbacks when missing."""
    return features.pricing_base(*read_tables(spark, data_dir, *CORE_TABLES))


def price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sale's price minus the mean competitor price, as an amount and a percentage."""
    return with_price_gap(pricing_base(spark, data_dir)).drop(
        "units_sold", "cost_price"
    )


def price_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each sale's price by the product's mean, including sales with no price change."""
    return features.price_ratio(read_table(spark, data_dir, SALES_HISTORY))


def pricing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pricing signal inputs for each sale with a defined elasticity."""
    return features.pricing_features(*read_tables(spark, data_dir, *CORE_TABLES))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest pricing features for each product."""
    return features.build_current_snapshot(*read_tables(spark, data_dir, *CORE_TABLES))


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products available for quoting, with their sort position and total count."""
    prices = features.get_latest_prices(read_table(spark, data_dir, SALES_HISTORY))
    return features.product_catalog(prices)
