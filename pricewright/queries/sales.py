"""Per-product sales time series queries."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.operators import sales
from pricewright.schemas import INVENTORY_COST, SALES_HISTORY
from pricewright.sources.inputs import read_table, read_tables


def dedupe_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the sales history by product and day, keeping the first loaded row."""
    return sales.dedupe_daily(read_table(spark, data_dir, SALES_HISTORY))


def point_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price elasticity of demand between each product's consecutive sales."""
    return sales.point_elasticity(read_table(spark, data_dir, SALES_HISTORY))


def rolling_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing mean demand, demand trend and inventory velocity for each sale."""
    return sales.rolling_demand(
        *read_tables(spark, data_dir, SALES_HISTORY, INVENTORY_COST)
    )


def forward_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forecast target: total units sold over the product's next seven rows."""
    return sales.forward_demand(read_table(spark, data_dir, SALES_HISTORY))


def calendar_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly demand metrics over calendar days, zero-filling days without sales."""
    return sales.calendar_demand(read_table(spark, data_dir, SALES_HISTORY))


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days of stock cover per product and flag products due for reorder."""
    return sales.stock_cover(
        *read_tables(spark, data_dir, SALES_HISTORY, INVENTORY_COST)
    )
