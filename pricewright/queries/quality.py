"""Data quality queries for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.jobs import ingest
from pricewright.operators import quality
from pricewright.schemas import (
    CORE_TABLES,
    ORDER_FILE_LINES,
    ORDER_TABLES,
    PRODUCTS,
    QUOTE_MESSAGES,
    SALES_HISTORY,
)
from pricewright.sources.inputs import read_table, read_tables
from pricewright.sources.store import Store


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and value ranges for each source and core table."""
    tables = (*ORDER_TABLES, PRODUCTS, *CORE_TABLES)
    table_dfs = zip(tables, read_tables(spark, data_dir, *tables))
    return quality.dataset_summary({table.name: df for table, df in table_dfs})


def price_demand_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-product, mean and pooled correlation between price and units sold."""
    return quality.price_demand_correlation(read_table(spark, data_dir, SALES_HISTORY))


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate sales rows and list the ten product-days with the most rows."""
    return quality.duplicate_audit(read_table(spark, data_dir, SALES_HISTORY))


def pricing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's pricing status or exclusion reason, and any stale or missing inputs."""
    return quality.pricing_coverage(
        *read_tables(spark, data_dir, PRODUCTS, *CORE_TABLES)
    )


def validate_core_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid rows from the core tables and count failures per validation rule."""
    tables = read_tables(spark, data_dir, *CORE_TABLES, PRODUCTS)
    return ingest.validate_core_tables(Store.scratch(spark), *tables).rows


def ingest_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw order file lines and quarantine invalid ones with a rejection reason."""
    lines = read_table(spark, data_dir, ORDER_FILE_LINES)
    return ingest.ingest_order_files(Store.scratch(spark), lines).rows


def validate_quote_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw JSON quote requests and quarantine invalid ones with a rejection reason."""
    messages = read_table(spark, data_dir, QUOTE_MESSAGES)
    return ingest.validate_quote_messages(Store.scratch(spark), messages).rows
