"""Order export queries."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.operators import orders
from pricewright.schemas import CATALOG_TABLES, ORDER_ITEMS, ORDER_TABLES
from pricewright.sources.inputs import read_table, read_tables


def attach_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join order lines to their headers to add the order date."""
    return orders.attach_order_date(*read_tables(spark, data_dir, *ORDER_TABLES))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units sold and mean price per product and day."""
    return orders.daily_sales(*read_tables(spark, data_dir, *ORDER_TABLES))


def min_history_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter daily sales to products with at least 60 distinct sale dates."""
    return orders.filter_by_min_history(daily_sales(spark, data_dir))


def categorized_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order line with its order date and English category name."""
    tables = read_tables(spark, data_dir, *ORDER_TABLES, *CATALOG_TABLES)
    return orders.categorized_order_lines(*tables)


def product_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price statistics, order volume and category for each ordered product."""
    return orders.product_profiles(
        *read_tables(spark, data_dir, *ORDER_TABLES, *CATALOG_TABLES)
    )


def top_products_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales for the 50 best sellers among products with at least 60 sale dates."""
    return orders.top_products_by_units(daily_sales(spark, data_dir))


def top_product_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles of the 30 most ordered products."""
    return orders.top_product_profiles(product_profiles(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 50 products by raw order line count, including lines with no header yet."""
    top_products = orders.best_sellers(read_table(spark, data_dir, ORDER_ITEMS))
    return top_products.selectExpr(
        "product_rank", "product_id", "units AS approx_units"
    )


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and products per category and month to detect incomplete loads."""
    return orders.monthly_coverage(categorized_order_lines(spark, data_dir))
