"""Queries that build core tables from orders, using synthetic data for missing inputs."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.jobs import load
from pricewright.operators import stand_ins
from pricewright.operators.orders import price_profiles
from pricewright.schemas import CATALOG_TABLES, ORDER_TABLES, PRODUCTS, SALES_HISTORY
from pricewright.sources.inputs import read_table, read_tables
from pricewright.sources.store import Store


def _build_demand_assumptions(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles = price_profiles(*read_tables(spark, data_dir, *ORDER_TABLES, PRODUCTS))
    return stand_ins.demand_assumptions(profiles)


def build_sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales history for a pricing pilot limited to the 50 best sellers."""
    return load.build_sales_history(
        *read_tables(spark, data_dir, *ORDER_TABLES), top_products=50
    )


def load_market_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three core tables from order exports, and return the sales history."""
    tables = read_tables(spark, data_dir, *ORDER_TABLES)
    return load.load_market_tables(Store.scratch(spark), *tables).rows


def choose_load_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare history coverage of nine load settings, then load all products with 30+ sale days."""
    tables = read_tables(spark, data_dir, *ORDER_TABLES)
    return load.choose_load_settings(Store.scratch(spark), *tables, min_days=30).rows


def load_hybrid_market_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the core tables with synthetic demand, and return validation results per product."""
    tables = read_tables(spark, data_dir, *ORDER_TABLES, *CATALOG_TABLES)
    return load.load_hybrid_market_tables(Store.scratch(spark), *tables).rows


def competitor_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic weekly prices for three competitors, for use without market data."""
    panel = stand_ins.generate_competitor_panel(
        read_table(spark, data_dir, SALES_HISTORY)
    )
    return panel.select(
        "product_id", "recorded_at", "competitor_no", "avg_price", "competitor_price"
    )


def estimate_inventory_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic stock and unit cost for each product based on its sales."""
    averages = stand_ins.product_averages(read_table(spark, data_dir, SALES_HISTORY))
    return stand_ins.estimate_inventory_cost(averages).drop("first_sale_id")


def demand_assumptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive synthetic base demand from order volume and elasticity from the price tier."""
    return _build_demand_assumptions(spark, data_dir).select(
        "product_id",
        "real_avg_price",
        "total_orders",
        "daily_level",
        "base_demand",
        "elasticity",
    )


def sales_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a year of synthetic, price-sensitive daily sales for each ordered product."""
    return stand_ins.generate_sales_scenario(
        _build_demand_assumptions(spark, data_dir)
    ).select(
        "product_id",
        "sale_date",
        "real_avg_price",
        "base_demand",
        "elasticity",
        "multiplier",
        "price",
        "expected_units",
        "units_sold",
    )
