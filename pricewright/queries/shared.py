"""DataFrame and store builders shared across query modules."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.jobs.pricing import retrain_demand_model
from pricewright.operators import pricing, training
from pricewright.operators.curves import fit_demand_curves
from pricewright.schemas import CORE_TABLES, DEMAND_CURVES
from pricewright.sources.inputs import read_tables
from pricewright.sources.store import Store


def compute_price_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.build_current_price_book(*read_tables(spark, data_dir, *CORE_TABLES))


def compute_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.recommend_prices(compute_price_book(spark, data_dir))


def compute_revenue_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a full pricing run as a single query plan, without storing intermediate results."""
    return pricing.with_revenue_impact(compute_recommendations(spark, data_dir))


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.build_forecast_features(*read_tables(spark, data_dir, *CORE_TABLES))


def create_trained_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a scratch store with fitted demand curves and pricing features."""
    store = Store.scratch(spark)
    retrain_demand_model(store, *read_tables(spark, data_dir, *CORE_TABLES))
    return store


def create_store_with_curves(sales: DataFrame) -> Store:
    """Create a scratch store with demand curves fitted on ``sales``."""
    store = Store.scratch(sales.sparkSession)
    store.replace(DEMAND_CURVES, fit_demand_curves(sales))
    return store
