"""Queries that fit, persist, apply and evaluate demand curves."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.jobs import pricing as jobs
from pricewright.operators import curve_studies, curves, quotes
from pricewright.schemas import (
    CATALOG_TABLES,
    CORE_TABLES,
    QUOTE_REQUESTS,
    SALES_HISTORY,
)
from pricewright.sources.inputs import read_table, read_tables
from pricewright.sources.store import Store


def fit_demand_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the demand curve units = a * price^b for each product."""
    return curves.fit_demand_curves(read_table(spark, data_dir, SALES_HISTORY))


def curve_fit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize goodness of fit and elasticity across all demand curves."""
    return curves.curve_fit_summary(fit_demand_curves(spark, data_dir))


def retrain_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist curves and pricing features, and return each curve with its feature row count."""
    tables = read_tables(spark, data_dir, *CORE_TABLES)
    return jobs.retrain_demand_model(Store.scratch(spark), *tables).rows


def predict_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict daily and weekly demand at the price in each quote request."""
    requests, sales = read_tables(spark, data_dir, QUOTE_REQUESTS, SALES_HISTORY)
    return quotes.predict_demand(requests, curves.fit_demand_curves(sales))


def curve_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each curve's error on a chronological holdout set with a mean baseline."""
    return curve_studies.curve_backtest(read_table(spark, data_dir, SALES_HISTORY))


def elasticity_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price elasticity per product and quarter."""
    return curve_studies.elasticity_drift(read_table(spark, data_dir, SALES_HISTORY))


def promotion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's promotional lift in units sold, controlling for price."""
    return curve_studies.promotion_lift(read_table(spark, data_dir, SALES_HISTORY))


def category_demand_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit curves with elasticity pooled by category, including products with sparse history."""
    tables = read_tables(spark, data_dir, SALES_HISTORY, *CATALOG_TABLES)
    return curve_studies.category_demand_curves(*tables)
