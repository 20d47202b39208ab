"""Queries for tuning the pricing policy."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.operators import policy_studies
from pricewright.queries.features import latest_snapshot
from pricewright.queries.shared import compute_price_book


def signal_range_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue lost per signal combination relative to guardrail-only pricing."""
    return policy_studies.signal_range_cost(compute_price_book(spark, data_dir))


def guardrail_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate catalog repricing under 24 combinations of margin and price change limits."""
    return policy_studies.guardrail_sweep(compute_price_book(spark, data_dir))


def signal_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each signal's label distribution across products for threshold recalibration."""
    return policy_studies.signal_calibration(latest_snapshot(spark, data_dir))


def recommend_with_fitted_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare standard recommendations with those using fitted elasticity for the risk signal."""
    return policy_studies.recommend_with_fitted_risk(
        compute_price_book(spark, data_dir)
    )


def profit_optimal_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare gross-profit-maximizing and recommended prices under the same constraints."""
    return policy_studies.profit_optimal_prices(compute_price_book(spark, data_dir))


def repricing_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the price search until each price converges, for up to twelve cycles."""
    return policy_studies.repricing_cycles(compute_price_book(spark, data_dir))
