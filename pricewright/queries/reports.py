"""Queries that report on a pricing run."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.jobs import pricing as jobs
from pricewright.operators import reports
from pricewright.plans.staging import materialize
from pricewright.queries.shared import compute_revenue_impact, compute_recommendations
from pricewright.schemas import (
    CATALOG_TABLES,
    INVENTORY_COST,
    RECOMMENDATIONS,
    REVENUE_IMPACT,
)
from pricewright.sources.inputs import read_table, read_tables
from pricewright.sources.store import Store


def recommendation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a stored pricing run.

    Includes product and decision counts, mean predicted demand and mean price change.
    """
    store = Store.scratch(spark)
    store.replace(RECOMMENDATIONS, compute_recommendations(spark, data_dir))
    return jobs.recommendation_summary(store).rows


def impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full results of a stored run, ranked by revenue change and by price change."""
    store = Store.scratch(spark)
    store.replace(REVENUE_IMPACT, compute_revenue_impact(spark, data_dir))
    return jobs.impact_report(store).rows


def decision_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products by pricing decision: increase, decrease or hold."""
    return reports.decision_distribution(compute_recommendations(spark, data_dir))


def revenue_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline revenue, optimized revenue, lift and decision counts."""
    return reports.revenue_kpis(compute_revenue_impact(spark, data_dir))


def product_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom five products by revenue change and by predicted demand."""
    impact = compute_revenue_impact(spark, data_dir).selectExpr(
        "product_id",
        "current_price",
        "optimal_price",
        "predicted_demand",
        "revenue_change",
    )
    return reports.product_extremes(materialize(impact))


def product_detail(
    spark: SparkSession, data_dir: str, product_ids: list[str] | None = None
) -> DataFrame:
    """Return prices, revenue, signals and demand curve per product, optionally filtered by ID."""
    return reports.product_detail(compute_revenue_impact(spark, data_dir), product_ids)


def category_revenue_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue impact by category, with each category's top product by revenue change."""
    catalog_tables = read_tables(spark, data_dir, *CATALOG_TABLES)
    return reports.category_revenue_impact(
        compute_revenue_impact(spark, data_dir), *catalog_tables
    )


def margin_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly gross profit at the current and revenue-maximizing prices."""
    return reports.margin_impact(compute_revenue_impact(spark, data_dir))


def stockout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose predicted weekly demand at the recommended price exceeds stock."""
    recommendations = materialize(
        RECOMMENDATIONS.conform(compute_recommendations(spark, data_dir))
    )
    return reports.stockout_risk(
        recommendations, read_table(spark, data_dir, INVENTORY_COST)
    )
