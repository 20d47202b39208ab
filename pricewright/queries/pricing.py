"""Price optimization and recommendation queries."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.jobs import chain
from pricewright.jobs import pricing as jobs
from pricewright.operators import pricing
from pricewright.plans.staging import create_scratch_dir
from pricewright.policy import STANDARD_POLICY
from pricewright.queries.features import latest_snapshot
from pricewright.queries.shared import (
    compute_price_book,
    compute_recommendations,
    create_trained_store,
)
from pricewright.schemas import (
    CATALOG_TABLES,
    COMPETITOR_INTELLIGENCE,
    ORDER_TABLES,
    QUOTE_REQUESTS,
    SALES_HISTORY,
)
from pricewright.sources.inputs import read_table, read_tables
from pricewright.sources.store import Store


def pricing_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's four signals, their inputs and the allowed multiplier range."""
    input_columns = [signal.source for signal in STANDARD_POLICY.signals]
    signals = pricing.pricing_signals(latest_snapshot(spark, data_dir))
    return signals.selectExpr(
        "product_id", *input_columns, *STANDARD_POLICY.signal_columns, "lo", "hi"
    )


def price_guardrails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check candidate prices against the margin floor and price change limits."""
    return pricing.price_guardrails(latest_snapshot(spark, data_dir))


def price_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict weekly demand and revenue per product and candidate price, without constraints."""
    sales = read_table(spark, data_dir, SALES_HISTORY)
    return pricing.price_ladder(pricing.latest_prices_with_curves(sales))


def optimize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's revenue-maximizing price, constrained only by the guardrails."""
    optimized = pricing.optimize_prices(compute_price_book(spark, data_dir))
    return optimized.selectExpr("product_id", *pricing.SEARCH_RESULT_COLUMNS)


def demand_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample each product's demand and revenue curves around its current price for plotting."""
    return pricing.demand_curve_points(compute_recommendations(spark, data_dir))


def recommend_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain, then recommend and persist optimal prices within the signal range and guardrails."""
    return jobs.recommend_prices(create_trained_store(spark, data_dir)).rows


def revenue_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain and recommend, then persist weekly revenue before and after each recommendation."""
    store = create_trained_store(spark, data_dir)
    jobs.recommend_prices(store)
    return jobs.revenue_impact(store).rows


def recommend_without_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend prices without an inventory table, and include the imputed unit cost."""
    store = Store.scratch(spark)
    sales, competitors = read_tables(
        spark, data_dir, SALES_HISTORY, COMPETITOR_INTELLIGENCE
    )
    jobs.retrain_demand_model(store, sales, competitors, inventory=None)
    recommendations = pricing.recommend_prices(jobs.read_price_book(store))
    return recommendations.selectExpr(
        "product_id", *pricing.SEARCH_RESULT_COLUMNS, "cost_price"
    )


def quote_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain, then process each quote request with the stored model."""
    requests = read_table(spark, data_dir, QUOTE_REQUESTS)
    return jobs.quote_prices(create_trained_store(spark, data_dir), requests).rows


def lookup_stored_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a pricing run, then look up its results for each requested product."""
    store = create_trained_store(spark, data_dir)
    jobs.recommend_prices(store)
    jobs.revenue_impact(store)
    return jobs.lookup_stored_run(
        store, read_table(spark, data_dir, QUOTE_REQUESTS)
    ).rows


def reprice_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from raw order lines to recommended prices and revenue impact."""
    return chain.reprice_from_orders(spark, data_dir, create_scratch_dir(spark)).rows


def reprice_from_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice a catalog using synthetic demand, and include the fitted and assumed elasticities."""
    tables = read_tables(spark, data_dir, *ORDER_TABLES, *CATALOG_TABLES)
    return chain.reprice_from_profiles(Store.scratch(spark), *tables).rows
