"""Streaming queries that process all available input and return the sink table."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.queries.shared import create_store_with_curves, create_trained_store
from pricewright.schemas import (
    COMPETITOR_INTELLIGENCE,
    CORE_TABLES,
    DAILY_SALES,
    ORDER_HEADERS,
    ORDER_ITEMS,
    QUOTE_MESSAGES,
    SALES_HISTORY,
)
from pricewright.sources.inputs import read_table, read_tables, stream_table
from pricewright.sources.store import Store
from pricewright.streaming import (
    aggregates,
    daily_sales,
    quotes,
    recommendations,
    undercuts,
)


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate daily sales from the order line stream."""
    store = Store.scratch(spark)
    items = stream_table(spark, data_dir, ORDER_ITEMS)
    headers = read_table(spark, data_dir, ORDER_HEADERS)
    daily_sales.maintain_daily_sales(store, items, headers).awaitTermination()
    return store.read(daily_sales.LIVE_DAILY_SALES).select(*DAILY_SALES.columns)


def stream_competitor_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate weekly competitor prices per product from the observation stream."""
    store = Store.scratch(spark)
    observations = stream_table(spark, data_dir, COMPETITOR_INTELLIGENCE)
    aggregates.maintain_competitor_weeks(store, observations).awaitTermination()
    return store.read(aggregates.COMPETITOR_WEEKS)


def stream_latest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each product's latest non-null values and running means from the sales stream."""
    store = Store.scratch(spark)
    sales = stream_table(spark, data_dir, SALES_HISTORY)
    aggregates.maintain_latest_sales(store, sales).awaitTermination()
    return store.read(aggregates.LATEST_SALES)


def stream_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce one response for each raw JSON quote request in the stream."""
    store = create_trained_store(spark, data_dir)
    messages = stream_table(spark, data_dir, QUOTE_MESSAGES)
    quotes.answer_quotes(store, messages).awaitTermination()
    return store.read(quotes.QUOTES)


def stream_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update price recommendations from the sales stream using stored demand curves."""
    sales_history, competitors, inventory = read_tables(spark, data_dir, *CORE_TABLES)
    store = create_store_with_curves(sales_history)
    sales_stream = stream_table(spark, data_dir, SALES_HISTORY)
    query = recommendations.maintain_recommendations(
        store, sales_stream, competitors, inventory
    )
    query.awaitTermination()
    return store.read(recommendations.LIVE_RECOMMENDATIONS)


def stream_undercut_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streamed competitor observations that undercut a product's price by more than 3."""
    store = Store.scratch(spark)
    observations = stream_table(spark, data_dir, COMPETITOR_INTELLIGENCE)
    sales = read_table(spark, data_dir, SALES_HISTORY)
    undercuts.maintain_undercut_spells(store, observations, sales).awaitTermination()
    return store.read(undercuts.UNDERCUT_SPELLS)
