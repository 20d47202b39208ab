"""Aggregate order lines into daily sales and product profiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.expressions import (
    with_expr_columns,
    double,
    to_aliased_columns,
)
from pricewright.functions.numeric import money_mean
from pricewright.plans.joins import lookup
from pricewright.plans.ranking import top_n_rows
from pricewright.plans.staging import materialize

# Minimum number of sales days needed for a reliable demand curve.
MIN_HISTORY_DAYS = 60
# Price standard deviation assumed for a product with a single sale, as a fraction of its price.
SINGLE_SALE_STDDEV_RATIO = 0.10
UNKNOWN_CATEGORY = "unknown"
# Each line with an order_item_id is one unit; lines without one still count toward the mean price.
DAILY_AGGREGATES = {"units_sold": "count(order_item_id)", "price": money_mean("price")}


def order_dates(headers: DataFrame) -> DataFrame:
    return headers.selectExpr("order_id", "date(order_purchase_timestamp) AS sale_date")


def attach_order_date(items: DataFrame, headers: DataFrame) -> DataFrame:
    """Inner join order lines to their headers to add ``sale_date``, regardless of order status."""
    return items.join(order_dates(headers), "order_id")


def product_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Return the catalog with each product's English ``category``, or null if untranslated."""
    return products.join(translation, "product_category_name", "left").selectExpr(
        "product_id",
        "product_category_name",
        "product_category_name_english AS category",
    )


def attach_category(
    rows: DataFrame, products: DataFrame, translation: DataFrame
) -> DataFrame:
    """Add the category to order lines, dropping lines whose product is not in the catalog."""
    return lookup(
        rows, product_categories(products, translation), "product_id", "order_id"
    )


def attach_category_or_unknown(
    rows: DataFrame, products: DataFrame, translation: DataFrame
) -> DataFrame:
    """Add a ``category`` to every row, defaulting to 'unknown' if it is missing or untranslated."""
    categories = product_categories(products, translation).select(
        "product_id", "category"
    )
    return rows.join(categories, "product_id", "left").fillna(
        {"category": UNKNOWN_CATEGORY}
    )


def categorized_order_lines(
    items: DataFrame, headers: DataFrame, products: DataFrame, translation: DataFrame
) -> DataFrame:
    """Return the order lines that match a header and a catalog entry, with date and category."""
    order_lines = attach_category(
        attach_order_date(items, headers), products, translation
    )
    return order_lines.select(
        *items.columns, "sale_date", "product_category_name", "category"
    )


def daily_sales(items: DataFrame, headers: DataFrame, **extra_aggs: str) -> DataFrame:
    """Aggregate order lines by product and day into units, mean price and any ``extra_aggs``."""
    return (
        attach_order_date(items, headers)
        .filter("product_id IS NOT NULL AND sale_date IS NOT NULL")
        .groupBy("product_id", "sale_date")
        .agg(*to_aliased_columns(**DAILY_AGGREGATES, **extra_aggs))
    )


def filter_by_min_history(
    daily: DataFrame, min_days: int = MIN_HISTORY_DAYS
) -> DataFrame:
    """Keep the daily sales of products that sold on at least ``min_days`` days.

    ``daily`` has one row per product and day, so the date range bounds each window partition.
    """
    day_count = F.count("*").over(Window.partitionBy("product_id"))
    return (
        daily.withColumn("_days", day_count)
        .filter(f"_days >= {min_days}")
        .drop("_days")
    )


def top_products_by_units(
    daily: DataFrame, top_n: int = 50, min_days: int = MIN_HISTORY_DAYS
) -> DataFrame:
    """Return daily sales for the ``top_n`` best sellers with at least ``min_days`` sales days."""
    daily = materialize(daily)
    totals = (
        daily.groupBy("product_id")
        .agg(*to_aliased_columns(total_units="sum(units_sold)", days="count(*)"))
        .filter(f"days >= {min_days}")
        .drop("days")
    )
    top_products = top_n_rows(
        totals, ["-total_units", "product_id"], top_n, "product_rank"
    )
    return daily.join(top_products, "product_id")


def price_profiles(
    items: DataFrame, headers: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute price statistics and the order line count for each catalog product with orders.

    Lines are aggregated per product before the catalog join, so best sellers cannot skew it.
    """
    profiles = (
        items.join(headers, "order_id", "left_semi")
        .groupBy("product_id")
        .agg(
            *to_aliased_columns(
                real_avg_price=money_mean("price"),
                real_price_std=(
                    f"CASE WHEN count(price) = 1 THEN {double(SINGLE_SALE_STDDEV_RATIO)} * min(price) "
                    "WHEN min(price) = max(price) THEN 0D ELSE stddev_samp(price) END"
                ),
                real_min_price="min(price)",
                real_max_price="max(price)",
                total_orders="count(*)",
            )
        )
    )
    return profiles.join(products, "product_id")


def product_profiles(
    items: DataFrame, headers: DataFrame, products: DataFrame, translation: DataFrame
) -> DataFrame:
    """Return ``price_profiles`` with each product's English category."""
    categories = product_categories(products, translation).select(
        "product_id", "category"
    )
    return price_profiles(items, headers, categories)


def top_product_profiles(profiles: DataFrame, top_n: int = 30) -> DataFrame:
    """Return the profiles of the ``top_n`` most ordered products."""
    return top_n_rows(profiles, ["-total_orders", "product_id"], top_n, "product_rank")


def best_sellers(items: DataFrame, top_n: int = 50) -> DataFrame:
    """Return the ``top_n`` products by units sold, computed directly from order lines.

    The counts are exact. Partial counts merge in parallel, whereas frequent-item sketches of
    useful precision would be about as large and would all have to merge in one task.
    """
    unit_counts = (
        items.filter("product_id IS NOT NULL AND order_item_id IS NOT NULL")
        .groupBy("product_id")
        .agg(*to_aliased_columns(units="count(*)"))
    )
    return top_n_rows(unit_counts, ["-units", "product_id"], top_n, "product_rank")


def monthly_coverage(order_lines: DataFrame) -> DataFrame:
    """Count order lines and estimate distinct orders and products per category and month.

    Theta sketches are exact up to 16,384 values, with about 0.8% error beyond that. They retain
    the smallest hashes, so row order and duplicates do not affect the estimates. Ids are hashed to
    integers first because a sketch would ignore the empty string.
    """
    with_month = with_expr_columns(
        order_lines.filter("sale_date IS NOT NULL"),
        month_start="trunc(sale_date, 'month')",
    )
    return (
        with_month.fillna({"category": UNKNOWN_CATEGORY})
        .groupBy("category", "month_start")
        .agg(
            *to_aliased_columns(
                order_lines="count(*)",
                approx_orders="theta_sketch_estimate(theta_sketch_agg(xxhash64(order_id), 14))",
                approx_products="theta_sketch_estimate(theta_sketch_agg(xxhash64(product_id), 14))",
            )
        )
    )
