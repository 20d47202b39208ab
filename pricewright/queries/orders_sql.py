"""DuckDB SQL for the order export queries."""

from pricewright.queries.shared_sql import CATEGORIES, money_mean


def daily_sales_sql(items: str) -> str:
    return f"""
SELECT product_id, order_purchase_timestamp::DATE AS sale_date,
    count(order_item_id) AS units_sold, {money_mean("price")} AS price
FROM {items} JOIN order_headers USING (order_id)
WHERE product_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2
"""


ATTACH_ORDER_DATE = """
SELECT order_items.*, order_purchase_timestamp::DATE AS sale_date
FROM order_items JOIN order_headers USING (order_id)
"""

DAILY_SALES = daily_sales_sql("order_items")

MIN_HISTORY_FILTER = f"""
SELECT * FROM ({DAILY_SALES}) QUALIFY count(DISTINCT sale_date) OVER (PARTITION BY product_id) >= 60
"""

CATEGORIZED_ORDER_LINES = f"""
SELECT order_id, order_item_id, product_id, price, order_purchase_timestamp::DATE AS sale_date,
    product_category_name, category
FROM order_items JOIN order_headers USING (order_id) JOIN ({CATEGORIES}) USING (product_id)
"""

PRODUCT_PROFILES = f"""
SELECT product_id, avg(price) AS real_avg_price,
    coalesce(stddev_samp(price), 0.1 * avg(price)) AS real_price_std,
    min(price) AS real_min_price, max(price) AS real_max_price,
    count(*) AS total_orders, min(category) AS category
FROM ({CATEGORIZED_ORDER_LINES})
GROUP BY product_id
"""

TOP_PRODUCTS_BY_UNITS = f"""
WITH daily AS ({DAILY_SALES}),
totals AS (
    SELECT product_id, sum(units_sold)::BIGINT AS total_units,
        row_number() OVER (ORDER BY sum(units_sold) DESC, product_id)::INT AS product_rank
    FROM daily GROUP BY product_id HAVING count(DISTINCT sale_date) >= 60
)
SELECT * FROM daily JOIN totals USING (product_id) WHERE product_rank <= 50
"""

TOP_PRODUCT_PROFILES = f"""
SELECT *, row_number() OVER (ORDER BY total_orders DESC, product_id)::INT AS product_rank
FROM ({PRODUCT_PROFILES})
QUALIFY product_rank <= 30
"""

APPROX_BEST_SELLERS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, product_id)::INT AS product_rank,
    product_id, count(*) AS approx_units
FROM order_items
WHERE product_id IS NOT NULL AND order_item_id IS NOT NULL
GROUP BY product_id
QUALIFY product_rank <= 50
"""
