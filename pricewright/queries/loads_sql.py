"""DuckDB SQL for sales history loads. Synthetic tables are random and have no SQL equivalent."""

from pricewright.queries.orders_sql import MIN_HISTORY_FILTER, TOP_PRODUCTS_BY_UNITS


def _sales_history_sql(daily_sales: str) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY product_id, sale_date) AS sale_id,
    sale_date, product_id, units_sold, price, 'no' AS promotion_status
FROM ({daily_sales})
"""


BUILD_SALES_HISTORY = _sales_history_sql(TOP_PRODUCTS_BY_UNITS)

LOAD_MARKET_TABLES = _sales_history_sql(MIN_HISTORY_FILTER)
