"""Full-recompute equivalents of the refresh queries in DuckDB SQL."""

from pricewright.queries.curves_sql import FIT_DEMAND_CURVES, fit_curves_sql
from pricewright.queries.orders_sql import DAILY_SALES, daily_sales_sql
from pricewright.queries.pricing_sql import (
    FULL_IMPACT,
    PRICE_BOOK,
    price_book_sql,
    revenue_impact_sql,
    recommendations_sql,
)
from pricewright.queries.quality_sql import INGEST_ORDER_FILES
from pricewright.queries.shared_sql import DATED_SALES

MERGE_ORDER_FILES = f"""
WITH winners AS (
    SELECT order_id, order_item_id, product_id, price
    FROM ({INGEST_ORDER_FILES}) WHERE status = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY order_id, order_item_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT *, 'kept' AS origin FROM order_items ANTI JOIN winners USING (order_id, order_item_id)
UNION ALL
SELECT *, 'updated' FROM winners SEMI JOIN order_items USING (order_id, order_item_id)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN order_items USING (order_id, order_item_id)
"""

REFRESH_DAILY_SALES = f"""
SELECT refreshed.*, earlier.units_sold AS previous_units
FROM ({daily_sales_sql(f"({MERGE_ORDER_FILES})")}) AS refreshed
LEFT JOIN ({DAILY_SALES}) AS earlier USING (product_id, sale_date)
"""

UPSERT_INVENTORY_COST = """
WITH winners AS (
    SELECT * FROM inventory_updates WHERE product_id IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT product_id, current_stock, base_cost, reorder_threshold, update_id AS last_update_id
FROM winners WHERE is_deleted IS NOT TRUE
UNION ALL
SELECT *, NULL FROM inventory_cost ANTI JOIN winners USING (product_id)
"""

REFRESH_DEMAND_CURVES = f"""
WITH aged AS (SELECT *, sale_date > max(sale_date) OVER () - 7 AS is_new FROM ({DATED_SALES})),
states AS (
    SELECT product_id,
        CASE WHEN bool_and(is_new) THEN 'added' WHEN bool_or(is_new) THEN 'refitted' ELSE 'kept' END
            AS refresh_state
    FROM aged GROUP BY product_id
)
SELECT * FROM ({FIT_DEMAND_CURVES}) JOIN states USING (product_id)
"""

REPRICE_AFTER_COST_CHANGES = f"""
WITH book AS MATERIALIZED ({PRICE_BOOK}),
recosted AS (
    SELECT book.* REPLACE (coalesce(base_cost, 0.6::DOUBLE * price) AS cost_price)
    FROM book LEFT JOIN ({UPSERT_INVENTORY_COST}) USING (product_id)
)
SELECT product_id, was.cost_price AS old_cost, now.cost_price AS new_cost, was.current_price,
    was.optimal_price AS old_optimal_price, now.optimal_price AS new_optimal_price,
    was.decision AS old_decision, now.decision AS new_decision
FROM ({recommendations_sql("FROM book")}) AS was
JOIN ({recommendations_sql("FROM recosted")}) AS now USING (product_id)
WHERE old_cost != new_cost
"""

_OLD_SALES = (
    f"{DATED_SALES} AND sale_date <= (SELECT max(sale_date) - 28 FROM sales_history)"
)

REPRICE_WITH_STORED_CURVES = f"""
SELECT product_id, has_curve, current_price, optimal_price, predicted_demand, decision,
    old_revenue, new_revenue, revenue_change
FROM ({revenue_impact_sql(price_book_sql(fit_curves_sql(_OLD_SALES)))})
"""

_LOSS_COLUMNS = (
    "product_id, has_curve, current_price, optimal_price, decision, revenue_change"
)

REVENUE_LOSS_CHECK = f"""
WITH runs AS MATERIALIZED (
    SELECT 'fresh' AS model_run, {_LOSS_COLUMNS} FROM ({FULL_IMPACT})
    UNION ALL
    SELECT 'stored', {_LOSS_COLUMNS} FROM ({REPRICE_WITH_STORED_CURVES})
)
SELECT * FROM runs WHERE revenue_change < -1
"""
