"""Per-product sales time series queries in DuckDB SQL."""

from pricewright.queries.shared_sql import DATED_SALES, SERIES_WINDOW, round_scaled

DEDUPE_DAILY = f"""
{DATED_SALES}
QUALIFY row_number() OVER (PARTITION BY product_id, sale_date ORDER BY sale_id) = 1
"""

POINT_ELASTICITY = f"""
WITH steps AS (
    SELECT *, lag(units_sold) OVER ({SERIES_WINDOW}) AS last_units,
        lag(price) OVER ({SERIES_WINDOW}) AS last_price
    FROM ({DATED_SALES})
),
ratios AS (
    SELECT *, ((units_sold - last_units) / nullif(last_units, 0))
        / nullif((price - last_price) / nullif(last_price, 0), 0) AS e
    FROM steps
)
SELECT sale_id, product_id, sale_date,
    CASE WHEN e IS NOT NULL THEN greatest(-10, least(10, e)) END AS clipped,
    coalesce(e, 0) AS zero_filled
FROM ratios
"""

ROLLING_DEMAND = f"""
WITH rolled AS (
    SELECT *, avg(units_sold::DOUBLE) OVER ({SERIES_WINDOW} ROWS 6 PRECEDING) AS rolling_units_7d
    FROM ({DATED_SALES})
)
SELECT sale_id, product_id, sale_date, rolling_units_7d,
    coalesce(rolling_units_7d / nullif(lag(rolling_units_7d) OVER ({SERIES_WINDOW}), 0) - 1, 0)
        AS demand_trend,
    {round_scaled("rolling_units_7d / if(current_stock = 0, 1, current_stock)", 3)}
        AS inventory_velocity
FROM rolled LEFT JOIN inventory_cost USING (product_id)
"""

FORWARD_DEMAND = f"""
SELECT sale_id, product_id, sale_date,
    CASE WHEN count(units_sold) OVER ahead = 7 THEN sum(units_sold) OVER ahead END::BIGINT
        AS units_sold_next_7_days
FROM ({DATED_SALES})
WINDOW ahead AS ({SERIES_WINDOW} ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING)
"""

CALENDAR_DEMAND = f"""
WITH sold AS ({DEDUPE_DAILY}),
days AS (
    SELECT product_id,
        unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM sold GROUP BY product_id
),
filled AS (
    SELECT product_id, sale_date, sale_id IS NOT NULL AS observed,
        coalesce(units_sold, 0) AS units, price AS day_price
    FROM days LEFT JOIN sold USING (product_id, sale_date)
)
SELECT product_id, sale_date, observed, units AS units_sold,
    last_value(day_price IGNORE NULLS) OVER by_day AS price,
    avg(units) OVER (by_day ROWS 6 PRECEDING) AS rolling_units_7d,
    CASE WHEN lead(units, 7) OVER by_day IS NOT NULL
        THEN sum(units) OVER (by_day ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING) END::BIGINT
        AS units_sold_next_7_days
FROM filled
WINDOW by_day AS (PARTITION BY product_id ORDER BY sale_date)
"""

STOCK_COVER = f"""
WITH pace AS (
    SELECT * FROM ({ROLLING_DEMAND})
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY sale_date DESC, sale_id DESC) = 1
)
SELECT product_id, current_stock, sale_date AS last_sale_date, rolling_units_7d, inventory_velocity,
    CASE WHEN rolling_units_7d > 0 AND current_stock IS NOT NULL
        THEN greatest(current_stock, 0) / rolling_units_7d END AS days_of_cover,
    current_stock <= reorder_threshold AS needs_reorder
FROM inventory_cost LEFT JOIN pace USING (product_id)
"""
