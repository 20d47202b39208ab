"""Batch equivalents of the streaming queries in DuckDB SQL."""

from pricewright.queries.features_sql import LATEST_SNAPSHOT
from pricewright.queries.orders_sql import DAILY_SALES
from pricewright.queries.pricing_sql import (
    PRICE_BOOK,
    RESULT_COLUMNS,
    quotes_sql,
    recommendations_sql,
)
from pricewright.queries.quality_sql import VALIDATE_QUOTE_MESSAGES
from pricewright.queries.shared_sql import DATED_SALES, SIGNAL_COLUMNS

STREAM_DAILY_SALES = DAILY_SALES

STREAM_COMPETITOR_WEEKLY = """
SELECT product_id, date_trunc('week', recorded_at)::DATE AS week_start, count(*) AS observations,
    avg(competitor_price) AS mean_price,
    min(competitor_price) AS min_price, max(competitor_price) AS max_price
FROM competitor_intelligence
WHERE product_id IS NOT NULL AND competitor_price IS NOT NULL AND recorded_at IS NOT NULL
GROUP BY ALL
"""

_LAST_VALUES = ", ".join(
    f"last({column} ORDER BY sale_date, sale_id) FILTER ({column} IS NOT NULL) AS {column}"
    for column in ("price", "units_sold", "promotion_status")
)

STREAM_LATEST_SALES = f"""
SELECT product_id, max(sale_date) AS sale_date, {_LAST_VALUES},
    count(*) AS sales_rows, avg(price) AS avg_price, avg(units_sold) AS base_demand
FROM ({DATED_SALES})
GROUP BY product_id
"""

_VALID_REQUESTS = """
SELECT message_id AS request_id, product_id, current_price FROM checked WHERE status = 'ok'
"""

STREAM_QUOTES = f"""
WITH checked AS MATERIALIZED ({VALIDATE_QUOTE_MESSAGES})
SELECT message_id, received_at, coalesce(quoted.status, checked.status) AS status,
    quoted.* EXCLUDE (request_id, status)
FROM checked
JOIN (SELECT DISTINCT message_id, received_at FROM quote_messages) USING (message_id)
LEFT JOIN ({quotes_sql(_VALID_REQUESTS)}) AS quoted ON request_id = message_id
"""

STREAM_RECOMMENDATIONS = f"""
SELECT product_id, {RESULT_COLUMNS}, {SIGNAL_COLUMNS}, sale_date AS snapshot_date
FROM ({recommendations_sql(PRICE_BOOK)})
"""

STREAM_UNDERCUT_ALERTS = f"""
WITH undercuts AS (
    SELECT product_id, recorded_at, price - competitor_price AS gap,
        recorded_at - lag(recorded_at) OVER (PARTITION BY product_id ORDER BY recorded_at) AS pause
    FROM competitor_intelligence JOIN ({LATEST_SNAPSHOT}) USING (product_id)
    WHERE recorded_at IS NOT NULL AND competitor_price > 0 AND price - competitor_price > 3
),
spells AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 168 HOURS)
        OVER (PARTITION BY product_id ORDER BY recorded_at) AS spell_no
    FROM undercuts
)
SELECT product_id, min(recorded_at) AS first_seen, max(recorded_at) AS last_seen,
    count(*) AS observations, max(gap) AS max_gap
FROM spells
GROUP BY product_id, spell_no
"""
