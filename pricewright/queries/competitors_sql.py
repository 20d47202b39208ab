"""DuckDB SQL for the competitor price queries."""

from pricewright.queries.features_sql import LATEST_SNAPSHOT
from pricewright.queries.shared_sql import DATED_SALES, round_scaled

COMPETITOR_AVERAGE = """
SELECT product_id, count(competitor_price) AS observations,
    avg(competitor_price) AS competitor_price
FROM competitor_intelligence
WHERE product_id IS NOT NULL
GROUP BY product_id
"""

MARKET_OBSERVATIONS = f"""
SELECT sale_id, intel_id, product_id, sale_date, price, competitor_price,
    price - competitor_price AS price_gap,
    {round_scaled("price_gap / nullif(competitor_price, 0) * 100")} AS price_gap_percentage,
    current_stock, base_cost
FROM ({DATED_SALES})
LEFT JOIN competitor_intelligence USING (product_id)
LEFT JOIN inventory_cost USING (product_id)
"""

PRICE_GAP_AS_OF = f"""
WITH closing AS (
    SELECT *, recorded_at::DATE AS seen_on
    FROM competitor_intelligence
    WHERE competitor_price IS NOT NULL AND recorded_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, seen_on ORDER BY recorded_at DESC, intel_id DESC) = 1
)
SELECT sale_id, sold.product_id, sale_date, intel_id, competitor_price,
    (sale_date - seen_on)::INT AS age_days, price - competitor_price AS price_gap
FROM ({DATED_SALES}) AS sold
ASOF LEFT JOIN closing ON sold.product_id = closing.product_id AND sale_date >= seen_on
"""

COMPETITOR_POSITION = f"""
WITH offers AS (
    SELECT product_id, lower(trim(competitor_name, ' ')) AS competitor, competitor_price
    FROM competitor_intelligence
    WHERE competitor != '' AND recorded_at IS NOT NULL AND competitor_price > 0
    QUALIFY row_number() OVER (
        PARTITION BY product_id, competitor ORDER BY recorded_at DESC, intel_id DESC) = 1
)
SELECT product_id, price, count(competitor) AS competitors,
    count(*) FILTER (competitor_price < price) AS cheaper_competitors,
    min(competitor_price) AS lowest_price,
    first(competitor ORDER BY competitor_price, competitor) AS lowest_competitor
FROM ({LATEST_SNAPSHOT}) LEFT JOIN offers USING (product_id)
GROUP BY product_id, price
"""
