"""DuckDB SQL for the pricing feature queries."""

from pricewright.queries.sales_sql import POINT_ELASTICITY
from pricewright.queries.shared_sql import DATED_SALES, money_mean, round_scaled

MARKET_PRICES = f"""
SELECT product_id, {money_mean("competitor_price")} AS market_price
FROM competitor_intelligence GROUP BY product_id
"""

PRICING_BASE = f"""
SELECT sale_id, product_id, sale_date, price, units_sold,
    coalesce(market_price, price) AS competitor_price,
    coalesce(base_cost, 0.6::DOUBLE * price) AS cost_price
FROM ({DATED_SALES})
LEFT JOIN ({MARKET_PRICES}) USING (product_id)
LEFT JOIN inventory_cost USING (product_id)
"""

PRICE_GAP = f"""
SELECT sale_id, product_id, sale_date, price, competitor_price,
    price - competitor_price AS price_gap,
    {round_scaled("price_gap / nullif(competitor_price, 0) * 100")} AS price_gap_percentage
FROM ({PRICING_BASE})
"""

PRICE_RATIO = f"""
WITH means AS (
    SELECT product_id, {money_mean("price")} AS avg_price, avg(units_sold::DOUBLE) AS base_demand
    FROM ({DATED_SALES}) GROUP BY product_id
)
SELECT sale_id, product_id, sale_date, price, avg_price, base_demand,
    price / nullif(avg_price, 0) AS price_ratio
FROM ({DATED_SALES}) JOIN means USING (product_id)
"""

PRICING_FEATURES = f"""
SELECT sale_id, product_id, sale_date, cost_price, base.price, avg_price, base_demand, price_ratio,
    clipped AS price_elasticity, base.price - competitor_price AS price_gap
FROM ({PRICING_BASE}) AS base
JOIN ({PRICE_RATIO}) USING (sale_id, product_id, sale_date)
JOIN ({POINT_ELASTICITY}) USING (sale_id, product_id, sale_date)
WHERE clipped IS NOT NULL AND price_gap IS NOT NULL
"""

_FEATURES = "cost_price price avg_price base_demand price_ratio price_elasticity price_gap".split()
_LAST_VALUES = ", ".join(
    f"last({name} ORDER BY sale_date, sale_id) FILTER ({name} IS NOT NULL) AS {name}"
    for name in _FEATURES
)

LATEST_SNAPSHOT = f"""
SELECT product_id, max(sale_date) AS sale_date, {_LAST_VALUES}
FROM ({PRICING_FEATURES})
GROUP BY product_id
"""

PRODUCT_CATALOG = f"""
SELECT product_id, row_number() OVER (ORDER BY product_id) AS list_position,
    count(*) OVER () AS products_loaded
FROM (SELECT DISTINCT product_id FROM ({POINT_ELASTICITY}) WHERE clipped IS NOT NULL)
"""
