"""Pricing run reports in DuckDB SQL."""

from pricewright.queries.pricing_sql import FULL_IMPACT, RECOMMEND_PRICES
from pricewright.queries.shared_sql import (
    CATEGORIES,
    DECISION_COUNTS,
    SIGNAL_COLUMNS,
    money_mean,
    round_scaled,
)

RECOMMENDATION_SUMMARY = f"""
SELECT count(*) AS products, {DECISION_COUNTS},
    {round_scaled(money_mean("predicted_demand"))} AS mean_predicted_demand,
    {round_scaled("avg((optimal_price - current_price) / current_price * 100)")}
        AS mean_price_change_pct
FROM ({RECOMMEND_PRICES})
"""

IMPACT_REPORT = f"""
SELECT product_id, current_price, optimal_price, price_change_pct, predicted_demand,
    old_revenue, new_revenue, revenue_change, revenue_change_pct, decision, {SIGNAL_COLUMNS},
    ['down', 'flat', 'up'][sign(price_change_pct) + 2] AS price_move,
    if(revenue_change >= 0, 'gain', 'loss') AS outcome,
    row_number() OVER (ORDER BY revenue_change DESC, product_id) AS revenue_rank,
    row_number() OVER (ORDER BY price_change_pct, product_id) AS price_rank
FROM ({FULL_IMPACT})
"""

DECISION_DISTRIBUTION = f"""
SELECT decision, count(*) AS products, count(*) / sum(count(*)) OVER () AS share
FROM ({RECOMMEND_PRICES})
GROUP BY decision
"""

REVENUE_KPIS = f"""
SELECT count(*) AS products, coalesce(sum(old_revenue), 0) AS old_revenue,
    coalesce(sum(new_revenue), 0) AS new_revenue,
    coalesce(sum(revenue_change), 0) AS revenue_change,
    sum(revenue_change) / nullif(sum(old_revenue), 0) * 100 AS lift_pct, {DECISION_COUNTS}
FROM ({FULL_IMPACT})
"""

PRODUCT_EXTREMES = f"""
WITH entries AS (
    SELECT *,
        unnest(['top_gains', 'top_losses', 'high_demand', 'low_demand']) AS list_name,
        unnest([revenue_change, revenue_change, predicted_demand, predicted_demand])
            AS metric_value,
        unnest([-1, 1, -1, 1]) AS direction
    FROM ({FULL_IMPACT})
)
SELECT list_name,
    row_number() OVER (PARTITION BY list_name ORDER BY direction * metric_value, product_id)::INT
        AS list_rank,
    product_id, metric_value, current_price, optimal_price, price_change_pct
FROM entries
QUALIFY list_rank <= 5
"""

PRODUCT_DETAIL = f"""
SELECT product_id, current_price, optimal_price, price_change_pct, predicted_demand,
    optimal_revenue, revenue_change, revenue_change_pct, {SIGNAL_COLUMNS}, a, b, r2, is_fallback
FROM ({FULL_IMPACT})
"""

CATEGORY_REVENUE_IMPACT = f"""
SELECT coalesce(category, 'unknown') AS category, count(*) AS products, {DECISION_COUNTS},
    sum(old_revenue) AS old_revenue, sum(new_revenue) AS new_revenue,
    sum(revenue_change) / nullif(sum(old_revenue), 0) * 100 AS lift_pct, avg(b) AS mean_b,
    first(product_id ORDER BY revenue_change DESC, product_id) AS top_product_id
FROM ({FULL_IMPACT}) LEFT JOIN ({CATEGORIES}) USING (product_id)
GROUP BY 1
"""

MARGIN_IMPACT = f"""
SELECT product_id, cost_price, current_price, optimal_price, decision,
    (current_price - cost_price) * old_revenue / current_price AS old_profit,
    (optimal_price - cost_price) * predicted_demand AS new_profit,
    optimal_price < cost_price * 1.08::DOUBLE AS below_margin
FROM ({FULL_IMPACT})
"""

STOCKOUT_RISK = f"""
SELECT product_id, decision, optimal_price, predicted_demand, current_stock,
    predicted_demand - greatest(current_stock, 0) AS short_units,
    short_units * optimal_price AS revenue_at_risk
FROM ({RECOMMEND_PRICES}) JOIN inventory_cost USING (product_id)
WHERE predicted_demand > current_stock AND predicted_demand > 0
"""
