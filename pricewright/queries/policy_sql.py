"""DuckDB SQL for the pricing policy analyses."""

from pricewright.queries.pricing_sql import (
    PRICE_CEILING,
    PRICE_FLOOR,
    MULTIPLIERS,
    PRICE_BOOK,
    PRICING_SIGNALS,
    recommendations_sql,
    price_search_sql,
)
from pricewright.queries.shared_sql import (
    DECISION_COUNTS,
    SIGNAL_COLUMNS,
    round_exact,
    weekly_demand,
)

SIGNAL_RANGE_COST = f"""
WITH book AS MATERIALIZED ({PRICE_BOOK})
SELECT {SIGNAL_COLUMNS}, count(*) AS products,
    count(*) FILTER (ranged.optimal_price != free.optimal_price) AS restrained,
    count(*) FILTER (ranged.decision = 'hold' AND free.decision != 'hold') AS forced_holds,
    sum(ranged.optimal_revenue) AS ranged_revenue, sum(free.optimal_revenue) AS free_revenue
FROM ({recommendations_sql("FROM book")}) AS ranged
JOIN ({price_search_sql("FROM book")}) AS free USING (product_id)
GROUP BY ALL
"""

_GUARDRAIL_COLUMNS = "min_margin_pct, max_discount_pct, max_increase_pct"


def _guardrail_grid_sql(source_sql: str) -> str:
    return f"""
SELECT *, unnest([5, 10, 20]) AS max_increase_pct FROM (
    SELECT *, unnest([5, 10, 15, 20]) AS max_discount_pct FROM (
        SELECT *, unnest([8, 20]) AS min_margin_pct FROM ({source_sql})))"""


_SWEPT_PRICES = price_search_sql(
    _guardrail_grid_sql(PRICE_BOOK),
    floor="greatest(cost_price * (1 + min_margin_pct / 100), price * (1 - max_discount_pct / 100))",
    ceiling="price * (1 + max_increase_pct / 100)",
)

GUARDRAIL_SWEEP = f"""
SELECT {_GUARDRAIL_COLUMNS}, {DECISION_COUNTS}, coalesce(sum(optimal_revenue), 0) AS total_revenue
FROM ({_guardrail_grid_sql("SELECT 1")}) LEFT JOIN ({_SWEPT_PRICES}) USING ({_GUARDRAIL_COLUMNS})
GROUP BY ALL
"""

SIGNAL_CALIBRATION = f"""
WITH readings AS MATERIALIZED (
    SELECT product_id, unnest(['demand', 'inventory', 'competition', 'risk']) AS signal_name,
        unnest([{SIGNAL_COLUMNS}]) AS label,
        unnest([base_demand, price_ratio, price_gap, price_elasticity]) AS reading
    FROM ({PRICING_SIGNALS})
),
all_labels AS (
    SELECT signal_name, unnest(names) AS label FROM (VALUES
        ('demand', ['high_demand', 'low_demand', 'normal_demand']),
        ('inventory', ['increase_price', 'lower_price', 'hold_price']),
        ('competition', ['lower_price', 'raise_price', 'maintain']),
        ('risk', ['high_risk', 'medium_risk', 'low_risk'])
    ) AS signals (signal_name, names)
)
SELECT signal_name, label, count(product_id) AS products,
    products / (SELECT nullif(count(DISTINCT product_id), 0) FROM readings) AS share,
    min(reading) AS min_input, median(reading) AS median_input, max(reading) AS max_input
FROM all_labels LEFT JOIN readings USING (signal_name, label)
GROUP BY signal_name, label
"""

RECOMMEND_WITH_FITTED_RISK = f"""
WITH book AS MATERIALIZED ({PRICE_BOOK})
SELECT product_id, usual.risk_signal, fitted.risk_signal AS fitted_risk_signal,
    usual.optimal_price, fitted.optimal_price AS fitted_optimal_price,
    usual.decision, fitted.decision AS fitted_decision
FROM ({recommendations_sql("FROM book")}) AS usual
JOIN ({recommendations_sql("FROM book", risk="b")}) AS fitted USING (product_id)
"""


def _weekly_profit(price: str) -> str:
    return f"(({price} - cost_price) * {weekly_demand(price)})"


PROFIT_OPTIMAL_PRICES = f"""
WITH offers AS (
    SELECT *,
        unnest([price] || [
            {round_exact("price * m")} FOR m IN {MULTIPLIERS} IF m >= lo AND m <= hi
        ]) AS offer
    FROM ({recommendations_sql(PRICE_BOOK)})
)
SELECT product_id, cost_price, current_price, optimal_price AS revenue_price,
    {round_exact("offer")} AS profit_price,
    ['decrease', 'hold', 'increase'][sign(offer - price) + 2] AS profit_decision,
    {_weekly_profit("current_price")} AS current_profit,
    {_weekly_profit("optimal_price")} AS revenue_price_profit,
    {_weekly_profit("profit_price")} AS best_profit
FROM offers
WHERE offer = price OR offer BETWEEN {PRICE_FLOOR} AND {PRICE_CEILING}
QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY {_weekly_profit("offer")} DESC, offer != price, offer) = 1
"""

_UNCONVERGED_PRODUCTS = """
SELECT product_id, cost_price, a, b, start_price, cycle_no, final_price AS price
FROM cycles WHERE NOT settled AND cycle_no < 12
"""

REPRICING_CYCLES = f"""
WITH RECURSIVE book AS MATERIALIZED ({PRICE_BOOK}),
cycles AS (
    SELECT product_id, cost_price, a, b, current_price AS start_price, 1 AS cycle_no,
        optimal_price AS final_price, optimal_revenue AS final_revenue, decision = 'hold' AS settled
    FROM ({price_search_sql("FROM book")})
    UNION ALL
    SELECT product_id, cost_price, a, b, start_price, cycle_no + 1,
        optimal_price, optimal_revenue, decision = 'hold'
    FROM ({price_search_sql(_UNCONVERGED_PRODUCTS)})
)
SELECT product_id, start_price, final_price, final_revenue,
    cycle_no - settled::INT AS moves, settled
FROM cycles
WHERE settled OR cycle_no = 12
"""
