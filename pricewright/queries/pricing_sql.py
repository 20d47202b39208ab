"""Price optimization queries in DuckDB SQL."""

from pricewright.queries.curves_sql import FIT_DEMAND_CURVES
from pricewright.queries.features_sql import LATEST_SNAPSHOT
from pricewright.queries.loads_sql import LOAD_MARKET_TABLES
from pricewright.queries.shared_sql import (
    SIGNAL_COLUMNS,
    round_exact,
    round_scaled,
    weekly_demand,
)

MULTIPLIERS = "[0.80, 0.85, 0.90, 0.95, 1.00, 1.05, 1.10, 1.15, 1.20]::DOUBLE[]"
PRICE_FLOOR = "greatest(cost_price * 1.08::DOUBLE, price * 0.9::DOUBLE)"
PRICE_CEILING = "price * 1.2::DOUBLE"
IS_PRICEABLE = "price >= 0.01::DOUBLE"
RESULT_COLUMNS = (
    "current_price, optimal_price, predicted_demand, optimal_revenue, decision"
)


def signals_sql(source_sql: str, risk: str = "price_elasticity") -> str:
    return f"""
SELECT *,
    CASE WHEN base_demand > 90 THEN 'high_demand' WHEN base_demand < 55 THEN 'low_demand'
        ELSE 'normal_demand' END AS demand_signal,
    CASE WHEN price_ratio < 0.93::DOUBLE THEN 'increase_price'
        WHEN price_ratio > 1.07::DOUBLE THEN 'lower_price'
        ELSE 'hold_price' END AS inventory_signal,
    CASE WHEN price_gap > 3 THEN 'lower_price' WHEN price_gap < -3 THEN 'raise_price'
        ELSE 'maintain' END AS competition_signal,
    CASE WHEN {risk} < -1.5::DOUBLE THEN 'high_risk' WHEN {risk} < -0.8::DOUBLE THEN 'medium_risk'
        ELSE 'low_risk' END AS risk_signal,
    CASE WHEN demand_signal = 'high_demand' OR inventory_signal = 'increase_price'
            OR competition_signal = 'raise_price' THEN 0.95
        WHEN risk_signal = 'high_risk' THEN 0.90 WHEN risk_signal = 'medium_risk' THEN 0.85
        ELSE 0.80 END::DOUBLE AS lo,
    CASE WHEN 'lower_price' IN (inventory_signal, competition_signal) THEN 1.00
        WHEN demand_signal = 'low_demand' THEN 1.05
        WHEN risk_signal = 'high_risk' THEN 1.10 WHEN risk_signal = 'medium_risk' THEN 1.15
        ELSE 1.20 END::DOUBLE AS hi
FROM ({source_sql})
"""


def price_search_sql(
    source_sql: str,
    multiplier_filter: str = "true",
    floor: str = PRICE_FLOOR,
    ceiling: str = PRICE_CEILING,
) -> str:
    """Build SQL that selects the revenue-maximizing price.

    The current price is compared with every feasible candidate. Ties go to the current price,
    then to the lowest price.
    """
    return f"""
SELECT * EXCLUDE (candidates, offers, winner),
    {round_exact("price")} AS current_price, {round_exact("winner")} AS optimal_price,
    {round_exact(weekly_demand("winner"))} AS predicted_demand,
    {round_exact("winner * " + weekly_demand("winner"))} AS optimal_revenue,
    CASE WHEN winner > price THEN 'increase' WHEN winner < price THEN 'decrease' ELSE 'hold' END
        AS decision
FROM (
    SELECT *,
        [{round_exact("price * m")} FOR m IN {MULTIPLIERS} IF {multiplier_filter}] AS candidates,
        [price] || [c FOR c IN candidates IF c >= {floor} AND c <= {ceiling}] AS offers,
        list_min([
            {{'loss': -greatest(0, a * pow(p, 1 + b)), 'moves': p != price, 'offer': p}}
            FOR p IN offers
        ]).offer AS winner
    FROM ({source_sql}) WHERE {IS_PRICEABLE}
)
"""


def price_book_sql(curves_sql: str = FIT_DEMAND_CURVES) -> str:
    return f"""
SELECT snapshot.*, a, b, r2, is_fallback
FROM ({LATEST_SNAPSHOT}) AS snapshot LEFT JOIN ({curves_sql}) USING (product_id)
"""


def recommendations_sql(book_sql: str, risk: str = "price_elasticity") -> str:
    return price_search_sql(signals_sql(book_sql, risk), "m >= lo AND m <= hi")


def revenue_impact_sql(book_sql: str) -> str:
    return f"""
SELECT *, a IS NOT NULL AS has_curve,
    if(has_curve, current_price * {weekly_demand("current_price")}, current_price * base_demand * 7)
        AS old_revenue,
    optimal_price * predicted_demand AS new_revenue,
    new_revenue - old_revenue AS revenue_change,
    {round_scaled("revenue_change / if(old_revenue = 0, 1, old_revenue) * 100")}
        AS revenue_change_pct,
    {round_scaled("(optimal_price - current_price) / current_price * 100")} AS price_change_pct
FROM ({recommendations_sql(book_sql)})
"""


def quotes_sql(requests_sql: str) -> str:
    return f"""
WITH asked AS MATERIALIZED (
    SELECT request_id, product_id, book.price IS NOT NULL AS is_known, cost_price, a, b,
        coalesce(nullif(current_price, 0), book.price) AS price
    FROM ({requests_sql}) LEFT JOIN ({price_book_sql()}) AS book USING (product_id)
),
answers AS ({price_search_sql("FROM asked WHERE is_known")})
SELECT request_id, asked.product_id,
    CASE WHEN NOT asked.is_known THEN 'not_found' WHEN decision IS NULL THEN 'invalid_price'
        ELSE 'ok' END AS status,
    {RESULT_COLUMNS},
    {round_exact("(optimal_price - answers.price) / answers.price * 100")} AS price_change_pct,
    answers.b AS elasticity
FROM asked LEFT JOIN answers USING (request_id)
"""


PRICE_BOOK = price_book_sql()
FULL_IMPACT = revenue_impact_sql(PRICE_BOOK)

PRICING_SIGNALS = f"""
SELECT product_id, base_demand, price_ratio, price_gap, price_elasticity, {SIGNAL_COLUMNS}, lo, hi
FROM ({signals_sql(LATEST_SNAPSHOT)})
"""


def _price_candidates_sql(source_sql: str) -> str:
    return f"""
SELECT *, {round_exact("price * multiplier")} AS candidate_price FROM (
    SELECT *, unnest(generate_series(1, 9))::INT AS step_no, unnest({MULTIPLIERS}) AS multiplier
    FROM ({source_sql}) WHERE {IS_PRICEABLE}
)"""


PRICE_GUARDRAILS = f"""
SELECT product_id, step_no, multiplier, price, candidate_price,
    {PRICE_FLOOR} AS floor_price, {PRICE_CEILING} AS ceiling_price,
    candidate_price BETWEEN floor_price AND ceiling_price AS feasible,
    price < floor_price AS below_floor
FROM ({_price_candidates_sql(LATEST_SNAPSHOT)})
"""

PRICE_LADDER = f"""
SELECT product_id, step_no, multiplier, candidate_price,
    {weekly_demand("candidate_price")} AS weekly_demand,
    candidate_price * weekly_demand AS weekly_revenue
FROM ({_price_candidates_sql(PRICE_BOOK)})
"""

OPTIMIZE_PRICES = (
    f"SELECT product_id, {RESULT_COLUMNS} FROM ({price_search_sql(PRICE_BOOK)})"
)

RECOMMEND_PRICES = f"SELECT product_id, {RESULT_COLUMNS}, {SIGNAL_COLUMNS} FROM ({recommendations_sql(PRICE_BOOK)})"

REVENUE_IMPACT = f"""
SELECT product_id, {RESULT_COLUMNS}, {SIGNAL_COLUMNS}, base_demand,
    old_revenue, new_revenue, revenue_change, revenue_change_pct, price_change_pct
FROM ({FULL_IMPACT})
"""

_ASSUMED_COST_PRICE_BOOK = (
    f"SELECT * REPLACE (0.6::DOUBLE * price AS cost_price) FROM ({PRICE_BOOK})"
)

RECOMMEND_WITHOUT_COST = f"""
SELECT product_id, {RESULT_COLUMNS}, cost_price FROM ({recommendations_sql(_ASSUMED_COST_PRICE_BOOK)})
"""

DEMAND_CURVE_POINTS = f"""
WITH points AS (
    SELECT product_id, a, b, point_no,
        CASE point_no WHEN 200 THEN 'current' WHEN 201 THEN 'optimal'
            ELSE 'curve' END AS point_kind,
        CASE point_no WHEN 200 THEN current_price WHEN 201 THEN optimal_price
            ELSE current_price * (0.7::DOUBLE + 0.6::DOUBLE * point_no / 199) END AS price
    FROM (SELECT *, unnest(range(202))::INT AS point_no FROM ({recommendations_sql(PRICE_BOOK)}))
)
SELECT product_id, point_no, point_kind, price,
    {weekly_demand("price")} AS weekly_demand, price * weekly_demand AS weekly_revenue
FROM points
"""

QUOTE_PRICES = quotes_sql("SELECT DISTINCT * FROM quote_requests")

REPRICE_FROM_ORDERS = f"""
WITH sales_history AS MATERIALIZED ({LOAD_MARKET_TABLES})
SELECT product_id, sales_days, b, is_fallback, current_price, optimal_price, predicted_demand,
    decision, old_revenue, new_revenue, revenue_change
FROM ({FULL_IMPACT})
JOIN (SELECT product_id, count(*) AS sales_days FROM sales_history GROUP BY 1) USING (product_id)
"""
