"""DuckDB SQL for the demand curve queries."""

from pricewright.queries.features_sql import PRICING_FEATURES
from pricewright.queries.shared_sql import (
    CATEGORIES,
    DATED_SALES,
    SERIES_WINDOW,
    money_mean,
    round_exact,
)


def _best_exponents_sql(sales: str, exponent_keys: str, scale_keys: str) -> str:
    """Build SQL to fit ``b`` per ``exponent_keys`` group, with one scale per ``scale_keys`` group.

    Uses a coarse-to-fine grid search: steps of 0.01, then 0.0001 around the best coarse value.
    """

    def best_step_sql(steps: str) -> str:
        return f"""
        SELECT {exponent_keys}, first(step ORDER BY gain DESC, step) AS step FROM (
            SELECT {exponent_keys}, step, sum(gain) AS gain FROM (
                SELECT {scale_keys}, step, pow(greatest(0, sum(units * pow(price, step / 10000))), 2)
                    / sum(n * pow(price, step / 5000)) AS gain
                FROM (SELECT *, unnest({steps}) AS step FROM probes) GROUP BY {scale_keys}, step
            ) GROUP BY {exponent_keys}, step
        ) GROUP BY {exponent_keys}"""

    fine_steps = (
        "generate_series(greatest(rough - 100, -50000), least(rough + 100, -100))"
    )
    return f"""
    WITH price_points AS MATERIALIZED (
        SELECT {scale_keys}, price, count(*) AS n, sum(units_sold::DOUBLE) AS units
        FROM {sales} WHERE price > 0 GROUP BY {scale_keys}, price
    ),
    coarse AS (
        WITH probes AS (FROM price_points) {best_step_sql("generate_series(-50000, -100, 100)")}
    ),
    fine AS (
        WITH probes AS (
            SELECT price_points.*, step AS rough FROM price_points JOIN coarse USING ({exponent_keys})
        ) {best_step_sql(fine_steps)}
    )
    SELECT {exponent_keys}, step / 10000 AS exponent FROM fine"""


_SCALE = "greatest(0, sum(units_sold * pow(price, exponent))) / sum(pow(price, 2 * exponent))"


def fit_curves_sql(sales: str, keys: str = "product_id") -> str:
    return f"""
WITH fit_rows AS MATERIALIZED ({sales}),
totals AS (
    SELECT {keys}, {money_mean("price")} AS mean_price, avg(units_sold::DOUBLE) AS mean_units,
        var_pop(units_sold) * count(*) AS sst,
        bool_or(price IS NULL OR units_sold IS NULL OR price <= 0) OR min(price) = max(price)
            AS is_fallback
    FROM fit_rows GROUP BY {keys}
),
fittable AS MATERIALIZED (SELECT * FROM fit_rows JOIN totals USING ({keys}) WHERE NOT is_fallback),
scales AS (
    SELECT {keys}, exponent, {_SCALE} AS scale
    FROM fittable JOIN ({_best_exponents_sql("fittable", keys, keys)}) USING ({keys})
    GROUP BY {keys}, exponent
),
fits AS (
    SELECT {keys}, exponent, scale, sum(pow(units_sold - scale * pow(price, exponent), 2)) AS sse
    FROM fittable JOIN scales USING ({keys}) GROUP BY {keys}, exponent, scale
)
SELECT {keys},
    if(is_fallback, mean_units * mean_price, {round_exact("scale", 4)}) AS a,
    if(is_fallback, -1, exponent) AS b,
    if(is_fallback, 0, {round_exact("if(sst = 0, (sse = 0)::INT, 1 - sse / sst)", 4)}) AS r2,
    if(is_fallback, mean_price, {round_exact("mean_price", 4)}) AS avg_price,
    if(is_fallback, mean_units, {round_exact("mean_units", 4)}) AS base_demand,
    is_fallback
FROM totals LEFT JOIN fits USING ({keys})
"""


FIT_DEMAND_CURVES = fit_curves_sql(DATED_SALES)

CURVE_FIT_SUMMARY = f"""
SELECT count(*) AS products_fitted, count(*) FILTER (is_fallback) AS failed_fits,
    avg(r2) AS mean_r2, min(r2) AS min_r2, max(r2) AS max_r2,
    avg(b) AS mean_b, min(b) AS min_b, max(b) AS max_b
FROM ({FIT_DEMAND_CURVES})
"""

RETRAIN_DEMAND_MODEL = f"""
SELECT curves.*, count(sale_id) AS feature_rows, max(sale_date) AS last_feature_date
FROM ({FIT_DEMAND_CURVES}) AS curves LEFT JOIN ({PRICING_FEATURES}) USING (product_id)
GROUP BY ALL
"""

PREDICT_DEMAND = f"""
SELECT request_id, product_id, current_price AS price, a IS NOT NULL AS has_curve,
    greatest(0, a * pow(current_price, b)) AS daily_demand, 7 * daily_demand AS weekly_demand
FROM (SELECT DISTINCT * FROM quote_requests WHERE current_price >= 0.01::DOUBLE)
LEFT JOIN ({FIT_DEMAND_CURVES}) USING (product_id)
"""

_USABLE_SALES = f"{DATED_SALES} AND units_sold IS NOT NULL AND price > 0"

CURVE_BACKTEST = f"""
WITH halves AS MATERIALIZED (
    SELECT *, row_number() OVER ({SERIES_WINDOW}) <= 7 * count(*) OVER product // 10 AS is_train
    FROM ({_USABLE_SALES})
    WINDOW product AS (PARTITION BY product_id)
    QUALIFY count(DISTINCT sale_date) OVER product >= 60
),
trained AS (
    SELECT product_id, count(*) AS train_rows, avg(units_sold) AS train_mean
    FROM halves WHERE is_train GROUP BY product_id
)
SELECT product_id, train_rows, count(*) AS test_rows, b, is_fallback,
    avg(abs(units_sold - greatest(0, a * pow(price, b)))) AS mae,
    avg(abs(units_sold - train_mean)) AS baseline_mae
FROM halves
JOIN trained USING (product_id)
JOIN ({fit_curves_sql("SELECT * FROM halves WHERE is_train")}) USING (product_id)
WHERE NOT is_train
GROUP BY ALL
"""

ELASTICITY_DRIFT = f"""
WITH quarters AS (
    SELECT *, date_trunc('quarter', sale_date)::DATE AS quarter_start FROM ({DATED_SALES})
),
sizes AS (SELECT product_id, quarter_start, count(*) AS sales_rows FROM quarters GROUP BY ALL)
SELECT product_id, quarter_start, sales_rows, b, r2,
    lag(quarter_start) OVER by_quarter AS previous_quarter, lag(b) OVER by_quarter AS previous_b
FROM sizes
JOIN ({fit_curves_sql("FROM quarters", "product_id, quarter_start")}) USING (product_id, quarter_start)
WHERE NOT is_fallback
WINDOW by_quarter AS (PARTITION BY product_id ORDER BY quarter_start)
"""

PROMOTION_LIFT = f"""
WITH marked AS (
    SELECT *, coalesce(lower(trim(promotion_status)) = 'yes', false) AS is_promoted
    FROM ({_USABLE_SALES})
)
SELECT product_id, count(*) AS promoted_rows, avg_price AS regular_price,
    avg(price) AS promoted_price, sum(units_sold)::BIGINT AS promoted_units,
    sum(a * pow(price, b)) AS expected_units,
    (promoted_units / nullif(expected_units, 0) - 1) * 100 AS lift_pct
FROM marked JOIN ({fit_curves_sql("FROM marked WHERE NOT is_promoted")}) USING (product_id)
WHERE is_promoted AND NOT is_fallback
GROUP BY product_id, avg_price
"""

CATEGORY_DEMAND_CURVES = f"""
WITH labelled AS MATERIALIZED (
    SELECT product_id, coalesce(category, 'unknown') AS category, price, units_sold,
        count(DISTINCT price) OVER (PARTITION BY product_id) > 1 AS varies
    FROM ({_USABLE_SALES}) LEFT JOIN ({CATEGORIES}) USING (product_id)
),
informative AS (SELECT * FROM labelled QUALIFY bool_or(varies) OVER (PARTITION BY category)),
stepped AS (
    SELECT labelled.*, coalesce(exponent, -1) AS exponent
    FROM labelled
    LEFT JOIN ({_best_exponents_sql("informative", "category", "category, product_id")})
        USING (category)
)
SELECT product_id, category, count(*) AS sales_rows, {_SCALE} AS a, exponent AS b
FROM stepped
GROUP BY product_id, category, exponent
"""
