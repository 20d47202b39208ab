"""DuckDB SQL for the training dataset queries. Fitted models have no SQL equivalent."""

from pricewright.queries.features_sql import MARKET_PRICES
from pricewright.queries.sales_sql import (
    FORWARD_DEMAND,
    POINT_ELASTICITY,
    ROLLING_DEMAND,
)
from pricewright.queries.shared_sql import correlation

_FEATURES = "units_sold price price_elasticity inventory_velocity price_gap demand_trend".split()
_CORRELATED = [*_FEATURES[1:], "units_sold_next_7_days"]

BUILD_TRAINING_DATASET = f"""
SELECT * FROM (
    SELECT sale_id, product_id, sale_date, price, units_sold, zero_filled AS price_elasticity,
        inventory_velocity, price - market_price AS price_gap, demand_trend, units_sold_next_7_days
    FROM sales_history
    JOIN ({POINT_ELASTICITY}) USING (sale_id, product_id, sale_date)
    JOIN ({ROLLING_DEMAND}) USING (sale_id, product_id, sale_date)
    JOIN ({FORWARD_DEMAND}) USING (sale_id, product_id, sale_date)
    LEFT JOIN ({MARKET_PRICES}) USING (product_id)
)
WHERE COLUMNS(*) IS NOT NULL
"""

PUBLISH_TRAINING_FEATURES = BUILD_TRAINING_DATASET

_SPLIT_DATASET = f"""
SELECT *,
    if(row_number() OVER (ORDER BY sale_date, sale_id) <= 7 * count(*) OVER () // 10,
        'train', 'test') AS split
FROM ({BUILD_TRAINING_DATASET})
"""

TIME_SPLIT = f"SELECT sale_id, product_id, sale_date, split FROM ({_SPLIT_DATASET})"

_Z_SCORES = ", ".join(
    f"""({name} - avg({name}) FILTER (split = 'train') OVER ())
        / coalesce(nullif(stddev_pop({name}) FILTER (split = 'train') OVER (), 0), 1) AS {name}_z"""
    for name in _FEATURES
)

STANDARDIZE_FEATURES = f"SELECT sale_id, split, {_Z_SCORES} FROM ({_SPLIT_DATASET})"

_DESCRIPTIONS = " UNION ALL ".join(f"""
SELECT '{name}' AS feature, count(x) AS row_count,
    avg(x) AS mean_value, stddev_samp(x) AS std_value,
    min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
    quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM (SELECT {name}::DOUBLE AS x FROM dataset)""" for name in _FEATURES)

FEATURE_DESCRIBE = (
    f"WITH dataset AS MATERIALIZED ({BUILD_TRAINING_DATASET}) {_DESCRIPTIONS}"
)

_CORRELATIONS = " UNION ALL ".join(
    f"SELECT '{x}' AS feature_a, '{y}' AS feature_b, {correlation(x, y)} AS correlation "
    "FROM dataset"
    for x in _CORRELATED
    for y in _CORRELATED
)

FEATURE_CORRELATION = (
    f"WITH dataset AS MATERIALIZED ({BUILD_TRAINING_DATASET}) {_CORRELATIONS}"
)
