import random
from fractions import Fraction

import numpy as np
import pytest

from pricewright.functions import numeric
from pricewright.functions.expressions import (
    with_expr_columns,
    to_aliased_columns,
    string,
)
from pricewright.plans.staging import create_local_dataframe
from pricewright.policy import STANDARD_POLICY
from pricewright.schemas import DOUBLE, LONG, columns
from tests.support import values


def numbers(spark, items):
    return create_local_dataframe(spark, [(item,) for item in items], columns(x=DOUBLE))


def test_rounding_matches_python_and_numpy_for_every_candidate_price(spark):
    multipliers_sql = ", ".join(f"{m}D" for m in STANDARD_POLICY.multipliers)
    prices = spark.range(-500, 20_000).selectExpr(
        "id", f"explode(array({multipliers_sql})) AS m"
    )
    df = with_expr_columns(prices, x="id / 100 * m").select(
        "x",
        *to_aliased_columns(
            exact=numeric.round_exact("x"), scaled=numeric.round_scaled("x")
        ),
    )
    x, exact, scaled = df.toArrow().to_pydict().values()
    assert exact == [round(value, 2) for value in x]
    assert scaled == np.round(x, 2).tolist()
    assert exact != scaled


def test_exact_rounding_to_four_digits_handles_ties_and_extremes(spark):
    items = [(n + 0.5) / 10_000 for n in range(0, 10**9, 999_983)]
    items += [0.03125, 1e-300, 123456789.12345]
    rounded = with_expr_columns(
        numbers(spark, [*items, None]), y=numeric.round_exact("x", 4)
    )
    assert values(rounded, "y") == [*(round(item, 4) for item in items), None]


def test_clip_preserves_null(spark):
    clipped = with_expr_columns(
        numbers(spark, [-11.0, 3.0, 11.0, None]), y=numeric.clip("x", "-10D", "10D")
    )
    assert values(clipped, "y") == [-10, 3, 10, None]


def test_money_mean_returns_nearest_double_to_exact_mean(spark):
    rng = random.Random(1)
    cents = {
        group: [rng.randrange(-500, 90_000) for _ in range(group + 1)]
        for group in range(200)
    }
    rows = [
        (group, amount / 100) for group, amounts in cents.items() for amount in amounts
    ]
    df = create_local_dataframe(
        spark, [*rows, (0, None), (-1, None)], columns(id=LONG, x=DOUBLE)
    )
    means = dict(
        df.repartition(5)
        .groupBy("id")
        .agg(*to_aliased_columns(m=numeric.money_mean("x")))
        .collect()
    )
    exact_means = {
        group: float(Fraction(sum(c), 100 * len(c))) for group, c in cents.items()
    }
    assert means == exact_means | {-1: None}


def test_correlation_with_constant_is_null(spark):
    df = with_expr_columns(
        numbers(spark, [1.0, 2.0, 4.0]), flat="0.1D", falling="7 - 2 * x"
    )
    correlations = df.selectExpr(
        numeric.correlation("x", "flat"), numeric.correlation("x", "falling")
    )
    assert values(correlations) == [(None, pytest.approx(-1))]


def test_string_literals_escape_quotes_and_backslashes(spark):
    text = 'it\'s \\d+ "quoted"'
    assert values(spark.range(1).selectExpr(string(text))) == [(text,)]
