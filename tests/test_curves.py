"""Test demand curve fitting against a grid search of all 49,901 exponents on the raw rows."""

import tracemalloc

import numpy as np
import pytest

from pricewright.operators import curve_search
from pricewright.operators.curve_studies import category_demand_curves
from pricewright.operators.curves import fit_demand_curves, summarize_prices
from pricewright.schemas import CATEGORY_TRANSLATION, PRODUCTS
from tests.support import index_by_key, create_df, create_sales_history, values

EXPONENTS = np.arange(-50_000, -99) / 10_000
# The error has one local minimum near b = -0.2 and a lower or higher one at the most negative b.
TWO_LOCAL_MINIMA_SERIES = [
    [(1.0, 100), (1.5, 5), (1.5, 5), (30.0, units)] for units in (40, 60, 70, 75, 90)
]


def compute_errors_and_scales(points):
    price, units = np.array(points, dtype=float).T
    basis = price ** EXPONENTS[:, None]
    scales = np.maximum(0, basis @ units) / (basis**2).sum(axis=1)
    return ((units - scales[:, None] * basis) ** 2).sum(axis=1), scales


def generate_random_series(seed: int):
    rng = np.random.default_rng(seed)
    size = rng.integers(2, 12)
    sigma = rng.choice([0.002, 0.1, 0.1, 1.5])
    price = rng.uniform(5, 200) * np.exp(rng.normal(0, sigma, size))
    trend = 60 * (price / price.mean()) ** rng.uniform(-3, 0.5) if seed % 3 else 5
    return list(
        zip(
            price.tolist(), np.rint(trend + rng.normal(0, 6, size)).astype(int).tolist()
        )
    )


def test_fit_matches_exhaustive_grid_search(spark):
    series = {f"p{seed}": generate_random_series(seed) for seed in range(150)}
    series |= {
        f"valleys{n}": points for n, points in enumerate(TWO_LOCAL_MINIMA_SERIES)
    }
    curves = index_by_key(fit_demand_curves(create_sales_history(spark, **series)))
    for product, points in series.items():
        errors, scales = compute_errors_and_scales(points)
        best_index = errors.argmin()
        units = np.array(points)[:, 1]
        assert curves[product].b == EXPONENTS[best_index], product
        assert curves[product].a == pytest.approx(
            scales[best_index], rel=1e-11, abs=5e-5
        )
        r2 = 1 - errors[best_index] / (units.var() * len(units)) if units.var() else 0
        assert curves[product].r2 == pytest.approx(r2, abs=5.1e-5)


@pytest.mark.parametrize(("products", "looseness"), [(512, 1), (64, 1e12)])
def test_search_on_net_returns_uses_bounded_memory_even_without_pruning(
    spark, products, looseness
):
    sales = create_sales_history(
        spark, **{f"p{n}": [(10.0, 1), (11.0, -5)] for n in range(products)}
    )
    summary = summarize_prices(sales, ["product_id"])
    summary = summary.selectExpr("cells", f"curvature * {looseness}")
    fit_args = [column.combine_chunks() for column in summary.toArrow().columns]
    tracemalloc.start()
    fits = curve_search.fit(*fit_args)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 32 << 20
    assert {(fit["a"], fit["b"]) for fit in fits.to_pylist()} == {(0, -5)}


def test_r2_is_numerically_stable_for_large_nearly_equal_units(spark):
    points = [
        (10.0, 10**9 + 4),
        (10.0, 10**9 + 2),
        (10.01, 10**9 + 1),
        (11.0, 10**9 - 1),
    ]
    curve = fit_demand_curves(create_sales_history(spark, a=points)).first()
    assert curve.r2 == pytest.approx(
        1 - compute_errors_and_scales(points)[0].min() / 13, rel=1e-9
    )


def test_nonconvex_cases_have_two_local_minima():
    slopes = [
        np.sign(np.diff(compute_errors_and_scales(points)[0]))
        for points in TWO_LOCAL_MINIMA_SERIES
    ]
    assert all((np.diff(slope) < 0).any() for slope in slopes[1:])


def test_known_exponents_are_recovered_or_clamped_to_bounds(spark):
    true_exponents = {
        "mild": -0.5,
        "usual": -1.4,
        "steep": -3,
        "too_steep": -7,
        "rising": 1,
    }
    series = {
        name: [(price, round(1e7 * price**b)) for price in (0.8, 0.9, 1.0, 1.1, 1.3)]
        for name, b in true_exponents.items()
    }
    curves = index_by_key(fit_demand_curves(create_sales_history(spark, **series)))
    assert [curves[name].b for name in true_exponents] == [-0.5, -1.4, -3, -5, -0.01]
    assert curves["usual"].r2 == 1 and curves["usual"].a == pytest.approx(1e7)


def test_nearly_equal_prices_give_exact_exponent(spark):
    gaps = (1e-2, 1e-3, 1e-4)
    series = {
        f"steady{gap}": [(63.8912, 7), (63.8912 + gap, 7), (63.8912, 7)] for gap in gaps
    }
    assert set(
        values(fit_demand_curves(create_sales_history(spark, **series)), "b")
    ) == {-0.01}


def test_unfittable_series_use_fallback_and_degenerate_fits_are_defined(spark):
    history = create_sales_history(
        spark,
        one_price=[(10.0, 2), (10.0, 5)],
        free=[(0.0, 2), (10.0, 4)],
        no_units=[(8.0, None), (10.0, 4)],
        no_price=[(None, 2)],
        unsold=[(8.0, 0), (10.0, 0)],
        returned=[(8.0, -1), (10.0, -3)],
        steady=[(1.0, 4), (1.1, 4)],
    )
    curves = {
        name: row[1:] for name, row in index_by_key(fit_demand_curves(history)).items()
    }
    assert curves == {
        "one_price": (35, -1, 0, 10, 3.5, True),
        "free": (15, -1, 0, 5, 3, True),
        "no_units": (36, -1, 0, 9, 4, True),
        "no_price": (None, -1, 0, None, 2, True),
        "unsold": (0, -5, 1, 9, 0, False),
        "returned": (0, -5, -4, 9, -2, False),
        "steady": (4.0019, -0.01, 0, 1.05, 4, False),
    }


def test_summary_stays_small_for_high_cardinality_prices(spark):
    history = spark.range(300_000).selectExpr(
        "id AS sale_id",
        "DATE '2024-01-01' AS sale_date",
        "'hot' AS product_id",
        "80 + id / 7500 AS price",
        "bigint(rint(1e9 * pow(80 + id / 7500, -1.2345D))) AS units_sold",
    )
    (cells,) = values(summarize_prices(history, ["product_id"]), "cells")
    assert len(cells) < 3_000
    assert values(fit_demand_curves(history), "b", "r2") == [(-1.2345, 1)]


def test_shared_category_exponent_matches_exhaustive_grid_search(spark):
    series = {f"p{seed}": generate_random_series(seed) for seed in range(40)}
    products_by_category = {f"c{n}": list(series)[n::5] for n in range(5)}
    for n, points in enumerate(TWO_LOCAL_MINIMA_SERIES):
        series |= {f"v{n}": points, f"fixed{n}": [(3.0, 8), (3.0, 9)]}
        products_by_category[f"valleys{n}"] = [f"v{n}", f"fixed{n}"]
    catalog = [
        (product, name)
        for name, products in products_by_category.items()
        for product in products
    ]
    curves = index_by_key(
        category_demand_curves(
            create_sales_history(
                spark, **series, unlisted=[(4.0, 2), (4.0, 4), (0.0, 9), (5.0, None)]
            ),
            create_df(spark, PRODUCTS, catalog),
            create_df(
                spark,
                CATEGORY_TRANSLATION,
                [(name, name) for name in products_by_category],
            ),
        )
    )
    for products in products_by_category.values():
        fits = {
            product: compute_errors_and_scales(series[product]) for product in products
        }
        best_index = sum(errors for errors, _ in fits.values()).argmin()
        for product, (_, scales) in fits.items():
            assert curves[product].b == EXPONENTS[best_index]
            assert curves[product].a == pytest.approx(scales[best_index])
    assert curves["unlisted"][1:] == ("unknown", 2, pytest.approx(12), -1)
