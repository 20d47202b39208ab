"""Hand-computed cases that need a longer synthetic history: cutoffs, backtests and backfills."""

import datetime as dt
from math import log, sqrt

import pytest

from pricewright import schemas
from pricewright.jobs import backfill, load
from pricewright.operators import (
    curve_studies,
    hindsight,
    pricing,
    statistics,
    training,
)
from pricewright.operators.curves import fit_demand_curves
from pricewright.schemas import CORE_TABLES, SALES_HISTORY
from pricewright.sources.inputs import read_tables
from tests.faults import SimulatedCrash, stopped_after_commit
from tests.support import (
    assert_same_rows,
    index_by_key,
    day,
    create_df,
    make_timestamp,
    create_sales_history,
    values,
)


@pytest.fixture
def order_tables(spark):
    """``a`` and ``B`` tie on exactly 60 days; ``busy`` sells more, but on only 59."""
    items = [(f"o{n}", 1, name, 5.0) for name in ("a", "B") for n in range(60)]
    items += [
        (f"o{n}", k, "busy", 9.0 - n % 2) for n in range(59) for k in range(2 + n % 2)
    ]
    headers = [(f"o{n}", None, make_timestamp(n)) for n in range(60)]
    return create_df(spark, schemas.ORDER_ITEMS, items), create_df(
        spark, schemas.ORDER_HEADERS, headers
    )


def test_min_days_is_inclusive_and_top_n_ties_break_by_code_point(order_tables):
    assert set(values(load.build_sales_history(*order_tables), "product_id")) == {
        "a",
        "B",
    }
    top_sales = load.build_sales_history(*order_tables, top_products=1)
    assert sorted(values(top_sales)) == [
        (n + 1, day(n), "B", 1, 5.0, "no") for n in range(60)
    ]


def test_compares_load_settings_and_loads_the_selected_one(store, order_tables):
    outcome = load.choose_load_settings(
        store, *order_tables, min_days=59, top_products=2
    )
    expected = [
        (days, top_n, 3, 179, 267, 1, -1.0, False)
        for days in (1, 30)
        for top_n in (0, 30, 50)
    ]
    expected += [(60, top_n, 2, 120, 120, 0, None, False) for top_n in (0, 30, 50)]
    assert_same_rows(
        values(outcome.rows), [*expected, (59, 2, 2, 119, 207, 1, -1.0, True)]
    )
    assert outcome.report["sales_rows"] == store.read(SALES_HISTORY).count() == 119


def test_backtest_holds_out_the_last_30_percent(spark):
    points = [(10.0, 40), (20.0, 10)] * 21 + [(20.0, 13)] * 18
    backtest = curve_studies.curve_backtest(
        create_sales_history(spark, a=points, too_short=points[1:])
    )
    assert_same_rows(values(backtest), [("a", 42, 18, -2.0, False, 3.0, 12.0)])


def test_elasticity_drift_skips_quarters_that_cannot_be_fitted(spark):
    points = [
        (0, 40, 10.0),
        (1, 10, 20.0),
        (100, 9, 10.0),
        (200, 16, 10.0),
        (201, 2, 20.0),
    ]
    rows = [(n, day(n), "a", units, price, None) for n, units, price in points]
    assert sorted(
        values(curve_studies.elasticity_drift(create_df(spark, SALES_HISTORY, rows)))
    ) == [
        ("a", day(0), 2, -2.0, 1.0, None, None),
        ("a", dt.date(2024, 7, 1), 2, -3.0, 1.0, day(0), -2.0),
    ]


def test_promotion_lift_uses_non_promotion_curve_as_baseline(spark):
    points = [
        (40, 10.0, "no"),
        (10, 20.0, None),
        (200, 5.0, " YES "),
        (50, 10.0, "yes"),
    ]
    rows = [(n, day(n), "a", *point) for n, point in enumerate(points)]
    lift = curve_studies.promotion_lift(create_df(spark, SALES_HISTORY, rows))
    assert_same_rows(values(lift), [("a", 2, 15.0, 7.5, 250, 200.0, 25.0)])


def test_training_rows_require_a_full_label_window_and_inventory(spark):
    points = [(10.0, 10), (8.0, 20), *((8.0, units) for units in range(1, 8))]
    dataset = training.training_dataset(
        create_sales_history(spark, a=points, unstocked=points),
        create_df(spark, schemas.COMPETITOR_INTELLIGENCE, [(1, "a", None, 9.0, None)]),
        create_df(spark, schemas.INVENTORY_COST, [("a", 40, 1.0, None)]),
    )
    expected = [
        (1, "a", day(0), 10.0, 10, 0.0, 0.25, 1.0, 0.0, 41),
        (2, "a", day(1), 8.0, 20, -5.0, 0.375, -1.0, 0.5, 28),
    ]
    assert_same_rows(values(dataset), expected)


def test_computes_z_scores_and_correlation_matrix(spark):
    df = spark.sql(
        "VALUES (1D, 5D, 1D), (3D, 5D, 3D), (5D, 5D, 2D) AS rows(x, flat, y)"
    )
    z_scores = statistics.standardize(df, df.filter("x < 4"), ["x", "flat"])
    assert values(z_scores, "x_z", "flat_z") == [(-1, 0), (1, 0), (3, 0)]
    corr = {
        (a, b): r for a, b, r in values(statistics.correlation_matrix(df, df.columns))
    }
    assert corr["x", "y"] == corr["y", "x"] == pytest.approx(0.5)
    assert (corr["x", "x"], corr["x", "flat"], corr["flat", "flat"]) == (1, None, None)


def test_price_periods_span_dropped_days_and_count_duplicate_days_once(spark):
    points = [
        (0, 4, 10.0),
        (1, None, 99.0),
        (2, 0, 10.0),
        (2, 50, 77.0),
        (3, 1, 0.0),
        (9, 5, 8.0),
    ]
    rows = [
        (n, day(offset), "a", units, price, None)
        for n, (offset, units, price) in enumerate(points)
    ]
    sales = create_df(spark, SALES_HISTORY, [*rows, (9, day(10), "a", -1, 10.0, None)])
    assert sorted(
        values(hindsight.price_change_outcomes(sales, fit_demand_curves(sales)))
    ) == [
        ("a", day(9), 10.0, 8.0, 2, 1, 140.0, 280.0, -1.0, True, 140.0, True),
        ("a", day(10), 8.0, 10.0, 1, 1, 280.0, -70.0, -1.0, True, 280.0, False),
    ]


def test_price_change_is_supported_only_if_entire_confidence_interval_agrees(
    spark, tiny_slices
):
    def make_noisy_points(noise: int) -> list[tuple[float, int]]:
        return [
            (20.0, 10 + noise),
            (20.0, 10 - noise),
            (10.0, 40 + noise),
            (10.0, 40 - noise),
        ]

    sales = create_sales_history(
        spark,
        clear=make_noisy_points(1) * 30,
        noisy=make_noisy_points(9),
        brief=[(20.0, 10), (10.0, 40)],
        at_limit=[(20.0, 1), (20.0, 1), (10.0, 900)],
        fallback=[(20.0, 10), (10.0, 40), (0.0, None)],
    )
    price_book = pricing.build_current_price_book(
        sales, *(create_df(spark, t, []) for t in CORE_TABLES[1:])
    )
    rows = index_by_key(
        hindsight.recommendation_confidence(sales, pricing.recommend_prices(price_book))
    )
    # Weighted sum of squares of two log prices, ln 2 apart, with weights 2 * 10^2 and 2 * 40^2.
    sum_squares = 200 * 3200 / 3400 * log(2) ** 2
    std_errors = {
        "clear": sqrt(120 / (118 * 30 * sum_squares)),
        "noisy": sqrt(162 / sum_squares),
    }
    for name, std_error in std_errors.items():
        half_width = 1.96 * std_error
        assert rows[name][3:7] == pytest.approx(
            (-2, std_error, -2 - half_width, -2 + half_width)
        )
    assert {
        name: (row.std_error is not None, row.supported) for name, row in rows.items()
    } == {
        "clear": (True, True),
        "noisy": (True, False),
        "brief": (False, False),
        "at_limit": (False, False),
        "fallback": (False, None),
    }


def test_backfilled_runs_match_point_in_time_runs(spark, store, odd_dir, tiny_slices):
    sales, competitors, inventory = tables = read_tables(spark, odd_dir, *CORE_TABLES)
    history = backfill.backfill_pricing_runs(store, *tables).rows.collect()
    run_dates = hindsight.get_month_end_dates(sales)
    compared_columns = backfill.PRICING_RUNS.columns[:-1]
    for run_date in run_dates[1], run_dates[-2]:
        price_book = pricing.build_current_price_book(
            sales.filter(f"sale_date <= '{run_date}'"),
            competitors.filter(f"date(recorded_at) <= '{run_date}'"),
            inventory,
        )
        stored = [
            [row[name] for name in compared_columns]
            for row in history
            if row.run_date == run_date
        ]
        assert stored
        assert_same_rows(
            stored, values(pricing.recommend_prices(price_book), *compared_columns)
        )

    prices = {
        (run_dates.index(row.run_date), row.product_id): row.optimal_price
        for row in history
    }
    for row in history:
        previous_index = run_dates.index(row.run_date) - 1
        assert row.previous_optimal_price == prices.get(
            (previous_index, row.product_id)
        )

    months = [f"{run_dates[-1]:%Y-%m}"]
    dropped_product = max(history).product_id
    filtered_tables = (
        sales.filter(sales.product_id != dropped_product),
        competitors,
        inventory,
    )
    with stopped_after_commit(backfill.PRICING_RUNS.name), pytest.raises(
        SimulatedCrash
    ):
        backfill.backfill_pricing_runs(store, *filtered_tables, months=months)
    rerun = backfill.backfill_pricing_runs(store, *filtered_tables, months=months).rows
    assert_same_rows(
        values(rerun),
        [row for row in history if row[:2] != (run_dates[-1], dropped_product)],
    )
