import random
from dataclasses import replace
from itertools import product

import pytest

from pricewright.operators import pricing, quotes
from pricewright.plans.staging import create_local_dataframe
from pricewright.policy import STANDARD_POLICY, Rule
from pricewright.queries.reports import product_detail
from pricewright.schemas import DOUBLE, QUOTE_REQUESTS, STRING, columns
from tests.support import index_by_key, create_df, get_physical_plan, settings, values

# A product for which no signal restricts the price range.
BASELINE_PRICING_INPUTS = {
    "price": 100.0,
    "cost_price": 50.0,
    "a": 100_000.0,
    "b": -2.0,
    "base_demand": 70.0,
    "price_ratio": 1.0,
    "price_gap": 0.0,
    "price_elasticity": 0.0,
}


def create_price_book(spark, cases):
    rows = [
        (str(index), *(BASELINE_PRICING_INPUTS | case).values())
        for index, case in enumerate(cases)
    ]
    return create_local_dataframe(
        spark,
        rows,
        columns(product_id=STRING, **dict.fromkeys(BASELINE_PRICING_INPUTS, DOUBLE)),
    )


@pytest.mark.parametrize(
    ("source", "column", "inputs_by_label"),
    [
        (
            "base_demand",
            "demand_signal",
            {
                "low_demand": [54.99],
                "normal_demand": [55, 90, None],
                "high_demand": [90.01],
            },
        ),
        (
            "price_ratio",
            "inventory_signal",
            {
                "increase_price": [0.4],
                "hold_price": [0.93, 1.07, None],
                "lower_price": [1.08],
            },
        ),
        (
            "price_gap",
            "competition_signal",
            {"raise_price": [-4], "maintain": [-3, 3, None], "lower_price": [3.01]},
        ),
        (
            "price_elasticity",
            "risk_signal",
            {
                "high_risk": [-1.51],
                "medium_risk": [-1.5, -1],
                "low_risk": [-0.8, 2, None],
            },
        ),
    ],
)
def test_signal_thresholds_are_exclusive_and_null_uses_default(
    spark, source, column, inputs_by_label
):
    cases = [
        (value, label) for label, inputs in inputs_by_label.items() for value in inputs
    ]
    price_book = create_price_book(spark, [{source: value} for value, _ in cases])
    assert values(pricing.with_signals(price_book), source, column) == cases


def test_every_signal_combination_allows_the_current_price(spark):
    signal_columns = STANDARD_POLICY.signal_columns
    combinations = list(product(*(signal.labels for signal in STANDARD_POLICY.signals)))
    signals = create_local_dataframe(
        spark, combinations, columns(**dict.fromkeys(signal_columns, STRING))
    )
    ranges = {
        row[:4]: row[4:] for row in values(pricing.with_multiplier_range(signals))
    }
    assert len(ranges) == 81 and all(lo < 1 <= hi for lo, hi in ranges.values())
    assert ranges["normal_demand", "hold_price", "maintain", "low_risk"] == (0.80, 1.20)
    assert ranges["low_demand", "hold_price", "maintain", "medium_risk"] == (0.85, 1.05)
    assert ranges["high_demand", "lower_price", "raise_price", "high_risk"] == (
        0.95,
        1.00,
    )


@pytest.mark.parametrize(
    ("limits", "expected"),
    [
        ((1.10, 1.00), (0.97, 1.03, 100, "hold")),
        ((1.01, 1.04), (1.01, 1.04, 100, "hold")),
    ],
    ids=["conflicting limits", "no multiplier in range"],
)
def test_holds_price_when_custom_limits_exclude_all_candidates(spark, limits, expected):
    policy = STANDARD_POLICY.with_signal(
        "demand", rules=(Rule("any", ">", 0, *limits),)
    )
    priced = pricing.recommend_prices(create_price_book(spark, [{}]), policy)
    assert values(priced, "lo", "hi", "optimal_price", "decision") == [expected]


@pytest.mark.parametrize(
    ("case", "expected"),
    [
        pytest.param({}, (90, "decrease"), id="discount limit"),
        pytest.param({"b": -0.5}, (120, "increase"), id="ceiling"),
        pytest.param(
            {"b": -0.5, "base_demand": 5}, (105, "increase"), id="signal range"
        ),
        pytest.param({"cost_price": 86}, (95, "decrease"), id="margin floor"),
        pytest.param({"cost_price": 105}, (100, "hold"), id="may stay below cost"),
        pytest.param({"b": -1}, (100, "hold"), id="flat revenue"),
        pytest.param({"a": None, "b": None}, (100, "hold"), id="no curve"),
        pytest.param(
            {"price": 54.27, "cost_price": 30},
            (51.56, "decrease"),
            id="cut rounds down",
        ),
        pytest.param(
            {"price": 101.1, "price_gap": -4}, (96.04, "decrease"), id="binary rounding"
        ),
    ],
)
def test_recommended_price(spark, case, expected):
    priced = pricing.recommend_prices(create_price_book(spark, [case]))
    assert values(priced, "optimal_price", "decision") == [expected]


def test_revenue_impact_uses_rounded_recommendation_values(spark):
    price_book = create_price_book(
        spark, [{}, {"a": None, "b": None}, {"price": 0.009}]
    )
    impact = pricing.with_revenue_impact(pricing.recommend_prices(price_book))
    compared_columns = "predicted_demand optimal_revenue old_revenue new_revenue revenue_change_pct".split()
    assert values(impact, *compared_columns) == [
        pytest.approx((86.42, 7777.78, 7000, 7777.8, 11.11)),
        (0, 0, 49_000, 0, -100),
    ]


@pytest.mark.parametrize(
    "policy",
    [STANDARD_POLICY, replace(STANDARD_POLICY, max_discount=0.2, min_margin=0.3)],
)
def test_price_optimizer_matches_brute_force_search(spark, policy):
    rng = random.Random(5)
    cases = []
    for _ in range(2_000):
        price = round(rng.uniform(0.02, 400), rng.choice([2, 2, 4]))
        cost, b = price * rng.uniform(0.3, 1.2), round(rng.uniform(-3, -0.01), 4)
        cases.append({"price": price, "cost_price": cost, "b": b})

    def find_optimal_price(price, cost_price, b):
        min_price = max(
            cost_price * (1 + policy.min_margin), price * (1 - policy.max_discount)
        )
        candidates = (round(price * multiplier, 2) for multiplier in policy.multipliers)
        allowed = [
            candidate
            for candidate in candidates
            if min_price <= candidate <= price * (1 + policy.max_increase)
        ]
        return round(
            max([price, *allowed], key=lambda candidate: candidate ** (1 + b)), 2
        )

    actual = values(
        pricing.optimize_prices(create_price_book(spark, cases), policy),
        "optimal_price",
    )
    assert actual == [find_optimal_price(**case) for case in cases]


def test_returns_one_quote_or_error_status_per_request(spark):
    request_params = [
        ("0", None),
        ("0", 0.0),
        ("0", 55.0),
        ("0", -1.0),
        ("1", 9.0),
        ("0 ", 9.0),
        (None, None),
    ]
    rows = [
        (request_id, None, *params) for request_id, params in enumerate(request_params)
    ]
    requests = create_df(spark, QUOTE_REQUESTS, rows * 2)
    responses = quotes.quote_prices(
        requests, create_price_book(spark, [{}, {"a": None}])
    ).orderBy("request_id")
    assert values(
        responses, "status", "optimal_price", "price_change_pct", "elasticity"
    ) == [
        ("ok", 90, -10, -2),
        ("ok", 90, -10, -2),
        ("ok", 55, 0, -2),
        ("invalid_price", None, None, None),
        ("no_curve", None, None, None),
        ("not_found", None, None, None),
        ("not_found", None, None, None),
    ]


def test_product_filter_is_pushed_down_to_every_scan(spark, odd_dir):
    all_products = index_by_key(product_detail(spark, odd_dir))
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        filtered = product_detail(spark, odd_dir, ["p08", "p09", "no such product"])
        scans = [
            line
            for line in get_physical_plan(filtered).splitlines()
            if "FileScan" in line
        ]
    assert scans and all("In(product_id" in scan for scan in scans)
    for product_id, row in index_by_key(filtered).items():
        assert tuple(row) == pytest.approx(tuple(all_products[product_id]))
    assert filtered.count() == 2
