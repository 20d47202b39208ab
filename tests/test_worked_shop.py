"""Query tests on a synthetic shop dataset that is small enough to verify by hand.

Daily demand is 1,440,000 / price² for ``elastic`` and 200 / √price for ``staple``. ``murky`` has a
null price, so it uses the fallback curve 90 / price. ``fixed`` has no price changes, and ``unsold``
appears only in the catalog.
"""

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import product
from math import sqrt

import pytest

from pricewright import schemas
from pricewright.queries import all_queries
from tests.odd_shop import write_empty_shop
from tests.support import assert_same_rows, day, make_timestamp, values, write_table

TABLES = {
    schemas.SALES_HISTORY: [
        (1, day(0), "elastic", 100, 120.0, "no"),
        (2, day(1), "elastic", 144, 100.0, "no"),
        (3, day(0), "staple", 40, 25.0, "no"),
        (4, day(1), "staple", 50, 16.0, "no"),
        (5, day(0), "murky", 8, 10.0, "no"),
        (6, day(1), "murky", 4, 20.0, "no"),
        (7, day(4), "murky", 6, None, "no"),
        (8, day(0), "fixed", 3, 5.0, "no"),
        (9, day(0), "fixed", 3, 5.0, "no"),
        (10, None, "fixed", -1, 0.0, None),
    ],
    schemas.COMPETITOR_INTELLIGENCE: [
        (1, "elastic", "x", 90.0, make_timestamp(0)),
        (2, "elastic", "y", 96.0, make_timestamp(2.5)),
        (3, "murky", "x", None, make_timestamp(1)),
    ],
    schemas.INVENTORY_COST: [("elastic", 1000, 74.0, 1000), ("murky", -2, 19.5, None)],
    schemas.PRODUCTS: [
        ("elastic", "casa"),
        ("staple", "lar"),
        ("murky", "CASA"),
        ("unsold", None),
    ],
    schemas.CATEGORY_TRANSLATION: [("casa", "home"), ("lar", "home")],
    schemas.QUOTE_REQUESTS: [
        (1, make_timestamp(5), "elastic", 60.0),
        (1, make_timestamp(5), "elastic", 60.0),
        (2, make_timestamp(5), "Elastic", 60.0),
        (3, make_timestamp(5), "staple", None),
    ],
    schemas.ORDER_HEADERS: [
        ("o1", "canceled", make_timestamp(0.9)),
        ("o2", None, None),
    ],
    schemas.ORDER_ITEMS: [
        ("o1", 1, "staple", 4.0),
        ("o2", 1, "staple", 8.0),
        ("o1", 2, "murky", 30.0),
        ("o1", 3, "elastic", 50.0),
        ("o1", 4, "unlisted", 1.0),
        ("headless", 1, "staple", 9.0),
    ],
}

ELASTIC_LABELS = ("high_demand", "increase_price", "lower_price", "high_risk")
STAPLE_LABELS = ("low_demand", "increase_price", "maintain", "low_risk")
MURKY_LABELS = ("low_demand", "lower_price", "maintain", "low_risk")
PRICE_STEPS = list(enumerate((0.8, 0.85, 0.9, 0.95, 1.0, 1.05, 1.1, 1.15, 1.2), 1))
WEEKLY_UNITS = {
    "elastic": lambda price: 7 * 1_440_000 / price**2,
    "staple": lambda price: 7 * 200 / sqrt(price),
    "murky": lambda price: 7 * 90 / price,
}
# Current and recommended prices. The signals limit both price changes to a single 5% step.
PRICES = {"elastic": (100.0, 95.0), "staple": (16.0, 16.8), "murky": (20.0, 20.0)}
DEMAND = {"elastic": 1116.9, "staple": 341.57, "murky": 31.5}
BASELINE_REVENUE = {"elastic": 100_800.0, "staple": 5600.0, "murky": 630.0}
REVENUE_GAIN = {"elastic": 5305.5, "staple": 138.376, "murky": 0.0}
CHANGE_PCT = {"elastic": -5.0, "staple": 5.0, "murky": 0.0}
PRICE_FLOORS = {"elastic": 90.0, "staple": 14.4, "murky": 21.06}
FEATURES = [
    (2, "elastic", day(1), 74.0, 100.0, 110.0, 122.0, 100 / 110, -2.64, 7.0),
    (4, "staple", day(1), 9.6, 16.0, 20.5, 45.0, 16 / 20.5, -0.25 / 0.36, 0.0),
    (6, "murky", day(1), 19.5, 20.0, 15.0, 6.0, 20 / 15, -0.5, 0.0),
]


def revenue(product_id: str, price: float) -> float:
    return round(price * WEEKLY_UNITS[product_id](price), 2)


def evaluate_demand_curve(product_id: str, price: float) -> tuple[float, float, float]:
    return (
        price,
        WEEKLY_UNITS[product_id](price),
        price * WEEKLY_UNITS[product_id](price),
    )


def highest_step(price: float, _: int) -> float:
    return max(
        candidate
        for _, multiplier in PRICE_STEPS
        if (candidate := round(price * multiplier, 2)) <= price * 1.2
    )


def extremes(
    ranking_name: str, metric_by_product: dict, product_order: str
) -> list[tuple]:
    ranked = enumerate(product_order.split(), 1)
    return [
        (ranking_name, rank, p, metric_by_product[p], *PRICES[p], CHANGE_PCT[p])
        for rank, p in ranked
    ]


COMPOUNDED_MAX_PRICE = reduce(highest_step, range(12), 16.0)
EXPECTED = {
    "categorized_order_lines": [
        ("o1", 1, "staple", 4.0, day(0), "lar", "home"),
        ("o2", 1, "staple", 8.0, None, "lar", "home"),
        ("o1", 2, "murky", 30.0, day(0), "CASA", None),
        ("o1", 3, "elastic", 50.0, day(0), "casa", "home"),
    ],
    "attach_order_date: order_id sale_date": [("o1", day(0))] * 4 + [("o2", None)],
    "product_profiles": [
        ("staple", 6.0, sqrt(8), 4.0, 8.0, 2, "home"),
        ("murky", 30.0, 3.0, 30.0, 30.0, 1, None),
        ("elastic", 50.0, 5.0, 50.0, 50.0, 1, "home"),
    ],
    "top_product_profiles: product_rank product_id": [
        (1, "staple"),
        (2, "elastic"),
        (3, "murky"),
    ],
    "competitor_average": [("elastic", 2, 93.0), ("murky", 0, None)],
    "pricing_base: sale_id competitor_price cost_price": [
        *(
            (1, 93.0, 74.0),
            (2, 93.0, 74.0),
            (3, 25.0, 15.0),
            (4, 16.0, 9.6),
            (5, 10.0, 19.5),
        ),
        *((6, 20.0, 19.5), (7, None, 19.5), (8, 5.0, 3.0), (9, 5.0, 3.0)),
    ],
    "price_gap: price_gap price_gap_percentage": [
        (27.0, 29.03),
        (7.0, 7.53),
        (None, None),
    ]
    + [(0.0, 0.0)] * 6,
    "price_ratio: sale_id price_ratio": list(
        enumerate(
            (12 / 11, 10 / 11, 25 / 20.5, 16 / 20.5, 2 / 3, 4 / 3, None, 1.0, 1.0), 1
        )
    ),
    "pricing_features": FEATURES,
    "latest_snapshot": [row[1:] for row in FEATURES],
    "product_catalog": [("elastic", 1, 3), ("murky", 2, 3), ("staple", 3, 3)],
    "dataset_summary": [
        ("order_items", 6, 4, None, None, None, 1.0, 50.0, None, None),
        ("order_headers", 2, None, None, day(0), day(0), None, None, None, None),
        ("products", 4, 4, 3, None, None, None, None, None, None),
        ("sales_history", 10, 4, None, day(0), day(4), 0.0, 120.0, -1, 144),
        ("competitor_intelligence", 3, 2, None, day(0), day(2), 90.0, 96.0, None, None),
        ("inventory_cost", 2, 2, None, None, None, 19.5, 74.0, -2, 1000),
    ],
    "price_demand_correlation: product_id pairs correlation mean_correlation": [
        *((product_id, 2, -1.0, -0.5) for product_id in PRICES),
        # The row with a null date is included here, and it has both a lower price and fewer units.
        ("fixed", 3, 1.0, -0.5),
    ],
    "duplicate_audit": [
        (1, "fixed", day(0), 2, 1, 1),
        *((rank, "elastic", day(rank - 2), 1, 0, 1) for rank in (2, 3)),
        *((rank, "murky", day(n), 1, 0, 1) for rank, n in ((4, 0), (5, 1), (6, 4))),
        *((rank, "staple", day(rank - 7), 1, 0, 1) for rank in (7, 8)),
    ],
    "pricing_coverage": [
        ("elastic", "priced", day(1), day(1), 0, True, True, True),
        ("staple", "priced", day(1), day(1), 0, True, False, False),
        ("murky", "priced", day(4), day(1), 3, True, False, True),
        ("fixed", "no_features", day(0), None, None, False, False, False),
        ("unsold", "no_sales", None, None, None, True, False, False),
    ],
    "stock_cover": [
        ("elastic", 1000, day(1), 122.0, 0.122, 1000 / 122, True),
        ("murky", -2, day(4), 6.0, -3.0, 0.0, None),
    ],
    "curve_fit_summary": [(4, 2, 0.5, 0.0, 1.0, -1.125, -2.0, -0.5)],
    "predict_demand": [
        (1, "elastic", 60.0, True, 400.0, 2800.0),
        (2, "Elastic", 60.0, False, 0.0, 0.0),
    ],
    "price_ladder": [
        (
            product_id,
            step_no,
            multiplier,
            *evaluate_demand_curve(
                product_id, round(PRICES[product_id][0] * multiplier, 2)
            ),
        )
        for product_id, (step_no, multiplier) in product(PRICES, PRICE_STEPS)
    ],
    "price_guardrails: product_id step_no floor_price ceiling_price feasible below_floor": [
        (
            product_id,
            step_no,
            PRICE_FLOORS[product_id],
            PRICES[product_id][0] * 1.2,
            step_no >= first_feasible_step,
            product_id == "murky",
        )
        for product_id, first_feasible_step in (
            ("elastic", 3),
            ("staple", 3),
            ("murky", 7),
        )
        for step_no, _ in PRICE_STEPS
    ],
    "demand_curve_points": [
        (product_id, point_no, kind, *evaluate_demand_curve(product_id, price))
        for product_id, (current_price, optimal_price) in PRICES.items()
        for point_no, kind, price in (
            *((n, "curve", current_price * (0.7 + 0.6 * n / 199)) for n in range(200)),
            (200, "current", current_price),
            (201, "optimal", optimal_price),
        )
    ],
    "recommend_prices": [
        ("elastic", 100.0, 95.0, 1116.9, 106_105.26, "decrease", *ELASTIC_LABELS),
        ("staple", 16.0, 16.8, 341.57, 5738.29, "increase", *STAPLE_LABELS),
        ("murky", 20.0, 20.0, 31.5, 630.0, "hold", *MURKY_LABELS),
    ],
    "decision_distribution": [
        (decision, 1, 1 / 3) for decision in ("increase", "decrease", "hold")
    ],
    "recommendation_summary": [(3, 1, 1, 1, 496.66, 0.0)],
    "revenue_kpis": [(3, 107_030.0, 112_473.876, 5443.876, 5443.876 / 1070.3, 1, 1, 1)],
    "impact_report: product_id revenue_change_pct price_move outcome revenue_rank price_rank": [
        ("elastic", 5.26, "down", "gain", 1, 1),
        ("staple", 2.47, "up", "gain", 2, 3),
        ("murky", 0.0, "flat", "gain", 3, 2),
    ],
    "product_extremes": [
        *extremes("top_gains", REVENUE_GAIN, "elastic staple murky"),
        *extremes("top_losses", REVENUE_GAIN, "murky staple elastic"),
        *extremes("high_demand", DEMAND, "elastic staple murky"),
        *extremes("low_demand", DEMAND, "murky staple elastic"),
    ],
    "category_revenue_impact": [
        ("home", 2, 1, 1, 0, 106_400.0, 111_843.876, 5443.876 / 1064, -1.25, "elastic"),
        ("unknown", 1, 0, 0, 1, 630.0, 630.0, 0.0, -1.0, "murky"),
    ],
    "margin_impact": [
        ("elastic", 74.0, 100.0, 95.0, "decrease", 26 * 1008.0, 21 * 1116.9, False),
        ("staple", 9.6, 16.0, 16.8, "increase", 6.4 * 350, 7.2 * 341.57, False),
        ("murky", 19.5, 20.0, 20.0, "hold", 15.75, 15.75, True),
    ],
    "stockout_risk": [
        ("elastic", "decrease", 95.0, 1116.9, 1000, 116.9, 116.9 * 95),
        ("murky", "hold", 20.0, 31.5, -2, 31.5, 630.0),
    ],
    "profit_optimal_prices: product_id revenue_price profit_price profit_decision best_profit": [
        ("elastic", 95.0, 100.0, "hold", 26 * 1008.0),
        ("staple", 16.8, 16.8, "increase", 7.2 * 1400 / sqrt(16.8)),
        ("murky", 20.0, 20.0, "hold", 15.75),
    ],
    "signal_range_cost": [
        (*ELASTIC_LABELS, 1, 1, 0, 106_105.26, 112_000.0),
        (*STAPLE_LABELS, 1, 1, 0, 5738.29, 6134.49),
        (*MURKY_LABELS, 1, 0, 0, 630.0, 630.0),
    ],
    "guardrail_sweep": [
        (
            min_margin,
            max_decrease,
            max_increase,
            1,
            1,
            1,
            630 + revenue("elastic", elastic_price) + revenue("staple", staple_price),
        )
        for min_margin, max_decrease, max_increase in product(
            (8, 20), (5, 10, 15, 20), (5, 10, 20)
        )
        for elastic_price, staple_price in [
            (
                max(100 - max_decrease, 90 if min_margin == 20 else 80),
                16 + 0.16 * max_increase,
            )
        ]
    ],
    "repricing_cycles": [
        ("elastic", 100.0, 81.0, 124_444.44, 2, True),
        (
            "staple",
            16.0,
            COMPOUNDED_MAX_PRICE,
            revenue("staple", COMPOUNDED_MAX_PRICE),
            12,
            False,
        ),
        ("murky", 20.0, 20.0, 630.0, 0, True),
    ],
    "recommend_with_fitted_risk": [
        ("elastic", "high_risk", "high_risk", 95.0, 95.0, "decrease", "decrease"),
        ("staple", "low_risk", "low_risk", 16.8, 16.8, "increase", "increase"),
        ("murky", "low_risk", "medium_risk", 20.0, 20.0, "hold", "hold"),
    ],
    "signal_calibration: signal_name label products median_input": [
        ("demand", "high_demand", 1, 122.0),
        ("demand", "low_demand", 2, 25.5),
        ("demand", "normal_demand", 0, None),
        ("inventory", "increase_price", 2, (100 / 110 + 16 / 20.5) / 2),
        ("inventory", "lower_price", 1, 20 / 15),
        ("inventory", "hold_price", 0, None),
        ("competition", "lower_price", 1, 7.0),
        ("competition", "raise_price", 0, None),
        ("competition", "maintain", 2, 0.0),
        ("risk", "high_risk", 1, -2.64),
        ("risk", "medium_risk", 0, None),
        ("risk", "low_risk", 2, -(0.25 / 0.36 + 0.5) / 2),
    ],
    "lookup_stored_run: product_id status snapshot_date optimal_price old_revenue a b": [
        (
            "elastic",
            "priced",
            day(1),
            95.0,
            BASELINE_REVENUE["elastic"],
            1_440_000.0,
            -2.0,
        ),
        ("staple", "priced", day(1), 16.8, BASELINE_REVENUE["staple"], 200.0, -0.5),
        ("Elastic", "not_found", None, None, None, None, None),
    ],
    "price_change_outcomes": [
        (
            "elastic",
            day(1),
            120.0,
            100.0,
            1,
            1,
            84_000.0,
            100_800.0,
            -2.0,
            False,
            100_800.0,
            True,
        ),
        (
            "staple",
            day(1),
            25.0,
            16.0,
            1,
            1,
            7000.0,
            5600.0,
            -0.5,
            False,
            5600.0,
            False,
        ),
        ("murky", day(1), 10.0, 20.0, 1, 1, 560.0, 560.0, -1.0, True, 560.0, False),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all cases concurrently and yield their futures, keyed by ``query[: column ...]``."""
    data_dir = str(tmp_path_factory.mktemp("worked_shop"))
    write_empty_shop(data_dir)
    for table, rows in TABLES.items():
        write_table(data_dir, table, rows)

    def run_case(case: str) -> list[tuple]:
        query_name, _, selected_columns = case.partition(":")
        return values(
            all_queries()[query_name](spark, data_dir), *selected_columns.split()
        )

    with ThreadPoolExecutor(6) as pool:
        yield {case: pool.submit(run_case, case) for case in EXPECTED}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", EXPECTED, ids=lambda case: case.partition(":")[0])
def test_query_matches_hand_calculated_result(results, case):
    assert_same_rows(results[case].result(), EXPECTED[case])
