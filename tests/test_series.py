"""Hand-calculated test cases for product time-series and competitor features."""

import logging

import pytest

from pricewright.operators import competitors, features, sales
from pricewright.schemas import (
    COMPETITOR_INTELLIGENCE,
    INVENTORY_COST,
    PRICING_FEATURES,
    SALES_HISTORY,
    SchemaError,
)
from tests.support import (
    assert_same_rows,
    day,
    create_df,
    make_timestamp,
    get_physical_plan,
    create_sales_history,
    values,
)


def test_point_elasticity_is_undefined_without_price_change_or_prior_units(spark):
    sales_df = create_sales_history(
        spark, a=[(100.0, 10), (110.0, 8), (110.0, 9), (111.1, 0), (100.0, 5)]
    )
    elasticity_df = sales.point_elasticity(sales_df).orderBy("sale_id")
    assert values(elasticity_df, "clipped") == pytest.approx(
        [None, -2, None, -10, None]
    )
    assert values(elasticity_df, "zero_filled") == pytest.approx([0, -2, 0, -100, 0])


def test_weekly_windows_are_partitioned_by_product(spark):
    rising_sales = [(5.0, units) for units in range(1, 11)]
    sales_df = create_sales_history(spark, a=rising_sales, b=rising_sales)
    inventory_df = create_df(spark, INVENTORY_COST, [("a", 0, 1.0, None)])
    rolling_df = sales.rolling_demand(sales_df, inventory_df).orderBy("sale_id")
    expected_means = [1, 1.5, 2, 2.5, 3, 3.5, 4, 5, 6, 7]
    assert values(rolling_df, "rolling_units_7d") == expected_means * 2
    assert values(rolling_df, "demand_trend")[10:12] == [0, 0.5]
    assert values(rolling_df, "inventory_velocity") == expected_means + [None] * 10
    forward_df = sales.forward_demand(sales_df).orderBy("sale_id")
    assert (
        values(forward_df, "units_sold_next_7_days") == ([35, 42, 49] + [None] * 7) * 2
    )


def test_calendar_demand_zero_fills_units_and_forward_fills_price(spark):
    rows = [(1, day(0), "a", 6, None, None), (2, day(1), "a", 3, 4.0, None)]
    rows += [(3, day(3), "a", None, None, None), (4, day(1), "a", 99, 9.0, None)]
    filled_df = sales.calendar_demand(create_df(spark, SALES_HISTORY, rows)).orderBy(
        "sale_date"
    )
    assert values(filled_df, "observed", "units_sold", "price", "rolling_units_7d") == [
        (True, 6, None, 6),
        (True, 3, 4, 4.5),
        (False, 0, 4, 3),
        (True, 0, 4, 2.25),
    ]


def test_latest_snapshot_uses_last_non_null_value_per_column(spark):
    rows = [
        (9, "a", day(0), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
        (1, "a", day(1), 2.0, 2.0, None, 2.0, 2.0, 2.0, 2.0),
        (2, "a", day(1), None, 3.0, None, 3.0, 3.0, 3.0, 3.0),
    ]
    snapshot_df = features.latest_snapshot(create_df(spark, PRICING_FEATURES, rows))
    assert values(snapshot_df) == [("a", day(1), 2, 3, 1, 3, 3, 3, 3)]


def test_missing_cost_column_is_defaulted_but_other_missing_columns_raise(
    spark, caplog
):
    df = create_df(
        spark, PRICING_FEATURES, [(1, "a", day(0), 1.0, 50.0, 1.0, 1.0, 1.0, 1.0, 1.0)]
    )
    assert features.with_default_cost(df) is df
    with caplog.at_level(logging.WARNING):
        assert values(
            features.with_default_cost(df.drop("cost_price")), "cost_price"
        ) == [30]
    assert "assuming 60% of the price" in caplog.text
    with pytest.raises(SchemaError, match="price_gap"):
        features.with_default_cost(df.drop("cost_price", "price_gap"))


def test_as_of_join_uses_observations_up_to_end_of_sale_date(spark):
    observations = [
        (5, "a", "x", 7.0, make_timestamp(2, -1)),
        (4, "a", "x", 6.0, make_timestamp(2, -1)),
        (6, "a", "x", None, make_timestamp(2)),
        (1, "a", "x", 8.0, make_timestamp(3)),
    ]
    gaps_df = competitors.price_gap_as_of(
        create_sales_history(spark, a=[(10.0, 1)] * 4),
        create_df(spark, COMPETITOR_INTELLIGENCE, observations),
    )
    assert_same_rows(
        values(gaps_df, "sale_id", "intel_id", "age_days", "price_gap"),
        [(1, None, None, None), (2, 5, 0, 3.0), (3, 5, 1, 3.0), (4, 1, 0, 2.0)],
    )


def test_tiled_join_matches_plain_left_join(spark):
    sale_counts = {"both": 200, "sold": 150, "seen": 1, "alone": 1}
    sales_df = create_sales_history(
        spark, **{product: [(5.0, 1)] * count for product, count in sale_counts.items()}
    )
    observed_products = ["both"] * 140 + ["sold"] * 2 + ["seen"] * 200 + [None] * 150
    observations_df = create_df(
        spark,
        COMPETITOR_INTELLIGENCE,
        [(n, p, "x", 4.0, None) for n, p in enumerate(observed_products)],
    )
    tiled_df = competitors.market_observations(
        sales_df, observations_df, create_df(spark, INVENTORY_COST, []), tile_rows=20
    )
    expected_df = sales_df.join(observations_df, "product_id", "left")
    assert "sold_share" in get_physical_plan(
        tiled_df
    ) and "seen_share" in get_physical_plan(tiled_df)
    assert_same_rows(
        values(tiled_df, "sale_id", "intel_id"),
        values(expected_df, "sale_id", "intel_id"),
    )


def test_competitor_position_includes_all_competitors_of_skewed_product(
    spark, tiny_slices
):
    earlier_rows = [
        (n, "a", f" SELLER {n}", 0.5, make_timestamp(0)) for n in range(400)
    ]
    latest_rows = [
        (400 + n, "a", f"seller {n}", 401.0 - n, make_timestamp(1)) for n in range(400)
    ]
    observations_df = create_df(
        spark, COMPETITOR_INTELLIGENCE, earlier_rows + latest_rows
    )
    position_df = competitors.competitor_position(
        create_sales_history(spark, a=[(12.0, 1)], b=[(3.0, 1)]), observations_df
    )
    assert "_slice" in get_physical_plan(position_df)
    assert sorted(values(position_df)) == [
        ("a", 12, 400, 10, 2, "seller 399"),
        ("b", 3, 0, 0, None, None),
    ]
