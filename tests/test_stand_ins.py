"""Tests for the invariants and distributions of randomly generated synthetic tables."""

import datetime as dt

import numpy as np
import pytest

from pricewright.operators import stand_ins
from pricewright.operators.curves import fit_curves
from pricewright.queries import loads, orders
from pricewright.schemas import SALES_HISTORY
from pricewright.sources.inputs import read_table
from tests.support import (
    assert_same_rows,
    index_by_key,
    make_timestamp,
    create_sales_history,
    values,
)


def cents(amounts):
    return [round(amount, 2) for amount in amounts]


def test_panel_covers_sales_period_weekly_for_products_with_positive_price(spark):
    sales_df = create_sales_history(
        spark, long=[(10.0, 1)] * 15, short=[(20.0, 1), (None, 1)], free=[(0.0, 1)]
    )
    panel_df = stand_ins.generate_competitor_panel(sales_df)
    assert sorted(
        values(panel_df, "product_id", "avg_price", "recorded_at", "competitor_no")
    ) == [
        (product, price, make_timestamp(day_offset), competitor_no)
        for product, price in (("long", 10), ("short", 20))
        for day_offset in (0, 7, 14)
        for competitor_no in (1, 2, 3)
    ]


def test_panel_prices_are_uniform_around_the_mean(spark, odd_dir):
    panel_pdf = loads.competitor_panel(spark, odd_dir).toPandas()
    assert panel_pdf.competitor_price.tolist() == cents(panel_pdf.competitor_price)
    abs_deviation = (panel_pdf.competitor_price - panel_pdf.avg_price).abs()
    assert (abs_deviation <= 0.15 * panel_pdf.avg_price + 0.005).all()
    ratio = panel_pdf.competitor_price / panel_pdf.avg_price
    assert ratio.mean() == pytest.approx(1, abs=0.001 + 0.5 / len(panel_pdf) ** 0.5)
    assert ratio.std() == pytest.approx(0.3 / 12**0.5, rel=0.05)


def test_seeded_panel_is_deterministic_regardless_of_partitioning(spark, odd_dir):
    sales_df = read_table(spark, odd_dir, SALES_HISTORY)

    def generate_panel_rows(df, seed=42):
        panel_df = stand_ins.generate_competitor_panel(df, seed=seed)
        return sorted(
            values(panel_df, "product_id", "panel_no", "avg_price", "competitor_price")
        )

    assert (
        generate_panel_rows(sales_df)
        == generate_panel_rows(sales_df.repartition(7))
        != generate_panel_rows(sales_df, seed=1)
    )


def test_estimated_stock_and_cost(spark, medium_dir):
    inventory_pdf = loads.estimate_inventory_cost(spark, medium_dir).toPandas().dropna()
    assert (inventory_pdf.cover_days.min(), inventory_pdf.cover_days.max()) == (30, 89)
    assert inventory_pdf.cover_days.mean() == pytest.approx(
        59.5, abs=90 / len(inventory_pdf) ** 0.5
    )
    assert inventory_pdf.cost_share.between(0.50, 0.65).all()
    assert inventory_pdf.cost_share.mean() == pytest.approx(
        0.575, abs=0.25 / len(inventory_pdf) ** 0.5
    )
    assert (
        inventory_pdf.current_stock
        == np.trunc(inventory_pdf.avg_daily_units * inventory_pdf.cover_days)
    ).all()
    assert inventory_pdf.base_cost.tolist() == cents(
        inventory_pdf.avg_price * inventory_pdf.cost_share
    )


def test_inventory_estimates_handle_null_and_negative_inputs(spark):
    sales_df = create_sales_history(
        spark, blank=[(None, None)], returned=[(5.0, -1)] + [(5.0, 0)] * 96
    )
    inventory_by_product = index_by_key(
        stand_ins.estimate_inventory_cost(stand_ins.product_averages(sales_df))
    )
    blank_row = inventory_by_product["blank"]
    assert (blank_row.current_stock, blank_row.base_cost) == (
        10 * blank_row.cover_days,
        None,
    )
    assert inventory_by_product["returned"].current_stock == 0


def test_demand_assumptions_follow_order_volume_and_price_tier(spark, medium_dir):
    assumptions_pdf = loads.demand_assumptions(spark, medium_dir).toPandas()
    daily_level = np.maximum(5, (assumptions_pdf.total_orders / 365 * 3).astype(int))
    assert (assumptions_pdf.daily_level == daily_level).all() and daily_level.max() > 7
    assert assumptions_pdf.base_demand.between(
        np.maximum(5, daily_level - 2), daily_level + 9
    ).all()
    tiers = ((100, 1e9, -2, -1.2), (50, 100, -1.8, -0.9), (0, 50, -1.5, -0.7))
    for min_price, max_price, low, high in tiers:
        elasticities = assumptions_pdf.elasticity[
            assumptions_pdf.real_avg_price.between(min_price, max_price, "right")
        ]
        assert elasticities.between(low, high).all() and elasticities.tolist() == cents(
            elasticities
        )
        assert elasticities.mean() == pytest.approx(
            (low + high) / 2, abs=1.3 / len(elasticities) ** 0.5
        )


def test_scenario_generates_one_year_of_price_sensitive_sales(spark, odd_dir):
    profiles_df = orders.product_profiles(spark, odd_dir).drop("real_avg_price")
    sales_pdf = (
        loads.sales_scenario(spark, odd_dir).join(profiles_df, "product_id").toPandas()
    )
    assert set(sales_pdf.groupby("product_id").sale_date.nunique()) == {365}
    assert len(sales_pdf) == 365 * profiles_df.count()
    assert sales_pdf.sale_date.min() == dt.date(2017, 1, 1)
    assert sales_pdf.sale_date.max() == dt.date(2017, 12, 31)
    frequencies = sales_pdf.multiplier.value_counts(normalize=True).to_dict()
    assert frequencies == pytest.approx(
        stand_ins.PRICE_STEP_PROBABILITIES, abs=2.5 / len(sales_pdf) ** 0.5
    )
    sampled_prices = cents(sales_pdf.real_avg_price * sales_pdf.multiplier)
    clipped_prices = np.clip(
        sampled_prices, 0.9 * sales_pdf.real_min_price, 1.1 * sales_pdf.real_max_price
    )
    assert (sales_pdf.price == clipped_prices).all()
    demand_factor = 1 + sales_pdf.elasticity * (
        sales_pdf.price / sales_pdf.real_avg_price - 1
    )
    assert np.allclose(sales_pdf.expected_units, sales_pdf.base_demand * demand_factor)
    assert sales_pdf.units_sold.min() >= 1
    assert (sales_pdf.expected_units - sales_pdf.units_sold).mean() == pytest.approx(
        0.5, abs=0.05
    )


def test_curve_fit_recovers_scenario_elasticities(spark):
    profiles_df = spark.range(30).selectExpr(
        "string(id) AS product_id",
        "20D + 4 * id AS real_avg_price",
        "1D AS real_min_price",
        "999D AS real_max_price",
        "5000 + 300 * id AS total_orders",
    )
    assumptions_df = stand_ins.demand_assumptions(profiles_df)
    curves_pdf = fit_curves(
        stand_ins.generate_sales_scenario(assumptions_df, noise=0.03), ["product_id"]
    ).toPandas()
    true_elasticities = values(assumptions_df, "product_id", "elasticity")
    assert_same_rows(
        zip(curves_pdf.product_id, curves_pdf.b), true_elasticities, tolerance=0.1
    )
    assert curves_pdf.r2.mean() == pytest.approx(0.9, abs=0.04)
