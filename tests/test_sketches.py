"""Tests that compare approximate aggregates with exact results."""

import pytest

from pricewright.operators.competitors import competitor_bands
from pricewright.operators.orders import monthly_coverage
from pricewright.queries.competitors import approx_competitor_bands
from pricewright.queries.orders import approx_distinct_orders
from pricewright.queries.orders_sql import CATEGORIZED_ORDER_LINES
from tests.support import assert_matches_sql, index_by_key, connect_duckdb, values


def test_small_distinct_counts_are_exact(spark, odd_dir):
    exact_sql = f"""
    SELECT coalesce(category, 'unknown') AS category,
        date_trunc('month', sale_date)::DATE AS month_start,
        count(*) AS order_lines, count(DISTINCT order_id) AS approx_orders,
        count(DISTINCT product_id) AS approx_products
    FROM ({CATEGORIZED_ORDER_LINES}) WHERE sale_date IS NOT NULL GROUP BY 1, 2
    """
    assert_matches_sql(approx_distinct_orders(spark, odd_dir), odd_dir, exact_sql)


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    lines_df = spark.range(0, 200_000, 1, 1).selectExpr(
        "string(id) AS order_id",
        "'' AS product_id",
        "DATE '2024-01-09' AS sale_date",
        "'c' AS category",
    )
    baseline_counts = values(
        monthly_coverage(lines_df), "approx_orders", "approx_products"
    )
    assert baseline_counts == [(pytest.approx(200_000, rel=0.05), 1)]
    duplicated_coverage_df = monthly_coverage(lines_df.union(lines_df).repartition(7))
    assert (
        values(duplicated_coverage_df, "approx_orders", "approx_products")
        == baseline_counts
    )


def test_competitor_bands_are_within_rank_error(spark, odd_dir):
    bands = index_by_key(approx_competitor_bands(spark, odd_dir))
    with connect_duckdb(odd_dir) as connection:
        observations_pdf = connection.table("competitor_intelligence").df()[
            ["product_id", "competitor_price"]
        ]
    prices_by_product = observations_pdf.dropna().groupby("product_id").competitor_price
    assert len(bands) == len(prices_by_product)
    for product, prices in prices_by_product:
        assert bands[product].observations == len(prices)
        for quantile, estimate in zip((0.1, 0.5, 0.9), bands[product][2:]):
            assert (prices < estimate).sum() <= (quantile + 0.01) * len(prices) + 1
            assert (prices <= estimate).sum() >= (quantile - 0.01) * len(prices) - 1


def test_competitor_bands_for_product_with_many_observations(spark):
    observations_df = spark.range(100_000).selectExpr(
        "'a' AS product_id", "id / 1000 AS competitor_price"
    )
    bands = values(
        competitor_bands(observations_df.repartition(9)), "p10", "p50", "p90"
    )
    assert bands == [pytest.approx((10, 50, 90), abs=1)]
