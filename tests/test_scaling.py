"""Tests for the physical plan properties that matter most at scale: scans, shuffles and skew."""

import re

import pytest

from pricewright.operators import orders, quality, sales
from pricewright.plans.joins import MAX_BROADCAST_BYTES_KEY
from pricewright.queries import curves, features, forecast, reports
from pricewright.schemas import ORDER_HEADERS, ORDER_TABLES, SALES_HISTORY
from pricewright.sources.inputs import read_table, read_tables
from pricewright.streaming.daily_sales import ORDER_LAYOUT, LIVE_HEADERS
from tests.support import get_physical_plan, settings, values

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.mark.parametrize(
    ("query", "tables", "shuffles"),
    [
        (reports.revenue_kpis, 3, 3),
        (features.pricing_features, 3, 3),
        (forecast.random_split, 3, 3),
        (curves.fit_demand_curves, 1, 1),
        # The second shuffle moves only the fitted curves, to co-locate each product's quarters.
        (curves.elasticity_drift, 1, 2),
    ],
)
def test_each_table_is_scanned_and_shuffled_once(
    spark, small_dir, query, tables, shuffles
):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_physical_plan(query(spark, small_dir))
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (
        tables,
        shuffles,
    )
    assert "PushedFilters: [IsNotNull(product_id), IsNotNull(sale_date)]" in plan
    assert not re.search(
        "promotion_status|competitor_name|recorded_at|reorder_threshold", plan
    )


def test_forward_demand_splits_hot_key_across_partitions(spark, odd_dir, tiny_slices):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        df = sales.forward_demand(read_table(spark, odd_dir, SALES_HISTORY))
        partition_ids = (
            df.selectExpr("*", "spark_partition_id() AS task").toPandas().task
        )
    assert partition_ids.value_counts(normalize=True).max() < 0.15


def test_aqe_splits_skewed_order_in_line_header_join(spark, tmp_path):
    lines = spark.range(0, 30_000, 1, 8).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS order_id",
        "id AS order_item_id",
        "md5(string(id)) AS product_id",
        "1D AS price",
    )
    headers = spark.range(30_000).selectExpr(
        "string(id) AS order_id",
        "TIMESTAMP_NTZ '2024-01-01 09:00:00' AS order_purchase_timestamp",
    )
    for table, df in zip(ORDER_TABLES, (lines, headers)):
        df.write.parquet(str(tmp_path / f"{table.name}.parquet"))
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with settings(spark, NO_BROADCAST_CONF | skew_join_conf):
        daily = orders.daily_sales(*read_tables(spark, str(tmp_path), *ORDER_TABLES))
        assert len(values(daily)) == 30_000
    assert "skew=true" in get_physical_plan(daily)


def test_hot_key_is_split_across_partitions_when_catalog_is_too_large_to_broadcast(
    spark,
):
    df = spark.range(0, 30_000, 1, 2).selectExpr(
        "id AS intel_id",
        "string(id) AS order_id",
        "string(if(id % 3 = 0, 0, id)) AS product_id",
        "1D AS competitor_price",
        "TIMESTAMP_NTZ '2024-01-01 09:00:00' AS recorded_at",
    )
    products = spark.range(30_000).selectExpr(
        "string(id) product_id", "'x' product_category_name"
    )
    translations = spark.sql(
        "SELECT 'x' product_category_name, 'y' product_category_name_english"
    )
    shuffle_conf = {
        MAX_BROADCAST_BYTES_KEY: "0",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, NO_BROADCAST_CONF | shuffle_conf):
        for joined in (
            orders.attach_category(df, products, translations),
            quality.with_broken_rules("competitor_intelligence", df, products),
        ):
            partition_ids = (
                joined.selectExpr("*", "spark_partition_id() AS task").toPandas().task
            )
            assert (
                len(partition_ids) == 30_000
                and partition_ids.value_counts(normalize=True).max() < 0.06
            )


def test_header_lookup_uses_partition_pruning_and_predicate_pushdown(
    spark, store, small_dir
):
    headers = read_table(spark, small_dir, ORDER_HEADERS)
    target_headers = headers.where(headers.order_id == headers.first().order_id)
    candidates = ORDER_LAYOUT.near(
        store.replace(LIVE_HEADERS, ORDER_LAYOUT.place(headers)), target_headers
    )
    assert re.search(
        r"PartitionFilters: \[.*bucket.*PushedFilters: \[.*slot",
        get_physical_plan(candidates),
    )
    assert (
        set(values(target_headers)) <= set(values(candidates))
        and candidates.count() < 5
    )
