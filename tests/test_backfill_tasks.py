"""Test that backfill parallelism scales with the number of rows and pricing runs."""

import re

import pytest

from pricewright.jobs.backfill import PRICING_RUNS
from pricewright.operators.hindsight import recommendations_as_of
from pricewright.plans.slices import MIN_SLICE_ROWS_KEY
from pricewright.plans.staging import MAX_TASK_BYTES_KEY
from pricewright.schemas import COMPETITOR_INTELLIGENCE, INVENTORY_COST
from tests.support import (
    assert_same_rows,
    day,
    create_df,
    make_timestamp,
    get_physical_plan,
    create_sales_history,
    settings,
    values,
)


@pytest.mark.parametrize("min_slice_rows", ["20", "10000"])
def test_partition_count_scales_with_runs_without_changing_results(
    spark, min_slice_rows
):
    points = [(10.0 + n % 5, 90 - 9 * (n % 5) + n % 3) for n in range(200)]
    competitor_rows = [
        (n, "ab"[n % 2], "rival", 9.0 + n % 7, make_timestamp(n / 2))
        for n in range(300)
    ]
    tables = (
        create_sales_history(spark, a=points, b=points[::-1]),
        create_df(spark, COMPETITOR_INTELLIGENCE, competitor_rows),
        create_df(spark, INVENTORY_COST, [("a", 50, 4.0, 10)]),
    )

    def build_pricing_runs(*days: int):
        return PRICING_RUNS.conform(
            recommendations_as_of(list(map(day, days)), *tables)
        )

    def get_partition_counts(df) -> set[int]:
        return set(
            map(int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_physical_plan(df)))
        )

    expected = values(build_pricing_runs(50, 199))
    with settings(
        spark, {MAX_TASK_BYTES_KEY: "2500", MIN_SLICE_ROWS_KEY: min_slice_rows}
    ):
        one_run_df = build_pricing_runs(199)
        two_runs_df = build_pricing_runs(50, 199)
        assert (
            get_partition_counts(one_run_df),
            get_partition_counts(two_runs_df),
        ) == ({16, 12}, {32, 24})
        assert_same_rows(values(two_runs_df), expected)
    assert len(expected) == 4
