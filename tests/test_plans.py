"""Compare sliced windows, ranks and quantiles with their single-task reference implementations."""

import random
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pricewright.plans.ranking import (
    exact_quantiles,
    with_global_row_number,
    top_n_rows,
)
from pricewright.plans.slices import MAX_WINDOW_OFFSET, Slices
from pricewright.plans.staging import (
    CHECKPOINT_DIR_KEY,
    repartition_for_explode,
    create_local_dataframe,
    materialize,
    create_scratch_dir,
)
from pricewright.schemas import DATE, DOUBLE, LONG, STRING, columns
from tests.support import assert_same_rows, day, get_physical_plan, values

pytestmark = pytest.mark.usefixtures("tiny_slices")

ROWS = 3_000


def build_group_window():
    return Window.partitionBy("key").orderBy("day", "id")


@pytest.fixture(scope="module")
def skewed(spark):
    """A third of the rows share one key and day; the null key and one other are also skewed."""
    rng = random.Random(3)
    rows = []
    for row_id in rng.sample(range(-(10**17), 10**17), ROWS):
        key = rng.choice(
            ["hot", "hot", "wärm", None, *(f"k{rng.randrange(90)}" for _ in range(2))]
        )
        value = rng.choice([None, 0.0, 0.0, rng.gauss(0, 9), rng.gauss(0, 9)])
        rows.append((key, day(0 if key == "hot" else rng.randrange(50)), row_id, value))
    return materialize(
        create_local_dataframe(
            spark, rows, columns(key=STRING, day=DATE, id=LONG, x=DOUBLE)
        )
    )


@pytest.fixture
def slices(skewed):
    return Slices(skewed, "key", ["day", "id"])


def test_hot_keys_are_split_into_small_slices(slices):
    assert max(values(slices.rows.groupBy(*slices.keys).count(), "count")) < ROWS / 15


def test_slice_boundaries_are_not_parsed_per_row(slices):
    assert "from_json" not in get_physical_plan(slices.rows)


def test_plan_is_unchanged_without_hot_keys(skewed):
    uniform = skewed.where("key LIKE 'k%'")
    slices = Slices(uniform, "key", ["day", "id"])
    assert slices.rows is uniform and slices.keys == ["key"]


@pytest.mark.parametrize(
    ("before", "after"), [(1, 0), (0, 7), (MAX_WINDOW_OFFSET,) * 2]
)
def test_window_frames_span_slice_boundaries(skewed, slices, before, after):
    def build_window_columns(window):
        return {"seen": F.collect_list("id").over(window.rowsBetween(-before, after))}

    sliced = slices.with_window_columns(
        build_window_columns(slices.window), before, after
    )
    expected = skewed.withColumns(build_window_columns(build_group_window()))
    assert_same_rows(values(sliced, "id", "seen"), values(expected, "id", "seen"))


def test_rejects_window_offset_above_maximum(slices):
    with pytest.raises(ValueError, match="at most"):
        slices.with_window_columns({}, before=MAX_WINDOW_OFFSET + 1)


def test_running_totals_accumulate_across_slices(skewed, slices):
    expected = skewed.withColumn(
        "total", F.expr("sum(id % 5)").over(build_group_window())
    )
    sliced = slices.with_running_total("total", "id % 5")
    assert_same_rows(values(sliced, "id", "total"), values(expected, "id", "total"))


@pytest.mark.parametrize(
    "keys", ["key IS NOT NULL", "key LIKE 'k%'"], ids=["cut", "uncut"]
)
def test_group_totals_cover_whole_groups(skewed, keys):
    df = skewed.where(keys)
    slices = Slices(df, "key", ["day", "id"])
    totals = slices.with_group_totals(slices.rows, count="count(*)")
    expected = df.join(df.groupBy("key").count(), "key")
    assert_same_rows(values(totals, "id", "count"), values(expected, "id", "count"))


def test_lookup_does_not_drop_or_duplicate_rows(skewed, slices):
    key_counts = skewed.where("key != 'wärm'").groupBy("key").count()
    expected = skewed.join(key_counts, "key", "left")
    sliced = slices.lookup(slices.rows, key_counts)
    assert_same_rows(values(sliced, "id", "count"), values(expected, "id", "count"))


def test_global_row_numbers_are_consecutive_and_ordered(skewed):
    expected = sorted(
        values(skewed, "x", "id"), key=lambda r: (r[0] is not None, -(r[0] or 0), r[1])
    )
    ranked = sorted(
        values(with_global_row_number(skewed, ["-x", "id"], "n"), "n", "x", "id")
    )
    assert ranked == [
        (row_number, *row) for row_number, row in enumerate(expected, start=1)
    ]


def test_top_rows_are_ranked_from_one(skewed):
    top_ids = sorted(values(skewed, "id"), reverse=True)[:3]
    assert values(top_n_rows(skewed, ["-id"], 3, "n"), "n", "id") == list(
        enumerate(top_ids, start=1)
    )


def test_quantiles_are_exact(skewed):
    probabilities = {"least": 0, "p25": 0.25, "p50": 0.5, "p99": 0.99, "most": 1}
    non_null = skewed.dropna()
    expected = [
        (key, *np.quantile(group.x, list(probabilities.values())))
        for key, group in non_null.toPandas().groupby("key")
    ]
    assert_same_rows(
        values(exact_quantiles(non_null, "key", "x", probabilities)), expected, 1e-12
    )


def test_small_aggregate_is_repartitioned_before_explode(skewed):
    repartitioned = repartition_for_explode(skewed.groupBy("key").count(), "key")
    partition_ids = repartitioned.selectExpr("explode(sequence(1, count))").selectExpr(
        "spark_partition_id() AS n"
    )
    assert len(set(values(partition_ids, "n"))) == 8


def test_intermediate_tables_are_written_to_shared_checkpoint_dir(spark, skewed):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path for path in skewed.inputFiles()
    )


def test_rejects_cluster_without_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        create_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
