"""Skew handling for ordered operations on groups that may be too large for one task.

A window or join on ``product_id`` sends all rows of a product to one task, and one product may
account for a third of a table. ``Slices`` samples the table, detects these hot groups and
range-partitions each into slices. Windows, running totals and lookups then run on (group, slice)
and return the same results as they would on whole groups. The sample only determines the slice
boundaries. If it contains no hot group, the standard plans are used.
"""

import json
from collections.abc import Mapping, Sequence
from copy import copy
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from pricewright.plans.staging import get_shuffle_partitions, estimate_task_count

SLICE_COLUMN = "_slice"
MIN_SLICE_ROWS_KEY = "spark.pricewright.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 10_000

SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 64
# Caps the sample size and the number of boundaries sent to each task, regardless of table size.
MAX_SLICES = 16_384
# Maximum number of preceding or following rows in a window frame.
MAX_WINDOW_OFFSET = SAMPLES_PER_SLICE // 2
# Approximate size of a row with a key and a few numeric columns in a sort or aggregation.
_ROW_BYTES = 100


class Slices:
    """A table whose hot groups are split into slices, numbered from 1. Other rows are in slice 0.

    ``key`` is the string column to group by, or None to treat the table as one group.
    The ``order_by`` columns sort ascending. Tied rows share a slice, and windows require that there
    are no ties. Pass ``row_count`` (exact, or a tight upper bound) to skip counting the table.
    ``growth`` is the number of rows that a task produces per input row. The task count scales with
    both, and a slice holds about a quarter of an average task's rows.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str | None,
        order_by: Sequence[str],
        row_count: int | None = None,
        growth: int = 1,
    ):
        self._key = key
        self._group = [key] if key else []
        self._order = list(order_by)
        sort_keys = df.selectExpr(*self._group, *order_by)
        self._point_type = sort_keys.schema
        self.row_count = total_rows = df.count() if row_count is None else row_count
        required_tasks = estimate_task_count(
            df.sparkSession, total_rows * growth * _ROW_BYTES
        )
        self._fits_one_task = required_tasks <= 1
        self._tasks = max(required_tasks, get_shuffle_partitions(df.sparkSession))
        slice_size = max(
            _target_slice_size(df, total_rows, self._tasks), total_rows // MAX_SLICES
        )

        # The slice IDs of each hot group, and the range of sample positions in each slice.
        self._hot: dict[str | None, range] = {}
        self._spans: dict[int, range] = {}
        self._sample: pa.Table | None = None
        if total_rows >= 2 * slice_size:
            self._sample = _collect_sorted_sample(
                sort_keys, min(1.0, SAMPLES_PER_SLICE / slice_size)
            )
            self._cut_hot_groups()
        # Without a key, the slice ID is the only partition column.
        self._is_cut = bool(self._hot) or key is None
        self.rows = self._with_slice_numbers(df) if self._is_cut else df

    @property
    def keys(self) -> list[str]:
        """The columns to partition ``rows`` by."""
        return [*self._group, SLICE_COLUMN] if self._is_cut else self._group

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self._order)

    @property
    def rows_by_group(self) -> DataFrame:
        """The rows, prepared for a chain of per-group aggregations.

        Without hot groups, the whole chain reuses one shuffle. Otherwise each step shuffles its own
        partial aggregates.
        """
        return self.rows if self._is_cut else self.rows.repartition(*self.keys)

    @property
    def sequence_no(self) -> Column:
        """A window column encoding each group's sort order as an increasing number, with gaps."""
        row_in_slice = F.row_number().over(self.window).cast("long")
        return (
            F.col(SLICE_COLUMN) * 2**32 + row_in_slice if self._is_cut else row_in_slice
        )

    def partitioned(self, df: DataFrame) -> DataFrame:
        """Repartition a DataFrame derived from ``self.rows`` by ``keys`` to bound the task size.

        Spark never uses more tasks than its shuffle partition count, and coalesces partitions by
        compressed size. Its default partitioning is kept only if the table fits in one task.
        """
        return df if self._fits_one_task else df.repartition(self._tasks, *self.keys)

    def with_window_columns(
        self, columns: Mapping[str, Column], before: int = 0, after: int = 0
    ) -> DataFrame:
        """Add columns over ``window`` using up to ``before`` preceding and ``after`` following rows.

        Rows at each slice boundary are temporarily replicated to the adjacent slice. An overlap
        that spans n sampled rows is guaranteed to contain at least n rows.
        """
        if max(before, after) > MAX_WINDOW_OFFSET:
            raise ValueError(f"a window may reach at most {MAX_WINDOW_OFFSET} rows")
        if not self._hot:
            return self.partitioned(self.rows).withColumns(dict(columns))
        tail_starts, head_ends = ([None] * (len(self._spans) + 1) for _ in range(2))
        for slice_ids in self._hot.values():
            for prev_id, next_id in pairwise(slice_ids):
                tail_starts[prev_id] = self._spans[prev_id][-before] if before else None
                head_ends[next_id] = self._spans[next_id][after - 1] if after else None
        sort_key = F.struct(*self._point_type.names)
        slice_id = F.col(SLICE_COLUMN)
        shifts = (
            F.when(sort_key >= self._sampled(tail_starts)[slice_id], F.lit([0, 1]))
            .when(sort_key <= self._sampled(head_ends)[slice_id], F.lit([0, -1]))
            .otherwise(F.lit([0]))
        )
        padded = self.rows.withColumn("_shift", F.explode(shifts))
        padded = self.partitioned(
            padded.withColumn(SLICE_COLUMN, slice_id + F.col("_shift"))
        )
        return padded.withColumns(dict(columns)).filter("_shift = 0").drop("_shift")

    def with_group_totals(self, df: DataFrame, **aggregates: str) -> DataFrame:
        """Add per-group aggregates to ``df``, which must be ``self.rows`` plus any extra columns."""
        totals = {name: F.expr(aggregate) for name, aggregate in aggregates.items()}
        if self._is_cut:
            agg_cols = (total.alias(name) for name, total in totals.items())
            return self.lookup(df, self.rows.groupBy(self._key).agg(*agg_cols))
        group_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumns(
            {name: total.over(group_window) for name, total in totals.items()}
        )

    def with_running_total(self, output_col: str, weight: str = "1") -> DataFrame:
        """Add a running sum of the integer expression ``weight``; by default, the row number."""
        running_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        total = F.expr(f"sum({weight})")
        if not self._hot:
            return self.rows.withColumn(output_col, total.over(running_window))
        slice_totals = dict(self.rows.groupBy(SLICE_COLUMN).agg(total).collect())
        offsets = [0]
        for slice_ids in self._hot.values():
            offsets += accumulate(
                (slice_totals.get(n, 0) for n in slice_ids[:-1]), initial=0
            )
        offset = _nested_literal(offsets, ArrayType(LongType()))[F.col(SLICE_COLUMN)]
        return self.rows.withColumn(output_col, total.over(running_window) + offset)

    def copy_to_slices(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each hot group's rows in ``lookup_df`` to every slice of that group."""
        if not self._hot:
            return lookup_df
        slices_by_key = _nested_literal(
            {
                key: list(slice_ids)
                for key, slice_ids in self._hot.items()
                if key is not None
            },
            MapType(StringType(), ArrayType(IntegerType())),
        )
        target_slices = F.when(self._is_hot, slices_by_key[F.col(self._key)]).otherwise(
            F.lit([0])
        )
        return lookup_df.withColumn(SLICE_COLUMN, F.explode(target_slices))

    def lookup(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join a DataFrame derived from ``self.rows`` to a lookup table with one row per group."""
        return df.join(self.copy_to_slices(lookup_df), self.keys, how)

    def only(self, keys_df: DataFrame) -> "Slices":
        """Return a copy filtered to the groups in ``keys_df``, with the same slice boundaries."""
        filtered = copy(self)
        filtered.rows = self.lookup(self.rows, keys_df.select(self._key), "left_semi")
        return filtered

    def _cut_hot_groups(self) -> None:
        sampled_keys = (
            self._sample[self._key]
            if self._key
            else pa.nulls(len(self._sample), pa.string())
        )
        group_keys, sizes = sampled_keys.value_counts().flatten()
        offsets = np.r_[0, np.cumsum(sizes.to_numpy())]
        for group_index in np.flatnonzero(np.diff(offsets) >= 2 * SAMPLES_PER_SLICE):
            start, size = int(offsets[group_index]), sizes[group_index].as_py()
            num_slices, first_id = size // SAMPLES_PER_SLICE, len(self._spans) + 1
            bounds = (start + i * size // num_slices for i in range(num_slices + 1))
            self._spans.update(
                enumerate((range(*span) for span in pairwise(bounds)), first_id)
            )
            self._hot[group_keys[group_index].as_py()] = range(
                first_id, first_id + num_slices
            )

    def _with_slice_numbers(self, df: DataFrame) -> DataFrame:
        """Assign slice IDs by binary search over slice lower bounds, one projection per level."""
        lower_bounds = self._records([span.start for span in self._spans.values()])
        for slice_ids in self._hot.values():
            # Nulls sort first, so this bound includes rows before the group's first sampled row.
            lower_bounds[slice_ids.start - 1].update(dict.fromkeys(self._order))
        # A table without a key that is too small to split is a single slice.
        lower_bounds = lower_bounds or [dict.fromkeys(self._order)]
        sort_key = F.struct(*self._point_type.names)
        slice_id = F.col(SLICE_COLUMN)
        df = df.withColumn(SLICE_COLUMN, F.lit(0))
        for level in reversed(range(len(lower_bounds).bit_length())):
            pivots = _nested_literal(
                lower_bounds[2**level - 1 :: 2 ** (level + 1)],
                ArrayType(self._point_type),
            )
            next_bit = F.when(
                self._is_hot & (F.get(pivots, slice_id) <= sort_key), 1
            ).otherwise(0)
            df = df.withColumn(SLICE_COLUMN, slice_id * 2 + next_bit)
        return df

    @cached_property
    def _is_hot(self) -> Column:
        if self._key is None:
            return F.lit(True)
        key_col = F.col(self._key)
        is_hot_key = key_col.isin([key for key in self._hot if key is not None])
        return is_hot_key | key_col.isNull() if None in self._hot else is_hot_key

    def _records(self, positions: list[int | None]) -> list[dict | None]:
        sample = self._sample
        return [
            None if pos is None else sample.slice(pos, 1).to_pylist()[0]
            for pos in positions
        ]

    def _sampled(self, positions: list[int | None]) -> Column:
        return _nested_literal(self._records(positions), ArrayType(self._point_type))


def _target_slice_size(df: DataFrame, total_rows: int, num_tasks: int) -> int:
    min_rows = int(
        df.sparkSession.conf.get(MIN_SLICE_ROWS_KEY, str(DEFAULT_MIN_SLICE_ROWS))
    )
    return max(min_rows, total_rows // (SLICES_PER_PARTITION * num_tasks))


def _collect_sorted_sample(df: DataFrame, fraction: float) -> pa.Table:
    """Collect a sample and sort it in Arrow, matching Spark's order: UTF-8 bytes, nulls first."""
    sample = df.sample(fraction, seed=0).toArrow()
    sort_order = [(name, "ascending") for name in df.columns]
    return sample.sort_by(sort_order, null_placement="at_start")


def _nested_literal(value: list | dict, data_type: DataType) -> Column:
    """Build a nested literal from JSON, which Spark parses once during plan optimization."""
    json_literal = F.lit(json.dumps({"value": value}, default=str))
    return F.from_json(json_literal, StructType([StructField("value", data_type)]))[
        "value"
    ]
