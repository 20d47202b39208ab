"""Ranking and exact quantiles without shuffling a whole table into a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from pricewright.functions.expressions import (
    with_expr_columns,
    double,
    to_aliased_columns,
)
from pricewright.plans.slices import SLICE_COLUMN, Slices
from pricewright.plans.staging import materialize


def top_n_rows(
    df: DataFrame, order_by: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows by the ascending ``order_by`` expressions, ranked from 1."""
    keyed = df.selectExpr(
        f"struct({', '.join(order_by)}) AS sort_key", "struct(*) AS content"
    )
    return (
        keyed.orderBy("sort_key")
        .limit(n)
        .selectExpr("sort_array(collect_list(struct(sort_key, content))) AS leaders")
        .selectExpr("posexplode(leaders) AS (place, leader)")
        .selectExpr("leader.content.*", f"place + 1 AS {rank_col}")
    )


def with_global_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    row_count: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers from 1, ascending by ``order_by``, which must form a unique key.

    ``df`` is scanned several times, so it should be a stored or materialized table.
    """
    sort_keys = {f"_sort_{i}": expr for i, expr in enumerate(order_by)}
    slices = Slices(
        with_expr_columns(df, **sort_keys), None, list(sort_keys), row_count
    )
    return slices.with_running_total(output_col).drop(SLICE_COLUMN, *sort_keys)


def exact_quantiles(
    df: DataFrame, key: str, value_col: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles of ``value_col`` per key, one column per probability.

    Spark's ``percentile`` holds all distinct values of a group in one task's memory. This instead
    counts each distinct value and derives its rank range from a sliced running total.
    Keys with only null values are omitted.
    """
    value_counts = df.filter(f"{value_col} IS NOT NULL").groupBy(key, value_col).count()
    value_counts = materialize(value_counts)
    slices = Slices(value_counts, key, [value_col])
    last_positions = value_counts.groupBy(key).agg(
        *to_aliased_columns(_last="sum(count) - 1")
    )
    cumulative_counts = slices.lookup(
        slices.with_running_total("_end", "count"), last_positions
    )

    def value_at(position: str) -> str:
        return f"max(if({position} >= _end - count AND {position} < _end, {value_col}, NULL))"

    def quantile_expr(probability: float) -> str:
        position = f"({double(probability)} * _last)"
        lower = value_at(f"floor({position})")
        upper = value_at(f"ceil({position})")
        return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"

    return cumulative_counts.groupBy(key).agg(
        *to_aliased_columns(
            **{name: quantile_expr(p) for name, p in probabilities.items()}
        )
    )
