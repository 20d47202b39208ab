"""Key-based partition layouts that let a batch read only the relevant parts of a stored table.

Two columns are derived from the key: a coarse partition column and a finer sort column that orders
the rows within each partition. Filters on both are pushed down to the scan, enabling partition
pruning on the first and row group skipping on the second.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from pricewright.functions.expressions import with_expr_columns
from pricewright.schemas import INT, Table, columns

_BUCKETS, _SLOTS = 32, 8192


@dataclass(frozen=True)
class PartitionLayout:
    """Integer SQL expressions for the partition and sort columns, each of bounded cardinality."""

    places: Mapping[str, str]

    def table(self, table: Table) -> Table:
        # Spark puts the partition column last on read.
        types = dict.fromkeys(reversed(self.places), INT)
        return replace(
            table, schema=columns(*table.schema, **types), layout=tuple(self.places)
        )

    def place(self, df: DataFrame) -> DataFrame:
        """Add this layout's partition and sort columns to ``df``."""
        return with_expr_columns(df, **self.places)

    def near(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        """Filter ``df`` to the partition and sort column values derived from ``keys``."""
        layout_values = keys.selectExpr(
            *(f"collect_set({expr})" for expr in self.places.values())
        )
        for name, values in zip(self.places, layout_values.first(), strict=True):
            df = df.filter(f"{name} IN ({', '.join(map(str, values)) or 'NULL'})")
        return df.drop(*self.places)


def build_hash_layout(key: str) -> PartitionLayout:
    sizes = {"bucket": _BUCKETS, "slot": _SLOTS}
    return PartitionLayout(
        {name: f"int(pmod(xxhash64({key}), {size}))" for name, size in sizes.items()}
    )


def build_date_layout(date_expr: str) -> PartitionLayout:
    return PartitionLayout(
        {
            "month": f"year({date_expr}) * 100 + month({date_expr})",
            "day_no": f"unix_date({date_expr})",
        }
    )
