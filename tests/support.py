"""Test helpers for building small tables and comparing results."""

import datetime as dt
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from pricewright.plans.staging import create_local_dataframe
from pricewright.schemas import SALES_HISTORY, Table

FIRST_DAY = dt.date(2024, 1, 1)


def day(number: int) -> dt.date:
    return FIRST_DAY + dt.timedelta(days=number)


def make_timestamp(days: float, microseconds: int = 0) -> dt.datetime:
    start = dt.datetime.combine(FIRST_DAY, dt.time())
    return start + dt.timedelta(days=days, microseconds=microseconds)


def create_df(spark, table: Table, rows):
    return create_local_dataframe(spark, rows, table.schema)


def create_sales_history(spark, **series):
    """Create a sales history from each product's (price, units) pairs on consecutive days."""
    rows = [
        (day(day_offset), product, units, price, "no")
        for product, points in series.items()
        for day_offset, (price, units) in enumerate(points)
    ]
    return create_df(
        spark, SALES_HISTORY, [(sale_id, *row) for sale_id, row in enumerate(rows, 1)]
    )


def write_table(data_dir, table: Table, rows, part_name: str = "part") -> None:
    """Add a Parquet file to the input table in ``data_dir``."""
    table_dir = Path(data_dir) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(table.schema))
    pq.write_table(arrow_table, table_dir / f"{part_name}.parquet")


def values(df, *columns) -> list:
    """Collect rows in DataFrame order as tuples, or as scalars if exactly one column is named."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def index_by_key(df, key: str = "product_id") -> dict:
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


@contextmanager
def settings(spark, changes: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert rows match as multisets; floats may differ by ``tolerance``, relative or absolute."""

    def sort_key(row):
        exact_key = [
            (v is None, str(v)) for v, is_float in zip(row, float_mask) if not is_float
        ]
        return exact_key, [
            (v is None, v or 0.0) for v, is_float in zip(row, float_mask) if is_float
        ]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, int | float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    actual, expected = list(map(tuple, actual)), list(map(tuple, expected))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    float_mask = [
        any(isinstance(v, float) for v in column) for column in zip(*actual, *expected)
    ]
    pairs = zip(sorted(actual, key=sort_key), sorted(expected, key=sort_key))
    mismatches = [
        (a, e) for a, e in pairs if len(a) != len(e) or not all(map(values_match, a, e))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, such as\n{mismatches[0][0]}\nexpected\n{mismatches[0][1]}"


def assert_matches_sql(df, data_dir, sql: str) -> None:
    """Assert ``df`` has the same column names, types and rows as DuckDB's result for ``sql``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = df.toArrow()
    schemas = [
        list(zip(table.column_names, table.schema.types))
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]}\nexpected\n{schemas[1]}"
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )
