"""Shared corpus helpers for document selection, word tokenization and Arrow batch processing."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A word is a run of characters other than ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ROWS_PER_SLICE = 128


def words(text: Column | str) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids and replacing null text with ``''``."""
    return docs.where("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep the first row per ``doc_id``, ordered by text and then by the remaining columns."""
    other_cols = docs.drop("text").columns
    sort_keys = F.asc_nulls_last("text"), F.to_json(
        F.struct(*(f"`{name}`" for name in other_cols))
    )
    rank_col = unique_column_name(docs, "rank")
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy(*sort_keys))
    return (
        docs.withColumn(rank_col, row_number).where(F.col(rank_col) == 1).drop(rank_col)
    )


def iter_batch_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows from Arrow batches, converting one small slice at a time to limit memory use."""
    for batch in batches:
        for offset in range(0, batch.num_rows, _ROWS_PER_SLICE):
            columns = batch.slice(offset, _ROWS_PER_SLICE).columns
            yield from zip(*(column.to_pylist() for column in columns), strict=True)


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each row's values and flatten the results, using Arrow batches for I/O."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (result for row in iter_batch_rows(batches) for result in func(*row))
        for chunk in batched(results, _ROWS_PER_SLICE):
            yield pa.record_batch(
                list(map(list, zip(*chunk, strict=True))), schema=arrow_schema
            )

    return df.mapInArrow(map_batches, spark_schema)


def score_text(score_fn: Callable[[bytes], float], text: Column | str) -> Column:
    """Return a column that applies ``score_fn`` to each text's UTF-8 bytes using an Arrow UDF."""

    @F.arrow_udf("double")
    def score_batch(column: pa.Array) -> pa.Array:
        return pa.array((score_fn(value.as_py()) for value in column), pa.float64())

    return score_batch(F.coalesce(text, F.lit("")).cast("binary"))
