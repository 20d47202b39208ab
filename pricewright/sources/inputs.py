"""Locate input tables in a folder and validate them against their declared schemas.

A table ``name`` resolves to the Parquet file or folder ``name.parquet``, the CSV file or folder
``name.csv`` (with headers), or the table of that name in a ``Store``. The output folder of a load
job is therefore a valid input folder for the pricing jobs.
"""

from functools import partial
from hashlib import sha256
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pricewright.plans.staging import run_concurrently
from pricewright.schemas import ORDER_FILE_LINES, Table
from pricewright.sources.csv_files import read_csv, read_text_lines
from pricewright.sources.filesystem import Folder
from pricewright.sources.store import Store

# Subfolder of raw order files, used as a fallback when there is no order_file_lines table.
ORDER_FILES = "order_files"


def resolve_table_path(spark: SparkSession, folder: str, table: Table) -> str:
    """Return the path of the file or folder that contains ``table``."""
    input_folder = Folder(spark, folder)
    candidates = [f"{table.name}.parquet", f"{table.name}.csv", table.name]
    if table == ORDER_FILE_LINES:
        candidates.append(ORDER_FILES)
    for name in candidates:
        if input_folder.contains(name):
            return f"{input_folder.path}/{name}"
    raise FileNotFoundError(
        f"{input_folder.path} holds none of {', '.join(candidates)}"
    )


def read_table(
    spark: SparkSession, folder: str, table: Table, multi_line: bool = False
) -> DataFrame:
    """Read one table, failing on a missing column or wrong type before any rows are loaded."""
    path = resolve_table_path(spark, folder, table)
    if path.endswith((".parquet", ".csv")):
        return read_path(spark, path, table, multi_line)
    if path.endswith(f"/{ORDER_FILES}"):
        return read_text_lines(spark, path)
    return Store(spark, folder).read(table)


def read_path(
    spark: SparkSession, path: str, table: Table, multi_line: bool = False
) -> DataFrame:
    """Read a file or folder as CSV with a header if it ends in ``.csv``, otherwise as Parquet."""
    if path.endswith(".csv"):
        return read_csv(spark, path, table, multi_line)
    return table.conform(spark.read.parquet(path))


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read several tables concurrently, since each requires a file listing and a footer read."""
    return run_concurrently(
        spark, *(partial(read_table, spark, folder, table) for table in tables)
    )


def stream_table(
    spark: SparkSession,
    folder: str,
    table: Table,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table's existing and newly arriving Parquet files as a stream."""
    path = f"{str(folder).rstrip('/')}/{table.name}.parquet"
    try:
        table.conform(spark.read.parquet(path))
    except AnalysisException as error:
        # The source may not have any files to validate yet.
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    if Folder(spark, path).is_file():
        # A file stream requires a folder or a glob; this glob matches only the one file.
        path = path.removesuffix("parquet") + "{parquet}"
    reader = spark.readStream.schema(table.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # By default Spark skips a file whose timestamp is a week older than the newest it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path)


def fingerprint(spark: SparkSession, folder: str, *tables: Table) -> int:
    """Return a hash that changes when any of the tables' files is added, removed or rewritten."""
    return _compute_files_digest(
        spark, [resolve_table_path(spark, folder, table) for table in tables]
    )


def compute_content_digest(rows: DataFrame) -> str:
    """Return a digest of the DataFrame's content that is independent of row order."""
    totals = rows.selectExpr(
        "count(*)", "sum(CAST(xxhash64(*) AS decimal(20, 0)))"
    ).first()
    return sha256(repr(tuple(totals)).encode()).hexdigest()[:16]


def source_digest(rows: DataFrame) -> str:
    """Return a digest of file metadata and row count, or of the content if there are no files."""
    files = rows.inputFiles()
    if not files:
        return compute_content_digest(rows)
    return f"{abs(_compute_files_digest(rows.sparkSession, list(map(unquote, files)))):x}_{rows.count()}"


def _compute_files_digest(spark: SparkSession, paths: list[str]) -> int:
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return (
        files.selectExpr("bit_xor(xxhash64(path, length, modificationTime))").first()[0]
        or 0
    )
