"""Read and write CSV files with headers, and read raw text files as numbered lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pricewright.schemas import STRING, Table

# Multiline CSV files are not splittable, so keep the output files small.
_ROWS_PER_FILE = 1_000_000
MAX_PLAIN_CSV_ROWS_KEY = "spark.pricewright.maxPlainCsvRows"

_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": _ROWS_PER_FILE,
}
# Disable column pruning so that a wrong field count fails regardless of the columns selected.
_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "mode": "FAILFAST",
    "enforceSchema": False,
    "columnPruning": False,
}
# An unquoted empty field is always read as null. Setting nullValue to a Unicode noncharacter
# preserves quoted empty strings.
_NO_NULL_VALUE = chr(0xFFFF)
_FIELD_PATTERN = '(?:(?:"[^"]*+")++|[^",]*+)'
_RECORD_PATTERN = f"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+$"


def write_csv(rows: DataFrame, path: str, expected_rows: int = 0) -> None:
    """Write a new folder of CSV files with headers that round-trip through ``read_written_csv``.

    The files are gzipped if ``expected_rows`` exceeds the ``MAX_PLAIN_CSV_ROWS_KEY`` setting.
    """
    max_plain_rows = int(
        rows.sparkSession.conf.get(MAX_PLAIN_CSV_ROWS_KEY, str(_ROWS_PER_FILE))
    )
    compression = "gzip" if expected_rows > max_plain_rows else None
    rows.write.options(**_WRITE_OPTIONS).csv(path, compression=compression)


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    reader = spark.read.options(**_READ_OPTIONS, multiLine=True, lineSep="\n")
    return reader.schema(schema).csv(path, nullValue=_NO_NULL_VALUE)


def read_header_schema(spark: SparkSession, path: str, table: Table) -> StructType:
    """Build a schema from a CSV header using the declared types; other columns are strings."""
    names = spark.read.options(**_READ_OPTIONS).csv(path).columns
    table.require_columns(names)
    declared_types = {field.name: field.dataType for field in table.schema}
    return StructType(
        [StructField(name, declared_types.get(name, STRING)) for name in names]
    )


def read_csv(
    spark: SparkSession, path: str, table: Table, multi_line: bool = False
) -> DataFrame:
    """Read a CSV export with the schema of ``table``, matching columns by header name.

    Extra columns and a byte order mark are ignored, and an empty field is null, quoted or not. A
    missing column fails immediately; a malformed record or unparseable value fails when it is
    read. Files are split across tasks only if a scan confirms that every line is a complete record.
    ``multi_line`` skips that scan, for exports known to contain quoted line breaks.
    """
    schema = read_header_schema(spark, path, table)
    partial_records = spark.read.text(path).filter(
        ~F.col("value").rlike(_RECORD_PATTERN)
    )
    reader = spark.read.options(
        **_READ_OPTIONS, multiLine=multi_line or not partial_records.isEmpty()
    )
    return table.conform(reader.schema(schema).csv(path))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 files as rows of ``file_name``, ``line_no`` (1-based) and ``line_text``.

    Large files are read in parallel blocks. Lines are numbered within their block, then
    offset by the line count of the preceding blocks.
    """
    block_keys = ["file_name", "block_start"]
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS block_start",
        "value AS line_text",
    )
    window = (
        Window.partitionBy("file_name")
        .orderBy("block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        lines.groupBy(*block_keys)
        .count()
        .withColumn("skipped", F.sum("count").over(window))
    )
    block_line_no = F.row_number().over(
        Window.partitionBy(*block_keys).orderBy("read_order")
    )
    return (
        lines.withColumn("read_order", F.monotonically_increasing_id())
        .withColumn("in_block", block_line_no)
        .join(offsets, block_keys)
        .selectExpr(
            "file_name", "coalesce(skipped, 0L) + in_block AS line_no", "line_text"
        )
    )
