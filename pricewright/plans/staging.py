"""Intermediate tables in the shared checkpoint directory, and other plan execution helpers."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricewright.sources.filesystem import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_TASK_BYTES_KEY = "spark.pricewright.maxTaskBytes"
_DEFAULT_TASK_BYTES = 128 << 20

Stage = Callable[[DataFrame], DataFrame]


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory accessible to all executors that is deleted when the application exits."""
    sc = spark.sparkContext
    base_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not base_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    return Folder(spark, base_dir).make_temporary(f"pricewright-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so that several plans can reuse the result.

    The written table survives executor loss, supports column pruning, and has a known size for
    Spark's broadcast decisions.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def staging_area(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like ``materialize`` whose tables are deleted when the block exits.

    Results needed afterwards must be materialized or collected within the block.
    """
    scratch_dir = create_scratch_dir(spark)

    def stage(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/tables/{uuid.uuid4().hex}"
        df.write.parquet(path, compression="zstd")
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield stage
    finally:
        Folder(spark, scratch_dir).remove("tables")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, working_bytes: int) -> int:
    """Estimate the tasks needed to keep per-task memory use within ``MAX_TASK_BYTES_KEY``."""
    max_task_bytes = int(spark.conf.get(MAX_TASK_BYTES_KEY, str(_DEFAULT_TASK_BYTES)))
    return math.ceil(working_bytes / max_task_bytes)


def repartition_for_explode(df: DataFrame, key: str) -> DataFrame:
    """Repartition ``df`` by a unique key before an explode.

    Adaptive query execution sizes tasks by their input, so a small table that explodes into a large
    one would run in a single task. It honours an explicit partition count unless the data is
    already partitioned that way, which hashing the key prevents.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), F.xxhash64(key))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, such as model coefficients, that needs no Python worker."""
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
