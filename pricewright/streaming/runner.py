"""Helpers for running streaming queries that write their micro-batches to a store."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricewright.functions.expressions import to_aliased_columns
from pricewright.schemas import Table
from pricewright.sources.store import Store


def start(
    stream: DataFrame,
    store: Store,
    table: Table,
    process_batch: Callable[[DataFrame, str], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` on each micro-batch.

    The last step of ``process_batch`` must write ``table`` with the given tag, so that a batch
    replayed after a restart is skipped if the table already has its tag.
    With an ``interval`` such as "5 minutes" the query runs until it is stopped. Without one it
    processes the available data and terminates. The checkpoint is kept in the store, so in both
    cases the next run resumes from it.
    """

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch_{batch_id}"
        if store.last_tag(table.name) != tag:
            process_batch(batch, tag)
        else:
            # The batch must still run so that Spark commits the state of a streaming aggregation.
            batch.write.format("noop").mode("append").save()

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/_streams/{table.name}")
        .foreachBatch(process_batch_once)
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start()


def read_matching_rows(
    store: Store, table: Table, rows: DataFrame, rising: str
) -> DataFrame:
    """Return the stored rows whose key appears in ``rows``.

    ``rising`` is a key column that mostly increases over time. Its range in ``rows`` is pushed down
    to the scan, which can then skip most of a long history.
    """
    min_value, max_value = rows.agg(F.min(rising), F.max(rising)).collect()[0]
    in_range = store.read(table).filter(F.col(rising).between(min_value, max_value))
    return in_range.join(rows, list(table.key), "left_semi")


def upsert_aggregates(
    store: Store,
    table: Table,
    updates: DataFrame,
    rising: str,
    tag: str,
    **merge_aggs: str,
) -> None:
    """Merge a batch's aggregates with matching stored rows using ``merge_aggs``, then upsert."""
    if not store.has(table.name):
        store.replace(table, updates, tag)
        return
    with cached(updates):
        combined = read_matching_rows(store, table, updates, rising).unionByName(
            updates
        )
        store.upsert(
            table,
            combined.groupBy(*table.key).agg(*to_aliased_columns(**merge_aggs)),
            tag=tag,
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame that is reused within a batch, and unpersist it on exit.

    Caching eagerly gives Spark size statistics before any join against it is planned.
    """
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()
