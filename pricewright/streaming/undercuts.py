"""Track the intervals in which competitors undercut a product, from a stream of observations."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pricewright.operators.competitors import (
    MAX_INTERVAL_GAP_DAYS,
    MIN_UNDERCUT_GAP,
    merge_intervals,
    find_undercut_days,
)
from pricewright.operators.features import get_latest_prices
from pricewright.plans.staging import materialize
from pricewright.schemas import DOUBLE, LONG, STRING, TIMESTAMP, Table, columns
from pricewright.sources.store import Store
from pricewright.streaming.runner import cached, start

UNDERCUT_SPELLS = Table(
    "undercut_spells",
    columns(
        product_id=STRING,
        first_seen=TIMESTAMP,
        last_seen=TIMESTAMP,
        observations=LONG,
        max_gap=DOUBLE,
    ),
    key=("product_id", "first_seen"),
)


def maintain_undercut_spells(
    store: Store,
    observations: DataFrame,
    sales: DataFrame,
    min_gap: float = MIN_UNDERCUT_GAP,
    break_days: int = MAX_INTERVAL_GAP_DAYS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of the intervals in which competitor prices are well below our latest price.

    Our prices are read from ``sales`` when the stream starts. Spark's session windows require a
    watermark, and would drop a late row that bridges two old intervals. Instead, each batch is
    merged with the stored intervals of the affected products.
    """
    prices = materialize(get_latest_prices(sales).select("product_id", "price"))

    def process_batch(batch: DataFrame, tag: str) -> None:
        undercut_days = find_undercut_days(batch, prices, min_gap)
        if not store.has(UNDERCUT_SPELLS.name):
            store.replace(
                UNDERCUT_SPELLS, merge_intervals(undercut_days, break_days), tag
            )
            return
        with cached(undercut_days):
            existing = store.read(UNDERCUT_SPELLS).join(
                undercut_days, "product_id", "left_semi"
            )
            merged = merge_intervals(existing.unionByName(undercut_days), break_days)
            store.upsert(UNDERCUT_SPELLS, merged, remove=existing, tag=tag)

    return start(observations, store, UNDERCUT_SPELLS, process_batch, interval)
