"""Incrementally update daily sales as order lines arrive."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pricewright.functions.numeric import merged_mean_aggs, money_sums
from pricewright.operators.orders import daily_sales
from pricewright.schemas import DAILY_SALES, DOUBLE, LONG, ORDER_HEADERS, Table, columns
from pricewright.sources.layouts import build_hash_layout
from pricewright.sources.store import Store
from pricewright.streaming.runner import upsert_aggregates, start

# Daily sales plus the partial sums needed to update each day's mean price incrementally.
LIVE_DAILY_SALES = Table(
    "live_daily_sales",
    columns(*DAILY_SALES.schema, cents=DOUBLE, remainder=DOUBLE, price_rows=LONG),
    key=DAILY_SALES.key,
)
ORDER_LAYOUT = build_hash_layout("order_id")
LIVE_HEADERS = ORDER_LAYOUT.table(replace(ORDER_HEADERS, name="live_order_headers"))


def maintain_daily_sales(
    store: Store, items: DataFrame, headers: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Update daily sales from a stream of order lines and a static table of order headers.

    Each batch is merged into the matching stored days. A stateful aggregation would keep every
    product-day in state indefinitely, and Spark would not split a join skewed by a huge order.
    The headers are hash-partitioned by order id at startup, so each batch can prune its scan.
    """
    headers = store.replace(
        LIVE_HEADERS, ORDER_LAYOUT.place(headers.drop("order_status"))
    )
    merge_aggs = merged_mean_aggs("price") | {"units_sold": "sum(units_sold)"}

    def process_batch(batch: DataFrame, tag: str) -> None:
        updates = daily_sales(
            batch, ORDER_LAYOUT.near(headers, batch), **money_sums("price")
        )
        upsert_aggregates(
            store, LIVE_DAILY_SALES, updates, "sale_date", tag, **merge_aggs
        )

    return start(items, store, LIVE_DAILY_SALES, process_batch, interval)
