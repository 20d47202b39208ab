"""Running per-product aggregates over streams of competitor observations and sales."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pricewright.functions.numeric import merged_mean_aggs
from pricewright.operators.competitors import competitor_weekly
from pricewright.operators.sales import latest_sales
from pricewright.schemas import DATE, DOUBLE, LONG, STRING, Table, columns
from pricewright.sources.store import Store
from pricewright.streaming.runner import upsert_aggregates, start

COMPETITOR_WEEKS = Table(
    "competitor_weeks",
    columns(
        product_id=STRING,
        week_start=DATE,
        observations=LONG,
        mean_price=DOUBLE,
        min_price=DOUBLE,
        max_price=DOUBLE,
    ),
    key=("product_id", "week_start"),
)
# The same table plus the partial sums needed to update each weekly mean incrementally.
_COMPETITOR_WEEK_TOTALS = replace(
    COMPETITOR_WEEKS,
    schema=columns(
        *COMPETITOR_WEEKS.schema, cents=DOUBLE, remainder=DOUBLE, price_rows=LONG
    ),
)
LATEST_SALES = Table(
    "latest_sales",
    columns(
        product_id=STRING,
        sale_date=DATE,
        price=DOUBLE,
        units_sold=LONG,
        promotion_status=STRING,
        sales_rows=LONG,
        avg_price=DOUBLE,
        base_demand=DOUBLE,
    ),
    key=("product_id",),
)


def maintain_competitor_weeks(
    store: Store, observations: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Update each product's weekly competitor price aggregates from a stream of observations.

    Each batch is merged into the matching stored weeks, so no streaming state builds up over time.
    """
    merge_aggs = merged_mean_aggs("mean_price") | {
        "observations": "sum(observations)",
        "min_price": "min(min_price)",
        "max_price": "max(max_price)",
    }

    def process_batch(batch: DataFrame, tag: str) -> None:
        upsert_aggregates(
            store,
            _COMPETITOR_WEEK_TOTALS,
            competitor_weekly(batch),
            "week_start",
            tag,
            **merge_aggs
        )

    return start(observations, store, COMPETITOR_WEEKS, process_batch, interval)


def maintain_latest_sales(
    store: Store, sales: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Update each product's last known values and running means from a stream of sales.

    Spark keeps one state row per product and emits aggregates only for products that changed.
    """

    def process_batch(batch: DataFrame, tag: str) -> None:
        store.upsert(LATEST_SALES, batch, tag=tag)

    return start(latest_sales(sales), store, LATEST_SALES, process_batch, interval)
