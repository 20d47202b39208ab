"""Reprice products as their sales arrive."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pricewright.operators.competitors import competitor_average
from pricewright.operators.features import enrich_snapshot, get_latest_prices
from pricewright.operators.pricing import build_price_book, recommend_prices
from pricewright.operators.sales import HAS_PRODUCT_AND_DATE, sales_series
from pricewright.plans.staging import materialize
from pricewright.policy import STANDARD_POLICY, PricingPolicy
from pricewright.schemas import (
    DATE,
    DEMAND_CURVES,
    RECOMMENDATIONS,
    SALES_HISTORY,
    Table,
    columns,
)
from pricewright.sources.layouts import build_hash_layout
from pricewright.sources.store import Store
from pricewright.streaming.runner import cached, start

PRODUCT_LAYOUT = build_hash_layout("product_id")
RECEIVED_SALES = PRODUCT_LAYOUT.table(replace(SALES_HISTORY, name="received_sales"))
LIVE_RECOMMENDATIONS = Table(
    "live_recommendations",
    columns(*RECOMMENDATIONS.schema, snapshot_date=DATE),
    key=("product_id",),
)


def maintain_recommendations(
    store: Store,
    sales: DataFrame,
    competitors: DataFrame,
    inventory: DataFrame,
    policy: PricingPolicy = STANDARD_POLICY,
    interval: str | None = None,
) -> StreamingQuery:
    """Reprice the products in each batch of sales using the stored demand curves.

    A late row can invalidate any earlier price change, so bounded per-product state is not enough.
    Sales are appended to a table that is hash-partitioned by product, and the affected products are
    recomputed from their partitions.
    """
    curves = store.read(DEMAND_CURVES)
    competitor_prices = materialize(competitor_average(competitors))

    def process_batch(batch: DataFrame, tag: str) -> None:
        store.append(RECEIVED_SALES, PRODUCT_LAYOUT.place(batch), tag)
        with cached(batch.select("product_id").distinct()) as affected_products:
            history = PRODUCT_LAYOUT.near(store.read(RECEIVED_SALES), affected_products)
            latest_prices = get_latest_prices(
                sales_series(history).only(affected_products)
            )
            snapshot = enrich_snapshot(
                latest_prices, competitor_prices, inventory, policy
            )
            recommendations = recommend_prices(
                build_price_book(snapshot, curves), policy
            )
            updates = recommendations.withColumnRenamed("sale_date", "snapshot_date")
            store.upsert(
                LIVE_RECOMMENDATIONS, updates, remove=affected_products, tag=tag
            )

    return start(
        sales.filter(HAS_PRODUCT_AND_DATE),
        store,
        LIVE_RECOMMENDATIONS,
        process_batch,
        interval,
    )
