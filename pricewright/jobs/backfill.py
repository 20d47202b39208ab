"""Backfill point-in-time price recommendations for each month end."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewright.jobs.outcome import Outcome, finish_job
from pricewright.operators.hindsight import get_month_end_dates, recommendations_as_of
from pricewright.plans.staging import create_local_dataframe
from pricewright.policy import STANDARD_POLICY, PricingPolicy
from pricewright.schemas import (
    BOOLEAN,
    CORE_TABLES,
    DATE,
    DOUBLE,
    STRING,
    Table,
    columns,
)
from pricewright.sources.store import Store

PRICING_RUNS = Table(
    "pricing_runs",
    columns(
        product_id=STRING,
        b=DOUBLE,
        is_fallback=BOOLEAN,
        current_price=DOUBLE,
        optimal_price=DOUBLE,
        predicted_demand=DOUBLE,
        optimal_revenue=DOUBLE,
        decision=STRING,
        run_date=DATE,
    ),
    key=("run_date", "product_id"),
    layout=("run_date",),
)


def backfill_pricing_runs(
    store: Store,
    sales: DataFrame,
    competitors: DataFrame,
    inventory: DataFrame,
    months: Sequence[str] | None = None,
    policy: PricingPolicy = STANDARD_POLICY,
) -> Outcome:
    """Write a pricing run for each month end, using only the rows dated on or before it.

    If ``months`` is given (e.g. "2025-03"), only those runs are replaced. The result contains all
    stored runs, each with the price recommended by the immediately preceding run.
    """
    input_dfs = list(map(Table.conform, CORE_TABLES, (sales, competitors, inventory)))
    run_dates = get_month_end_dates(input_dfs[0])
    backfill_dates = [
        day for day in run_dates if months is None or f"{day:%Y-%m}" in months
    ]
    runs = recommendations_as_of(backfill_dates, *input_dfs, policy)
    if months is None or not store.has(PRICING_RUNS.name):
        store.replace(PRICING_RUNS, runs)
    else:
        is_backfill_month = F.date_format("run_date", "yyyy-MM").isin(list(months))
        store.upsert(
            PRICING_RUNS,
            runs,
            remove=store.read(PRICING_RUNS).filter(is_backfill_month),
        )

    calendar = create_local_dataframe(
        store.spark, pairwise(run_dates), columns(before=DATE, run_date=DATE)
    )
    product_window = Window.partitionBy("product_id").orderBy("run_date")
    is_consecutive = F.lag("run_date").over(product_window) == F.col("before")
    previous_price = F.when(is_consecutive, F.lag("optimal_price").over(product_window))
    history = store.read(PRICING_RUNS).join(calendar, "run_date", "left")
    history = history.withColumn("previous_optimal_price", previous_price).drop(
        "before"
    )
    return finish_job("backfill", history, runs_stored=lambda: len(backfill_dates))
