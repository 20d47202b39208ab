"""End-to-end repricing pipelines, from order lines to revenue impact."""

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession

from pricewright.functions.draws import DEFAULT_SEED
from pricewright.functions.expressions import to_aliased_columns
from pricewright.jobs import pricing
from pricewright.jobs.load import (
    DEMAND_ASSUMPTIONS,
    build_sales_history,
    load_hybrid_market_tables,
)
from pricewright.jobs.outcome import Outcome
from pricewright.operators.curves import CURVE_COLUMNS
from pricewright.operators.orders import MIN_HISTORY_DAYS
from pricewright.policy import STANDARD_POLICY, PricingPolicy
from pricewright.schemas import (
    COMPETITOR_INTELLIGENCE,
    CORE_TABLES,
    DEMAND_CURVES,
    INVENTORY_COST,
    LATEST_FEATURES,
    ORDER_TABLES,
    RECOMMENDATIONS,
    REVENUE_IMPACT,
    SALES_HISTORY,
)
from pricewright.sources.inputs import fingerprint, read_tables
from pricewright.sources.store import Store

log = logging.getLogger(__name__)

_INPUT_TABLES = (*ORDER_TABLES, COMPETITOR_INTELLIGENCE, INVENTORY_COST)


def reprice_from_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    policy: PricingPolicy = STANDARD_POLICY,
    min_days: int = MIN_HISTORY_DAYS,
) -> Outcome:
    """Run the load, retrain, recommend and assess stages, resuming after the last completed one.

    Outputs are tagged with a hash of the input files and settings. A stage is complete only if all
    its outputs have the current tag, so changed inputs trigger a full rerun.
    """
    items, headers, competitors, inventory = read_tables(
        spark, input_dir, *_INPUT_TABLES
    )
    run_key = repr((fingerprint(spark, input_dir, *_INPUT_TABLES), policy, min_days))
    tag = hashlib.sha256(run_key.encode()).hexdigest()[:16]
    store = Store(spark, output_dir)

    def load() -> None:
        store.replace(SALES_HISTORY, build_sales_history(items, headers, min_days), tag)

    def retrain() -> None:
        sales = store.read(SALES_HISTORY)
        pricing.retrain_demand_model(store, sales, competitors, inventory, policy, tag)

    def recommend() -> None:
        pricing.recommend_prices(store, policy)

    def assess() -> None:
        pricing.revenue_impact(store)

    outputs_by_stage = {
        load: [SALES_HISTORY],
        retrain: pricing.MODEL_TABLES,
        recommend: [RECOMMENDATIONS],
        assess: [REVENUE_IMPACT],
    }
    stages_run = []
    for stage, outputs in outputs_by_stage.items():
        if stages_run or any(store.last_tag(table.name) != tag for table in outputs):
            stage()
            stages_run.append(stage.__name__)
        else:
            log.info("stage %s is already finished", stage.__name__)
    return Outcome(_build_summary(store), {"stages_run": stages_run})


def reprice_from_profiles(
    store: Store,
    items: DataFrame,
    headers: DataFrame,
    products: DataFrame,
    translation: DataFrame,
    policy: PricingPolicy = STANDARD_POLICY,
    top_products: int | None = None,
    seed: int = DEFAULT_SEED,
) -> Outcome:
    """Run the repricing pipeline on synthetic demand for a catalog with sparse sales.

    The result compares each fitted elasticity with the one used to generate the demand.
    """
    load_hybrid_market_tables(
        store, items, headers, products, translation, top_products, seed
    )
    report = pricing.retrain_demand_model(
        store, *map(store.read, CORE_TABLES), policy
    ).report
    report |= pricing.recommend_prices(store, policy).report
    impact = pricing.revenue_impact(store)
    joined_df = store.read(DEMAND_ASSUMPTIONS)
    for stored_df in (
        store.read(DEMAND_CURVES),
        store.read(LATEST_FEATURES),
        impact.rows,
    ):
        joined_df = joined_df.join(stored_df, "product_id", "left")
    comparison = joined_df.selectExpr(
        "product_id",
        "category",
        "real_avg_price",
        "elasticity AS assumed_elasticity",
        *CURVE_COLUMNS,
        "price AS snapshot_price",
        "cost_price",
        "current_price",
        "optimal_price",
        "predicted_demand",
        "decision",
        *policy.signal_columns,
        "old_revenue",
        "new_revenue",
    )
    return Outcome(comparison, report | impact.report)


def _build_summary(store: Store) -> DataFrame:
    sales_days = (
        store.read(SALES_HISTORY)
        .groupBy("product_id")
        .agg(*to_aliased_columns(sales_days="count(*)"))
    )
    return (
        store.read(REVENUE_IMPACT)
        .join(sales_days, "product_id")
        .join(
            store.read(DEMAND_CURVES).select("product_id", "b", "is_fallback"),
            "product_id",
        )
        .selectExpr(
            "product_id",
            "sales_days",
            "b",
            "is_fallback",
            "current_price",
            "optimal_price",
            "predicted_demand",
            "decision",
            "old_revenue",
            "new_revenue",
            "revenue_change",
        )
    )
