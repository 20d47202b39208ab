"""Summary and detail reports for a pricing run."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.expressions import (
    with_expr_columns,
    double,
    to_aliased_columns,
    string,
)
from pricewright.functions.numeric import money_mean, percent_change, round_scaled
from pricewright.functions.prices import margin_floor
from pricewright.operators.curves import CURVE_COLUMNS
from pricewright.operators.orders import attach_category_or_unknown
from pricewright.operators.pricing import SEARCH_RESULT_COLUMNS
from pricewright.plans.ranking import with_global_row_number, top_n_rows
from pricewright.policy import STANDARD_POLICY, PricingPolicy

DECISIONS = ("increase", "decrease", "hold")
DECISION_COUNTS = {f"{name}s": f"count_if(decision = '{name}')" for name in DECISIONS}
# Weekly losses below this threshold are treated as rounding error.
REVENUE_LOSS_TOLERANCE = 1.0

# Each ranking is (list name, metric column, whether to sort descending).
REVENUE_RANKINGS = (
    ("top_gains", "revenue_change", True),
    ("top_losses", "revenue_change", False),
)
DEMAND_RANKINGS = (
    ("high_demand", "predicted_demand", True),
    ("low_demand", "predicted_demand", False),
)

_PRICE_CHANGE = percent_change("optimal_price", "current_price")


def recommendation_summary(recommendations: DataFrame) -> DataFrame:
    """Return product and decision counts, mean predicted demand and unweighted mean price change."""
    return recommendations.agg(
        *to_aliased_columns(
            products="count(*)",
            **DECISION_COUNTS,
            mean_predicted_demand=round_scaled(money_mean("predicted_demand")),
            mean_price_change_pct=round_scaled(f"avg({_PRICE_CHANGE})"),
        )
    )


def decision_distribution(recommendations: DataFrame) -> DataFrame:
    """Return the count and share of products for each decision that occurs."""
    stack_args = ", ".join(f"'{name}', {name}s" for name in DECISIONS)
    return (
        recommendations.agg(*to_aliased_columns(total="count(*)", **DECISION_COUNTS))
        .selectExpr(
            "total", f"stack({len(DECISIONS)}, {stack_args}) AS (decision, products)"
        )
        .filter("products > 0")
        .selectExpr("decision", "products", "products / total AS share")
    )


def revenue_kpis(impact: DataFrame) -> DataFrame:
    """Return one row with old and new weekly revenue, overall lift and decision counts."""
    revenue_columns = ("old_revenue", "new_revenue", "revenue_change")
    return impact.agg(
        *to_aliased_columns(
            products="count(*)",
            **{name: f"coalesce(sum({name}), 0D)" for name in revenue_columns},
            lift_pct="try_divide(sum(revenue_change), sum(old_revenue)) * 100",
            **DECISION_COUNTS,
        )
    )


def product_extremes(
    df: DataFrame,
    rankings: Sequence[tuple[str, str, bool]] = REVENUE_RANKINGS + DEMAND_RANKINGS,
    top_n: int = 5,
) -> DataFrame:
    """Return the ``top_n`` products per ranking. Top losses may include the smallest gains.

    ``df`` is scanned once per ranking, so it should be a stored or materialized table.
    """

    def rank_products(list_name: str, metric: str, descending: bool) -> DataFrame:
        metrics = df.selectExpr(
            "product_id", f"{metric} AS metric_value", "current_price", "optimal_price"
        )
        sort_keys = ["-metric_value" if descending else "metric_value", "product_id"]
        return top_n_rows(metrics, sort_keys, top_n, "list_rank").selectExpr(
            f"{string(list_name)} AS list_name",
            "list_rank",
            *metrics.columns,
            f"{round_scaled(_PRICE_CHANGE)} AS price_change_pct",
        )

    return reduce(DataFrame.unionByName, (rank_products(*spec) for spec in rankings))


def revenue_losses(
    impact: DataFrame, tolerance: float = REVENUE_LOSS_TOLERANCE
) -> DataFrame:
    """Return products whose recommendation reduces weekly revenue by more than ``tolerance``."""
    return impact.filter(f"revenue_change < {double(-tolerance)}")


def impact_report(
    impact: DataFrame, policy: PricingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Rank every product in the stored impact table by revenue change and by price change."""
    report = impact.selectExpr(
        "product_id",
        "current_price",
        "optimal_price",
        "price_change_pct",
        "predicted_demand",
        "old_revenue",
        "new_revenue",
        "revenue_change",
        "revenue_change_pct",
        "decision",
        *policy.signal_columns,
        "CASE WHEN price_change_pct > 0 THEN 'up' WHEN price_change_pct < 0 THEN 'down' "
        "ELSE 'flat' END AS price_move",
        "if(revenue_change >= 0, 'gain', 'loss') AS outcome",
    )
    row_count = impact.count()
    by_revenue = with_global_row_number(
        report, ["-revenue_change", "product_id"], "revenue_rank", row_count
    )
    return with_global_row_number(
        by_revenue, ["price_change_pct", "product_id"], "price_rank", row_count
    )


def product_detail(
    impact: DataFrame,
    product_ids: Sequence[str] | None = None,
    policy: PricingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return prices, revenue, signals and curves for ``product_ids`` (all products by default).

    If the plan reads from the core tables, the product filter is pushed down to their scans.
    """
    if product_ids is not None:
        impact = impact.filter(F.col("product_id").isin(list(product_ids)))
    return impact.selectExpr(
        "product_id",
        "current_price",
        "optimal_price",
        "price_change_pct",
        "predicted_demand",
        "optimal_revenue",
        "revenue_change",
        "revenue_change_pct",
        *policy.signal_columns,
        "a",
        "b",
        "r2",
        "is_fallback",
    )


def lookup_products(
    requested_ids: DataFrame, impact: DataFrame, snapshot: DataFrame, curves: DataFrame
) -> DataFrame:
    """Look up a run's results for each distinct id in ``requested_ids`` by exact match.

    ``status`` is 'priced', 'curve_only' for a product that was fitted but not priced, or
    'not_found'.
    """
    snapshot_dates = snapshot.selectExpr("product_id", "sale_date AS snapshot_date")
    priced = impact.join(snapshot_dates, "product_id")
    status = "nvl2(decision, 'priced', nvl2(is_fallback, 'curve_only', 'not_found'))"
    return (
        requested_ids.select("product_id")
        .dropna()
        .distinct()
        .join(priced, "product_id", "left")
        .join(curves, "product_id", "left")
        .selectExpr(
            "product_id",
            f"{status} AS status",
            "snapshot_date",
            *SEARCH_RESULT_COLUMNS,
            "old_revenue",
            "new_revenue",
            *STANDARD_POLICY.signal_columns,
            *CURVE_COLUMNS,
        )
    )


def category_revenue_impact(
    impact: DataFrame, products: DataFrame, translation: DataFrame
) -> DataFrame:
    """Return each category's decision counts, revenue, mean exponent and top-gaining product."""
    return (
        attach_category_or_unknown(impact, products, translation)
        .groupBy("category")
        .agg(
            *to_aliased_columns(
                products="count(*)",
                **DECISION_COUNTS,
                old_revenue="sum(old_revenue)",
                new_revenue="sum(new_revenue)",
                lift_pct=percent_change("sum(new_revenue)", "sum(old_revenue)"),
                mean_b="avg(b)",
                top_product_id="min(struct(-revenue_change, product_id)).product_id",
            )
        )
    )


def margin_impact(
    impact: DataFrame, policy: PricingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute old and new weekly gross profit, and flag held prices below the margin floor."""
    return impact.selectExpr(
        "product_id",
        "cost_price",
        "current_price",
        "optimal_price",
        "decision",
        "(current_price - cost_price) * old_revenue / current_price AS old_profit",
        "(optimal_price - cost_price) * predicted_demand AS new_profit",
        f"optimal_price < {margin_floor(policy)} AS below_margin",
    )


def stockout_risk(recommendations: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return products whose stock cannot cover a week of demand at the recommended price.

    No signal uses stock levels, so a recommendation can assume sales that cannot be fulfilled.
    Products with unknown stock are excluded.
    """
    with_stock = recommendations.join(
        inventory.filter("current_stock IS NOT NULL"), "product_id"
    )
    with_shortfall = with_expr_columns(
        with_stock, short_units="predicted_demand - greatest(current_stock, 0)"
    )
    return with_shortfall.filter("short_units > 0").selectExpr(
        "product_id",
        "decision",
        "optimal_price",
        "predicted_demand",
        "current_stock",
        "short_units",
        "short_units * optimal_price AS revenue_at_risk",
    )
