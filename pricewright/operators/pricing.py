"""Signals, guardrails and the price search.

These operators work on a *price book*: the snapshot joined with each product's demand curve. They
only add columns, so a full run is a single projection and reports need no join for their inputs.
"""

from pyspark.sql import DataFrame

from pricewright.functions import prices
from pricewright.functions.expressions import (
    with_expr_columns,
    double,
    double_array,
    to_aliased_columns,
)
from pricewright.functions.numeric import percent_change, round_exact, round_scaled
from pricewright.functions.signals import (
    highest_multiplier,
    lowest_multiplier,
    signal_label,
)
from pricewright.operators import features
from pricewright.operators.competitors import competitor_average
from pricewright.operators.curves import CURVE_COLUMNS, summarize_prices, with_curves
from pricewright.operators.sales import PRODUCT_MEANS, sales_series
from pricewright.plans.slices import Slices
from pricewright.plans.staging import repartition_for_explode
from pricewright.policy import STANDARD_POLICY, PricingPolicy

SEARCH_RESULT_COLUMNS = (
    "current_price",
    "optimal_price",
    "predicted_demand",
    "optimal_revenue",
    "decision",
)


def build_price_book(snapshot: DataFrame, curves: DataFrame) -> DataFrame:
    """Add ``a``, ``b``, ``r2`` and ``is_fallback`` to the snapshot, null if there is no curve."""
    return snapshot.join(
        curves.selectExpr("product_id", *CURVE_COLUMNS), "product_id", "left"
    )


def _latest_prices_and_summary(sales: DataFrame | Slices) -> DataFrame:
    """Combine ``get_latest_prices`` and ``summarize_prices`` in one scan and one shuffle."""
    price_changes = features.with_price_moves(sales_series(sales))
    return features.derive_snapshot_columns(
        summarize_prices(price_changes, ["product_id"], **features.LAST_MOVE_AGGS)
    )


def fit_curves_with_last_price_change(sales: DataFrame | Slices) -> DataFrame:
    """Return each product's curve, means and ``LAST_MOVE_AGGS``, even with no price change."""
    price_changes = features.with_price_moves(sales_series(sales))
    fitted = with_curves(
        summarize_prices(price_changes, ["product_id"], **features.LAST_MOVE_AGGS)
    )
    return fitted.selectExpr(
        "product_id", *CURVE_COLUMNS, *PRODUCT_MEANS, "n", *features.LAST_MOVE_AGGS
    )


def latest_prices_with_curves(sales: DataFrame) -> DataFrame:
    """Return each product's latest price with a newly fitted curve."""
    return with_curves(_latest_prices_and_summary(sales)).selectExpr(
        "product_id", "price", *CURVE_COLUMNS
    )


def build_current_price_book(
    sales: DataFrame | Slices,
    competitors: DataFrame,
    inventory: DataFrame,
    policy: PricingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Build the price book directly from the core tables, refitting the curves."""
    latest = _latest_prices_and_summary(sales)
    averages = competitor_average(competitors)
    # Join before fitting: Spark loses partitioning information after a Python step.
    book = with_curves(features.enrich_snapshot(latest, averages, inventory, policy))
    return book.selectExpr(
        "product_id", "sale_date", *features.FEATURE_COLUMNS, *CURVE_COLUMNS
    )


def filter_priceable(
    df: DataFrame, policy: PricingPolicy = STANDARD_POLICY
) -> DataFrame:
    return df.filter(f"price >= {double(policy.min_price)}")


def with_signals(
    snapshot: DataFrame, policy: PricingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add a label column for each signal in the policy."""
    return with_expr_columns(
        snapshot, **{signal.column: signal_label(signal) for signal in policy.signals}
    )


def with_multiplier_range(
    df: DataFrame, policy: PricingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add ``lo`` and ``hi``, the range of multipliers that all signal labels allow."""
    with_bounds = with_expr_columns(
        df, lo=lowest_multiplier(policy), hi=highest_multiplier(policy)
    )
    lo, hi = map(double, policy.conflict_range)
    return with_expr_columns(
        with_bounds, lo=f"if(lo < hi, lo, {lo})", hi=f"if(lo < hi, hi, {hi})"
    )


def pricing_signals(
    snapshot: DataFrame, policy: PricingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the signal labels and the multiplier range derived from them."""
    return with_multiplier_range(with_signals(snapshot, policy), policy)


def search_prices(
    book: DataFrame,
    policy: PricingPolicy = STANDARD_POLICY,
    multipliers: str | None = None,
) -> DataFrame:
    """Add ``SEARCH_RESULT_COLUMNS`` for the best feasible candidate, or else the current price.

    The current price may be kept even below the margin floor. A product without a curve keeps its
    price, with zero demand. ``multipliers`` is an array expression that restricts the search to a
    subset of the policy's multipliers.
    """
    feasible = prices.feasible_prices("price", policy, multipliers)
    optimized = with_expr_columns(book, _winner=prices.best_price("price", feasible))
    with_demand = with_expr_columns(optimized, _demand=prices.weekly_demand("_winner"))
    return with_expr_columns(
        with_demand,
        current_price=round_exact("price"),
        optimal_price=round_exact("_winner"),
        predicted_demand=round_exact("_demand"),
        optimal_revenue=round_exact("_winner * _demand"),
        decision=prices.decision("_winner", "price"),
    ).drop("_winner", "_demand")


def optimize_prices(
    book: DataFrame, policy: PricingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Find each priceable product's revenue-maximizing price, subject only to the guardrails."""
    return search_prices(filter_priceable(book, policy), policy)


def recommend_prices(
    book: DataFrame, policy: PricingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Find the revenue-maximizing price within the guardrails and the signals' multiplier range."""
    labelled = pricing_signals(filter_priceable(book, policy), policy)
    return search_prices(labelled, policy, prices.multipliers_in_range(policy))


def with_revenue_impact(recommendations: DataFrame) -> DataFrame:
    """Add weekly revenue before and after repricing. Requires curve columns and ``base_demand``.

    Both revenues use the published, rounded values, so a hold can show a small change. Without a
    curve, baseline revenue is based on mean demand and is reported entirely as a loss.
    """
    fallback_revenue = f"current_price * base_demand * {prices.DAYS_PER_WEEK}"
    revenues = with_expr_columns(
        recommendations,
        has_curve="a IS NOT NULL",
        old_revenue=f"if(a IS NULL, {fallback_revenue}, {prices.weekly_revenue('current_price')})",
        new_revenue="optimal_price * predicted_demand",
    )
    change = "(new_revenue - old_revenue)"
    return with_expr_columns(
        revenues,
        revenue_change=change,
        revenue_change_pct=round_scaled(
            f"{change} / if(old_revenue = 0, 1D, old_revenue) * 100"
        ),
        price_change_pct=round_scaled(percent_change("optimal_price", "current_price")),
    )


def revenue_impact(recommendations: DataFrame, book: DataFrame) -> DataFrame:
    """Apply ``with_revenue_impact`` to recommendations stored without their price book columns."""
    inputs = book.select("product_id", "base_demand", "a", "b")
    return with_revenue_impact(recommendations.join(inputs, "product_id"))


def price_candidates(
    df: DataFrame, policy: PricingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Explode priceable products by multiplier, adding ``step_no`` and ``candidate_price``."""
    exploded = filter_priceable(df, policy).selectExpr(
        "*", f"posexplode({double_array(policy.multipliers)}) AS (step_no, multiplier)"
    )
    candidate = prices.candidate_price("price", "multiplier")
    return with_expr_columns(exploded, step_no="step_no + 1", candidate_price=candidate)


def price_guardrails(
    snapshot: DataFrame, policy: PricingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Flag candidates between the floor and ceiling, and current prices below the floor."""
    floor = prices.floor_price("price", policy)
    ceiling = prices.ceiling_price("price", policy)
    return price_candidates(snapshot, policy).selectExpr(
        "product_id",
        "step_no",
        "multiplier",
        "price",
        "candidate_price",
        f"{floor} AS floor_price",
        f"{ceiling} AS ceiling_price",
        f"candidate_price BETWEEN {floor} AND {ceiling} AS feasible",
        f"price < {floor} AS below_floor",
    )


def price_ladder(book: DataFrame, policy: PricingPolicy = STANDARD_POLICY) -> DataFrame:
    """Compute weekly demand and revenue at every candidate price, including infeasible ones."""
    return price_candidates(book, policy).select(
        "product_id",
        "step_no",
        "multiplier",
        "candidate_price",
        *_demand_and_revenue_columns("candidate_price"),
    )


def demand_curve_points(
    recommendations: DataFrame, num_points: int = 200, max_change: float = 0.30
) -> DataFrame:
    """Sample each demand curve at evenly spaced prices for plotting.

    ``max_change`` is the largest relative change from the current price in either direction. Two
    extra points mark the current and recommended prices.
    """
    curves = recommendations.select(
        "product_id", "current_price", "optimal_price", "a", "b"
    )
    points = with_expr_columns(
        repartition_for_explode(curves, "product_id"),
        point_no=f"explode(sequence(0, {num_points + 1}))",
    )
    multiplier = f"{double(1 - max_change)} + {double(2 * max_change)} * point_no / {num_points - 1}"

    def select_by_kind(curve: str, current: str, optimal: str) -> str:
        return f"if(point_no < {num_points}, {curve}, if(point_no = {num_points}, {current}, {optimal}))"

    points = with_expr_columns(
        points,
        point_kind=select_by_kind("'curve'", "'current'", "'optimal'"),
        price=select_by_kind(
            f"current_price * ({multiplier})", "current_price", "optimal_price"
        ),
    )
    return points.select(
        "product_id",
        "point_no",
        "point_kind",
        "price",
        *_demand_and_revenue_columns("price"),
    )


def _demand_and_revenue_columns(price: str) -> list:
    return to_aliased_columns(
        weekly_demand=prices.weekly_demand(price),
        weekly_revenue=prices.weekly_revenue(price),
    )
