"""Historical analysis: price change outcomes, confidence intervals and as-of recommendations."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.expressions import (
    with_expr_columns,
    double,
    to_aliased_columns,
)
from pricewright.functions.numeric import money_mean
from pricewright.functions.prices import DAYS_PER_WEEK
from pricewright.operators import features
from pricewright.operators.curve_search import FLATTEST, STEEPEST, STEPS_PER_UNIT
from pricewright.operators.curves import summarize_prices, with_curves
from pricewright.operators.pricing import recommend_prices
from pricewright.operators.sales import filter_dated_sales, dedupe_daily, sales_series
from pricewright.plans.slices import Slices
from pricewright.policy import STANDARD_POLICY, PricingPolicy

# The half-width of a 95% confidence interval, in standard errors.
CONFIDENCE_Z_SCORE = 1.96


def constant_price_periods(sales: DataFrame) -> DataFrame:
    """Return each product's constant-price periods with start date, sales days and weekly revenue.

    Days with null units or without a positive price are ignored and do not end a period. Sales are
    deduplicated to one row per product and day, so the date range bounds each window partition.
    """
    daily = dedupe_daily(filter_dated_sales(sales)).filter(
        "units_sold IS NOT NULL AND price > 0"
    )
    date_window = Window.partitionBy("product_id").orderBy("sale_date")
    weekly_revenue_expr = f"{DAYS_PER_WEEK} * price * avg(units_sold)"
    return (
        daily.withColumn(
            "has_moved", F.col("price") != F.lag("price").over(date_window)
        )
        .withColumn("spell_no", F.count_if("has_moved").over(date_window))
        .groupBy("product_id", "spell_no", "price")
        .agg(
            *to_aliased_columns(
                first_day="min(sale_date)", days="count(*)", revenue=weekly_revenue_expr
            )
        )
    )


def price_change_outcomes(sales: DataFrame, curves: DataFrame) -> DataFrame:
    """Compare weekly revenue before and after each price change with the curve's prediction."""
    period_window = Window.partitionBy("product_id").orderBy("spell_no")
    lag_columns = {
        f"old_{name}": F.lag(name).over(period_window)
        for name in ("price", "days", "revenue")
    }
    changes = (
        constant_price_periods(sales).withColumns(lag_columns).filter("spell_no > 0")
    )
    return changes.join(curves, "product_id").selectExpr(
        "product_id",
        "first_day AS change_date",
        "old_price",
        "price AS new_price",
        "old_days",
        "days AS new_days",
        "old_revenue",
        "revenue AS new_revenue",
        "b",
        "is_fallback",
        "old_revenue * pow(price / old_price, 1 + b) AS predicted_revenue",
        "revenue > old_revenue AS paid_off",
    )


def recommendation_confidence(
    sales: DataFrame | Slices, recommendations: DataFrame
) -> DataFrame:
    """Compute each elasticity's confidence interval and whether it supports the pricing decision.

    A decision is supported if the whole interval is below -1 (decrease) or above -1 (increase).
    The standard error comes from linearizing the curve at its fitted parameters. It is null for a
    fallback curve, an exponent at either bound, or fewer than three rows.
    """
    series = sales_series(sales)
    rows = series.with_group_totals(series.rows, least_price="min(price)")
    group_keys = ["product_id", "decision", "b", "is_fallback"]
    rows = series.lookup(rows, recommendations.select(*group_keys, "a"), "inner")
    # Shift log prices by the minimum, which has the most weight, to avoid cancellation in spread.
    rows = with_expr_columns(
        rows, mean="a * pow(price, b)", x="ln(try_divide(price, least_price))"
    )
    weight = "mean * mean"
    product_stats = rows.groupBy(*group_keys).agg(
        *to_aliased_columns(
            sales_rows="count(*)",
            error="sum(pow(units_sold - mean, 2))",
            spread=f"sum({weight} * x * x) - try_divide(pow(sum({weight} * x), 2), sum({weight}))",
        )
    )
    exponent_bounds = ", ".join(
        double(step / STEPS_PER_UNIT) for step in (STEEPEST, FLATTEST)
    )
    has_std_error = f"NOT is_fallback AND sales_rows >= 3 AND spread > 0 AND b NOT IN ({exponent_bounds})"
    std_error_expr = (
        f"if({has_std_error}, sqrt(try_divide(error, (sales_rows - 2) * spread)), NULL)"
    )
    margin_of_error = f"{double(CONFIDENCE_Z_SCORE)} * std_error"
    product_stats = with_expr_columns(product_stats, std_error=std_error_expr)
    intervals = with_expr_columns(
        product_stats, b_low=f"b - {margin_of_error}", b_high=f"b + {margin_of_error}"
    )
    return intervals.selectExpr(
        "product_id",
        "decision",
        "sales_rows",
        "b",
        "std_error",
        "b_low",
        "b_high",
        "CASE decision WHEN 'decrease' THEN (b_high < -1) IS TRUE "
        "WHEN 'increase' THEN (b_low > -1) IS TRUE END AS supported",
    )


def get_month_end_dates(sales: DataFrame) -> list[dt.date]:
    """Return the last day of every month that has a dated sale, in ascending order."""
    month_ends = filter_dated_sales(sales).select(F.last_day("sale_date")).distinct()
    return sorted(row[0] for row in month_ends.collect())


def recommendations_as_of(
    run_dates: Sequence[dt.date],
    sales: DataFrame,
    competitors: DataFrame,
    inventory: DataFrame,
    policy: PricingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Compute curves and recommendations for each ``run_date`` from rows dated on or before it.

    All runs share one scan and one shuffle of the sales. A row's price change depends only on
    earlier rows, so it is computed once; the row is then exploded within its task for every run
    that includes it. The task count therefore scales with rows times runs. Curves are fitted before
    the joins, so these carry a few values per product and run instead of the full price summary.
    """
    date_literals = ", ".join(f"DATE '{run_date}'" for run_date in run_dates)

    def explode_run_dates(rows: DataFrame, date_expr: str) -> DataFrame:
        run_date_expr = f"explode(CAST(array({date_literals}) AS array<date>))"
        return with_expr_columns(rows, run_date=run_date_expr).filter(
            f"run_date >= {date_expr}"
        )

    run_keys = ["product_id", "run_date"]
    series = sales_series(sales, growth=len(run_dates))
    price_changes = explode_run_dates(features.with_price_moves(series), "sale_date")
    snapshots = with_curves(
        features.derive_snapshot_columns(
            summarize_prices(price_changes, run_keys, **features.LAST_MOVE_AGGS)
        )
    )
    competitor_slices = Slices(
        competitors, "product_id", ["intel_id"], growth=len(run_dates)
    )
    observations = explode_run_dates(
        competitor_slices.partitioned(competitor_slices.rows), "date(recorded_at)"
    )
    competitor_averages = observations.groupBy(*run_keys).agg(
        *to_aliased_columns(competitor_price=money_mean("competitor_price"))
    )
    snapshots = features.with_market_price(
        snapshots,
        competitor_averages,
        lookup=lambda rows, _: rows.join(competitor_averages, run_keys, "left"),
    )
    return recommend_prices(features.with_cost(snapshots, inventory, policy), policy)
