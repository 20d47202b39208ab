"""Demand curve analyses: holdout backtest, elasticity drift, promotion lift and category fits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from pricewright.functions.expressions import with_expr_columns, to_aliased_columns
from pricewright.functions.numeric import money_mean, percent_change
from pricewright.functions.prices import daily_demand
from pricewright.operators import curve_search
from pricewright.operators.curve_search import FLATTEST, STEEPEST, STEPS_PER_UNIT
from pricewright.operators.curves import fit_curves, summarize_prices, with_curves
from pricewright.operators.orders import MIN_HISTORY_DAYS, attach_category_or_unknown
from pricewright.operators.sales import sales_series
from pricewright.plans.joins import lookup
from pricewright.plans.slices import Slices
from pricewright.plans.staging import repartition_for_explode, materialize
from pricewright.schemas import DOUBLE

# Spacing of the candidate exponents, in grid steps, for each pass of the category search.
_SEARCH_STRIDES = (998, 32, 1)


def _fittable_series(sales: DataFrame) -> Slices:
    return sales_series(sales.filter("units_sold IS NOT NULL AND price > 0"))


def curve_backtest(
    sales: DataFrame, train_percent: int = 70, min_days: int = MIN_HISTORY_DAYS
) -> DataFrame:
    """Evaluate each product's curve against a mean baseline on a chronological train/test split."""
    series = _fittable_series(sales)
    eligible_products = (
        series.rows.groupBy("product_id")
        .agg(
            *to_aliased_columns(
                cut=f"count(*) * {train_percent} div 100",
                days="count(DISTINCT sale_date)",
            )
        )
        .filter(f"days >= {min_days}")
    )
    numbered = series.lookup(
        series.with_running_total("place"), eligible_products, "inner"
    )
    rows = materialize(
        numbered.selectExpr(
            *series.keys, "price", "units_sold", "place <= cut AS is_train"
        )
    )
    train = rows.filter("is_train")
    test = rows.filter("NOT is_train")
    models = with_curves(summarize_prices(train, ["product_id"]))
    return (
        series.lookup(test, models)
        .groupBy("product_id")
        .agg(
            *to_aliased_columns(
                train_rows="max(n)",
                test_rows="count(*)",
                b="max(b)",
                is_fallback="max(is_fallback)",
                mae=f"avg(abs(units_sold - {daily_demand('price')}))",
                baseline_mae="avg(abs(units_sold - base_demand))",
            )
        )
    )


def elasticity_drift(sales: DataFrame) -> DataFrame:
    """Return each product's exponent per calendar quarter and for its previous fitted quarter."""
    rows = sales_series(sales).rows_by_group
    with_quarter = with_expr_columns(rows, quarter_start="trunc(sale_date, 'quarter')")
    quarter_window = Window.partitionBy("product_id").orderBy("quarter_start")
    return (
        fit_curves(with_quarter, ["product_id", "quarter_start"])
        .filter("NOT is_fallback")
        .select("product_id", "quarter_start", "sales_rows", "b", "r2")
        .withColumns(
            {
                "previous_quarter": F.lag("quarter_start").over(quarter_window),
                "previous_b": F.lag("b").over(quarter_window),
            }
        )
    )


def promotion_lift(sales: DataFrame) -> DataFrame:
    """Estimate each product's promotional lift in units sold, controlling for price.

    The curve is fitted on non-promotion days only. Products that cannot be fitted are excluded, as
    their price effect is unknown. A large lift means that promotions bias the all-sales curve.
    """
    is_promoted = "(trim(promotion_status) RLIKE '(?i)^yes$') IS TRUE"
    regular = _fittable_series(sales.filter(f"NOT ({is_promoted})"))
    promoted = _fittable_series(sales.filter(is_promoted))
    curves = fit_curves(regular.rows_by_group, ["product_id"])
    expected_units_expr = f"sum({daily_demand('price')})"
    return (
        promoted.lookup(promoted.rows, curves.filter("NOT is_fallback"), "inner")
        .groupBy("product_id")
        .agg(
            *to_aliased_columns(
                promoted_rows="count(*)",
                regular_price="max(avg_price)",
                promoted_price=money_mean("price"),
                promoted_units="sum(units_sold)",
                expected_units=expected_units_expr,
                lift_pct=percent_change("sum(units_sold)", expected_units_expr),
            )
        )
    )


def category_demand_curves(
    sales: DataFrame, products: DataFrame, translation: DataFrame
) -> DataFrame:
    """Fit one least-squares exponent per category, with a separate scale for each product.

    This provides a curve for products with too little price history to fit individually. A
    category in which no product has a price change defaults to ``b = -1``.
    """
    summaries = summarize_prices(
        _fittable_series(sales).rows_by_group, ["product_id"]
    ).selectExpr(
        "product_id",
        "n AS sales_rows",
        "cells",
        "curvature",
        "least_price < most_price AS varies",
    )
    summaries = materialize(
        repartition_for_explode(
            attach_category_or_unknown(summaries, products, translation), "product_id"
        )
    )
    category_steps = _find_best_category_steps(summaries.filter("varies"))
    with_best_step = lookup(
        summaries, category_steps, "category", spread_by="product_id", how="left"
    )
    with_best_step = with_best_step.fillna({"best_step": -STEPS_PER_UNIT})
    scale_udf = F.arrow_udf(curve_search.scale_at, DOUBLE)
    return with_best_step.select(
        "product_id",
        "category",
        "sales_rows",
        scale_udf("cells", "best_step").alias("a"),
        *to_aliased_columns(b=f"best_step / {STEPS_PER_UNIT}"),
    )


def _find_best_category_steps(summaries: DataFrame) -> DataFrame:
    """Find each category's ``best_step``, the grid step that maximizes its products' total gain.

    No task has to hold a whole category. Each pass computes gains per product, sums them by
    category and exponent, and refines the intervals that could contain a better exponent.
    """
    gains_udf = F.arrow_udf(curve_search.gains_at, ArrayType(DOUBLE))
    category_window = Window.partitionBy("category")
    step_window = category_window.orderBy("step")
    candidates = with_expr_columns(
        summaries, step=f"sequence({STEEPEST}, {FLATTEST}, {_SEARCH_STRIDES[0]})"
    )
    for stride, next_stride in zip(_SEARCH_STRIDES, (*_SEARCH_STRIDES[1:], 1)):
        totals = (
            candidates.withColumn("gain", gains_udf("cells", "step"))
            .selectExpr("category", "curvature", "inline(arrays_zip(step, gain))")
            .groupBy("category", "step")
            .agg(*to_aliased_columns(gain="sum(gain)", curvature="sum(curvature)"))
        )
        intervals = totals.withColumns(
            {
                "next_step": F.lead("step").over(step_window),
                "next_gain": F.lead("gain").over(step_window),
                "best_gain": F.max("gain").over(category_window),
                "best_step": F.expr("max_by(step, struct(gain, -step))").over(
                    category_window
                ),
            }
        )
        error_bound = f"curvature * pow((next_step - step) / {STEPS_PER_UNIT}, 2) / 8"
        can_improve = f"greatest(gain, next_gain) + {error_bound} > best_gain"
        refined_steps = (
            f"array_append(sequence(step, next_step, {next_stride}), next_step)"
        )
        refined_grid = materialize(
            intervals.filter(f"next_step - step <= {stride}")
            .filter(f"best_step IN (step, next_step) OR {can_improve}")
            .groupBy("category", "best_step")
            .agg(
                *to_aliased_columns(
                    step=f"array_distinct(flatten(collect_list({refined_steps})))"
                )
            )
        )
        candidates = lookup(summaries, refined_grid, "category", spread_by="product_id")
    return refined_grid.select("category", "best_step")
