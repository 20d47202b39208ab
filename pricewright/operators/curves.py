"""Demand curves ``units = a * price^b``, fitted by bounded least squares on raw units.

Spark reduces each product's rows to a small summary using partial aggregation, regardless of the
number of rows or distinct prices. ``curve_search`` then finds the exponent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.expressions import with_expr_columns, to_aliased_columns
from pricewright.functions.numeric import (
    sub_cent_remainder,
    mean_from_sums,
    round_exact,
    to_whole_cents,
)
from pricewright.operators import curve_search
from pricewright.operators.curve_search import CELLS_PER_LOG_UNIT, SERIES_TERMS
from pricewright.operators.sales import sales_series
from pricewright.plans.slices import SLICE_COLUMN, Slices
from pricewright.schemas import DEMAND_CURVES, DOUBLE, columns

CURVE_COLUMNS = ("a", "b", "r2", "is_fallback")
CURVE_DIGITS = 4

# Total sum of squares of units about their mean. Most of the mean correction uses exact integer
# arithmetic, as doubles would suffer catastrophic cancellation for large, nearly equal values.
_AS_INTEGER_DECIMAL = "AS decimal(19, 0)"
_UNITS_REMAINDER = "(units - rint(units / n) * n)"
_INTEGER_MEAN_CORRECTION = f"try_cast(rint(units / n) {_AS_INTEGER_DECIMAL}) * try_cast(units + {_UNITS_REMAINDER} {_AS_INTEGER_DECIMAL})"
_EXACT_TOTAL_SUM_OF_SQUARES = f"double(exact_squares - {_INTEGER_MEAN_CORRECTION}) - pow({_UNITS_REMAINDER}, 2) / n"
_TOTAL_SUM_OF_SQUARES = (
    f"coalesce({_EXACT_TOTAL_SUM_OF_SQUARES}, squares - units * units / n)"
)


def summarize_prices(
    sales: DataFrame, keys: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Aggregate each group to one row of fit inputs: totals, a ``curvature`` bound and ``cells``.

    The number of cells depends on a group's price range, not its row count: at most 512 per
    factor of e, or under 10,000 from a cent to a million. ``extra_aggs`` are additional
    aggregates; each must be able to re-aggregate its own partial results.
    """
    # Input already partitioned by slice needs no shuffle for this first aggregation.
    slice_keys = [SLICE_COLUMN] if SLICE_COLUMN in sales.columns else []
    by_price = sales.groupBy(*keys, *slice_keys, "price").agg(
        *to_aliased_columns(
            n="count(*)",
            unit_rows="count(units_sold)",
            units="sum(double(units_sold))",
            squares="sum(double(units_sold) * units_sold)",
            exact_squares=f"try_sum(CAST(units_sold {_AS_INTEGER_DECIMAL}) * CAST(units_sold {_AS_INTEGER_DECIMAL}))",
            least_units="min(units_sold)",
            most_units="max(units_sold)",
            **extra_aggs,
        )
    )
    cell_centre = f"rint(ln(price) * {CELLS_PER_LOG_UNIT}) / {CELLS_PER_LOG_UNIT}"
    by_price = with_expr_columns(
        by_price,
        centre=cell_centre,
        distance=f"ln(price) - {cell_centre}",
        price_rows="if(price IS NULL, 0, n)",
        cents=f"n * {to_whole_cents('price')}",
        remainder=f"n * {sub_cent_remainder('price')}",
        least_price="price",
        most_price="price",
    )
    sum_columns = (
        "n",
        "unit_rows",
        "price_rows",
        "units",
        "squares",
        "cents",
        "remainder",
    )
    merge_aggs = {
        **{name: f"sum({name})" for name in sum_columns},
        "exact_squares": "if(count(exact_squares) = count(*), try_sum(exact_squares), NULL)",
        **{name: f"min({name})" for name in ("least_units", "least_price")},
        **{name: f"max({name})" for name in ("most_units", "most_price")},
        **extra_aggs,
    }
    power_sums = [
        f"sum(double({weight}){' * distance' * power})"
        for weight in ("n", "units")
        for power in range(SERIES_TERMS)
    ]
    summary = (
        by_price.groupBy(*keys, "centre")
        .agg(
            *to_aliased_columns(
                cell=f"array(centre, {', '.join(power_sums)})", **merge_aggs
            )
        )
        .groupBy(*keys)
        .agg(
            *to_aliased_columns(
                cells="flatten(sort_array(collect_list(cell)))", **merge_aggs
            ),
            *to_aliased_columns(scatter_in_cells=f"sum({_TOTAL_SUM_OF_SQUARES})"),
        )
    )
    # The gain is the squared projection of units sold onto the unit vector along price^b. The
    # norm of that vector's second derivative in b is at most log_price_range^2 / sqrt(12).
    # If no row has positive units sold, the gain is 0 for every b.
    log_price_range = "(ln(most_price) - ln(least_price))"
    return with_expr_columns(
        summary,
        curvature=f"if(most_units > 0, squares * pow({log_price_range}, 2) / sqrt(3), 0D)",
        avg_price=mean_from_sums(),
        base_demand="try_divide(units, unit_rows)",
    )


def with_curves(summary: DataFrame) -> DataFrame:
    """Add ``CURVE_COLUMNS`` to ``summarize_prices`` output: ``a >= 0`` and ``b`` in [-5, -0.01].

    A group with a null value, a non-positive price, or only one distinct price cannot be fitted.
    It falls back to the constant-revenue curve through its means (``b = -1``) and is flagged with
    ``is_fallback``. Fitted values are rounded to four decimals; fallback values are not rounded.
    """
    needs_fallback = "least(price_rows, unit_rows) < n OR least_price <= 0 OR least_price = most_price"
    fit_udf = F.arrow_udf(curve_search.fit, columns(a=DOUBLE, b=DOUBLE, error=DOUBLE))
    best_fit = fit_udf(F.expr(f"if({needs_fallback}, array(), cells)"), "curvature")
    # A decreasing curve fits constant units exactly only if they are all zero.
    scored = with_expr_columns(
        summary.withColumn("best", best_fit),
        is_fallback=needs_fallback,
        r2="CASE WHEN least_units = most_units THEN if(most_units = 0, 1D, 0D) "
        f"ELSE 1 - try_divide(scatter_in_cells + best.error, {_TOTAL_SUM_OF_SQUARES}) END",
    )
    return with_expr_columns(
        scored,
        a=_round_or_fallback("best.a", "base_demand * avg_price"),
        b="if(is_fallback, -1D, best.b)",
        r2=_round_or_fallback("r2", "0D"),
    )


def _round_or_fallback(fitted_expr: str, fallback_expr: str) -> str:
    return f"if(is_fallback, {fallback_expr}, {round_exact(fitted_expr, CURVE_DIGITS)})"


def fit_curves(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit one curve per group and return it with the group's means and row count."""
    return select_output_columns(with_curves(summarize_prices(sales, keys)), keys)


def select_output_columns(fitted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the ``with_curves`` columns to store, rounding the means like the curve parameters."""
    mean_exprs = (
        f"{_round_or_fallback(name, name)} AS {name}"
        for name in ("avg_price", "base_demand")
    )
    return fitted.selectExpr(*keys, *CURVE_COLUMNS, *mean_exprs, "n AS sales_rows")


def fit_demand_curves(sales: DataFrame | Slices) -> DataFrame:
    """Fit each product's demand curve on all of its dated sales."""
    curves = fit_curves(sales_series(sales).rows_by_group, ["product_id"])
    return curves.selectExpr(*DEMAND_CURVES.columns)


def curve_fit_summary(curves: DataFrame) -> DataFrame:
    """Summarize goodness of fit and exponents in a single row, including fallback curves."""
    stat_aggs = {
        f"{statistic}_{name}": f"{statistic}({name})"
        for name in ("r2", "b")
        for statistic in ("mean", "min", "max")
    }
    return curves.agg(
        *to_aliased_columns(
            products_fitted="count(*)", failed_fits="count_if(is_fallback)", **stat_aggs
        )
    )
