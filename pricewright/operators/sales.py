"""Per-product sales time series, ordered by sale date and then by load order."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricewright.functions.expressions import (
    with_expr_columns,
    double,
    to_aliased_columns,
)
from pricewright.functions.numeric import (
    clip,
    last_non_null,
    money_mean,
    relative_change,
    round_scaled,
)
from pricewright.plans.slices import Slices
from pricewright.plans.staging import get_shuffle_partitions

SALE_KEY = ("sale_id", "product_id", "sale_date")
SERIES_ORDER = ("sale_date", "sale_id")
HAS_PRODUCT_AND_DATE = "product_id IS NOT NULL AND sale_date IS NOT NULL"
# A "week" is this many consecutive rows of a product, except in calendar_demand.
WEEK_ROWS = 7
ELASTICITY_LIMIT = 10

# SQL expressions over the output of previous_sale_columns and trailing_demand_columns.
_ELASTICITY = (
    f"try_divide({relative_change('units_sold', 'previous_units')}, "
    f"{relative_change('price', 'previous_price')})"
)
CLIPPED_ELASTICITY = clip(
    _ELASTICITY, double(-ELASTICITY_LIMIT), double(ELASTICITY_LIMIT)
)
ZERO_FILLED_ELASTICITY = f"coalesce({_ELASTICITY}, 0D)"
DEMAND_TREND = "coalesce(try_divide(rolling_units_7d, previous_rolling_units) - 1, 0D)"
INVENTORY_VELOCITY = round_scaled(
    "rolling_units_7d / if(current_stock = 0, 1, current_stock)", 3
)

PRODUCT_MEANS = {"avg_price": money_mean("price"), "base_demand": "avg(units_sold)"}


def filter_dated_sales(sales: DataFrame) -> DataFrame:
    """Select the key, price and units of sales with a non-null product and date."""
    return sales.filter(HAS_PRODUCT_AND_DATE).select(*SALE_KEY, "price", "units_sold")


def split_by_age(sales: DataFrame, days: int) -> tuple[DataFrame, DataFrame]:
    """Split sales into rows at least ``days`` older than the latest sale date, and newer rows."""
    max_date = sales.agg(F.max("sale_date")).collect()[0][0]
    is_old = F.col("sale_date") <= F.date_sub(F.lit(max_date), days)
    return sales.filter(is_old), sales.filter(~is_old)


def sales_series(sales: DataFrame | Slices, growth: int = 1) -> Slices:
    """Return the dated sales, slicing any product that is too large for one task.

    A ``Slices`` input is returned unchanged, so that several operators can reuse it.
    """
    if isinstance(sales, Slices):
        return sales
    # Count before filtering so that no Parquet column has to be decoded.
    return Slices(
        filter_dated_sales(sales), "product_id", SERIES_ORDER, sales.count(), growth
    )


def previous_sale_columns(window: WindowSpec) -> dict[str, Column]:
    return {
        "previous_price": F.lag("price").over(window),
        "previous_units": F.lag("units_sold").over(window),
    }


def trailing_demand_columns(window: WindowSpec) -> dict[str, Column]:
    mean_units = F.avg("units_sold")
    return {
        "rolling_units_7d": mean_units.over(window.rowsBetween(1 - WEEK_ROWS, 0)),
        "previous_rolling_units": mean_units.over(window.rowsBetween(-WEEK_ROWS, -1)),
    }


def forward_demand_columns(window: WindowSpec) -> dict[str, Column]:
    next_week = window.rowsBetween(1, WEEK_ROWS)
    is_complete = F.count("units_sold").over(next_week) == WEEK_ROWS
    return {
        "units_sold_next_7_days": F.when(
            is_complete, F.sum("units_sold").over(next_week)
        )
    }


def with_previous_sale(series: Slices) -> DataFrame:
    return series.with_window_columns(previous_sale_columns(series.window), before=1)


def point_elasticity(sales: DataFrame) -> DataFrame:
    """Compute elasticity between consecutive sales: relative change in units over that in price.

    It is undefined for a product's first row, when an input is null, or when a divisor is 0 (such
    as an unchanged price). In those cases ``clipped`` is null and ``zero_filled`` is 0.
    """
    return with_previous_sale(sales_series(sales)).select(
        *SALE_KEY,
        *to_aliased_columns(
            clipped=CLIPPED_ELASTICITY, zero_filled=ZERO_FILLED_ELASTICITY
        ),
    )


def rolling_demand(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute the seven-row rolling mean of units, its row-over-row change and ratio to stock."""
    series = sales_series(sales)
    df = series.with_window_columns(
        trailing_demand_columns(series.window), before=WEEK_ROWS
    )
    return series.lookup(df, inventory).select(
        *SALE_KEY,
        "rolling_units_7d",
        *to_aliased_columns(
            demand_trend=DEMAND_TREND, inventory_velocity=INVENTORY_VELOCITY
        ),
    )


def forward_demand(sales: DataFrame) -> DataFrame:
    """Sum units over the product's next seven rows; null unless all seven values are present."""
    series = sales_series(sales)
    df = series.with_window_columns(
        forward_demand_columns(series.window), after=WEEK_ROWS
    )
    return df.select(*SALE_KEY, "units_sold_next_7_days")


def dedupe_daily(sales: DataFrame) -> DataFrame:
    """Deduplicate sales by product and date, keeping the first row loaded."""
    first_values = {
        name: f"min_by({name}, sale_id)"
        for name in sales.columns
        if name not in SALE_KEY
    }
    return (
        sales.filter(HAS_PRODUCT_AND_DATE)
        .groupBy("product_id", "sale_date")
        .agg(*to_aliased_columns(sale_id="min(sale_id)", **first_values))
        .select(*sales.columns)
    )


def calendar_demand(sales: DataFrame) -> DataFrame:
    """Fill date gaps in each product's series and compute demand over seven calendar days.

    Missing dates get zero units and a forward-filled price. Sales are deduplicated by date first,
    so the date range bounds the size of each window partition.
    """
    date_window = Window.partitionBy("product_id").orderBy("sale_date")
    # Use an explicit partition count, because gap filling multiplies the rows in each task.
    num_partitions = get_shuffle_partitions(sales.sparkSession)
    daily_sales = dedupe_daily(filter_dated_sales(sales)).repartition(
        num_partitions, "product_id"
    )
    observed = daily_sales.withColumns(
        {
            "price": F.last("price", ignorenulls=True).over(date_window),
            "next_date": F.lead("sale_date").over(date_window),
        }
    )
    gap_filled = with_expr_columns(
        observed,
        gap="explode(sequence(0, coalesce(datediff(next_date, sale_date) - 1, 0)))",
    ).selectExpr(
        "product_id",
        "date_add(sale_date, gap) AS sale_date",
        "gap = 0 AS observed",
        "if(gap = 0, coalesce(units_sold, 0), 0) AS units_sold",
        "price",
    )
    return gap_filled.withColumns(
        trailing_demand_columns(date_window) | forward_demand_columns(date_window)
    ).drop("previous_rolling_units")


def stock_cover(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute each product's days of stock cover at its recent sales rate, and a reorder flag.

    Spark applies the limit of seven rows per product both before and after the shuffle.
    """
    newest_first = Window.partitionBy("product_id").orderBy(*map(F.desc, SERIES_ORDER))
    recent_demand = (
        filter_dated_sales(sales)
        .withColumn("age", F.row_number().over(newest_first))
        .filter(f"age <= {WEEK_ROWS}")
        .groupBy("product_id")
        .agg(
            *to_aliased_columns(
                last_sale_date="max(sale_date)", rolling_units_7d="avg(units_sold)"
            )
        )
    )
    on_hand = "if(current_stock < 0, 0, current_stock)"
    return inventory.join(recent_demand, "product_id", "left").select(
        "product_id",
        "current_stock",
        "last_sale_date",
        "rolling_units_7d",
        *to_aliased_columns(
            inventory_velocity=INVENTORY_VELOCITY,
            days_of_cover=f"if(rolling_units_7d > 0, {on_hand} / rolling_units_7d, NULL)",
            needs_reorder="current_stock <= reorder_threshold",
        ),
    )


def latest_sales(sales: DataFrame) -> DataFrame:
    """Return each product's latest non-null values and means to date. ``sales`` may be a stream."""
    order_by = ", ".join(SERIES_ORDER)
    latest = {
        name: last_non_null(name, order_by)
        for name in ("price", "units_sold", "promotion_status")
    }
    return (
        sales.filter(HAS_PRODUCT_AND_DATE)
        .groupBy("product_id")
        .agg(
            *to_aliased_columns(
                sale_date="max(sale_date)",
                **latest,
                sales_rows="count(*)",
                **PRODUCT_MEANS,
            )
        )
    )
