"""Training dataset and train/test splits for demand forecasting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.draws import DEFAULT_SEED, Draws
from pricewright.functions.expressions import with_expr_columns, double
from pricewright.operators.competitors import competitor_average
from pricewright.operators.sales import (
    DEMAND_TREND,
    INVENTORY_VELOCITY,
    SERIES_ORDER,
    WEEK_ROWS,
    ZERO_FILLED_ELASTICITY,
    forward_demand_columns,
    previous_sale_columns,
    sales_series,
    trailing_demand_columns,
)
from pricewright.plans.ranking import with_global_row_number
from pricewright.schemas import TRAINING_DATASET

FEATURES = (
    "units_sold",
    "price",
    "price_elasticity",
    "inventory_velocity",
    "price_gap",
    "demand_trend",
)
TARGET = "units_sold_next_7_days"
IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"


def build_forecast_features(
    sales: DataFrame, competitors: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Build the features and next-week target for every dated sale, leaving unknown values null.

    All windows share one shuffle and one sort. Competitor prices are averaged before the join to
    avoid row fan-out.
    """
    series = sales_series(sales)
    window = series.window
    window_cols = (
        previous_sale_columns(window)
        | trailing_demand_columns(window)
        | forward_demand_columns(window)
    )
    df = series.with_window_columns(window_cols, before=WEEK_ROWS, after=WEEK_ROWS)
    df = series.lookup(series.lookup(df, competitor_average(competitors)), inventory)
    return with_expr_columns(
        df,
        price_elasticity=ZERO_FILLED_ELASTICITY,
        inventory_velocity=INVENTORY_VELOCITY,
        price_gap="price - competitor_price",
        demand_trend=DEMAND_TREND,
    ).selectExpr(*TRAINING_DATASET.columns)


def drop_incomplete_rows(
    df: DataFrame, required_cols: Sequence[str] = (*FEATURES, TARGET)
) -> DataFrame:
    """Drop rows with a null in any of ``required_cols``."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in required_cols))


def training_dataset(
    sales: DataFrame, competitors: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Build the training dataset from sales whose features and target are all non-null."""
    return drop_incomplete_rows(build_forecast_features(sales, competitors, inventory))


def latest_features(features: DataFrame) -> DataFrame:
    """Return each product's latest scorable ``build_forecast_features`` row; no target needed."""
    latest_row = F.max(F.struct(*SERIES_ORDER, *FEATURES)).alias("newest")
    scorable = drop_incomplete_rows(features, FEATURES)
    return (
        scorable.groupBy("product_id").agg(latest_row).select("product_id", "newest.*")
    )


def shift_price(features: DataFrame, amount: str) -> DataFrame:
    """Increase ``price`` and ``price_gap`` by ``amount``, holding competitor prices constant."""
    return with_expr_columns(
        features, price=f"price + ({amount})", price_gap=f"price_gap + ({amount})"
    )


def time_split(dataset: DataFrame, train_percent: int = 70) -> DataFrame:
    """Add ``split``: 'train' for the earliest ``train_percent`` of rows, rounded down, else 'test'.

    Daily row counts determine the cutoff date, so only that date's rows need to be ranked.
    ``dataset`` is scanned several times, so it should be a stored or materialized table.
    """
    daily_counts = sorted(dataset.groupBy("sale_date").count().collect())
    train_rows_left = (
        sum(row_count for _, row_count in daily_counts) * train_percent // 100
    )
    is_train = F.lit(True)
    for day, row_count in daily_counts:
        if train_rows_left < row_count:
            cutoff_day_ids = dataset.filter(F.col("sale_date") == day).select("sale_id")
            ranked = with_global_row_number(
                cutoff_day_ids, ["sale_id"], "place", row_count
            )
            first_test_id = (
                ranked.filter(f"place = {train_rows_left + 1}").collect()[0].sale_id
            )
            is_train = F.struct("sale_date", "sale_id") < F.struct(
                F.lit(day).alias("sale_date"),
                F.lit(first_test_id).cast("long").alias("sale_id"),
            )
            break
        train_rows_left -= row_count
    return dataset.withColumn("split", F.when(is_train, "train").otherwise("test"))


def random_split(
    dataset: DataFrame, test_fraction: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a deterministic ``split``: 'test' with probability ``test_fraction``, else 'train'."""
    random_value = Draws("sale_id", seed).unit("split")
    return with_expr_columns(
        dataset, split=f"if({random_value} < {double(test_fraction)}, 'test', 'train')"
    )
