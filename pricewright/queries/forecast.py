"""Training dataset and demand forecasting queries."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.jobs import forecast as jobs
from pricewright.operators import forest, linear, statistics, training
from pricewright.operators.sales import SALE_KEY
from pricewright.operators.training import FEATURES, IS_TEST, IS_TRAIN, TARGET
from pricewright.plans.staging import materialize
from pricewright.queries.shared import forecast_features
from pricewright.schemas import CORE_TABLES, INVENTORY_COST, TRAINING_DATASET
from pricewright.sources.inputs import read_table, read_tables
from pricewright.sources.store import Store


def _build_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.training_dataset(*read_tables(spark, data_dir, *CORE_TABLES))


def _build_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.time_split(
        materialize(_build_dataset(spark, data_dir).drop("product_id"))
    )


def _create_store_with_dataset(dataset: DataFrame) -> Store:
    store = Store.scratch(dataset.sparkSession)
    store.replace(TRAINING_DATASET, dataset)
    return store


def build_training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the six forecast features and next-week target for sales with no missing values."""
    tables = read_tables(spark, data_dir, *CORE_TABLES)
    return jobs.build_training_dataset(Store.scratch(spark), *tables).rows


def publish_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training dataset as CSV with a header row and read it back."""
    tables = read_tables(spark, data_dir, *CORE_TABLES)
    return jobs.publish_training_features(Store.scratch(spark), *tables).rows


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the dataset chronologically into train (earliest 70%) and test sets."""
    return training.time_split(
        materialize(_build_dataset(spark, data_dir).select(*SALE_KEY))
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random 80/20 train/test split of the dataset."""
    return training.random_split(_build_dataset(spark, data_dir).select(*SALE_KEY))


def feature_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each forecast feature, including exact quartiles."""
    return statistics.describe(
        materialize(_build_dataset(spark, data_dir).select(*FEATURES)), FEATURES
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail quantiles for each forecast feature in a single pass."""
    return statistics.approx_quantiles(_build_dataset(spark, data_dir), FEATURES)


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the target and features, excluding ``units_sold``."""
    columns = [*(name for name in FEATURES if name != "units_sold"), TARGET]
    return statistics.correlation_matrix(_build_dataset(spark, data_dir), columns)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the forecast features to z-scores using only training set statistics."""
    split_df = _build_time_split(spark, data_dir)
    standardized = statistics.standardize(split_df, split_df.filter(IS_TRAIN), FEATURES)
    return standardized.selectExpr(
        "sale_id", "split", *(f"{name}_z" for name in FEATURES)
    )


def linear_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and persist a linear model on a chronological split, then score the test set."""
    return jobs.linear_demand_forecast(
        _create_store_with_dataset(_build_dataset(spark, data_dir))
    ).rows


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the linear model's test errors with a baseline that predicts the training mean."""
    split_df = _build_time_split(spark, data_dir)
    return linear.regression_metrics(
        linear.fit_linear(split_df.filter(IS_TRAIN)), split_df.filter(IS_TEST)
    )


def coefficient_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the linear model's features by coefficient magnitude."""
    train_df = _build_time_split(spark, data_dir).filter(IS_TRAIN)
    return linear.build_coefficient_table(spark, linear.fit_linear(train_df)).drop(
        "target_mean"
    )


def walk_forward_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the linear model each quarter and evaluate it on the following quarter."""
    return linear.walk_forward_validation(materialize(_build_dataset(spark, data_dir)))


def score_latest_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's demand with the stored linear model at current and 5% higher prices."""
    store = Store.scratch(spark)
    features = materialize(forecast_features(spark, data_dir))
    jobs.train_linear_model(store, training.drop_incomplete_rows(features))
    return jobs.score_latest_demand(store, features).rows


def forest_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and persist a 100-tree random forest, then score every row."""
    return jobs.forest_demand_forecast(
        _create_store_with_dataset(_build_dataset(spark, data_dir))
    ).rows


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the forecast features by importance in the stored random forest."""
    store = Store.scratch(spark)
    jobs.train_forest_model(
        store, materialize(_build_dataset(spark, data_dir).drop("product_id"))
    )
    return forest.feature_importance(spark, jobs.stored_forest(store))


def forest_price_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find optimal feasible prices using the stored random forest instead of demand curves."""
    store = Store.scratch(spark)
    features = materialize(forecast_features(spark, data_dir))
    inventory = read_table(spark, data_dir, INVENTORY_COST)
    jobs.train_forest_model(store, training.drop_incomplete_rows(features))
    return jobs.forest_price_search(store, features, inventory).rows
