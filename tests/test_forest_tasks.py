"""Test that every random forest training job passes MLlib partitions of bounded size."""

from unittest.mock import patch

import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from pricewright.operators.training import IS_TRAIN
from pricewright.plans.staging import MAX_TASK_BYTES_KEY
from pricewright.queries import forecast
from tests.support import settings, values


class ReachedTraining(Exception):
    pass


def assert_trains_in_small_tasks(spark, query, data_dir):
    train_count = forecast.random_split(spark, data_dir).filter(IS_TRAIN).count()
    # A scan would read all files in one task; the bootstrap samples of 100 trees alone need ten.
    conf = {
        MAX_TASK_BYTES_KEY: str(train_count * 40),
        "spark.sql.files.minPartitionNum": "1",
    }
    fit_patch = patch.object(RandomForestRegressor, "fit", side_effect=ReachedTraining)
    with settings(spark, conf), fit_patch as mock_fit:
        with pytest.raises(ReachedTraining):
            query(spark, data_dir)
        partition_sizes = values(
            mock_fit.call_args.args[0].groupBy(F.spark_partition_id()).count(), "count"
        )
    assert (
        sum(partition_sizes) == train_count and max(partition_sizes) <= train_count / 10
    )


def test_forecast_trains_in_small_tasks(spark, odd_dir):
    assert_trains_in_small_tasks(spark, forecast.forest_demand_forecast, odd_dir)


def test_price_search_trains_in_small_tasks(spark, odd_dir):
    assert_trains_in_small_tasks(spark, forecast.forest_price_search, odd_dir)


def test_feature_importance_trains_in_small_tasks(spark, odd_dir):
    assert_trains_in_small_tasks(spark, forecast.forest_feature_importance, odd_dir)


@pytest.fixture
def mostly_empty_splits(spark):
    """Configure Spark to write two files of one row group each and read them as many splits."""
    conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.files.maxPartitionBytes": "1k",
    }
    with settings(spark, conf):
        yield


def test_empty_splits_do_not_increase_price_search_task_size(
    spark, odd_dir, mostly_empty_splits
):
    assert_trains_in_small_tasks(spark, forecast.forest_price_search, odd_dir)


def test_empty_splits_do_not_increase_feature_importance_task_size(
    spark, odd_dir, mostly_empty_splits
):
    assert_trains_in_small_tasks(spark, forecast.forest_feature_importance, odd_dir)
