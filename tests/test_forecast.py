"""Test forecasts against NumPy least squares and evaluate them on held-out rows."""

import numpy as np
import pandas as pd
import pytest

from pricewright.functions.expressions import with_expr_columns
from pricewright.operators import linear, training
from pricewright.operators.training import FEATURES, TARGET
from pricewright.queries import forecast as queries
from pricewright.queries.forecast_sql import BUILD_TRAINING_DATASET
from pricewright.schemas import CORE_TABLES, SchemaError
from pricewright.sources.inputs import read_tables
from tests.support import assert_same_rows, connect_duckdb, values

FEATURE_COLUMNS = list(FEATURES)


def load_training_dataset(data_dir) -> pd.DataFrame:
    with connect_duckdb(data_dir) as connection:
        return (
            connection.sql(BUILD_TRAINING_DATASET)
            .df()
            .sort_values(["sale_date", "sale_id"])
        )


def fit_least_squares(train: pd.DataFrame) -> np.ndarray:
    return np.linalg.lstsq(
        train[FEATURE_COLUMNS].assign(one=1).to_numpy(float),
        train[TARGET].to_numpy(float),
    )[0]


def forecast(weights: np.ndarray, df: pd.DataFrame) -> np.ndarray:
    return df[FEATURE_COLUMNS].to_numpy(float) @ weights[:-1] + weights[-1]


def compute_regression_metrics(
    actual: pd.Series, predicted
) -> tuple[float, float, float]:
    errors = actual - predicted
    return (
        errors.abs().mean(),
        (errors**2).mean(),
        1 - (errors**2).mean() / actual.var(ddof=0),
    )


@pytest.fixture(scope="module")
def dataset(odd_dir):
    return load_training_dataset(odd_dir)


@pytest.fixture(scope="module")
def halves(dataset):
    split_index = len(dataset) * 7 // 10
    return dataset[:split_index], dataset[split_index:]


@pytest.fixture(scope="module")
def stepped(spark):
    """Return rows whose target increases with units sold and drops sharply above a price of 100."""
    return with_expr_columns(
        spark.range(3_000).selectExpr(
            "id AS sale_id",
            "string(id) AS product_id",
            "DATE '2024-01-01' AS sale_date",
            "double(80 + id % 41) AS price",
            "id % 7 AS units_sold",
            "0D AS price_elasticity",
            "0.1D AS inventory_velocity",
            "double(id % 41) AS price_gap",
            "sin(id) AS demand_trend",
        ),
        **{TARGET: "if(price > 100, 5, 100) + units_sold"},
    )


def test_regression_metrics(spark, odd_dir, halves):
    train, test = halves
    expected = [
        (
            "linear",
            len(test),
            *compute_regression_metrics(
                test[TARGET], forecast(fit_least_squares(train), test)
            ),
        ),
        (
            "training_mean",
            len(test),
            *compute_regression_metrics(test[TARGET], train[TARGET].mean()),
        ),
    ]
    assert_same_rows(values(queries.regression_metrics(spark, odd_dir)), expected)


def test_coefficients_are_ranked_by_magnitude(spark, odd_dir, halves):
    *weights, intercept = fit_least_squares(halves[0])
    ranked = sorted(zip(FEATURES, weights), key=lambda pair: -abs(pair[1]))
    expected = [(*pair, rank, intercept) for rank, pair in enumerate(ranked, start=1)]
    assert_same_rows(values(queries.coefficient_ranking(spark, odd_dir)), expected)


def test_walk_forward_validation_trains_on_prior_quarters(spark, odd_dir, dataset):
    expected = []
    for quarter, test in dataset.groupby(dataset.sale_date.dt.to_period("Q")):
        train = dataset[dataset.sale_date < quarter.start_time]
        if train.product_id.nunique() >= 10:
            mae, _, r2 = compute_regression_metrics(
                test[TARGET], forecast(fit_least_squares(train), test)
            )
            baseline_mae = compute_regression_metrics(
                test[TARGET], train[TARGET].mean()
            )[0]
            expected.append(
                (
                    quarter.start_time.date(),
                    len(train),
                    len(test),
                    mae,
                    r2,
                    baseline_mae,
                )
            )
    assert len(expected) == 4
    assert_same_rows(values(queries.walk_forward_validation(spark, odd_dir)), expected)


def test_scores_latest_rows_at_current_and_raised_prices(spark, odd_dir, halves):
    features = training.build_forecast_features(
        *read_tables(spark, odd_dir, *CORE_TABLES)
    ).toPandas()
    scorable = features.dropna(subset=FEATURE_COLUMNS).sort_values(
        ["sale_date", "sale_id"]
    )
    latest = scorable.groupby("product_id").tail(1)
    raised_price_df = latest.assign(
        price=latest.price * 1.05, price_gap=latest.price_gap + latest.price / 20
    )
    weights = fit_least_squares(halves[0])
    forecasts = (forecast(weights, latest), forecast(weights, raised_price_df))
    expected = zip(latest.product_id, latest.sale_date, latest.price, *forecasts)
    assert_same_rows(values(queries.score_latest_demand(spark, odd_dir)), expected)


def test_fit_handles_constant_and_collinear_features(stepped):
    model = linear.fit_linear(stepped)
    scored = linear.predict(model, stepped).toPandas()
    assert scored.predicted.to_numpy() == pytest.approx(
        forecast(fit_least_squares(scored), scored)
    )
    assert model.coefficients["inventory_velocity"] == 0


def test_single_row_gives_intercept_only_model(stepped):
    model = linear.fit_linear(stepped.where("sale_id = 3"))
    assert (model.intercept, set(model.coefficients.values())) == (103, {0})


def test_predict_raises_on_feature_mismatch(stepped):
    with pytest.raises(SchemaError, match="was trained on"):
        linear.predict(linear.fit_linear(stepped, ["price", "units_sold"]), stepped)


def test_random_split_approximates_test_fraction_and_is_partition_independent(spark):
    df = spark.range(40_000).toDF("sale_id")
    split = dict(values(training.random_split(df)))
    assert split == dict(values(training.random_split(df.repartition(5))))
    assert abs(list(split.values()).count("test") - 8_000) <= 400


def test_approximate_quantiles_are_within_rank_error(spark, medium_dir):
    dataset = load_training_dataset(medium_dir)
    estimates = values(queries.approx_feature_quantiles(spark, medium_dir))
    assert len(estimates) == 30
    for feature, pct, count, estimate in estimates:
        assert count == len(dataset)
        assert (dataset[feature] < estimate - 1e-12).sum() <= (
            pct / 100 + 0.001
        ) * count + 1
        assert (dataset[feature] <= estimate + 1e-12).sum() >= (
            pct / 100 - 0.001
        ) * count - 1


def test_forest_r2_is_comparable_to_least_squares_on_test_set(spark, medium_dir):
    dataset = load_training_dataset(medium_dir)
    scored = dataset.merge(
        queries.forest_demand_forecast(spark, medium_dir).toPandas(), on="sale_id"
    )
    train = scored[scored.split == "train"]
    test = scored[scored.split == "test"]
    assert len(scored) == len(dataset) and (scored.actual == scored[TARGET]).all()
    assert scored.predicted.between(train.actual.min(), train.actual.max()).all()
    linear_r2 = compute_regression_metrics(
        test.actual, forecast(fit_least_squares(train), test)
    )[2]
    assert (
        compute_regression_metrics(test.actual, test.predicted)[2] >= linear_r2 - 0.05
    )


def test_forest_prices_respect_change_limits_and_never_reduce_revenue(spark, odd_dir):
    recommendations = queries.forest_price_search(spark, odd_dir).toPandas()
    assert len(recommendations) > 10 and recommendations.product_id.is_unique
    assert (
        (recommendations.optimal_price / recommendations.current_price)
        .between(0.899, 1.201)
        .all()
    )
    assert (recommendations.optimal_revenue >= recommendations.current_revenue).all()
