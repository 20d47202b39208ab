"""Linear demand forecasting with ordinary least squares computed from Spark aggregates.

The sums and cross products of the seven columns are sufficient statistics for the fit and are
additive across groups, so one aggregation yields the models for all walk-forward quarters.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate, combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.expressions import (
    with_expr_columns,
    double,
    to_aliased_columns,
)
from pricewright.functions.numeric import r_squared
from pricewright.operators.training import FEATURES, TARGET, shift_price
from pricewright.plans.staging import run_concurrently, create_local_dataframe
from pricewright.schemas import DATE, DOUBLE, INT, LONG, STRING, SchemaError, columns

MODEL_SCHEMA = columns(
    feature=STRING,
    coefficient=DOUBLE,
    coefficient_rank=INT,
    intercept=DOUBLE,
    target_mean=DOUBLE,
)
# Singular values of the correlation matrix below this fraction of the largest are treated as zero.
_RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """Count, sums, cross products and ranges of a set of columns, relative to an ``origin``.

    An origin near the means lets covariances be computed from plain sums without precision loss.
    """

    origin: np.ndarray
    count: int
    sums: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def by_group(
        cls, rows: DataFrame, column_names: Sequence[str], *keys: str
    ) -> dict[tuple, "Moments"]:
        """Collect moments per group (none for empty input). ``keys`` must be low-cardinality."""
        # Any typical origin avoids catastrophic cancellation, so a full scan is unnecessary.
        sample_rows = rows.select(*column_names).take(101)
        if not sample_rows:
            return {}
        origin = np.median(sample_rows, axis=0)
        shifted_exprs = {
            name: f"{name} - ({double(offset)})"
            for name, offset in zip(column_names, origin)
        }

        def build_agg_array(agg_func: str, terms: Iterable[str] = column_names) -> str:
            return f"array({', '.join(f'{agg_func}({term})' for term in terms)})"

        cross_products = (
            f"{x} * {y}" for x, y in combinations_with_replacement(column_names, 2)
        )
        moment_aggs = to_aliased_columns(
            sums=build_agg_array("sum"),
            products=build_agg_array("sum", cross_products),
            low=build_agg_array("min"),
            high=build_agg_array("max"),
        )
        group_stats = (
            with_expr_columns(rows, **shifted_exprs)
            .groupBy(*keys)
            .agg(*to_aliased_columns(n="count(*)"), *moment_aggs)
        )
        return {
            row[: len(keys)]: cls(
                origin, row.n, *map(np.array, row[-len(moment_aggs) :])
            )
            for row in group_stats.collect()
        }

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(
            self.origin,
            self.count + other.count,
            self.sums + other.sums,
            self.products + other.products,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )

    @property
    def mean(self) -> np.ndarray:
        return self.origin + self.sums / self.count

    @property
    def covariance(self) -> np.ndarray:
        cross_products = np.empty((len(self.sums), len(self.sums)))
        upper_indices = np.triu_indices_from(cross_products)
        cross_products[upper_indices] = cross_products.T[upper_indices] = self.products
        return (
            cross_products - np.outer(self.sums, self.sums) / self.count
        ) / self.count


@dataclass(frozen=True)
class LinearModel:
    coefficients: dict[str, float]
    intercept: float
    target_mean: float

    @classmethod
    def solve(cls, features: Sequence[str], moments: Moments) -> "LinearModel":
        """Solve least squares from the moments of ``features`` followed by the target.

        Constant features get a coefficient of 0, and collinear features share their weight.
        """
        covariance = moments.covariance
        varying_indices = np.flatnonzero(
            ((moments.low < moments.high) & (np.diag(covariance) > 0))[:-1]
        )
        stddevs = np.sqrt(np.diag(covariance)[varying_indices])
        correlations = covariance[np.ix_(varying_indices, varying_indices)] / np.outer(
            stddevs, stddevs
        )
        target_covariance = covariance[varying_indices, -1] / stddevs
        weights = np.zeros(len(features))
        weights[varying_indices] = (
            np.linalg.lstsq(correlations, target_covariance, _RANK_TOLERANCE)[0]
            / stddevs
        )
        target_mean = float(moments.mean[-1])
        intercept = target_mean - float(weights @ moments.mean[:-1])
        return cls(dict(zip(features, weights.tolist())), intercept, target_mean)

    @classmethod
    def from_table(cls, table: DataFrame) -> "LinearModel | None":
        """Load a model from ``build_coefficient_table`` output, or return None if it is empty."""
        rows = sorted(table.collect(), key=lambda row: row.coefficient_rank)
        if not rows:
            return None
        return cls(
            {r.feature: r.coefficient for r in rows},
            rows[0].intercept,
            rows[0].target_mean,
        )

    @property
    def formula(self) -> str:
        terms = (
            f"{double(weight)} * {name}"
            for name, weight in sorted(self.coefficients.items())
        )
        return " + ".join([double(self.intercept), *terms])


def fit_linear(
    train: DataFrame, features: Sequence[str] = FEATURES
) -> LinearModel | None:
    """Fit ordinary least squares with an intercept, or return None if ``train`` is empty."""
    moments = Moments.by_group(train, [*features, TARGET])
    return LinearModel.solve(features, moments[()]) if moments else None


def build_coefficient_table(
    spark: SparkSession, model: LinearModel | None
) -> DataFrame:
    """Return one row per feature, ranked by the magnitude of its unscaled coefficient."""
    weights = model.coefficients if model else {}
    ranked_features = sorted(weights, key=lambda name: (-abs(weights[name]), name))
    rows = (
        (name, weights[name], rank, model.intercept, model.target_mean)
        for rank, name in enumerate(ranked_features, start=1)
    )
    return create_local_dataframe(spark, rows, MODEL_SCHEMA)


def predict(
    model: LinearModel | None,
    rows: DataFrame,
    output_column: str = "predicted",
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Add the model's prediction from ``features``. The result is empty if ``model`` is None."""
    if model is None:
        return with_expr_columns(rows, **{output_column: "double(NULL)"}).filter(
            "false"
        )
    available_features = set(features) & set(rows.columns)
    if available_features != set(model.coefficients):
        raise SchemaError(
            f"the model was trained on {sorted(model.coefficients)}, not on {sorted(available_features)}"
        )
    return with_expr_columns(rows, **{output_column: model.formula})


def score_price_increase(
    model: LinearModel | None, latest: DataFrame, increase_rate: float = 0.05
) -> DataFrame:
    """Predict each product's demand at its latest price and at ``price * (1 + increase_rate)``."""
    baseline = with_expr_columns(
        predict(model, latest, "predicted_units"), latest_price="price"
    )
    repriced = shift_price(baseline, f"{double(increase_rate)} * price")
    scored = predict(model, repriced, "predicted_units_raised")
    return scored.selectExpr(
        "product_id",
        "sale_date",
        "latest_price AS price",
        "predicted_units",
        "predicted_units_raised",
    )


def forecast_error_aggregates(prediction_expr: str) -> dict[str, str]:
    """Return aggregate expressions for a forecast's row count, MAE, MSE and R-squared."""
    residual = f"({TARGET} - {prediction_expr})"
    mse = f"avg({residual} * {residual})"
    r2 = r_squared(mse, f"var_pop({TARGET})", f"min({TARGET}) = max({TARGET})")
    return {
        "test_rows": "count(*)",
        "mae": f"avg(abs({residual}))",
        "mse": mse,
        "r2": r2,
    }


def regression_metrics(model: LinearModel | None, test: DataFrame) -> DataFrame:
    """Compute error metrics on ``test`` for the model and for a training-mean baseline."""
    baseline_expr = double(model.target_mean) if model else "double(NULL)"
    forecasts = predict(model, test).selectExpr(
        TARGET,
        f"stack(2, 'linear', predicted, 'training_mean', {baseline_expr}) AS (model_name, units)",
    )
    return forecasts.groupBy("model_name").agg(
        *to_aliased_columns(**forecast_error_aggregates("units"))
    )


def walk_forward_validation(dataset: DataFrame, min_products: int = 10) -> DataFrame:
    """Evaluate each quarter with a model trained on all earlier rows.

    Quarters whose training data covers fewer than ``min_products`` products are skipped.
    ``dataset`` is read several times, so it should be a stored or materialized table.
    """
    spark = dataset.sparkSession
    rows = with_expr_columns(dataset, quarter_start="trunc(sale_date, 'quarter')")
    first_quarters = rows.groupBy("product_id").agg(
        *to_aliased_columns(debut="min(quarter_start)")
    )
    moments_by_quarter, new_product_counts = run_concurrently(
        spark,
        lambda: Moments.by_group(rows, [*FEATURES, TARGET], "quarter_start"),
        first_quarters.groupBy("debut").count().collect,
    )
    sorted_quarters = sorted(moments_by_quarter)

    model_rows = []
    for train_moments, (test_start,) in zip(
        accumulate(map(moments_by_quarter.get, sorted_quarters)), sorted_quarters[1:]
    ):
        if (
            sum(
                count
                for first_quarter, count in new_product_counts
                if first_quarter < test_start
            )
            >= min_products
        ):
            model = LinearModel.solve(FEATURES, train_moments)
            weights = model.coefficients.values()
            model_rows.append(
                (
                    test_start,
                    train_moments.count,
                    model.target_mean,
                    model.intercept,
                    *weights,
                )
            )
    schema = columns(
        quarter_start=DATE,
        train_rows=LONG,
        target_mean=DOUBLE,
        intercept=DOUBLE,
        **{f"{name}_weight": DOUBLE for name in FEATURES},
    )
    prediction_expr = " + ".join(
        ["intercept", *(f"{name}_weight * {name}" for name in FEATURES)]
    )
    # Small enough to broadcast: one row per calendar quarter.
    quarterly_models = F.broadcast(create_local_dataframe(spark, model_rows, schema))
    scored = with_expr_columns(
        rows.join(quarterly_models, "quarter_start"), units=prediction_expr
    )
    baseline_mae = forecast_error_aggregates("target_mean")["mae"]
    return (
        scored.groupBy("quarter_start", "train_rows")
        .agg(
            *to_aliased_columns(
                **forecast_error_aggregates("units"), baseline_mae=baseline_mae
            )
        )
        .drop("mse")
    )
