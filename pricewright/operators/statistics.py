"""Distributions, correlations and z-scores of numeric columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pricewright.functions.expressions import double_array, string
from pricewright.functions.numeric import correlation
from pricewright.plans.ranking import exact_quantiles

QUARTILES = {"p25": 0.25, "p50": 0.50, "p75": 0.75}


def _aggregate_and_unpivot(
    df: DataFrame, entries: Sequence[str], output_cols: str
) -> DataFrame:
    """Aggregate in one pass and return one row per entry (a comma-separated list of aggregates)."""
    structs = ", ".join(f"struct({entry})" for entry in entries)
    aggregated = df.selectExpr(f"array({structs}) AS entries")
    return aggregated.selectExpr(f"inline(entries) AS ({output_cols})")


def describe(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's count, mean, sample standard deviation, min, max and exact quartiles.

    ``df`` is scanned twice, so it should be a stored or materialized table.
    """
    numeric_df = df.selectExpr(*(f"double({name}) AS {name}" for name in features))
    summary_stats = _aggregate_and_unpivot(
        numeric_df,
        [
            f"{string(x)}, count({x}), avg({x}), "
            f"if(count({x}) > 1 AND min({x}) = max({x}), 0D, stddev_samp({x})), min({x}), max({x})"
            for x in features
        ],
        "feature, row_count, mean_value, std_value, min_value, max_value",
    )
    unpivoted = numeric_df.unpivot([], list(features), "feature", "value")
    quartiles = exact_quantiles(unpivoted, "feature", "value", QUARTILES)
    return summary_stats.join(quartiles, "feature", "left").select(
        "feature",
        "row_count",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def approx_quantiles(
    df: DataFrame,
    features: Sequence[str],
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 4_000,
) -> DataFrame:
    """Approximate each feature's percentiles in one pass, with a rank error of 1 / accuracy."""
    probabilities = double_array(percentile / 100 for percentile in percentiles)
    estimates = _aggregate_and_unpivot(
        df,
        [
            f"{string(x)}, count({x}), percentile_approx(double({x}), {probabilities}, {accuracy})"
            for x in features
        ],
        "feature, row_count, estimates",
    )
    return estimates.selectExpr(
        "*", f"posexplode(array({', '.join(map(str, percentiles))})) AS (place, pct)"
    ).selectExpr("feature", "pct", "row_count", "estimates[place] AS estimate")


def correlation_matrix(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each ordered feature pair. Features must be non-null."""
    entries = [
        f"{string(x)}, {string(y)}, "
        + (
            f"if(min({x}) < max({x}), 1D, NULL)"
            if x == y
            else correlation(*sorted((x, y)))
        )
        for x in features
        for y in features
    ]
    return _aggregate_and_unpivot(df, entries, "feature_a, feature_b, correlation")


def standardize(
    df: DataFrame, train_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add ``<feature>_z`` z-scores using the mean and population stddev of ``train_df`` only.

    A feature that is constant in ``train_df`` is centred but not scaled.
    """
    scaling_params = ", ".join(
        f"if(min({x}) < max({x}), array(avg({x}), stddev_pop({x})), "
        f"array(double(min({x})), 1D)) AS {x}"
        for x in features
    )
    z_scores = (f"({x} - _scales.{x}[0]) / _scales.{x}[1] AS {x}_z" for x in features)
    with_params = df.withColumn(
        "_scales", train_df.selectExpr(f"struct({scaling_params})").scalar()
    )
    return with_params.selectExpr(*df.columns, *z_scores)
