"""Job results and metric helpers."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pricewright.plans.staging import run_concurrently

log = logging.getLogger(__name__)

Metric = Callable[[], object]


@dataclass(frozen=True)
class Outcome:
    """A job's main output table, read back from the store, and its reported metrics."""

    rows: DataFrame
    report: dict[str, object]


def finish_job(job_name: str, df: DataFrame, /, **metrics: Metric) -> Outcome:
    """Compute the metrics concurrently, log them and return the job result."""
    report = dict(zip(metrics, run_concurrently(df.sparkSession, *metrics.values())))
    for name, value in report.items():
        log.info("%s: %s = %s", job_name, name, value)
    return Outcome(df, report)


def scalar_metric(df: DataFrame) -> Metric:
    return lambda: df.collect()[0][0]


def row_metric(df: DataFrame) -> Metric:
    return lambda: df.collect()[0].asDict()


def list_metric(df: DataFrame) -> Metric:
    """Return a metric that collects all rows. Use only for bounded results, such as a top five."""
    return lambda: [row.asDict() for row in df.collect()]
