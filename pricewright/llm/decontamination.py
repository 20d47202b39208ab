"""Detect and drop training documents that overlap with benchmark items."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewright.llm.corpus import texts
from pricewright.llm.phrase_index import find_phrases, build_postings, terms
from pricewright.plans.joins import lookup
from pricewright.plans.staging import materialize, staging_area


@dataclass(frozen=True)
class ContaminationRule:
    """N-gram overlap settings for flagging a document as contaminated.

    A word counts as a hit if it falls within a match of ``window`` consecutive words from a
    benchmark item. Shorter items are matched whole, and a match may contain up to ``slop`` extra
    words. A document is contaminated if it has at least one hit and hits make up at least
    ``min_percent`` percent of its words.
    """

    window: int = 13
    slop: int = 0
    min_percent: int = 5


DEFAULT_RULE = ContaminationRule()


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = DEFAULT_RULE,
    index: DataFrame | None = None,
) -> DataFrame:
    """Check every document for overlap with the benchmark items (``item_id`` and ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit``, the ``hits`` as word intervals (zero-based, end
    exclusive), the sorted matching ``item_ids``, and ``contaminated``. To check several
    benchmarks, store ``phrase_index.build_postings(docs)`` once and pass it as ``index``.

    Null and empty texts have no words, in both documents and items. An item with a null id produces
    hits but is not listed, and duplicate items count once. Rows with a null ``doc_id`` are dropped;
    rows that share a ``doc_id`` produce one row from their combined postings. Other columns are
    ignored. An empty benchmark flags no documents, and an empty corpus returns no rows.
    """
    with staging_area(docs.sparkSession) as stage:
        index = stage(build_postings(docs)) if index is None else index
        windows = materialize(_build_benchmark_windows(benchmark, rule.window))
        phrases = stage(windows.select("phrase_id", "terms").distinct())
        matches = find_phrases(index, phrases, rule.slop)
        word_counts = materialize(
            index.groupBy("doc_id").agg(F.expr("max(position) + 1L AS n_words"))
        )
    report = texts(docs).select("doc_id").distinct()
    for doc_stats in (
        word_counts,
        _compute_coverage(matches),
        _collect_matched_items(matches, windows),
    ):
        report = report.join(doc_stats, "doc_id", "left")
    return report.fillna(0, ["n_words", "n_hit"]).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "coalesce(hits, array()) AS hits",
        "coalesce(item_ids, array()) AS item_ids",
        f"n_hit > 0 AND 100 * n_hit >= {rule.min_percent} * n_words AS contaminated",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = DEFAULT_RULE
) -> DataFrame:
    """Drop rows with a null ``doc_id`` or flagged by ``detect_contamination``; keep all columns."""
    contaminated = (
        detect_contamination(docs, benchmark, rule)
        .filter("contaminated")
        .select("doc_id")
    )
    return docs.filter("doc_id IS NOT NULL").join(
        materialize(contaminated), "doc_id", "left_anti"
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    return (
        benchmark.select("item_id", terms("text").alias("words"))
        .filter("size(words) > 0")
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(1, size(words) - {window - 1}))) AS first",
        )
        .selectExpr("item_id", f"slice(words, first, {window}) AS terms")
        .withColumn("phrase_id", F.xxhash64("terms"))
        .distinct()
    )


def _compute_coverage(matches: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = F.greatest(F.col("end") - F.greatest("start", prev_max_end), F.lit(0))
    return (
        matches.withColumn("new_words", new_words)
        .groupBy("doc_id")
        .agg(
            F.sum("new_words").alias("n_hit"),
            F.sort_array(F.collect_set(F.struct("start", "end"))).alias("hits"),
        )
    )


def _collect_matched_items(matches: DataFrame, windows: DataFrame) -> DataFrame:
    doc_phrases = matches.select("doc_id", "phrase_id").distinct()
    items = lookup(
        doc_phrases,
        windows.select("phrase_id", "item_id"),
        "phrase_id",
        spread_by="doc_id",
    )
    return items.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
