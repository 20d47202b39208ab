"""Run each corpus operator on the full tables in a directory, returning a per-document summary.

Texts and lists are reported as SHA-256 digests, so two runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm import (
    decontamination,
    line_dedup,
    mixing,
    pii,
    quality,
    simhash,
    substring_dedup,
    toxicity,
)
from pricewright.llm.corpus import words
from pricewright.llm.pii_examples import generate_synthetic_examples
from pricewright.llm.recipe import (
    IS_HOLDOUT,
    DEFAULT_MIXTURE,
    read_corpus_table,
    build_toxicity_model,
    read_training_labels,
)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed per document for duplicating passages of an earlier document."""
    deduped_df = substring_dedup.deduplicate_passages(
        read_corpus_table(spark, data_dir)
    )
    digest = _digest(words("text"), " ")
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the default mixture takes from each document."""
    plan_df = mixing.plan_mix(read_corpus_table(spark, data_dir), DEFAULT_MIXTURE)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and the number of items it matches."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    return decontamination.detect_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _digest(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts of those flagged ``certain``."""
    model = pii.train_span_model(generate_synthetic_examples(spark))
    pii_df = pii.detect_pii(read_corpus_table(spark, data_dir), model)
    certain_spans = "filter(spans, span -> span.certain)"
    count_cols = (
        F.expr(
            f"bigint(size(filter({certain_spans}, span -> span.kind = '{kind}'))) AS n_{kind}"
        )
        for kind in ("email", "ip", "card", "phone")
    )

    def format_spans(spans_expr: str) -> Column:
        return F.expr(
            f"transform({spans_expr}, one -> concat_ws(':', one.kind, one.start, one.end))"
        )

    return pii_df.select(
        "doc_id",
        *count_cols,
        _digest(format_spans(certain_spans)).alias("base_sha256"),
        F.array_join(format_spans("spans"), ",").alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality."""
    docs = read_corpus_table(spark, data_dir)
    model = quality.train_quality_model(
        docs, read_training_labels(spark, data_dir, "quality")
    )
    return _build_predictions(docs, model.score(), 0.5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = read_corpus_table(spark, data_dir)
    return _build_predictions(
        docs,
        build_toxicity_model(spark, docs, data_dir).score(),
        toxicity.REJECT_THRESHOLD,
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document after removing lines within edit distance 2 of an earlier line."""
    deduped_df = line_dedup.deduplicate_lines(read_corpus_table(spark, data_dir))
    return deduped_df.selectExpr(
        "doc_id", "n_lines", "bigint(size(removed_lines)) AS n_removed", "text"
    )


def _digest(array_col: Column, separator: str = ",") -> Column:
    return F.sha2(F.array_join(array_col, separator), 256)


def _build_predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored_df = docs.select(
        "doc_id", F.expr(IS_HOLDOUT).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
