"""Bounded, deterministic sampling for classifier training. Scoring always covers every row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.llm.corpus import texts
from pricewright.plans.joins import lookup
from pricewright.plans.staging import Stage


def draw(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id")


def resolve_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per labelled document in ``docs``. Conflicts resolve to 1."""
    valid_labels_df = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    return valid_labels_df.join(docs.select("doc_id"), "doc_id", "left_semi")


def sample_documents(df: DataFrame, limit: int, seed: int) -> DataFrame:
    """Sample the ``limit`` documents with the lowest seeded hash of ``doc_id``.

    Prefilters to about twice that many rows to keep the final sort small.
    """
    fraction = (2 * limit + 100) / max(df.count(), 1)
    prefiltered_df = df.filter(draw(seed) / 2.0**64 + 0.5 <= fraction)
    return prefiltered_df.orderBy(draw(seed), "doc_id").limit(limit)


def with_texts(sample_df: DataFrame, docs: DataFrame, stage: Stage) -> DataFrame:
    """Look up one ``text`` per row in a sample of ids, so only sampled texts are shuffled."""
    joined_df = lookup(texts(docs), stage(sample_df), "doc_id", spread_by="doc_id")
    return stage(joined_df.groupBy(*sample_df.columns).agg(F.min("text").alias("text")))
