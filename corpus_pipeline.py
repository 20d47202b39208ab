"""Build a training mix from raw documents: filter, deduplicate, decontaminate and weight sources.

Each stage takes the previous stage's output and the directory containing the ``labels`` and
``benchmark`` tables. All stages but the last preserve the input columns. Edge cases are handled by
each operator: null text is treated as empty, rows with a null id are dropped in the second stage,
and duplicate rows are removed in the third. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm import (
    decontamination,
    line_dedup,
    mixing,
    recipe,
    simhash,
    toxicity,
)
from pricewright.plans.staging import materialize
from pricewright.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on confirmed toxic examples."""
    return toxicity.drop_toxic(docs, recipe.build_toxicity_model(spark, docs, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate lines, keeping the first, and drop documents that lose every line."""
    deduped_df = line_dedup.drop_duplicate_lines(docs)
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are in passages matching the benchmark."""
    benchmark = recipe.read_corpus_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(docs, benchmark)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents using the default mixture, returning one row per sampled copy."""
    return mixing.mix_sources(docs, recipe.DEFAULT_MIXTURE)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage."""
    docs = recipe.read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the mix, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
