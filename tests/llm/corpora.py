"""Helpers for building small synthetic test corpora."""

import random
from string import ascii_lowercase

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricewright.plans.staging import create_local_dataframe
from tests.support import values

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "bin bucket cell copy count digest fingerprint kept key label line line_no lines n_lines"
    " n_words offset pattern position rank removed_lines salt score size spans start takers term"
).split()


def table(spark, schema: str, rows):
    return create_local_dataframe(spark, rows, StructType.fromDDL(schema))


def corpus(spark, rows):
    """Create a documents DataFrame from (id, text) pairs, or from texts with sequential IDs."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return table(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def generate_random_text(rng: random.Random, num_words: int) -> str:
    letters = (
        rng.choices(ascii_lowercase, k=rng.randint(2, 8)) for _ in range(num_words)
    )
    return " ".join(map("".join, letters))


def read_input_texts(spark, data_dir) -> dict[int, str]:
    return dict(
        values(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text")
    )
