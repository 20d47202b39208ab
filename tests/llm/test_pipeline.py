import random

import pytest

import corpus_pipeline
from pricewright.plans.staging import materialize
from tests.llm.corpora import generate_random_text, table, with_conflicting_columns
from tests.support import values

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = "which of these made up rivers is the longest one in the whole made up land"
FOOTER = "All rights reserved by the made-up publisher"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    tables = {
        "labels": (
            "doc_id long, toxic int",
            [(n, int(n < 40)) for n in range(0, 200, 2)],
        ),
        "benchmark": ("item_id long, text string", [(1, QUESTION)]),
        "documents": (DOCUMENTS_SCHEMA, []),
    }
    for name, schema_and_rows in tables.items():
        table(spark, *schema_and_rows).write.parquet(f"{path}/{name}.parquet")
    return path


def test_each_stage_drops_expected_documents_and_handles_edge_cases(spark, folder):
    rng = random.Random(1)
    # "blorg" is a placeholder for a toxic word.
    texts = {n: generate_random_text(rng, 60) + " blorg" * (n < 40) for n in range(200)}
    texts |= {n: f"{texts[n]}\n{FOOTER}{'!' * (n % 2)}" for n in (50, 51, 52)}
    texts |= {
        200: texts[60],
        201: texts[61].upper(),
        202: f"{generate_random_text(rng, 30)} {QUESTION}?",
    }
    texts |= {203: None, 204: "", 205: generate_random_text(rng, 50_000), None: "no id"}
    sources = "a", "b", None
    rows = [
        (n, text, None, rng.choice(sources), len(text or ""))
        for n, text in texts.items()
    ]
    docs = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, [*rows, rows[70]]))

    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    expected_drops = set(range(40)), {200, None}, {201, 204}, {202}
    for (_, stage), dropped_ids in zip(filter_stages, expected_drops, strict=True):
        filtered_df = materialize(stage(spark, docs, folder))
        assert filtered_df.dtypes == docs.dtypes
        assert (
            set(values(docs, "doc_id")) - set(values(filtered_df, "doc_id"))
            == dropped_ids
        )
        docs = filtered_df
    assert values(docs.filter(f"contains(text, '{FOOTER}')"), "doc_id") == [50]
    assert values(docs.filter("doc_id = 70 OR n_chars != length(text)"), "doc_id") == [
        70
    ]

    copies = values(mix_stage(spark, docs, folder), "doc_id", "copy")
    assert len(copies) == len(set(copies)) and {copy for _, copy in copies} == {0, 1, 2}


def test_empty_corpus_produces_empty_output(spark, folder):
    assert corpus_pipeline.run(spark, folder).collect() == []
