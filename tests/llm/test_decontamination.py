import random
import re
from hashlib import sha256

import pytest

from pricewright.llm import queries
from pricewright.llm.decontamination import (
    ContaminationRule,
    detect_contamination,
    drop_contaminated,
)
from pricewright.llm.phrase_index import find_phrases, build_postings, terms
from pricewright.plans.joins import MAX_BROADCAST_BYTES_KEY
from tests.llm.corpora import corpus, read_input_texts, table, with_conflicting_columns
from tests.support import settings, values

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_tokenize(text: str) -> list[str]:
    return re.findall("[0-9a-z\x80-\U0010ffff]+", text.encode().lower().decode())


def find_shortest_match_end(
    words: list[str], start: int, phrase: list[str]
) -> int | None:
    """Return the exclusive end of the shortest in-order phrase match at ``start``, or None."""
    end = start
    for term in phrase:
        if words[start] != phrase[0] or term not in words[end:]:
            return None
        end = words.index(term, end) + 1
    return end


def test_tokenizer_lowercases_and_splits_on_ascii_only(spark):
    latin1_text = " ".join(f"A{chr(code_point)}b" for code_point in range(0x100))
    text = f"ÉCOLE École İI ΣΟΦΟΣ Straße X😀Y \U0010ffffZ {latin1_text}"
    docs = corpus(spark, [text])
    assert values(
        build_postings(docs).orderBy("position"), "term"
    ) == reference_tokenize(text)
    assert docs.select(terms("text")).first()[0] == reference_tokenize(text)


@pytest.mark.parametrize(("slop", "broadcast_bytes"), [(0, "1000000"), (2, "0")])
def test_phrase_and_proximity_search_matches_brute_force(spark, slop, broadcast_bytes):
    rng = random.Random(slop)
    texts = [
        rng.choices("abcde", [9, 5, 3, 2, 1], k=rng.randint(0, 50)) for _ in range(30)
    ]
    phrases = [
        ["a", "missing"],
        *(rng.choices("abcde", k=1 + n % 5) for n in range(25)),
    ]
    expected = [
        (phrase_id, doc_id, start, end, end - start - len(phrase))
        for phrase_id, phrase in enumerate(phrases)
        for doc_id, words in enumerate(texts)
        for start in range(len(words))
        if (end := find_shortest_match_end(words, start, phrase))
        and end - start - len(phrase) <= slop
    ]
    index = build_postings(corpus(spark, map(" ".join, texts)))
    phrases_df = table(spark, "phrase_id long, terms array<string>", enumerate(phrases))
    with settings(spark, {MAX_BROADCAST_BYTES_KEY: broadcast_bytes}):
        assert sorted(values(find_phrases(index, phrases_df, slop))) == expected


def test_flags_contamination_at_five_percent_word_overlap(spark):
    benchmark = table(
        spark, BENCHMARK_SCHEMA, [(10, "What is: two-plus-two?"), (9, "Été")]
    )
    texts = [
        "WHAT is two" + " x" * 57,
        "what is two" + " x" * 58,
        "is two plus two, Été",
        "été",
    ]
    report = detect_contamination(
        corpus(spark, texts), benchmark, ContaminationRule(window=3)
    )
    assert sorted(values(report)) == [
        (0, 60, 3, [(0, 3)], [10], True),
        (1, 61, 3, [(0, 3)], [10], False),
        (2, 5, 5, [(0, 3), (1, 4), (4, 5)], [9, 10], True),
        (3, 1, 0, [], [], False),
    ]


def test_contamination_query_matches_brute_force(spark, medium_dir):
    items_by_ngram = {}
    for item_id, text in spark.read.parquet(
        f"{medium_dir}/benchmark.parquet"
    ).collect():
        words = reference_tokenize(text)
        for start in range(max(len(words) - 12, 1)):
            items_by_ngram.setdefault(tuple(words[start : start + 13]), set()).add(
                str(item_id)
            )
    expected = []
    for doc_id, text in sorted(read_input_texts(spark, medium_dir).items()):
        words = reference_tokenize(text)
        hit_positions = set()
        item_ids = set()
        for length in set(map(len, items_by_ngram)):
            for start in range(len(words) - length + 1):
                if matched_ids := items_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        digest = sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        is_contaminated = 20 * len(hit_positions) >= len(words) > 0
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(item_ids),
                digest,
                is_contaminated,
            )
        )
    assert (
        sorted(values(queries.benchmark_contamination(spark, medium_dir))) == expected
    )
    assert any(row[-1] for row in expected)


def test_handles_edge_case_rows(spark):
    items = [(1, "a b"), (1, "a b"), (2, None), (3, "?!"), (None, "z")]
    benchmark = with_conflicting_columns(table(spark, BENCHMARK_SCHEMA, items))
    rows = [(1, "a b"), (1, "a b"), (2, None), (3, ""), (4, "z"), (None, "a b")]
    docs = with_conflicting_columns(corpus(spark, [*rows, (5, "x " * 300_000 + "a b")]))
    report = detect_contamination(docs, benchmark).orderBy("doc_id")
    actual = values(report, "n_words", "n_hit", "item_ids")
    assert actual == [
        (2, 2, [1]),
        (0, 0, []),
        (0, 0, []),
        (1, 1, []),
        (300_002, 2, [1]),
    ]
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and sorted(values(clean_df, "doc_id")) == [
        2,
        3,
        5,
    ]


def test_handles_empty_tables(spark):
    assert (
        drop_contaminated(
            corpus(spark, ["a"]), table(spark, BENCHMARK_SCHEMA, [])
        ).count()
        == 1
    )
    assert (
        detect_contamination(
            corpus(spark, []), table(spark, BENCHMARK_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )
