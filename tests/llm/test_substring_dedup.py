import random
from hashlib import sha256

import numpy as np
import pytest

from pricewright.llm import queries
from pricewright.llm.substring_dedup import deduplicate_passages, rolling_hashes
from tests.llm.corpora import (
    corpus,
    read_input_texts,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import index_by_key, get_physical_plan, values


def reference_substring_dedup(texts: dict, window: int) -> dict[int, list[bytes]]:
    first_doc_ids, retained_words = {}, {}
    for doc_id in sorted(texts):
        words = (texts[doc_id] or "").encode().split()
        removed_positions = set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)
                < doc_id
            ):
                removed_positions.update(range(start, start + window))
        retained_words[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    return retained_words


def test_rolling_hashes_match_polynomial_hash_of_each_window():
    tokens = np.random.default_rng(1).integers(0, 1 << 64, 20, np.uint64)
    expected = [
        sum(int(token) * 31 ** (4 - k) for k, token in enumerate(tokens[n : n + 5]))
        % (1 << 64)
        for n in range(16)
    ]
    assert rolling_hashes(tokens, 5, 31).tolist() == expected


def test_merges_adjacent_windows_and_preserves_remaining_whitespace(spark):
    docs = corpus(spark, ["a b c", "d e f", "x\ty\na b c d e f\nz  w a b c"])
    row = index_by_key(deduplicate_passages(docs, window=3), "doc_id")[2]
    assert (row.text, row.n_words, row.n_removed) == ("x\ty\nz  w ", 13, 9)
    assert row.removed == [(2, 8), (10, 13)]


@pytest.mark.parametrize(("window", "partitions"), [(1, 2), (4, 1), (6, 7)])
def test_matches_brute_force_on_small_vocabulary(spark, window, partitions):
    rng = random.Random(window)
    ids = [*rng.sample(range(-500, 500), 80), 2**63 - 1, -(2**63)]
    texts = {n: " ".join(rng.choices("abcdé\xa0", k=rng.randint(0, 60))) for n in ids}
    result = deduplicate_passages(
        corpus(spark, texts.items()).repartition(partitions), window
    )
    retained_words = {row.doc_id: row.text.encode().split() for row in result.collect()}
    assert retained_words == reference_substring_dedup(texts, window)


@pytest.mark.parametrize(("max_fan_out", "passes"), [(6, 2), (4, 3)])
def test_multi_pass_dedup_matches_brute_force(spark, max_fan_out, passes):
    rng = random.Random(passes)
    texts = {
        n: " ".join(rng.choices("abcdefgh", k=rng.randint(0, 80)))
        for n in range(-50, 50)
    }
    texts |= {
        n: f"{texts[n]} a passage that many documents share" for n in range(-50, 50, 3)
    }
    result = deduplicate_passages(
        corpus(spark, texts.items()).repartition(9), 4, max_fan_out
    )
    assert get_physical_plan(result).count("FlatMapGroupsInArrow") == passes
    retained_words = {row.doc_id: row.text.encode().split() for row in result.collect()}
    assert retained_words == reference_substring_dedup(texts, 4)


def test_matches_brute_force_on_input_corpus(spark, medium_dir):
    rows = index_by_key(queries.repeated_passages(spark, medium_dir), "doc_id")
    expected = reference_substring_dedup(read_input_texts(spark, medium_dir), 50)
    assert {
        n: (row.n_words - row.n_removed, row.kept_sha256) for n, row in rows.items()
    } == {
        n: (len(words), sha256(b" ".join(words)).hexdigest())
        for n, words in expected.items()
    }
    assert any(0 < row.n_removed < row.n_words for row in rows.values())


def test_removes_long_duplicate_and_keeps_within_document_repeats(spark):
    long_text = generate_random_text(random.Random(2), 600_000)
    docs = corpus(
        spark, [long_text, f"new {long_text}", "spam " * 500, "spam " * 70]
    ).coalesce(1)
    result = deduplicate_passages(docs).orderBy("doc_id")
    assert values(result, "n_removed") == [0, 600_000, 0, 70]


def test_handles_duplicate_ids_nulls_and_empty_input(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "a b c"),
        (2, "z"),
        (3, None),
        (4, ""),
        (None, "a b"),
    ]
    result = deduplicate_passages(
        with_conflicting_columns(corpus(spark, rows)), window=2
    )
    expected = [(1, "a b"), (1, "a b"), (2, "c"), (2, "z"), (3, ""), (4, "")]
    assert sorted(values(result, "doc_id", "text")) == expected
    assert deduplicate_passages(corpus(spark, [])).collect() == []
