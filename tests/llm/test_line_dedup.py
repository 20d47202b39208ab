import random

import pytest

from pricewright.llm import line_dedup, queries
from pricewright.llm.edit_distance import is_within_edit_distance
from pricewright.llm.line_dedup import deduplicate_lines
from pricewright.plans.joins import MAX_BROADCAST_BYTES_KEY
from tests.llm.corpora import (
    corpus,
    read_input_texts,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import settings, values


def levenshtein(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(second, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def apply_random_edits(
    rng: random.Random, line: str, num_edits: int, alphabet: str = "abé😀"
) -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos] + rng.choice(["", *alphabet]) + line[pos + rng.randint(0, 1) :]
        )
    return line


def removed_lines(texts: list[str], max_edits: int) -> list[list[int]]:
    def is_duplicate(a: str, b: str) -> bool:
        is_fuzzy_candidate = (
            min(len(a), len(b)) >= 8 * (max_edits + 1)
            and abs(len(a) - len(b)) <= max_edits
        )
        return a == b or is_fuzzy_candidate and levenshtein(a, b) <= max_edits

    seen, removed = set(), [[] for _ in texts]
    for doc_id, text in enumerate(texts):
        for line_no, line in enumerate(text.split("\n")):
            if line.strip() and any(is_duplicate(line, other) for other in seen):
                removed[doc_id].append(line_no)
            seen.add(line)
    return removed


def test_banded_edit_distance_matches_full_levenshtein():
    rng = random.Random(1)
    for _ in range(4000):
        first = "".join(rng.choices("ab", k=rng.randint(0, 14)))
        second = apply_random_edits(rng, first, rng.randint(0, 7), "ab")
        max_edits = rng.randint(0, 5)
        assert is_within_edit_distance(first, second, max_edits) == (
            levenshtein(first, second) <= max_edits
        )


def test_removes_later_duplicates_but_keeps_blank_lines_and_short_near_duplicates(
    spark,
):
    footer = "Subscribe to our weekly newsletter"
    second_text = f"No.\n\nYes.\n{footer}s!\n \n{footer} now"
    docs = corpus(spark, [(2, second_text), (1, f"Yes.\n\n{footer}\nYes!\nYes.")])
    assert sorted(values(deduplicate_lines(docs))) == [
        (1, f"Yes.\n\n{footer}\nYes!", 5, [4]),
        (2, f"No.\n\n \n{footer} now", 6, [2, 3]),
    ]


@pytest.mark.parametrize(
    ("max_edits", "block_lines", "broadcast_bytes"),
    [(0, 2048, 10**6), (1, 2048, 10**6), (2, 2048, 10**6), (2, 4, 0), (3, 7, 10**6)],
)
def test_deduplication_matches_brute_force(
    spark, max_edits, block_lines, broadcast_bytes
):
    rng = random.Random(block_lines + max_edits)
    lines = [generate_random_text(rng, 20)[:length] for length in (15, 24, 32, 35, 47)]
    for _ in range(235):
        lines.append(
            apply_random_edits(rng, rng.choice(lines), rng.randint(0, max_edits + 2))
        )
    rng.shuffle(lines)
    texts = ["\n".join(lines[n : n + 6]) for n in range(0, len(lines), 6)]
    with settings(spark, {MAX_BROADCAST_BYTES_KEY: str(broadcast_bytes)}):
        result = deduplicate_lines(corpus(spark, texts), max_edits, block_lines)
    assert values(result.orderBy("doc_id"), "removed_lines") == removed_lines(
        texts, max_edits
    )


def test_keeps_only_first_line_of_large_near_duplicate_group(spark):
    texts = [
        f"This page was last changed in week {chr(0x4E00 + n)}" for n in range(3000)
    ]
    result = deduplicate_lines(corpus(spark, texts), block_lines=16)
    assert values(result.filter("text != ''"), "doc_id") == [0]


def test_blocking_on_rare_segments_limits_candidates_for_templated_lines(
    spark, monkeypatch
):
    rng = random.Random(3)
    texts = [
        f"This made-up page was last edited by {generate_random_text(rng, 9)[:16]}"
        for _ in range(6000)
    ]
    texts += [apply_random_edits(rng, text, 2) for text in texts[:50]]
    original_verify = line_dedup._verify
    candidate_counts = []

    def count_and_verify(candidates, max_edits):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, max_edits)

    monkeypatch.setattr(line_dedup, "_verify", count_and_verify)
    result = deduplicate_lines(corpus(spark, texts), block_lines=32)
    assert sorted(values(result.filter("text = ''"), "doc_id")) == list(
        range(6000, 6050)
    )
    assert sum(candidate_counts) < 25 * len(texts)


def test_repeated_lines_query_leaves_no_duplicates(spark, medium_dir):
    rows = queries.repeated_lines(spark, medium_dir).collect()
    output_lines = [
        line for row in rows for line in row.text.split("\n") if line.strip()
    ]
    distinct_input_lines = set(
        "\n".join(read_input_texts(spark, medium_dir).values()).split("\n")
    )
    assert (
        len(output_lines) == len(set(output_lines))
        and set(output_lines) <= distinct_input_lines
    )
    assert len(output_lines) > 0.98 * len(distinct_input_lines)


def test_handles_edge_case_rows(spark):
    long_text = generate_random_text(random.Random(2), 100_000)
    rows = [
        (1, long_text),
        (1, long_text),
        (2, f"x{long_text}y"),
        (3, None),
        (4, ""),
        (None, "lost"),
    ]
    result = deduplicate_lines(with_conflicting_columns(corpus(spark, rows))).orderBy(
        "doc_id"
    )
    assert values(result, "text") == [long_text, long_text, "", None, ""]
    assert values(result, "n_lines") == [1, 1, 1, 0, 0]
    assert set(values(result, "kept", "lines")) == {("extra", "extra")}
    assert deduplicate_lines(corpus(spark, [])).collect() == []
