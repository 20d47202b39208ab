import random

from xxhash import xxh64_intdigest

from pricewright.llm.fingerprints import (
    DEFAULT_WIDTH,
    compare_fingerprints,
    compare_versions,
    with_fingerprint,
)
from pricewright.plans.staging import materialize
from tests.llm.corpora import corpus, table, with_conflicting_columns
from tests.support import get_physical_plan, values

PAIRS_SCHEMA = "old string, new string"


def digests(text: str | None) -> set[int]:
    lines = (text or "").split("\n")
    unsigned = {xxh64_intdigest(line.encode(), 42) for line in lines if line.strip()}
    return {digest - (digest >> 63 << 64) for digest in unsigned}


def build_paragraphs(numbers) -> str:
    return "\n".join(f"Paragraph {number}" for number in numbers)


def assert_fingerprints_match_texts(row) -> None:
    old, new = digests(row.old), digests(row.new)
    assert row.difference.decoded
    assert (row.difference.removed, row.difference.added) == (
        sorted(old - new),
        sorted(new - old),
    )
    assert row.difference.likeness == (
        len(old & new) / len(old | new) if old | new else 1.0
    )
    assert (row.old_fingerprint == row.new_fingerprint) == (old == new)


def test_decoding_recovers_exact_paragraph_diff(spark):
    rng = random.Random(1)
    pairs = [
        [build_paragraphs(rng.choices(range(size + 1), k=size)) for _ in range(2)]
        for size in [*range(150), 2000]
    ]
    diff_df = compare_versions(
        table(spark, PAIRS_SCHEMA, pairs).repartition(4), "old", "new"
    )
    rows = diff_df.collect()
    for row in rows:
        assert_fingerprints_match_texts(row)
    assert {DEFAULT_WIDTH, 4 * DEFAULT_WIDTH} < {row.difference.width for row in rows}
    assert "Python" not in get_physical_plan(diff_df)


def test_compact_stored_fingerprints_recover_small_edit_to_long_text(spark):
    texts = [
        build_paragraphs(range(20_000)),
        build_paragraphs(range(2, 20_001)),
        build_paragraphs(range(500)),
    ]
    base, edited, other = values(with_fingerprint(corpus(spark, texts)), "fingerprint")
    narrow = with_fingerprint(corpus(spark, [""]), width=2).first().fingerprint
    pairs = table(
        spark,
        PAIRS_SCHEMA,
        [(base, edited), (base, other), (base, narrow), (None, base)],
    )
    small_diff, *undecodable_diffs = values(
        compare_fingerprints(pairs, "old", "new"), "difference"
    )
    assert len(base) < 2500
    assert small_diff.removed == sorted(digests(build_paragraphs([0, 1])))
    assert small_diff.added == sorted(digests(build_paragraphs([20_000])))
    assert small_diff.likeness == 19_998 / 20_001
    assert [(diff.decoded, diff.likeness) for diff in undecodable_diffs] == [
        (False, None)
    ] * 3


def test_filter_on_difference_does_not_repeat_decoding(spark):
    pairs = materialize(
        table(spark, PAIRS_SCHEMA, [("a\nb", "a\nb"), ("a\nb", "a\nc")])
    )
    diff_df = compare_versions(pairs, "old", "new")
    changed_df = diff_df.filter("difference.likeness < 0.5")
    assert get_physical_plan(changed_df).count("xxhash64") == get_physical_plan(
        diff_df
    ).count("xxhash64")
    assert values(changed_df, "new") == ["a\nc"]


def test_handles_edge_case_rows(spark):
    pairs = [
        (None, None),
        (None, ""),
        (" \n\n", "a"),
        ("a\na\nb", "b\na"),
        ("a", "b"),
        ("a", "b"),
    ]
    df = with_conflicting_columns(
        table(spark, PAIRS_SCHEMA, [*pairs, ("é" * 10**6, "é" * 10**6 + "!")])
    )
    df = df.selectExpr(
        "*", "1 AS cells", "2 AS digests", "3 AS difference", "4 AS state"
    )
    for row in compare_versions(df, "old", "new").collect():
        assert_fingerprints_match_texts(row)
        assert (row.cells, row.digests, row.state) == (1, 2, 4)
    assert (
        compare_versions(table(spark, PAIRS_SCHEMA, []), "old", "new").collect() == []
    )
