import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from pricewright.llm import queries
from pricewright.llm.components import connected_components
from pricewright.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from pricewright.plans.joins import MAX_BROADCAST_BYTES_KEY
from tests.llm.corpora import (
    corpus,
    read_input_texts,
    generate_random_text,
    table,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, settings, values


def reference_simhash(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_near_duplicate_pairs(
    fingerprints: dict[int, int], max_distance: int
) -> set[tuple[int, int]]:
    pairs = combinations(sorted(fingerprints), 2)
    return {
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    }


def reference_connected_components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.mark.parametrize(
    "text", ["", " \n", "One", "a B", "a b c d", "É é\xa0x Y z\tw " * 300]
)
def test_simhash_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash(text.encode()) % (1 << 64) == reference_simhash(text)


@pytest.mark.parametrize(
    ("distance", "segment_bits"), [(0, 2), (1, 2), (2, 2), (3, 4), (4, 16)]
)
def test_finds_exactly_the_pairs_within_hamming_distance(spark, distance, segment_bits):
    rng = random.Random(distance)
    hashes = [0, (1 << 64) - 1, rng.getrandbits(64), rng.getrandbits(64)]
    for _ in range(400):
        bit = rng.choice([0, 1, 2, 3, 62, 63, rng.randrange(64)])
        hashes.append(rng.choice(hashes) ^ 1 << bit)
    fingerprints = dict(enumerate(set(hashes)))
    signed_rows = [
        (node, bits - (bits >> 63 << 64)) for node, bits in fingerprints.items()
    ]
    pairs = find_close_pairs(
        table(spark, "node long, fingerprint long", signed_rows), distance, segment_bits
    )
    assert sorted(values(pairs)) == sorted(
        reference_near_duplicate_pairs(fingerprints, distance)
    )


def test_pair_search_avoids_broadcast_for_small_input_file(spark, tmp_path):
    path = str(tmp_path / "points")
    spark.range(100).selectExpr(
        "id AS node", "xxhash64(id) AS fingerprint"
    ).write.parquet(path)
    pairs = find_close_pairs(spark.read.parquet(path))
    assert values(pairs) == []
    assert "Broadcast" not in get_physical_plan(pairs)


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_connected_components_on_chain_star_and_random_graphs(spark, broadcast_bytes):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(40)] + [(199, n) for n in range(100, 200)]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)]
    with settings(spark, {MAX_BROADCAST_BYTES_KEY: broadcast_bytes}):
        actual = values(connected_components(table(spark, "a long, b long", edges)))
    expected = reference_connected_components(range(400), edges)
    assert sorted(actual) == [
        (node, root) for node, root in expected.items() if node != root
    ]


def test_simhash_groups_query_matches_brute_force(spark, medium_dir):
    fingerprints = {
        n: reference_simhash(text)
        for n, text in read_input_texts(spark, medium_dir).items()
    }
    roots = reference_connected_components(
        fingerprints, reference_near_duplicate_pairs(fingerprints, 2)
    )
    expected = [(n, f"{fingerprints[n]:016x}", roots[n]) for n in sorted(roots)]
    assert sorted(values(queries.simhash_groups(spark, medium_dir))) == expected


def test_assigns_near_duplicate_groups_without_broadcast(spark):
    groups = find_near_duplicate_groups(
        corpus(spark, [(1, "a b c"), (2, "A B C"), (3, "d e f")])
    )
    assert sorted((doc_id, group_id) for doc_id, _, group_id in values(groups)) == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]
    assert "Broadcast" not in get_physical_plan(groups)


def test_handles_edge_case_rows(spark):
    long_text = generate_random_text(random.Random(4), 200_000)
    rows = [
        (5, None),
        (4, ""),
        (6, " "),
        (7, long_text),
        (7, long_text),
        (8, f"{long_text} more"),
        (None, "x"),
    ]
    docs = with_conflicting_columns(corpus(spark, rows))
    groups = values(find_near_duplicate_groups(docs), "doc_id", "component_id")
    assert sorted(groups) == [(4, 4), (5, 4), (6, 4), (7, 7), (8, 7)]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(values(deduplicated_df, "doc_id", "rank")) == [
        (4, "extra"),
        (7, "extra"),
    ]
    assert drop_near_duplicates(corpus(spark, [])).collect() == []
