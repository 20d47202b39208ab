"""Group near-duplicates by SimHash, joining fingerprints on a grid of per-segment bit counts.

Each fingerprint is split into segments, whose set-bit counts form the coordinates of a grid point.
Flipping a bit moves the point by one step, so the Manhattan distance between two points is a lower
bound on the Hamming distance. Two points within the distance threshold share a grid cell halfway
between them, so exploding each point to the cells within half the threshold and equi-joining on
the cell finds every pair. Candidate pairs are then verified by exact Hamming distance.

Fingerprints are deduplicated first, so any number of exact duplicates costs only one row.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pricewright.functions.expressions import with_expr_columns
from pricewright.llm.components import connected_components
from pricewright.llm.corpus import flat_map, deduplicate_by_doc_id, texts
from pricewright.plans.joins import salted_join
from pricewright.plans.staging import repartition_for_explode, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# With two bits per segment, unrelated fingerprints collide in a cell about once in 1e10 pairs.
SEGMENT_BITS = 2

_FINGERPRINT_BITS = 64
_HASH_SEED = 42


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash from the bits set in over half of the shingle hashes.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words forms a single
    shingle, and a text with no words hashes to 0.
    """
    words = text.lower().split()
    shifted_words = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segment_bits: int = SEGMENT_BITS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the connected component's lowest id.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. Null and
    empty texts have fingerprint 0 and are matched like any other. Rows with a null id are dropped;
    duplicate ids collapse to one row with the minimum fingerprint. Other columns are ignored, and
    an empty input returns no rows.
    """
    corpus_df = texts(docs).withColumn("text", F.col("text").cast("binary"))
    fingerprint_fn = partial(_fingerprint_document, shingle_words=shingle_words)
    fingerprints_df = flat_map(
        corpus_df, fingerprint_fn, "doc_id long, fingerprint long"
    )
    deduped_df = materialize(
        fingerprints_df.groupBy("doc_id").agg(F.min("fingerprint").alias("fingerprint"))
    )
    nodes_df = materialize(
        deduped_df.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components_df = connected_components(
        find_close_pairs(nodes_df, max_distance, segment_bits)
    )
    groups_df = nodes_df.join(components_df.hint("merge"), "node", "left").selectExpr(
        "fingerprint", "coalesce(component, node) AS component_id"
    )
    doc_groups_df = salted_join(
        deduped_df, groups_df, "fingerprint", spread_by="doc_id"
    )
    return doc_groups_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one full row for the lowest id in each group from ``find_near_duplicate_groups``."""
    groups_df = find_near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_ids_df = groups_df.filter("doc_id = component_id").select("doc_id")
    return deduplicate_by_doc_id(docs.join(canonical_ids_df, "doc_id", "left_semi"))


def find_close_pairs(
    nodes_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segment_bits: int = SEGMENT_BITS,
) -> DataFrame:
    """Return ``left``/``right`` node pairs of distinct fingerprints within ``max_distance`` bits.

    ``nodes_df`` has ``node`` and ``fingerprint`` columns. The number of cells per point grows
    rapidly with the distance; above 2, wider segments limit it at the cost of more candidate pairs.
    """
    if segment_bits not in (2, 4, 8, 16, 32) or max_distance < 0:
        raise ValueError(
            "segments have 2, 4, 8, 16 or 32 bits, and a distance is not negative"
        )
    shifts = range(0, _FINGERPRINT_BITS, segment_bits)
    # Replace each segment with its bit count to pack a point's coordinates into one integer.
    origin_cell = " | ".join(
        f"shiftleft(bigint(bit_count({_extract_segment('fingerprint', shift, segment_bits)})), {shift})"
        for shift in shifts
    )
    points_df = repartition_for_explode(
        nodes_df.selectExpr("node", "fingerprint", f"{origin_cell} AS home"), "node"
    )
    left_df = _explode_neighbour_cells(
        points_df, (max_distance + 1) // 2, segment_bits
    ).alias("a")
    right_df = _explode_neighbour_cells(
        points_df, max_distance // 2, segment_bits
    ).alias("b")
    coordinate_pairs = (
        [_extract_segment(f"{side}.home", shift, segment_bits) for side in "ab"]
        for shift in shifts
    )
    manhattan_distance = " + ".join(f"abs({a} - {b})" for a, b in coordinate_pairs)
    # Of the cells two points share, keep only the midpoints of a shortest path between them.
    is_midpoint = (
        f"a.steps - b.steps IN (0, 1) AND {manhattan_distance} = a.steps + b.steps"
    )
    within_distance = f"bit_count(a.fingerprint ^ b.fingerprint) <= {max_distance}"
    join_condition = F.expr(
        f"a.cell = b.cell AND a.node < b.node AND {is_midpoint} AND {within_distance}"
    )
    # Force a sort-merge join: Spark estimates one cell per point and would broadcast millions.
    pairs_df = left_df.join(right_df.hint("merge"), join_condition)
    return pairs_df.selectExpr("a.node AS left", "b.node AS right").distinct()


def _fingerprint_document(
    doc_id: int, text: bytes, shingle_words: int
) -> Iterator[tuple[int, int]]:
    yield doc_id, simhash(text, shingle_words)


def _extract_segment(column: str, shift: int | str, segment_bits: int) -> str:
    return f"(shiftrightunsigned({column}, {shift}) & {(1 << segment_bits) - 1}L)"


def _explode_neighbour_cells(
    points_df: DataFrame, radius: int, segment_bits: int
) -> DataFrame:
    """Emit a row per ``cell`` within ``radius`` of ``home``, with its distance in ``steps``."""
    moves = [
        (shift, step)
        for shift in range(0, _FINGERPRINT_BITS, segment_bits)
        for step in (-1, 1)
    ]
    move_structs = ", ".join(
        f"({shift}, {step})" for shift, step in [*moves, (_FINGERPRINT_BITS, 0)]
    )
    coordinate = _extract_segment("cell", "shift", segment_bits)
    cells_df = with_expr_columns(
        points_df, cell="home", steps="0", last_shift="-1", last_step="0"
    )
    for _ in range(radius):
        cells_df = (
            cells_df.selectExpr("*", f"inline(array({move_structs})) AS (shift, step)")
            # Visit coordinates in order without reversing direction, so each cell is generated once.
            .filter("shift > last_shift OR shift = last_shift AND step = last_step")
            .filter(f"{coordinate} + step BETWEEN 0 AND {segment_bits}")
            .selectExpr(
                *points_df.columns,
                f"cell ^ shiftleft({coordinate} ^ ({coordinate} + step), shift) AS cell",
                "steps + abs(step) AS steps",
                "shift AS last_shift",
                "step AS last_step",
            )
        )
    return cells_df.drop("last_shift", "last_step")
