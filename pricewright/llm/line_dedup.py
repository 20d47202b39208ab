"""Remove exact and near-duplicate lines from a corpus, keeping the first occurrence.

Implements the partition-based similarity join of Li et al., "Pass-Join" (VLDB 2012). Each line is
indexed by ``max_edits + 1`` disjoint segments, at least one of which is unchanged after
``max_edits`` edits. It probes the indexes for similar lengths with the few substrings that such a
segment could have shifted to. Candidates that share a bucket are verified with a banded
bit-parallel edit distance.

Exact duplicates are removed first, and only hashes are shuffled until a line is known to share a
bucket. Candidate pairs are never materialized: verification stops at a line's first match with an
earlier line. Oversized buckets are split into blocks, which resolves large near-duplicate clusters.
The remaining lines, such as those that share a template, are reindexed by their rarest short
segments. Blocks are compared pairwise only within these finer buckets, and no task holds more than
two blocks at a time.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.llm.corpus import WORD_PATTERN, flat_map, unique_column_name, texts
from pricewright.llm.edit_distance import is_within_edit_distance
from pricewright.plans.joins import lookup, prefilter_by_keys
from pricewright.plans.staging import (
    Stage,
    materialize,
    get_shuffle_partitions,
    staging_area,
)

MAX_EDITS = 2
BLOCK_LINES = 2048

# Segment sizes are rounded down to a multiple of this so lines of similar length share an index.
_SEGMENT_STEP = 4
_SHORTEST_SEGMENT = 8
_FINE_SEGMENT = 4
_CHARACTER_CLASSES = 64
_PLACE = ["doc_id", "line_no"]


def deduplicate_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Drop lines within ``max_edits`` code point edits of an earlier line (by id and line number).

    Returns ``docs`` with the deduplicated ``text``, the original line count ``n_lines`` and the
    zero-based line numbers ``removed_lines``. These replace columns of the same names; all others
    pass through. Text is split on line feeds, and lines are compared against the original input.
    Blank lines are always kept. Lines shorter than ``8 * (max_edits + 1)`` code points match only
    exact duplicates, since a few edits can change their whole meaning. ``block_lines`` bounds task
    memory and does not affect the result.

    Null text stays null and, like empty text, has no lines. Rows with a null id are dropped. Rows
    that share an id are treated as one document: each row is returned and keeps the line numbers
    retained in any of them. Empty input returns no rows.
    """
    kept = unique_column_name(docs, "kept")
    marked_df = _with_kept_lines(docs, kept, max_edits, block_lines)
    return _rebuild_text(marked_df, kept, "n_lines", "removed_lines")


def drop_duplicate_lines(docs: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Like ``deduplicate_lines``, but add no columns and drop rows that lose every non-blank line."""
    kept, count, removed = (
        unique_column_name(docs, name) for name in ("kept", "count", "removed")
    )
    marked_df = _with_kept_lines(docs, kept, max_edits, BLOCK_LINES)
    retained_df = marked_df.filter(
        f"{kept} IS NOT NULL OR coalesce(text, '') NOT RLIKE r'{WORD_PATTERN}'"
    )
    return _rebuild_text(retained_df, kept, count, removed).drop(count, removed)


def _with_kept_lines(
    docs: DataFrame, kept: str, max_edits: int, block_lines: int
) -> DataFrame:
    """Add column ``kept`` with the retained non-blank line numbers, or null if there are none."""
    if max_edits < 0 or block_lines < 1:
        raise ValueError(
            "max_edits must not be negative, and a block holds at least one line"
        )
    corpus = texts(docs)
    with staging_area(docs.sparkSession) as stage:
        distinct_lines = stage(_distinct_lines(corpus, max_edits))
        members = stage(
            _bucket_members(corpus, distinct_lines, max_edits, block_lines, stage)
        )
        near_duplicates = _find_near_duplicates(members, max_edits, block_lines, stage)
        retained_lines = distinct_lines.join(near_duplicates, _PLACE, "left_anti")
        line_numbers = materialize(
            retained_lines.groupBy("doc_id").agg(F.collect_set("line_no").alias(kept))
        )
    return docs.filter("doc_id IS NOT NULL").join(line_numbers, "doc_id", "left")


def _explode_lines(corpus: DataFrame) -> DataFrame:
    lines = corpus.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    return lines.filter(F.col("line").rlike(WORD_PATTERN))


def _distinct_lines(corpus: DataFrame, max_edits: int) -> DataFrame:
    """Return the position of each distinct line's first occurrence and its bucket ``keys``."""
    lines = _explode_lines(corpus).selectExpr("*", "length(line) AS length")
    return (
        lines.selectExpr(
            *_PLACE, "unhex(md5(line)) AS digest", f"{_bucket_keys(max_edits)} AS keys"
        )
        .groupBy("digest")
        .agg(F.min(F.struct(*_PLACE, "keys")).alias("first"))
        .select("first.*")
    )


def _bucket_keys(max_edits: int) -> str:
    """Build SQL for the probe keys of a ``line``; the first ``max_edits + 1`` are its index keys.

    The first half of the segments is anchored at the start of the line and the second at the end.
    At least one segment is unchanged and has no more edits than segments on either side of it,
    which bounds how far it can shift relative to its anchor.
    """
    segments = range(max_edits + 1)
    max_shifts = [min(segment, max_edits - segment) for segment in segments]
    probes = [
        (s, shift)
        for s in segments
        for shift in range(-max_shifts[s], max_shifts[s] + 1)
    ]
    probes.sort(key=lambda probe: abs(probe[1]))

    def get_segment_size(length_delta: int) -> str:
        return f"int((length + {length_delta}) div {_SEGMENT_STEP * len(segments)}) * {_SEGMENT_STEP}"

    def build_key(size: str, segment: int, shift: int) -> str:
        from_end = f"length - {len(segments) - segment} * {size}"
        start = f"{segment} * {size}" if 2 * segment <= max_edits else from_end
        return f"xxhash64({size}, {segment}, substring(line, {start} + {shift + 1}, {size}))"

    def build_keys(size: str, condition: str) -> str:
        key_exprs = ", ".join(build_key(size, *probe) for probe in probes)
        meets_min_size = f"least({base_size}, {size}) >= {_SHORTEST_SEGMENT}"
        return f"IF({meets_min_size} AND {condition}, array({key_exprs}), array())"

    base_size = get_segment_size(0)
    adjacent_keys = [
        build_keys(size, f"{size} != {base_size}")
        for size in map(get_segment_size, (-max_edits, max_edits))
    ]
    return f"concat({build_keys(base_size, 'true')}, {', '.join(adjacent_keys)})"


def _bucket_members(
    corpus: DataFrame,
    distinct_lines: DataFrame,
    max_edits: int,
    block_lines: int,
    stage: Stage,
) -> DataFrame:
    """Return the lines in buckets with candidate matches, with each bucket's number of ``blocks``."""
    entries = distinct_lines.select(
        *_PLACE, F.posexplode("keys").alias("rank", "key")
    ).selectExpr(*_PLACE, "key", f"rank <= {max_edits} AS indexed")
    candidate_buckets = (
        entries.groupBy("key")
        .agg(
            _block_count(block_lines),
            F.expr("count(*) > 1 AND bool_or(indexed) AS met"),
        )
        .filter("met")
        .drop("met")
    )
    members = stage(
        lookup(entries, stage(candidate_buckets), "key", spread_by="doc_id")
    )
    return members.join(
        _explode_lines(prefilter_by_keys(corpus, members, "doc_id")), _PLACE
    ).distinct()


def _block_count(block_lines: int) -> Column:
    return F.expr(f"ceil(count(*) / {block_lines}) AS blocks")


def _block_id(num_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64(*_PLACE, num_blocks_col), num_blocks_col)


def _find_near_duplicates(
    members: DataFrame, max_edits: int, block_lines: int, stage: Stage
) -> DataFrame:
    """Return the positions of lines that match an earlier line in any of their buckets."""

    def match_within_blocks(lines: DataFrame) -> DataFrame:
        cells = lines.withColumns({"cell": _block_id("blocks"), "probing": F.lit(True)})
        return stage(_verify(cells, max_edits))

    def exclude_matched(lines: DataFrame, matched: DataFrame) -> DataFrame:
        return _with_block_counts(
            lines.join(matched, _PLACE, "left_anti"), block_lines, stage
        )

    duplicates = match_within_blocks(members)
    oversized_buckets = members.filter("blocks > 1")
    previous_count = oversized_buckets.count()
    if not previous_count:
        return duplicates
    # A block of near duplicates reduces to one line, so rehashing the rest shrinks a cluster quickly.
    pending = exclude_matched(oversized_buckets, duplicates)
    while 0 < (pending_count := pending.count()) <= previous_count // 2:
        duplicates = duplicates.union(match_within_blocks(pending))
        pending = exclude_matched(pending, duplicates)
        previous_count = pending_count
    join_sides = _rekey_by_rarest_segments(
        pending, oversized_buckets.filter("indexed"), max_edits, stage
    )
    cells = _build_block_pairs(
        *(_with_block_counts(side, block_lines, stage) for side in join_sides)
    )
    return duplicates.union(_verify(cells, max_edits))


def _with_block_counts(lines: DataFrame, block_lines: int, stage: Stage) -> DataFrame:
    lines = stage(lines.drop("blocks"))
    return lookup(
        lines,
        lines.groupBy("key").agg(_block_count(block_lines)),
        "key",
        spread_by="doc_id",
    )


def _rekey_by_rarest_segments(
    probes: DataFrame, index: DataFrame, max_edits: int, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Rekey the probe and index sides by the rarest short segments of each indexed line.

    Any ``max_edits + 1`` disjoint segments suffice, since at least one is unchanged in a match.
    """

    def explode_segments(lines: DataFrame, max_shift: int) -> DataFrame:
        # UTF-32 is fixed-width, so a segment can be sliced without scanning the line.
        segment = f"substring(wide, 4 * (n * {_FINE_SEGMENT} + shift) + 1, {4 * _FINE_SEGMENT})"
        last_segment = f"int((length(line) + {max_shift}) div {_FINE_SEGMENT}) - 1"
        shifted_keys = f"transform(sequence({-max_shift}, {max_shift}), shift -> xxhash64(key, n, {segment}))"
        keys = f"flatten(transform(sequence(0, {last_segment}), n -> {shifted_keys}))"
        encoded_df = lines.withColumn("wide", F.encode("line", "UTF-32"))
        return encoded_df.selectExpr(
            "key", *_PLACE, f"explode(array_distinct({keys})) AS fine"
        )

    def rekey(lines: DataFrame, keys: DataFrame) -> DataFrame:
        return (
            lines.join(keys, ["key", *_PLACE])
            .drop("key")
            .withColumnRenamed("fine", "key")
        )

    index_segments = explode_segments(index, max_shift=0)
    rarity_window = Window.partitionBy("key", *_PLACE).orderBy("count", "fine")
    rarest_segments = stage(
        lookup(
            index_segments,
            stage(index_segments.groupBy("fine").count()),
            "fine",
            spread_by="doc_id",
        )
        .withColumn("rarity", F.row_number().over(rarity_window))
        .filter(f"rarity <= {max_edits + 1}")
        .select(*index_segments.columns)
    )
    probe_hits = lookup(
        explode_segments(probes, max_edits),
        rarest_segments.select("fine").distinct(),
        "fine",
        "doc_id",
    )
    return rekey(probes, probe_hits), rekey(index, rarest_segments)


def _build_block_pairs(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Replicate lines into one cell for each (probe block, index block) pair in a bucket."""

    def replicate(lines: DataFrame, other_side: DataFrame, is_probe: bool) -> DataFrame:
        block_counts = other_side.selectExpr("key", "blocks AS other_blocks").distinct()
        replicated_df = lookup(lines, block_counts, "key", spread_by="doc_id").select(
            "*", F.expr("explode(sequence(0, other_blocks - 1)) AS other")
        )
        block_ids = _block_id("blocks"), F.col("other")
        cell = F.array(*(block_ids if is_probe else reversed(block_ids)))
        return replicated_df.withColumns(
            {"cell": cell, "probing": F.lit(is_probe), "indexed": F.lit(not is_probe)}
        )

    return replicate(probes, index, is_probe=True).unionByName(
        replicate(index, probes, is_probe=False)
    )


def _verify(cells: DataFrame, max_edits: int) -> DataFrame:
    sorted_lines = F.sort_array(
        F.collect_list(F.struct(*_PLACE, "line", "indexed", "probing"))
    )
    partitioned_df = cells.repartition(
        get_shuffle_partitions(cells.sparkSession), "key", "cell"
    )
    grouped_df = (
        partitioned_df.groupBy("key", "cell")
        .agg(sorted_lines.alias("lines"))
        .select("lines")
    )
    return flat_map(
        grouped_df,
        partial(_match_cell, max_edits=max_edits),
        "doc_id long, line_no int",
    )


def _match_cell(lines: list[dict], max_edits: int) -> Iterator[tuple[int, int]]:
    """Scan a cell in order, yielding each probe's position on its first match with an earlier line."""
    indexed_lines = []
    histograms = np.empty((len(lines), _CHARACTER_CLASSES), np.int32)
    for member in lines:
        position, line = (member["doc_id"], member["line_no"]), member["line"]
        char_classes = (
            np.frombuffer(line.encode("utf-32-le"), np.int32) % _CHARACTER_CLASSES
        )
        histograms[len(indexed_lines)] = np.bincount(
            char_classes, minlength=_CHARACTER_CLASSES
        )
        if member["probing"] and indexed_lines:
            # An edit changes at most two character counts, which cheaply prunes most candidates.
            l1_distances = np.abs(
                histograms[: len(indexed_lines)] - histograms[len(indexed_lines)]
            ).sum(axis=1)
            candidates = (
                indexed_lines[i] for i in np.flatnonzero(l1_distances <= 2 * max_edits)
            )
            if any(
                other_pos < position and is_within_edit_distance(other, line, max_edits)
                for other_pos, other in candidates
            ):
                yield position
        if member["indexed"]:
            indexed_lines.append((position, line))


def _rebuild_text(docs: DataFrame, kept: str, count: str, removed: str) -> DataFrame:
    lines = unique_column_name(docs, "lines")
    non_blank_indices = f"array_compact(transform({lines}, (line, n) -> IF(line RLIKE r'{WORD_PATTERN}', n, NULL)))"
    retained_indices = f"array_except(transform({lines}, (line, n) -> n), {removed})"
    rebuilt_text = f"array_join(transform({retained_indices}, n -> {lines}[n]), '\\n')"
    return (
        docs.withColumn(lines, F.expr("IF(text != '', split(text, '\\n'), array())"))
        .withColumn(count, F.size(lines).cast("long"))
        .withColumn(
            removed,
            F.expr(f"array_except({non_blank_indices}, coalesce({kept}, array()))"),
        )
        .withColumn("text", F.expr(f"IF(size({removed}) > 0, {rebuilt_text}, text)"))
        .drop(kept, lines)
    )
