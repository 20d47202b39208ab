"""Remove passages that already appear in an earlier document.

Every window of consecutive words gets a Rabin-Karp hash. Each task first deduplicates its own
documents map-side, so a passage that makes up a third of the corpus is sent once per chunk of
windows. The remaining windows are packed at about ten bytes each, shuffled into hash buckets and
deduplicated there. Each document's duplicate windows are then merged into maximal intervals.

The bucket count grows with the corpus. When there are too many buckets for one chunk to fill a
packet for each, windows are partitioned in several passes: a coarse bucket is salted into groups of
bounded size, and each group is deduplicated and repartitioned into finer buckets.

A window is identified by a 64-bit hash and its first-pass bucket, which a second hash determines.
The collision probability for a given window stays below 1e-9 for up to 100 TB of text.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from pricewright.llm.corpus import flat_map, iter_batch_rows, texts
from pricewright.plans.staging import get_shuffle_partitions

WINDOW_WORDS = 50
# A chunk split into this many packets still has 64 windows per packet.
MAX_FAN_OUT = 8192

# Odd multipliers for the two rolling hashes, which are computed modulo 2**64.
_IDENTITY_HASH_BASE = 0x9E3779B97F4A7C15
_BUCKET_HASH_BASE = 0xD1342543DE82EF95

_WINDOWS_PER_CHUNK = 1 << 19
_BUCKET_TEXT_BYTES = 4 << 20
_BUCKETS_PER_PARTITION = 4

_DUPLICATES_SCHEMA = pa.schema({"doc_id": pa.int64(), "starts": pa.list_(pa.int32())})
_OCCURRENCES_SCHEMA = pa.schema({"doc_id": pa.int64(), "start": pa.int32()})
_PACKETS_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "hashes": pa.binary(), "places": pa.binary()}
)
_PACKETS_OR_DUPLICATES_SCHEMA = pa.unify_schemas([_PACKETS_SCHEMA, _DUPLICATES_SCHEMA])
_RESULT_SCHEMA = (
    "doc_id long, text binary, n_words long, n_removed long,"
    " removed array<struct<start: int, end: int>>"
)


def deduplicate_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, max_fan_out: int = MAX_FAN_OUT
) -> DataFrame:
    """Remove every run of ``window`` words that also appears in a document with a smaller id.

    Returns ``doc_id``, the remaining ``text`` with its original whitespace, ``n_words``,
    ``n_removed`` and the ``removed`` intervals of word positions (zero-based, end exclusive).
    Windows are matched against the original input, and a passage that repeats only within one
    document is kept. ``max_fan_out`` limits how many buckets one pass partitions into; it
    determines the number of passes and never affects the result.

    Null text is treated as empty, text shorter than the window is unchanged, and rows with a null
    id are dropped. Rows that share an id count as one document: each is returned, minus the
    positions duplicated in any of them. Other columns are ignored; empty input returns no rows.
    """
    if window < 1 or max_fan_out < 2:
        raise ValueError(
            "a window needs at least one word, and a pass at least two buckets"
        )
    corpus = texts(docs).withColumn("text", F.col("text").cast("binary"))
    joined = corpus.join(
        _find_duplicate_windows(corpus, window, max_fan_out), "doc_id", "left"
    )
    deduplicated = flat_map(
        joined, partial(_remove_windows, window=window), _RESULT_SCHEMA
    )
    return deduplicated.withColumn("text", F.col("text").cast("string"))


def rolling_hashes(tokens: np.ndarray, window: int, base: int) -> np.ndarray:
    """Compute each window's polynomial hash from the difference of two prefix sums."""
    powers = np.full(len(tokens), base, np.uint64).cumprod()
    inverse_powers = np.full(len(tokens), pow(base, -1, 1 << 64), np.uint64).cumprod()
    prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(tokens * inverse_powers, out=prefix_sums[1:])
    return (prefix_sums[window:] - prefix_sums[:-window]) * powers[window - 1 :]


def _find_duplicate_windows(
    corpus: DataFrame, window: int, max_fan_out: int
) -> DataFrame:
    """Return per-document ``starts`` covering at least one occurrence of each window to remove."""
    text_bytes = corpus.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(
        _BUCKETS_PER_PARTITION * get_shuffle_partitions(corpus.sparkSession),
        text_bytes // _BUCKET_TEXT_BYTES,
    )
    num_passes = next(n for n in count(1) if max_fan_out**n >= buckets)
    fan_out = math.ceil(buckets ** (1 / num_passes))
    partition_fn = partial(_partition_windows, window=window, buckets=fan_out)
    bucketed = corpus.mapInArrow(
        partition_fn, from_arrow_schema(_PACKETS_OR_DUPLICATES_SCHEMA)
    )
    for pass_index in range(1, num_passes):
        bucketed = _refine_buckets(bucketed, fan_out, pass_index, num_passes)
    return (
        _assign_duplicate_buckets(bucketed, fan_out**num_passes)
        .groupBy("bucket")
        .applyInArrow(_find_bucket_duplicates, from_arrow_schema(_OCCURRENCES_SCHEMA))
        .groupBy("doc_id")
        .agg(F.collect_set("start").alias("starts"))
    )


def _refine_buckets(
    bucketed: DataFrame, fan_out: int, pass_index: int, num_passes: int
) -> DataFrame:
    """Run the next partitioning pass on salted groups about the size of a final bucket."""

    def repartition_group(rows: pa.Table) -> pa.Table:
        return _repartition_packets(rows, fan_out, digit=pass_index - 1)

    salt = F.expr(
        f"pmod(xxhash64(bucket, doc_id, hashes, places), {fan_out ** (num_passes - pass_index)})"
    )
    salted = _assign_duplicate_buckets(bucketed, fan_out**pass_index).withColumn(
        "lot", salt
    )
    return salted.groupBy("bucket", "lot").applyInArrow(
        repartition_group, bucketed.schema
    )


def _assign_duplicate_buckets(bucketed: DataFrame, buckets: int) -> DataFrame:
    """Bucket known duplicates so they share the shuffle, which avoids hashing the corpus twice."""
    bucket_col = F.expr(f"coalesce(bucket, pmod(xxhash64(doc_id), {buckets}))")
    return bucketed.withColumn("bucket", bucket_col)


def _hash_tokens(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _partition_windows(
    batches: Iterable[pa.RecordBatch], window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    chunk, num_tokens = [], 0
    for doc_id, text in iter_batch_rows(batches):
        tokens = _hash_tokens(text)
        if len(tokens) >= window:
            chunk.append((doc_id, tokens))
            num_tokens += len(tokens)
        if num_tokens >= _WINDOWS_PER_CHUNK:
            yield from _partition_chunk(chunk, window, buckets).to_batches()
            chunk, num_tokens = [], 0
    if chunk:
        yield from _partition_chunk(chunk, window, buckets).to_batches()


def _partition_chunk(
    chunk: list[tuple[int, np.ndarray]], window: int, buckets: int
) -> pa.Table:
    """Hash the windows in a chunk of tokenized documents and assign their first-pass buckets."""
    ids, token_lists = zip(
        *sorted(chunk, key=lambda document: document[0]), strict=True
    )
    lengths = np.array([len(tokens) for tokens in token_lists])
    counts = lengths - window + 1
    doc_ids = np.repeat(np.array(ids, np.int64), counts)
    starts = np.arange(counts.sum()) - np.repeat(counts.cumsum() - counts, counts)
    offsets = starts + np.repeat(lengths.cumsum() - lengths, counts)

    tokens = np.concatenate(token_lists)
    hashes = rolling_hashes(tokens, window, _IDENTITY_HASH_BASE)[offsets]
    bucket_ids = (
        _high_bits(rolling_hashes(tokens, window, _BUCKET_HASH_BASE)[offsets]) % buckets
    )
    return _partition_occurrences(hashes, doc_ids, starts, bucket_ids)


def _repartition_packets(rows: pa.Table, fan_out: int, digit: int) -> pa.Table:
    """Repartition packets from one bucket into sub-buckets by the next ``digit`` of each hash."""
    tables = [
        _PACKETS_SCHEMA.empty_table(),
        rows.select(_DUPLICATES_SCHEMA.names).drop_null(),
    ]
    packets = rows.select(_PACKETS_SCHEMA.names).drop_null()
    if packets.num_rows:
        hashes, doc_ids, starts = _unpack_packets(packets)
        sub_buckets = _high_bits(hashes) // fan_out**digit % fan_out
        bucket_ids = packets["bucket"][0].as_py() * fan_out + sub_buckets
        order = np.lexsort((starts, doc_ids))
        tables.append(
            _partition_occurrences(
                hashes[order], doc_ids[order], starts[order], bucket_ids[order]
            )
        )
    return pa.concat_tables(tables, promote_options="default")


def _high_bits(hashes: np.ndarray) -> np.ndarray:
    """Drop the low bits, which are poorly mixed in a hash computed modulo a power of two."""
    return hashes >> 24


def _partition_occurrences(
    hashes: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray, bucket_ids: np.ndarray
) -> pa.Table:
    """Pack first occurrences by bucket and list duplicates. Input must be sorted by document id."""
    _, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    is_duplicate = doc_ids > doc_ids[first_indices][inverse]

    first_buckets = bucket_ids[first_indices]
    order = np.lexsort((first_indices, first_buckets))
    unique_buckets, offsets = np.unique(first_buckets[order], return_index=True)
    indices_by_bucket = np.split(first_indices[order], offsets[1:])
    packets = [
        unique_buckets.astype(np.int64),
        [hashes[indices].tobytes() for indices in indices_by_bucket],
        [
            _pack_positions(doc_ids[indices], starts[indices])
            for indices in indices_by_bucket
        ],
    ]
    tables = [
        pa.table(packets, schema=_PACKETS_SCHEMA),
        _group_by_document(doc_ids[is_duplicate], starts[is_duplicate]),
    ]
    return pa.concat_tables(tables, promote_options="default")


def _pack_positions(doc_ids: np.ndarray, starts: np.ndarray) -> bytes:
    """Compress document id deltas and start positions as byte planes, most of which are all zero."""
    positions = np.stack([doc_ids, starts], axis=1)
    positions[1:, 0] -= doc_ids[:-1]
    return zstandard.compress(positions.view(np.uint8).T.tobytes(), 1)


def _unpack_positions(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(16, -1)
    positions = planes.T.copy().view(np.int64)
    positions[:, 0] = positions[:, 0].cumsum()
    return positions


def _unpack_packets(packets: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode packets into the hashes, document ids and start positions of their windows."""
    hashes = np.frombuffer(b"".join(packets["hashes"].to_pylist()), np.uint64)
    return (
        hashes,
        *np.concatenate(list(map(_unpack_positions, packets["places"].to_pylist()))).T,
    )


def _find_bucket_duplicates(rows: pa.Table) -> pa.Table:
    """Return a bucket's occurrences whose hash also appears in a document with a smaller id."""
    ids, start_lists = (
        rows.select(_DUPLICATES_SCHEMA.names).drop_null().combine_chunks().columns
    )
    exploded = [
        ids.take(pc.list_parent_indices(start_lists)),
        pc.list_flatten(start_lists),
    ]
    known_duplicates = pa.table(exploded, schema=_OCCURRENCES_SCHEMA)
    packets = rows.select(_PACKETS_SCHEMA.names).drop_null()
    if not packets.num_rows:
        return known_duplicates
    hashes, doc_ids, starts = _unpack_packets(packets)
    unique_hashes, inverse = np.unique(hashes, return_inverse=True)
    min_doc_ids = np.full(len(unique_hashes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, inverse, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[inverse]
    new_duplicates = pa.table(
        [doc_ids[is_duplicate], starts[is_duplicate].astype(np.int32)],
        schema=_OCCURRENCES_SCHEMA,
    )
    return pa.concat_tables([known_duplicates, new_duplicates])


def _group_by_document(doc_ids: np.ndarray, starts: np.ndarray) -> pa.Table:
    order = np.argsort(doc_ids, kind="stable")
    ids, first_indices = np.unique(doc_ids[order], return_index=True)
    offsets = np.append(first_indices, len(order)).astype(np.int32)
    start_lists = pa.ListArray.from_arrays(offsets, starts[order].astype(np.int32))
    return pa.table([ids, start_lists], schema=_DUPLICATES_SCHEMA)


def _remove_windows(
    doc_id: int, text: bytes, starts: list[int] | None, window: int
) -> Iterator[tuple]:
    characters = np.frombuffer(b" " + text, np.uint8)
    is_whitespace = (characters == 0x20) | ((characters >= 0x09) & (characters <= 0x0D))
    word_offsets = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text)
    )
    n_words = len(word_offsets) - 1
    starts = [start for start in starts or () if start + window <= n_words]
    removed = _find_duplicate_intervals(text, starts, window) if starts else []
    bounds = [
        0,
        *(word_offsets[index] for interval in removed for index in interval),
        len(text),
    ]
    remaining_text = b"".join(
        text[begin:end] for begin, end in zip(bounds[::2], bounds[1::2], strict=True)
    )
    yield doc_id, remaining_text, n_words, sum(
        end - start for start, end in removed
    ), removed


def _find_duplicate_intervals(
    text: bytes, starts: list[int], window: int
) -> list[tuple[int, int]]:
    """Find every occurrence of the windows at ``starts`` and merge overlapping or adjacent ones."""
    hashes = rolling_hashes(_hash_tokens(text), window, _IDENTITY_HASH_BASE)
    duplicate_starts = np.flatnonzero(np.isin(hashes, hashes[starts]))
    runs = np.split(
        duplicate_starts, np.flatnonzero(np.diff(duplicate_starts) > window) + 1
    )
    return [(int(run[0]), int(run[-1]) + window) for run in runs]
