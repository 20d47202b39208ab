"""Lookup joins that keep partitions balanced when the large side has a skewed join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.plans.staging import get_shuffle_partitions

MAX_BROADCAST_BYTES_KEY = "spark.pricewright.maxBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 48 << 20
_HASH_TABLE_BYTES_PER_ROW = 32
# Sizing for a Bloom filter of 64-bit words with a false positive rate of about 1 in 200.
_KEYS_PER_WORD, _BITS_PER_KEY = 4, 4


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(MAX_BROADCAST_BYTES_KEY, str(_DEFAULT_BROADCAST_BYTES))
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check if a table of numbers, strings and numeric arrays fits ``MAX_BROADCAST_BYTES_KEY``."""
    row_bytes = F.lit(_HASH_TABLE_BYTES_PER_ROW + 8 * len(df.columns))
    for name, dtype in df.dtypes:
        if dtype == "string":
            row_bytes += F.zeroifnull(F.octet_length(name))
        elif dtype.startswith("array"):
            row_bytes += 8 * F.zeroifnull(F.size(name))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= _get_broadcast_limit(df)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join on ``join_key``, salted by a hash of ``spread_by`` to distribute each key across tasks.

    Rows of ``lookup_df`` are replicated only to the salts where their key occurs, from one copy for
    a rare key to one per shuffle partition for a hot key. Neither side is broadcast, regardless of
    its compressed file size.
    """
    num_salts = get_shuffle_partitions(df.sparkSession)
    salted = df.withColumn("salt", F.pmod(F.xxhash64(spread_by), F.lit(num_salts)))
    replicated = (
        salted.select(join_key, "salt")
        .distinct()
        .join(lookup_df.hint("merge"), join_key)
    )
    return salted.join(replicated.hint("merge"), [join_key, "salt"], how).drop("salt")


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if ``lookup_df`` is small enough, and ``salted_join`` otherwise."""
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), join_key, how)
    return salted_join(df, lookup_df, join_key, spread_by, how)


def prefilter_by_keys(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Prefilter ``df`` with a semi join on the keys of ``lookup_df``, if they can be broadcast."""
    keys = lookup_df.select(join_key).distinct()
    return (
        df.join(F.broadcast(keys), join_key, "left_semi")
        if fits_broadcast(keys)
        else df
    )


def split_join_candidates(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``lookup_df`` and the rest.

    Only the first result needs to be joined, and rows with equal ``join_keys`` stay together. The
    split uses a broadcast Bloom filter of the lookup keys, capped at ``MAX_BROADCAST_BYTES_KEY``.
    Reaching the cap increases false positives but never causes false negatives. ``lookup_df`` is
    scanned several times, so it should be a stored or materialized table.
    """
    max_words = _get_broadcast_limit(lookup_df) // (_HASH_TABLE_BYTES_PER_ROW + 16)
    num_words = max(1, min(lookup_df.count() // _KEYS_PER_WORD, max_words))
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(lookup_df.schema[key].dataType) for key in join_keys)
    )
    # Each 6-bit group of the hash's low bits selects a bit; the remaining bits select the word.
    word_index = F.expr(f"pmod(shiftright(_digest, {6 * _BITS_PER_KEY}), {num_words})")
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_digest, {6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )
    bloom_filter = (
        lookup_df.select(key_hash.alias("_digest"))
        .groupBy(word_index.alias("_word"))
        .agg(F.expr(f"bit_or({bitmask}) AS _bits"))
    )
    probed = df.withColumn("_digest", key_hash)
    probed = probed.join(
        F.broadcast(bloom_filter), word_index == F.col("_word"), "left"
    )
    may_match = F.expr(f"(({bitmask}) & ~coalesce(_bits, 0L)) = 0")
    return probed.filter(may_match).select(*df.columns), probed.filter(
        ~may_match
    ).select(*df.columns)
