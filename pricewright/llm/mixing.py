"""Mix sources to target weights, where a document may belong to several sources.

Word counts are aggregated by membership pattern, the set of a document's sources. A min-cost flow
allocates each pattern's words to its sources while minimizing repetition. The documents of a
pattern are then placed on a ring in seeded random order, and its sources are assigned consecutive
intervals of that ring, so no document repeats until all documents in its pattern have been used.
Only whole documents are sampled, so the ring is rotated to minimize the rounding error.
"""

from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import cycle

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from pricewright.functions.expressions import with_expr_columns, to_aliased_columns
from pricewright.llm.corpus import deduplicate_by_doc_id, unique_column_name, words
from pricewright.llm.quotas import (
    MembershipPattern,
    Source,
    allocate_capped_targets,
    min_cost_flow,
)
from pricewright.plans.staging import (
    create_local_dataframe,
    materialize,
    get_shuffle_partitions,
)

Weights = Mapping[Source, float]

_BINS_PER_PARTITION = 8
# Number of evenly spaced rotations to evaluate for each ring.
_NUM_ROTATIONS = 32
_ROUTES_SCHEMA = (
    "pattern array<string>, source string, source_size long, target double,"
    " loop_size long, begin long, end long"
)


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for mixing sources.

    ``weights`` maps sources to weights, or is a callable that builds the mapping from the sources
    sorted by code point, nulls last. Sources without a weight are not sampled. The word budget is
    ``budget_share`` times the corpus word count, and each document is used at most ``max_repeats``
    times. A corpus with more than ``max_routes`` distinct (pattern, source) pairs is rejected,
    because the flow is solved on the driver.
    """

    weights: Weights | Callable[[list[Source]], Weights]
    budget_share: float = 1.0
    max_repeats: int = 3
    seed: int = 42
    max_routes: int = 200_000


def cycle_weights(*weights: float) -> Callable[[list[Source]], Weights]:
    """Return a function that assigns ``weights`` to sources in round-robin order."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def plan_mix(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute the number of ``copies`` to sample for each (document, source) pair.

    ``docs.source`` is a name or an array of names. The result also has the document's ``size``, the
    sampled word count ``taken``, and the source's ``source_size`` and ``target``. Only whole
    documents are sampled, so a source misses its target by at most one document per pattern, unless
    the combined targets of overlapping sources exceed what their documents can supply.

    A null source or empty array is treated as a separate source. Null or empty text has size 0 and
    is never sampled. Rows with a null id are dropped. Rows that share an id are merged into one
    document with the union of their sources and their maximum size. Other columns are ignored.
    Empty input returns no rows.
    """
    doc_sizes = materialize(_compute_document_sizes(docs))
    routes = _plan_routes(_collect_pattern_sizes(doc_sizes, config.max_routes), config)
    routes = create_local_dataframe(
        docs.sparkSession, routes, StructType.fromDDL(_ROUTES_SCHEMA)
    )
    # Both broadcasts have at most max_routes rows.
    candidates = materialize(_with_offsets(doc_sizes, config.seed)).join(
        F.broadcast(routes), "pattern"
    )
    plan = _with_copy_counts(
        candidates.join(
            F.broadcast(materialize(_find_best_rotations(candidates))), "pattern"
        )
    )
    return plan.select(
        "doc_id", "source", "size", "source_size", "target", "copies", "taken"
    )


def mix_sources(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Sample ``docs`` according to ``plan_mix``, returning one row per copy.

    ``mix_source`` is the source the copy is attributed to, and ``copy`` is its zero-based index
    among the document's copies. These replace columns of the same names; all others pass through.
    """
    sources_col = unique_column_name(docs, "takers")
    copy_sources = F.expr(
        "array_sort(flatten(collect_list(array_repeat(source, int(copies)))))"
    )
    sources_by_doc = (
        plan_mix(docs, config)
        .filter("copies > 0")
        .groupBy("doc_id")
        .agg(copy_sources.alias(sources_col))
    )
    sampled_df = deduplicate_by_doc_id(
        docs.drop("copy", "mix_source").join(sources_by_doc, "doc_id")
    )
    return sampled_df.select(
        "*", F.posexplode(sources_col).alias("copy", "mix_source")
    ).drop(sources_col)


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    source_is_array = isinstance(docs.schema["source"].dataType, ArrayType)
    sources = (
        "IF(size(source) > 0, source, array(NULL))"
        if source_is_array
        else "array(source)"
    )
    pattern = f"array_sort(array_distinct(flatten(collect_set(CAST({sources} AS array<string>)))))"
    return (
        docs.filter("doc_id IS NOT NULL")
        .select("doc_id", "source", F.size(words("text")).cast("long").alias("size"))
        .groupBy("doc_id")
        .agg(F.max("size").alias("size"), F.expr(pattern).alias("pattern"))
    )


def _collect_pattern_sizes(
    doc_sizes: DataFrame, max_routes: int
) -> dict[MembershipPattern, int]:
    pattern_sizes = doc_sizes.groupBy("pattern").agg(F.sum("size"))
    num_routes = pattern_sizes.agg(F.sum(F.size("pattern"))).first()[0] or 0
    if num_routes > max_routes:
        raise ValueError(
            f"{num_routes} routes exceed max_routes; raise it or use coarser sources"
        )
    rows = sorted(
        pattern_sizes.collect(), key=lambda row: list(map(_nulls_last_key, row.pattern))
    )
    return {tuple(pattern): size for pattern, size in rows}


def _nulls_last_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def _plan_routes(
    pattern_sizes: Mapping[MembershipPattern, int], config: MixtureConfig
) -> list[tuple]:
    """Assign an interval of each pattern's ring to each of its sources."""
    source_sizes = Counter()
    for pattern, size in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, size))
    sources = sorted(source_sizes, key=_nulls_last_key)
    weights = config.weights(sources) if callable(config.weights) else config.weights
    caps = {source: config.max_repeats * source_sizes[source] for source in sources}
    targets = allocate_capped_targets(
        weights, caps, config.budget_share * sum(pattern_sizes.values())
    )
    quotas = {source: round(target) for source, target in targets.items()}
    flow = min_cost_flow(pattern_sizes, quotas, config.max_repeats)
    routes = []
    for pattern, size in pattern_sizes.items():
        end = 0
        for source in pattern:
            begin, end = end, end + flow[source][pattern]
            source_stats = source_sizes[source], targets[source]
            routes.append((pattern, source, *source_stats, size, begin, end))
    return routes


def _with_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add each document's word ``offset`` on its ring, using a binned prefix sum to avoid skew."""
    num_bins = _BINS_PER_PARTITION * get_shuffle_partitions(doc_sizes.sparkSession)
    # Bins are contiguous hash ranges, so the number of bins does not affect the order.
    binned_df = doc_sizes.withColumn(
        "draw", F.xxhash64(F.lit(seed), "doc_id")
    ).withColumn("bin", F.shiftright("draw", 64 - num_bins.bit_length()))

    def sum_preceding_sizes(partition_cols: list[str], *order_cols: str):
        return F.sum("size").over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        ) - F.col("size")

    bin_sizes = binned_df.groupBy("pattern", "bin").agg(F.sum("size").alias("size"))
    bin_offsets = bin_sizes.select(
        "pattern", "bin", sum_preceding_sizes(["pattern"], "bin").alias("start")
    )
    offset = F.col("start") + sum_preceding_sizes(["pattern", "bin"], "draw", "doc_id")
    joined_df = binned_df.join(bin_offsets, ["pattern", "bin"])
    return joined_df.select(*doc_sizes.columns, offset.alias("offset"))


def _with_copy_counts(candidates: DataFrame) -> DataFrame:
    """Count one copy each time an interval covers a document's midpoint, rotated by ``turn``."""
    midpoint = (
        f"(offset + size div 2 + loop_size * turn div {_NUM_ROTATIONS}) % loop_size"
    )

    def count_crossings(upper_bound: str) -> str:
        return f"({upper_bound} + loop_size - 1 - {midpoint}) div loop_size"

    counts_df = with_expr_columns(
        candidates,
        copies=f"IF(size = 0, 0, {count_crossings('end')} - {count_crossings('begin')})",
    )
    return with_expr_columns(counts_df, taken="copies * size")


def _find_best_rotations(candidates: DataFrame) -> DataFrame:
    """Return each pattern's first rotation (``turn``) that minimizes total word count error."""
    return (
        _with_copy_counts(
            with_expr_columns(
                candidates, turn=f"explode(sequence(0, {_NUM_ROTATIONS - 1}))"
            )
        )
        .groupBy("pattern", "turn", "begin", "end")
        .agg(*to_aliased_columns(miss="abs(sum(taken) - (end - begin))"))
        .groupBy("pattern", "turn")
        .agg(*to_aliased_columns(miss="sum(miss)"))
        .groupBy("pattern")
        .agg(*to_aliased_columns(turn="min(struct(miss, turn)).turn"))
    )
