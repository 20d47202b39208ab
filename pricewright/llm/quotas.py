"""Allocate a word quota to each source and assign groups of documents to fill it.

Both steps work on one row per source or combination of sources, never on individual documents.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
MembershipPattern = tuple[Source, ...]


def allocate_capped_targets(
    weights: Mapping[Source, float], caps: Mapping[Source, int], budget: float
) -> dict[Source, float]:
    """Allocate ``budget`` by weight, redistributing any excess over a source's cap."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in caps if weights.get(source)
    }
    remaining_budget = Fraction(budget)
    remaining_weight = sum(active_weights.values())
    targets = dict.fromkeys(caps, 0.0)
    for source in sorted(
        active_weights, key=lambda source: caps[source] / active_weights[source]
    ):
        target = min(
            caps[source], remaining_budget * active_weights[source] / remaining_weight
        )
        targets[source] = float(target)
        remaining_budget -= target
        remaining_weight -= active_weights[source]
    return targets


def min_cost_flow(
    pattern_sizes: Mapping[MembershipPattern, int],
    quotas: Mapping[Source, int],
    max_repeats: int,
) -> dict[Source, Counter[MembershipPattern]]:
    """Compute the number of words allocated to each source from each membership pattern.

    A pattern can supply its words up to ``max_repeats`` times. The k-th pass costs 2k - 1 per word,
    so k passes cost k squared. Words can flow to any of the pattern's sources, up to each source's
    quota. The result is a minimum-cost maximum flow.

    Uses the successive shortest path algorithm. Only the first edge of a path has a cost, so the
    shortest paths are those that start at the cheapest pass with remaining supply.
    """
    flow: dict[Source, Counter[MembershipPattern]] = defaultdict(Counter)
    unmet_demand = dict(quotas)
    exhausted: set[Source] = set()
    for _ in range(max_repeats):
        for pattern, supply in pattern_sizes.items():
            while supply and (
                path := _find_augmenting_path(pattern, flow, unmet_demand, exhausted)
            ):
                forward_edges, backward_edges = path[::2], path[1::2]
                underfilled_source = forward_edges[0][0]
                bottleneck = min(
                    supply,
                    unmet_demand[underfilled_source],
                    *(flow[s][p] for s, p in backward_edges),
                )
                for source, supplier in forward_edges:
                    flow[source][supplier] += bottleneck
                for source, supplier in backward_edges:
                    flow[source][supplier] -= bottleneck
                unmet_demand[underfilled_source] -= bottleneck
                supply -= bottleneck
    return flow


def _find_augmenting_path(
    start: MembershipPattern,
    flow: Mapping[Source, Counter[MembershipPattern]],
    unmet_demand: Mapping[Source, int],
    exhausted: set[Source],
) -> list[tuple[Source, MembershipPattern]]:
    """Return alternating forward and backward edges from a source with unmet demand to ``start``.

    If no path exists, return an empty list and add the visited sources to ``exhausted``, since no
    later path can pass through them either.
    """
    visited_sources = set()
    queued_patterns = {start}
    queue = deque([(start, [])])
    while queue:
        pattern, path = queue.popleft()
        for source in pattern:
            if source in visited_sources or source in exhausted:
                continue
            visited_sources.add(source)
            extended_path = [(source, pattern), *path]
            if unmet_demand[source]:
                return extended_path
            for supplier, amount in flow[source].items():
                if amount and supplier not in queued_patterns:
                    queued_patterns.add(supplier)
                    queue.append((supplier, [(source, supplier), *extended_path]))
    exhausted |= visited_sources
    return []
