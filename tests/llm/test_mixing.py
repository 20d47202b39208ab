import random
from collections import Counter
from itertools import product

import pytest

from pricewright.llm import queries
from pricewright.llm.mixing import MixtureConfig, mix_sources, plan_mix, cycle_weights
from pricewright.llm.quotas import allocate_capped_targets, min_cost_flow
from tests.llm.corpora import table, with_conflicting_columns
from tests.support import settings, values

SINGLE_SOURCE_SCHEMA = "doc_id long, text string, source string"
MULTI_SOURCE_SCHEMA = "doc_id long, text string, source array<string>"


def test_redistributes_excess_until_all_sources_are_within_caps():
    targets = allocate_capped_targets(
        {"a": 5, "b": 2, "c": 1}, {"a": 30, "b": 40, "c": 900, "d": 9}, 100
    )
    assert targets == {"a": 30.0, "b": 40.0, "c": 30.0, "d": 0.0}


def test_min_cost_flow_maximizes_flow_then_minimizes_cost():
    def compute_objective(arc_flows: dict) -> tuple[int, int]:
        outflow = Counter()
        for (pattern, _), amount in arc_flows.items():
            outflow[pattern] += amount
        assert all(outflow[pattern] <= 2 * size for pattern, size in sizes.items())
        return -outflow.total(), sum(
            2 * (n // sizes[p]) + 1 for p in outflow for n in range(outflow[p])
        )

    def is_feasible(arc_flows: dict) -> bool:
        constraints = [(0, {p: 2 * size for p, size in sizes.items()}), (1, quotas)]
        return all(
            sum(amount for arc, amount in arc_flows.items() if arc[endpoint] == node)
            <= capacity
            for endpoint, capacities in constraints
            for node, capacity in capacities.items()
        )

    rng = random.Random(1)
    for _ in range(25):
        patterns = rng.sample([("a",), ("b",), ("a", "b"), ("b", "c"), ("a", "c")], 3)
        sizes = {pattern: rng.randint(1, 2) for pattern in patterns}
        quotas = {source: rng.randint(0, 3) for source in "abc"}
        arcs = [(pattern, source) for pattern in sizes for source in pattern]
        candidates = (
            dict(zip(arcs, amounts)) for amounts in product(range(4), repeat=len(arcs))
        )
        flow = min_cost_flow(sizes, quotas, max_repeats=2)
        actual = {(pattern, source): flow[source][pattern] for pattern, source in arcs}
        assert is_feasible(actual) and compute_objective(actual) == min(
            map(compute_objective, filter(is_feasible, candidates))
        )


def test_assigns_shared_documents_to_minimize_repeats(spark):
    patterns = [["books", "web"]] * 10 + [["books"]] * 10 + [["web"]] * 5
    docs = table(
        spark, MULTI_SOURCE_SCHEMA, [(n, "x y", p) for n, p in enumerate(patterns)]
    )
    mix = mix_sources(docs, MixtureConfig({"books": 2, "web": 3})).orderBy("doc_id")
    assert values(mix, "doc_id") == list(range(25))
    assert values(mix, "mix_source") == ["web"] * 10 + ["books"] * 10 + ["web"] * 5


def test_sampling_depends_on_seed_and_not_on_partitioning(spark):
    docs = table(
        spark,
        SINGLE_SOURCE_SCHEMA,
        [(n, "w " * (1 + n % 7), "web") for n in range(400)],
    )

    def sample_doc_ids(df, seed: int) -> set[int]:
        plan = plan_mix(df, MixtureConfig({"web": 1}, budget_share=0.5, seed=seed))
        return set(values(plan.filter("copies = 1"), "doc_id"))

    baseline_ids = sample_doc_ids(docs, 1)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            sample_doc_ids(docs.repartition(5), 1)
            == baseline_ids
            != sample_doc_ids(docs, 2)
        )


def test_source_mix_query_is_within_half_a_document_of_each_target(spark, medium_dir):
    rows = queries.source_mix(spark, medium_dir).collect()
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )
        copies = {row.copies for row in source_rows}
        assert max(copies) <= min(3, min(copies) + 1)


@pytest.mark.parametrize("seed", range(3))
def test_source_meets_target_despite_very_long_document(spark, seed):
    sizes = [3000, *[10] * 700]
    docs = table(
        spark,
        SINGLE_SOURCE_SCHEMA,
        [(n, "w " * size, "web") for n, size in enumerate(sizes)],
    )
    replicated_docs = docs.selectExpr(
        "doc_id", "text", "explode(sequence(0, 9)) AS n"
    ).selectExpr("10 * doc_id + n AS doc_id", "text", "string(n) AS source")
    plan = plan_mix(
        replicated_docs, MixtureConfig(cycle_weights(1), budget_share=0.5, seed=seed)
    )
    assert values(plan.groupBy("source").sum("taken"), "sum(taken)") == [5000] * 10


def test_rejects_too_many_source_patterns(spark):
    docs = table(spark, SINGLE_SOURCE_SCHEMA, [(n, "x", f"host{n}") for n in range(5)])
    with pytest.raises(ValueError, match="max_routes"):
        plan_mix(docs, MixtureConfig({}, max_routes=4))


def test_handles_edge_case_rows(spark):
    long_text = "w " * 300_000
    rows = [
        (1, long_text, "a"),
        (1, long_text, "a"),
        (2, long_text * 2, "b"),
        (3, long_text, None),
    ]
    rows += [(4, None, "a"), (5, "", "c"), (None, "x", "a")]
    docs = with_conflicting_columns(table(spark, SINGLE_SOURCE_SCHEMA, rows))
    config = MixtureConfig(cycle_weights(9, 0, 1, 1))
    plan = values(plan_mix(docs, config), "doc_id", "target", "copies")
    assert sorted(plan) == [(1, 9e5, 3), (2, 0, 0), (3, 3e5, 1), (4, 9e5, 0), (5, 0, 0)]
    mix = values(mix_sources(docs, config), "doc_id", "copy", "mix_source", "takers")
    assert sorted(mix) == [
        *((1, n, "a", "extra") for n in range(3)),
        (3, 0, None, "extra"),
    ]
    assert mix_sources(table(spark, SINGLE_SOURCE_SCHEMA, []), config).collect() == []
