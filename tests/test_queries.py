"""Compare each query with its DuckDB reference SQL on sample, skewed edge-case and empty data."""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from pricewright.plans.slices import MIN_SLICE_ROWS_KEY
from pricewright.queries import all_queries
from tests.odd_shop import write_empty_shop
from tests.support import assert_matches_sql, get_physical_plan, settings

QUERIES = all_queries()
SQL = {
    name: find_spec(module) and getattr(import_module(module), name.upper(), None)
    for name, query in QUERIES.items()
    for module in [f"{query.__module__}_sql"]
}
# Queries without reference SQL are tested separately and only run on the empty dataset here.
CASES = [(shop, name) for shop in ("given", "odd") for name in QUERIES if SQL[name]]
CASES += [("empty", name) for name in QUERIES]

UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|FlatMapGroupsIn"
    r"|Window .*\n.*Sort .*\n(.*ShuffleQueryStage.*\n)?.*Exchange SinglePartition"
)


def check(spark, name: str, folder: str) -> None:
    df = QUERIES[name](spark, folder)
    assert not UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(df))
    if SQL[name]:
        assert_matches_sql(df, folder, SQL[name])
    elif name == "approx_feature_quantiles":
        assert [(row.row_count, row.estimate) for row in df.collect()] == [
            (0, None)
        ] * 30
    elif name == "choose_load_settings":
        assert [row[2:7] for row in df.collect()] == [(0, 0, 0, 0, None)] * 9
    else:
        assert df.collect() == []


@pytest.fixture(scope="module")
def checks(request, spark, small_dir, odd_dir, tmp_path_factory):
    """Run the selected cases concurrently, since query planning dominates on small tables."""
    data_dirs = {
        "given": small_dir,
        "odd": odd_dir,
        "empty": str(tmp_path_factory.mktemp("empty")),
    }
    write_empty_shop(data_dirs["empty"])
    selected = [
        (item.callspec.params["shop"], item.callspec.params["name"])
        for item in request.session.items
        if item.function is test_query
    ]
    with settings(spark, {MIN_SLICE_ROWS_KEY: "20"}), ThreadPoolExecutor(6) as pool:
        yield {
            (shop, name): pool.submit(check, spark, name, data_dirs[shop])
            for shop, name in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("shop", "name"), CASES)
def test_query(checks, shop, name):
    checks[shop, name].result()


def test_plan_check_detects_unpartitioned_window(spark):
    ranked = spark.range(0, 9, 1, 3).selectExpr("row_number() OVER (ORDER BY -id)")
    assert UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(ranked))
