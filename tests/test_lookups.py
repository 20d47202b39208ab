from pathlib import Path

import pytest

from pricewright.plans.joins import MAX_BROADCAST_BYTES_KEY, lookup, prefilter_by_keys
from pricewright.plans.staging import materialize, staging_area
from tests.support import assert_same_rows, get_physical_plan, settings, values


@pytest.mark.parametrize(("limit", "is_broadcast"), [("100000", True), ("5000", False)])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_respects_broadcast_threshold_and_matches_plain_join(
    spark, how, limit, is_broadcast
):
    df = spark.range(300).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 20, 7)) AS key"
    )
    lookup_df = spark.range(10).selectExpr(
        "id % 8 AS key", "repeat(string(id), 1000) AS note"
    )
    with settings(
        spark,
        {MAX_BROADCAST_BYTES_KEY: limit, "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        joined = lookup(df, lookup_df, "key", "id", how)
        assert ("Broadcast" in get_physical_plan(joined)) == is_broadcast
        # The join keys alone fit under either broadcast threshold.
        assert set(values(prefilter_by_keys(df, lookup_df, "key"), "key")) == set(
            range(7)
        )
        assert_same_rows(values(joined), values(df.join(lookup_df, "key", how)))


def test_staging_area_deletes_staged_tables_on_exit_but_keeps_materialized_ones(spark):
    with staging_area(spark) as stage:
        staged = stage(spark.range(5))
        files = [Path(uri.removeprefix("file://")) for uri in staged.inputFiles()]
        assert files and all(map(Path.exists, files))
        materialized = materialize(staged)
    assert not any(map(Path.exists, files)) and materialized.count() == 5
