"""Tests for job outputs, reports, idempotency and crash recovery."""

import logging
import shutil
from pathlib import Path

import pytest

from pricewright import schemas
from pricewright.jobs import chain, ingest, load, pricing, refresh
from pricewright.operators import changes
from pricewright.operators.curves import fit_demand_curves
from pricewright.operators.pricing import build_current_price_book, recommend_prices
from pricewright.queries import pricing_sql, refresh_sql
from pricewright.schemas import (
    CORE_TABLES,
    DEMAND_CURVES,
    ORDER_TABLES,
    RECOMMENDATIONS,
)
from pricewright.sources.inputs import read_table, read_tables
from tests.faults import SimulatedCrash, stopped_after_commit, stopped_before_commit
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    index_by_key,
    day,
    create_df,
    make_timestamp,
    get_physical_plan,
    create_sales_history,
    values,
    write_table,
)


def read_latest_change_set(spark, store, table):
    return spark.read.parquet(str(max(Path(store.root, table.name).glob("*-changed*"))))


def test_market_table_load_is_idempotent(spark, store, odd_dir):
    def run_load():
        report = load.load_market_tables(
            store, *read_tables(spark, odd_dir, *ORDER_TABLES)
        ).report
        tables = read_tables(spark, store.root, *CORE_TABLES)
        return report, [sorted(values(df)) for df in tables]

    report, (sales, competitors, inventory) = run_load()
    assert run_load()[1] == [sales, competitors, inventory]
    assert [row[0] for row in sales] == list(range(1, report["sales_rows"] + 1))
    assert (
        len({row[0] for row in competitors})
        == len(competitors)
        == report["competitor_rows"]
    )
    assert [row[0] for row in inventory] == sorted({row[2] for row in sales})
    assert -1 <= report["mean_correlation"] <= 1


def test_hybrid_load_produces_tables_suitable_for_pricing(spark, store, medium_dir):
    inputs = read_tables(spark, medium_dir, *ORDER_TABLES, *schemas.CATALOG_TABLES)
    outcome = load.load_hybrid_market_tables(store, *inputs, top_products=30)
    checks = outcome.rows.toPandas()
    assert (
        set(zip(checks.sales_rows, checks.competitor_rows)) == {(365, 156)}
        and len(checks) == 30
    )
    assert (
        (checks.mean_competitor_price / checks.real_avg_price).between(0.96, 1.04).all()
    )
    assert (checks.base_cost / checks.real_avg_price).between(0.499, 0.651).all()
    assert (checks.current_stock / checks.mean_units).between(29.5, 89).all()
    assert outcome.report["mean_correlation"] < load.CORRELATION_TARGET

    sales, competitors, inventory = read_tables(spark, store.root, *CORE_TABLES)
    assert sorted(values(sales, "sale_id")) == list(range(1, 30 * 365 + 1))
    assert sorted(values(competitors, "intel_id")) == list(range(1, 30 * 156 + 1))
    fit = pricing.retrain_demand_model(store, sales, competitors, inventory).report[
        "fit"
    ]
    assert fit["failed_fits"] == 0 and fit["mean_r2"] > 0.6
    assert pricing.recommend_prices(store).report["summary"]["products"] == 30
    report = pricing.revenue_impact(store).report
    assert 0 < report["kpis"]["lift_pct"] < 10 and len(report["extremes"]) == 10
    headers = {
        path.read_text().partition("\n")[0]
        for path in Path(store.location(RECOMMENDATIONS.name)).glob("*.csv")
    }
    assert headers == {",".join(RECOMMENDATIONS.columns)}


def test_revenue_loss_check_warns_only_above_tolerance(spark, store, caplog):
    rows = [("a", True, 1.0, 1.0, "hold", -1.0), ("b", False, 1.0, 1.0, "hold", -1.5)]
    impact = create_df(spark, pricing.REVENUE_LOSSES, rows)
    with caplog.at_level(logging.INFO, "pricewright"):
        assert values(pricing.check_revenue_losses(store, impact).rows) == rows[1:]
        assert (
            values(pricing.check_revenue_losses(store, impact, tolerance=2).rows) == []
        )
    assert (
        "1 products lose more than 1.0" in caplog.text
        and "loss check passed" in caplog.text
    )


def test_pipeline_resumes_after_crash_and_restarts_on_new_input(
    spark, tmp_path, odd_dir
):
    input_dir = shutil.copytree(odd_dir, tmp_path / "in")
    output_dir = str(tmp_path / "out")

    def run_pipeline():
        return chain.reprice_from_orders(spark, str(input_dir), output_dir)

    with stopped_before_commit(schemas.PRICING_FEATURES.name), pytest.raises(
        SimulatedCrash
    ):
        run_pipeline()
    resumed = run_pipeline()
    assert resumed.report["stages_run"] == ["retrain", "recommend", "assess"]
    assert_matches_sql(resumed.rows, input_dir, pricing_sql.REPRICE_FROM_ORDERS)
    assert run_pipeline().report["stages_run"] == []
    write_table(input_dir, schemas.ORDER_ITEMS, [("o1", 1, "p08", 5.0)], "late")
    assert run_pipeline().report["stages_run"] == [
        "load",
        "retrain",
        "recommend",
        "assess",
    ]


def test_pipeline_validates_all_input_schemas_before_writing(spark, tmp_path, odd_dir):
    skip_inventory = shutil.ignore_patterns("inventory_cost*")
    input_dir = shutil.copytree(odd_dir, tmp_path / "in", ignore=skip_inventory)
    (input_dir / "inventory_cost.csv").write_text("product_id,current_stock\na,1\n")
    with pytest.raises(schemas.SchemaError, match="base_cost"):
        chain.reprice_from_orders(spark, str(input_dir), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_every_raw_line_and_message_is_parsed_or_quarantined(spark, store, odd_dir):
    lines, messages = read_tables(
        spark, odd_dir, schemas.ORDER_FILE_LINES, schemas.QUOTE_MESSAGES
    )
    statuses = values(ingest.ingest_order_files(store, lines).rows, "status")
    assert store.read(ingest.ORDER_CORRECTIONS).count() == statuses.count("ok")
    rejected = store.read(ingest.REJECTED_ORDER_LINES)
    assert (
        rejected.join(lines, lines.columns).count()
        == len(statuses) - statuses.count("ok")
        > 0
    )

    ingest.validate_quote_messages(store, messages)
    valid_ids = values(store.read(ingest.VALID_QUOTE_MESSAGES), "message_id")
    rejected_ids = values(store.read(ingest.REJECTED_QUOTE_MESSAGES), "message_id")
    assert rejected_ids and sorted(valid_ids + rejected_ids) == sorted(
        set(values(messages, "message_id"))
    )


def test_invalid_row_is_quarantined_once_with_all_violated_rules(spark, store):
    sales = [
        (1, day(0), "a", 0, 2.0, None),
        (2, day(0), "a", -1, 0.0, None),
        (3, None, "A", 1, 2.0, None),
    ]
    ingest.validate_core_tables(
        store,
        create_df(spark, schemas.SALES_HISTORY, sales),
        create_df(spark, schemas.COMPETITOR_INTELLIGENCE, []),
        create_df(spark, schemas.INVENTORY_COST, []),
        create_df(spark, schemas.PRODUCTS, [("a", None)]),
    )
    assert values(read_table(spark, store.root, schemas.SALES_HISTORY)) == sales[:1]
    quarantined = store.read(ingest.get_quarantine_table(schemas.SALES_HISTORY))
    assert sorted(values(quarantined, "sale_id", "broken_rules")) == [
        (2, ["bad_price", "bad_units", "repeated_day"]),
        (3, ["missing_key", "unknown_product"]),
    ]


def test_order_file_merge_is_idempotent(spark, store, odd_dir):
    items, lines = read_tables(
        spark, odd_dir, schemas.ORDER_ITEMS, schemas.ORDER_FILE_LINES
    )
    first_merge = refresh.merge_order_files(store, items, lines).rows
    second_merge = refresh.merge_order_files(store, first_merge, lines).rows
    assert_same_rows(
        values(second_merge.drop("origin")),
        values(first_merge.drop("origin")),
        tolerance=0,
    )


def test_incremental_refresh_rewrites_only_affected_days(spark, store):
    headers = create_df(
        spark,
        schemas.ORDER_HEADERS,
        [(f"o{n}", None, make_timestamp(n)) for n in range(3)],
    )
    stored = [
        ("o0", 1, "a", 4.0),
        ("o0", 1, "a", 4.0),
        ("o1", 1, "a", 5.0),
        ("o2", 1, "a", 6.0),
    ]
    items = create_df(spark, schemas.ORDER_ITEMS, [*stored, ("o1", 2, "c", 1.0)])
    lines = create_df(
        spark,
        schemas.ORDER_FILE_LINES,
        [("f", 1, "o0,1,b,4.5,"), ("f", 2, "o1,3,a,6,")],
    )
    with stopped_before_commit(schemas.DAILY_SALES.name), pytest.raises(SimulatedCrash):
        refresh.refresh_daily_sales(store, items, headers, lines)
    expected = [
        ("a", day(1), 2, 5.5, 1),
        ("a", day(2), 1, 6.0, 1),
        ("b", day(0), 1, 4.5, None),
        ("c", day(1), 1, 1.0, 1),
    ]
    refreshed = refresh.refresh_daily_sales(store, items, headers, lines).rows
    assert sorted(values(refreshed)) == expected
    written_keys = values(
        read_latest_change_set(spark, store, schemas.DAILY_SALES),
        "product_id",
        "sale_date",
    )
    assert sorted(written_keys) == [("a", day(0)), ("a", day(1)), ("b", day(0))]
    rerun = refresh.refresh_daily_sales(store, items, headers, lines).rows
    assert sorted(values(rerun)) == expected


def test_reassigned_order_line_is_counted_once_after_crash_at_any_commit(spark, store):
    headers = create_df(
        spark,
        schemas.ORDER_HEADERS,
        [("o", None, make_timestamp(0)), ("p", None, make_timestamp(40))],
    )
    items = create_df(
        spark, schemas.ORDER_ITEMS, [("o", 1, "a", 4.0), ("p", 1, "z", 1.0)]
    )
    unchanged_row = ("z", day(40), 1, 1.0, 1)

    def run_refresh(file_name: str, product: str, order_items=items) -> list[tuple]:
        file_lines = create_df(
            spark, schemas.ORDER_FILE_LINES, [(file_name, 1, f"o,1,{product},4.0,")]
        )
        return sorted(
            values(
                refresh.refresh_daily_sales(
                    store, order_items, headers, file_lines
                ).rows
            )
        )

    assert run_refresh("drop1", "b") == [("b", day(0), 1, 4.0, None), unchanged_row]
    # Deliberately corrupt another month's partition, which the refresh should never read.
    for path in Path(store.location(refresh.ORIGINAL_LINES.name), "month=202402").glob(
        "*.parquet"
    ):
        path.write_text("unreadable")
    for table in (
        refresh.CORRECTION_LEDGER,
        refresh.UNITS_BEFORE_REFRESH,
        schemas.DAILY_SALES,
    ):
        with stopped_after_commit(table.name), pytest.raises(SimulatedCrash):
            run_refresh("drop2", "c")
    assert run_refresh("drop2", "c") == [("c", day(0), 1, 4.0, None), unchanged_row]
    assert run_refresh("drop1", "b") == [("c", day(0), 1, 4.0, 1), unchanged_row]
    assert run_refresh("drop1", "b", items.where("order_id = 'o'")) == [
        ("c", day(0), 1, 4.0, 1)
    ]


def test_rejects_curves_and_features_from_different_training_runs(
    spark, store, odd_dir
):
    tables = read_tables(spark, odd_dir, *CORE_TABLES)
    pricing.retrain_demand_model(store, *tables)
    with stopped_before_commit(schemas.LATEST_FEATURES.name), pytest.raises(
        SimulatedCrash
    ):
        pricing.retrain_demand_model(store, *tables)
    with pytest.raises(pricing.MixedRunError):
        pricing.recommend_prices(store)
    pricing.retrain_demand_model(store, *tables)
    refresh.refresh_demand_curves(store, tables[0])
    assert "csv" not in get_physical_plan(pricing.read_price_book(store))
    assert list(Path(store.location(schemas.PRICING_FEATURES.name)).glob("*.csv"))


def test_rejects_stale_recommendations_after_retraining(spark, store, odd_dir):
    sales, competitors, inventory = read_tables(spark, odd_dir, *CORE_TABLES)
    pricing.retrain_demand_model(store, sales, competitors, inventory)
    pricing.recommend_prices(store)
    refresh.reprice_after_cost_changes(store, inventory)
    assert (
        pricing.revenue_impact(store).rows.count()
        == store.read(RECOMMENDATIONS).count()
    )

    pricing.retrain_demand_model(store, sales, competitors, inventory)
    with pytest.raises(pricing.MixedRunError):
        pricing.revenue_impact(store)
    with pytest.raises(pricing.MixedRunError):
        refresh.reprice_after_cost_changes(store, inventory)


def test_curves_recover_the_elasticities_of_synthetic_demand(spark, store, medium_dir):
    inputs = read_tables(spark, medium_dir, *ORDER_TABLES, *schemas.CATALOG_TABLES)
    outcome = chain.reprice_from_profiles(store, *inputs)
    results = outcome.rows.toPandas()
    fitted = results[~results.is_fallback]
    priced = results.dropna(subset="decision")
    assert len(results) == outcome.report["fit"]["products_fitted"] > 30
    assert (
        fitted.b - fitted.assumed_elasticity
    ).abs().median() <= 0.2 and fitted.r2.mean() >= 0.6
    assert len(priced) == outcome.report["kpis"]["products"]
    expected_revenue = 7 * priced.a * priced.current_price ** (1 + priced.b)
    assert priced.old_revenue.tolist() == pytest.approx(expected_revenue.tolist())


def test_inventory_upsert_handles_out_of_order_and_replayed_batches(
    spark, store, odd_dir
):
    inventory, updates = read_tables(
        spark, odd_dir, schemas.INVENTORY_COST, schemas.INVENTORY_UPDATES
    )
    batches = [
        updates.where(f"pmod(update_id, 3) = {remainder}") for remainder in (2, 0, 2, 1)
    ]
    for batch in batches[:-1]:
        refresh.upsert_inventory_cost(store, inventory, batch)
    with stopped_before_commit(refresh.INVENTORY_LEDGER.name), pytest.raises(
        SimulatedCrash
    ):
        refresh.upsert_inventory_cost(store, inventory, batches[-1])
    final_inventory = refresh.upsert_inventory_cost(store, inventory, batches[-1]).rows
    assert_matches_sql(final_inventory, odd_dir, refresh_sql.UPSERT_INVENTORY_COST)
    invalid_updates = updates.where(
        "product_id IS NULL OR changed_at IS NULL"
    ).distinct()
    assert_same_rows(
        values(store.read(refresh.REJECTED_UPDATES)), values(invalid_updates)
    )


def test_inventory_upsert_rejects_duplicate_products(spark, store):
    inventory = create_df(
        spark, schemas.INVENTORY_COST, [("a", 1, 1.0, 1), ("a", 2, 2.0, 2)]
    )
    with pytest.raises(ValueError, match="several rows for product 'a'"):
        refresh.upsert_inventory_cost(
            store, inventory, create_df(spark, schemas.INVENTORY_UPDATES, [])
        )


def test_curve_refresh_writes_only_products_with_new_sales(spark, store):
    points = [(10.0, 9), (11.0, 7), (12.0, 6)]
    store.replace(
        DEMAND_CURVES,
        fit_demand_curves(create_sales_history(spark, kept=points, grown=points[:2])),
    )
    sales = create_sales_history(spark, kept=points, grown=points, new=points)
    new_sales = sales.where("sale_id > 5")
    for inject_crash in stopped_before_commit, stopped_after_commit:
        with inject_crash(DEMAND_CURVES.name), pytest.raises(SimulatedCrash):
            refresh.refresh_demand_curves(store, sales, new_sales)
    refreshed = refresh.refresh_demand_curves(store, sales, new_sales).rows
    states = dict(values(refreshed, "product_id", "refresh_state"))
    assert states == {"kept": "kept", "grown": "refitted", "new": "added"}
    assert_same_rows(
        values(refreshed.drop("refresh_state")), values(fit_demand_curves(sales))
    )
    assert set(index_by_key(read_latest_change_set(spark, store, DEMAND_CURVES))) == {
        "grown",
        "new",
    }


def test_incremental_repricing_after_cost_changes_matches_full_run(
    spark, store, odd_dir
):
    sales, competitors, inventory = read_tables(spark, odd_dir, *CORE_TABLES)
    ledger = changes.get_latest_updates(
        read_table(spark, odd_dir, schemas.INVENTORY_UPDATES)
    )
    updated_inventory = changes.apply_inventory_ledger(inventory, ledger)
    pricing.retrain_demand_model(store, sales, competitors, inventory)
    before = values(pricing.recommend_prices(store).rows)
    refresh.reprice_after_cost_changes(store, updated_inventory)
    after = values(store.read(RECOMMENDATIONS))
    full_run = recommend_prices(
        build_current_price_book(sales, competitors, updated_inventory)
    )
    assert_same_rows(after, values(full_run, *RECOMMENDATIONS.columns))
    assert sorted(after) != sorted(before)

    with stopped_before_commit(refresh.REPRICING_BOOK.name), pytest.raises(
        SimulatedCrash
    ):
        refresh.reprice_after_cost_changes(store, inventory)
    assert refresh.reprice_after_cost_changes(store, inventory).rows.count() > 0
    assert_same_rows(values(store.read(RECOMMENDATIONS)), before)
