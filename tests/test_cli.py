import pytest

from pricewright.cli import main
from pricewright.queries import competitors_sql, pricing_sql, streams_sql
from pricewright.schemas import (
    DEMAND_CURVES,
    INVENTORY_COST,
    SALES_HISTORY,
    SchemaError,
)
from pricewright.streaming.aggregates import LATEST_SALES
from tests.support import assert_matches_sql, index_by_key, day, create_df, values


def test_runs_pricing_pipeline_as_separate_jobs(
    spark, store, tmp_path, small_dir, capsys
):
    main(["job", "retrain_demand_model", "--input", small_dir, "--store", store.root])
    main(["job", "recommend_prices", "--store", store.root])
    lookup_command = ["job", "lookup_stored_run", "--store", store.root]
    with pytest.raises(FileNotFoundError, match="revenue_impact"):
        main([*lookup_command, "--product-ids", "any"])
    main(
        [
            "job",
            "revenue_impact",
            "--store",
            store.root,
            "--save",
            str(tmp_path / "impact"),
        ]
    )
    assert '"lift_pct"' in capsys.readouterr().out
    saved_df = spark.read.parquet(str(tmp_path / "impact"))
    assert_matches_sql(saved_df, small_dir, pricing_sql.REVENUE_IMPACT)

    published = saved_df.first()
    (tmp_path / "ids.csv").write_text(f"product_id\n{published.product_id}\nunknown\n")
    id_arg_variants = ["--product-ids", published.product_id, "unknown"], [
        "--ids-from",
        f"{tmp_path}/ids.csv",
    ]
    for i, id_args in enumerate(id_arg_variants):
        main([*lookup_command, *id_args, "--save", f"{tmp_path}/{i}"])
        results = index_by_key(spark.read.parquet(f"{tmp_path}/{i}"))
        assert results[published.product_id].optimal_price == published.optimal_price
        assert [results[product_id].status for product_id in sorted(results)] == [
            "priced",
            "not_found",
        ]


def test_prices_external_feature_file_without_costs(spark, store, tmp_path, caplog):
    curve = ("a", 4000.0, -2.0, 1.0, 15.0, 25.0, False)
    store.replace(DEMAND_CURVES, create_df(spark, DEMAND_CURVES, [curve]))
    text = "date,note,price,product_id,avg_price,base_demand,"
    text += "price_ratio,price_elasticity,price_gap\n"
    text += '2024-01-03,,"",a,15,70,1,-0.5,0\n2024-01-01,,5,a,,,,,\n2024-01-02,"x,y",20,a,,9,,,\n'
    text += "2024-01-01,,7,new,7,1,1,0,0\n2024-01-01,,0,free,7,1,1,0,0\n"
    path = tmp_path / "mine.txt"
    path.write_bytes(text.encode("utf-8-sig"))
    command = [
        "job",
        "price_feature_file",
        "--store",
        store.root,
        "--feature-file",
        str(path),
    ]
    main([*command, "--name", "mine", "--save", f"{tmp_path}/priced"])
    assert [
        row[:8] for row in sorted(values(spark.read.parquet(f"{tmp_path}/priced")))
    ] == [
        ("a", True, 12.0, 20.0, 18.0, 86.42, 1555.56, "decrease"),
        ("new", False, 7 * 0.6, 7.0, 7.0, 0.0, 0.0, "hold"),
    ]
    assert "no cost_price" in caplog.text and store.has("mine_recommendations")
    path.write_text("product_id,date,price\n")
    with pytest.raises(SchemaError, match="price_gap"):
        main(command)


def test_loads_csv_exports_with_custom_options(store, tmp_path):
    items = 'order_id,order_item_id,product_id,price,note\no,1,p,2.5,"two\nlines"\n'
    items += '"o","2","p","",""\n"o","3","","9",""\no,4,q,1,\n'
    headers = "order_id,order_purchase_timestamp\no,2024-01-02 08:00:00\n"
    for name, text in ("order_items", items), ("order_headers", headers):
        (tmp_path / f"{name}.csv").write_bytes(text.encode("utf-8-sig"))
    command = [
        "job",
        "load_market_tables",
        "--input",
        str(tmp_path),
        "--store",
        store.root,
    ]
    inventory_rows = set()
    for options in ["--seed", "1"], ["--seed", "2", "--multi-line"]:
        main([*command, "--min-days", "1", "--top-products", "1", *options])
        assert values(store.read(SALES_HISTORY)) == [(1, day(1), "p", 2, 2.5, "no")]
        inventory_rows.update(values(store.read(INVENTORY_COST)))
    assert len(inventory_rows) == 2


def test_query_command_saves_result(spark, tmp_path, small_dir):
    main(
        [
            "query",
            "competitor_average",
            "--input",
            small_dir,
            "--save",
            str(tmp_path / "means"),
        ]
    )
    saved_df = spark.read.parquet(str(tmp_path / "means"))
    assert_matches_sql(saved_df, small_dir, competitors_sql.COMPETITOR_AVERAGE)


def test_stream_command_writes_to_store(store, small_dir):
    main(
        ["stream", "maintain_latest_sales", "--input", small_dir, "--store", store.root]
    )
    assert_matches_sql(
        store.read(LATEST_SALES), small_dir, streams_sql.STREAM_LATEST_SALES
    )


@pytest.mark.parametrize(
    ("kind", "name"),
    [("job", "quote_prices"), ("stream", "answer_quotes"), ("query", "time_split")],
)
def test_help_lists_available_commands(capsys, kind, name):
    with pytest.raises(SystemExit):
        main([kind, "--help"])
    assert name in capsys.readouterr().out
