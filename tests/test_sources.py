from dataclasses import replace
from pathlib import Path

import pytest

from pricewright.schemas import (
    DATE,
    DOUBLE,
    INVENTORY_COST,
    ORDER_FILE_LINES,
    ORDER_HEADERS,
    ORDER_ITEMS,
    STRING,
    SchemaError,
    Table,
    columns,
)
from pricewright.sources import store as store_module
from pricewright.sources.inputs import fingerprint, read_table, stream_table
from pricewright.sources.store import Store
from tests.faults import SimulatedCrash, stopped_before_commit
from tests.support import (
    assert_same_rows,
    day,
    create_df,
    make_timestamp,
    settings,
    values,
    write_table,
)

PRICES = Table("prices", columns(id=STRING, price=DOUBLE), key=("id",))


def prices(spark, **prices_by_id):
    return create_df(spark, PRICES, prices_by_id.items())


def test_conform_fails_fast_on_missing_column_or_wrong_type(spark):
    inventory_df = create_df(spark, INVENTORY_COST, [("a", 1, 2.0, 3)])
    with pytest.raises(SchemaError, match="lacks required column.*base_cost"):
        INVENTORY_COST.conform(inventory_df.drop("base_cost"))
    with pytest.raises(SchemaError, match="base_cost is string, expected double"):
        INVENTORY_COST.conform(
            inventory_df.withColumn("base_cost", inventory_df.product_id)
        )


def test_conform_fills_optional_columns_and_widens_types(spark):
    input_df = spark.sql(
        "SELECT 2.0 AS base_cost, 0 AS extra, 1 AS current_stock, 'a' AS product_id"
    )
    conformed_df = INVENTORY_COST.conform(input_df)
    assert values(conformed_df) == [("a", 1, 2.0, None)]
    assert conformed_df.schema.simpleString() == INVENTORY_COST.schema.simpleString()


def test_csv_with_bom_maps_columns_by_header(spark, tmp_path):
    text = "order_purchase_timestamp,channel,order_id\r\n"
    text += '2024-01-02 12:00:00,"a, b",007\r\n,web,é\r\n'
    (tmp_path / "order_headers.csv").write_bytes(text.encode("utf-8-sig"))
    headers_df = read_table(spark, str(tmp_path), ORDER_HEADERS)
    assert values(headers_df) == [("007", None, make_timestamp(1.5)), ("é", None, None)]


@pytest.mark.parametrize(
    "note", ['"a ""b"" c"', '"two\nlines"', '"x\r\no,9,p,9,y"', '5" disk']
)
def test_csv_quotes_and_embedded_newlines_do_not_create_extra_rows(
    spark, tmp_path, note
):
    text = '"order_id","order_item_id","product_id","price","note"\r\n'
    text += f'o,1,p,2.5,{note}\r\n"o","2","","",""\r\n'
    (tmp_path / "order_items.csv").write_bytes(text.encode("utf-8-sig"))
    items_df = read_table(spark, str(tmp_path), ORDER_ITEMS)
    assert values(items_df) == [("o", 1, "p", 2.5), ("o", 2, None, None)]


def test_read_fails_on_truncated_csv_record(spark, tmp_path):
    (tmp_path / "order_items.csv").write_text(
        "order_id,order_item_id,product_id,price,note\no,1\n"
    )
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        read_table(spark, str(tmp_path), ORDER_ITEMS).collect()


def test_read_fails_on_missing_required_column_or_file(spark, tmp_path):
    (tmp_path / "order_items.csv").write_text(
        "order_id,order_item_id,product_id\na,1,b\n"
    )
    with pytest.raises(SchemaError, match="price"):
        read_table(spark, str(tmp_path), ORDER_ITEMS)
    with pytest.raises(FileNotFoundError, match="order_headers.parquet"):
        read_table(spark, str(tmp_path), ORDER_HEADERS)


def test_raw_file_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    files = {
        "a+b 1%.csv": [f"line {n} é\r" if n % 7 else "" for n in range(900)],
        "z.csv": ["only"],
    }
    (tmp_path / "order_files").mkdir()
    for name, lines in files.items():
        (tmp_path / "order_files" / name).write_bytes("\n".join(lines).encode())
    expected = [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert (
            sorted(values(read_table(spark, str(tmp_path), ORDER_FILE_LINES)))
            == expected
        )


def test_stream_accepts_empty_source_but_rejects_missing_column(spark, tmp_path):
    (tmp_path / "prices.parquet").mkdir()
    assert stream_table(spark, str(tmp_path), PRICES).isStreaming
    write_table(tmp_path, replace(PRICES, schema=columns(id=STRING)), [("a",)])
    with pytest.raises(SchemaError, match="price"):
        stream_table(spark, str(tmp_path), PRICES)


def test_fingerprint_changes_with_input_files(spark, tmp_path):
    write_table(tmp_path, PRICES, [("a", 1.0)], "first")
    initial_fingerprint = fingerprint(spark, str(tmp_path), PRICES)
    assert fingerprint(spark, str(tmp_path), PRICES) == initial_fingerprint
    write_table(tmp_path, PRICES, [("a", 1.0)], "second")
    assert fingerprint(spark, str(tmp_path), PRICES) != initial_fingerprint


def test_stored_csv_round_trips_exactly(spark, store):
    table = Table("odd", columns(id=STRING, x=DOUBLE, on=DATE), file_format="csv")
    ids = [None, "", " ", " a ", "007", "null", "#1", "id", "😀"]
    ids += ['"', 'a,"b"', "a\nb", "a\r\nb", "\\"]
    amounts = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, 2e-3, 1 / 3, None, -1e22]
    rows = [
        (row_id, amounts[n % 7], day(n * 400) if n else None)
        for n, row_id in enumerate(ids)
    ]
    store.replace(table, create_df(spark, table, rows))
    assert_same_rows(values(store.read(table)), rows, tolerance=0)


def test_crash_before_commit_leaves_table_unchanged(spark, store):
    store.replace(PRICES, prices(spark, a=1.0), tag="first")
    with stopped_before_commit(PRICES.name), pytest.raises(SimulatedCrash):
        store.replace(PRICES, prices(spark, b=2.0), tag="second")
    assert (
        values(store.read(PRICES)) == [("a", 1.0)]
        and store.last_tag(PRICES.name) == "first"
    )
    store.replace(PRICES, prices(spark, c=3.0))
    assert values(store.read(PRICES)) == [("c", 3.0)]
    assert len(store.superseded(PRICES.name)) == 2


def test_read_fails_without_committed_version(store):
    assert not store.has(PRICES.name)
    with pytest.raises(FileNotFoundError, match="no finished prices"):
        store.read(PRICES)


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_upsert_inserts_updates_and_deletes_by_key(spark, store, file_format):
    table = replace(PRICES, file_format=file_format)
    store.upsert(table, prices(spark, a=1.0, b=2.0, c=3.0, d=4.0))
    store.upsert(
        table, prices(spark, b=None, e=5.0), remove=prices(spark, b=0.0, c=0.0, d=0.0)
    )
    snapshot_df = store.read(table)
    store.upsert(table, prices(spark, d=6.0), remove=prices(spark, e=0.0))
    assert dict(values(store.read(table))) == {"a": 1.0, "b": None, "d": 6.0}
    assert dict(values(snapshot_df)) == {"a": 1.0, "b": None, "e": 5.0}


def test_append_with_same_tag_is_idempotent(spark, store):
    for tag, prices_by_id in (
        ("one", {"a": 1.0}),
        ("two", {"b": 2.0}),
        ("two", {"b": 2.0}),
    ):
        store.append(PRICES, prices(spark, **prices_by_id), tag)
    assert sorted(values(store.read(PRICES))) == [("a", 1.0), ("b", 2.0)]


def test_compaction_preserves_rows_and_tag(spark, store):
    store.append(PRICES, prices(spark, a=1.0), "one")
    store.append(PRICES, prices(spark, b=2.0), "two")
    store.compact(PRICES)
    store.append(PRICES, prices(spark, b=2.0), "two")
    assert sorted(values(store.read(PRICES))) == [("a", 1.0), ("b", 2.0)]
    assert len(store.superseded(PRICES.name)) == 2


def test_upserts_auto_compact_and_delete_only_current_run_versions(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_CHANGE_SETS", 1)
    Store(spark, store.root).replace(PRICES, prices(spark, old=0.0))
    for batch_id in range(4):
        store.upsert(
            PRICES, prices(spark, latest=float(batch_id), **{f"n{batch_id}": 1.0})
        )
    assert dict(values(store.read(PRICES))) == dict(
        old=0, latest=3, n0=1, n1=1, n2=1, n3=1
    )
    remaining_dirs = sorted(
        path.name for path in Path(store.root, PRICES.name).iterdir()
    )
    assert [name.lstrip("0") for name in remaining_dirs] == [
        *("1-full", "4-full", "5-changed", "6-changed", "7-full")
    ]


@pytest.mark.parametrize("is_upsert", [False, True])
def test_auto_compaction_bounds_directory_count_without_rewriting_base(
    spark, store, monkeypatch, is_upsert
):
    monkeypatch.setattr(store_module, "MAX_CHANGE_SETS", 4)
    store.replace(
        PRICES, spark.range(20_000).selectExpr("md5(string(id)) AS id", "0D AS price")
    )
    base_location = store.location(PRICES.name)
    deletes_df = spark.sql("SELECT md5('7') AS id")
    for batch_id in range(1, 25):
        batch_df = prices(spark, **{f"n{batch_id}": float(batch_id)})
        tag = f"batch_{batch_id}"
        if is_upsert:
            store.upsert(PRICES, batch_df, deletes_df if batch_id == 3 else None, tag)
        else:
            store.append(PRICES, batch_df, tag)
        assert store.last_tag(PRICES.name) == tag
        assert len(list(Path(store.root, PRICES.name).iterdir())) <= 12
    assert store.location(PRICES.name) == base_location
    assert len({Path(name).parent for name in store.read(PRICES).inputFiles()}) <= 5
    expected = [0] * (20_000 - is_upsert) + [*range(1, 25)]
    assert sorted(values(store.read(PRICES), "price")) == expected
