"""Test that large outputs are compressed on write and round-trip unchanged."""

import gzip
from pathlib import Path

import pyarrow.parquet as pq

from pricewright.jobs.pricing import retrain_demand_model
from pricewright.schemas import (
    COMPETITOR_INTELLIGENCE,
    INVENTORY_COST,
    PRICING_FEATURES,
)
from pricewright.sources.csv_files import MAX_PLAIN_CSV_ROWS_KEY
from tests.support import create_df, create_sales_history, settings, values


def test_large_feature_table_is_written_as_gzipped_csv_with_header(spark, store):
    points = [(10.0 + n % 5, 90 - 9 * (n % 5)) for n in range(300)]
    sales = create_sales_history(
        spark, **{"plain": points, 'a "b",\nc': points, "": points}
    )
    empty_tables = create_df(spark, COMPETITOR_INTELLIGENCE, []), create_df(
        spark, INVENTORY_COST, []
    )

    def retrain(max_uncompressed_rows: int) -> tuple[list, list[Path]]:
        with settings(spark, {MAX_PLAIN_CSV_ROWS_KEY: str(max_uncompressed_rows)}):
            retrain_demand_model(store, sales, *empty_tables)
        files = Path(store.location(PRICING_FEATURES.name)).glob("part-*")
        return sorted(values(store.read(PRICING_FEATURES))), list(files)

    (expected, csv_files), (actual, gzip_files) = retrain(900), retrain(899)
    assert actual == expected and len(actual) == 897
    assert {path.suffix for path in csv_files} == {".csv"}
    header = ",".join(PRICING_FEATURES.columns).encode()
    assert all(
        gzip.decompress(path.read_bytes()).startswith(header) for path in gzip_files
    )
    assert 4 * sum(p.stat().st_size for p in gzip_files) < sum(
        p.stat().st_size for p in csv_files
    )


def test_parquet_tables_are_stored_with_zstandard(spark, store):
    store.replace(INVENTORY_COST, create_df(spark, INVENTORY_COST, [("a", 5, 1.0, 2)]))
    (path,) = Path(store.location(INVENTORY_COST.name)).glob("*.parquet")
    assert pq.read_metadata(path).row_group(0).column(0).compression == "ZSTD"
