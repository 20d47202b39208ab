"""Ingestion jobs that write valid rows to typed tables and quarantine invalid rows."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from pricewright.jobs.outcome import Outcome, finish_job
from pricewright.operators import quality, raw_feeds
from pricewright.plans.staging import run_concurrently, materialize
from pricewright.schemas import (
    CORE_TABLES,
    DOUBLE,
    LONG,
    ORDER_FILE_LINES,
    ORDER_ITEMS,
    PRODUCTS,
    QUOTE_MESSAGES,
    STRING,
    TIMESTAMP,
    Table,
    columns,
)
from pricewright.sources.store import Store

ORDER_CORRECTIONS = Table(
    "order_corrections", columns(*ORDER_ITEMS.schema, file_name=STRING, line_no=LONG)
)
REJECTED_ORDER_LINES = Table(
    "rejected_order_lines", columns(*ORDER_FILE_LINES.schema, status=STRING)
)
VALID_QUOTE_MESSAGES = Table(
    "valid_quote_messages",
    columns(
        message_id=LONG, received_at=TIMESTAMP, product_id=STRING, current_price=DOUBLE
    ),
)
REJECTED_QUOTE_MESSAGES = Table(
    "rejected_quote_messages", columns(*QUOTE_MESSAGES.schema, status=STRING)
)


def get_quarantine_table(table: Table) -> Table:
    """Return the table where ``validate_core_tables`` quarantines a core table's invalid rows."""
    return Table(
        f"rejected_{table.name}", columns(*table.schema, broken_rules=ArrayType(STRING))
    )


def _split_and_store(
    store: Store, df: DataFrame, is_valid: str, target: Table, quarantine: Table
) -> DataFrame:
    """Materialize ``df`` once, write valid and invalid rows separately, and return all rows."""
    checked_df = materialize(df)
    run_concurrently(
        store.spark,
        partial(store.replace, target, checked_df.filter(is_valid)),
        partial(store.replace, quarantine, checked_df.filter(f"NOT ({is_valid})")),
    )
    return checked_df


def ingest_order_files(store: Store, lines: DataFrame) -> Outcome:
    """Parse raw order file lines, as read from a directory by ``read_text_lines``."""
    parsed_df = raw_feeds.parse_order_lines(ORDER_FILE_LINES.conform(lines))
    checked_df = _split_and_store(
        store, parsed_df, raw_feeds.IS_OK, ORDER_CORRECTIONS, REJECTED_ORDER_LINES
    )
    return finish_job("ingest", checked_df.drop("line_text"))


def validate_quote_messages(store: Store, messages: DataFrame) -> Outcome:
    """Parse and validate raw JSON price requests, deduplicating redelivered messages."""
    parsed_df = raw_feeds.parse_quote_messages(
        QUOTE_MESSAGES.conform(messages).distinct()
    )
    checked_df = _split_and_store(
        store, parsed_df, raw_feeds.IS_OK, VALID_QUOTE_MESSAGES, REJECTED_QUOTE_MESSAGES
    )
    return finish_job(
        "validate",
        checked_df.select("message_id", "status", "product_id", "current_price"),
    )


def validate_core_tables(
    store: Store,
    sales: DataFrame,
    competitors: DataFrame,
    inventory: DataFrame,
    products: DataFrame,
) -> Outcome:
    """Count failures per data quality rule and write the core tables without the invalid rows."""
    products = PRODUCTS.conform(products)

    def validate(table: Table, df: DataFrame) -> DataFrame:
        flagged_df = quality.with_broken_rules(table.name, df, products)
        checked_df = _split_and_store(
            store,
            flagged_df,
            "size(broken_rules) = 0",
            table,
            get_quarantine_table(table),
        )
        return quality.count_rule_failures(table.name, checked_df)

    checks = [
        partial(validate, table, table.conform(df))
        for table, df in zip(CORE_TABLES, (sales, competitors, inventory))
    ]
    return finish_job(
        "validate",
        reduce(DataFrame.unionByName, run_concurrently(store.spark, *checks)),
    )
