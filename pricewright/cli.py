"""Command line: run a job or a stream against a store, or a ready-made query."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from inspect import getdoc, signature

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricewright import schemas
from pricewright.jobs import backfill, chain, forecast, ingest, load, pricing, refresh
from pricewright.jobs.outcome import Outcome
from pricewright.policy import STANDARD_POLICY
from pricewright.queries import all_queries
from pricewright.queries.features import latest_snapshot
from pricewright.queries.shared import forecast_features
from pricewright.schemas import CATALOG_TABLES, CORE_TABLES, ORDER_TABLES
from pricewright.session import build_session
from pricewright.sources.inputs import read_path, read_table, stream_table
from pricewright.sources.store import Store
from pricewright.streaming import (
    aggregates,
    daily_sales,
    quotes,
    recommendations,
    undercuts,
)

# Each job with what it takes after the store: input tables, or queries on the input folder.
JOB_INPUTS = {
    load.load_market_tables: ORDER_TABLES,
    load.choose_load_settings: ORDER_TABLES,
    load.load_hybrid_market_tables: (*ORDER_TABLES, *CATALOG_TABLES),
    chain.reprice_from_profiles: (*ORDER_TABLES, *CATALOG_TABLES),
    ingest.ingest_order_files: (schemas.ORDER_FILE_LINES,),
    ingest.validate_quote_messages: (schemas.QUOTE_MESSAGES,),
    ingest.validate_core_tables: (*CORE_TABLES, schemas.PRODUCTS),
    pricing.retrain_demand_model: CORE_TABLES,
    pricing.recommend_prices: (),
    pricing.revenue_impact: (),
    pricing.recommendation_summary: (),
    pricing.impact_report: (),
    pricing.price_feature_file: (),
    backfill.backfill_pricing_runs: CORE_TABLES,
    pricing.quote_prices: (schemas.QUOTE_REQUESTS,),
    pricing.reprice_with_stored_curves: (latest_snapshot,),
    forecast.build_training_dataset: CORE_TABLES,
    forecast.publish_training_features: CORE_TABLES,
    forecast.linear_demand_forecast: (),
    forecast.score_latest_demand: (forecast_features,),
    forecast.forest_demand_forecast: (),
    forecast.forest_price_search: (forecast_features, schemas.INVENTORY_COST),
    refresh.merge_order_files: (schemas.ORDER_ITEMS, schemas.ORDER_FILE_LINES),
    refresh.refresh_daily_sales: (*ORDER_TABLES, schemas.ORDER_FILE_LINES),
    refresh.upsert_inventory_cost: (schemas.INVENTORY_COST, schemas.INVENTORY_UPDATES),
    refresh.refresh_demand_curves: (schemas.SALES_HISTORY,),
    refresh.reprice_after_cost_changes: (schemas.INVENTORY_COST,),
}
# Each stream with the table that it streams, followed by its static tables.
STREAM_INPUTS = {
    daily_sales.maintain_daily_sales: ORDER_TABLES,
    aggregates.maintain_competitor_weeks: (schemas.COMPETITOR_INTELLIGENCE,),
    aggregates.maintain_latest_sales: (schemas.SALES_HISTORY,),
    quotes.answer_quotes: (schemas.QUOTE_MESSAGES,),
    recommendations.maintain_recommendations: CORE_TABLES,
    undercuts.maintain_undercut_spells: (
        schemas.COMPETITOR_INTELLIGENCE,
        schemas.SALES_HISTORY,
    ),
}
# The settings of the pricing policy that can be given as options, each a share such as 0.1.
GUARDRAILS = ("min_margin", "max_discount", "max_increase")
# A command has an option for each of these parameters that its function takes.
CLI_OPTIONS = {
    "min_days": {"type": int, "help": "fewest days of sales that a product needs"},
    "top_products": {
        "type": int,
        "help": "keep only so many best sellers; 0 keeps all",
    },
    "seed": {"type": int, "help": "seed of the stand-in data"},
    "months": {
        "nargs": "+",
        "metavar": "YYYY-MM",
        "help": "replace only the runs of these months",
    },
    "feature_file": {"required": True, "help": "headed CSV file, or a folder of them"},
    "name": {"help": "the result is stored as NAME_recommendations"},
}
PRODUCT_IDS = schemas.Table("product_ids", schemas.columns(product_id=schemas.STRING))


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    outcome = args.run(spark, args)
    if isinstance(outcome, StreamingQuery):
        outcome.awaitTermination()
        return
    if outcome.report:
        print(json.dumps(outcome.report, default=str, indent=2))
    if args.save:
        outcome.rows.write.parquet(args.save)
    else:
        outcome.rows.show(truncate=False)


def _read_inputs(
    spark: SparkSession, args: argparse.Namespace, inputs: Sequence
) -> list[DataFrame]:
    read = partial(read_table, spark, args.input, multi_line=args.multi_line)
    return [
        source(spark, args.input) if callable(source) else read(source)
        for source in inputs
    ]


def _build_kwargs(args: argparse.Namespace) -> dict:
    """The keyword arguments of the command's function, with a ``policy`` if it takes one."""
    given = {name: value for name, value in vars(args).items() if name in CLI_OPTIONS}
    limits = {name: value for name, value in vars(args).items() if name in GUARDRAILS}
    return given | ({"policy": replace(STANDARD_POLICY, **limits)} if limits else {})


def _run_job(spark: SparkSession, args: argparse.Namespace) -> Outcome:
    tables = (
        _read_inputs(spark, args, JOB_INPUTS[args.function])
        if JOB_INPUTS[args.function]
        else []
    )
    return args.function(Store(spark, args.store), *tables, **_build_kwargs(args))


def _run_chain(spark: SparkSession, args: argparse.Namespace) -> Outcome:
    return args.function(spark, args.input, args.store, **_build_kwargs(args))


def _run_lookup(spark: SparkSession, args: argparse.Namespace) -> Outcome:
    asked = args.product_ids or read_path(spark, args.ids_from, PRODUCT_IDS)
    return args.function(Store(spark, args.store), asked)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    streamed, *static = STREAM_INPUTS[args.function]
    rows = stream_table(spark, args.input, streamed, args.files_per_batch)
    store = Store(spark, args.store)
    tables = _read_inputs(spark, args, static)
    return args.function(
        store, rows, *tables, interval=args.interval, **_build_kwargs(args)
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> Outcome:
    return Outcome(args.function(spark, args.input), {})


def _format_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _build_parser() -> argparse.ArgumentParser:
    options = {
        "--input": {"required": True, "help": "folder of input tables"},
        "--multi-line": {
            "action": "store_true",
            "help": "CSV inputs hold quoted line breaks",
        },
        "--store": {"required": True, "help": "folder of stored outputs"},
        "--save": {
            "help": "new folder for the result as Parquet, instead of showing its start"
        },
        "--interval": {
            "help": "keep running, with a batch this often, such as '5 minutes'"
        },
        "--files-per-batch": {
            "type": int,
            "help": "most new files to take into one batch",
        },
    }
    parser = argparse.ArgumentParser(prog="pricewright", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets one")
    kinds = parser.add_subparsers(required=True, metavar="KIND")

    def kind(name: str, summary: str):
        return kinds.add_parser(name, help=summary).add_subparsers(
            required=True, metavar="NAME"
        )

    def offer(
        names, function: Callable, run: Callable, *flags: str
    ) -> argparse.ArgumentParser:
        text = getdoc(function)
        parameters = signature(function).parameters
        summary = text.splitlines()[0].replace("%", "%%")
        command = names.add_parser(function.__name__, help=summary, description=text)
        command.set_defaults(function=function, run=run)
        for flag in flags:
            command.add_argument(flag, **options[flag])
        for name in filter(parameters.__contains__, CLI_OPTIONS):
            command.add_argument(
                _format_flag(name),
                default=parameters[name].default,
                **CLI_OPTIONS[name],
            )
        for name in GUARDRAILS if "policy" in parameters else ():
            share = getattr(STANDARD_POLICY, name)
            command.add_argument(
                _format_flag(name), type=float, default=share, help=f"default {share}"
            )
        return command

    reading = ("--input", "--multi-line")
    jobs = kind("job", "run a batch job against a store")
    offer(jobs, chain.reprice_from_orders, _run_chain, "--input", "--store", "--save")
    lookup = offer(jobs, pricing.lookup_stored_run, _run_lookup, "--store", "--save")
    asked = lookup.add_mutually_exclusive_group(required=True)
    asked.add_argument(
        "--product-ids", nargs="+", metavar="ID", help="the products to look up"
    )
    asked.add_argument(
        "--ids-from", help="a .parquet or .csv table with a product_id column"
    )
    for job, tables in JOB_INPUTS.items():
        offer(jobs, job, _run_job, *(reading if tables else ()), "--store", "--save")
    streams = kind("stream", "keep a stored table current as files arrive")
    for stream in STREAM_INPUTS:
        offer(
            streams,
            stream,
            _run_stream,
            *reading,
            "--store",
            "--interval",
            "--files-per-batch",
        )
    queries = kind("query", "answer a question straight from the input tables")
    for query in all_queries().values():
        offer(queries, query, _run_query, "--input", "--save")
    return parser
