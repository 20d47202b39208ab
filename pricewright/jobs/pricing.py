"""Jobs that retrain the model, recommend prices, compute revenue impact and query the results."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from pricewright.functions.expressions import with_expr_columns, to_aliased_columns
from pricewright.jobs.outcome import Outcome, finish_job, row_metric, list_metric
from pricewright.operators import features, pricing, quotes, reports
from pricewright.operators.competitors import competitor_average
from pricewright.operators.curves import curve_fit_summary, select_output_columns
from pricewright.operators.sales import sales_series
from pricewright.plans.staging import (
    run_concurrently,
    create_local_dataframe,
    materialize,
)
from pricewright.policy import STANDARD_POLICY, PricingPolicy
from pricewright.schemas import (
    BOOLEAN,
    COMPETITOR_INTELLIGENCE,
    DEMAND_CURVES,
    DOUBLE,
    FEATURE_FILE,
    INVENTORY_COST,
    LATEST_FEATURES,
    PRICING_FEATURES,
    QUOTE_REQUESTS,
    RECOMMENDATIONS,
    REVENUE_IMPACT,
    SALES_HISTORY,
    STRING,
    Table,
    columns,
)
from pricewright.sources.csv_files import read_header_schema, read_csv
from pricewright.sources.store import Store

log = logging.getLogger(__name__)

MODEL_TABLES = (DEMAND_CURVES, LATEST_FEATURES, PRICING_FEATURES)
# Run tag suffix for recommendations that were repriced after cost changes.
REPRICED = "_repriced"
FILE_RECOMMENDATIONS = replace(
    RECOMMENDATIONS,
    schema=columns(
        *columns(product_id=STRING, has_curve=BOOLEAN, cost_price=DOUBLE),
        *RECOMMENDATIONS.schema[1:],
    ),
)
REVENUE_LOSSES = Table(
    "revenue_losses",
    columns(
        product_id=STRING,
        has_curve=BOOLEAN,
        current_price=DOUBLE,
        optimal_price=DOUBLE,
        decision=STRING,
        revenue_change=DOUBLE,
    ),
    optional=("has_curve",),
    file_format="csv",
)


class MixedRunError(RuntimeError):
    """Related tables were written by different runs, e.g. after a failure between two writes."""


def retrain_demand_model(
    store: Store,
    sales: DataFrame,
    competitors: DataFrame,
    inventory: DataFrame | None,
    policy: PricingPolicy = STANDARD_POLICY,
    tag: str | None = None,
) -> Outcome:
    """Retrain the model and overwrite the stored demand curves and pricing features.

    The latest features per product are also stored separately, so pricing jobs do not have to parse
    the full CSV, which grows with the sales history. All three tables carry this run's ``tag``.
    Returns each stored curve with its product's feature row count and last feature date.
    """
    tag = tag or uuid.uuid4().hex[:16]
    competitors = COMPETITOR_INTELLIGENCE.conform(competitors)
    if inventory is not None:
        inventory = INVENTORY_COST.conform(inventory)
    series = sales_series(SALES_HISTORY.conform(sales))

    def write_curves() -> DataFrame:
        products = materialize(pricing.fit_curves_with_last_price_change(series))
        snapshot = features.derive_snapshot_columns(products)
        snapshot = features.with_market_price(snapshot, competitor_average(competitors))
        if inventory is not None:
            snapshot = features.with_cost(snapshot, inventory, policy)
        return run_concurrently(
            store.spark,
            partial(
                store.replace,
                DEMAND_CURVES,
                select_output_columns(products, ["product_id"]),
                tag,
            ),
            partial(store.replace, LATEST_FEATURES, snapshot, tag),
        )[0]

    def write_features() -> DataFrame:
        features_df = features.pricing_features(series, competitors, inventory, policy)
        return store.replace(
            PRICING_FEATURES, features_df, tag, expected_rows=series.row_count
        )

    curves, stored_features = run_concurrently(
        store.spark, write_curves, write_features
    )
    coverage = stored_features.groupBy("product_id").agg(
        *to_aliased_columns(feature_rows="count(*)", last_feature_date="max(sale_date)")
    )
    model = curves.join(coverage, "product_id", "left").fillna({"feature_rows": 0})
    return finish_job("retrain", model, fit=row_metric(curve_fit_summary(curves)))


def get_common_run_tag(store: Store, *tables: Table) -> str:
    """Return the run tag shared by ``tables``. Raises if a table is missing or the tags differ."""
    tags = {}
    for table in tables:
        store.location(table.name)
        tags[table.name] = (store.last_tag(table.name) or "").removesuffix(REPRICED)
    if len(set(tags.values())) > 1:
        raise MixedRunError(
            f"{store.root} holds parts of different runs, {tags}; finish the last"
        )
    return tags[tables[0].name]


def read_price_book(store: Store, policy: PricingPolicy = STANDARD_POLICY) -> DataFrame:
    """Build the price book from the output of a single completed ``retrain_demand_model`` run."""
    get_common_run_tag(store, *MODEL_TABLES)
    snapshot = store.read(LATEST_FEATURES)
    # Checking one row is enough: costs are either all null (retrained without inventory) or all set.
    if snapshot.selectExpr("cost_price IS NULL").take(1) == [(True,)]:
        snapshot = features.with_default_cost(snapshot.drop("cost_price"), policy)
    return pricing.build_price_book(snapshot, store.read(DEMAND_CURVES))


def recommend_prices(store: Store, policy: PricingPolicy = STANDARD_POLICY) -> Outcome:
    """Price every product with the stored model and overwrite the stored recommendations."""
    tag = get_common_run_tag(store, *MODEL_TABLES)
    priced = pricing.recommend_prices(read_price_book(store, policy), policy)
    stored = store.replace(RECOMMENDATIONS, priced, tag)
    return finish_job(
        "recommend", stored, summary=row_metric(reports.recommendation_summary(stored))
    )


def revenue_impact(store: Store) -> Outcome:
    """Compute the revenue impact of the stored recommendations and overwrite the impact table.

    Recommendations that predate the last retraining are rejected, because their demand estimates
    come from stale curves.
    """
    tag = get_common_run_tag(store, RECOMMENDATIONS, *MODEL_TABLES)
    impact = pricing.revenue_impact(store.read(RECOMMENDATIONS), read_price_book(store))
    stored = store.replace(REVENUE_IMPACT, impact, tag)
    return finish_job(
        "impact",
        stored,
        kpis=row_metric(reports.revenue_kpis(stored)),
        extremes=list_metric(
            reports.product_extremes(stored, reports.REVENUE_RANKINGS)
        ),
        losses=lambda: check_revenue_losses(store, stored).report["losses"],
    )


def check_revenue_losses(
    store: Store,
    impact: DataFrame,
    run_label: str = "this",
    tolerance: float = reports.REVENUE_LOSS_TOLERANCE,
) -> Outcome:
    """Store the products whose revenue loss exceeds ``tolerance``, and warn if there are any.

    The list can be as large as the catalog, so the warning logs its location, not its contents.
    """
    losses = store.replace(REVENUE_LOSSES, reports.revenue_losses(impact, tolerance))
    loss_count = losses.count()
    if loss_count:
        log.warning(
            "%d products lose more than %s a week in %s run; they are listed in %s",
            loss_count,
            tolerance,
            run_label,
            store.location(REVENUE_LOSSES.name),
        )
    else:
        log.info(
            "loss check passed: no product loses more than %s in %s run",
            tolerance,
            run_label,
        )
    return Outcome(losses, {"losses": loss_count})


def recommendation_summary(store: Store) -> Outcome:
    """Summarize the stored recommendations and report the highest- and lowest-demand products."""
    stored = store.read(RECOMMENDATIONS)
    extremes = list_metric(reports.product_extremes(stored, reports.DEMAND_RANKINGS))
    return finish_job(
        "summary", reports.recommendation_summary(stored), extremes=extremes
    )


def impact_report(store: Store) -> Outcome:
    """Rank the products in the stored revenue impact table."""
    return finish_job("report", reports.impact_report(store.read(REVENUE_IMPACT)))


def lookup_stored_run(
    store: Store, product_ids: str | Sequence[str] | DataFrame
) -> Outcome:
    """Look up products in the published run, without reading the core tables or refitting.

    ``product_ids`` is a single id, a sequence of ids, or a DataFrame with a ``product_id`` column.
    """
    get_common_run_tag(store, *MODEL_TABLES, REVENUE_IMPACT)
    published = [
        store.read(table) for table in (REVENUE_IMPACT, LATEST_FEATURES, DEMAND_CURVES)
    ]
    if not isinstance(product_ids, DataFrame):
        id_list = [product_ids] if isinstance(product_ids, str) else list(product_ids)
        published = [df.filter(df.product_id.isin(id_list)) for df in published]
        product_ids = create_local_dataframe(
            store.spark, zip(id_list), columns(product_id=STRING)
        )
    return finish_job("lookup", reports.lookup_products(product_ids, *published))


def price_feature_file(
    store: Store,
    feature_file: str,
    name: str = "feature_file",
    policy: PricingPolicy = STANDARD_POLICY,
) -> Outcome:
    """Price the products in a feature CSV using the stored curves.

    The file must have a header row; costs are optional. Products without a curve keep their current
    price. The result overwrites the stored table ``{name}_recommendations``.
    """
    features_df = read_csv(store.spark, feature_file, FEATURE_FILE).withColumnRenamed(
        "date", "sale_date"
    )
    if (
        "cost_price"
        not in read_header_schema(store.spark, feature_file, FEATURE_FILE).names
    ):
        features_df = features.with_default_cost(features_df.drop("cost_price"), policy)
    snapshot = features.latest_snapshot(features_df.filter("product_id IS NOT NULL"))
    priced = pricing.recommend_prices(
        pricing.build_price_book(snapshot, store.read(DEMAND_CURVES)), policy
    )
    table = replace(FILE_RECOMMENDATIONS, name=f"{name}_recommendations")
    stored = store.replace(table, with_expr_columns(priced, has_curve="a IS NOT NULL"))
    return finish_job(
        f"price {name}",
        stored,
        summary=row_metric(reports.recommendation_summary(stored)),
    )


def quote_prices(
    store: Store, requests: DataFrame, policy: PricingPolicy = STANDARD_POLICY
) -> Outcome:
    """Generate quotes for a DataFrame of price requests using the stored model."""
    book = read_price_book(store, policy)
    return finish_job(
        "quote", quotes.quote_prices(QUOTE_REQUESTS.conform(requests), book, policy)
    )


def reprice_with_stored_curves(
    store: Store, snapshot: DataFrame, policy: PricingPolicy = STANDARD_POLICY
) -> Outcome:
    """Price a current snapshot without refitting. Products added since the fit keep their price."""
    book = pricing.build_price_book(snapshot, store.read(DEMAND_CURVES))
    return finish_job(
        "reprice", pricing.with_revenue_impact(pricing.recommend_prices(book, policy))
    )
