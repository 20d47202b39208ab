"""Compute the effect of correction feeds on their target tables."""

from pyspark.sql import DataFrame

from pricewright.functions.expressions import with_expr_columns, to_aliased_columns
from pricewright.operators.features import with_cost
from pricewright.operators.orders import DAILY_AGGREGATES
from pricewright.operators.pricing import recommend_prices
from pricewright.plans.joins import split_join_candidates
from pricewright.plans.staging import materialize
from pricewright.policy import STANDARD_POLICY, PricingPolicy
from pricewright.schemas import INVENTORY_COST, ORDER_ITEMS

IS_APPLICABLE_UPDATE = "product_id IS NOT NULL AND changed_at IS NOT NULL"
_UPDATE_ORDER = "struct(changed_at, update_id)"
_LINE_KEY = ["order_id", "order_item_id"]
_DAY_KEY = ["product_id", "sale_date"]


def get_latest_corrections(parsed_lines: DataFrame) -> DataFrame:
    """Return the latest correction for each order line, by file name and then line number.

    The result is materialized because several joins read it. Spark can then broadcast it if it is
    small, or split a skewed join against it otherwise.
    """
    # Lines whose status is not 'ok' have a null key and form one group. Dropping it after the
    # aggregation prevents predicate pushdown, which would repeat the parsing.
    latest = "max(struct(file_name, line_no, status, product_id, price))"
    return materialize(
        parsed_lines.groupBy(*_LINE_KEY)
        .agg(*to_aliased_columns(last=latest))
        .filter("last.status = 'ok'")
        .select(
            *_LINE_KEY,
            "last.product_id",
            "last.price",
            "last.file_name",
            "last.line_no",
        )
    )


def merge_order_lines(items: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert ``get_latest_corrections`` output into the order lines, adding an ``origin`` column.

    A correction replaces all stored duplicates of its line with one row, or is inserted if there is
    no match. Only lines that may have a correction are shuffled.
    """
    candidates, unaffected = split_join_candidates(items, corrections, _LINE_KEY)
    matched = (
        candidates.join(corrections, _LINE_KEY, "left_semi").groupBy(*_LINE_KEY).count()
    )
    upserted = corrections.join(matched, _LINE_KEY, "left").selectExpr(
        *ORDER_ITEMS.columns, "if(count IS NULL, 'inserted', 'updated') AS origin"
    )
    unchanged = candidates.join(corrections, _LINE_KEY, "left_anti").unionByName(
        unaffected
    )
    return unchanged.selectExpr(*ORDER_ITEMS.columns, "'kept' AS origin").unionByName(
        upserted
    )


def compute_corrected_daily_sales(
    lines: DataFrame, corrections: DataFrame, offered: DataFrame
) -> DataFrame:
    """Compute daily sales after applying the latest ``corrections`` to the original ``lines``.

    Both tables must have a ``sale_date``. ``is_touched`` flags days that have contained any version
    of an incoming (``offered``) line. A day whose lines have all moved has a ``lines`` count of 0.
    Days are recomputed rather than adjusted, so applying a correction is idempotent.
    """
    version = "struct(file_name, line_no, drop_no)"
    latest = corrections.groupBy(*_LINE_KEY).agg(
        *to_aliased_columns(final=f"max({version})")
    )
    latest = latest.join(
        offered.selectExpr(*_LINE_KEY, "true AS is_offered"), _LINE_KEY, "left"
    )
    versions = lines.unionByName(
        with_expr_columns(corrections, version=version), allowMissingColumns=True
    )
    is_latest = "version <=> final"
    masked_versions = with_expr_columns(
        versions.filter("product_id IS NOT NULL").join(
            materialize(latest), _LINE_KEY, "left"
        ),
        order_item_id=f"if({is_latest}, order_item_id, NULL)",
        price=f"if({is_latest}, price, NULL)",
    )
    return masked_versions.groupBy(*_DAY_KEY).agg(
        *to_aliased_columns(
            **DAILY_AGGREGATES,
            lines=f"count_if({is_latest})",
            is_touched="any(is_offered)",
        )
    )


def recompute_affected_days(
    lines: DataFrame, corrections: DataFrame, offered: DataFrame
) -> DataFrame:
    """Return corrected daily sales for affected days, without shuffling lines from other days."""
    versions = lines.select(*_LINE_KEY, *_DAY_KEY).union(
        corrections.select(*_LINE_KEY, *_DAY_KEY)
    )
    candidates, _ = split_join_candidates(versions, offered, _LINE_KEY)
    candidate_day_lines, _ = split_join_candidates(
        lines, materialize(candidates.select(*_DAY_KEY)), _DAY_KEY
    )
    return compute_corrected_daily_sales(
        candidate_day_lines, corrections, offered
    ).filter("is_touched")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Build a ledger of each product's latest inventory update, by change time and then update id.

    Deletions are kept as tombstones so that an older, late-arriving update cannot undo them.
    """
    latest = to_aliased_columns(latest=f"max_by(struct(*), {_UPDATE_ORDER})")
    return (
        updates.filter(IS_APPLICABLE_UPDATE)
        .groupBy("product_id")
        .agg(*latest)
        .select("latest.*")
    )


def filter_newer_updates(offered: DataFrame, ledger: DataFrame) -> DataFrame:
    """Keep ``offered`` updates that are newer than their stored ``ledger`` entry, or have none."""
    stored_versions = ledger.selectExpr("product_id", f"{_UPDATE_ORDER} AS held")
    joined = offered.join(stored_versions, "product_id", "left")
    return joined.filter(f"held IS NULL OR {_UPDATE_ORDER} > held").drop("held")


def apply_inventory_ledger(inventory: DataFrame, ledger: DataFrame) -> DataFrame:
    """Apply a ledger's upserts and deletes to the inventory, adding ``last_update_id``."""
    upserted = ledger.filter("is_deleted IS NOT TRUE").selectExpr(
        *INVENTORY_COST.columns, "update_id AS last_update_id"
    )
    unchanged = inventory.join(ledger, "product_id", "left_anti")
    return upserted.unionByName(unchanged, allowMissingColumns=True)


def reprice_changed_costs(
    price_book: DataFrame, inventory: DataFrame, policy: PricingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the old and new price recommendations for products whose cost has changed."""
    costs = with_cost(
        with_expr_columns(price_book, old_cost="cost_price"), inventory, policy
    )
    changed = costs.filter("cost_price != old_cost")
    old_prices = recommend_prices(
        with_expr_columns(changed, new_cost="cost_price", cost_price="old_cost"), policy
    )
    with_new_cost = with_expr_columns(
        old_prices,
        cost_price="new_cost",
        old_optimal_price="optimal_price",
        old_decision="decision",
    )
    return recommend_prices(with_new_cost, policy)
