"""Data quality checks for pricing inputs."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame

from pricewright.functions.expressions import double, to_aliased_columns, string
from pricewright.functions.numeric import correlation
from pricewright.operators.features import get_latest_prices
from pricewright.operators.sales import HAS_PRODUCT_AND_DATE
from pricewright.plans.joins import lookup
from pricewright.plans.ranking import top_n_rows
from pricewright.plans.staging import materialize
from pricewright.policy import STANDARD_POLICY, PricingPolicy

# Table name -> (date column, price column, quantity column).
_SUMMARY_COLUMNS = {
    "order_items": (None, "price", None),
    "order_headers": ("order_purchase_timestamp", None, None),
    "products": (None, None, None),
    "sales_history": ("sale_date", "price", "units_sold"),
    "competitor_intelligence": ("recorded_at", "competitor_price", None),
    "inventory_cost": (None, "base_cost", "current_stock"),
}

_UNKNOWN_PRODUCT = "product_id IS NOT NULL AND _in_catalog IS NULL"
# Validation rules per core table: rule name -> predicate that is true for failing rows.
RULES = {
    "sales_history": {
        "missing_key": "product_id IS NULL OR sale_date IS NULL",
        "bad_price": "(price > 0) IS NOT TRUE",
        "bad_units": "(units_sold >= 0) IS NOT TRUE",
        "repeated_day": "sale_id > _first_of_day",
        "unknown_product": _UNKNOWN_PRODUCT,
    },
    "competitor_intelligence": {
        "missing_key": "product_id IS NULL OR recorded_at IS NULL",
        "bad_price": "(competitor_price > 0) IS NOT TRUE",
        "unknown_product": _UNKNOWN_PRODUCT,
    },
    "inventory_cost": {
        "bad_stock": "(current_stock >= 0) IS NOT TRUE",
        "bad_cost": "(base_cost > 0) IS NOT TRUE",
        "unknown_product": _UNKNOWN_PRODUCT,
    },
}


def dataset_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each table's counts and value ranges. Metrics that do not apply are null."""
    return reduce(
        DataFrame.unionByName, (_summarize_table(*table) for table in tables.items())
    )


def _summarize_table(table_name: str, df: DataFrame) -> DataFrame:
    def count_distinct(column: str) -> str:
        return f"count(DISTINCT {column})" if column in df.columns else "bigint(NULL)"

    date_col, price_col, quantity_col = (
        column or "NULL" for column in _SUMMARY_COLUMNS[table_name]
    )
    return df.agg(
        *to_aliased_columns(
            table_name=string(table_name),
            row_count="count(*)",
            product_count=count_distinct("product_id"),
            category_count=count_distinct("product_category_name"),
            first_date=f"date(min({date_col}))",
            last_date=f"date(max({date_col}))",
            min_price=f"min(double({price_col}))",
            max_price=f"max(double({price_col}))",
            min_units=f"min(bigint({quantity_col}))",
            max_units=f"max(bigint({quantity_col}))",
        )
    )


def _price_unit_pairs(sales: DataFrame) -> DataFrame:
    return sales.selectExpr(
        "product_id",
        "if(units_sold IS NULL, NULL, price) AS price",
        "if(price IS NULL, NULL, double(units_sold)) AS units",
    )


def product_correlations(sales: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of price and units per product, where both are non-null."""
    return (
        _price_unit_pairs(sales)
        .filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(
            *to_aliased_columns(
                pairs="count(price)", correlation=correlation("price", "units")
            )
        )
    )


def mean_correlation(sales: DataFrame) -> DataFrame:
    """Return the mean per-product correlation, well below 0 if demand is price-sensitive."""
    return product_correlations(sales).selectExpr(
        "avg(correlation) AS mean_correlation"
    )


def history_coverage_by_setting(
    daily_sales: DataFrame, settings: Sequence[tuple[int, int]]
) -> DataFrame:
    """Summarize the daily sales retained by each pair of ``min_days`` and ``top_n`` (0 for all)."""
    has_curve = "count(price) = count(*) AND min(price) > 0 AND min(price) < max(price)"
    aggs = to_aliased_columns(
        days="count(*)",
        units="sum(units_sold)",
        has_curve=has_curve,
        correlation=correlation("price", "if(price IS NULL, NULL, double(units_sold))"),
    )
    product_stats = materialize(daily_sales.groupBy("product_id").agg(*aggs))

    def compute_coverage(min_days: int, top_n: int) -> DataFrame:
        filtered = product_stats.filter(f"days >= {min_days}")
        if top_n:
            filtered = filtered.orderBy(-filtered.units, "product_id").limit(top_n)
        return filtered.selectExpr(
            f"{min_days} AS min_days",
            f"{top_n} AS top_n",
            "count(*) AS products",
            "zeroifnull(sum(days)) AS sales_rows",
            "zeroifnull(sum(units)) AS total_units",
            "count_if(has_curve) AS fittable_products",
            "avg(correlation) AS mean_correlation",
        )

    return reduce(DataFrame.union, starmap(compute_coverage, settings))


def price_demand_correlation(sales: DataFrame) -> DataFrame:
    """Return ``product_correlations`` with their mean and the pooled correlation over all rows."""
    correlations = product_correlations(sales)
    # Reference both columns so this aggregation matches the main one and reuses its shuffle.
    mean = correlations.selectExpr("avg(correlation) FILTER (WHERE pairs > 1)").scalar()
    pooled = _price_unit_pairs(sales).selectExpr(correlation("price", "units")).scalar()
    return correlations.withColumns(
        {"mean_correlation": mean, "pooled_correlation": pooled}
    )


def duplicate_audit(sales: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` product-days by row count, with their duplicate row counts."""
    record_counts = sales.groupBy(*sales.drop("sale_id").columns).count()
    daily_counts = record_counts.groupBy("product_id", "sale_date").agg(
        *to_aliased_columns(
            row_count="sum(count)", duplicate_rows="sum(count) - count(*)"
        )
    )
    total = (
        daily_counts.selectExpr("sum(duplicate_rows)")
        .scalar()
        .alias("total_duplicate_rows")
    )
    # Sort null keys last instead of filtering first, so the total and the ranking share shuffles.
    sort_keys = [
        f"NOT ({HAS_PRODUCT_AND_DATE})",
        "-row_count",
        "product_id",
        "sale_date",
    ]
    top_groups = top_n_rows(daily_counts, sort_keys, top_n, "group_rank").filter(
        HAS_PRODUCT_AND_DATE
    )
    return top_groups.select("group_rank", *daily_counts.columns, total)


def with_broken_rules(table_name: str, df: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``broken_rules`` to a core table, listing the ``RULES`` that each row violates."""
    catalog = products.selectExpr("product_id", "true AS _in_catalog")
    joined = lookup(df, catalog, "product_id", spread_by=df.columns[0], how="left")
    if "repeated_day" in RULES[table_name]:
        joined = joined.join(
            _find_duplicate_days(df), ["product_id", "sale_date"], "left"
        )
    violations = (
        f"if({predicate}, array({string(rule)}), array())"
        for rule, predicate in RULES[table_name].items()
    )
    return joined.selectExpr(
        *df.columns, f"concat({', '.join(violations)}) AS broken_rules"
    )


def _find_duplicate_days(sales: DataFrame) -> DataFrame:
    """Return the lowest ``sale_id`` of each product-day that has multiple rows.

    Materialized because Spark splits a skewed join only if neither side is an aggregation.
    """
    grouped = sales.filter(HAS_PRODUCT_AND_DATE).groupBy("product_id", "sale_date")
    daily_counts = grouped.agg(
        *to_aliased_columns(_first_of_day="min(sale_id)", copies="count(*)")
    )
    return materialize(daily_counts.filter("copies > 1").drop("copies"))


def count_rule_failures(table_name: str, validated: DataFrame) -> DataFrame:
    """Count failing rows for each of a table's rules, given the output of ``with_broken_rules``."""
    rules = RULES[table_name]
    failure_aggs = {
        rule: f"count_if(array_contains(broken_rules, {string(rule)}))"
        for rule in rules
    }
    counts = validated.agg(
        *to_aliased_columns(
            table_name=string(table_name), checked_rows="count(*)", **failure_aggs
        )
    )
    unpivoted = counts.unpivot(
        ["table_name", "checked_rows"], list(rules), "rule_name", "failed_rows"
    )
    return unpivoted.select("table_name", "rule_name", "checked_rows", "failed_rows")


def pricing_coverage(
    products: DataFrame,
    sales: DataFrame,
    competitors: DataFrame,
    inventory: DataFrame,
    policy: PricingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Report pricing status and input availability for every product in the catalog or sales."""
    last_sales = (
        sales.filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(*to_aliased_columns(last_sale_date="max(sale_date)"))
    )
    observation_counts = competitors.groupBy("product_id").agg(
        *to_aliased_columns(observations="count(competitor_price)")
    )
    status = (
        "CASE WHEN last_sale_date IS NULL THEN 'no_sales' "
        "WHEN sale_date IS NULL THEN 'no_features' "
        f"WHEN price < {double(policy.min_price)} THEN 'bad_price' ELSE 'priced' END"
    )
    return (
        last_sales.join(get_latest_prices(sales), "product_id", "left")
        .join(products.selectExpr("product_id", "true AS listed"), "product_id", "full")
        .join(observation_counts, "product_id", "left")
        .join(inventory, "product_id", "left")
        .select(
            "product_id",
            *to_aliased_columns(
                status=status,
                last_sale_date="last_sale_date",
                snapshot_date="sale_date",
                stale_days="datediff(last_sale_date, sale_date)",
                in_catalog="listed IS NOT NULL",
                has_competitor="(observations > 0) IS TRUE",
                has_cost="base_cost IS NOT NULL",
            ),
        )
    )
