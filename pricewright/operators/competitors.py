"""Aggregate competitor prices and compare them with our own."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.expressions import (
    with_expr_columns,
    double,
    to_aliased_columns,
)
from pricewright.functions.numeric import money_mean, money_sums, round_scaled
from pricewright.operators.sales import SALE_KEY, filter_dated_sales, sales_series
from pricewright.plans.joins import lookup
from pricewright.plans.slices import Slices
from pricewright.plans.staging import materialize, get_shuffle_partitions

_HAS_PRODUCT_AND_PRICE = "product_id IS NOT NULL AND competitor_price IS NOT NULL"

MIN_UNDERCUT_GAP = 3
MAX_INTERVAL_GAP_DAYS = 7


def competitor_average(competitors: DataFrame) -> DataFrame:
    """Return the observation count and all-time mean competitor price for each product."""
    return (
        competitors.filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(
            *to_aliased_columns(
                observations="count(competitor_price)",
                competitor_price=money_mean("competitor_price"),
            )
        )
    )


def competitor_bands(competitors: DataFrame, accuracy: int = 400) -> DataFrame:
    """Estimate p10, p50 and p90 prices per product, with a rank error of at most 1 / accuracy."""
    percentiles = (
        f"percentile_approx(competitor_price, array(0.1D, 0.5D, 0.9D), {accuracy})"
    )
    return (
        competitors.filter(_HAS_PRODUCT_AND_PRICE)
        .groupBy("product_id")
        .agg(*to_aliased_columns(observations="count(*)", bands=percentiles))
        .select(
            "product_id",
            "observations",
            *to_aliased_columns(p10="bands[0]", p50="bands[1]", p90="bands[2]"),
        )
    )


def competitor_weekly(competitors: DataFrame) -> DataFrame:
    """Aggregate prices by product and week (starting Monday), with the mean's ``money_sums``."""
    day = "date(recorded_at)"
    observations = competitors.filter(
        f"{_HAS_PRODUCT_AND_PRICE} AND recorded_at IS NOT NULL"
    )
    return (
        with_expr_columns(observations, week_start=f"date_sub({day}, weekday({day}))")
        .groupBy("product_id", "week_start")
        .agg(
            *to_aliased_columns(
                observations="count(*)",
                mean_price=money_mean("competitor_price"),
                min_price="min(competitor_price)",
                max_price="max(competitor_price)",
                **money_sums("competitor_price"),
            )
        )
    )


def with_price_gap(df: DataFrame) -> DataFrame:
    """Add ``price`` minus ``competitor_price`` as an amount and as a percentage."""
    gap = "(price - competitor_price)"
    percentage = round_scaled(f"try_divide({gap}, competitor_price) * 100")
    return with_expr_columns(df, price_gap=gap, price_gap_percentage=percentage)


def market_observations(
    sales: DataFrame,
    competitors: DataFrame,
    inventory: DataFrame,
    tile_rows: int = 2_048,
) -> DataFrame:
    """Join each sale to every competitor observation of its product, for exploratory analysis.

    The result is a cross join within each product, so no other job depends on this table; use
    ``price_gap_as_of`` for one row per sale. For each product, both sides are salted by row id hash
    into buckets of about ``tile_rows`` rows, and a tile joins one bucket from each side. Larger
    inputs therefore increase the number of tiles but not their size.
    """
    dated_sales = filter_dated_sales(sales)
    observations = competitors.filter("product_id IS NOT NULL").select(
        "product_id", "intel_id", "competitor_price"
    )

    def count_buckets(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("product_id").agg(
            *to_aliased_columns(**{alias: f"ceil(count(*) / {tile_rows})"})
        )

    bucket_counts = materialize(
        count_buckets(dated_sales, "sold_shares")
        .join(count_buckets(observations, "seen_shares"), "product_id", "left")
        .join(
            inventory.select("product_id", "current_stock", "base_cost"),
            "product_id",
            "left",
        )
        .fillna({"seen_shares": 1})
    )

    def salt_and_replicate(
        df: DataFrame, id_col: str, this_side: str, other_side: str
    ) -> DataFrame:
        salt_exprs = {
            f"{this_side}_share": f"pmod(xxhash64({id_col}), {this_side}_shares)",
            f"{other_side}_share": f"explode(sequence(0, {other_side}_shares - 1))",
        }
        return with_expr_columns(
            lookup(df, bucket_counts, "product_id", spread_by=id_col), **salt_exprs
        )

    join_keys = ["product_id", "sold_share", "seen_share"]
    left = salt_and_replicate(dated_sales, "sale_id", "sold", "seen")
    right = salt_and_replicate(observations, "intel_id", "seen", "sold").select(
        *join_keys, "intel_id", "competitor_price"
    )
    # A fixed partition count and a sort-merge join keep tiles distributed, even for small inputs.
    num_partitions = get_shuffle_partitions(sales.sparkSession)
    left, right = (
        side.repartition(num_partitions, *join_keys) for side in (left, right)
    )
    pairs = left.join(right.hint("merge"), join_keys, "left")
    return with_price_gap(pairs).select(
        "sale_id",
        "intel_id",
        "product_id",
        "sale_date",
        "price",
        "competitor_price",
        "price_gap",
        "price_gap_percentage",
        "current_stock",
        "base_cost",
    )


def price_gap_as_of(sales: DataFrame, competitors: DataFrame) -> DataFrame:
    """Compare each sale with the latest competitor price as of the end of its sale date.

    The last observation of each day is unioned with the sales and forward-filled with a window
    function, so this as-of join never generates sale-observation pairs.
    """
    daily_latest = (
        competitors.filter(f"{_HAS_PRODUCT_AND_PRICE} AND recorded_at IS NOT NULL")
        .groupBy("product_id", *to_aliased_columns(sale_date="date(recorded_at)"))
        .agg(
            *to_aliased_columns(
                seen="max(struct(recorded_at, intel_id, competitor_price))"
            )
        )
    )
    series = sales_series(sales)
    timeline = series.rows.unionByName(
        series.copy_to_slices(daily_latest), allowMissingColumns=True
    )
    # Observations have a null sale_id, so they sort before sales on the same day.
    running_window = series.window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        timeline.withColumn(
            "seen", F.last("seen", ignorenulls=True).over(running_window)
        )
        .filter("sale_id IS NOT NULL")
        .selectExpr(
            *SALE_KEY,
            "seen.intel_id",
            "seen.competitor_price",
            "datediff(sale_date, date(seen.recorded_at)) AS age_days",
            "price - seen.competitor_price AS price_gap",
        )
    )


def competitor_position(prices: DataFrame, competitors: DataFrame) -> DataFrame:
    """Compare each product's ``price`` with the latest price from each competitor.

    Competitor names are matched ignoring case and leading or trailing spaces.
    """
    valid_observations = competitors.filter(
        "trim(competitor_name) != '' AND recorded_at IS NOT NULL AND competitor_price > 0"
    )
    normalized = with_expr_columns(
        valid_observations, competitor="lower(trim(competitor_name))"
    )
    # Slicing by name keeps each competitor's observations in one slice.
    slices = Slices(normalized, "product_id", ["competitor"], competitors.count())
    latest_offers = slices.rows.groupBy(*slices.keys, "competitor").agg(
        *to_aliased_columns(
            offer="max_by(competitor_price, struct(recorded_at, intel_id))"
        )
    )
    cheapest = (
        "min_by(competitor, struct(offer, competitor)) FILTER (WHERE offer IS NOT NULL)"
    )
    return (
        slices.lookup(latest_offers, prices.select("product_id", "price"), "right")
        .groupBy("product_id", "price")
        .agg(
            *to_aliased_columns(
                competitors="count(offer)",
                cheaper_competitors="count_if(offer < price)",
                lowest_price="min(offer)",
                lowest_competitor=cheapest,
            )
        )
    )


def find_undercut_days(
    competitors: DataFrame, prices: DataFrame, min_gap: float = MIN_UNDERCUT_GAP
) -> DataFrame:
    """Return one interval per product and day when ``price`` is undercut by over ``min_gap``."""
    observations = competitors.filter(
        "recorded_at IS NOT NULL AND competitor_price > 0"
    )
    slices = Slices(observations, "product_id", ["intel_id"])
    return (
        slices.lookup(slices.rows, prices.select("product_id", "price"), "inner")
        .filter(f"price - competitor_price > {double(min_gap)}")
        .groupBy("product_id", *to_aliased_columns(day="date(recorded_at)"))
        .agg(
            *to_aliased_columns(
                first_seen="min(recorded_at)",
                last_seen="max(recorded_at)",
                observations="count(*)",
                max_gap="max(price - competitor_price)",
            )
        )
        .drop("day")
    )


def merge_intervals(
    intervals: DataFrame, max_gap_days: int = MAX_INTERVAL_GAP_DAYS
) -> DataFrame:
    """Merge each product's intervals that overlap or are at most ``max_gap_days`` apart.

    Merging is associative, so new intervals can be merged into stored ones in any order. A product
    has no more intervals than there are days, which bounds the size of each window partition.
    """
    window = Window.partitionBy("product_id").orderBy("first_seen")
    max_previous_end = F.max("last_seen").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_interval = (
        f"if(first_seen <= reached + INTERVAL {int(max_gap_days)} DAYS, 0, 1)"
    )
    return (
        intervals.withColumn("reached", max_previous_end)
        .withColumn("spell_no", F.expr(f"sum({is_new_interval})").over(window))
        .groupBy("product_id", "spell_no")
        .agg(
            *to_aliased_columns(
                first_seen="min(first_seen)",
                last_seen="max(last_seen)",
                observations="sum(observations)",
                max_gap="max(max_gap)",
            )
        )
        .drop("spell_no")
    )
