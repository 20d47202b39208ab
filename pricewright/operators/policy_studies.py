"""What the pricing policy does to the outcome, and what another policy would do."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions import prices
from pricewright.functions.expressions import (
    with_expr_columns,
    double_array,
    to_aliased_columns,
    string,
)
from pricewright.functions.numeric import round_exact
from pricewright.operators.pricing import (
    filter_priceable,
    recommend_prices,
    search_prices,
    with_signals,
)
from pricewright.operators.reports import DECISION_COUNTS
from pricewright.plans.ranking import exact_quantiles
from pricewright.plans.staging import (
    repartition_for_explode,
    create_local_dataframe,
    materialize,
)
from pricewright.policy import STANDARD_POLICY, PricingPolicy
from pricewright.schemas import INT, STRING, columns

_GUARDRAIL_SCHEMA = columns(
    min_margin_pct=INT, max_discount_pct=INT, max_increase_pct=INT
)


def _prepare_search_inputs(book: DataFrame, policy: PricingPolicy) -> DataFrame:
    """The priceable products, spread out for a study that searches each of them many times."""
    inputs = filter_priceable(book, policy).select(
        "product_id", "price", "cost_price", "a", "b"
    )
    return repartition_for_explode(inputs, "product_id")


def signal_range_cost(
    book: DataFrame, policy: PricingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Per combination of signal labels, the revenue given up against the guardrails alone."""
    ranged = recommend_prices(book, policy).withColumnsRenamed(
        {
            "optimal_price": "ranged_price",
            "optimal_revenue": "ranged_revenue",
            "decision": "ranged_decision",
        }
    )
    return (
        search_prices(ranged, policy)
        .groupBy(*policy.signal_columns)
        .agg(
            *to_aliased_columns(
                products="count(*)",
                restrained="count_if(ranged_price != optimal_price)",
                forced_holds="count_if(ranged_decision = 'hold' AND decision != 'hold')",
                ranged_revenue="sum(ranged_revenue)",
                free_revenue="sum(optimal_revenue)",
            )
        )
    )


def recommend_with_fitted_risk(
    book: DataFrame, policy: PricingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Each recommendation beside the one made when risk is read from the curve's exponent.

    The standard risk signal reads the last point elasticity, which rests on just two rows.
    """
    compared = ("risk_signal", "optimal_price", "decision")
    standard = recommend_prices(book, policy).withColumnsRenamed(
        {name: f"standard_{name}" for name in compared}
    )
    both = recommend_prices(standard, policy.with_signal("risk", source="b"))
    pairs = (
        (f"standard_{name} AS {name}", f"{name} AS fitted_{name}") for name in compared
    )
    return both.selectExpr("product_id", *(column for pair in pairs for column in pair))


def profit_optimal_prices(
    book: DataFrame, policy: PricingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Each recommendation beside the price, within the same limits, of greatest gross profit.

    Profit can peak between the limits, so every candidate is scored. Ties go to the current price
    and then to the lower candidate.
    """

    def profit(price: str) -> str:
        return f"(({price} - cost_price) * {prices.weekly_demand(price)})"

    feasible = prices.feasible_prices(
        "price", policy, prices.multipliers_in_range(policy)
    )
    scored = f"named_struct('loss', -{profit('offer')}, 'moves', offer != price, 'offer', offer)"
    best = f"array_min(transform(array_prepend({feasible}, price), offer -> {scored})).offer"
    chosen = with_expr_columns(recommend_prices(book, policy), winner=best)
    return with_expr_columns(chosen, profit_price=round_exact("winner")).select(
        "product_id",
        "cost_price",
        "current_price",
        *to_aliased_columns(
            revenue_price="optimal_price",
            profit_price="profit_price",
            profit_decision=prices.decision("winner", "price"),
            current_profit=profit("current_price"),
            revenue_price_profit=profit("optimal_price"),
            best_profit=profit("profit_price"),
        ),
    )


def guardrail_sweep(
    book: DataFrame,
    margins: Sequence[int] = (8, 20),
    discounts: Sequence[int] = (5, 10, 15, 20),
    increases: Sequence[int] = (5, 10, 20),
    policy: PricingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Decisions and revenue of the whole catalog under each combination of limits, in percent."""
    settings = list(product(margins, discounts, increases))
    names = _GUARDRAIL_SCHEMA.fieldNames()

    def bounds(margin: int, discount: int, increase: int) -> str:
        limits = replace(
            policy,
            min_margin=margin / 100,
            max_discount=discount / 100,
            max_increase=increase / 100,
        )
        floor = prices.floor_price("price", limits)
        ceiling = prices.ceiling_price("price", limits)
        return f"{margin}, {discount}, {increase}, {floor}, {ceiling}"

    candidates = prices.candidate_prices("price", double_array(policy.multipliers))
    trials = with_expr_columns(
        _prepare_search_inputs(book, policy), candidates=candidates
    ).selectExpr(
        "*",
        f"stack({len(settings)}, {', '.join(bounds(*setting) for setting in settings)}) "
        f"AS ({', '.join(names)}, floor_price, ceiling_price)",
    )
    feasible = prices.filter_between("candidates", "floor_price", "ceiling_price")
    chosen = with_expr_columns(trials, winner=prices.best_price("price", feasible))
    valued = with_expr_columns(
        chosen,
        decision=prices.decision("winner", "price"),
        revenue=prices.weekly_revenue("winner"),
    )
    outcomes = valued.groupBy(*names).agg(
        *to_aliased_columns(
            **DECISION_COUNTS, total_revenue=f"sum({round_exact('revenue')})"
        )
    )
    all_settings = create_local_dataframe(
        book.sparkSession, settings, _GUARDRAIL_SCHEMA
    )
    return all_settings.join(outcomes, names, "left").fillna(0)


def repricing_cycles(
    book: DataFrame, max_cycles: int = 12, policy: PricingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Where each price ends if the search is repeated from its own result until it holds.

    Products do not affect each other, so the cycles fold within a row and cost no extra job.
    """
    next_price = prices.best_price(
        "state.now", prices.feasible_prices("state.now", policy)
    )
    cycles = (
        f"aggregate(sequence(1, {max_cycles}), "
        "named_struct('now', price, 'before', double(NULL), 'cycles', 0), "
        "(state, cycle) -> if(state.now = state.before, state, "
        f"named_struct('now', {next_price}, 'before', state.now, 'cycles', cycle)))"
    )
    ended = with_expr_columns(_prepare_search_inputs(book, policy), outcome=cycles)
    ended = with_expr_columns(
        ended,
        settled="outcome.now = outcome.before",
        revenue=prices.weekly_revenue("outcome.now"),
    )
    return ended.select(
        "product_id",
        *to_aliased_columns(
            start_price=round_exact("price"),
            final_price=round_exact("outcome.now"),
            final_revenue=round_exact("revenue"),
            moves="outcome.cycles - int(settled)",
        ),
        "settled",
    )


def signal_calibration(
    snapshot: DataFrame, policy: PricingPolicy = STANDARD_POLICY
) -> DataFrame:
    """How many products get each label of each signal, and the range and median of their inputs."""
    labelled = ", ".join(
        f"{string(s.name)}, {s.column}, {s.source}" for s in policy.signals
    )
    readings = with_signals(snapshot, policy).selectExpr(
        f"stack({len(policy.signals)}, {labelled}) AS (signal_name, label, reading)"
    )
    readings = materialize(
        with_expr_columns(readings, band="concat(signal_name, ' ', label)")
    )
    medians = exact_quantiles(readings, "band", "reading", {"median_input": 0.5})
    ranges = readings.groupBy("signal_name", "label", "band").agg(
        *to_aliased_columns(
            products="count(*)", min_input="min(reading)", max_input="max(reading)"
        )
    )
    all_labels = create_local_dataframe(
        snapshot.sparkSession,
        [(signal.name, label) for signal in policy.signals for label in signal.labels],
        columns(signal_name=STRING, label=STRING),
    )
    catalog_size = F.sum("products").over(Window.partitionBy("signal_name"))
    return (
        all_labels.join(
            ranges.join(medians, "band", "left"), ["signal_name", "label"], "left"
        )
        .fillna({"products": 0})
        .withColumn("share", F.try_divide("products", catalog_size))
        .select(
            "signal_name",
            "label",
            "products",
            "share",
            "min_input",
            "median_input",
            "max_input",
        )
    )
