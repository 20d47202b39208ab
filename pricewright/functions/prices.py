"""SQL expressions for demand curves, price guardrails and price optimization.

The formulas read the coefficients of the demand curve ``units = a * price^b`` from columns ``a``
and ``b``, and the unit cost from ``cost_price``.
"""

from pricewright.functions.expressions import double, double_array
from pricewright.functions.numeric import round_exact
from pricewright.policy import PricingPolicy

DAYS_PER_WEEK = 7


def daily_demand(price: str) -> str:
    """Predict units per day at ``price``, floored at 0. A missing curve gives 0."""
    return f"greatest(0D, a * pow({price}, b))"


def weekly_demand(price: str) -> str:
    return f"({DAYS_PER_WEEK} * {daily_demand(price)})"


def weekly_revenue(price: str) -> str:
    return f"({price} * {weekly_demand(price)})"


def candidate_price(price: str, multiplier: str) -> str:
    return round_exact(f"{price} * {multiplier}")


def candidate_prices(price: str, multipliers: str) -> str:
    return f"transform({multipliers}, factor -> {candidate_price(price, 'factor')})"


def margin_floor(policy: PricingPolicy) -> str:
    return f"(cost_price * {double(1 + policy.min_margin)})"


def floor_price(price: str, policy: PricingPolicy) -> str:
    """Return the unrounded price floor. A maximum-discount price that rounds down violates it."""
    return (
        f"greatest({margin_floor(policy)}, {price} * {double(1 - policy.max_discount)})"
    )


def ceiling_price(price: str, policy: PricingPolicy) -> str:
    return f"({price} * {double(1 + policy.max_increase)})"


def filter_between(values: str, low: str, high: str) -> str:
    """Filter an array to the elements between ``low`` and ``high``, inclusive."""
    return f"filter({values}, member -> member >= {low} AND member <= {high})"


def multipliers_in_range(policy: PricingPolicy) -> str:
    """Return the multipliers between columns ``lo`` and ``hi``, or ``[1]`` if there are none."""
    allowed = filter_between(double_array(policy.multipliers), "lo", "hi")
    return f"if(size({allowed}) > 0, {allowed}, array(1D))"


def feasible_prices(
    price: str, policy: PricingPolicy, multipliers: str | None = None
) -> str:
    """Return the candidate prices around ``price`` that satisfy the guardrails."""
    candidates = candidate_prices(
        price, multipliers or double_array(policy.multipliers)
    )
    return filter_between(
        candidates, floor_price(price, policy), ceiling_price(price, policy)
    )


def best_price(price: str, candidates: str) -> str:
    """Return the revenue-maximizing candidate, or ``price`` if none is strictly better.

    Revenue is proportional to ``a * price^(1 + b)``, so it is monotonic in price. Choosing by the
    sign of ``1 + b`` is exact, whereas comparing computed revenues would let floating-point error
    change a price when revenue is flat.
    """
    return (
        f"CASE WHEN a > 0 AND b < -1 THEN least({price}, array_min({candidates})) "
        f"WHEN a > 0 AND b > -1 THEN greatest({price}, array_max({candidates})) "
        f"ELSE {price} END"
    )


def decision(new_price: str, old_price: str) -> str:
    return (
        f"CASE WHEN {new_price} > {old_price} THEN 'increase' "
        f"WHEN {new_price} < {old_price} THEN 'decrease' ELSE 'hold' END"
    )
