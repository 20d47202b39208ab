"""SQL expressions for signal labels and the bounds they place on price multipliers."""

from pricewright.functions.expressions import double, string
from pricewright.policy import PricingPolicy, Signal


def signal_label(signal: Signal) -> str:
    """Return the label of the first matching rule. A null input gets the signal's default label."""
    branches = " ".join(
        f"WHEN {signal.source} {rule.comparison} {double(rule.threshold)} THEN {string(rule.label)}"
        for rule in signal.rules
    )
    default_label = string(signal.otherwise)
    return f"CASE {branches} ELSE {default_label} END" if branches else default_label


def lowest_multiplier(policy: PricingPolicy) -> str:
    """Return the strictest lower bound imposed by the row's signal labels."""
    return _strictest_bound(policy, "lo", "greatest", min(policy.multipliers))


def highest_multiplier(policy: PricingPolicy) -> str:
    """Return the strictest upper bound imposed by the row's signal labels."""
    return _strictest_bound(policy, "hi", "least", max(policy.multipliers))


def _strictest_bound(
    policy: PricingPolicy, bound_attr: str, sql_func: str, default: float
) -> str:
    bounds = [
        f"if({signal.column} = {string(rule.label)}, {double(bound)}, NULL)"
        for signal in policy.signals
        for rule in signal.rules
        if (bound := getattr(rule, bound_attr)) is not None
    ]
    return (
        f"{sql_func}({double(default)}, {', '.join(bounds)})"
        if bounds
        else double(default)
    )
