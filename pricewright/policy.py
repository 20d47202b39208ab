"""The business settings of a pricing run: signal thresholds, candidate prices and guardrails."""

from dataclasses import dataclass, replace
from typing import Literal


@dataclass(frozen=True)
class Rule:
    """Assigns ``label`` to inputs strictly beyond ``threshold``; may also bound the multipliers."""

    label: str
    comparison: Literal["<", ">"]
    threshold: float
    lo: float | None = None
    hi: float | None = None


@dataclass(frozen=True)
class Signal:
    """Labels the ``source`` column using the first matching rule, defaulting to ``otherwise``."""

    name: str
    source: str
    rules: tuple[Rule, ...]
    otherwise: str

    @property
    def column(self) -> str:
        return f"{self.name}_signal"

    @property
    def labels(self) -> list[str]:
        return [*(rule.label for rule in self.rules), self.otherwise]


# Default thresholds for the four signals, and the multiplier bounds for each label.
STANDARD_SIGNALS = (
    Signal(
        "demand",
        "base_demand",
        (Rule("high_demand", ">", 90, lo=0.95), Rule("low_demand", "<", 55, hi=1.05)),
        "normal_demand",
    ),
    Signal(
        "inventory",
        "price_ratio",
        (
            Rule("increase_price", "<", 0.93, lo=0.95),
            Rule("lower_price", ">", 1.07, hi=1.00),
        ),
        "hold_price",
    ),
    Signal(
        "competition",
        "price_gap",
        (Rule("lower_price", ">", 3, hi=1.00), Rule("raise_price", "<", -3, lo=0.95)),
        "maintain",
    ),
    Signal(
        "risk",
        "price_elasticity",
        (
            Rule("high_risk", "<", -1.5, lo=0.90, hi=1.10),
            Rule("medium_risk", "<", -0.8, lo=0.85, hi=1.15),
        ),
        "low_risk",
    ),
)


@dataclass(frozen=True)
class PricingPolicy:
    """Search space and constraints for price optimization.

    Candidates are the current price times each of ``multipliers``. A candidate is feasible if it
    keeps ``min_margin`` over cost and stays within ``max_discount`` and ``max_increase``. If signal
    bounds conflict, ``conflict_range`` is used instead. Products priced below ``min_price`` are
    skipped, and a missing cost defaults to ``assumed_cost_share`` of the price.
    """

    multipliers: tuple[float, ...] = (
        0.80,
        0.85,
        0.90,
        0.95,
        1.00,
        1.05,
        1.10,
        1.15,
        1.20,
    )
    min_margin: float = 0.08
    max_discount: float = 0.10
    max_increase: float = 0.20
    signals: tuple[Signal, ...] = STANDARD_SIGNALS
    conflict_range: tuple[float, float] = (0.97, 1.03)
    min_price: float = 0.01
    assumed_cost_share: float = 0.60

    @property
    def signal_columns(self) -> list[str]:
        return [signal.column for signal in self.signals]

    def with_signal(self, name: str, **changes) -> "PricingPolicy":
        """Return a copy overriding the named signal's ``source``, ``rules`` or ``otherwise``."""
        if name not in (signal.name for signal in self.signals):
            raise ValueError(f"no signal is named {name!r}")
        signals = (replace(s, **changes) if s.name == name else s for s in self.signals)
        return replace(self, signals=tuple(signals))


STANDARD_POLICY = PricingPolicy()
