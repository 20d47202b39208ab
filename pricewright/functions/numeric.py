"""Rounding, means and correlation, with explicit handling of edge cases that affect prices."""

from pricewright.functions.expressions import double


def round_scaled(value: str, digits: int = 2) -> str:
    """Scale in double precision, then round half to even, matching NumPy."""
    scale = double(10**digits)
    return f"(rint(({value}) * {scale}) / {scale})"


def round_exact(value: str, digits: int = 2) -> str:
    """Round the exact binary value half to even, matching Python: 10.5 * 0.95 gives 9.97.

    Spark's ``round`` and ``bround`` use the shortest decimal representation and would give 9.98.
    Scaling error only matters when the scaled value is an exact tie. In that case, split the value
    into high and low parts that each scale exactly, and use the sign of the error to break the tie.
    """
    scale = double(10**digits)
    scaled = f"(({value}) * {scale})"
    high_part = f"double(float({value}))"
    scaling_error = (
        f"({high_part} * {scale} - {scaled}) + (({value}) - {high_part}) * {scale}"
    )
    tie_breaker = f"if(abs({scaled} - rint({scaled})) = 0.5D, signum({scaling_error}) * 0.25D, 0D)"
    return f"(rint({scaled} + {tie_breaker}) / {scale})"


def clip(value: str, low: str, high: str) -> str:
    """Clip a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return f"if({value} < {low}, {low}, if({value} > {high}, {high}, {value}))"


def relative_change(new: str, old: str) -> str:
    """Compute ``(new - old) / old`` in double precision, or null if ``old`` is 0."""
    return f"try_divide(double({new}) - double({old}), double({old}))"


def percent_change(new: str, old: str) -> str:
    return f"({relative_change(new, old)} * 100)"


def to_whole_cents(amount: str) -> str:
    """Convert an amount to cents as an integer-valued double, which sums exactly in any order."""
    return f"rint({amount} * 100)"


def sub_cent_remainder(amount: str) -> str:
    """Return the rounding residual of ``to_whole_cents``: exactly 0 for whole-cent amounts."""
    return f"({amount} - {to_whole_cents(amount)} / 100)"


def money_sums(amount: str) -> dict[str, str]:
    """Return the additive partial aggregates used by ``mean_from_sums``."""
    return {
        "cents": f"sum({to_whole_cents(amount)})",
        "remainder": f"sum({sub_cent_remainder(amount)})",
        "price_rows": f"count({amount})",
    }


def mean_from_sums(
    cents: str = "cents", remainder: str = "remainder", price_rows: str = "price_rows"
) -> str:
    """Compute the mean from ``money_sums`` aggregates, or null if there are no non-null amounts."""
    return f"(try_divide({cents}, 100D * {price_rows}) + try_divide({remainder}, {price_rows}))"


def merged_mean_aggs(mean_col: str) -> dict[str, str]:
    """Return aggregates that merge ``money_sums`` rows, with the overall mean as ``mean_col``."""
    sums = {column: f"sum({column})" for column in money_sums(mean_col)}
    return sums | {mean_col: mean_from_sums(**sums)}


def money_mean(amount: str) -> str:
    """Return an aggregate for the mean amount that is independent of Spark's summation order.

    For whole-cent amounts, the result is the double nearest to the exact mean. Equal means thus
    compare as equal, so a day with an unchanged price is never mistaken for a price change.
    """
    return mean_from_sums(**money_sums(amount))


def correlation(x: str, y: str) -> str:
    """Return a Pearson correlation aggregate. Both columns must be null in the same rows.

    The result is null if either column is constant, where Spark's ``corr`` raises in ANSI mode.
    """
    ratio = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return f"if(min({x}) < max({x}) AND min({y}) < max({y}), {clip(ratio, '-1D', '1D')}, NULL)"


def r_squared(ss_res: str, ss_tot: str, is_constant: str) -> str:
    """Compute ``1 - ss_res / ss_tot``. A constant target scores 1 for a perfect fit, else 0."""
    return f"if({is_constant}, if({ss_res} = 0, 1D, 0D), 1 - try_divide({ss_res}, {ss_tot}))"


def last_non_null(value: str, order_by: str) -> str:
    """Return an aggregate for the last non-null value by ``order_by`` (comma-separated columns)."""
    return f"max_by({value}, struct({order_by})) FILTER (WHERE {value} IS NOT NULL)"
