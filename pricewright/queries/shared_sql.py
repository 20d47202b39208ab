"""DuckDB SQL expressions shared across query modules."""

DATED_SALES = (
    "SELECT * FROM sales_history WHERE product_id IS NOT NULL AND sale_date IS NOT NULL"
)
SERIES_WINDOW = "PARTITION BY product_id ORDER BY sale_date, sale_id"
SIGNAL_COLUMNS = "demand_signal, inventory_signal, competition_signal, risk_signal"
DECISION_COUNTS = """
    count(*) FILTER (decision = 'increase') AS increases,
    count(*) FILTER (decision = 'decrease') AS decreases,
    count(*) FILTER (decision = 'hold') AS holds"""
CATEGORIES = """
SELECT product_id, product_category_name, product_category_name_english AS category
FROM products LEFT JOIN category_translation USING (product_category_name)
"""


def round_exact(value: str, digits: int = 2) -> str:
    return f"printf('%.{digits}f', ({value})::DOUBLE)::DOUBLE"


def round_scaled(value: str, digits: int = 2) -> str:
    return f"({round_exact(f'({value}) * {10**digits}', 0)} / {10**digits})"


def money_mean(amount: str) -> str:
    """Build an expression for the mean of ``amount`` that sums whole cents exactly."""
    cents = round_exact(f"{amount} * 100", 0)
    return f"(sum({cents}) / (100 * count({amount})) + avg({amount} - {cents} / 100))"


def weekly_demand(price: str) -> str:
    return f"(7 * greatest(0, a * pow({price}, b)))"


def correlation(x: str, y: str) -> str:
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )
