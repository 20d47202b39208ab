"""Batch processing of price quote requests."""

from pyspark.sql import DataFrame

from pricewright.functions import prices
from pricewright.functions.expressions import with_expr_columns, double
from pricewright.functions.numeric import percent_change, round_exact
from pricewright.operators.pricing import SEARCH_RESULT_COLUMNS, search_prices
from pricewright.plans.slices import Slices
from pricewright.policy import STANDARD_POLICY, PricingPolicy

QUOTE_COLUMNS = (*SEARCH_RESULT_COLUMNS, "price_change_pct", "elasticity")


def quote_prices(
    requests: DataFrame, book: DataFrame, policy: PricingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return one response per request, deduplicating retries.

    The search starts from the request's price, or from the book's if that is null or 0, and uses
    no signals. A request that cannot be quoted gets an error ``status`` and null quote columns.
    """
    slices = _slice_by_product(requests)
    quotes = _build_quotes(
        slices.lookup(slices.rows.distinct(), _select_quote_inputs(book)),
        "NULL",
        policy,
    )
    return quotes.selectExpr("request_id", "product_id", "status", *QUOTE_COLUMNS)


def quote_messages(
    messages: DataFrame, book: DataFrame, policy: PricingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Quote validated messages as in ``quote_prices``. Invalid messages keep their status."""
    slices = Slices(messages, "product_id", ["message_id"])
    joined = slices.lookup(slices.rows, _select_quote_inputs(book))
    quotes = _build_quotes(joined, "nullif(status, 'ok')", policy)
    return quotes.selectExpr(
        "message_id", "received_at", "status", "product_id", *QUOTE_COLUMNS
    )


def predict_demand(
    requests: DataFrame, curves: DataFrame, policy: PricingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Predict demand for each request with a valid price; 0 for products without a curve."""
    slices = _slice_by_product(
        requests.filter(f"current_price >= {double(policy.min_price)}")
    )
    return slices.lookup(slices.rows.distinct(), curves).selectExpr(
        "request_id",
        "product_id",
        "current_price AS price",
        "a IS NOT NULL AS has_curve",
        f"{prices.daily_demand('current_price')} AS daily_demand",
        f"{prices.weekly_demand('current_price')} AS weekly_demand",
    )


def _slice_by_product(requests: DataFrame) -> Slices:
    """Slice requests by product.

    Retries are exact duplicates, so they share a slice and ``distinct`` removes them.
    """
    projected = requests.select("request_id", "product_id", "current_price")
    return Slices(projected, "product_id", ["request_id"])


def _select_quote_inputs(book: DataFrame) -> DataFrame:
    return book.selectExpr("product_id", "price AS book_price", "cost_price", "a", "b")


def _build_quotes(
    requests: DataFrame, error_status: str, policy: PricingPolicy
) -> DataFrame:
    start_price = "if(current_price != 0, current_price, book_price)"
    status = (
        "CASE WHEN book_price IS NULL THEN 'not_found' "
        f"WHEN {start_price} < {double(policy.min_price)} THEN 'invalid_price' "
        "WHEN a IS NULL THEN 'no_curve' ELSE 'ok' END"
    )
    optimized = search_prices(
        with_expr_columns(
            requests, price=start_price, status=f"coalesce({error_status}, {status})"
        ),
        policy,
    )
    change_pct = round_exact(percent_change("optimal_price", "price"))
    quotes = with_expr_columns(optimized, price_change_pct=change_pct, elasticity="b")
    return with_expr_columns(
        quotes, **{name: f"if(status = 'ok', {name}, NULL)" for name in QUOTE_COLUMNS}
    )
