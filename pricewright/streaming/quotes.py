"""Generate price quotes from a stream of raw request messages."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pricewright.jobs.pricing import read_price_book
from pricewright.operators.quotes import quote_messages
from pricewright.operators.raw_feeds import parse_quote_messages
from pricewright.plans.staging import materialize
from pricewright.policy import STANDARD_POLICY, PricingPolicy
from pricewright.schemas import DOUBLE, LONG, STRING, TIMESTAMP, Table, columns
from pricewright.sources.store import Store
from pricewright.streaming.runner import cached, start, read_matching_rows

QUOTES = Table(
    "quotes",
    columns(
        message_id=LONG,
        received_at=TIMESTAMP,
        status=STRING,
        product_id=STRING,
        current_price=DOUBLE,
        optimal_price=DOUBLE,
        predicted_demand=DOUBLE,
        optimal_revenue=DOUBLE,
        decision=STRING,
        price_change_pct=DOUBLE,
        elasticity=DOUBLE,
    ),
    key=("message_id",),
)


def answer_quotes(
    store: Store,
    messages: DataFrame,
    policy: PricingPolicy = STANDARD_POLICY,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one quote per message id, using the model that is stored when the stream starts.

    Redelivered messages are deduplicated against the stored quotes, so the stream is stateless.
    """
    price_book = materialize(read_price_book(store, policy))

    def process_batch(batch: DataFrame, tag: str) -> None:
        with cached(parse_quote_messages(batch).drop("body_text").distinct()) as parsed:
            new_messages = parsed
            if store.has(QUOTES.name):
                existing_quotes = read_matching_rows(
                    store, QUOTES, parsed, "message_id"
                )
                new_messages = parsed.join(existing_quotes, "message_id", "left_anti")
            store.append(QUOTES, quote_messages(new_messages, price_book, policy), tag)

    return start(messages, store, QUOTES, process_batch, interval)
