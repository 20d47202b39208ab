"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from pricewright.llm import boosting, queries
from pricewright.llm.pii import detect_pii, redact, train_span_model
from pricewright.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpora import corpus, read_input_texts, table, with_conflicting_columns
from tests.support import values


@pytest.fixture(scope="module")
def model(spark):
    return train_span_model(generate_synthetic_examples(spark))


def well_formed(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card(value: str) -> bool:
        luhn_terms = (
            sum(divmod(d * (1 + n % 2), 10))
            for n, d in enumerate(extract_digits(value)[::-1])
        )
        return 16 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_boosted_trees_learn_feature_interaction_and_sql_margins_match(spark):
    features = np.random.default_rng(1).integers(0, 8, (500, 3))
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 4)
    trees = boosting.fit_trees(features, labels, count=8, depth=3)
    margins = boosting.predict_margins(trees, features)
    assert ((margins > 0) == labels).all()
    margin_sql = " + ".join(boosting.tree_to_sql(tree, "abc") for tree in trees)
    features_df = table(spark, "a long, b long, c long", features.tolist())
    assert values(
        features_df.selectExpr(f"{margin_sql} AS sum"), "sum"
    ) == pytest.approx(margins.tolist())


def test_rule_based_spans_match_reference_regexes_on_fuzzed_text(spark, model):
    rng = random.Random(2)
    fragments = [
        "a@b.co",
        "10.0.0.255",
        "1.2.3.256",
        "4111 1111 1111 1111",
        "+44 20 7946 0000",
    ]
    fragments += [*"+@.-_ (\n😀é07", "  ", "001.", "x"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(500)]
    spans_per_doc = values(
        detect_pii(corpus(spark, texts), model).orderBy("doc_id"), "spans"
    )
    assert [[s[:3] for s in spans if s.certain] for spans in spans_per_doc] == list(
        map(well_formed, texts)
    )
    for spans in spans_per_doc:
        for model_span in (span for span in spans if not span.certain):
            assert (
                sum(
                    s.start < model_span.end and model_span.start < s.end for s in spans
                )
                == 1
            )


def test_model_redacts_based_on_format_and_context(spark, model):
    cases = {
        "😀 Write to jo@example.org from 192.0.2.7.": "😀 Write to <EMAIL> from <IP>.",
        "Try jo.doe [at] example [dot] org today": "Try <EMAIL> today",
        "Please call 2025550143 now": "Please call <PHONE> now",
        "Reach us on (202) 555-0143.": "Reach us on <PHONE>.",
        "dial +1 202 555 0143 or jo@10.0.0.1 \ufeff": "dial <PHONE> or <EMAIL> \ufeff",
        "SSN: 219-09-9999": "SSN: <SSN>",
        "Paid by 3782 822463 10005, thanks": "Paid by <CARD>, thanks",
        "Send it to GB82 WEST 1234 5698 7654 32 please": "Send it to <IBAN> please",
        "seen at 2001:db8::8a2e:370:7334 twice": "seen at <IP> twice",
    }
    non_pii_texts = [
        "Your order 2025550143 has shipped",
        "invoice 202-555-0143",
        "on 2024-03-15 at 12:30:05",
        "ISBN 978-3-161-48410-0",
        "4111 1111 1111 1112 and 999.10.2.300",
    ]
    redacted = redact(detect_pii(corpus(spark, [*cases, *non_pii_texts]), model))
    assert values(redacted.orderBy("doc_id"), "text") == [
        *cases.values(),
        *non_pii_texts,
    ]


def test_high_precision_and_recall_on_holdout_examples(spark, model):
    holdout_df = generate_synthetic_examples(spark, count=1500, seed=7)
    true_spans, predicted_spans = (
        set(
            values(
                df.selectExpr("doc_id", "inline(spans)"),
                "doc_id",
                "kind",
                "start",
                "end",
            )
        )
        for df in (holdout_df, detect_pii(holdout_df, model))
    )
    assert len(true_spans & predicted_spans) >= 0.97 * max(
        len(true_spans), len(predicted_spans)
    )


def test_personal_data_query_matches_reference_regexes(spark, medium_dir):
    texts = read_input_texts(spark, medium_dir)
    rows = queries.personal_data(spark, medium_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected_spans = well_formed(texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in expected_spans)
        kinds = [kind for kind, _, _ in expected_spans]
        assert row[1:5] == tuple(map(kinds.count, ("email", "ip", "card", "phone")))
        assert row.base_sha256 == sha256(serialized_spans.encode()).hexdigest()
        detected_spans = {
            (k, int(a), int(b))
            for k, a, b in re.findall(r"(\w+):(\d+):(\d+)", row.spans)
        }
        assert detected_spans >= set(expected_spans)
        # Spans added by the model must be valid in isolation, e.g. each of two adjacent card numbers.
        for kind, start, end in detected_spans - set(expected_spans):
            assert well_formed(texts[row.doc_id][start:end]) == [(kind, 0, end - start)]


def test_handles_edge_case_rows(spark, model):
    long_text = "7" * 200_000 + " " + "x" * 200_000 + " " + "1." * 50_000
    rows = [
        (1, "a@b.co"),
        (1, "a@b.co"),
        (1, "to a@b.co"),
        (None, "a@b.co!"),
        (2, None),
        (3, ""),
    ]
    docs = with_conflicting_columns(corpus(spark, [*rows, (4, f"{long_text} a@b.co")]))
    redacted = redact(detect_pii(docs, model)).orderBy("doc_id", "text")
    suffixes = [text and text[-10:] for text in values(redacted, "text")]
    assert suffixes == [
        "<EMAIL>!",
        "<EMAIL>",
        "<EMAIL>",
        "to <EMAIL>",
        None,
        "",
        ">. <EMAIL>",
    ]
    assert redacted.columns == docs.columns
    assert detect_pii(corpus(spark, []), model).collect() == []


def test_untrained_model_detects_only_rule_based_spans(spark):
    untrained_model = train_span_model(generate_synthetic_examples(spark, count=0))
    detected_df = detect_pii(
        corpus(spark, ["call (202) 555-0143 or a@b.co"]), untrained_model
    )
    assert values(redact(detected_df), "text") == ["call (202) 555-0143 or <EMAIL>"]
