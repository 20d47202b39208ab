"""Detect and redact PII using gradient-boosted trees over candidate spans.

High-recall generators produce overlapping candidate spans. Well-formed email addresses, IPv4
addresses, card numbers and international phone numbers are always accepted. Boosted trees score the
other candidates on format and context. These are accepted if their calibrated probability meets the
threshold for their kind and they overlap no higher-ranked selected span. The trees are evaluated as
SQL expressions, so no text leaves the JVM.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.expressions import with_expr_columns, double, string
from pricewright.llm import boosting
from pricewright.llm.calibration import Calibration, sigmoid
from pricewright.llm.corpus import unique_column_name
from pricewright.llm.pii_candidates import DOCUMENT_KEY, FEATURES, PII_KINDS, candidates
from pricewright.plans.staging import materialize, staging_area

_SPAN_COLUMNS = ["kind", "start", "end"]
_CALIBRATION_MODULUS = 4
_BYTE_ORDER_MARK = "X'0000FEFF'"


@dataclass(frozen=True)
class SpanTrainingConfig:
    """Configuration for training a span model on at most ``max_candidates`` labeled candidates.

    Candidates from a quarter of the documents are held out to calibrate the trees and select each
    kind's threshold: the lowest value of at least 0.5 that achieves ``precision`` on the holdout.
    """

    max_candidates: int = 100_000
    trees: int = 30
    depth: int = 5
    precision: float = 0.98
    seed: int = 42


DEFAULT_TRAINING_CONFIG = SpanTrainingConfig()


@dataclass(frozen=True)
class SpanModel:
    trees: Sequence[boosting.Tree]
    calibration: Calibration
    thresholds: Mapping[str, float]


def train_span_model(
    labeled_docs: DataFrame, config: SpanTrainingConfig = DEFAULT_TRAINING_CONFIG
) -> SpanModel:
    """Train on documents that have a unique ``doc_id`` and all their PII labeled in ``spans``.

    ``pii_examples.generate_synthetic_examples`` produces suitable input. A model trained on no
    data accepts no additional spans.
    """
    with staging_area(labeled_docs.sparkSession) as stage:
        labeled_docs = stage(labeled_docs.select("doc_id", "text", "spans"))
        ground_truth = labeled_docs.selectExpr("doc_id", "inline(spans)", "1 AS label")
        rows = (
            stage(candidates(labeled_docs))
            .join(ground_truth, ["doc_id", *_SPAN_COLUMNS], "left")
            .orderBy(
                F.xxhash64(F.lit(config.seed), "doc_id", *_SPAN_COLUMNS, *FEATURES)
            )
            .limit(config.max_candidates)
            .selectExpr(
                "zeroifnull(label)",
                f"pmod(xxhash64(doc_id, {config.seed}), {_CALIBRATION_MODULUS})",
                _kind_position("kind"),
                *FEATURES,
            )
            .collect()
        )
    dataset = np.array(rows, int).reshape(-1, 3 + len(FEATURES))
    is_holdout = dataset[:, 1] == 0
    train = dataset[~is_holdout]
    holdout = dataset[is_holdout]
    trees = boosting.fit_trees(train[:, 3:], train[:, 0], config.trees, config.depth)
    labels = holdout[:, 0]
    kinds = holdout[:, 2]
    margins = boosting.predict_margins(trees, holdout[:, 3:])
    calibration = Calibration.fit(margins, labels)
    probabilities = sigmoid(calibration.logit(margins))
    thresholds = {
        kind: _select_threshold(
            probabilities[kinds == kind_id], labels[kinds == kind_id], config.precision
        )
        for kind_id, kind in enumerate(PII_KINDS, 1)
    }
    return SpanModel(trees, calibration, thresholds)


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add the PII ``spans`` in each text, sorted by kind (in ``PII_KINDS`` order) and then start.

    Each span has a ``kind``, zero-based code point offsets ``start`` and ``end`` (exclusive), a
    ``probability``, and a ``certain`` flag for format-based matches. Only certain spans can overlap.

    Each row is evaluated on its own text, even if its id is null or duplicated. Null and empty
    texts have no spans. An existing ``spans`` column is replaced; all others pass through. Empty
    input returns no rows.
    """
    resolved_spans = _resolve_overlaps(
        _filter_accepted_spans(materialize(candidates(docs)), model)
    )
    result_col = unique_column_name(docs, "found")
    hash_col = unique_column_name(docs, "text_hash")
    spans_by_doc = materialize(resolved_spans.select(F.struct("*").alias(result_col)))
    join_condition = F.expr(
        f"{result_col}.doc_id <=> doc_id AND {result_col}.text_hash = {hash_col}"
    )
    # Hash before the join so the text is not shuffled unless the caller selects it.
    return (
        docs.withColumn(hash_col, F.xxhash64("text"))
        .join(spans_by_doc, join_condition, "left")
        .withColumn("spans", F.expr(f"coalesce({result_col}.spans, array())"))
        .drop(result_col, hash_col)
    )


def redact(docs: DataFrame) -> DataFrame:
    """Replace the ``spans`` in each ``text`` with tags such as ``<EMAIL>``. Null text stays null.

    Overlapping spans are merged and replaced with the tag of the first span.
    """
    temp_col = unique_column_name(docs, "work")
    # UTF-32 is fixed-width, so a substring can be sliced without scanning the preceding text.
    redaction_inputs = """struct(
        encode(text, 'UTF-32') AS wide,
        sort_array(transform(spans, span -> struct(span.start, span.kind))) AS starts,
        array(0) || sort_array(spans.end) AS ends
    )"""

    def slice_text(start: str, end: str) -> str:
        byte_slice = (
            f"substring({temp_col}.wide, 4 * {start} + 1, 4 * ({end} - {start}))"
        )
        return f"decode({_BYTE_ORDER_MARK} || {byte_slice}, 'UTF-32')"

    tagged_segment = f"{slice_text(f'{temp_col}.ends[n]', 'span.start')} || '<' || upper(span.kind) || '>'"
    is_group_start = f"{temp_col}.ends[n] <= span.start"
    segments = f"transform({temp_col}.starts, (span, n) -> IF({is_group_start}, {tagged_segment}, ''))"
    suffix = slice_text(f"array_max({temp_col}.ends)", "length(text)")
    df = with_expr_columns(
        docs, **{temp_col: f"IF(size(spans) > 0, {redaction_inputs}, NULL)"}
    )
    return with_expr_columns(
        df, text=f"coalesce(array_join({segments}, '') || {suffix}, text)"
    ).drop(temp_col)


def _kind_position(kind: str) -> str:
    return f"array_position(array({', '.join(map(string, PII_KINDS))}), {kind})"


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    for threshold in [0.5, *np.unique(probabilities[probabilities > 0.5])]:
        selected_labels = labels[probabilities >= threshold]
        if len(selected_labels) and selected_labels.mean() >= min_precision:
            return float(threshold)
    return 1.0


def _filter_accepted_spans(candidate_spans: DataFrame, model: SpanModel) -> DataFrame:
    tree_exprs = {
        f"tree_{n}": boosting.tree_to_sql(t, list(FEATURES))
        for n, t in enumerate(model.trees)
    }
    calibration = model.calibration
    logit = f"{double(calibration.slope)} * ({' + '.join(['0D', *tree_exprs])}) + {double(calibration.intercept)}"
    scored_df = with_expr_columns(
        with_expr_columns(candidate_spans, **tree_exprs),
        probability=f"1 / (1 + exp(-({logit})))",
    )
    thresholds = ", ".join(
        f"'{kind}', {double(t)}" for kind, t in model.thresholds.items()
    )
    return scored_df.selectExpr(
        *DOCUMENT_KEY,
        *_SPAN_COLUMNS,
        "certain",
        "probability",
        f"certain OR probability >= map({thresholds})[kind] AS accepted",
    ).filter("accepted")


def _resolve_overlaps(accepted_spans: DataFrame) -> DataFrame:
    """Keep each document's certain spans, then greedily add non-overlapping ones by probability.

    Selection runs within each group of overlapping spans, so it scales linearly to many spans.
    """
    start_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end", "kind")
    max_previous_end = F.max("end").over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span = "struct(kind, start, end, probability, certain)"
    ranked_spans = f"sort_array(collect_list(struct(certain, probability, {span} AS span)), false).span"
    has_overlap = (
        "exists(taken, other -> other.start < span.end AND span.start < other.end)"
    )
    selection_step = (
        f"IF(span.certain OR NOT {has_overlap}, array_append(taken, span), taken)"
    )
    sorted_spans = (
        f"sort_array(collect_list(struct({_kind_position('span.kind')}, span))).span"
    )
    return (
        accepted_spans.withColumn("opens", F.col("start") >= max_previous_end)
        .withColumn("run", F.count_if("opens").over(start_window))
        .groupBy(*DOCUMENT_KEY, "run")
        .agg(F.expr(f"{ranked_spans} AS ranked"))
        .selectExpr(
            *DOCUMENT_KEY,
            f"explode(aggregate(ranked, slice(ranked, 1, 0), (taken, span) -> {selection_step})) AS span",
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(F.expr(f"{sorted_spans} AS spans"))
    )
