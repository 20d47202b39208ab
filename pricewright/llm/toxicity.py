"""Score text for toxicity with a model trained on confirmed toxic and unlabelled documents.

Spark counts cues (words and word prefixes) in a sample of each class and selects those that are
overrepresented in the toxic sample. A linear model is fitted on them with non-negative
positive-unlabelled learning. A cue can only increase a score, and contributes through its presence
as well as its density, so padding an insult with harmless text does not hide it.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.expressions import double, to_aliased_columns
from pricewright.llm import pu_learning
from pricewright.llm.calibration import sigmoid
from pricewright.llm.corpus import flat_map, score_text, texts
from pricewright.llm.sampling import sample_documents, resolve_labels, with_texts
from pricewright.plans.staging import Stage, staging_area

REJECT_THRESHOLD = 0.7

_WORD_PATTERN = re.compile(r"\w+")
_PREFIX_LENGTHS = (4, 5, 6, 7)
# Minimum log-likelihood ratio and estimated share of toxic occurrences for a cue to be selected.
_MIN_EVIDENCE = 6.0
_MIN_TOXIC_SHARE = 0.3
# A cue's density feature grows with the share of distinct words that match it, saturating at 2%.
_DENSITY_SLOPE, _DENSITY_CAP = 150.0, 3.0


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Size limits for the two training samples and the model.

    ``prior`` is the share of toxic documents in the corpus, estimated from the labels by default.
    """

    prior: float | None = None
    max_toxic: int = 5_000
    max_unlabelled: int = 20_000
    max_cues: int = 8_192
    seed: int = 42


DEFAULT_TRAINING_CONFIG = ToxicityTrainingConfig()


class Lexicon:
    """Cue vocabulary that maps cue index n to features 2n (presence) and 2n + 1 (density)."""

    def __init__(self, cues: Iterable[str]):
        self.numbers = {cue: index for index, cue in enumerate(cues)}
        self._heads = {cue[: _PREFIX_LENGTHS[0]] for cue in self.numbers}

    def features(self, text: bytes) -> dict[int, float]:
        words = _distinct_words(text)
        candidates = [
            word for word in words if word[: _PREFIX_LENGTHS[0]] in self._heads
        ]
        cue_indices = (
            self.numbers[cue]
            for cue in _extract_cues(candidates)
            if cue in self.numbers
        )
        features = {}
        for index, count in sorted(Counter(cue_indices).items()):
            density = min(_DENSITY_SLOPE * (count - 1) / len(words), _DENSITY_CAP)
            features |= {2 * index: 1.0, 2 * index + 1: density}
        return features


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    weights: np.ndarray

    def probability(self, text: bytes) -> float:
        features = self.lexicon.features(text).items()
        margin = self.weights[-1] + sum(
            self.weights[index] * value for index, value in features
        )
        return float(sigmoid(pu_learning.soft_clip_logits(margin)))

    def score(self, text: Column | str = "text") -> Column:
        """Return a toxicity score from 0 to 1 that depends only on each row's text.

        Null and empty texts contain no cues, so they get the lowest possible score.
        """
        return score_text(self.probability, text)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    training: ToxicityTrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> ToxicityModel:
    """Train with documents whose ``label`` is 1 as positives and all of ``docs`` as unlabelled.

    Labels of 0 are used only to estimate the prior, which must be provided if there are none. Null
    labels, null ids and ids missing from ``docs`` are ignored; duplicate rows count once. With no
    toxic examples, all texts get the same score near the prior, which is then at most 0.5.
    """
    with staging_area(docs.sparkSession) as stage:
        resolved_labels = stage(resolve_labels(docs, labels))
        prior = (
            _estimate_prior(resolved_labels)
            if training.prior is None
            else training.prior
        )
        if not 0 < prior < 1:
            raise ValueError("the prior must lie strictly between 0 and 1")
        unlabelled_ids = texts(docs).selectExpr("doc_id", "0 AS label").distinct()
        sample_ids = sample_documents(
            resolved_labels.filter("label = 1"), training.max_toxic, training.seed
        ).union(
            sample_documents(unlabelled_ids, training.max_unlabelled, training.seed)
        )
        sample = with_texts(sample_ids, docs, stage).selectExpr(
            "doc_id", "label", "binary(text)"
        )
        lexicon = Lexicon(
            _select_predictive_cues(sample, prior, training.max_cues, stage)
        )

        def extract_features(doc_id: int, label: int, text: bytes) -> Iterator[tuple]:
            yield doc_id, label, list(lexicon.features(text).items())

        featurized = flat_map(
            sample,
            extract_features,
            "doc_id long, label int, features map<int, double>",
        )
        table = featurized.toArrow().sort_by("doc_id")
    features_by_label = (
        table.filter(pc.field("label") == label)["features"] for label in (1, 0)
    )
    toxic, unlabelled = (
        pu_learning.Examples.of(features.combine_chunks())
        for features in features_by_label
    )
    weights = pu_learning.fit(toxic, unlabelled, 2 * len(lexicon.numbers), prior)
    # Prune zero-weight cues so that scoring does not have to look them up.
    cue_weights = weights[:-1].reshape(-1, 2)
    has_weight = cue_weights.any(axis=1)
    pruned_lexicon = Lexicon(compress(lexicon.numbers, has_weight))
    return ToxicityModel(
        pruned_lexicon, np.append(cue_weights[has_weight], weights[-1])
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Keep rows whose text scores below ``threshold``, preserving all columns."""
    return docs.filter(model.score() < threshold)


def _estimate_prior(labels: DataFrame) -> float:
    num_toxic, num_labelled = labels.selectExpr(
        "count_if(label = 1)", "count(*)"
    ).first()
    return (num_toxic + 1) / (num_labelled + 2)


def _distinct_words(text: bytes) -> set[str]:
    return set(_WORD_PATTERN.findall(text.decode(errors="replace").casefold()))


def _extract_cues(words: Iterable[str]) -> list[str]:
    words = list(words)
    return words + [
        f"{word[:n]}*" for n in _PREFIX_LENGTHS for word in words if len(word) >= n
    ]


def _extract_labelled_cues(
    doc_id: int, label: int, text: bytes
) -> Iterator[tuple[int, list[str]]]:
    yield label, _extract_cues(_distinct_words(text))


def _select_predictive_cues(
    sample: DataFrame, prior: float, limit: int, stage: Stage
) -> list[str]:
    """Select cues that are significantly more frequent in toxic documents, adjusting for length.

    A prefix is counted once per distinct matching word in a document, so a few documents that use
    many forms of an insult are enough to identify its stem.
    """
    cues = flat_map(sample, _extract_labelled_cues, "label int, cues array<string>")
    count_aggs = to_aliased_columns(
        toxic="count_if(label = 1)", other="count_if(label = 0)"
    )
    counts = stage(
        cues.select("label", F.explode("cues").alias("cue"))
        .groupBy("cue")
        .agg(*count_aggs)
    )
    toxic_cues, other_cues = counts.agg(F.sum("toxic"), F.sum("other")).first()
    if not toxic_cues or not other_cues:
        return []
    toxic_docs, other_docs = sample.agg(*count_aggs).first()

    def expected_count_sql(class_total: int) -> str:
        return f"((toxic + other) * {double(class_total / (toxic_cues + other_cues))})"

    log_likelihood_ratio = (
        f"toxic * ln(toxic / {expected_count_sql(toxic_cues)})"
        f" + zeroifnull(other * ln(other / {expected_count_sql(other_cues)}))"
    )
    predictive_cues = (
        counts.filter(f"toxic > greatest(1, {expected_count_sql(toxic_cues)})")
        .filter(
            f"toxic * {double(prior * other_docs / toxic_docs)} >= other * {_MIN_TOXIC_SHARE}"
        )
        .withColumn("evidence", F.expr(log_likelihood_ratio))
        .filter(F.col("evidence") >= _MIN_EVIDENCE)
    )
    return [
        row.cue
        for row in predictive_cues.orderBy(F.desc("evidence"), "cue")
        .limit(limit)
        .collect()
    ]
