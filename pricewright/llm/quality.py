"""Score text quality with a compression-based classifier.

One Zstandard dictionary is trained on documents labelled good and one on those labelled bad. The
difference between a text's two compressed sizes, normalized by the larger, is calibrated on
held-out documents. K-fold cross-validation lets every labelled example contribute to both training
and calibration, and the folds' logits are averaged.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.llm.calibration import Calibration, sigmoid
from pricewright.llm.corpus import score_text
from pricewright.llm.sampling import draw, sample_documents, resolve_labels, with_texts
from pricewright.plans.staging import staging_area

_COMPRESSION_LEVEL = 3
# Compress in independent blocks; otherwise a long text's own history outweighs the dictionary.
_BLOCK_BYTES = 4096


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training settings. Each class is capped at ``max_documents`` and ``max_bytes`` of whole texts."""

    max_documents: int = 4000
    max_bytes: int = 12 << 20
    dictionary_bytes: int = 110 << 10
    folds: int = 3
    seed: int = 42


DEFAULT_TRAINING_CONFIG = QualityTrainingConfig()


@dataclass(frozen=True)
class CompressionDictionaries:
    bad: bytes
    good: bytes

    def __getstate__(self) -> dict:
        return {"bad": self.bad, "good": self.good}

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        dictionaries = map(zstandard.ZstdCompressionDict, (self.bad, self.good))
        return [
            zstandard.ZstdCompressor(_COMPRESSION_LEVEL, d, write_dict_id=False)
            for d in dictionaries
        ]

    def advantage(self, text: bytes) -> float:
        """Return the good dictionary's relative compression gain over the bad one, from -1 to 1."""
        blocks = [
            text[start : start + _BLOCK_BYTES]
            for start in range(0, len(text), _BLOCK_BYTES)
        ]
        bad_size, good_size = (
            sum(len(compressor.compress(b)) for b in blocks)
            for compressor in self._compressors
        )
        return (bad_size - good_size) / max(bad_size, good_size, 1)


@dataclass(frozen=True)
class QualityModel:
    folds: tuple[tuple[CompressionDictionaries, Calibration], ...]

    def probability(self, text: bytes) -> float:
        logits = [
            calibration.logit(dictionaries.advantage(text))
            for dictionaries, calibration in self.folds
        ]
        return float(sigmoid(sum(logits) / len(logits)))

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is good, computed per row from the text alone.

        Null is treated as empty, and scores like any text both dictionaries compress equally well.
        """
        return score_text(self.probability, text)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    training: QualityTrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> QualityModel:
    """Train a model on the ``doc_id`` and ``label`` columns of ``labels`` (1 = good, 0 = bad).

    Null labels, null ids and ids missing from ``docs`` are ignored; duplicate rows count once.
    If there are no valid labels, every text scores 0.5.
    """
    examples = _sample(docs, labels, training)
    folds = []
    for fold in range(training.folds):
        holdout_set = examples[fold :: training.folds]
        train_set = [
            row for i, row in enumerate(examples) if i % training.folds != fold
        ]
        texts_by_class = (
            [text for label, text in train_set if label == class_label]
            for class_label in (0, 1)
        )
        dictionaries = CompressionDictionaries(
            *(
                _train_dictionary(texts, training.dictionary_bytes)
                for texts in texts_by_class
            )
        )
        raw_scores = np.array([dictionaries.advantage(text) for _, text in holdout_set])
        holdout_labels = np.array([label for label, _ in holdout_set])
        folds.append((dictionaries, Calibration.fit(raw_scores, holdout_labels)))
    return QualityModel(tuple(folds))


def _sample(
    docs: DataFrame, labels: DataFrame, training: QualityTrainingConfig
) -> list[tuple]:
    """Collect (label, text) pairs within the configured limits, sorted by label and seeded hash."""
    with staging_area(docs.sparkSession) as stage:
        labelled_df = stage(resolve_labels(docs, labels))
        bad_df, good_df = (
            sample_documents(
                labelled_df.filter(f"label = {label}"),
                training.max_documents,
                training.seed,
            )
            for label in (0, 1)
        )
        sample_df = with_texts(bad_df.union(good_df), docs, stage).withColumn(
            "draw", draw(training.seed)
        )
        sizes_df = sample_df.select(
            "doc_id", "label", "draw", F.octet_length("text").alias("size")
        )
        cumulative_bytes = F.sum("size").over(
            Window.partitionBy("label").orderBy("draw")
        )
        within_budget_df = (
            sizes_df.filter(F.col("size") <= training.max_bytes)
            .withColumn("so_far", cumulative_bytes)
            .filter(F.col("so_far") <= training.max_bytes)
        )
        selected_df = sample_df.join(within_budget_df, "doc_id", "left_semi")
        rows = selected_df.selectExpr("label", "draw", "binary(text)").collect()
    return [(label, bytes(text)) for label, _, text in sorted(rows)]


def _train_dictionary(texts: Sequence[bytes], max_bytes: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            max_bytes, list(texts), k=512, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples, so fall back to the raw texts as the dictionary.
        return b"\n".join(texts)[-max_bytes:]
