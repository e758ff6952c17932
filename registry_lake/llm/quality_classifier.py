"""A classifier that separates prose from low-quality text using language-independent text statistics.

It is an additive logistic model: each feature contributes a piecewise linear function, so both unusually high and
unusually low values can lower a text's score.
"""

import operator
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from registry_lake.llm import characters
from registry_lake.llm.arrays import to_list_array, to_matrix
from registry_lake.llm.characters import Kind
from registry_lake.llm.documents import sample_labelled_texts, sanitized_text
from registry_lake.llm.tasks import apply_arrow_udf

_KNOT_QUANTILES = (0, 0.005, 0.01, 0.02, 0.04, 0.1, 0.5, 0.9, 0.96, 0.98, 0.99, 1)
_NEWTON_STEPS = 50


def _word_features(text: str) -> list[float]:
    words = text.split()
    lines = [line for line in text.splitlines() if line.strip()]
    word_counts = Counter(words)
    num_words = max(len(words), 1)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    return [
        np.log(num_words),
        np.log1p(word_lengths.sum() / num_words),
        np.count_nonzero(word_lengths <= 3) / num_words,
        len(word_counts) / num_words,
        max(word_counts.values(), default=0) / num_words,
        sum(map(operator.eq, words, words[1:])) / num_words,
        np.log1p(len(words) / max(len(lines), 1)),
        1 - sum(map(len, set(lines))) / max(sum(map(len, lines)), 1),
    ]


def features(batch: pa.Array) -> np.ndarray:
    """Return one feature row per text: character class ratios and word-level length, diversity and repetition."""
    texts = batch.to_pylist()
    flat_counts = np.zeros(len(texts) * len(Kind))
    for code_points, rows in characters.blocks(texts):
        flat_counts += np.bincount(
            rows[:-1] * len(Kind) + characters.kinds().take(code_points[:-1]),
            minlength=len(flat_counts),
        )
    kind_counts = flat_counts.reshape(len(texts), len(Kind))
    letters = kind_counts[:, : Kind.MARK + 1].sum(axis=1)
    symbols = kind_counts[:, [Kind.CURRENCY, Kind.SYMBOL]].sum(axis=1)
    counts = np.column_stack(
        [letters, symbols, kind_counts[:, [Kind.UPPER, Kind.DIGIT, Kind.PUNCTUATION]]]
    )
    return np.hstack(
        [
            counts / kind_counts.sum(axis=1, keepdims=True),
            [_word_features(text) for text in texts],
        ]
    )


def _piecewise_linear_basis(
    feature_matrix: np.ndarray, knots: np.ndarray
) -> np.ndarray:
    """Build a design matrix with one 0-to-1 ramp per feature and knot interval, plus an intercept column."""
    widths = np.diff(knots, axis=0)
    ramps = np.clip(
        (feature_matrix[:, None, :] - knots[:-1])
        / np.where(widths > 0, widths, np.inf),
        0,
        1,
    )
    return np.column_stack(
        [ramps.reshape(len(feature_matrix), -1), np.ones(len(feature_matrix))]
    )


@dataclass(frozen=True)
class QualityClassifier:
    """Model parameters: ``knots`` and ``weights`` (None if untrained) and the training set's prior ``log_odds``."""

    knots: np.ndarray | None
    weights: np.ndarray | None
    log_odds: float

    def evidence(self, spark: SparkSession) -> Column:
        """Return each ``text``'s good-to-bad log-likelihood ratio. It excludes the prior, so any prior can be added."""
        if self.weights is None:
            return lit(0.0)

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                _piecewise_linear_basis(features(texts), self.knots) @ self.weights
            )

        return apply_arrow_udf(spark, score_batch, sanitized_text(), "double")


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    l2_penalty: float = 0.1,
) -> QualityClassifier:
    """Train on the full texts of at most ``max_examples`` ids, using ``doc_id`` and ``quality`` from ``labels``.

    Texts are reduced to features before being collected to the driver. Null and conflicting labels are ignored, and
    examples are deduplicated by id. Unless both classes are present, the classifier returns zero evidence.
    """
    features_col = apply_arrow_udf(
        docs.sparkSession,
        lambda texts: to_list_array(features(texts)),
        col("text"),
        "array<double>",
    )
    featurized = sample_labelled_texts(
        docs, labels, "quality", max_examples
    ).withColumn("shape", features_col)
    examples = (
        featurized.groupBy("doc_id", "label")
        .agg(F.min("shape").alias("shape"))
        .toArrow()
        .sort_by("doc_id")
    )
    targets = examples["label"].to_numpy()
    log_odds = float(np.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1)))
    if len(set(targets)) < 2:
        return QualityClassifier(None, None, log_odds)

    feature_matrix = to_matrix(examples["shape"])
    knots = np.quantile(feature_matrix, _KNOT_QUANTILES, axis=0)
    design_matrix = _piecewise_linear_basis(feature_matrix, knots)
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -log_odds - design_matrix @ weights))
        hessian = design_matrix.T * (
            probs * (1 - probs)
        ) @ design_matrix + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design_matrix.T @ (targets - probs) - l2_penalty * weights
        )
        weights += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return QualityClassifier(knots, weights, log_odds)
