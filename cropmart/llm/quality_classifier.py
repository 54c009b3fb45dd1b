"""A document quality classifier based on co-training (Blum and Mitchell, 1998).

One logistic regression uses content features and another uses page metadata. Both are first fitted on the labelled
documents. In each round, each model pseudo-labels the unlabelled documents it predicts with high confidence, and the
other is refitted with them. Finally, both are calibrated on held-out labels and combined by a small stacking model.

Training uses the full dataset without sampling. The texts are read once into a table of fixed-size feature vectors.
Each Newton step is one pass over that table, in which each task emits a single small matrix.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, pmod, struct

from cropmart.llm.batches import (
    PARTIAL_SUMS_SCHEMA,
    Batches,
    reduce_partial_sums,
    to_partial_sums_batch,
)
from cropmart.llm.corpus import doc_key_columns, text_or_empty, with_quality_label
from cropmart.llm.quality_views import VIEWS, NUM_FEATURES, extract_features
from cropmart.storage.scratch import materialize

log = logging.getLogger(__name__)

L2_PENALTY = 1.0
TOLERANCE = 0.01
# Bin centres for the histogram of the two views' margins that calibration is fitted on.
MARGIN_GRID = np.linspace(-16, 16, 129)


@dataclass(frozen=True)
class CoTrainingConfig:
    """The number of co-training rounds, the pseudo-label confidence threshold and the calibration holdout percentage.

    A pseudo-label has weight ``pseudo_weight`` relative to a true label. The weight is scaled down proportionally when
    unlabelled documents outnumber labelled ones, so that pseudo-labels cannot dominate in a large corpus.
    """

    exchanges: int = 3
    confidence: float = 0.97
    pseudo_weight: float = 0.25
    calibration_percent: int = 30


@dataclass(frozen=True)
class QualityModel:
    """Both views' weights, a calibration slope and intercept per view, and the stacking weights."""

    weights: np.ndarray
    calibrations: np.ndarray
    combination: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return calibrated log-odds in three columns: content view, page view and combined."""
        view_log_odds = (
            _compute_margins(features, self.weights) * self.calibrations[:, 0]
            + self.calibrations[:, 1]
        )
        return np.column_stack(
            [view_log_odds, view_log_odds @ self.combination[:2] + self.combination[2]]
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _compute_margins(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.column_stack([features[:, view] @ weights[view] for view in VIEWS]).clip(
        MARGIN_GRID[0], MARGIN_GRID[-1]
    )


def _unpack_features(packed: pa.Array) -> np.ndarray:
    return (
        np.frombuffer(b"".join(packed.to_pylist()), np.float16)
        .reshape(-1, NUM_FEATURES)
        .astype(np.float64)
    )


def _log_loss_expansion(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Return the log loss Hessian at ``weights``, padded with a last column that holds the gradient and the loss."""
    margins = features @ weights
    probs = _sigmoid(margins)
    scaled = features * np.sqrt(sample_weights * probs * (1 - probs))[:, None]
    expansion = np.pad(scaled.T @ scaled, (0, 1))
    expansion[:-1, -1] = features.T @ (sample_weights * (probs - targets))
    expansion[-1, -1] = sample_weights @ (np.logaddexp(0, margins) - targets * margins)
    return expansion


def _minimise_newton(
    expand_loss: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    prior: np.ndarray,
) -> np.ndarray:
    """Minimise a log loss with an L2 penalty centred on ``prior``, using Newton's method with step halving."""
    weights = initial_weights
    step = np.zeros_like(initial_weights)
    best_loss = np.inf
    while True:
        candidate = weights - step
        expansion = expand_loss(candidate)
        offset = candidate - prior
        loss = expansion[-1, -1] + L2_PENALTY * offset @ offset / 2
        if loss > best_loss * (1 + 1e-9):
            step = step / 2
            continue
        gradient = expansion[:-1, -1] + L2_PENALTY * offset
        weights, best_loss = candidate, loss
        step = np.linalg.solve(
            expansion[:-1, :-1] + L2_PENALTY * np.eye(len(initial_weights)), gradient
        )
        if gradient @ step / 2 <= TOLERANCE * (1 + loss):
            return weights - step


def _sum_over_batches(
    examples: DataFrame, shape: tuple[int, ...], batch_fn: Callable[..., np.ndarray]
) -> np.ndarray:
    """Sum ``batch_fn(features, labels)`` over all batches. Missing labels are passed as -1."""

    def sum_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += batch_fn(
                _unpack_features(batch["features"]),
                batch["quality"].fill_null(-1).to_numpy(),
            )
        yield to_partial_sums_batch(total)

    return reduce_partial_sums(
        examples.select("features", "quality").mapInArrow(
            sum_partition, PARTIAL_SUMS_SCHEMA
        ),
        shape,
    )


def _fit_views(
    examples: DataFrame,
    teacher_weights: np.ndarray,
    confidence: float,
    pseudo_weight: float,
) -> np.ndarray:
    """Fit each view on the true labels plus the other view's confident pseudo-labels under ``teacher_weights``."""

    def expand_loss(weights: np.ndarray) -> np.ndarray:
        def expand_batch_loss(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
            total = np.zeros((NUM_FEATURES + 1, NUM_FEATURES + 1))
            for view, teacher_probs in zip(
                VIEWS,
                _sigmoid(_compute_margins(features, teacher_weights)).T[::-1],
                strict=True,
            ):
                sample_weights = np.where(
                    labels >= 0,
                    1,
                    pseudo_weight
                    * (np.maximum(teacher_probs, 1 - teacher_probs) >= confidence),
                )
                targets = np.where(labels >= 0, labels, teacher_probs > 0.5)
                has_weight = sample_weights > 0
                indices = np.r_[view, NUM_FEATURES]
                total[np.ix_(indices, indices)] += _log_loss_expansion(
                    features[has_weight, view],
                    targets[has_weight],
                    sample_weights[has_weight],
                    weights[view],
                )
            return total

        return _sum_over_batches(
            examples, (NUM_FEATURES + 1, NUM_FEATURES + 1), expand_batch_loss
        )

    return _minimise_newton(expand_loss, teacher_weights, np.zeros(NUM_FEATURES))


def _calibrate(examples: DataFrame, weights: np.ndarray) -> QualityModel:
    """Platt-scale each view and stack the two. With few labels, this stays close to multiplying their odds."""
    shape = (len(MARGIN_GRID), len(MARGIN_GRID), 2)

    def build_histogram(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        bins = np.rint(
            (_compute_margins(features, weights) - MARGIN_GRID[0])
            / (MARGIN_GRID[1] - MARGIN_GRID[0])
        ).astype(int)
        return np.bincount(
            np.ravel_multi_index((*bins.T, labels), shape), minlength=np.prod(shape)
        ).reshape(shape)

    histogram = _sum_over_batches(examples, shape, build_histogram)
    content_bins, page_bins, labels = nonzero_bins = np.nonzero(histogram)

    def fit_logistic(columns: list[np.ndarray], prior: list[float]) -> np.ndarray:
        features = np.column_stack([*columns, np.ones(len(labels))])
        return _minimise_newton(
            lambda coefs: _log_loss_expansion(
                features, labels, histogram[nonzero_bins], coefs
            ),
            np.array(prior),
            np.array(prior),
        )

    margins = [MARGIN_GRID[content_bins], MARGIN_GRID[page_bins]]
    calibrations = np.array([fit_logistic([view], [1.0, 0.0]) for view in margins])
    calibrated = [
        view * slope + intercept
        for view, (slope, intercept) in zip(margins, calibrations, strict=True)
    ]
    n_junk, n_clean = histogram.sum(axis=(0, 1)) + 1
    return QualityModel(
        weights,
        calibrations,
        fit_logistic(calibrated, [1.0, 1.0, np.log(n_junk / n_clean)]),
    )


def featurize(docs: DataFrame) -> DataFrame:
    """Return each row's document key and packed ``features`` from ``text``, ``source``, ``lang`` and ``n_chars``."""

    @arrow_udf("binary")
    def pack_features(texts: pa.Array, pages: pa.Array) -> pa.Array:
        feature_vectors = (
            extract_features(text.as_py(), **page)
            for text, page in zip(texts, pages.to_pylist(), strict=True)
        )
        return pa.array(
            [features.tobytes() for features in feature_vectors], pa.binary()
        )

    page_metadata = struct("source", "lang", "n_chars").cast(
        "struct<source: string, lang: string, n_chars: bigint>"
    )
    return docs.select(
        *doc_key_columns(),
        pack_features(text_or_empty().cast("binary"), page_metadata).alias("features"),
    )


def co_train(
    examples: DataFrame, settings: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Train a model on materialized ``featurize`` output with a ``quality`` label, which is null for most rows.

    Duplicate texts fall on the same side of the calibration split. If the training split lacks either clean or junk
    labels, the model is neutral and scores every document 0.5.
    """
    is_labelled = col("quality").isNotNull()
    is_holdout = is_labelled & (
        pmod("text_hash", lit(100)) < settings.calibration_percent
    )
    train_df = examples.filter(~is_holdout)
    label_counts = dict(train_df.groupBy("quality").count().collect())
    if not (label_counts.get(0) and label_counts.get(1)):
        log.warning(
            "the labels do not hold both clean and junk documents, so none is rejected"
        )
        return QualityModel(np.zeros(NUM_FEATURES), np.zeros((2, 2)), np.zeros(3))

    pseudo_weight = settings.pseudo_weight * min(
        1, (label_counts[0] + label_counts[1]) / label_counts.get(None, 1)
    )
    weights = _fit_views(
        train_df.filter(is_labelled), np.zeros(NUM_FEATURES), settings.confidence, 0
    )
    for _ in range(settings.exchanges):
        weights = _fit_views(train_df, weights, settings.confidence, pseudo_weight)
    return _calibrate(examples.filter(is_holdout), weights)


def chances(features: Column | str, model: QualityModel) -> Column:
    """Return a struct of the content-view, page-view and combined probabilities that a document is clean."""
    field_names = ["content_score", "page_score", "score"]

    @arrow_udf(", ".join(f"{name} double" for name in field_names))
    def predict(packed: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(_sigmoid(model.log_odds(_unpack_features(packed))).T), field_names
        )

    return predict(features)


def classify(
    docs: DataFrame,
    labels: DataFrame,
    min_score: float = 0.5,
    settings: CoTrainingConfig = CoTrainingConfig(),
    also_learn_from: DataFrame | None = None,
) -> DataFrame:
    """Co-train on ``docs`` and return each row's per-view scores, combined ``score`` and ``kept`` flag.

    Documents in ``also_learn_from`` are used for training but excluded from the output.

    Null text is treated as empty, and null metadata as its own category. Long texts are not truncated. Rows scoring
    at least ``min_score`` are kept; at the default, that is all rows if the labels yield a neutral model. Duplicate
    rows are each trained on and scored. Rows with a null id are unlabelled. Other columns are ignored, and empty input
    gives an empty result.
    """
    features = featurize(docs).withColumn("judged", lit(True))
    if also_learn_from is not None:
        features = features.unionByName(
            featurize(also_learn_from), allowMissingColumns=True
        )
    examples = materialize(with_quality_label(features, labels), "examples")
    scored = examples.filter("judged").withColumn(
        "chances", chances("features", co_train(examples, settings))
    )
    return scored.select(
        "doc_id",
        "chances.*",
        (col("chances.score") >= min_score).alias("kept"),
        "text_hash",
    )
