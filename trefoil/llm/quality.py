"""Quality classifier: regularised quadratic discriminant analysis (Friedman 1989) on text statistics.

Each class is modelled as a Gaussian over transformed statistics, with its own covariance. Fitting
takes one aggregation over all labelled rows. The score is the sigmoid of the difference between
the two log-densities, whose Mahalanobis terms use precomputed Cholesky factors.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trefoil.llm.batches import Columns, map_partitions, map_rows
from trefoil.llm.repetition import SYMBOLS, duplicated_lines, duplicated_ngrams
from trefoil.llm.rows import DOC_ID
from trefoil.llm.words import Words
from trefoil.runtime.aggregates import sum_by

_CHARACTER_CLASSES = {
    "symbols": SYMBOLS,
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "pauses": b".,;:",
    "exclamations": b"!?",
}

# Sizes are log-transformed and ratios arcsine-square-root-transformed to bring both closer to normal.
STATISTICS = (
    "words",
    "word_length",
    "line_length",
    "distinct_words",
    "short_words",
    "repeated_trigrams",
    "repeated_passages",
    "repeated_lines",
    *_CHARACTER_CLASSES,
)

_SHORT_WORD_CHARS = 3
_PASSAGE_WORDS = 8

# Added to every variance so that a feature that was constant in training cannot dominate the score.
_VARIANCE_FLOOR = 1e-4


def text_statistics(docs: DataFrame, keep: Sequence[str] = DOC_ID) -> DataFrame:
    """Compute the `STATISTICS` of each `text` as a `statistics` array; all 0 for null or blank text."""
    return map_rows(
        docs, ["text"], _compute_statistics, "statistics array<double>", keep
    )


@dataclass(frozen=True)
class Gaussian:
    """A class density weighted by its prior. `whitening` is the inverse of the Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray
    log_scale: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        """Build a Gaussian, factorising the covariance once for reuse during scoring."""
        cholesky = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky),
            np.log(prior) - np.log(cholesky.diagonal()).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log-density of each row, up to a constant shared by all classes."""
        return (
            self.log_scale
            - np.square((features - self.mean) @ self.whitening.T).sum(axis=1) / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier with one Gaussian for label 0 (`low`) and one for label 1 (`high`)."""

    low: Gaussian
    high: Gaussian

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1."""
        return (
            1
            + np.tanh(
                (self.high.log_density(features) - self.low.log_density(features)) / 2
            )
        ) / 2


def fit_quality_model(
    examples: DataFrame, pooling: float = 0.1, shrinkage: float = 0.1
) -> QualityModel:
    """Fit the model to all `(statistics, label)` rows labelled 0 or 1, including duplicates.

    `pooling` shrinks each class covariance towards the pooled covariance, with smaller classes
    shrunk further. `shrinkage` then shrinks it towards its own diagonal. If a class has no rows,
    every text scores the smoothed prior of label 1, which is 0.5 for empty input.
    """
    if not (0 <= pooling <= 1 and 0 <= shrinkage <= 1):
        raise ValueError("pooling and shrinkage must lie between 0 and 1")
    dim = len(STATISTICS)
    labelled = examples.where("label IN (0, 1) AND statistics IS NOT NULL")
    partial_sums = map_partitions(
        labelled.select("statistics", "label"), _compute_moments, "cell int, sum double"
    )
    cell_sums = sum_by(["cell"], partial_sums).toArrow()
    moments = np.zeros((2, dim + 1, dim + 1))
    moments.flat[cell_sums["cell"].to_numpy()] = cell_sums["sum"].to_numpy()

    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        return QualityModel(
            *(Gaussian.of(np.zeros(dim), np.eye(dim), prior) for prior in priors)
        )
    means = moments[:, 0, 1:] / counts[:, None]
    scatters = moments[:, 1:, 1:] - np.einsum("c,ci,cj->cij", counts, means, means)
    pooled_cov = scatters.sum(axis=0) / counts.sum()

    gaussians = []
    for count, mean, scatter, prior in zip(counts, means, scatters, priors):
        blended_cov = (1 - pooling) * (scatter + dim * pooled_cov) / (
            count + dim
        ) + pooling * pooled_cov
        diagonal = np.diag(shrinkage * blended_cov.diagonal() + _VARIANCE_FLOOR)
        gaussians.append(
            Gaussian.of(mean, (1 - shrinkage) * blended_cov + diagonal, prior)
        )
    return QualityModel(*gaussians)


def score_quality(
    doc_statistics: DataFrame, model: QualityModel, keep: Sequence[str] = DOC_ID
) -> DataFrame:
    """Compute a `score` in [0, 1] from each row's `statistics`; `predicted` is 1 if `score >= 0.5`."""

    def score_batch(statistics: pa.ListArray) -> Columns:
        scores = model.probability(_points(statistics))
        return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

    return map_rows(
        doc_statistics, ["statistics"], score_batch, "score double, predicted int", keep
    )


def _compute_statistics(texts: pa.Array) -> Columns:
    words = Words(texts)
    word_chars = words.per_text(words.chars)
    word_counts = np.maximum(words.counts, 1)
    char_counts = np.maximum(word_chars, 1)
    doc_word_keys = np.sort(words.owners.astype(np.int64) << 32 | words.symbols)
    duplicate_masks = duplicated_ngrams(words, (3, _PASSAGE_WORDS))

    sizes = [
        words.counts,
        word_chars / word_counts,
        words.counts / (1 + words.count_bytes(b"\n")),
    ]
    ratios = [
        words.per_text(np.diff(doc_word_keys, prepend=-1) > 0) / word_counts,
        words.per_text(words.chars <= _SHORT_WORD_CHARS) / word_counts,
        *(words.per_text(mask) / word_counts for _, mask in duplicate_masks),
        duplicated_lines(words)[1] / char_counts,
        *(
            words.count_bytes(char_class) / char_counts
            for char_class in _CHARACTER_CLASSES.values()
        ),
    ]
    features = np.vstack([np.log1p(sizes), np.arcsin(np.sqrt(ratios))]).T
    return {
        "statistics": pa.FixedSizeListArray.from_arrays(
            features.ravel(), len(STATISTICS)
        )
    }


def _points(statistics: pa.ListArray) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(len(statistics), len(STATISTICS))


def _compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Accumulate each class's count, sums and cross-products as the Gram matrix of `(1, statistics)`."""
    moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    for batch in batches:
        features = np.insert(_points(batch["statistics"]), 0, 1.0, axis=1)
        for label, class_moments in enumerate(moments):
            class_features = features[batch["label"].to_numpy() == label]
            class_moments += class_features.T @ class_features
    nonzero_cells = np.flatnonzero(moments)
    yield {"cell": nonzero_cells, "sum": moments.flat[nonzero_cells]}
