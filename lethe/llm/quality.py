"""Quality classifier: regularised quadratic discriminant analysis.

Each text becomes a few transformed statistics. Either class (kept or rejected)
is a normal distribution over them with its own mean and covariance, and a
score is the difference of the two log densities, prior included, as a
probability. Covariances are shrunk towards their diagonal, so that classes
with few labelled texts still have usable ones. Sums over all labelled texts are
all that the fit needs; they come from one aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lethe.llm.frames import PIECE_BYTES
from lethe.llm.words import shingle_names, words_of

STATISTICS = (
    "words", "word_length", "distinct_words", "repeated_words", "distinct_pairs", "capitals", "marks", "digits", "bars",
)


def _shares(names: np.ndarray) -> tuple[float, float, float]:
    """Shares of distinct words, of words that repeat the one before, of distinct pairs."""
    if len(names) < 2:
        return 1.0, 0.0, 1.0
    pairs = shingle_names(names, 2)
    return len(np.unique(names)) / len(names), float(np.mean(names[1:] == names[:-1])), len(np.unique(pairs)) / len(pairs)


def text_statistics(texts: list[str]) -> np.ndarray:
    """One row of :data:`STATISTICS` for each text, on scales where good text is
    roughly normal. Shares have a pinch of prior, so short texts are not extreme."""
    words = words_of(texts)
    out = np.empty((len(texts), len(STATISTICS)))
    for i, text in enumerate(texts):
        names = words.names[words.at[i] : words.at[i + 1]]
        size = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), minlength=128)
        capitals, digits = size[65:91].sum(), size[48:58].sum()
        small, letters = size[97:123].sum(), size[65:91].sum() + size[97:123].sum() + size[128:].sum() / 2
        marks = size[33:127].sum() - capitals - small - digits
        n = len(names)
        distinct, repeated, pairs = _shares(names)
        out[i] = (
            np.log1p(n), np.log1p(letters / max(n, 1)), distinct * np.log1p(n), np.sqrt(repeated), pairs,
            np.sqrt((capitals + 1) / (letters + 20)), np.sqrt((marks + 1) / (letters + 20)),
            np.sqrt(digits / (letters + 20)), np.sqrt(size[124] / (letters + 20)),
        )
    return out


def _by_piece(texts: pd.Series, run) -> np.ndarray:
    """``run`` over lists of texts that hold about ``PIECE_BYTES`` characters each."""
    texts = texts.fillna("")
    cuts = (texts.str.len().cumsum() // PIECE_BYTES).to_numpy()
    return np.concatenate([run(texts[cuts == c].tolist()) for c in np.unique(cuts)])


def statistics_of(text: Column) -> Column:
    """:func:`text_statistics` as an array column."""

    @F.pandas_udf("array<double>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(list(_by_piece(texts, text_statistics)), dtype=object)

    return run(text)


@dataclass(frozen=True)
class QualityModel:
    """Class priors, means and shrunk covariances, label 0 first."""

    priors: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    @cached_property
    def _factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Inverse Cholesky factors and log determinants, computed once a process."""
        lower = np.linalg.cholesky(self.covariances)
        return np.linalg.inv(lower), 2 * np.log(np.diagonal(lower, axis1=1, axis2=2)).sum(1)

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        if not len(self.means):
            return np.full(len(statistics), self.priors[1])
        inverse, spread = self._factors
        distance = [(((statistics - m) @ inv.T) ** 2).sum(1) for m, inv in zip(self.means, inverse, strict=True)]
        odds = np.log(self.priors[1] / self.priors[0]) - (distance[1] + spread[1] - distance[0] - spread[0]) / 2
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))

    def score(self, text: Column) -> Column:
        """Quality of a text column, 0 to 1; NULL reads as the empty text."""

        @F.pandas_udf("double")
        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series(_by_piece(texts, lambda part: self.probabilities(text_statistics(part))))

        return run(text)


def fit_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    shrinkage: float = 0.05,
) -> QualityModel:
    """Fit on all rows of ``docs`` that ``labels`` marks 0 or 1; other labels are left out.

    ``shrinkage`` is the weight of a covariance's diagonal. With fewer than two
    labelled texts in a class there is nothing to tell apart: every score is then
    the share of label 1 among the labelled texts, or 0.5 without any.
    """
    marks = labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("int").alias("label"))
    seen = docs.select(F.col(f"`{id_col}`").alias("id"), statistics_of(F.col(f"`{text_col}`")).alias("x"))
    d = len(STATISTICS)
    x = [F.col("x")[i] for i in range(d)]
    sums = [F.sum(a) for a in x] + [F.sum(x[i] * x[j]) for i in range(d) for j in range(d)]
    rows = seen.join(marks.where("label in (0, 1)"), "id").groupBy("label").agg(F.count("*"), *sums).collect()
    counts = np.zeros(2)
    means, covariances = np.zeros((2, d)), np.zeros((2, d, d))
    for label, n, *total in rows:
        counts[label], means[label] = n, np.array(total[:d]) / n
        covariance = np.array(total[d:]).reshape(d, d) / n - np.outer(means[label], means[label])
        diagonal = np.diag(np.diag(covariance).clip(1e-4))
        covariances[label] = (1 - shrinkage) * covariance + shrinkage * diagonal
    if counts.min() < 2:
        share = counts[1] / counts.sum() if counts.sum() else 0.5
        return QualityModel(np.array([1 - share, share]), means[:0], covariances[:0])
    return QualityModel(counts / counts.sum(), means, covariances)
