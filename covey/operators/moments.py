"""Mergeable summaries of feature vectors, so tasks and micro-batches can aggregate their rows independently."""

from __future__ import annotations

from dataclasses import dataclass
from typing import TypeVar

import numpy as np
from pyspark.sql import DataFrame

from covey.operators.blocks import reduce_blocks


@dataclass(frozen=True)
class Moments:
    """Count, mean and summed outer products about the mean (Chan, Golub and LeVeque, 1979)."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Moments:
        """Compute the moments of the rows of a matrix. All values must be finite."""
        if not np.isfinite(vectors).all():
            raise ValueError(
                "Principal components need complete features: impute or reject rows with gaps first."
            )
        # Subtract the first row so that the scatter of a constant column is exactly 0.
        origin = vectors[:1].sum(axis=0)
        shift = (vectors - origin).sum(axis=0) / max(len(vectors), 1)
        centred = vectors - origin - shift
        return cls(len(vectors), origin + shift, centred.T @ centred)

    def __add__(self, other: Moments) -> Moments:
        count = self.count + other.count
        delta = other.mean - self.mean
        weight = other.count / max(count, 1)
        scatter = (
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.count * weight)
        )
        return Moments(count, self.mean + delta * weight, scatter)

    def packed(self) -> np.ndarray:
        """Serialize to a single matrix: a row of counts, the mean, then the scatter matrix."""
        return np.vstack([np.full(len(self.mean), self.count), self.mean, self.scatter])

    @classmethod
    def unpacked(cls, matrix: np.ndarray) -> Moments:
        """Deserialize a matrix produced by :meth:`packed`."""
        return cls(int(matrix[0, 0]), matrix[1], matrix[2:])


@dataclass(frozen=True)
class RawSummary:
    """Sufficient statistics for imputation, min-max scaling and PCA of raw vectors with missing values.

    ``moments`` describes each mean-imputed vector followed by a 0/1 missing indicator per feature.
    Imputing with different means is a linear map of that, and so is scaling. One scan therefore fits all three
    steps, although each depends on the output of the previous one.
    """

    moments: Moments
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> RawSummary:
        """Summarize the rows of a matrix, treating non-finite values as missing."""
        observed = np.isfinite(vectors)
        mins = vectors.min(axis=0, where=observed, initial=np.inf)
        maxs = vectors.max(axis=0, where=observed, initial=-np.inf)
        means = vectors.sum(axis=0, where=observed) / np.maximum(
            observed.sum(axis=0), 1
        )
        return cls(
            Moments.of(np.hstack([np.where(observed, vectors, means), ~observed])),
            mins,
            maxs,
        )

    @property
    def means(self) -> np.ndarray:
        """The mean of each column's non-missing values, or 0 if all are missing."""
        return self.moments.mean[: len(self.lows)]

    def __add__(self, other: RawSummary) -> RawSummary:
        n_observed = [
            np.rint(part.moments.count * (1 - part.moments.mean[len(self.lows) :]))
            for part in (self, other)
        ]
        means = self.means + (other.means - self.means) * (
            n_observed[1] / np.maximum(sum(n_observed), 1)
        )
        bounds = np.minimum(self.lows, other.lows), np.maximum(self.highs, other.highs)
        return RawSummary(self._refilled(means) + other._refilled(means), *bounds)

    def scaled(self) -> Moments:
        """Return the moments after imputation and scaling to [0, 1]. Constant and all-missing columns give 0."""
        dim = len(self.lows)
        non_constant = self.highs > self.lows
        factors = np.divide(
            1, self.highs - self.lows, out=np.zeros(dim), where=non_constant
        )
        mean = (self.means - np.where(non_constant, self.lows, self.means)) * factors
        return Moments(
            self.moments.count,
            mean,
            self.moments.scatter[:dim, :dim] * np.outer(factors, factors),
        )

    def packed(self) -> np.ndarray:
        """Serialize to a single matrix: a row of bounds, then the moments."""
        return np.vstack(
            [np.concatenate([self.lows, self.highs]), self.moments.packed()]
        )

    @classmethod
    def unpacked(cls, matrix: np.ndarray) -> RawSummary:
        """Deserialize a matrix produced by :meth:`packed`."""
        return cls(Moments.unpacked(matrix[1:]), *np.split(matrix[0], 2))

    def _refilled(self, means: np.ndarray) -> Moments:
        reimpute = np.eye(2 * len(means)) + np.diag(means - self.means, k=len(means))
        return Moments(
            self.moments.count,
            reimpute @ self.moments.mean,
            reimpute @ self.moments.scatter @ reimpute.T,
        )


Summary = TypeVar("Summary", Moments, RawSummary)


def summarize(points: DataFrame, dim: int, summary_cls: type[Summary]) -> Summary:
    """Summarize all feature vectors in one scan without shuffling rows."""
    packed = reduce_blocks(
        points.select("features"),
        lambda block: summary_cls.of(block["features"]).packed(),
        lambda left, right: (
            summary_cls.unpacked(left) + summary_cls.unpacked(right)
        ).packed(),
    )
    return (
        summary_cls.of(np.empty((0, dim)))
        if packed is None
        else summary_cls.unpacked(packed)
    )
