"""Standardization of a block's feature matrix ``x`` using each model's training statistics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

from oddsmith.models.blocks import Block, BlockDataset, Selector


@dataclass(frozen=True)
class Scaling:
    """Feature means and inverse population standard deviations (0 for constant features)."""

    mean: np.ndarray
    factor: np.ndarray

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """Standardize ``x``, mapping non-finite values to 0."""
        return np.where(np.isfinite(x), x - self.mean, 0.0) * self.factor

    def design(self, x: np.ndarray) -> np.ndarray:
        """Return the design matrix: an intercept column of ones, then the standardized features."""
        return np.column_stack([np.ones(len(x)), self(x)])

    def design_lines(self, x: np.ndarray) -> np.ndarray:
        """Return the transposed :meth:`design` matrix, built in place with each term contiguous."""
        design_t = np.empty((x.shape[1] + 1, len(x)))
        design_t[0], design_t[1:] = 1.0, x.T
        values = design_t[1:]
        is_finite = np.isfinite(design_t[1:])
        values -= self.mean[:, None]
        if not is_finite.all():
            values[~is_finite] = 0.0
        values *= self.factor[:, None]
        return design_t


class _Moments(NamedTuple):
    count: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    low: np.ndarray
    high: np.ndarray
    totals: np.ndarray


def _compute_moments(
    selectors: Sequence[Selector], totals: Callable, block: Block
) -> list[_Moments]:
    moments = []
    for select in selectors:
        selection = select(block)
        features = np.ascontiguousarray(block["x"][selection].T)
        is_finite = np.isfinite(features)
        count = np.array(
            [np.count_nonzero(feature_mask) for feature_mask in is_finite], int
        )
        mask = True if is_finite.all() else is_finite
        mean = features.sum(axis=1, where=mask) / np.maximum(count, 1)
        sum_squares = ((features - mean[:, None]) ** 2).sum(axis=1, where=mask)
        minimum = features.min(axis=1, where=mask, initial=np.inf)
        maximum = features.max(axis=1, where=mask, initial=-np.inf)
        moments.append(
            _Moments(
                count, mean, sum_squares, minimum, maximum, totals(block, selection)
            )
        )
    return moments


def _merge(a: _Moments, b: _Moments) -> _Moments:
    """Merge moments pairwise (Chan, Golub and LeVeque) to avoid cancellation with large means."""
    count, delta = a.count + b.count, b.mean - a.mean
    b_fraction = b.count / np.maximum(count, 1)
    return _Moments(
        count,
        a.mean + delta * b_fraction,
        a.squares + b.squares + delta**2 * a.count * b_fraction,
        np.minimum(a.low, b.low),
        np.maximum(a.high, b.high),
        a.totals + b.totals,
    )


def fit_scalings(
    dataset: BlockDataset,
    selectors: Sequence[Selector],
    totals: Callable[[Block, np.ndarray], np.ndarray],
) -> list[tuple[Scaling, np.ndarray]]:
    """Compute each selector's scaling and sum of ``totals(block, selection)`` in one pass."""
    results = []
    for moments in dataset.reduce(partial(_compute_moments, selectors, totals), _merge):
        std = np.sqrt(moments.squares / np.maximum(moments.count, 1))
        has_variance = (moments.low < moments.high) & (std > 0)
        factor = np.divide(1.0, std, out=np.zeros_like(std), where=has_variance)
        results.append((Scaling(moments.mean, factor), moments.totals))
    return results
