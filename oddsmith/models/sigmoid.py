"""Per-group Platt scaling (Platt, 1999)."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from oddsmith.errors import TrainingError
from oddsmith.models.blocks import Block, BlockDataset, Selector
from oddsmith.models.grouped import fit_by_group
from oddsmith.models.newton import Problem, minimize, pack
from oddsmith.models.scaling import Scaling, fit_scalings
from oddsmith.operators.frames import project

# Cap the exponent so the calibrated value is still a positive double.
_MAX_EXPONENT = 700.0


@dataclass(frozen=True)
class SigmoidCalibrator:
    """A calibrator that computes ``1 / (1 + exp(a * score + b))``."""

    a: float
    b: float

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(np.minimum(self.a * scores + self.b, _MAX_EXPONENT)))


def sigmoid(score: str, a: str, b: str) -> str:
    """Return the SQL expression equivalent to :class:`SigmoidCalibrator`."""
    return f"(1 / (1 + exp(least({a} * {score} + {b}, {_MAX_EXPONENT}D))))"


def _sum_hits_and_misses(block: Block, chosen: np.ndarray) -> np.ndarray:
    hits = block["hits"][chosen].sum()
    return np.array([hits, block["weight"][chosen].sum() - hits])


def _compute_loss_terms(
    select: Selector,
    scaling: Scaling,
    totals: np.ndarray,
    block: Block,
    parameters: np.ndarray,
) -> np.ndarray:
    """Compute the cross-entropy loss, gradient and Hessian for a block.

    Uses Platt's smoothed targets, which keep the optimum finite.
    """
    selection = select(block)
    design = scaling.design(block["x"][selection])
    hits = block["hits"]
    weight = block["weight"]
    hits, weight, (n_hits, n_misses) = hits[selection], weight[selection], totals
    target = hits * (n_hits + 1) / (n_hits + 2) + (weight - hits) / (n_misses + 2)
    logit = design @ parameters
    softplus = np.logaddexp(0, logit)
    p = np.exp(logit - softplus)
    return pack(
        weight @ softplus - target @ logit,
        (weight * p - target) @ design,
        (design.T * (weight * p * (1 - p))) @ design,
    )


def _fit(
    rows: BlockDataset, selectors: Sequence[Selector]
) -> list[tuple[float, float]]:
    group_stats = fit_scalings(rows, selectors, _sum_hits_and_misses)
    problems = [
        Problem(
            partial(_compute_loss_terms, select, scaling, totals),
            start=np.array([np.log((totals[0] + 1) / (totals[1] + 1)), 0.0]),
            penalty=np.zeros(2),
        )
        for select, (scaling, totals) in zip(selectors, group_stats)
    ]
    coefficients = []
    for (scaling, _), solution in zip(group_stats, minimize(rows, problems)):
        if not solution.converged:
            raise TrainingError("a sigmoid calibration did not converge")
        intercept, slope = solution.parameters * [1, scaling.factor[0]]
        coefficients.append((float(-slope), float(slope * scaling.mean[0] - intercept)))
    return coefficients


def fit_sigmoid(
    totals_df: DataFrame, by: Sequence[str], task_rows: int | None = None
) -> DataFrame:
    """Fit the coefficients ``a`` and ``b`` for each group; ``a`` is 0 if the score is constant.

    ``totals_df`` has one row per group and ``score``, with its ``hits`` and total ``weight``.
    """
    train_df = project(totals_df, *by, "hits", "weight", x="array(score)")
    return fit_by_group(train_df, by, _fit, {"a": "double", "b": "double"}, task_rows)
