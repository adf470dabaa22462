"""Newton's method for many small convex problems, batched to share passes over the data."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched

import numpy as np

from oddsmith.models.blocks import Block, BlockDataset

STEP_TOLERANCE = 1e-5
MAX_PASSES = 100
PROBLEMS_PER_PASS = 512

_ROUNDING_TOLERANCE = 1e-12
_MAX_SUBSAMPLE_PASSES = 12


@dataclass(frozen=True)
class Problem:
    """An objective to minimize: a loss summed over rows plus ``sum(penalty * parameters ** 2) / 2``.

    ``terms(block, parameters)`` returns a block's loss, gradient and Hessian in :func:`pack` format.
    """

    terms: Callable[[Block, np.ndarray], np.ndarray]
    start: np.ndarray
    penalty: np.ndarray


def pack(loss: float, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Flatten the loss, gradient and Hessian into one vector that can be summed across blocks."""
    return np.concatenate([[loss], gradient.ravel(), hessian.ravel()])


class Solution:
    """Solver state for one problem: the best parameters so far and the next trial point."""

    def __init__(self, problem: Problem) -> None:
        self.problem = problem
        self.parameters = self.trial = problem.start
        self.objective = np.inf
        self.hessian = np.diag(problem.penalty)
        self.converged = False

    @property
    def loss(self) -> float:
        """The objective value excluding the L2 penalty."""
        return self.objective - self.problem.penalty @ self.parameters**2 / 2

    def advance(self, terms: np.ndarray) -> None:
        """Take a Newton step or halve the last one, given the summed terms at the trial point."""
        n_params = len(self.trial)
        penalty = self.problem.penalty
        objective = terms[0] + penalty @ self.trial**2 / 2
        if not objective <= self.objective + _ROUNDING_TOLERANCE * abs(self.objective):
            self.trial = (self.trial + self.parameters) / 2
            return
        gradient = terms[1 : n_params + 1] + penalty * self.trial
        self.hessian = terms[n_params + 1 :].reshape(n_params, n_params) + np.diag(
            penalty
        )
        if penalty.any():
            step = -np.linalg.solve(self.hessian, gradient)
        else:
            # Without a penalty the Hessian may be singular, so use the minimum-norm solution.
            step = -np.linalg.lstsq(self.hessian, gradient)[0]
        self.parameters, self.objective, self.trial = (
            self.trial,
            objective,
            self.trial + step,
        )
        if np.abs(step).max(initial=0) < STEP_TOLERANCE:
            # The quadratic model is exact this close to the optimum, so skip the final data pass.
            self.parameters, self.objective = (
                self.trial,
                objective + gradient @ step / 2,
            )
            self.converged = True


def _measure(
    trials: Sequence[tuple[Callable, np.ndarray]], one_in: int, block: Block
) -> list[np.ndarray]:
    if one_in > 1:
        draws = np.random.default_rng(0).random(len(next(iter(block.values()))))
        block = {name: values[draws < 1 / one_in] for name, values in block.items()}
    with np.errstate(over="ignore", invalid="ignore"):
        return [
            one_in * compute_terms(block, parameters)
            for compute_terms, parameters in trials
        ]


def minimize(dataset: BlockDataset, problems: Sequence[Problem]) -> list[Solution]:
    """Solve each problem. ``converged`` is false for problems with no finite optimum."""
    return _run_newton(dataset, problems, 1, MAX_PASSES)


def with_warm_starts(
    dataset: BlockDataset, problems: Sequence[Problem], one_in: int
) -> Sequence[Problem]:
    """Warm-start each problem from its optimum on a ``1 / one_in`` subsample, if one is found.

    Only the last few iterations then need a pass over the full dataset.
    """
    try:
        sample_solutions = _run_newton(dataset, problems, one_in, _MAX_SUBSAMPLE_PASSES)
    except np.linalg.LinAlgError:
        return problems
    return [
        replace(s.problem, start=s.parameters) if s.converged else s.problem
        for s in sample_solutions
    ]


def _run_newton(
    dataset: BlockDataset, problems: Sequence[Problem], one_in: int, max_passes: int
) -> list[Solution]:
    solutions = [Solution(problem) for problem in problems]
    for _ in range(max_passes):
        unconverged = [solution for solution in solutions if not solution.converged]
        if not unconverged:
            break
        for batch in batched(unconverged, PROBLEMS_PER_PASS):
            trials = [(solution.problem.terms, solution.trial) for solution in batch]
            for solution, terms in zip(
                batch, dataset.reduce(partial(_measure, trials, one_in))
            ):
                solution.advance(terms)
    return solutions
