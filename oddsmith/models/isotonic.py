"""Exact per-group isotonic regression using the pool adjacent violators algorithm (PAVA).

Pooling within a contiguous score range never has to be undone, so distinct scores are
range-partitioned and pooled in parallel. Only a group's pooled steps are shuffled to a single task.
The step count typically grows with the cube root of the row count. Because step hit rates are
distinct fractions, n unweighted rows produce at most about n ** (2 / 3) steps.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from oddsmith.operators.frames import project
from oddsmith.schema import to_ddl

_MAX_VECTORIZED_PASSES = 32


@dataclass(frozen=True)
class IsotonicCalibrator:
    """A non-decreasing calibrator that is linear between its knots and constant beyond them."""

    knots: np.ndarray
    values: np.ndarray

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.knots, self.values)


def _pool_violators(
    group_ids: np.ndarray, hits: np.ndarray, weight: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start index, hits and weight of each pooled step in linear time.

    A vectorized pass merges all current violators quickly but may expose only one new violator.
    After a fixed number of these passes, a single stack-based pass merges the rest.
    """
    starts = np.arange(len(group_ids))
    for _ in range(_MAX_VECTORIZED_PASSES):
        rate = hits / weight
        is_boundary = (rate[1:] > rate[:-1]) | (
            group_ids[starts[1:]] != group_ids[starts[:-1]]
        )
        if is_boundary.all():
            return starts, hits, weight
        offsets = np.flatnonzero(np.append(True, is_boundary))
        starts, hits, weight = starts[offsets], *(
            np.add.reduceat(v, offsets) for v in (hits, weight)
        )

    stack: list[tuple[int, float, float]] = []
    for start, step_hits, step_weight in zip(
        starts.tolist(), hits.tolist(), weight.tolist()
    ):
        while stack:
            prev_start, prev_hits, prev_weight = stack[-1]
            if (
                group_ids[prev_start] != group_ids[start]
                or prev_hits / prev_weight < step_hits / step_weight
            ):
                break
            start = stack.pop()[0]
            step_hits = step_hits + prev_hits
            step_weight = step_weight + prev_weight
        stack.append((start, step_hits, step_weight))
    return tuple(map(np.array, zip(*stack)))


def fit_predict_per_row(
    scores: np.ndarray,
    hits: np.ndarray,
    query_scores: np.ndarray,
    weights: np.ndarray | None = None,
) -> np.ndarray:
    """Fit a calibrator to each row of ``scores`` and ``hits`` and apply it to its query score.

    ``weights`` are frequency weights and default to 1. Scores with zero weight are not knots.
    """
    weights = np.ones(scores.shape) if weights is None else weights
    max_scores = scores.max(axis=1, where=weights > 0, initial=-np.inf, keepdims=True)
    scores = np.where(weights > 0, scores, max_scores)
    order = scores.argsort(axis=1)
    n_cols = scores.shape[1]
    scores, *hits_and_weights = (
        np.take_along_axis(values, order, axis=1) for values in (scores, hits, weights)
    )
    distinct_indices = np.flatnonzero(np.diff(scores, prepend=-np.inf))
    totals = (
        np.add.reduceat(values.ravel(), distinct_indices) for values in hits_and_weights
    )
    starts, step_hits, step_weight = _pool_violators(
        distinct_indices // n_cols, *totals
    )

    rank = (scores <= query_scores[:, None]).sum(axis=1)
    neighbor_indices = n_cols * np.arange(len(query_scores)) + np.clip(
        [rank - 1, rank], 0, n_cols - 1
    )
    low, high = scores.ravel()[neighbor_indices]
    low_rate, high_rate = (step_hits / step_weight)[
        np.searchsorted(distinct_indices[starts], neighbor_indices, "right") - 1
    ]
    return low_rate + (high_rate - low_rate) * (query_scores - low) / np.where(
        high > low, high - low, 1.0
    )


def pool_adjacent_violators(steps: pd.DataFrame, by: Sequence[str]) -> pd.DataFrame:
    """Merge adjacent steps within each group until their hit rates are strictly increasing.

    Steps must be sorted within each group, but groups may be interleaved.
    """
    group_ids = steps.groupby(list(by), sort=False, dropna=False).ngroup().to_numpy()
    order = group_ids.argsort(kind="stable")
    steps = steps.iloc[order]
    group_ids = group_ids[order]
    starts, hits, weight = _pool_violators(
        group_ids, steps["hits"].to_numpy(), steps["weight"].to_numpy()
    )
    ends = np.append(starts[1:], len(steps)) - 1
    return steps.iloc[starts].assign(
        high=steps["high"].to_numpy()[ends], hits=hits, weight=weight
    )


def fit_isotonic_steps(totals_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit each group's steps, returning ``low`` and ``high`` scores, ``hits`` and ``weight``.

    ``totals_df`` has one row per group and ``score``, with its ``hits`` and total ``weight``.
    """
    steps = project(
        totals_df, *by, low="score", high="score", hits="hits", weight="weight"
    )
    return _pool_within_partitions(
        _pool_within_partitions(steps.repartitionByRange("low"), by).repartition(*by),
        by,
    )


def _pool_within_partitions(steps: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pool adjacent violators within each partition."""

    def pool_partition(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if pooled := [pool_adjacent_violators(batch, by) for batch in batches]:
            yield pool_adjacent_violators(pd.concat(pooled), by)

    # Spark sorts by a single numeric column much faster than by the group keys first.
    return steps.sortWithinPartitions("low").mapInPandas(
        pool_partition, to_ddl(dict(steps.dtypes))
    )


def _steps_to_knots(steps: DataFrame, by: Sequence[str]) -> DataFrame:
    endpoints_expr = "explode(array_distinct(array(low, high)))"
    return project(steps, *by, score=endpoints_expr, value="hits / weight")


def fit_isotonic(totals_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Run :func:`fit_isotonic_steps` and return the endpoints as (``score``, ``value``) knots."""
    return _steps_to_knots(fit_isotonic_steps(totals_df, by), by)


def _aggregate_by_score(
    scores: np.ndarray, hits: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """Return one row per distinct score, in ascending order, with its summed hits and weight."""
    distinct_scores, inverse = np.unique(scores, return_inverse=True)
    return np.column_stack(
        [distinct_scores, np.bincount(inverse, hits), np.bincount(inverse, weight)]
    )


def pack_sorted_runs(
    scores: np.ndarray, hits: np.ndarray, weight: np.ndarray, boundaries: np.ndarray
) -> list[tuple[int, bytes]]:
    """Aggregate part of a group by score and serialize it as sorted runs split at ``boundaries``."""
    totals = _aggregate_by_score(scores, hits, weight)
    range_ids, starts = np.unique(
        np.searchsorted(boundaries, totals[:, 0]), return_index=True
    )
    return list(
        zip(range_ids.tolist(), (run.tobytes() for run in np.split(totals, starts[1:])))
    )


def fit_isotonic_runs(
    runs: DataFrame, by: Sequence[str], n_partitions: int
) -> DataFrame:
    """Fit knots like :func:`fit_isotonic`, but from the output of :func:`pack_sorted_runs`.

    ``runs`` holds that output in its ``range_no`` and ``run`` columns, so Spark shuffles and sorts
    one row per run instead of one per point.
    """
    keys = [*by, "range_no"]

    def pool_range(key: tuple, runs_pdf: pd.DataFrame) -> pd.DataFrame:
        scores, hits, weight = _aggregate_by_score(
            *np.frombuffer(b"".join(runs_pdf["run"])).reshape(-1, 3).T
        ).T
        starts, hits, weight = _pool_violators(
            np.zeros(len(scores), bool), hits, weight
        )
        ends = np.append(starts[1:], len(scores)) - 1
        steps = {
            "low": scores[starts],
            "high": scores[ends],
            "hits": hits,
            "weight": weight,
        }
        return pd.DataFrame(dict(zip(by, key)) | steps)

    schema = dict(runs.select(*by).dtypes)
    schema |= dict.fromkeys(["low", "high", "hits", "weight"], "double")
    steps = (
        runs.repartition(n_partitions, *keys)
        .groupBy(*keys)
        .applyInPandas(pool_range, to_ddl(schema))
    )
    return _steps_to_knots(_pool_within_partitions(steps.repartition(*by), by), by)
