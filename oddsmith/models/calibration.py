"""Forecast calibration with one calibrator per model and class, followed by normalization."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row

from oddsmith.functions import probability as pr
from oddsmith.functions.numeric import round_for_comparison
from oddsmith.functions.sql import array, literal, struct
from oddsmith.models.base import apply_in_batches
from oddsmith.models.isotonic import IsotonicCalibrator, fit_isotonic
from oddsmith.models.sigmoid import SigmoidCalibrator, fit_sigmoid, sigmoid
from oddsmith.operators.forecasts import normalize
from oddsmith.operators.frames import (
    aggregate,
    derive,
    explode_rows,
    project,
    union_all,
)
from oddsmith.operators.metrics import evaluate
from oddsmith.operators.ordering import running_max, window_spec, with_row_ids
from oddsmith.operators.skew import skew_join
from oddsmith.schema import CLASSES
from oddsmith.session import run_concurrently

CalibrationMap = IsotonicCalibrator | SigmoidCalibrator

METHODS = ("isotonic", "sigmoid")
MAX_BROADCAST_KNOTS = 500_000


def fit_calibrators(points: DataFrame, by: Sequence[str], method: str) -> DataFrame:
    """Fit one calibrator per group from the ``score``, ``hit`` and ``weight`` columns."""
    if method not in METHODS:
        raise ValueError(
            f"the calibration method must be one of {METHODS}, not {method!r}"
        )
    agg_exprs = {"hits": "sum(IF(hit, weight, 0D))", "weight": "sum(weight)"}
    totals_df = aggregate(points, [*by, "score"], **agg_exprs)
    return (
        fit_isotonic(totals_df, by)
        if method == "isotonic"
        else fit_sigmoid(totals_df, by)
    )


def calibrators_from_rows(
    rows: Iterable[Row], by: Sequence[str], method: str
) -> dict[tuple, CalibrationMap]:
    """Build callable calibrators, keyed by group, from collected :func:`fit_calibrators` rows."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in by)].append(row)
    if method == "sigmoid":
        return {key: SigmoidCalibrator(row.a, row.b) for key, (row,) in groups.items()}
    return {
        key: IsotonicCalibrator(
            *np.array(sorted((row.score, row.value) for row in knots)).T
        )
        for key, knots in groups.items()
    }


def fit_calibration(
    train_df: DataFrame,
    method: str,
    by: Sequence[str] = (),
    classes: Sequence[str] = CLASSES,
) -> DataFrame:
    """Fit one calibrator per group and ``class_label`` on forecasts with known outcomes."""
    point_exprs = (
        struct(
            class_label=literal(label), score=p, hit=f"y_true = {index}", weight="1D"
        )
        for index, (label, p) in enumerate(zip(classes, pr.probabilities(classes)))
    )
    return fit_calibrators(
        explode_rows(train_df, by, point_exprs), [*by, "class_label"], method
    )


def apply_calibration(
    forecasts: DataFrame,
    maps: DataFrame,
    method: str,
    model_col: str = "model_name",
    classes: Sequence[str] = CLASSES,
    max_knots: int = MAX_BROADCAST_KNOTS,
) -> DataFrame:
    """Replace the probabilities of valid forecasts with calibrated probabilities that sum to 1.

    Forecasts from models with no calibrators in ``maps`` are dropped. Isotonic calibrators are sent
    to every task if they total at most ``max_knots`` knots, and otherwise applied by an as-of join.
    """
    if method == "sigmoid":
        calibrated_df = _apply_sigmoid_calibration(forecasts, maps, model_col, classes)
    elif len(knots := maps.take(max_knots + 1)) <= max_knots:
        calibrators = calibrators_from_rows(knots, [model_col, "class_label"], method)
        calibrated_df = apply_in_batches(
            forecasts.where(
                forecasts[model_col].isin(sorted({name for name, _ in calibrators}))
            ),
            partial(_apply_broadcast_calibrators, calibrators, classes),
            [model_col, array(pr.probabilities(classes))],
            pr.proba_column_names(classes),
        )
    else:
        calibrated_df = _apply_isotonic_with_join(forecasts, maps, model_col, classes)
    return normalize(calibrated_df, classes)


def _apply_sigmoid_calibration(
    forecasts: DataFrame, maps: DataFrame, model_col: str, classes: Sequence[str]
) -> DataFrame:
    param_exprs = {
        f"{name}_{index}": f"max(IF(class_label = {literal(label)}, {name}, NULL))"
        for index, label in enumerate(classes)
        for name in ("a", "b")
    }
    joined_df = skew_join(
        forecasts, aggregate(maps, [model_col], **param_exprs), [model_col]
    )
    proba_exprs = [
        sigmoid(p, f"a_{i}", f"b_{i}") for i, p in enumerate(pr.probabilities(classes))
    ]
    return derive(
        joined_df, **dict(zip(pr.proba_column_names(classes), proba_exprs))
    ).drop(*param_exprs)


def _apply_broadcast_calibrators(
    maps: Mapping[tuple, CalibrationMap],
    classes: Sequence[str],
    models: np.ndarray,
    p: np.ndarray,
) -> np.ndarray:
    calibrated = np.empty(p.shape)
    for name, row_indices in pd.Series(models).groupby(models).indices.items():
        for index, label in enumerate(classes):
            calibrated[row_indices, index] = maps[name, label](p[row_indices, index])
    return calibrated


def _apply_isotonic_with_join(
    forecasts: DataFrame, knots: DataFrame, model_col: str, classes: Sequence[str]
) -> DataFrame:
    """As-of join each probability to the preceding knot and interpolate along its segment."""
    group_cols = [model_col, "class_label"]
    window = window_spec(group_cols, ["score"])
    slope_expr = (
        f"(lead(value) OVER {window} - value) / (lead(score) OVER {window} - score)"
    )
    slopes_df = derive(knots, slope=f"coalesce({slope_expr}, 0D)")
    lower_bound_df = aggregate(
        knots, group_cols, score="-1e300D", value="min(value)", slope="0D"
    )
    segments_df = project(
        union_all([slopes_df, lower_bound_df]),
        *group_cols,
        "score",
        segment="struct(score, value, slope)",
    )
    indexed_df = with_row_ids(forecasts)
    score_exprs = (
        struct(class_label=literal(label), score=p)
        for label, p in zip(classes, pr.probabilities(classes))
    )
    combined_df = union_all(
        [segments_df, explode_rows(indexed_df, ["row_id", model_col], score_exprs)]
    )
    matched_df = running_max(
        combined_df, group_cols, ["score", "row_id"], "segment", "under"
    )
    value_expr = "under.value + under.slope * (score - under.score)"
    calibrated_df = aggregate(
        matched_df.where("row_id IS NOT NULL AND under IS NOT NULL"),
        ["row_id"],
        **{
            name: f"max(IF(class_label = {literal(label)}, {value_expr}, NULL))"
            for label, name in zip(classes, pr.proba_column_names(classes))
        },
    )
    return (
        indexed_df.drop(*pr.proba_column_names(classes))
        .join(calibrated_df, "row_id")
        .select(*forecasts.columns)
    )


def choose_calibrator(
    train_df: DataFrame, holdout_df: DataFrame, model_col: str = "model_name"
) -> DataFrame:
    """Fit both calibration methods on ``train_df`` and evaluate them on ``holdout_df``.

    Both inputs hold forecasts with known outcomes. ``chosen`` flags the method with the lower
    calibration error for each model. Ties go to the lower Brier score, then to isotonic.
    """

    def calibrate(method: str) -> DataFrame:
        calibrators_df = fit_calibration(train_df, method, [model_col])
        return derive(
            apply_calibration(holdout_df, calibrators_df, method, model_col),
            method=literal(method),
        )

    calibrated_dfs = run_concurrently(
        train_df.sparkSession, *(partial(calibrate, method) for method in METHODS)
    )
    metrics_df = evaluate(union_all(calibrated_dfs), [model_col, "method"])
    order_by = f"ORDER BY {round_for_comparison('ece')}, {round_for_comparison('brier_mean')}, method"
    return project(
        metrics_df.join(
            aggregate(train_df, [model_col], n_train="count(*)"), model_col
        ),
        model_col,
        "method",
        "n_train",
        "n",
        "ece",
        brier="brier_mean",
        chosen=f"row_number() OVER (PARTITION BY {model_col} {order_by}) = 1",
    )
