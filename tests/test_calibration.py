"""Tests for sigmoid and isotonic calibration against brute-force reference fits."""

import numpy as np
import pandas as pd
import pytest

from oddsmith.functions.probability import proba_column_names
from oddsmith.models import calibration
from oddsmith.models.sigmoid import fit_sigmoid
from oddsmith.operators.forecasts import filter_settled
from oddsmith.operators.frames import create_local_df
from oddsmith.plans import calibration as queries
from oddsmith.plans.inputs import TRAINING_END
from oddsmith.plans.inputs_sql import USABLE
from tests import brute_force
from tests.support import assert_same_rows

REFERENCE_CALIBRATORS = {
    "isotonic": brute_force.isotonic,
    "sigmoid": brute_force.sigmoid,
}
KEY_COLUMNS = ["model_name", "match_id"]


def reference_calibrate(
    method: str, train: pd.DataFrame, forecasts: pd.DataFrame
) -> np.ndarray:
    columns = []
    for index, name in enumerate(proba_column_names()):
        calibrator = REFERENCE_CALIBRATORS[method](
            train[name].to_numpy(), train.y_true.to_numpy(int) == index
        )
        columns.append(calibrator(forecasts[name].to_numpy()))
    calibrated = np.column_stack(columns)
    calibrated[calibrated.sum(axis=1) == 0] = 1
    return calibrated / calibrated.sum(axis=1, keepdims=True)


def reference_calibrate_by_model(method: str, forecasts: pd.DataFrame) -> np.ndarray:
    groups = [
        (group[group.y_true.isin([0, 1, 2])], group)
        for _, group in forecasts.groupby("model_name")
    ]
    return np.vstack(
        [
            reference_calibrate(method, settled, group)
            for settled, group in groups
            if len(settled)
        ]
    )


@pytest.fixture(scope="module")
def logged(database) -> pd.DataFrame:
    return database.sql(f"WITH {USABLE} FROM usable ORDER BY model_name, match_id").df()


@pytest.fixture
def odd_models(spark):
    """Build edge-case forecasts for constant, perfect, reversed, unsettled and noisy models."""
    rng = np.random.default_rng(0)
    rows = [("constant", y, 0.2, 0.3, 0.5) for y in (0, 2, 2)] + [
        ("constant", None, 0.9, 0.0, 0.1)
    ]
    rows += [("perfect", y, *np.eye(3)[y]) for y in (0, 1, 2)] + [
        ("perfect", None, 0.0, 0.0, 0.0)
    ]
    rows += [("reversed", y, *(1 - np.eye(3)[y]) / 2) for y in (0, 1, 2, 2)]
    rows += [("unsettled", None, 0.2, 0.3, 0.5)]
    rows += [
        ("noisy", int(rng.integers(5)), *rng.random(3).round(2)) for _ in range(300)
    ]
    schema = {"match_id": "bigint", "model_name": "string", "y_true": "int"}
    rows_with_ids = [(match_id, *row) for match_id, row in enumerate(rows)]
    return create_local_df(
        spark,
        rows_with_ids,
        {**schema, **dict.fromkeys(proba_column_names(), "double")},
    )


@pytest.mark.parametrize("method", REFERENCE_CALIBRATORS)
def test_calibrated_forecasts_match_reference(spark, data, logged, workspace, method):
    actual_df = getattr(queries, f"calibrate_{method}")(
        spark, data, workspace.root
    ).orderBy(*KEY_COLUMNS)
    expected = reference_calibrate_by_model(method, logged)
    assert np.allclose(
        actual_df.toPandas()[proba_column_names(prefix="cal")], expected, 0, 1e-9
    )
    stored_maps_df = spark.read.parquet(workspace.table(f"{method}_maps"))
    assert stored_maps_df.select("model_name", "class_label").distinct().count() == 9


@pytest.mark.parametrize("method", REFERENCE_CALIBRATORS)
def test_edge_case_models_match_reference(odd_models, many_slices, method):
    maps_df = calibration.fit_calibration(
        filter_settled(odd_models), method, ["model_name"]
    )
    actual = (
        calibration.apply_calibration(odd_models, maps_df, method)
        .orderBy(*KEY_COLUMNS)
        .toPandas()
    )
    expected = reference_calibrate_by_model(
        method, odd_models.orderBy(*KEY_COLUMNS).toPandas()
    )
    assert np.allclose(actual[proba_column_names()], expected, 0, 1e-8)


def test_join_fallback_above_max_knots_gives_same_result(odd_models, many_slices):
    maps_df = calibration.fit_calibration(
        filter_settled(odd_models), "isotonic", ["model_name"]
    )
    assert_same_rows(
        calibration.apply_calibration(odd_models, maps_df, "isotonic", max_knots=3),
        calibration.apply_calibration(odd_models, maps_df, "isotonic"),
    )


def test_distributed_sigmoid_fit_matches_single_task_fit(spark):
    counts_df = spark.range(50).selectExpr(
        "id < 40 g", "id / 50 score", "id % 3D hits", "2D weight"
    )
    assert_same_rows(
        fit_sigmoid(counts_df, ["g"], task_rows=20), fit_sigmoid(counts_df, ["g"])
    )


def test_calibrator_is_selected_on_temporal_holdout(spark, data, logged):
    actual = {
        row[:2]: row[2:] for row in queries.choose_calibrator(spark, data).collect()
    }
    for model, group in logged[logged.y_true.isin([0, 1, 2])].groupby("model_name"):
        train = group[group.kickoff_utc < TRAINING_END]
        holdout = group[group.kickoff_utc >= TRAINING_END]
        y_true, scores = holdout.y_true.to_numpy(int), {}
        for method in REFERENCE_CALIBRATORS:
            p = reference_calibrate(method, train, holdout)
            bins = np.digitize(p.max(axis=1), np.linspace(0, 1, 16)[1:-1])
            gaps = np.bincount(bins, (p.argmax(axis=1) == y_true) - p.max(axis=1))
            scores[method] = (
                np.abs(gaps).sum() / len(p),
                ((p - np.eye(3)[y_true]) ** 2).mean(),
            )
        for method, score in scores.items():
            expected = (len(train), len(holdout), *score, score == min(scores.values()))
            assert actual.pop((model, method)) == pytest.approx(expected, rel=1e-7)
    assert not actual
