"""Tests for held-out calibration: parity with brute-force refits and absence of data leakage."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from oddsmith.functions.probability import proba_column_names
from oddsmith.models.isotonic import fit_predict_per_row, pool_adjacent_violators
from oddsmith.operators.splits import stratified_split
from oddsmith.plans.features_sql import REPAIR_FEATURES
from oddsmith.schema import CLASSES
from oddsmith.sources.parquet import write_parquet
from tests import brute_force
from tests.support import create_duckdb_connection

PROBA_COLUMNS = proba_column_names()


@pytest.fixture(scope="module")
def examples(small_data) -> tuple[pd.DataFrame, list[str]]:
    pdf, features = brute_force.get_training_examples(
        create_duckdb_connection(small_data).sql(REPAIR_FEATURES).df()
    )
    return pdf.sort_values(["match_id", *features]).reset_index(drop=True), features


def fit_naive_bayes(x: np.ndarray, labels: np.ndarray):
    def joint_log_likelihood(x_test: np.ndarray, x_class: np.ndarray) -> np.ndarray:
        variance = x_class.var(axis=0) + 1e-9 * x.var(axis=0).max()
        distances = (x_test - x_class.mean(axis=0)) ** 2 / variance + np.log(variance)
        return np.log(len(x_class)) - distances.sum(axis=1) / 2

    return lambda x_test: brute_force.softmax(
        np.column_stack(
            [joint_log_likelihood(x_test, x[labels == label]) for label in CLASSES]
        )
    )


def test_pool_adjacent_violators_handles_cascading_merges_in_linear_time():
    n = 300_000
    steps = pd.DataFrame(
        {"g": 0, "low": np.arange(n), "high": np.arange(n), "weight": 1.0}
    )
    steps["hits"] = (1 + steps.low / n) / 2
    steps.loc[n - 1, ["hits", "weight"]] = 0, 1e9
    (pooled,) = pool_adjacent_violators(steps, ["g"]).itertuples()
    assert (pooled.low, pooled.high, pooled.hits) == (
        0,
        n - 1,
        pytest.approx(steps.hits.sum()),
    )


def test_batched_isotonic_fits_match_brute_force():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(200, 30)).round(1)
    query_scores = rng.normal(size=200).round(2) * 2
    labels = rng.normal(size=scores.shape) < scores
    expected = [
        brute_force.isotonic(x, y)(query)
        for x, y, query in zip(scores, labels, query_scores)
    ]
    assert np.allclose(fit_predict_per_row(scores, labels, query_scores), expected)
