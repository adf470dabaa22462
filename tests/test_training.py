"""End-to-end tests for training jobs: holdout accuracy, persisted outputs and failure modes."""

import json
from pathlib import Path

import numpy as np
import pytest
from oddsmith.functions.probability import proba_column_names
from oddsmith.operators.frames import create_local_df
from oddsmith.operators.labels import filter_labeled
from oddsmith.operators.picks import pick_draw_rule
from oddsmith.plans import fitting, inputs
from oddsmith.plans.features_sql import REPAIR_FEATURES
from oddsmith.sources.catalog import read_table
from oddsmith.sources.parquet import write_parquet
from tests.brute_force import get_training_examples

PROBA_COLUMNS = proba_column_names()


def load_json(path: str) -> dict:
    return json.loads(Path(path).read_text())


def write_feature_table(workspace, labels: str) -> None:
    rows = [(match_id, label, float(match_id)) for match_id, label in enumerate(labels)]
    schema = {"match_id": "bigint", "match_outcome": "string", "home_xg": "double"}
    write_parquet(create_local_df(workspace.spark, rows, schema), workspace.features)


@pytest.fixture(scope="module")
def repaired(database):
    return database.sql(REPAIR_FEATURES).df()


def test_upcoming_forecasts_correlate_with_market_odds(spark, data, repaired):
    forecasts = fitting.score_upcoming_matches(spark, data).toPandas()
    assert forecasts.kickoff_utc.min() >= inputs.AS_OF and np.allclose(
        forecasts[PROBA_COLUMNS].sum(axis=1), 1
    )
    joined = forecasts.dropna().merge(
        repaired.drop_duplicates("match_id", keep=False), on="match_id"
    )
    proba_diff = joined.proba_h - joined.proba_a
    odds_diff = joined.odds_2_last - joined.odds_1_last
    assert proba_diff.rank().corr(odds_diff.rank()) > 0.8
