"""Tests for team form features: window boundaries, data leakage and data skew."""

import random
from datetime import datetime, timedelta

import pytest

from oddsmith.plans.features import team_form_features
from oddsmith.plans.features_sql import TEAM_FORM_FEATURES
from tests.support import assert_same_rows, create_duckdb_connection


def make_match(
    match_id: int, day_offset: float, home_id: int, away_id: int, outcome: str | None
) -> dict:
    kickoff = datetime(2025, 9, 1) + timedelta(days=day_offset)
    fields = {
        "home_team_id": home_id,
        "away_team_id": away_id,
        "match_outcome": outcome,
    }
    return {
        "match_id": match_id,
        "fixture_date_utc": f"{kickoff:%Y-%m-%d %H:%M:%S}",
        **fields,
    }


def test_team_form_matches_hand_computed_values(spark, folder_of):
    fixtures = [
        make_match(1, 0, 7, 1, "H"),
        make_match(2, 1, 2, 7, " a"),
        make_match(2, 5, 7, 2, "H"),
        make_match(3, 10, 7, 3, "D"),
        make_match(4, 15, 7, 4, None),
        make_match(5, 21, 7, 5, "H"),
        make_match(6, 21, 6, 7, "A"),
        make_match(8, 2, 7, 7, "H"),
    ]
    xg = [
        (1, 1e300, 1.0),
        (2, 0.5, 1.0),
        (2, -1.0, 2.0),
        (3, 0.5, None),
        (4, 9, 9),
        (5, 9, 9),
    ]
    xg_stats = [dict(zip(("match_id", "home_xg", "away_xg"), row)) for row in xg]
    form_df = team_form_features(spark, folder_of(fixtures=fixtures, xg_stats=xg_stats))
    actual = {row.match_id: row[4:] for row in form_df.filter("team_id = 7").collect()}
    assert actual.keys() == {1, 2, 3, 4, 5, 6} and actual[1] == (0, 0, 0, None, None)
    assert actual[3] == (2, 2, 0, pytest.approx(5e299), 0.75)
    # Match 1 is just outside the window, match 4 has no result, and 5 and 6 are simultaneous.
    assert actual[5] == actual[6] == (2, 1, 1, 1.0, 0.5)


def test_skewed_team_spanning_many_partitions_matches_reference(
    spark, folder_of, many_slices
):
    rng = random.Random(0)
    fixtures = [
        make_match(
            n, rng.randrange(90), *rng.sample([7, 8 + n % 9], 2), rng.choice("ADH?")
        )
        for n in range(800)
    ]
    xg_stats = [
        {"match_id": rng.randrange(800), "home_xg": rng.random()} for _ in range(900)
    ]
    data_dir = folder_of(fixtures=fixtures, xg_stats=xg_stats)
    expected = (
        create_duckdb_connection(data_dir).sql(TEAM_FORM_FEATURES).to_arrow_table()
    )
    assert_same_rows(team_form_features(spark, data_dir), expected)
