"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from oddsmith.plans.index import QUERIES


@pytest.fixture
def plan_of(spark, small_data, capsys, no_broadcasts):
    def explain(query_name: str) -> str:
        QUERIES[query_name](spark, small_data).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("infer_file_schemas", 0),
        ("normalize_forecasts", 0),
        ("poisson_outcomes", 0),
        ("classification_report", 1),
        ("picks_summary", 1),
        ("wrong_scores", 1),
        ("calibration_gate", 2),
        ("heartbeat_gaps", 2),
        ("missing_profile", 7),
    ],
)
def test_queries_run_in_jvm_with_expected_shuffle_count(plan_of, name, shuffles):
    plan = plan_of(name)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|Broadcast|SinglePartition", plan
    )
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == shuffles


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("recent_window")
    assert "EqualTo(league," in plan and "GreaterThanOrEqual(fixture_date_utc," in plan
    assert "venue_name" not in plan + plan_of("screen_features")


def test_quotes_are_shuffled_once_for_deduplication_and_join(spark, small_data, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    QUERIES["open_close_last_odds"](session, small_data).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "SortMergeJoin" in plan
        and len(re.findall(r"\) Exchange\nInput.*quote_id", plan)) == 1
    )


def test_stratified_split_shuffles_rows_once(plan_of):
    assert (
        len(re.findall(r"\) Exchange\nInput.*draw", plan_of("stratified_split"))) == 1
    )
