"""Test queries on small synthetic datasets against hand-calculated results."""

import math
from datetime import date, datetime, timedelta

import pytest
from oddsmith.plans import deliveries, features, matches, quotes, reports, risk
from oddsmith.plans.inputs import AS_OF
from oddsmith.schema import SOURCES
from tests.support import collect_column, make_delivery_files

MONDAY = datetime(2025, 9, 1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def fixture(match_id: int, kickoff: datetime = MONDAY, **others) -> dict:
    return {
        "match_id": match_id,
        "fixture_date_utc": str(kickoff),
        "league": "l",
        **others,
    }


def make_forecast(
    match_id: int, kickoff: datetime, y_true: int | None, proba_h: float = 0.8
) -> dict:
    probabilities = {
        "proba_a": (1 - proba_h) / 2,
        "proba_d": (1 - proba_h) / 2,
        "proba_h": proba_h,
    }
    match = {
        "match_id": match_id,
        "league": "l",
        "kickoff_utc": kickoff,
        "y_true": y_true,
    }
    return {**match, **probabilities, "model_name": "gbm_cal"}


def make_quote(
    quote_id: int, hours_before: float, odds: float, bookmaker: str = "b"
) -> dict:
    line = {"match_id": 1, "bookmaker": bookmaker, "selection": "H"}
    return {
        **line,
        "quote_id": quote_id,
        "quoted_at": MONDAY - hours_before * HOUR,
        "odds": odds,
    }


def position(position_id: int, stake: int, **others) -> dict:
    line = {"account_id": 1, "match_id": 1, "bookmaker": "b", "selection": "H"}
    return {
        **line,
        "position_id": position_id,
        "stake_cents": stake,
        "opened_at": MONDAY,
        **others,
    }


def home_xg(values: list) -> list[dict]:
    return [
        {"match_id": match_id, "home_xg": value}
        for match_id, value in enumerate(values)
    ]


def test_feature_drift_psi(spark, folder_of):
    # The ten baseline values fill all ten bins. The next week fills five, and the week after all ten.
    weeks = [-1] * 10 + [0] * 5 + [1] * 10
    fixtures = [
        fixture(match_id, MONDAY + week * WEEK) for match_id, week in enumerate(weeks)
    ]
    folder = folder_of(
        fixtures=fixtures, xg_stats=home_xg([*range(10), *range(5), *range(10)])
    )
    shifted, stable = sorted(
        features.feature_drift_psi(spark, folder, MONDAY).collect()
    )
    assert shifted.psi == pytest.approx(
        5 * 0.1 * math.log(2) + 5 * (1e-6 - 0.1) * math.log(1e-5)
    )
    assert (shifted.n_base, shifted.n_current, shifted.drifted) == (10, 5, True)
    assert (stable.psi, stable.drifted) == (0, False)


def test_outlier_report(spark, folder_of, workspace):
    # The quartiles of the eight finite values are 2 and 6, so the IQR fences are -4 and 12.
    values = [-4.5, 2, 3, 4, 5, 6, 12, 12.5, math.inf, math.nan]
    folder = folder_of(fixtures=map(fixture, range(10)), xg_stats=home_xg(values))
    report_df = features.outlier_report(spark, folder, workspace.root)
    assert report_df.collect() == [("l", "home_xg", 8, 2, 6, 1, 2)]
    outliers_df = spark.read.parquet(workspace.report("outliers"))
    assert collect_column(outliers_df, "match_id", "match_id") == [0, 7, 8]


def test_leakage_report(spark, folder_of):
    fixtures = [
        fixture(match_id, match_outcome=label) for match_id, label in enumerate("AAHH?")
    ]
    folder = folder_of(
        fixtures=fixtures, xg_stats=home_xg([1e9 + x for x in (0, 1, 2, 3, 99)])
    )
    report_df = (
        features.leakage_report(spark, folder)
        .filter("feature = 'home_xg'")
        .drop("feature")
    )
    correlation = 2 / math.sqrt(5)
    assert sorted(report_df.collect()) == [
        ("A", 4, pytest.approx(-correlation), True),
        ("D", 4, None, False),
        ("H", 4, pytest.approx(correlation), True),
    ]


def test_late_line_moves(spark, folder_of):
    # Odds shorten at bookmaker a, drift at b and are unchanged at c; d opens too late to show a move.
    moves = [
        (7, 3, "a"),
        (6, 2.5, "a"),
        (0, 2, "a"),
        (-1, 9, "a"),
        (8, 2, "b"),
        (1, 4, "b"),
    ]
    moves += [(9, 3, "c"), (5, 3, "d")]
    quote_rows = [make_quote(quote_id, *move) for quote_id, move in enumerate(moves)]
    moves_df = quotes.late_line_moves(
        spark, folder_of(fixtures=[fixture(1)], odds_quotes=quote_rows)
    )
    assert moves_df.collect() == [
        (1, "H", 3, 1, 1, pytest.approx((1.25 + 0.5 + 1) / 3), False)
    ]


def test_closing_line_value_and_report(spark, folder_of):
    quote_rows = [
        make_quote(1, 2, 3.0),
        make_quote(3, 0, 2.0),
        make_quote(2, 0, 5.0),
        make_quote(4, -1, 9.0),
    ]
    bets = [(100, 2.5), (300, 1.5), (0, 2.0), (500, 1.0)]
    positions = [
        position(n, stake, taken_odds=odds) for n, (stake, odds) in enumerate(bets)
    ]
    positions.append(
        position(4, 100, taken_odds=2.0, bookmaker=None, opened_at=MONDAY - HOUR)
    )
    folder = folder_of(
        fixtures=[fixture(1)] * 2, odds_quotes=quote_rows * 2, bet_positions=positions
    )
    clv_df = quotes.closing_line_value(spark, folder)
    assert collect_column(clv_df, "clv", "position_id") == [1.25, 0.75, 1, None, None]
    assert sorted(quotes.closing_line_report(spark, folder).collect()) == [
        (1, date(2025, 8, 25), 1, 0, 0, None, None, None),
        (1, date(2025, 9, 1), 4, 3, 2, 1.0, 0.875, True),
    ]


def test_cluster_exposure(spark, folder_of):
    stakes = [
        (1, "a", 40),
        (1, "A", 19),
        (1, None, 41),
        (1, "z", 0),
        (2, "a", 41),
        (2, "b", 59),
    ]
    positions = [
        position(position_id, stake, account_id=account_id, cluster_name=cluster_name)
        for position_id, (account_id, cluster_name, stake) in enumerate(stakes)
    ]
    exposure_df = risk.cluster_exposure(spark, folder_of(bet_positions=positions))
    assert set(
        exposure_df.select("account_id", "cluster_name", "share", "breach").collect()
    ) == {
        (1, "a", 0.4, False),
        (1, "A", 0.19, False),
        (1, None, 0.41, False),
        (2, "a", 0.41, True),
        (2, "b", 0.59, True),
    }


def test_walk_forward_splits(spark, folder_of):
    # Week 3 is empty, so the fold for week 4 has no validation rows.
    folder = folder_of(
        fixtures=[fixture(week, MONDAY + week * WEEK) for week in (0, 2, 4, 5)]
    )
    rows = matches.walk_forward_splits(spark, folder).collect()
    folds = {
        ((row.test_week - MONDAY.date()).days // 7, row.match_id): row.role
        for row in rows
    }
    assert len(rows) == len(folds) and folds == {
        (4, 0): "train",
        (4, 2): "train",
        (4, 4): "test",
        (5, 2): "train",
        (5, 4): "validation",
        (5, 5): "test",
    }


def test_data_gate_flags_invalid_files_and_loaders_persist_errors(
    spark, folder_of, workspace
):
    bad_delivery = make_delivery_files(2, MONDAY)
    bad_delivery["fixtures"]["content"] += '"never closed'
    bad_delivery["odds"]["extracted_at"] -= timedelta(seconds=1)
    bad_delivery["squads"]["content"] += "1,NA,1\n"
    bad_delivery["xg"]["content"] = "match_id\n1\n"
    del bad_delivery["weather"]
    folder = folder_of(
        raw_files=[*make_delivery_files(1, MONDAY).values(), *bad_delivery.values()]
    )
    assert sorted(deliveries.data_gate(spark, folder).collect()) == [
        (1, "complete", [], [], [], []),
        (2, "needs_revision", ["fixtures", "weather"], ["odds"], ["squads"], ["xg"]),
    ]

    def run_and_read_report(query, report_name: str):
        query(spark, folder, workspace.root)
        return spark.read.parquet(workspace.report(report_name))

    expected_errors = [(bad_delivery["fixtures"]["file_id"], "unclosed quote")]
    checks_df = run_and_read_report(deliveries.verify_raw_files, "file_checks")
    assert (
        checks_df.count() == 11
        and checks_df.select("file_id", "error").dropna().collect() == expected_errors
    )
    unreadable_df = run_and_read_report(
        deliveries.ingest_fixture_files, "unreadable_fixtures"
    )
    assert unreadable_df.select("file_id", "error").collect() == expected_errors
    rejected_df = run_and_read_report(deliveries.load_sources, "refused_drops")
    assert [row[:3] for row in rejected_df.collect()] == [(2, "fixtures", "UNREADABLE")]


def test_kill_switch_intervals_include_start_and_exclude_end(
    spark, folder_of, workspace
):
    start = MONDAY + 2 * WEEK
    loss = position(0, 1, closed_at=start, profit_cents=-200, bankroll_cents=10_000)
    open_times = {10: start, 100: start + HOUR, 1000: start + DAY}
    positions = [
        loss,
        *(position(stake, stake, opened_at=ts) for stake, ts in open_times.items()),
    ]
    positions.append(position(1, 10_000, opened_at=start, account_id=2, match_id=9))
    folder = folder_of(
        bet_positions=positions,
        forecasts=[make_forecast(1, MONDAY, 0), make_forecast(2, MONDAY + WEEK, 0)] * 2,
        heartbeats=[
            {"feed_id": 5, "beat_at": ts} for ts in (start - HOUR / 60, start + HOUR)
        ],
    )
    for run_id in ("first", "second"):
        log_df = reports.kill_switch_log(
            spark, folder, workspace.root, as_of=open_times[100], run_id=run_id
        )
    assert sorted(log_df.collect()) == [
        ("CALIBRATION", "l", start, None, 3, 1110),
        ("DRAWDOWN", "1", start, start + DAY, 2, 110),
        ("HEARTBEAT", "5", start, start + HOUR, 2, 10_010),
    ]
    assert (
        collect_column(spark.read.parquet(workspace.table("kill_switch_log")), "run_id")
        == ["first"] * 3
    )


def make_home_favourites(
    schedule: dict[int, tuple[int, int, int]],
) -> dict[str, list[dict]]:
    """Build input tables from {match_id: (week, home_id, away_id)}; home edge increases with match_id."""
    tables = {"fixtures": [], "forecasts": [], "odds": []}
    for match_id, (week, home_id, away_id) in schedule.items():
        tables["fixtures"].append(
            fixture(match_id, home_team_id=home_id, away_team_id=away_id)
        )
        tables["forecasts"].append(
            make_forecast(match_id, MONDAY + week * WEEK, None, 0.7 + match_id / 1000)
        )
        tables["odds"].append(dict(zip(SOURCES["odds"], (match_id, 2.0, 4.0, 4.0))))
    return tables
