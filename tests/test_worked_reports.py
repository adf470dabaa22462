"""Test evaluation, market and risk reports on synthetic data against hand-calculated results."""

from datetime import date
from math import inf, log

import pytest
from pytest import approx

from oddsmith.plans import evaluation, matches, picks, risk
from oddsmith.schema import SOURCES
from tests.test_worked_cases import DAY, HOUR, MONDAY, fixture, make_forecast, position


def raw(*args) -> dict:
    return make_forecast(*args) | {"model_name": "gbm_raw"}


def odds(match_id: int | None, home: float, draw: float, away: float) -> dict:
    return dict(zip(SOURCES["odds"], (match_id, home, draw, away)))


@pytest.fixture
def rows_of(spark, folder_of):
    """Return a helper that runs a query on only the given rows and collects sorted tuples."""
    return lambda query, **tables: sorted(
        map(tuple, query(spark, folder_of(**tables)).collect())
    )


def test_source_shapes(rows_of):
    shapes = rows_of(matches.source_shapes, odds=[odds(None, 2, 3, 4)] * 2)
    assert [shape[:3] for shape in shapes[:2]] == [("fixtures", 0, 12), ("odds", 2, 4)]


def test_true_label_is_null_when_results_conflict(rows_of):
    results = [(1, " h"), (1, "H"), (1, "?"), (2, "A"), (2, "D")]
    actual = rows_of(
        evaluation.prediction_table,
        fixtures=[
            fixture(match_id, match_outcome=label) for match_id, label in results
        ],
        forecasts=[make_forecast(1, MONDAY, 0, 0.5), make_forecast(2, MONDAY, 0, 0.0)]
        * 2,
    )
    assert actual == [
        (1, "gbm_cal", 2, 2, "H", "H", 0.25, 0.25, 0.5, False),
        (2, "gbm_cal", None, 0, None, "A", 0.5, 0.5, 0.0, None),
    ]


def test_ensemble_weights_models_and_passes_through_single_model(rows_of):
    poisson = make_forecast(1, MONDAY, None, 0.5) | {"model_name": "poisson"}
    forecasts = [
        poisson,
        poisson,
        raw(2, MONDAY, 2, 0),
        *(make_forecast(n, MONDAY, 2) for n in (1, 2)),
    ]
    assert rows_of(evaluation.weighted_ensemble, forecasts=forecasts) == [
        approx((1, 2, 0.16, 0.16, 0.68)),
        approx((2, 1, 0.1, 0.1, 0.8)),
    ]


def test_reliability_table_counts_duplicates_and_excludes_probability_one(rows_of):
    forecasts = [make_forecast(1, MONDAY, 2, 0.5)] * 2 + [
        make_forecast(2, MONDAY, 0, 0.53)
    ]
    actual = rows_of(
        evaluation.reliability_table,
        forecasts=[*forecasts, make_forecast(3, MONDAY, 2, 1.0)],
    )
    assert actual == [approx(("gbm_cal", "0.47-0.53", 3, 0.51, 2 / 3))]


def test_calibration_is_compared_on_shared_matches_only(rows_of):
    forecasts = [
        make_forecast(1, MONDAY, 0, 0.5),
        raw(1, MONDAY, 0, 1.0),
        make_forecast(2, MONDAY, 2),
    ]
    assert rows_of(evaluation.compare_calibration, forecasts=forecasts) == [
        approx(("l", "cal", 1, log(4), (0.75**2 + 0.25**2 + 0.5**2) / 3, 0.5)),
        approx(("l", "raw", 1, 52 * log(2), 2 / 3, 0)),
    ]


def test_confident_misses_are_ranked_worst_first(rows_of):
    cases = {1: (0, 0.54), 2: (1, 0.8), 3: (0, 0.53), 4: (2, 0.9)}
    forecasts = [
        make_forecast(match_id, MONDAY + DAY, *case) for match_id, case in cases.items()
    ]
    assert [
        row[3:] for row in rows_of(evaluation.confident_misses, forecasts=forecasts)
    ] == [
        (MONDAY.date(), "A", "H", 0.54, approx(0.23), 2),
        (MONDAY.date(), "D", "H", 0.8, approx(0.1), 1),
    ]


def test_weekly_metrics_aggregate_errors_across_days(rows_of):
    cases = {1: (MONDAY, 2), 2: (MONDAY + 6 * DAY, 0)}
    forecasts = [
        make_forecast(n, t, y, 0.5) | {"logged_at": t + HOUR}
        for n, (t, y) in cases.items()
    ]
    report = rows_of(evaluation.period_report, forecasts=forecasts * 2)
    assert [row[:2] for row in report[1:]] == [
        ("day", date(2025, 9, 7)),
        ("week", MONDAY.date()),
    ]
    assert report[0][5:] == approx((1, 1, log(2), 0.375 / 3, 0.5))
    assert report[2][5:] == approx((2, 0.5, log(8) / 2, (0.375 + 0.875) / 6, 0))
    assert report[2][4] == MONDAY + 6 * DAY + HOUR


def test_threshold_sweep_predicts_draw_only_at_widest_margin(rows_of):
    # Home and away probabilities differ by 0.13; the favourite's lead exceeds 75% of every margin.
    sweep = rows_of(
        picks.pick_threshold_sweep, forecasts=[make_forecast(1, MONDAY, 1, 0.42)]
    )
    assert len(sweep) == 16
    for _, min_conf, margin, *scores in sweep:
        expected_draw_scores = [1, 1, 1, approx(1 / 3), min_conf == 46]
        assert scores == (expected_draw_scores if margin == 15 else [1, 0, 0, 0, False])


def test_single_position_cap_is_rounded_down(rows_of):
    stakes = [(100, 10_099), (101, 10_099), (1, -5), (1, None)]
    positions = [
        position(n, stake, bankroll_cents=bankroll)
        for n, (stake, bankroll) in enumerate(stakes)
    ]
    assert [
        row[2:] for row in rows_of(risk.single_risk_cap, bet_positions=positions)
    ] == [
        (100, 100, False),
        (100, 100, True),
        (0, 0, True),
        (None, None, None),
    ]


def test_daily_risk_report_flags_breaches_on_open_and_close_dates(rows_of):
    fields = {
        "quoted_odds": 2.0,
        "taken_odds": 1.9,
        "cluster_name": "c",
        "bankroll_cents": 10_000,
    }
    losing_position = position(
        1, 200, closed_at=MONDAY + DAY, profit_cents=-200, **fields
    )
    assert rows_of(risk.daily_risk_report, bet_positions=[losing_position]) == [
        (1, date(2025, 9, 1), 1, 1, 0, 1, 1, 0, False, "BREACH"),
        (1, date(2025, 9, 2), 0, 0, 0, 0, 0, 200, True, "BREACH"),
    ]
