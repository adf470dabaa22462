"""Intervals in which the risk guard stopped betting, and the positions that violated them.

A stop has a ``cause`` and a ``subject``, and lasts from ``started_at`` until ``ended_at``, which is
null while the stop is active.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from oddsmith.functions.sql import literal, struct
from oddsmith.operators.frames import (
    aggregate,
    derive,
    explode_rows,
    project,
    union_all,
)
from oddsmith.operators.ordering import running_sums, window_spec
from oddsmith.operators.skew import skew_join
from oddsmith.schema import KEY
from oddsmith.settings import HEARTBEAT_TIMEOUT
from oddsmith.sources.scratch import checkpoint

STOP = ("cause", "subject", "started_at")


def _midnight(day: str, offset_days: int) -> str:
    return f"CAST(date_add({day}, {offset_days}) AS timestamp_ntz)"


def drawdown_stops(daily_risk: DataFrame) -> DataFrame:
    """Return a stop for the rest of the day whenever an account hits its drawdown limit."""
    return project(
        daily_risk.filter("stopped"),
        cause="'DRAWDOWN'",
        subject="string(account_id)",
        started_at="stopped_at",
        ended_at=_midnight("risk_day", 1),
    )


def calibration_stops(gate_states: DataFrame) -> DataFrame:
    """Derive league stops from one model's gate states.

    A league is stopped while the state of its latest evaluated week is HALT.
    """
    transitions = gate_states.filter("(state = 'HALT') <> (previous_state = 'HALT')")
    intervals = derive(
        transitions,
        lifted=f"lead(week_start) OVER {window_spec(['league'], ['week_start'])}",
    )
    return project(
        intervals.filter("state = 'HALT'"),
        cause="'CALIBRATION'",
        subject="league",
        started_at=_midnight("week_start", 7),
        ended_at=_midnight("lifted", 7),
    )


def heartbeat_stops(
    gaps: DataFrame, timeout: timedelta = HEARTBEAT_TIMEOUT
) -> DataFrame:
    """Return a global stop from each feed's heartbeat timeout until its next heartbeat."""
    return project(
        gaps,
        cause="'HEARTBEAT'",
        subject="string(feed_id)",
        started_at=f"silent_from + {literal(timeout)}",
        ended_at="IF(still_silent, NULL, silent_until)",
    )


def with_stop_violations(
    stops: DataFrame, positions: DataFrame, leagues: DataFrame
) -> DataFrame:
    """Add ``n_positions`` and ``stake_cents`` for the in-scope positions opened during each stop.

    ``leagues`` maps matches to leagues. To avoid a range join, stops and positions are unioned into
    one timeline. A stop's totals are the running totals at its end minus those at its start.
    """
    opened = project(positions, KEY, "account_id", at="opened_at", stake="stake_cents")
    with_league = skew_join(opened, leagues.select(KEY, "league").distinct(), [KEY])
    scoped_positions = union_all(
        [
            project(
                opened, "at", "stake", cause="'DRAWDOWN'", scope="string(account_id)"
            ),
            project(with_league, "at", "stake", cause="'CALIBRATION'", scope="league"),
            project(opened, "at", "stake", cause="'HEARTBEAT'", scope="''"),
        ]
    )
    partition_cols = ["cause", "scope"]
    position_events = aggregate(
        scoped_positions, [*partition_cols, "at"], n="count(*)", stake="sum(stake)"
    )

    scoped_stops = derive(
        checkpoint(stops), scope="IF(cause = 'HEARTBEAT', '', subject)"
    )
    boundaries = [
        struct(at="started_at", sign="-1", n="0L", stake="0L"),
        struct(
            at=f"coalesce(ended_at, {literal(datetime.max)})",
            sign="1",
            n="0L",
            stake="0L",
        ),
    ]
    timeline = union_all(
        [explode_rows(scoped_stops, scoped_stops.columns, boundaries), position_events]
    )
    # Stop boundaries have n = 0, so they sort before positions with the same timestamp.
    running_totals = running_sums(
        timeline, partition_cols, ["at", "n"], n_before="n", staked_before="stake"
    )
    return aggregate(
        running_totals.filter("sign IS NOT NULL"),
        [*STOP, "ended_at"],
        n_positions="sum(sign * n_before)",
        stake_cents="sum(sign * staked_before)",
    )
