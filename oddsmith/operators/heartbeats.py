"""Gap detection and sessionization for data feed heartbeats.

Heartbeats are pre-aggregated into *spans*, one per feed and time bucket, with buckets as long as
the timeout. A span cannot contain a gap, so window functions run over spans. Their number depends
on the time range covered rather than on heartbeat frequency or duplicates.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from oddsmith.functions.sql import literal
from oddsmith.functions.times import is_stale, seconds_between
from oddsmith.operators.frames import aggregate, derive, project
from oddsmith.operators.ordering import (
    ROWS_BEFORE_CURRENT,
    ROWS_THROUGH_CURRENT,
    window_spec,
)
from oddsmith.settings import HEARTBEAT_TIMEOUT


def sessionize_heartbeats(
    heartbeats: DataFrame,
    timeout: timedelta = HEARTBEAT_TIMEOUT,
    by: Sequence[str] = ("feed_id",),
) -> DataFrame:
    """Aggregate heartbeats into spans with ``first_beat``, ``last_beat`` and ``n_beats``."""
    return aggregate(
        derive(
            heartbeats,
            span=f"(beat_at - {literal(datetime.min)}) DIV {literal(timeout)}",
        ),
        [*by, "span"],
        first_beat="min(beat_at)",
        last_beat="max(beat_at)",
        n_beats="count(*)",
    ).drop("span")


def heartbeat_gaps(
    heartbeats: DataFrame, as_of: datetime, timeout: timedelta = HEARTBEAT_TIMEOUT
) -> DataFrame:
    """Find gaps longer than the timeout. A gap after a feed's last heartbeat ends at ``as_of``."""
    with_next_beat = derive(
        sessionize_heartbeats(
            heartbeats.filter(f"beat_at <= {literal(as_of)}"), timeout
        ),
        next_beat=f"lead(first_beat) OVER {window_spec(['feed_id'], ['first_beat'])}",
    )
    gap_end = f"coalesce(next_beat, {literal(as_of)})"
    return project(
        with_next_beat.filter(is_stale("last_beat", gap_end, timeout)),
        "feed_id",
        silent_from="last_beat",
        silent_until=gap_end,
        gap_seconds=seconds_between("last_beat", gap_end),
        still_silent="next_beat IS NULL",
    )


def merge_sessions(
    spans: DataFrame,
    timeout: timedelta = HEARTBEAT_TIMEOUT,
    by: Sequence[str] = ("feed_id",),
) -> DataFrame:
    """Merge spans that overlap or lie within the timeout of each other, summing ``n_beats``.

    A session is itself a span, so stored sessions can be merged with the spans of new heartbeats.
    """
    order = ["first_beat", "last_beat"]
    previous_end = f"max(last_beat) OVER {window_spec(by, order, ROWS_BEFORE_CURRENT)}"
    flagged = derive(spans, breaks=is_stale(previous_end, "first_beat", timeout))
    return aggregate(
        derive(
            flagged,
            stretch=f"count_if(breaks) OVER {window_spec(by, order, ROWS_THROUGH_CURRENT)}",
        ),
        [*by, "stretch"],
        first_beat="min(first_beat)",
        last_beat="max(last_beat)",
        n_beats="sum(n_beats)",
    ).drop("stretch")


def mark_timeouts(
    sessions: DataFrame, as_of: datetime, timeout: timedelta = HEARTBEAT_TIMEOUT
) -> DataFrame:
    """Add ``timed_out``, flagging sessions that ended more than the timeout before ``as_of``."""
    return derive(sessions, timed_out=is_stale("last_beat", literal(as_of), timeout))
