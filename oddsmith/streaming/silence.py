"""Stop a feed as soon as its heartbeats time out, and resume it when they recover.

The state for each feed holds the time it was last seen alive, its latest heartbeat timestamp and
whether it is stopped. Arrival time is used as event time, so the watermark serves as the monitor's
clock and an event-time timeout invokes the state function for idle feeds. Pending timeouts are
checkpointed. They fire in the no-data micro-batch that Spark runs after the watermark advances, so
no-data micro-batches must stay enabled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from oddsmith.functions.sql import literal
from oddsmith.functions.times import (
    MICROSECOND,
    utc_date,
    epoch_micros,
    datetime_to_micros,
    from_epoch_micros,
)
from oddsmith.operators.frames import (
    aggregate,
    derive,
    create_local_df,
    project,
    union_all,
)
from oddsmith.schema import to_ddl
from oddsmith.settings import HEARTBEAT_TIMEOUT
from oddsmith.sources.audit import AuditLog
from oddsmith.sources.filesystem import FileSystem
from oddsmith.sources.partitioned import PartitionedTable
from oddsmith.streaming.monitor import StreamMonitor

STOP, RESUME = "STOP", "RESUME"

_STOP_KEY_SCHEMA = {
    "feed_id": "bigint",
    "stopped_at": "timestamp_ntz",
    "stopped_on": "date",
}
_STATE_SCHEMA = "last_sign bigint, newest_beat bigint, is_stopped boolean"
_TIMESTAMP_COLUMNS = ("stopped_at", "last_beat_at", "ts")
_STATUS_CHANGE_SCHEMA = {
    "feed_id": "bigint",
    "status": "string",
    **dict.fromkeys(_TIMESTAMP_COLUMNS, "bigint"),
}
# The watermark has millisecond precision and lags by 1 ms, so equal timestamps are never late.
_WATERMARK_LAG_MICROS = 2_000


@dataclass(frozen=True)
class FeedTimeoutMonitor(StreamMonitor):
    """Store and audit one stop for each gap in a feed's heartbeats that exceeds ``timeout``.

    A heartbeat proves liveness only if its ``beat_at`` is greater than all previous ones from that
    feed, so duplicate, redelivered and out-of-order heartbeats neither delay nor clear a stop.
    Heartbeats must arrive in order of ``received_at``, which drives the monitor's clock; any that
    are behind the clock are ignored. If ``as_of`` is set, the clock stops at that time.
    """

    as_of: datetime | None = None
    timeout: timedelta = HEARTBEAT_TIMEOUT

    def start(self, stream: DataFrame) -> StreamingQuery:
        """Start the streaming query over heartbeats and the clock ticks written by :meth:`tick`."""
        filtered_df = (
            stream.where(f"received_at <= {literal(self.as_of)}")
            if self.as_of
            else stream
        )
        time_exprs = {
            "received": epoch_micros("received_at"),
            "beat": epoch_micros("beat_at"),
        }
        heartbeats_df = project(
            filtered_df, feed_id="bigint(feed_id)", **time_exprs, is_tick="false"
        ).dropna()
        FileSystem(self.spark, self._ticks).make_folder(self._ticks)
        ticks_df = self.spark.readStream.schema("received bigint").parquet(self._ticks)
        events_df = derive(
            heartbeats_df.unionByName(
                derive(ticks_df, feed_id="0L", beat="0L", is_tick="true")
            ),
            clock=f"timestamp_micros(greatest(received, {_WATERMARK_LAG_MICROS}))",
        )
        timeout = self.timeout // MICROSECOND
        end_time = self._end

        def emit_status_changes(
            key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            is_tick, feed_id = key
            if not is_tick and (
                changes := update_feed_state(chunks, state, timeout, end_time)
            ):
                yield pd.DataFrame(
                    [(feed_id, *change) for change in changes],
                    columns=[*_STATUS_CHANGE_SCHEMA],
                )

        grouped_events = events_df.withWatermark("clock", "1 millisecond").groupBy(
            "is_tick", "feed_id"
        )
        changes_df = grouped_events.applyInPandasWithState(
            emit_status_changes,
            to_ddl(_STATUS_CHANGE_SCHEMA),
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.EventTimeTimeout,
        )
        return self._for_each_batch(changes_df, "silence_stops", self._log)

    def tick(self, now: datetime) -> None:
        """Advance the clock to ``now``.

        Call this only once all heartbeats received before ``now`` are in the stream. A heartbeat
        from any feed advances the clock for all feeds, so ticks are needed only when all are idle.
        """
        micros = datetime_to_micros(now)
        micros += _WATERMARK_LAG_MICROS if micros >= self._end else 0
        tick_df = create_local_df(self.spark, [(micros,)], {"received": "bigint"})
        tick_df.write.parquet(self._ticks, mode="append")

    def result(self) -> DataFrame:
        """Return one row per stop, with the latest heartbeat at that point and the resume time."""
        return self._stops.read().drop("stopped_on")

    @property
    def _end(self) -> float:
        return datetime_to_micros(self.as_of) if self.as_of else math.inf

    @property
    def _ticks(self) -> str:
        return self.workspace.table("guard_ticks")

    @property
    def _stops(self) -> PartitionedTable:
        schema = {
            **_STOP_KEY_SCHEMA,
            "last_beat_at": "timestamp_ntz",
            "resumed_at": "timestamp_ntz",
        }
        return self._table(
            "silence_stops", schema, list(_STOP_KEY_SCHEMA), "stopped_on", ["feed_id"]
        )

    def _log(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_df.isEmpty():
            return
        changes_df = derive(
            derive(
                batch_df,
                **{name: from_epoch_micros(name) for name in _TIMESTAMP_COLUMNS},
            ),
            stopped_on=utc_date("stopped_at"),
            resumed_at=f"IF(status = '{RESUME}', ts, NULL)",
        )
        max_exprs = {name: f"max({name})" for name in ("last_beat_at", "resumed_at")}
        self._stops.merge(
            changes_df,
            lambda existing_df: aggregate(
                union_all([existing_df, changes_df]),
                list(_STOP_KEY_SCHEMA),
                **max_exprs,
            ),
        )
        audit_df = project(
            changes_df,
            "status",
            "ts",
            who="'risk_guard'",
            what="'heartbeat_timeout'",
            ref="concat('feed/', feed_id, '/', stopped_at)",
            reason=f"IF(status = '{STOP}', concat('no beat after ', last_beat_at), 'a new beat')",
        )
        AuditLog(self.spark, self.workspace.audit).record(
            audit_df, f"silence-stream-{batch_id}"
        )


def filter_advancing_heartbeats(arrivals: np.ndarray) -> np.ndarray:
    """Return the (received, beat) rows that advance the latest heartbeat time, in arrival order."""
    sorted_arrivals = arrivals[np.lexsort([-arrivals[:, 1], arrivals[:, 0]])]
    running_max = np.maximum.accumulate(sorted_arrivals[:, 1])
    return sorted_arrivals[np.diff(running_max, prepend=running_max[:1] - 1) > 0]


def update_feed_state(
    chunks: Iterator[pd.DataFrame], state: GroupState, timeout: int, end_time: float
) -> list[tuple[str, int, int, int]]:
    """Update a feed's state from a micro-batch of heartbeats, or with none when its timeout fires.

    Return the status changes as (status, stop time, latest heartbeat at the stop, change time)
    tuples. All times are in microseconds. Chunks may arrive in any order, and only heartbeats that
    advance the latest heartbeat time are kept in memory.
    """
    heartbeats = np.empty((0, 2), np.int64)
    was_stopped = False
    min_arrival_time = np.iinfo(np.int64).min
    if state.exists:
        last_seen, latest_beat, was_stopped = state.get
        heartbeats = np.array([[last_seen, latest_beat]])
        # Logged changes are final, so clamp arrivals to the last-seen time or past a logged stop.
        min_arrival_time = last_seen + timeout + 1 if was_stopped else last_seen
    for chunk in chunks:
        arrivals = chunk[["received", "beat"]].to_numpy(np.int64, copy=True)
        arrivals[:, 0] = np.maximum(arrivals[:, 0], min_arrival_time)
        heartbeats = filter_advancing_heartbeats(np.vstack([heartbeats, arrivals]))

    arrival_times, beat_times = heartbeats.T.tolist()
    changes = []
    for i in np.flatnonzero(np.diff(arrival_times) > timeout):
        deadline = arrival_times[i] + timeout
        if i or not was_stopped:
            changes.append((STOP, deadline, beat_times[i], deadline))
        changes.append((RESUME, deadline, beat_times[i], arrival_times[i + 1]))

    deadline = arrival_times[-1] + timeout
    is_stopped = was_stopped and len(arrival_times) == 1
    deadline_millis = max(deadline // 1000, 1)
    is_pending = not is_stopped and deadline < end_time
    if is_pending and deadline_millis < state.getCurrentWatermarkMs():
        changes.append((STOP, deadline, beat_times[-1], deadline))
        is_stopped, is_pending = True, False
    state.update((arrival_times[-1], beat_times[-1], is_stopped))
    if is_pending:
        state.setTimeoutTimestamp(deadline_millis)
    return changes
