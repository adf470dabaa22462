"""Streaming monitors for data feed heartbeats and file deliveries."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from oddsmith.functions.sql import literal
from oddsmith.functions.times import utc_date
from oddsmith.operators import heartbeats
from oddsmith.operators.deliveries import daily_source_quality
from oddsmith.operators.frames import project
from oddsmith.operators.skew import skew_join
from oddsmith.settings import HEARTBEAT_TIMEOUT, DataQualityThresholds
from oddsmith.sources.audit import utc_now
from oddsmith.sources.partitioned import PartitionedTable
from oddsmith.streaming.monitor import StreamMonitor

_FEED_DAY_SCHEMA = {"feed_id": "bigint", "beat_on": "date"}
_HEARTBEAT_SESSION_SCHEMA = {
    "first_beat": "timestamp_ntz",
    "last_beat": "timestamp_ntz",
    "n_beats": "bigint",
}


@dataclass(frozen=True)
class HeartbeatMonitor(StreamMonitor):
    """Sessionize the heartbeats of each feed. A late heartbeat may merge two sessions.

    Heartbeats are deduplicated and stored by date and feed. Each micro-batch recomputes the
    sessions for the affected dates and then merges each feed's daily sessions, which avoids
    reading older heartbeats.

    If ``as_of`` is set, later heartbeats are ignored and timeouts are evaluated at that time
    instead of the current time.
    """

    as_of: datetime | None = None
    timeout: timedelta = HEARTBEAT_TIMEOUT

    def start(self, stream: DataFrame) -> StreamingQuery:
        """Start the streaming query over heartbeats."""
        heartbeats_df = (
            stream.filter(f"beat_at <= {literal(self.as_of)}") if self.as_of else stream
        )
        dated_df = project(
            heartbeats_df, "feed_id", "beat_at", beat_on=utc_date("beat_at")
        )
        return self._for_each_batch(dated_df, "heartbeat_stretches", self._extend)

    def result(self) -> DataFrame:
        """Return one row per session, indicating whether it ended in a timeout."""
        sessions_df = self._stretches.read()
        return heartbeats.mark_timeouts(
            sessions_df, self.as_of or utc_now(), self.timeout
        )

    @property
    def _beats(self) -> PartitionedTable:
        schema = {**_FEED_DAY_SCHEMA, "beat_at": "timestamp_ntz"}
        return self._table(
            "beats", schema, ["feed_id", "beat_at"], "beat_on", ["feed_id"]
        )

    @property
    def _days(self) -> PartitionedTable:
        schema = _FEED_DAY_SCHEMA | _HEARTBEAT_SESSION_SCHEMA
        return self._table(
            "daily_stretches", schema, list(_FEED_DAY_SCHEMA), bucket_by=["feed_id"]
        )

    @property
    def _stretches(self) -> PartitionedTable:
        schema = {"feed_id": "bigint", **_HEARTBEAT_SESSION_SCHEMA}
        return self._table(
            "heartbeat_stretches", schema, ["feed_id"], bucket_by=["feed_id"]
        )

    def _extend(self, batch_df: DataFrame, batch_id: int) -> None:
        key_cols = list(_FEED_DAY_SCHEMA)
        stored_df = self._beats.append_new(batch_df)
        affected_df = skew_join(
            stored_df, batch_df.select(key_cols).distinct(), key_cols, "semi"
        )
        sessions_df = heartbeats.sessionize_heartbeats(
            affected_df, self.timeout, key_cols
        )
        daily_df = self._days.upsert(
            heartbeats.merge_sessions(sessions_df, self.timeout, key_cols),
            keys=batch_df,
        )
        self._stretches.upsert(
            heartbeats.merge_sessions(daily_df, self.timeout), keys=daily_df
        )


@dataclass(frozen=True)
class SourceQualityMonitor(StreamMonitor):
    """Track daily totals per source: files, records, missing values, unreadable and stale files."""

    limits: DataQualityThresholds = DataQualityThresholds()

    def start(self, stream: DataFrame) -> StreamingQuery:
        """Start the streaming query over file deliveries."""
        totals_df = daily_source_quality(stream, self.limits)
        return self._for_each_batch(totals_df, "source_quality", self._update)

    def result(self) -> DataFrame:
        """Return one row per source and delivery date."""
        return self._totals.read()

    @property
    def _totals(self) -> PartitionedTable:
        key_schema = {"source_name": "string", "delivery_day": "date"}
        count_schema = dict.fromkeys(
            ("n_files", "n_unreadable", "n_stale", "records"), "bigint"
        )
        schema = {**key_schema, **count_schema, "missing_pct": "double"}
        return self._table(
            "source_quality", schema, list(key_schema), bucket_by=["source_name"]
        )

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._totals.upsert(batch_df)
