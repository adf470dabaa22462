"""Streaming calibration monitors for production models."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from oddsmith.functions.probability import proba_column_names
from oddsmith.functions.times import start_of_week
from oddsmith.operators import gate
from oddsmith.operators.forecasts import FORECAST_KEY, filter_settled
from oddsmith.operators.frames import aggregate, derive, union_all
from oddsmith.operators.skew import skew_join
from oddsmith.schema import KEY
from oddsmith.settings import CalibrationThresholds
from oddsmith.sources.audit import AuditLog
from oddsmith.sources.partitioned import PartitionedTable
from oddsmith.streaming.monitor import StreamMonitor

_GATE_KEY_SCHEMA = {"model_name": "string", "league": "string"}
_WEEKLY_KEY_COLUMNS = [*gate.GATED, "week_start"]


@dataclass(frozen=True)
class CalibrationGateMonitor(StreamMonitor):
    """Track weekly metrics and the OK, THROTTLE or HALT state per model and league.

    Settled forecasts are deduplicated and stored partitioned by week. Each micro-batch recomputes
    its weeks' metrics from the stored forecasts, then the states of the affected models and leagues.
    Every new or changed state is written to the audit log.
    """

    limits: CalibrationThresholds = CalibrationThresholds()

    def start(self, stream_df: DataFrame) -> StreamingQuery:
        """Start monitoring a stream of forecasts."""
        settled_df = derive(
            filter_settled(stream_df), week_start=start_of_week("kickoff_utc")
        )
        forecasts_df = settled_df.select(*self._forecasts.layout)
        return self._for_each_batch(forecasts_df, "gate_states", self._revise)

    def result(self) -> DataFrame:
        """Return one row per model, league and week."""
        return self._states.read().drop("status", "decided_in")

    @property
    def _forecasts(self) -> PartitionedTable:
        schema = {
            KEY: "bigint",
            **_GATE_KEY_SCHEMA,
            "week_start": "date",
            "kickoff_utc": "timestamp_ntz",
            "y_true": "int",
            **dict.fromkeys(proba_column_names(), "double"),
        }
        return self._table(
            "settled_forecasts", schema, FORECAST_KEY, "week_start", gate.GATED
        )

    @property
    def _states(self) -> PartitionedTable:
        schema = {
            **_GATE_KEY_SCHEMA,
            "week_start": "date",
            "n": "bigint",
            "ece": "double",
            "brier": "double",
            "status": "string",
            "breach": "boolean",
            "state": "string",
            "decided_in": "bigint",
        }
        return self._table("gate_states", schema, gate.GATED, bucket_by=gate.GATED)

    def _revise(self, forecasts_df: DataFrame, batch_id: int) -> None:
        stored_df = self._forecasts.append_new(forecasts_df)
        affected_weeks_df = forecasts_df.select(_WEEKLY_KEY_COLUMNS).distinct()
        metrics_df = gate.calibration_gate(
            skew_join(stored_df, affected_weeks_df, _WEEKLY_KEY_COLUMNS, "semi"),
            self.limits,
        )

        def recompute_states(existing_df: DataFrame) -> DataFrame:
            weekly_df = aggregate(
                union_all([existing_df, metrics_df]).repartition(*gate.GATED),
                _WEEKLY_KEY_COLUMNS,
                verdict="max_by(struct(n, ece, brier, status), state IS NULL)",
                stored_state="max(state)",
                decided_in="max(decided_in)",
            )
            states_df = gate.gate_states(weekly_df.select("*", "verdict.*"))
            return derive(
                states_df,
                decided_in=f"IF(state = stored_state, decided_in, {batch_id})",
            )

        decisions_df = self._states.merge(forecasts_df, recompute_states).filter(
            f"decided_in = {batch_id}"
        )
        audit_log = AuditLog(self.spark, self.workspace.audit)
        audit_log.record(
            gate.audit_entries(decisions_df), run_id=f"gate-stream-{batch_id}"
        )


@dataclass(frozen=True)
class RollingCalibrationMonitor(StreamMonitor):
    """Track calibration error and Brier score over the latest forecasts per model and league.

    Only the last two windows are stored. A duplicate either matches a stored row or is too old to
    affect the result, so this monitor does not need to track previously seen IDs.
    """

    size: int = gate.ROLLING_WINDOW

    def start(self, stream_df: DataFrame) -> StreamingQuery:
        """Start monitoring a stream of forecasts."""
        return self._for_each_batch(
            filter_settled(stream_df), "rolling_calibration", self._advance
        )

    def result(self) -> DataFrame:
        """Return one row per model and league with a full window."""
        return self._windows.read()

    @property
    def _latest(self) -> PartitionedTable:
        schema = {
            KEY: "bigint",
            **_GATE_KEY_SCHEMA,
            "kickoff_utc": "timestamp_ntz",
            "squared_error": "double",
            "bin_no": "int",
            "gap": "double",
            "age": "int",
        }
        return self._table("latest_forecasts", schema, gate.GATED, bucket_by=gate.GATED)

    @property
    def _windows(self) -> PartitionedTable:
        schema = {
            **_GATE_KEY_SCHEMA,
            "last_match_id": "bigint",
            "ece": "double",
            "brier": "double",
            "ece_rising": "boolean",
            "brier_rising": "boolean",
        }
        return self._table(
            "rolling_calibration", schema, gate.GATED, bucket_by=gate.GATED
        )

    def _advance(self, forecasts_df: DataFrame, batch_id: int) -> None:
        def merge_latest_events(existing_df: DataFrame) -> DataFrame:
            events_df = existing_df.drop("age").unionByName(
                gate.calibration_events(forecasts_df)
            )
            return gate.latest_events(events_df.distinct(), self.size)

        latest_df = self._latest.merge(forecasts_df, merge_latest_events)
        self._windows.upsert(
            gate.latest_calibration(latest_df, self.size), keys=latest_df
        )
