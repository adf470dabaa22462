"""Streaming monitor for the daily drawdown stop."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from oddsmith.operators import risk
from oddsmith.operators.frames import derive
from oddsmith.operators.skew import skew_join
from oddsmith.settings import RiskLimits
from oddsmith.sources.partitioned import PartitionedTable
from oddsmith.streaming.monitor import StreamMonitor

_ACCOUNT_DAY_SCHEMA = {"account_id": "bigint", "risk_day": "date"}


@dataclass(frozen=True)
class DrawdownMonitor(StreamMonitor):
    """Track the account-days that trigger the drawdown stop.

    A late settlement can move or retract a stop, so every account-day affected by a micro-batch
    is recomputed from a persisted ledger. The ledger is a table rather than Spark per-key state
    because a single account-day may be too large for one task. It is partitioned by date, so a
    batch reads only the affected partitions regardless of the ledger's size.
    """

    limits: RiskLimits = RiskLimits()

    def start(self, stream: DataFrame) -> StreamingQuery:
        """Start the streaming query over positions, deduplicating settlements."""
        return self._for_each_batch(
            risk.settlements(stream), "drawdown_stops", self._settle
        )

    def result(self) -> DataFrame:
        """Return one row per stopped account-day, with the settlement that triggered the stop."""
        return self._days.read().filter("stopped_at IS NOT NULL")

    @property
    def _ledger(self) -> PartitionedTable:
        schema = {
            **_ACCOUNT_DAY_SCHEMA,
            "position_id": "bigint",
            "closed_at": "timestamp_ntz",
            "profit_cents": "bigint",
            "bankroll_cents": "bigint",
        }
        return self._table("settlements", schema, ["position_id"], "risk_day")

    @property
    def _days(self) -> PartitionedTable:
        schema = {
            **_ACCOUNT_DAY_SCHEMA,
            "position_id": "bigint",
            "stopped_at": "timestamp_ntz",
            "drawdown_cents": "bigint",
            "bankroll_cents": "bigint",
        }
        return self._table("drawdown_stops", schema, risk.ACCOUNT_DAY, "risk_day")

    def _settle(self, batch_df: DataFrame, batch_id: int) -> None:
        keys_df = batch_df.select(*risk.ACCOUNT_DAY).distinct()
        affected_df = skew_join(
            self._ledger.append_new(batch_df), keys_df, risk.ACCOUNT_DAY, "semi"
        )
        daily_df = derive(
            risk.daily_drawdown(affected_df, self.limits),
            position_id="stop_position_id",
            drawdown_cents="stop_drawdown_cents",
        )
        self._days.upsert(daily_df, keys=batch_df)
