"""Queries that replay a stored table through a streaming monitor and return its output.

Rerunning a query in the same workspace resumes from its checkpoint.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from oddsmith.functions.sql import literal
from oddsmith.operators.forecasts import once, usable
from oddsmith.operators.gate import ROLLING_WINDOW
from oddsmith.plans.inputs import AS_OF
from oddsmith.settings import (
    HEARTBEAT_TIMEOUT,
    DataQualityThresholds,
    CalibrationThresholds,
    RiskLimits,
)
from oddsmith.sources.catalog import read_table
from oddsmith.sources.scratch import checkpoint
from oddsmith.sources.workspace import Workspace
from oddsmith.streaming.calibration import (
    CalibrationGateMonitor,
    RollingCalibrationMonitor,
)
from oddsmith.streaming.feeds import HeartbeatMonitor, SourceQualityMonitor
from oddsmith.streaming.monitor import StreamMonitor
from oddsmith.streaming.quotes import QuoteBoard, ValueAlerts
from oddsmith.streaming.replay import OrderedReplay, replay_table
from oddsmith.streaming.risk import DrawdownMonitor
from oddsmith.streaming.silence import FeedTimeoutMonitor


def _replay_into_monitor(
    monitor: StreamMonitor, data_dir: str, table: str
) -> DataFrame:
    return monitor.catch_up(replay_table(monitor.workspace, data_dir, table))


def stream_calibration_gate(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    limits: CalibrationThresholds = CalibrationThresholds(),
) -> DataFrame:
    """Update each model's weekly metrics and gate state as its forecasts settle."""
    return _replay_into_monitor(
        CalibrationGateMonitor(Workspace.at(spark, workspace), limits),
        data_dir,
        "forecasts",
    )


def stream_rolling_calibration(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    size: int = ROLLING_WINDOW,
) -> DataFrame:
    """Track each model's errors over a rolling window of forecasts and flag increases."""
    return _replay_into_monitor(
        RollingCalibrationMonitor(Workspace.at(spark, workspace), size),
        data_dir,
        "forecasts",
    )


def stream_quote_board(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Track each line's opening and latest odds, quarantining invalid quotes."""
    return _replay_into_monitor(
        QuoteBoard(Workspace.at(spark, workspace)), data_dir, "odds_quotes"
    )


def stream_value_alerts(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    model: str = "gbm_cal",
) -> DataFrame:
    """Emit one alert per pre-match quote with positive expected value under the model."""
    raw_df = read_table(spark, data_dir, "forecasts").filter(
        f"model_name = {literal(model)}"
    )
    forecasts_df = checkpoint(once(usable(raw_df), "kickoff_utc"))
    monitor = ValueAlerts(Workspace.at(spark, workspace), forecasts_df)
    return _replay_into_monitor(monitor, data_dir, "odds_quotes")


def stream_heartbeat_monitor(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Sessionize each feed's heartbeats and flag sessions that have timed out."""
    monitor = HeartbeatMonitor(Workspace.at(spark, workspace), as_of)
    return _replay_into_monitor(monitor, data_dir, "heartbeats")


def stream_silence_stops(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    as_of: datetime = AS_OF,
    timeout: timedelta = HEARTBEAT_TIMEOUT,
) -> DataFrame:
    """Mark a feed as stopped when no new heartbeat arrives within ``timeout``, until it resumes."""
    monitor = FeedTimeoutMonitor(Workspace.at(spark, workspace), as_of, timeout)
    replay = OrderedReplay(monitor.workspace, data_dir, "heartbeats", "received_at")
    while replay.release():
        monitor.catch_up(replay.stream)
    monitor.tick(as_of)
    return monitor.catch_up(replay.stream)


def stream_drawdown_stops(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    limits: RiskLimits = RiskLimits(),
) -> DataFrame:
    """Track drawdown stops by account and day as positions settle."""
    monitor = DrawdownMonitor(Workspace.at(spark, workspace), limits)
    return _replay_into_monitor(monitor, data_dir, "bet_positions")


def stream_source_quality(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    limits: DataQualityThresholds = DataQualityThresholds(),
) -> DataFrame:
    """Update each source's daily counts of files, records and quality issues as files arrive."""
    monitor = SourceQualityMonitor(Workspace.at(spark, workspace), limits)
    return _replay_into_monitor(monitor, data_dir, "raw_files")
