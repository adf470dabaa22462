"""Operational reporting queries: the weekly status report and the kill switch log."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from oddsmith import __version__
from oddsmith.functions.sql import literal
from oddsmith.functions.times import WEEK
from oddsmith.jobs import status_report
from oddsmith.operators import gate, heartbeats, risk, stops
from oddsmith.plans.inputs import AS_OF, TRAINING_END
from oddsmith.settings import HEARTBEAT_TIMEOUT, CalibrationThresholds, RiskLimits
from oddsmith.sources.audit import new_run_id, revise_log
from oddsmith.sources.catalog import read_table
from oddsmith.sources.scratch import checkpoint
from oddsmith.sources.workspace import Workspace


def weekly_status_report(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    week: datetime = AS_OF - WEEK,
    training_end: datetime = TRAINING_END,
    model_version: str = __version__,
) -> DataFrame:
    """Report a week's data, features, model performance, calibration, anomalies and risk."""
    tables = {name: read_table(spark, data_dir, name) for name in status_report.INPUTS}
    report_workspace = Workspace.at(spark, workspace)
    return status_report.write_status_report(
        tables, report_workspace, week, training_end, model_version
    )


def kill_switch_log(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    model: str = "gbm_cal",
    as_of: datetime = AS_OF,
    risk_limits: RiskLimits = RiskLimits(),
    gate_limits: CalibrationThresholds = CalibrationThresholds(),
    timeout_seconds: float = HEARTBEAT_TIMEOUT.total_seconds(),
    run_id: str | None = None,
) -> DataFrame:
    """Log drawdown, calibration and heartbeat stops, with totals for bets placed during each."""
    positions_df = read_table(spark, data_dir, "bet_positions")
    forecasts_df = read_table(spark, data_dir, "forecasts").filter(
        f"model_name = {literal(model)}"
    )
    states_df = gate.gate_states(
        gate.calibration_gate(gate.settled_once(forecasts_df), gate_limits)
    )
    timeout = timedelta(seconds=timeout_seconds)
    gaps_df = heartbeats.heartbeat_gaps(
        read_table(spark, data_dir, "heartbeats"), as_of, timeout
    )
    stops_df = (
        stops.drawdown_stops(
            risk.daily_drawdown(risk.settlements(positions_df), risk_limits)
        )
        .union(stops.calibration_stops(states_df))
        .union(stops.heartbeat_stops(gaps_df, timeout))
    )
    log_df = checkpoint(
        stops.with_stop_violations(stops_df, positions_df, forecasts_df)
    )
    path = Workspace.at(spark, workspace).table("kill_switch_log")
    revise_log(log_df, path, stops.STOP, run_id or new_run_id())
    return log_df
