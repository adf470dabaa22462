"""Queries that calibrate production models and gate them on calibration quality."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from oddsmith.functions.probability import proba_column_names
from oddsmith.functions.sql import literal
from oddsmith.models import calibration
from oddsmith.operators import gate
from oddsmith.operators.forecasts import FORECAST_KEY, once, filter_settled, usable
from oddsmith.operators.frames import project
from oddsmith.plans.inputs import TRAINING_END
from oddsmith.settings import CalibrationThresholds
from oddsmith.sources.audit import AuditLog
from oddsmith.sources.catalog import read_table
from oddsmith.sources.parquet import write_parquet
from oddsmith.sources.scratch import checkpoint
from oddsmith.sources.workspace import Workspace


def _calibrate(
    spark: SparkSession, data_dir: str, root: str | None, method: str
) -> DataFrame:
    forecasts = checkpoint(
        once(usable(read_table(spark, data_dir, "forecasts")), "y_true")
    )
    fitted = calibration.fit_calibration(
        filter_settled(forecasts), method, by=["model_name"]
    )
    calibrators = write_parquet(
        fitted, Workspace.at(spark, root).table(f"{method}_maps")
    )
    aliases = dict(zip(proba_column_names(prefix="cal"), proba_column_names()))
    return project(
        calibration.apply_calibration(forecasts, calibrators, method),
        *FORECAST_KEY,
        **aliases,
    )


def calibrate_sigmoid(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Calibrate each model's probabilities by fitting one sigmoid per class."""
    return _calibrate(spark, data_dir, workspace, "sigmoid")


def calibrate_isotonic(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Calibrate each model's probabilities by fitting one isotonic regression per class."""
    return _calibrate(spark, data_dir, workspace, "isotonic")


def choose_calibrator(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Select each model's best calibration method, evaluated from ``training_end`` onwards."""
    raw_forecasts = read_table(spark, data_dir, "forecasts")
    forecasts = checkpoint(once(filter_settled(raw_forecasts), "kickoff_utc", "y_true"))
    is_train = f"kickoff_utc < {literal(training_end)}"
    return calibration.choose_calibrator(
        forecasts.filter(is_train), forecasts.filter(f"NOT {is_train}")
    )


def rolling_calibration(
    spark: SparkSession, data_dir: str, size: int = gate.ROLLING_WINDOW
) -> DataFrame:
    """Compute the rolling ECE and Brier score per model and league, and flag increases."""
    return gate.rolling_calibration(read_table(spark, data_dir, "forecasts"), size)


def calibration_gate(
    spark: SparkSession,
    data_dir: str,
    limits: CalibrationThresholds = CalibrationThresholds(),
) -> DataFrame:
    """Classify calibration as OK or DEGRADED for each model, league and week."""
    raw_forecasts = read_table(spark, data_dir, "forecasts")
    return gate.calibration_gate(gate.settled_once(raw_forecasts), limits)


def gate_states(
    spark: SparkSession,
    data_dir: str,
    limits: CalibrationThresholds = CalibrationThresholds(),
) -> DataFrame:
    """Return the weekly gate state (OK, THROTTLE or HALT) for each model and league."""
    states = gate.gate_states(calibration_gate(spark, data_dir, limits))
    return states.select(*gate.GATED, "week_start", "breach", "previous_state", "state")


def audit_gate_decisions(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    backfill_end: datetime = TRAINING_END,
) -> DataFrame:
    """Log every gate decision exactly once across a backfill, a catch-up run and its retry."""
    decisions = checkpoint(gate.audit_entries(gate_states(spark, data_dir)))
    backfill = decisions.filter(f"ts - INTERVAL 7 DAYS < {literal(backfill_end)}")
    audit_log = AuditLog(spark, Workspace.at(spark, workspace).audit)
    for run_id, entries in (
        ("run-1", backfill),
        ("run-2", decisions),
        ("run-2", decisions),
    ):
        audit_log.record(entries, run_id, once_per=("who", "what", "ref"))
    return audit_log.read().filter("what = 'calibration_gate'").drop("reason")
