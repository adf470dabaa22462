"""Queries that check positions against risk limits and data feeds for heartbeat timeouts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from oddsmith.operators import admission, heartbeats, risk
from oddsmith.plans.inputs import AS_OF
from oddsmith.settings import RiskLimits
from oddsmith.sources.catalog import read_table
from oddsmith.sources.parquet import write_periods
from oddsmith.sources.scratch import checkpoint
from oddsmith.sources.workspace import Workspace

_POSITION = ("position_id", "account_id")


def single_risk_cap(
    spark: SparkSession, data_dir: str, limits: RiskLimits = RiskLimits()
) -> DataFrame:
    """Flag stakes that exceed the per-bet bankroll cap and return the allowed stake."""
    capped_df = risk.single_risk_cap(
        read_table(spark, data_dir, "bet_positions"), limits
    )
    return capped_df.select(*_POSITION, "cap_cents", "allowed_cents", "breach")


def odds_slippage(
    spark: SparkSession, data_dir: str, limits: RiskLimits = RiskLimits()
) -> DataFrame:
    """Flag positions whose slippage from quoted to filled odds exceeds the limit."""
    slippage_df = risk.odds_slippage(
        read_table(spark, data_dir, "bet_positions"), limits
    )
    return slippage_df.select(*_POSITION, "slippage_bps", "breach")


def daily_drawdown(
    spark: SparkSession, data_dir: str, limits: RiskLimits = RiskLimits()
) -> DataFrame:
    """Return each account's maximum intraday drawdown and the time any stop was triggered."""
    settled_df = risk.settlements(read_table(spark, data_dir, "bet_positions"))
    return risk.daily_drawdown(settled_df, limits).drop(
        "stop_position_id", "stop_drawdown_cents"
    )


def concurrent_positions(
    spark: SparkSession, data_dir: str, limits: RiskLimits = RiskLimits()
) -> DataFrame:
    """Count an account's open positions each time it opens one, and flag limit breaches."""
    positions_df = read_table(spark, data_dir, "bet_positions")
    return risk.concurrent_positions(positions_df, limits).drop("opened_at")


def cluster_exposure(
    spark: SparkSession, data_dir: str, limits: RiskLimits = RiskLimits()
) -> DataFrame:
    """Flag clusters of correlated bets exceeding the allowed share of an account's daily stake."""
    return risk.cluster_exposure(read_table(spark, data_dir, "bet_positions"), limits)


def enforce_position_limit(
    spark: SparkSession, data_dir: str, limits: RiskLimits = RiskLimits()
) -> DataFrame:
    """Simulate the open position limit and report which positions would have been accepted."""
    return admission.enforce_position_limit(
        read_table(spark, data_dir, "bet_positions"), limits
    )


def daily_risk_report(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    limits: RiskLimits = RiskLimits(),
) -> DataFrame:
    """Summarize all five risk checks by account and day, and write the report partitioned by day."""
    positions_df = read_table(spark, data_dir, "bet_positions")
    report_df = checkpoint(risk.daily_risk_report(positions_df, limits))
    write_periods(report_df, Workspace.at(spark, workspace).report("risk"), "risk_day")
    return report_df


def heartbeat_gaps(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each feed's heartbeat gaps longer than one minute, including ongoing gaps."""
    return heartbeats.heartbeat_gaps(read_table(spark, data_dir, "heartbeats"), as_of)
