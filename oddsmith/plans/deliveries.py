"""Queries that validate and ingest the raw files delivered by collectors."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from oddsmith.functions.sql import literal
from oddsmith.functions.times import start_of_week
from oddsmith.jobs import deliveries as jobs
from oddsmith.jobs.refresh import CurrentFeatures, CurrentOdds
from oddsmith.operators import deliveries
from oddsmith.operators.fixtures import dated
from oddsmith.operators.frames import aggregate, project
from oddsmith.settings import CardRules, DataQualityThresholds
from oddsmith.sources.audit import new_run_id
from oddsmith.sources.catalog import read_table
from oddsmith.sources.workspace import Workspace


def verify_raw_files(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    warn_pct: float = 10.0,
) -> DataFrame:
    """Report whether each delivered CSV file is readable, along with its size and completeness."""
    files = read_table(spark, data_dir, "raw_files")
    return jobs.verify_deliveries(files, Workspace.at(spark, workspace), warn_pct).drop(
        "error"
    )


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV file. Missing-value markers never force a string type."""
    return deliveries.infer_file_schemas(read_table(spark, data_dir, "raw_files"))


def load_sources(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Load each drop's six sources and report their status and shape.

    The result also indicates whether a feature table can be built from them.
    """
    return jobs.load_drops(
        read_table(spark, data_dir, "raw_files"), Workspace.at(spark, workspace)
    )


def ingest_fixture_files(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Ingest all fixture files into one typed table, regardless of their column order."""
    files = read_table(spark, data_dir, "raw_files")
    return jobs.ingest_source(files, Workspace.at(spark, workspace), "fixtures")


def merge_odds_deliveries(
    spark: SparkSession, data_dir: str, workspace: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge overlapping odds files, batched by delivery time, into one current row per match."""
    files = read_table(spark, data_dir, "raw_files").filter("file_name = 'odds.csv'")
    current_odds = CurrentOdds(Workspace.at(spark, workspace))
    for batch in _batch_by_delivery_time(files, batches):
        current_odds.merge(batch)
    return current_odds.read()


def daily_feature_refresh(
    spark: SparkSession, data_dir: str, workspace: str | None = None, runs: int = 3
) -> DataFrame:
    """Incrementally refresh the feature table from all six sources, batched by delivery time."""
    current_features = CurrentFeatures(Workspace.at(spark, workspace))
    for batch in _batch_by_delivery_time(
        read_table(spark, data_dir, "raw_files"), runs
    ):
        current_features.refresh(batch)
    return current_features.read()


def _batch_by_delivery_time(files: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Yield batches of files covering equal intervals of delivery time.

    Adjacent batches overlap at their boundary, but each file is applied only once downstream.
    """
    min_ts, max_ts = aggregate(
        files, [], first="min(delivered_at)", last="max(delivered_at)"
    ).first()
    if min_ts is not None:
        boundaries = [
            min_ts + (max_ts - min_ts) * i / batches for i in range(batches + 1)
        ]
        for start, end in pairwise(boundaries):
            yield files.filter(
                f"delivered_at BETWEEN {literal(start)} AND {literal(end)}"
            )


def dataset_manifest(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    limits: DataQualityThresholds = DataQualityThresholds(),
) -> DataFrame:
    """Write a manifest of each source file's row count, age, header, missing values and issues."""
    files = read_table(spark, data_dir, "raw_files")
    return jobs.write_manifest(files, Workspace.at(spark, workspace), limits)


def data_gate(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    limits: DataQualityThresholds = DataQualityThresholds(),
    run_id: str | None = None,
) -> DataFrame:
    """Accept or reject each drop based on data quality checks.

    A rejection lists the sources that are absent, stale, incomplete or missing too many values.
    """
    files = read_table(spark, data_dir, "raw_files")
    return jobs.gate_drops(
        files, Workspace.at(spark, workspace), run_id or new_run_id(), limits
    )


def data_gate_rulings(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    on_failure: str = "THROTTLE",
    limits: DataQualityThresholds = DataQualityThresholds(),
    rules: CardRules = CardRules(),
    run_id: str | None = None,
) -> DataFrame:
    """Throttle or halt the cards of each league week whose latest drop fails the data gate."""
    files = read_table(spark, data_dir, "raw_files")
    matches = dated(read_table(spark, data_dir, "fixtures"))
    league_weeks = project(matches, "league", week_start=start_of_week("kickoff_utc"))
    decisions = deliveries.data_gate(files, limits)
    ws = Workspace.at(spark, workspace)
    run_id = run_id or new_run_id()
    return jobs.rule_on_weeks(
        league_weeks, files, decisions, ws, run_id, on_failure, rules
    )
