"""Match queries: source maintenance, data quality checks and train/test splits."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from oddsmith.jobs import maintenance
from oddsmith.operators import fixtures, labels, splits
from oddsmith.operators.frames import aggregate, conform_to_schema, derive
from oddsmith.operators.profiling import table_shapes
from oddsmith.plans.inputs import AS_OF, FOCUS_LEAGUE, create_csv_workspace
from oddsmith.schema import FEATURE_TABLE_SCHEMA, KEY, LABEL, ODDS_COLUMNS
from oddsmith.session import run_concurrently
from oddsmith.settings import SEED
from oddsmith.sources.catalog import read_source_tables, read_table
from oddsmith.sources.csv_files import read_csv_text

_TEAMS = ("home_team_id", "away_team_id")


def source_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and columns of each of the six match sources."""
    return table_shapes(read_source_tables(spark, data_dir))


def verify_source_folder(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    warn_pct: float = 10.0,
) -> DataFrame:
    """Report row counts and missing-value rates for CSV copies of the six match sources."""
    return maintenance.verify_sources(
        create_csv_workspace(spark, data_dir, workspace), warn_pct
    )


def trim_sources(
    spark: SparkSession, data_dir: str, workspace: str | None = None, cutoff: int = 1055
) -> DataFrame:
    """Trim working copies of fixtures and odds to a cutoff match ID and report row counts."""
    csv_workspace = create_csv_workspace(spark, data_dir, workspace, "fixtures", "odds")
    return maintenance.trim_sources(csv_workspace, cutoff)


def append_new_matches(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Assign IDs to new matches and append them to working copies of fixtures and odds."""
    csv_workspace = create_csv_workspace(spark, data_dir, workspace, "fixtures", "odds")
    appended_df = maintenance.append_matches(
        read_table(spark, data_dir, "new_matches"), csv_workspace
    )
    fixtures_count, odds_count = run_concurrently(
        spark,
        lambda: read_csv_text(spark, csv_workspace.source("fixtures")).count(),
        lambda: read_csv_text(spark, csv_workspace.source("odds")).count(),
    )
    output_cols = (
        KEY,
        *_TEAMS,
        "fixture_date_utc",
        LABEL,
        "league",
        "status",
        *ODDS_COLUMNS,
    )
    result_df = conform_to_schema(
        appended_df, {name: FEATURE_TABLE_SCHEMA[name] for name in output_cols}
    )
    return derive(
        result_df, fixtures_rows=f"{fixtures_count}L", odds_rows=f"{odds_count}L"
    )


def recent_window(
    spark: SparkSession,
    data_dir: str,
    league: str = FOCUS_LEAGUE,
    as_of: datetime = AS_OF,
    weeks: int = 3,
) -> DataFrame:
    """Return a league's matches in a run's lookback window, which ends at ``as_of``."""
    recent_df = fixtures.recent_window(
        read_table(spark, data_dir, "fixtures"), league, as_of, weeks
    )
    return recent_df.select(KEY, *_TEAMS, "kickoff_utc", LABEL, "status")


def wrong_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches with invalid or inconsistent scores and outcomes."""
    return fixtures.wrong_scores(read_table(spark, data_dir, "fixtures"))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a class index and a balanced class weight to each labeled row."""
    labeled_df = labels.filter_labeled(read_table(spark, data_dir, "fixtures"))
    return labels.attach_class_weights(labeled_df.select(KEY, "label"))


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = 0.333,
    folds: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Split labeled matches into a holdout set and training folds with exact stratification."""
    labeled_df = labels.filter_labeled(read_table(spark, data_dir, "fixtures"))
    matches_df = aggregate(
        labeled_df.filter(f"{KEY} IS NOT NULL"), [KEY], label="min(label)"
    )
    return splits.stratified_split(matches_df, [KEY], test_share, folds, seed).drop(
        "draw"
    )


def walk_forward_splits(
    spark: SparkSession, data_dir: str, train_weeks: int = 3
) -> DataFrame:
    """Build weekly walk-forward folds with train, validation and test sets in time order."""
    kickoffs_df = fixtures.kickoffs(read_table(spark, data_dir, "fixtures"))
    folds_df = splits.walk_forward_splits(kickoffs_df, train_weeks=train_weeks)
    return folds_df.select("test_week", KEY, "role", "kickoff_utc")
