"""Queries that build, repair, profile and validate the feature table."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from oddsmith.functions.sql import literal
from oddsmith.functions.times import parse_timestamp
from oddsmith.jobs import features as jobs
from oddsmith.operators import diagnostics, form, profiling, splits
from oddsmith.operators.fixtures import dated
from oddsmith.operators.frames import conform_to_schema, project
from oddsmith.operators.labels import filter_labeled
from oddsmith.plans.inputs import (
    TRAINING_END,
    load_features,
    create_csv_workspace,
    create_feature_workspace,
)
from oddsmith.schema import (
    FEATURE_TABLE_SCHEMA,
    KEY,
    MEASURE_COLUMNS,
    MODEL_FEATURES,
    REPAIRED_FEATURE_TABLE_SCHEMA,
    SCORE_COLUMNS,
)
from oddsmith.sources.catalog import read_table
from oddsmith.sources.parquet import read_parquet, write_parquet
from oddsmith.sources.scratch import checkpoint
from oddsmith.sources.workspace import Workspace


def build_features(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Join CSV copies of the six match sources, add inverse odds and write the feature table."""
    ws = create_csv_workspace(spark, data_dir, workspace)
    jobs.build_feature_table(ws)
    return conform_to_schema(read_parquet(spark, ws.features), FEATURE_TABLE_SCHEMA)


def xg_preflight(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Check whether the xG columns are complete enough for training, overall and per league."""
    return jobs.preflight(create_feature_workspace(spark, data_dir, workspace))


def repair_features(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Normalize labels, impute missing values with exact medians and overwrite the feature table."""
    ws = create_feature_workspace(spark, data_dir, workspace)
    jobs.repair_feature_table(ws)
    return conform_to_schema(
        read_parquet(spark, ws.features), REPAIRED_FEATURE_TABLE_SCHEMA
    )


def label_report(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Count raw label values and list the first few unlabeled match IDs."""
    return jobs.report_labels(create_feature_workspace(spark, data_dir, workspace))


def approx_median_impute(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Impute missing values with approximate medians in two scans and report the fill values."""
    return jobs.impute_approximately(
        load_features(spark, data_dir), Workspace.at(spark, workspace)
    )


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column and league."""
    return profiling.missing_profile(load_features(spark, data_dir), by=["league"])


def screen_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which features are eligible for the strict and baseline trainers in each league."""
    return profiling.screen_features(
        load_features(spark, data_dir), MODEL_FEATURES, by=["league"]
    )


def approx_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts and quantiles per measure column and league."""
    return profiling.sketch_features(
        load_features(spark, data_dir), MEASURE_COLUMNS, by=["league"]
    )


def standardize_features(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Standardize measure columns using only statistics from matches before `training_end`."""
    is_training = f"coalesce({parse_timestamp('fixture_date_utc')} < {literal(training_end)}, false)"
    features_df = project(
        load_features(spark, data_dir), KEY, *MEASURE_COLUMNS, is_training=is_training
    )
    scales = splits.fit_scales(features_df.filter("is_training"), MEASURE_COLUMNS)
    return splits.standardize(features_df, scales).select(
        KEY, "is_training", *MEASURE_COLUMNS
    )


def team_form_features(
    spark: SparkSession, data_dir: str, span: timedelta = form.FORM_WINDOW
) -> DataFrame:
    """Aggregate each team's results and expected goals over a lookback window before each match."""
    fixtures_df, xg_df = (
        read_table(spark, data_dir, name) for name in ("fixtures", "xg_stats")
    )
    return form.compute_team_form(form.explode_match_sides(fixtures_df, xg_df), span)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between measure columns to identify redundant features."""
    return diagnostics.feature_correlations(
        load_features(spark, data_dir), MEASURE_COLUMNS
    )


def leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag numeric columns whose correlation with the outcome suggests target leakage."""
    labeled_df = filter_labeled(load_features(spark, data_dir))
    return diagnostics.leakage_report(labeled_df, (*MEASURE_COLUMNS, *SCORE_COLUMNS))


def outlier_report(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Count outliers beyond each league's IQR fences and write the values with their match IDs."""
    features_df = checkpoint(
        load_features(spark, data_dir).select(KEY, "league", *MEASURE_COLUMNS)
    )
    fences_df = checkpoint(
        diagnostics.quartile_fences(features_df, MEASURE_COLUMNS, by=["league"])
    )
    outliers_df = diagnostics.outlying_values(
        features_df, fences_df, MEASURE_COLUMNS, by=["league"], keep=[KEY]
    )
    saved_df = write_parquet(
        outliers_df, Workspace.at(spark, workspace).report("outliers")
    )
    return diagnostics.count_outliers(fences_df, saved_df, by=["league"])


def feature_drift_psi(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Compute each measure's weekly population stability index against the training period."""
    features_df = checkpoint(
        dated(load_features(spark, data_dir)).select("kickoff_utc", *MEASURE_COLUMNS)
    )
    return diagnostics.weekly_psi(features_df, MEASURE_COLUMNS, training_end)
