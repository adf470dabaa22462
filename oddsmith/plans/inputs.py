"""Shared query inputs: default season dates, feature table loaders and workspace setup."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from oddsmith.operators.cleaning import repair_features
from oddsmith.operators.features import build_features
from oddsmith.operators.frames import conform_to_schema
from oddsmith.schema import REPAIRED_FEATURE_TABLE_SCHEMA, SOURCES
from oddsmith.sources.catalog import read_source_tables
from oddsmith.sources.csv_files import write_sources
from oddsmith.sources.parquet import write_parquet
from oddsmith.sources.scratch import checkpoint
from oddsmith.sources.workspace import Workspace

# Defaults for the 2025/26 season. Independent of the system clock so that runs are reproducible.
VALIDATION_START = datetime(2025, 12, 8)
TRAINING_END = datetime(2025, 12, 29)
AS_OF = datetime(2026, 1, 19)
FOCUS_LEAGUE = "Veldmark Union"


def load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table as a lazy join of the sources, so queries read only what they use."""
    return build_features(read_source_tables(spark, data_dir))


def load_repaired_features(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load and repair the given feature columns; any dropped during repair are returned as null."""
    features_df = checkpoint(load_features(spark, data_dir).select(*columns))
    schema = {name: REPAIRED_FEATURE_TABLE_SCHEMA[name] for name in columns}
    return conform_to_schema(repair_features(features_df), schema)


def create_csv_workspace(
    spark: SparkSession, data_dir: str, root: str | None, *sources: str
) -> Workspace:
    """Create a workspace with CSV working copies of the given sources (all six by default)."""
    workspace = Workspace.at(spark, root)
    write_sources(
        spark, read_source_tables(spark, data_dir, sources or SOURCES), workspace.raw
    )
    return workspace


def create_feature_workspace(
    spark: SparkSession, data_dir: str, root: str | None
) -> Workspace:
    """Create a workspace with the feature table built directly from the source tables."""
    workspace = Workspace.at(spark, root)
    write_parquet(load_features(spark, data_dir), workspace.features)
    return workspace
