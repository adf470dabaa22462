"""Catalog of input tables, each stored as ``<name>.parquet`` in a data directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from oddsmith.schema import SOURCE_TABLES, TABLES, to_ddl
from oddsmith.session import BATCH_DEFAULTS, apply_defaults


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid a schema inference job."""
    apply_defaults(spark, BATCH_DEFAULTS)
    return spark.read.schema(to_ddl(TABLES[name])).parquet(table_path(data_dir, name))


def read_source_tables(
    spark: SparkSession, data_dir: str, sources: Iterable[str] = SOURCE_TABLES
) -> dict[str, DataFrame]:
    """Read the tables for the given match sources, keyed by source name."""
    return {
        source: read_table(spark, data_dir, SOURCE_TABLES[source]) for source in sources
    }
