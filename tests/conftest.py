"""Shared fixtures for the Spark session and test data."""

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oddsmith.schema import TABLES, to_ddl
from oddsmith.session import build_session
from oddsmith.sources.workspace import Workspace
from oddsmith.streaming.monitor import StreamMonitor
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import create_duckdb_connection, make_input_table


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The suite runs thousands of tiny jobs, too short to benefit from the JVM's optimising JIT.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
            "-XX:+UseParallelGC -XX:+UseTransparentHugePages"
        ),
        # Use a zone with daylight saving to expose expressions that depend on the session time zone.
        "spark.sql.session.timeZone": "Australia/Sydney",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the medium-sized tables with edge-case rows appended."""
    data_dir = tmp_path_factory.mktemp("tables")
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(
            Path(os.environ["TEST_DATA_DIR"], "sf0.01", f"{name}.parquet")
        )
        combined_table = pa.concat_tables(
            [table, pa.Table.from_pylist(rows, table.schema)]
        )
        pq.write_table(combined_table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="session")
def database(data: str):
    return create_duckdb_connection(data)


@pytest.fixture
def folder_of(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., str]:
    """Return a function that writes input tables to a new directory. Omitted tables are empty."""

    def write_tables(**tables: Iterable[dict]) -> str:
        data_dir = tmp_path_factory.mktemp("rows")
        for name, schema in TABLES.items():
            arrow_schema = to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
            table = pa.Table.from_pylist(list(tables.get(name, [])), arrow_schema)
            pq.write_table(table, data_dir / f"{name}.parquet")
        return str(data_dir)

    return write_tables


@pytest.fixture
def workspace(spark: SparkSession, tmp_path: Path) -> Workspace:
    return Workspace.at(spark, str(tmp_path))


@pytest.fixture
def deliver(spark: SparkSession, tmp_path: Path) -> Callable[..., DataFrame]:
    """Return a function that appends rows to a streaming source and runs a monitor over them."""

    def append_and_process(
        monitor: StreamMonitor, name: str, rows: list[dict]
    ) -> DataFrame:
        input_dir = str(tmp_path / "arriving")
        if rows:
            make_input_table(spark, name, rows).coalesce(1).write.parquet(
                input_dir, mode="append"
            )
        return monitor.catch_up(
            spark.readStream.schema(to_ddl(TABLES[name])).parquet(input_dir)
        )

    return append_and_process


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so that Spark plans joins as it would for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def many_slices(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that even small groups span multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
