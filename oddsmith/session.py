"""Spark session setup and concurrent execution of independent actions."""

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Target number of rows per task for sorts, joins and deduplication.
TASK_ROWS = 250_000

BATCH_DEFAULTS = {
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, so wide stages run faster when split.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Use RocksDB because keyed state, such as per-feed state, may be too large for the JVM heap.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_APPLICATION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Avoid the TCP delayed-ACK latency that every short Python task would otherwise incur.
    "spark.python.unix.domain.socket.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("oddsmith")
    if master:
        builder = builder.master(master)
    spark = builder.config(
        map={**_APPLICATION_SETTINGS, **(settings or {})}
    ).getOrCreate()
    apply_defaults(spark, BATCH_DEFAULTS)
    return spark


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply default config values without overriding options already set on the session."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Estimate the partition count needed to sort or join ``n_rows`` rows with bounded task size.

    Spark sizes tasks by compressed bytes and never exceeds the initial shuffle partition count.
    """
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / TASK_ROWS))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int = 8
) -> list[Any]:
    """Run independent Spark actions, up to ``at_once`` at a time, and return results in order.

    The actions inherit the caller's job group and scheduler pool. All of them finish before the
    first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
