"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

import re
import tempfile
import uuid
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from oddsmith.sources.filesystem import FileSystem


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory from ``spark.checkpoint.dir`` or the Spark context.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="oddsmith-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the Spark context's checkpoint directory if it is not already set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage and truncate its lineage."""
    enable_checkpoints(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet so later joins have accurate size statistics."""
    return _write_and_reload(df, new_temp_path(df.sparkSession, "table"))


class ScratchSpace(ExitStack):
    """A temporary directory for a job's intermediate tables, deleted when the ``with`` block exits.

    Use :func:`materialize` for results that must outlive the block.
    """

    def __init__(self, spark: SparkSession) -> None:
        super().__init__()
        checkpoint_dir = get_checkpoint_dir(spark)
        self._folder = self.enter_context(
            FileSystem(spark, checkpoint_dir).temporary_folder(checkpoint_dir)
        )

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in the scratch directory; see :func:`materialize`."""
        return _write_and_reload(df, f"{self._folder}/{uuid.uuid4().hex}")


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
