"""Read and write Parquet tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from oddsmith.errors import SPARK_ERRORS, MissingInputError
from oddsmith.functions.sql import column_list
from oddsmith.session import get_shuffle_partitions
from oddsmith.sources.filesystem import path_exists, replacing


def read_parquet(
    spark: SparkSession, path: str, require: Sequence[str] = ()
) -> DataFrame:
    """Read a Parquet table, raising if it is missing, unreadable or lacks a required column."""
    if not path_exists(spark, path):
        raise MissingInputError(f"there is no table at {path}")
    try:
        df = spark.read.parquet(path)
    except SPARK_ERRORS as error:
        raise MissingInputError(f"the table at {path} is unreadable") from error
    if missing_columns := [name for name in require if name not in df.columns]:
        raise MissingInputError(
            f"the table at {path} lacks {', '.join(missing_columns)}"
        )
    return df


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to ``path``, replacing any existing content, and read it back.

    ``df`` may read from ``path``. No data is lost if the write is interrupted.
    """
    with replacing(df.sparkSession, path) as staging_path:
        _repartition_for_write(df, partition_by).write.parquet(
            staging_path, partitionBy=list(partition_by) or None
        )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rewrite_parquet(
    spark: SparkSession, path: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to a Parquet table and replace the table with the result."""
    return write_parquet(transform(read_parquet(spark, path)), path)


def write_periods(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write ``df`` to a partitioned table, overwriting only the partitions present in ``df``."""
    writer = _repartition_for_write(df, partition_by).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))


def append_periods(df: DataFrame, path: str, *partition_by: str) -> None:
    """Append ``df`` to a partitioned table."""
    _repartition_for_write(df, partition_by).write.parquet(
        path, mode="append", partitionBy=list(partition_by)
    )


def _repartition_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Balance write tasks so small partitions get one file and large partitions get several."""
    if not partition_by:
        return df
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return df.repartitionByRange(
        num_partitions, *partition_by, expr(f"xxhash64({column_list(df.columns)})")
    )
