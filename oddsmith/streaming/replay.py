"""Read a stored table as a stream, to backfill a monitor or ingest new files from a directory."""

import math

from pyspark.sql import DataFrame

from oddsmith.functions.sql import literal
from oddsmith.functions.times import epoch_micros
from oddsmith.operators.frames import aggregate, derive
from oddsmith.schema import TABLES, to_ddl
from oddsmith.sources.catalog import read_table, table_path
from oddsmith.sources.filesystem import FileSystem, path_exists, replacing
from oddsmith.sources.parquet import write_parquet
from oddsmith.sources.workspace import Workspace

MAX_BATCH_BYTES = 8 * 2**30
_FILES_PER_BATCH = 4


def replay_table(
    workspace: Workspace, data_dir: str, name: str, n_batches: int = 3
) -> DataFrame:
    """Stream an input table, splitting its existing rows into about ``n_batches`` micro-batches.

    The file source consumes whole files. A directory is read in place, including any files added
    later. A single file is first split into several files in the workspace; this happens only
    once and preserves row order. Large tables use more batches to limit each to about
    ``MAX_BATCH_BYTES``.
    """
    spark = workspace.spark
    path = table_path(data_dir, name)
    df = read_table(spark, data_dir, name)
    fs = FileSystem(spark, path)
    n_batches = max(n_batches, math.ceil(fs.size(path) / MAX_BATCH_BYTES))
    if fs.is_file(path):
        path = workspace.table(f"replayed_{name}")
        files_per_batch = _FILES_PER_BATCH
        if not path_exists(spark, f"{path}/_SUCCESS"):
            rows_per_file = math.ceil(df.count() / (n_batches * files_per_batch))
            with replacing(spark, path) as target_path:
                df.write.option("maxRecordsPerFile", rows_per_file).parquet(target_path)
    else:
        files_per_batch = max(1, math.ceil(len(df.inputFiles()) / n_batches))
    reader = spark.readStream.schema(to_ddl(TABLES[name]))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


class OrderedReplay:
    """Replay an input table as a ``stream`` whose rows arrive in ``time_col`` order.

    Spark reads files in modification time order, which parallel write tasks do not preserve. The
    table is therefore split once into about ``n_batches`` equally sized time partitions, or more
    for a large table. Each partition is then moved as a whole into the stream's input directory,
    and an interrupted replay resumes where it left off.
    """

    def __init__(
        self,
        workspace: Workspace,
        data_dir: str,
        name: str,
        time_col: str,
        n_batches: int = 3,
    ) -> None:
        spark = workspace.spark
        source_path = table_path(data_dir, name)
        self._waiting = workspace.table(f"waiting_{name}")
        self._arrived = workspace.table(f"arrived_{name}")
        self._files = FileSystem(spark, self._arrived)
        if not path_exists(spark, self._waiting):
            min_batches = math.ceil(
                FileSystem(spark, source_path).size(source_path) / MAX_BATCH_BYTES
            )
            staged_df = _add_period_column(
                read_table(spark, data_dir, name), time_col, max(n_batches, min_batches)
            )
            write_parquet(staged_df, self._waiting, ["period"])
        self._files.make_folder(self._arrived)
        reader = spark.readStream.schema(to_ddl(TABLES[name]))
        self.stream = reader.parquet(self._arrived, recursiveFileLookup=True)

    def release(self) -> bool:
        """Move the next staged partition into the input directory. Return False if none remain."""
        partitions = [
            name for name in self._files.children(self._waiting) if "period=" in name
        ]
        if partitions:
            self._files.move(
                f"{self._waiting}/{partitions[0]}", f"{self._arrived}/{partitions[0]}"
            )
        return bool(partitions)


def _add_period_column(df: DataFrame, time_col: str, n_periods: int) -> DataFrame:
    micros = epoch_micros(time_col)
    quantiles = literal([(i + 1) / n_periods for i in range(n_periods)])
    (upper_bounds,) = aggregate(
        df, [], ends=f"percentile_approx({micros}, {quantiles})"
    ).first()
    period_index = (
        f"size(filter({literal(upper_bounds or [0])}, cut -> cut < {micros}))"
    )
    return derive(df, period=f"format_string('%09d', {period_index})")
