"""Partitioned Parquet tables that are updated incrementally.

A run reads and writes only the partitions that its rows belong to; Spark prunes the rest.
Appending new keys and merging are idempotent, so an interrupted run can simply be retried. The
tables are plain Parquet, so any Parquet reader can open them. Each supports one writer at a time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from oddsmith.errors import JobError
from oddsmith.functions.sql import column_list, is_in
from oddsmith.operators.frames import (
    conform_to_schema,
    derive,
    join_null_safe,
    create_local_df,
    project,
)
from oddsmith.schema import Schema, to_ddl
from oddsmith.sources.filesystem import FileSystem
from oddsmith.sources.parquet import append_periods, write_periods

BUCKETS = 4


@dataclass(frozen=True)
class PartitionedTable:
    """A table keyed by ``key`` and partitioned by ``period`` and a hash bucket of ``bucket_by``.

    ``period`` names a date column. At least one of ``period`` and ``bucket_by`` is required, and
    rows with the same key must belong to the same partition. The number of ``buckets`` cannot
    change after the first write.
    """

    spark: SparkSession
    path: str
    layout: Schema
    key: Sequence[str]
    period: str | None = None
    bucket_by: Sequence[str] = ()
    buckets: int = BUCKETS

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if the table does not exist yet."""
        return self._read("true")

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the stored rows that match ``rows`` on all of its columns.

        ``rows`` must include the columns that determine the partition.
        """
        existing_df = self._read(self._touched_by(rows))
        return join_null_safe(
            existing_df, rows.distinct().hint("rebalance"), rows.columns, "semi"
        )

    def append_new(self, rows: DataFrame) -> DataFrame:
        """Append one row per new key and return the contents of the affected partitions.

        Deduplication is exact and covers the table's entire history.
        """
        partition_filter = self._touched_by(rows)
        self.append(self._unseen(rows, partition_filter))
        return self._read(partition_filter)

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return one row for each key that is not yet in the table."""
        return self._unseen(rows, self._touched_by(rows))

    def append(self, new_rows: DataFrame) -> None:
        """Append rows whose keys are known to be new. This is not idempotent."""
        append_periods(self._placed(new_rows), self.path, *self._partitions)

    def merge(
        self, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Rewrite the rows matching ``keys`` with ``transform`` and return the affected partitions.

        A key may have several rows and must retain at least one. Spark overwrites a partition with
        a non-atomic delete and rename, so the new data is staged first. If a run is interrupted
        mid-overwrite, the next merge recovers from the staged copy before doing anything else.
        """
        fs = FileSystem(self.spark, self.path)
        staging_root = f"{self.path}/_pending"
        for name in fs.children(staging_root):
            self._publish(fs, f"{staging_root}/{name}")

        partition_filter, keys = (
            self._touched_by(keys),
            keys.select(*self.key).distinct(),
        )
        existing_df = self._read(partition_filter)
        matched_df, unmatched_df = (
            join_null_safe(existing_df, keys, self.key, how) for how in ("semi", "anti")
        )
        merged_df = self._placed(transform(matched_df)).union(
            self._placed(unmatched_df)
        )
        with fs.temporary_folder(staging_root, keep_on_error=True) as staging_dir:
            merged_df.write.parquet(f"{staging_dir}/writing")
            fs.move(f"{staging_dir}/writing", f"{staging_dir}/ready")
            self._publish(fs, staging_dir)
        return self._read(partition_filter)

    def upsert(self, rows: DataFrame, keys: DataFrame | None = None) -> DataFrame:
        """Insert or replace rows by key. Pass ``keys`` to avoid recomputing ``rows``."""
        return self.merge(rows if keys is None else keys, lambda matched_df: rows)

    @property
    def _bucket(self) -> dict[str, str]:
        bucket_expr = (
            f"int(pmod(xxhash64({column_list(self.bucket_by)}), {self.buckets}))"
        )
        return {f"bucket_of_{self.buckets}": bucket_expr} if self.bucket_by else {}

    @property
    def _partitions(self) -> list[str]:
        return [self.period, *self._bucket] if self.period else [*self._bucket]

    @property
    def _stored_layout(self) -> Schema:
        return {**self.layout, **dict.fromkeys(self._bucket, "int")}

    def _placed(self, rows: DataFrame) -> DataFrame:
        return derive(conform_to_schema(rows, self.layout), **self._bucket)

    def _unseen(self, rows: DataFrame, partition_filter: str) -> DataFrame:
        deduped_df = conform_to_schema(rows, self.layout).dropDuplicates(list(self.key))
        return join_null_safe(
            deduped_df, self._read(partition_filter).select(*self.key), self.key, "anti"
        )

    def _touched_by(self, rows: DataFrame) -> str:
        """Build a SQL predicate that selects the partitions ``rows`` belong to.

        The number of partitions collected to the driver is bounded by the periods and buckets.
        """
        partition_expr = f"concat_ws('/', {column_list(self._partitions)})"
        partition_names = [
            row.name
            for row in project(self._placed(rows), name=partition_expr)
            .distinct()
            .collect()
        ]
        return is_in(partition_expr, partition_names) if partition_names else "false"

    def _read(self, partition_filter: str) -> DataFrame:
        if not FileSystem(self.spark, self.path).exists(self.path):
            return create_local_df(self.spark, [], self.layout)
        df = self.spark.read.schema(to_ddl(self._stored_layout)).parquet(self.path)
        if unexpected_columns := set(df.columns) - set(self._stored_layout):
            raise JobError(
                f"the table at {self.path} is partitioned by {', '.join(unexpected_columns)}"
            )
        return project(df.filter(partition_filter), *self.layout)

    def _publish(self, fs: FileSystem, staging_dir: str) -> None:
        if fs.exists(f"{staging_dir}/ready"):
            staged_df = self.spark.read.schema(to_ddl(self._stored_layout)).parquet(
                f"{staging_dir}/ready"
            )
            write_periods(staged_df, self.path, *self._partitions)
            fs.move(f"{staging_dir}/ready", f"{staging_dir}/published")
