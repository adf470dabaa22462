"""Base class for streaming monitors: query startup, checkpoint recovery and table storage."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from oddsmith.operators.frames import create_local_df
from oddsmith.schema import Schema
from oddsmith.session import STREAM_DEFAULTS, apply_defaults
from oddsmith.sources.partitioned import BUCKETS, PartitionedTable
from oddsmith.sources.scratch import ScratchSpace
from oddsmith.sources.workspace import Workspace


@dataclass(frozen=True)
class StreamMonitor(ABC):
    """Incrementally update workspace tables from a stream.

    ``every`` is the trigger interval. If it is unset, the monitor processes all available data
    and then stops.

    Processed records are stored in a table partitioned by event time, not in the streaming state
    store. As a result, duplicates are removed after any delay, late data is never dropped, and a
    micro-batch reads only the affected partitions. Increase ``buckets`` before the first run if a
    time partition or table is expected to be large.
    """

    workspace: Workspace
    every: timedelta | None = field(default=None, kw_only=True)
    buckets: int = field(default=BUCKETS, kw_only=True)

    @property
    def spark(self) -> SparkSession:
        """The workspace's Spark session."""
        return self.workspace.spark

    @abstractmethod
    def start(self, stream: DataFrame) -> StreamingQuery:
        """Start the query from the last checkpoint, or from the beginning if there is none."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last completed micro-batch."""

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop the query and return the result."""
        query = self.start(stream)
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return self.result()

    def _table(
        self,
        name: str,
        schema: Schema,
        key_cols: Sequence[str],
        partition_col: str | None = None,
        bucket_by: Sequence[str] = (),
    ) -> PartitionedTable:
        path = self.workspace.table(name)
        return PartitionedTable(
            self.spark, path, schema, key_cols, partition_col, bucket_by, self.buckets
        )

    def _for_each_batch(
        self,
        stream: DataFrame,
        checkpoint_name: str,
        handler: Callable[[DataFrame, int], object],
    ) -> StreamingQuery:
        """Start a query that materializes each micro-batch's new or updated rows for ``handler``.

        ``handler`` must be idempotent.
        """
        apply_defaults(self.spark, STREAM_DEFAULTS)
        # Adaptive query execution (AQE) is disabled in a stateful query's session. A union with an
        # empty DataFrame moves the batch to the workspace's session, where AQE handles join skew.
        empty_df = create_local_df(self.spark, [], dict(stream.dtypes))

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with ScratchSpace(self.spark) as scratch:
                handler(scratch.table(empty_df.union(batch_df)), batch_id)

        trigger_options = (
            {"processingTime": _format_duration(self.every)}
            if self.every
            else {"availableNow": True}
        )
        return (
            stream.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", self.workspace.progress(checkpoint_name))
            .trigger(**trigger_options)
            .start()
        )


def _format_duration(duration: timedelta) -> str:
    return f"{duration // timedelta(milliseconds=1)} milliseconds"
