"""Training data cached as blocks of NumPy arrays for iterative model fitting."""

import math
import pickle
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from functools import partial
from itertools import islice
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from oddsmith.sources.scratch import enable_checkpoints

# A columnar batch of rows. Array columns are stored as matrices and nulls as NaN.
Block = dict[str, np.ndarray]
# Selects the rows of a block that are used to fit one model.
Selector = Callable[[Block], np.ndarray | slice]

MIN_PARTITION_ROWS = 2_000
MAX_PARTITION_ROWS = 500_000
_MERGE_FAN_IN = 32
_UPDATES_PER_CHECKPOINT = 20
# Blocks are already serialized. A serialized storage level would decompress them on every pass.
_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER
# Spark transfers many small records to Python several times faster than a few large ones.
_PIECE_BYTES = 2**18


class BlockDataset(Protocol):
    """A dataset that supports block-wise aggregation and transformation."""

    def reduce(
        self, map_func: Callable[[Block], Sequence], merge_func: Callable = np.add
    ) -> list:
        """Apply ``map_func`` to every block and merge the resulting lists element-wise."""

    def update(self, transform: Callable[[Block], Block]) -> None:
        """Replace every block with the result of ``transform``."""


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to a vector, or to a matrix if it holds equal-length arrays."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_list(column.type):
        return to_numpy(column.flatten()).reshape(len(column), -1)
    return column.to_numpy(zero_copy_only=False)


def to_arrow(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_block(batch: pa.RecordBatch | pa.Table) -> Block:
    """Convert an Arrow record batch or table to a block."""
    return {name: to_numpy(batch[name]) for name in batch.schema.names}


def every_row(block: Block) -> slice:
    """Select all rows of a block."""
    return slice(None)


def isin_selector(column: str, values: Collection[int]) -> Selector:
    """Return a selector for the rows whose ``column`` is in ``values``."""
    return partial(_is_in, column, np.array(sorted(values)))


def _is_in(column: str, values: np.ndarray, block: Block) -> np.ndarray:
    return np.isin(block[column], values)


class SingleBlockDataset:
    """A single in-memory block, already known to be small enough for one task."""

    def __init__(self, block: Block) -> None:
        self.block = block

    def reduce(
        self, map_func: Callable[[Block], Sequence], merge_func: Callable = np.add
    ) -> list:
        """Apply ``map_func`` to the block; there is nothing to merge."""
        return list(map_func(self.block))

    def update(self, transform: Callable[[Block], Block]) -> None:
        """Replace the block with the result of ``transform``."""
        self.block = transform(self.block)


def choose_partition_count(df: DataFrame, n_rows: int) -> int:
    """Return the number of partitions to use for numerical work on ``n_rows`` rows.

    Spark sizes partitions by bytes, which leaves cores idle when per-row work is CPU-intensive.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    parallelism = min(cores, math.ceil(n_rows / MIN_PARTITION_ROWS))
    return max(2, parallelism, math.ceil(n_rows / MAX_PARTITION_ROWS))


def _pack_blocks(
    block_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batches = iter(batches)
    for batch in batches:
        parts = [batch]
        while (
            sum(map(len, parts)) < block_rows
            and (next_batch := next(batches, None)) is not None
        ):
            parts.append(next_batch)
        yield pa.record_batch(
            {"block": [pickle.dumps(to_block(pa.Table.from_batches(parts)))]}
        )


def _serialize_block(block: Block) -> Iterator[tuple | bytes]:
    """Serialize a block as small records: a header followed by chunks of its array buffers."""
    buffers: list[pickle.PickleBuffer] = []
    header = pickle.dumps(block, protocol=5, buffer_callback=buffers.append)
    chunk_offsets = [range(0, len(buffer.raw()), _PIECE_BYTES) for buffer in buffers]
    yield header, list(map(len, chunk_offsets))
    for buffer, offsets in zip(buffers, chunk_offsets):
        yield from (
            bytes(buffer.raw()[start : start + _PIECE_BYTES]) for start in offsets
        )


def _deserialize_blocks(pieces: Iterable[tuple | bytes]) -> Iterator[Block]:
    pieces = iter(pieces)
    for header, counts in pieces:
        yield pickle.loads(
            header, buffers=[bytearray().join(islice(pieces, n)) for n in counts]
        )


class Blocks:
    """Context manager that caches a non-empty DataFrame as evenly partitioned blocks.

    Uses an RDD because a pass runs dozens of times and does not benefit from the query planner.
    Blocks spill to disk and are recomputed from the source or last checkpoint after executor loss.
    A block is one Arrow batch, or as many from its partition as needed to reach ``block_rows``.
    """

    def __init__(self, df: DataFrame, n_rows: int, block_rows: int = 1) -> None:
        enable_checkpoints(df.sparkSession)
        cores = df.sparkSession.sparkContext.defaultParallelism
        n_partitions = choose_partition_count(df, n_rows)
        if n_partitions > cores:
            # Every pass waits for its last wave of tasks, so that wave should use all cores too.
            n_partitions = math.ceil(n_partitions / cores) * cores
        packed_df = df.repartition(n_partitions).mapInArrow(
            partial(_pack_blocks, block_rows), "block binary"
        )
        self._depth = math.ceil(math.log(n_partitions, _MERGE_FAN_IN))
        self._superseded, self._n_updates = [], 0
        self._pieces = packed_df.rdd.flatMap(
            lambda row: _serialize_block(pickle.loads(row.block))
        )
        self._pieces.persist(_STORAGE)

    def __enter__(self) -> "Blocks":
        return self

    def __exit__(self, *exc_info: Any) -> None:
        self._superseded.append(self._pieces)
        self._release()

    def reduce(
        self, map_func: Callable[[Block], Sequence], merge_func: Callable = np.add
    ) -> list:
        """Apply ``map_func`` to every block in one pass and tree-reduce the results."""
        merged = (
            self._pieces.mapPartitions(_deserialize_blocks)
            .map(map_func)
            .treeReduce(
                lambda left, right: list(map(merge_func, left, right)), self._depth
            )
        )
        self._release()
        return list(merged)

    def update(self, transform: Callable[[Block], Block]) -> None:
        """Lazily transform every block; the next pass computes and caches the result."""
        self._superseded.append(self._pieces)
        transformed_rdd = self._pieces.mapPartitions(_deserialize_blocks).map(transform)
        self._pieces = transformed_rdd.flatMap(_serialize_block).persist(_STORAGE)
        self._n_updates += 1
        if self._n_updates % _UPDATES_PER_CHECKPOINT == 0:
            self._pieces.checkpoint()

    def _release(self) -> None:
        while self._superseded:
            self._superseded.pop().unpersist()
