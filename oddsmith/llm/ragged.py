"""Ragged arrays: variable-length lists stored as one flat array plus start offsets."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tasks process this much text at a time, which bounds array sizes and improves cache locality.
CHUNK_BYTES = 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    non_empty = np.diff(offsets) > 0
    non_empty_sums = np.add.reduceat(values, offsets[:-1][non_empty])
    sums = np.zeros(len(non_empty), non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums


def time_major_layout(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's index in a time-major layout, and the offsets of the time steps.

    Step ``i`` holds the ``i``-th element of every list that has one, longest list first, so the
    lists in each step are a prefix of those in the previous step.
    """
    rank = np.empty(len(lengths), np.int64)
    rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
    step_indices = concat_ranges(0, lengths)
    step_offsets = lengths_to_offsets(np.bincount(step_indices))
    return step_offsets[step_indices] + np.repeat(rank, lengths), step_offsets


def to_byte_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and offsets, treating nulls as empty strings."""
    if len(strings) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap bytes and offsets in an Arrow binary array without copying."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_lists(
    values: np.ndarray | pa.Array, offsets: np.ndarray, nulls: pa.Array | None = None
) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values, mask=nulls)


def split_by_weight(
    weights: np.ndarray, target_weight: int
) -> Iterator[tuple[int, int]]:
    """Split a sequence into ranges weighing under ``target_weight``, excluding their last item."""
    chunk_ids = lengths_to_offsets(weights)[:-1] // target_weight
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(weights)]
    )


def text_sizes(batch: pa.RecordBatch) -> np.ndarray:
    """Return the size in bytes of each row's ``text``."""
    return pc.binary_length(batch["text"]).fill_null(0).to_numpy()


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield the rows in batches of about ``target_bytes`` of ``text``, never splitting a text."""
    for batch in batches:
        for start, stop in split_by_weight(text_sizes(batch), target_bytes):
            yield batch.slice(start, stop - start)
        # Workers are reused, so Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()
