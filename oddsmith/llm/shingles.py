"""Word shingle sets, and exact Jaccard comparison of small batches of them within a task."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from oddsmith.llm.hashing import GOLDEN_GAMMA, factorize, mix64
from oddsmith.llm.ragged import (
    list_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from oddsmith.llm.words import Words

_NO_WORD = -1


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of each text in a batch, stored as rows of word codes."""

    words: Words
    shingles: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: Words, width: int) -> Self:
        """Build sets of ``width``-word shingles. A shorter text has one, or none without words."""
        lengths = words.lengths
        counts = np.maximum(lengths - width + 1, lengths > 0)
        starts = words.offsets[:-1] + width * np.arange(len(lengths))
        padded = np.full(len(words.codes) + width * len(lengths), _NO_WORD, np.int32)
        padded[concat_ranges(starts, lengths)] = words.codes

        rows = np.empty((counts.sum(), 1 + width), np.int32)
        rows[:, 0] = parent_indices(counts)
        rows[:, 1:] = sliding_window_view(padded, width)[concat_ranges(starts, counts)]
        distinct = _rows_to_binary(rows).unique()
        flat_rows = np.frombuffer(
            distinct.buffers()[1] or b"", np.int32, len(distinct) * (1 + width)
        )
        rows = flat_rows.reshape(-1, 1 + width)
        return cls(
            words,
            rows[:, 1:],
            lengths_to_offsets(np.bincount(rows[:, 0], minlength=len(lengths))),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a hash of each shingle that is stable across tasks."""
        word_hashes = np.append(self.words.vocabulary_hashes(), np.uint64(0))
        hashes = np.zeros(len(self.shingles), np.uint64)
        for codes in self.shingles.T:
            hashes = hashes * GOLDEN_GAMMA + word_hashes[codes]
        return mix64(hashes)

    def spanning_links(self, similarity_pct: int) -> Iterator[tuple[int, int]]:
        """Yield the edges of a spanning forest of the sets' Jaccard similarity graph.

        Overlaps are computed on the actual words, not on hashes. Visited sets are pruned from the
        index, so a large cluster of near duplicates costs about as much as a single pass over it.
        """
        distinct, ids = factorize(_rows_to_binary(self.shingles))
        sizes = self.sizes
        shared_counts = list_sums(np.bincount(ids)[ids] > 1, self.offsets)
        unvisited = (sizes > 0) & (100 * shared_counts >= similarity_pct * sizes)
        index = _InvertedIndex(ids, sizes, unvisited, len(distinct))

        for seed in np.flatnonzero(unvisited).tolist():
            frontier = [seed] if unvisited[seed] else []
            unvisited[seed] = False
            while frontier:
                if 4 * np.count_nonzero(unvisited) < index.n_sets:
                    index = _InvertedIndex(ids, sizes, unvisited, len(distinct))
                current = frontier.pop()
                overlap = index.overlaps(
                    ids[self.offsets[current] : self.offsets[current + 1]]
                )
                is_similar = 100 * overlap >= similarity_pct * (
                    sizes + sizes[current] - overlap
                )
                for neighbour in np.flatnonzero(is_similar & unvisited).tolist():
                    unvisited[neighbour] = False
                    frontier.append(neighbour)
                    yield current, neighbour


class _InvertedIndex:
    """An index from each shingle to the sets containing it, restricted to the ``chosen`` sets."""

    def __init__(
        self, ids: np.ndarray, sizes: np.ndarray, chosen: np.ndarray, n_ids: int
    ) -> None:
        ids = ids[np.repeat(chosen, sizes)]
        self.n_sets = np.count_nonzero(chosen)
        self._width = len(sizes)
        self._holders = parent_indices(sizes * chosen)[np.argsort(ids, kind="stable")]
        self._counts = np.bincount(ids, minlength=n_ids)
        self._starts = lengths_to_offsets(self._counts)

    def overlaps(self, ids: np.ndarray) -> np.ndarray:
        """Count how many of the given shingles each set contains."""
        postings = self._holders[concat_ranges(self._starts[ids], self._counts[ids])]
        return np.bincount(postings, minlength=self._width)


def _rows_to_binary(rows: np.ndarray) -> pa.Array:
    binary_type = pa.binary(rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(
        binary_type, len(rows), [None, pa.py_buffer(rows.ravel())]
    )
