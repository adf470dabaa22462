"""Subword segmentation of byte strings using forward filtering, backward sampling.

Each segmentation of a string is a path through its lattice, with probability proportional to the
product of its piece weights. The forward pass sums the weights of all paths ending at each byte.
The backward pass starts at the last byte and samples each piece in proportion to the total weight
of the paths ending in that piece.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pandas as pd

from oddsmith.llm.hashing import combine_hashes, factorize
from oddsmith.llm.ragged import (
    CHUNK_BYTES,
    as_strings,
    to_byte_buffers,
    time_major_layout,
    lengths_to_offsets,
    split_by_weight,
)

NO_PIECE = -1

# Fixed-point scale for probabilities. Integer sums are exact, so a sample does not depend on which
# other strings are in the batch.
_RESOLUTION = 2**31


@dataclass(frozen=True)
class PieceTrie:
    """A trie of subword pieces with their log weights. Every single byte must be a piece.

    ``steps[i]`` encodes the transition into node ``i`` as ``256 * (parent + 1) + byte``; the first
    256 nodes are the single bytes. ``joins`` marks the byte pairs that occur within a piece.
    """

    steps: pd.Index
    piece_at: np.ndarray
    log_weights: np.ndarray
    joins: np.ndarray

    @classmethod
    def of(cls, pieces: Mapping[bytes, int], log_weights: np.ndarray) -> Self:
        """Build a trie from a piece-to-id mapping and log weights indexed by id."""
        prefixes = {
            piece[:size] for piece in pieces for size in range(1, len(piece) + 1)
        }
        nodes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        prefix_index = {prefix: i for i, prefix in enumerate([b"", *nodes])}
        joins = np.zeros((256, 256), bool)
        for prefix in nodes[256:]:
            joins[prefix[-2], prefix[-1]] = True
        return cls(
            pd.Index(
                [256 * prefix_index[prefix[:-1]] + prefix[-1] for prefix in nodes]
            ),
            np.array([pieces.get(prefix, NO_PIECE) for prefix in nodes], np.int32),
            log_weights,
            joins,
        )

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the last byte position, size and id of every piece match within a string."""
        has_next = np.ones(len(data), bool)
        has_next[offsets[1:] - 1] = False
        last = np.arange(len(data), dtype=np.int32)
        node = data.astype(np.int64)
        matches = []
        while len(last):
            piece = self.piece_at[node]
            hits = np.flatnonzero(piece != NO_PIECE)
            matches.append(
                (
                    last[hits],
                    np.full(len(hits), len(matches) + 1, np.int16),
                    piece[hits],
                )
            )
            extendable = np.flatnonzero(has_next[last])
            last = last[extendable] + 1
            node = self.steps.get_indexer(256 * (node[extendable] + 1) + data[last])
            active = np.flatnonzero(node >= 0)
            last, node = last[active], node[active]
        return tuple(np.concatenate(column) for column in zip(*reversed(matches)))


@dataclass(frozen=True)
class Lattice:
    """Segmentation lattices for a batch of strings after the forward pass.

    ``slots`` maps each byte to a slot. The edges ending at that byte range from
    ``first_edge[slot]`` up to ``first_edge[slot + 1]``, longest first. ``chances`` holds the
    cumulative sum of the fixed-point edge probabilities.
    """

    slots: np.ndarray
    first_edge: np.ndarray
    sizes: np.ndarray
    pieces: np.ndarray
    chances: np.ndarray

    @classmethod
    def of(cls, trie: PieceTrie, data: np.ndarray, offsets: np.ndarray) -> Self:
        """Run the forward pass, vectorized across strings. All strings must be non-empty."""
        slots, step_offsets = time_major_layout(np.diff(offsets))
        last, sizes, pieces = trie.matches(data, offsets)
        targets = slots[last]
        # Packing the index into the low bits and sorting directly is much faster than argsort.
        order = np.sort(targets << 32 | np.arange(len(last))) & 0xFFFFFFFF
        last = last[order]
        sizes = sizes[order]
        pieces = pieces[order]
        targets = targets[order]
        first_edge = lengths_to_offsets(np.bincount(targets))

        # An extra sentinel slot at the end represents the empty prefix of every string.
        prev_slot = np.roll(slots, 1)
        prev_slot[offsets[:-1]] = len(slots)
        sources = prev_slot[last - sizes + 1]
        log_alpha = np.zeros(len(slots) + 1)
        scores = trie.log_weights[pieces]
        for start, stop in pairwise(step_offsets.tolist()):
            edges = slice(first_edge[start], first_edge[stop])
            scores[edges] += log_alpha[sources[edges]]
            log_alpha[start:stop] = np.logaddexp.reduceat(
                scores[: edges.stop], first_edge[start:stop]
            )
        edge_probs = (np.exp(scores - log_alpha[targets]) * _RESOLUTION).astype(
            np.int64
        )
        return cls(slots, first_edge, sizes, pieces, lengths_to_offsets(edge_probs))

    def draw(self, positions: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Sample one edge ending at each byte position, using ``hashes`` as the random source."""
        slots = self.slots[positions]
        edges = self.first_edge[slots]
        low = self.chances[edges]
        high = self.chances[self.first_edge[slots + 1]]
        threshold = low + ((hashes >> 33).view(np.int64) * (high - low) >> 31)
        active = np.flatnonzero(threshold >= self.chances[edges + 1])
        while len(active):
            edges[active] += 1
            active = active[threshold[active] >= self.chances[edges[active] + 1]]
        return edges


def sample_pieces(
    trie: PieceTrie, data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sample one segmentation per string and return the flattened piece ids and their offsets.

    Every path splits between two bytes that are never adjacent within a piece. The segments between
    these boundaries are therefore independent, and identical segments share one forward pass. The
    randomness for each sample depends only on the string's seed and the position within the string.
    """
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~trie.joins.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    # Adding the shift maps a byte's batch position to its position in the row's random stream.
    shifts = combine_hashes(seeds, seeds) - offsets[:-1].view(np.uint64)
    shifts = np.repeat(shifts, np.diff(np.searchsorted(bounds, offsets)))

    piece_by_end = np.full(len(data), NO_PIECE, np.int32)
    for start, stop in split_by_weight(np.diff(bounds), 2 * CHUNK_BYTES):
        distinct, codes = factorize(as_strings(data, bounds[start : stop + 1]))
        distinct_data, distinct_offsets = to_byte_buffers(distinct)
        lattice = Lattice.of(trie, distinct_data, distinct_offsets)

        first = bounds[start:stop]
        last = bounds[start + 1 : stop + 1] - 1
        shift = shifts[start:stop]
        lattice_pos = distinct_offsets[codes + 1] - 1
        while len(last):
            edges = lattice.draw(
                lattice_pos, combine_hashes(last.view(np.uint64) + shift, 0)
            )
            piece_by_end[last] = lattice.pieces[edges]
            sizes = lattice.sizes[edges]
            active = np.flatnonzero(last - sizes >= first)
            first = first[active]
            shift = shift[active]
            sizes = sizes[active]
            last = last[active] - sizes
            lattice_pos = lattice_pos[active] - sizes
    ends = np.flatnonzero(piece_by_end != NO_PIECE)
    return piece_by_end[ends], np.searchsorted(ends, offsets)
