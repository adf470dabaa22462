"""A log-frequency Bloom filter (Talbot and Osborne, 2007).

Counts are quantized to logarithmic levels, and a key at level q is stored as the q entries
(key, 1) to (key, q). A lookup probes successive levels until the first miss. Levels are therefore
never underestimated, and the probability of overestimating by d is the false positive rate raised
to the power d.

The filter is partitioned into pages, each built independently and sized for its entry count. All
bits for an entry are in one 64-bit word, so each probe needs a single memory access.
"""

import math
from dataclasses import dataclass

import numpy as np

from oddsmith.llm.hashing import assign_buckets, mix64

# These settings give a false positive rate of about 1%.
_BITS_PER_MEMBER = 12
_NUM_HASH_BITS = 5


@dataclass(frozen=True)
class Quantiser:
    """Logarithmic count quantizer.

    Level q starts at ``least * base ** (q - 1)``. Counts below ``least`` map to level 0.
    """

    least: int
    base: float

    def floors(self) -> np.ndarray:
        """Return the minimum count for each level, starting at level 1."""
        exponents = np.arange(math.ceil(62 / math.log2(self.base)))
        return np.unique(np.ceil(self.least * float(self.base) ** exponents))

    def levels(self, counts: np.ndarray) -> np.ndarray:
        """Quantize counts to levels."""
        return np.searchsorted(self.floors(), counts, "right")

    def counts(self, levels: np.ndarray) -> np.ndarray:
        """Estimate counts as the geometric mean of each level's bounds, or 0 for level 0."""
        bounds = self.floors()
        return np.sqrt(np.append(0, bounds[:-1] * (bounds[1:] - 1))).take(
            levels, mode="clip"
        )


def max_filter_bytes(n_occurrences: int, n_pages: int) -> int:
    """Return an upper bound on the size in bytes of a filter and its page offsets.

    The bound holds because a key's level never exceeds its count.
    """
    return n_occurrences * _BITS_PER_MEMBER // 8 + 16 * n_pages


def build_page(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Build a page of 64-bit words that stores the given keys at the given levels."""
    words = np.zeros(1 + levels.sum() * _BITS_PER_MEMBER // 64, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(words, *_word_index_and_mask(keys, level, len(words)))
    return words


def read_levels(
    words: np.ndarray, page_offsets: np.ndarray, page_ids: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Look up each key's level in its page. ``words`` holds the concatenated pages."""
    levels = np.zeros(len(keys), np.int16)
    page_starts = page_offsets[page_ids]
    page_sizes = np.diff(page_offsets)[page_ids]
    active_idx, level = np.flatnonzero(page_sizes), 1
    while len(active_idx):
        word_idx, masks = _word_index_and_mask(
            keys[active_idx], level, page_sizes[active_idx]
        )
        active_idx = active_idx[
            words[page_starts[active_idx] + word_idx] & masks == masks
        ]
        levels[active_idx] = level
        level += 1
    return levels


def read_page(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Look up each key's level in a single page."""
    return read_levels(words, np.array([0, len(words)]), np.zeros(len(keys), int), keys)


def _word_index_and_mask(
    keys: np.ndarray, level: int, n_words: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index within the page and the bitmask for each key at the given level."""
    hashes = mix64(keys ^ np.uint64(level << 52))
    masks = np.zeros_like(hashes)
    for shift in range(32, 32 + 6 * _NUM_HASH_BITS, 6):
        masks |= np.uint64(1) << (hashes >> shift & 63)
    return assign_buckets(hashes, n_words), masks
