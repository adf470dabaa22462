"""Fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017).

Two sketches match in a coordinate with probability equal to the Jaccard similarity of their sets,
and the fraction of matching coordinates obeys the same Chernoff bounds as classic MinHash. However,
a sketch of t coordinates over n elements costs about t log t + n hashes instead of t * n.
"""

import numpy as np

from oddsmith.llm.hashing import assign_buckets, combine_hashes, mix64
from oddsmith.llm.ragged import concat_ranges

EMPTY = np.uint64(2**64 - 1)


def fill_sketches(
    elements: np.ndarray, offsets: np.ndarray, size: int, seed: int
) -> np.ndarray:
    """Compute a sketch of ``size`` coordinates per set of hashes; only empty sets stay ``EMPTY``.

    In each of the first ``size`` rounds, every element is hashed into one bin. A bin keeps its
    minimum value, and values from earlier rounds are always smaller than those from later ones.
    Each of the next ``size`` rounds assigns all elements to one fixed bin, so every bin is
    eventually filled. Later rounds cannot change a full sketch, so rounds can be batched.
    """
    counts = np.diff(offsets)
    sketches = np.full((len(counts), size), EMPTY)
    round_bits = (2 * size).bit_length()
    all_rounds = np.arange(2 * size, dtype=np.uint64)[:, None]
    salts = combine_hashes(np.full_like(all_rounds, seed), all_rounds)

    unfilled, next_round = np.flatnonzero(counts), 0
    while len(unfilled):
        round_slice = slice(next_round, next_round + 1 + next_round // 2)
        rounds = all_rounds[round_slice]
        next_round = round_slice.stop
        hashes = mix64(
            elements[concat_ranges(offsets[unfilled], counts[unfilled])]
            ^ salts[round_slice]
        )
        bins = np.where(
            rounds < size, assign_buckets(hashes, size), rounds.view(np.int64) - size
        )
        bins += np.repeat(unfilled * size, counts[unfilled])
        values = rounds << (64 - round_bits) | hashes >> round_bits
        np.minimum.at(sketches.reshape(-1), bins.ravel(), values.ravel())
        unfilled = unfilled[sketches[unfilled].max(axis=1) == EMPTY]
    return sketches


def band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each sketch into ``n_bands`` equal LSH bands and return a signed hash of each."""
    coordinate_hashes = combine_hashes(
        sketches, np.arange(sketches.shape[1], dtype=np.uint64)
    )
    return (
        coordinate_hashes.reshape(len(sketches), n_bands, -1).sum(axis=2).view(np.int64)
    )
