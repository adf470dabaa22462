"""Vectorized 64-bit hash functions that are deterministic across machines and runs."""

import numpy as np
import pyarrow as pa

from oddsmith.llm.ragged import list_sums, concat_ranges

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    mixed = values + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(first * GOLDEN_GAMMA + second)


def hash_strings(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each byte string by summing the hashes of its (position, byte) pairs."""
    positions = concat_ranges(0, np.diff(offsets)).view(np.uint64)
    return list_sums(mix64(positions << 8 | data), offsets)


def assign_buckets(hashes: np.ndarray, n_buckets: int | np.ndarray) -> np.ndarray:
    """Map hashes uniformly to ``range(n_buckets)`` using their low 32 bits, without division."""
    return ((hashes & 0xFFFFFFFF) * np.uint64(n_buckets) >> 32).view(np.int64)


def factorize(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values in order of first appearance and each input's index among them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()
