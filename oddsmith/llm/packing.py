"""Serialize arrays of numbers or words to compressed bytes, so that many values fit in one row."""

import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from oddsmith.llm.ragged import to_byte_buffers

# The array's dtype code and uncompressed size in bytes.
_HEADER_FORMAT = "<cQ"


def pack(values: np.ndarray) -> bytes:
    """Split a numeric array into byte planes and compress it with zstd."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    header = struct.pack(_HEADER_FORMAT, values.dtype.char.encode(), len(planes))
    return header + pa.compress(planes, "zstd", asbytes=True)


def pack_each(values: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Split an array into consecutive parts of the given sizes and pack each one."""
    return [pack(part) for part in np.split(values, sizes.cumsum()[:-1])]


def unpack(packed: bytes) -> np.ndarray:
    """Restore an array serialized by :func:`pack`."""
    type_code, n_bytes = struct.unpack_from(_HEADER_FORMAT, packed)
    dtype = np.dtype(type_code.decode())
    payload = packed[struct.calcsize(_HEADER_FORMAT) :]
    planes = np.frombuffer(pa.decompress(payload, n_bytes, "zstd"), np.uint8)
    return planes.reshape(dtype.itemsize, -1).T.ravel().view(dtype)


def unpack_all(parts: list[bytes]) -> np.ndarray:
    """Unpack and concatenate multiple packed arrays."""
    return np.concatenate([unpack(part) for part in parts])


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative values to the smallest dtype that can hold them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def pack_words(words: pa.Array) -> bytes:
    """Join words with spaces and compress them. Requires at least one word; none may contain a space."""
    data, offsets = to_byte_buffers(words)
    return pack(np.insert(data, offsets[1:-1], ord(" ")))


def unpack_words(parts: list[bytes]) -> pa.Array:
    """Unpack and concatenate word arrays serialized by :func:`pack_words`."""
    joined = pa.array([b" ".join(map(unpack, parts))], pa.large_binary())
    return pc.split_pattern(joined, b" ").flatten()
