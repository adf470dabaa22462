"""Tokenize texts into packed blocks, and encode words and n-grams as shuffle keys."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from oddsmith.llm.exchange import HASH_BITS, KeyCodec
from oddsmith.llm.hashing import combine_hashes, factorize, hash_strings, mix64
from oddsmith.llm.packing import (
    downcast_unsigned,
    pack,
    pack_each,
    pack_words,
    unpack,
    unpack_words,
)
from oddsmith.llm.ragged import (
    CHUNK_BYTES,
    to_byte_buffers,
    lengths_to_offsets,
    rebatch_by_text_size,
)
from oddsmith.llm.words import Words

# The end token is the empty string, which never occurs as a word.
_END_TOKEN = pa.array([b""], pa.large_binary())
_BLOCK_BYTES = 4 * CHUNK_BYTES
_BLOCK_SCHEMA = (
    "block bigint, n_tokens bigint, n_learned bigint, doc_ids array<bigint>, "
    "learned array<boolean>, lengths binary, codes binary, vocabulary binary"
)


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens: ``codes`` into a ``vocabulary``, plus the token count of each text.

    A text's tokens are its ASCII-lowercased words followed by one end token.
    """

    lengths: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize texts in full, treating nulls as empty."""
        words = Words.lower_cased(texts)
        codes = np.insert(words.codes + 1, words.offsets[1:], 0)
        return cls(
            words.lengths + 1, codes, pa.concat_arrays([_END_TOKEN, words.vocabulary])
        )

    def gram_keys(self, order: int) -> np.ndarray:
        """Return the key of the n-gram ending at each token, with one row per n up to ``order``.

        The end token also serves as the start token before a text's first word. N-grams that would
        extend further back get key 0.
        """
        word_hashes = hash_strings(*to_byte_buffers(self.vocabulary))
        # Rehash the end token, which would otherwise collide with the reserved key 0.
        word_hashes[:1] = mix64(word_hashes[:1])
        token_hashes = word_hashes[self.codes]
        is_first = np.roll(self.codes == 0, 1)

        keys = np.empty((order, len(token_hashes)), np.uint64)
        hashes = token_hashes
        crosses_boundary = np.zeros_like(is_first)
        for size in range(1, order + 1):
            if size > 1:
                hashes = combine_hashes(np.roll(hashes, 1), token_hashes)
            if size > 2:
                crosses_boundary = is_first | np.roll(crosses_boundary, 1)
            keys[size - 1] = np.where(crosses_boundary, 0, hashes >> (64 - HASH_BITS))
        return keys


@dataclass(frozen=True)
class Block:
    """A few megabytes of tokenized texts, with their ids and training flags (``learned``)."""

    name: int
    doc_ids: pa.Array
    learned: np.ndarray
    tokens: Tokens

    @classmethod
    def read(cls, rows: pa.Table | pa.RecordBatch, index: int = 0) -> Self:
        """Deserialize one row produced by :func:`build_text_blocks`."""
        lengths, codes = (
            unpack(rows[name][index].as_py()) for name in ("lengths", "codes")
        )
        tokens = Tokens(
            lengths, codes, unpack_words([rows["vocabulary"][index].as_py()])
        )
        is_training = rows["learned"][index].values.to_numpy(zero_copy_only=False)
        return cls(
            rows["block"][index].as_py(),
            rows["doc_ids"][index].values,
            is_training,
            tokens,
        )

    @property
    def token_weights(self) -> np.ndarray:
        """Boolean mask of the tokens used for training."""
        return np.repeat(self.learned, self.tokens.lengths)

    def counted_words(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct tokens and their counts in the training texts."""
        return self.tokens.vocabulary, np.bincount(
            self.tokens.codes, self.token_weights
        )

    def counted_grams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all n-gram keys and a mask of those used for training."""
        keys = self.tokens.gram_keys(order)
        return keys.ravel(), ((keys > 0) & self.token_weights).ravel()


def build_text_blocks(texts: DataFrame) -> DataFrame:
    """Pack rows of ``doc_id``, ``text`` and ``learned`` into blocks, each keyed by its first id.

    Materialize the result, since a recomputed task may produce different block boundaries.
    """

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_size(batches, _BLOCK_BYTES):
            ids = chunk["doc_id"].to_numpy()
            tokens = Tokens.of(chunk["text"])
            is_training = chunk["learned"].to_numpy(zero_copy_only=False)
            yield pa.record_batch(
                {
                    "block": ids[:1],
                    "n_tokens": [len(tokens.codes)],
                    "n_learned": [tokens.lengths[is_training].sum()],
                    "doc_ids": [ids],
                    "learned": [is_training],
                    "lengths": [pack(tokens.lengths)],
                    "codes": [pack(downcast_unsigned(tokens.codes))],
                    "vocabulary": [pack_words(tokens.vocabulary)],
                }
            )

    return texts.mapInArrow(pack_blocks, _BLOCK_SCHEMA)


def _distinct_ngrams(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    # Sorting values is several times faster than argsort, so store each index in its key's low bits
    # and sort those. A second sort fixes the few keys that this leaves out of order.
    index_bits = len(keys).bit_length()
    packed_keys = keys << (64 - HASH_BITS) >> index_bits << index_bits | np.arange(
        len(keys), dtype=np.uint64
    )
    packed_keys.sort()
    order = (packed_keys & (2**index_bits - 1)).view(np.int64)
    nearly_sorted = keys[order]
    fixup_order = np.argsort(nearly_sorted, kind="stable")
    sorted_keys = nearly_sorted[fixup_order]
    is_new = np.append(True, sorted_keys[1:] != sorted_keys[:-1])
    codes = np.empty(len(keys), np.int32)
    codes[order[fixup_order]] = is_new.cumsum(dtype=np.int32) - 1
    distinct = sorted_keys[is_new]
    return distinct, distinct, codes


def _pack_deltas(keys: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    deltas = np.diff(keys, prepend=np.uint64(0))
    starts = lengths_to_offsets(sizes)[:-1]
    deltas[starts] = keys[starts]
    return pack_each(deltas, sizes)


def _unpack_deltas(parts: list[bytes]) -> np.ndarray:
    return np.concatenate([unpack(deltas).cumsum() for deltas in parts])


def _distinct_words(words: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    distinct, codes = factorize(words)
    hashes = hash_strings(*to_byte_buffers(distinct)) >> (64 - HASH_BITS)
    order = np.argsort(hashes, kind="stable")
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return distinct.take(order), hashes[order], inverse_order[codes]


def _pack_word_parts(words: pa.Array, sizes: np.ndarray) -> list[bytes]:
    return [
        pack_words(words[start:stop])
        for start, stop in pairwise(lengths_to_offsets(sizes))
    ]


# N-grams are shuffled as hashes (about four bytes each). Words are shuffled in full for exact counts.
NGRAM_CODEC = KeyCodec(_distinct_ngrams, _pack_deltas, _unpack_deltas)
WORD_CODEC = KeyCodec(_distinct_words, _pack_word_parts, unpack_words)
