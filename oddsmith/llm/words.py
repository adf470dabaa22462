"""Whitespace tokenization for Spark SQL and for Arrow arrays within a task."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from oddsmith.llm.hashing import factorize, hash_strings
from oddsmith.llm.ragged import as_strings, to_byte_buffers, lengths_to_offsets

# Regular expressions, as SQL literals.
WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"
CONTROL_WHITESPACE_PATTERN = r"r'[\x09-\x0D]+'"


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    The words of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``. ``starts`` holds
    each word's byte offset in the concatenated texts.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize texts on whitespace, preserving case. Null texts produce no words."""
        data, text_offsets = to_byte_buffers(texts)
        is_word_byte = ~is_space(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        stops = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        vocabulary, codes = factorize(
            as_strings(data[is_word_byte], lengths_to_offsets(stops - starts))
        )
        return cls(vocabulary, codes, np.searchsorted(starts, text_offsets), starts)

    @classmethod
    def lower_cased(cls, texts: pa.Array) -> Self:
        """Tokenize texts after lowercasing ASCII letters only."""
        return cls.of(pc.ascii_lower(texts))

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def vocabulary_hashes(self) -> np.ndarray:
        """Hash each vocabulary word. Unlike codes, hashes are consistent across tasks."""
        return hash_strings(*to_byte_buffers(self.vocabulary))
