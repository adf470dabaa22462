"""Near-duplicate detection with SimHash (Charikar, 2002).

A 64-bit fingerprint is the bitwise majority of a text's shingle hashes, so texts that share most
shingles have a small Hamming distance. Each text is read once and never shuffled: later stages use
eight bytes per document, and identical fingerprints are deduplicated before the search.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from oddsmith.llm.pigeonring import BITS, PigeonringConfig, find_hamming_links
from oddsmith.llm.ragged import (
    to_byte_buffers,
    list_sums,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_text_size,
)
from oddsmith.llm.tables import (
    select_texts_with_unique_ids,
    deduplicate_by_id,
    exclude_ids,
)
from oddsmith.llm.words import Words
from oddsmith.operators.components import connected_components
from oddsmith.operators.frames import aggregate, derive, project
from oddsmith.settings import require_range
from oddsmith.sources.scratch import ScratchSpace, materialize

# Matches the seed of Spark's xxhash64, so shingle hashes can be reproduced in SQL.
_HASH_SEED = 42


@dataclass(frozen=True)
class SimHashConfig:
    """Configuration for the shingle size and the Hamming distance search."""

    shingle_words: int = 5
    search: PigeonringConfig = PigeonringConfig()

    def __post_init__(self) -> None:
        require_range("shingle_words", self.shingle_words, 1)


def fingerprint_texts(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each document's ``doc_id`` and its ``fingerprint`` as a signed 64-bit integer.

    A shingle is a sequence of ASCII-lowercased words joined by spaces; a shorter text is a single
    shingle. Each occurrence is hashed with XXH64, and a fingerprint bit is set if it is set in more
    than half of the hashes. Ties leave the bit unset, and a text that is null or has no words
    gets 0.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_size(batches):
            hashes_and_counts = _shingle_hashes(
                Words.lower_cased(chunk["text"]), config.shingle_words
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "fingerprint": _bitwise_majority(*hashes_and_counts),
                }
            )

    return select_texts_with_unique_ids(docs).mapInArrow(
        fingerprint_batches, "doc_id bigint, fingerprint bigint"
    )


def _shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every shingle and the number of shingles per text."""
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    delimited_words = pc.binary_join_element_wise(words.vocabulary, empty, space)
    data, byte_offsets = to_byte_buffers(delimited_words.take(words.codes))
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    stops = np.minimum(starts + width, np.repeat(words.offsets[1:], counts))
    spans = map(
        slice, byte_offsets[starts].tolist(), (byte_offsets[stops] - 1).tolist()
    )
    hashes = map(
        xxhash.xxh64_intdigest,
        map(data.tobytes().__getitem__, spans),
        repeat(_HASH_SEED),
    )
    return np.fromiter(hashes, np.uint64, len(starts)).view(np.int64), counts


def _bitwise_majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    fingerprints = np.zeros(len(counts), np.int64)
    offsets = lengths_to_offsets(counts)
    for bit in range(BITS):
        has_majority = 2 * list_sums(hashes >> bit & 1, offsets) > counts
        fingerprints |= has_majority.astype(np.int64) << bit
    return fingerprints


def find_similar_fingerprints(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, hex ``fingerprint``, ``component_id`` and ``kept``.

    Documents are linked if the Hamming distance between their fingerprints is at most the search's
    ``max_distance`` (inclusive). Each connected component is identified by its smallest ``doc_id``,
    which is the document kept. Texts are never truncated. Texts that are null or have no words
    share fingerprint 0 and are linked as usual. Rows with a null id are dropped, and duplicate ids
    are deduplicated by keeping the greatest text. Extra columns are ignored regardless of name,
    and empty input produces empty output.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        fingerprints = scratch.table(fingerprint_texts(docs, config))
        fingerprint_counts = aggregate(
            fingerprints, ["fingerprint"], node="min(doc_id)", n="count(*)"
        )
        distinct = scratch.table(fingerprint_counts)
        roots = connected_components(
            find_hamming_links(distinct, scratch, config.search), scratch
        )
        duplicates = distinct.join(roots, "node", "left").filter(
            "n > 1 OR root IS NOT NULL"
        )
        components = scratch.table(
            project(duplicates, "fingerprint", component="coalesce(root, node)")
        )
        labelled = project(
            fingerprints.join(components, "fingerprint", "left"),
            "doc_id",
            fingerprint="format_string('%016x', fingerprint)",
            component_id="coalesce(component, doc_id)",
        )
        return derive(materialize(labelled), kept="doc_id = component_id")


def drop_similar_fingerprints(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return the rows kept by :func:`find_similar_fingerprints`, with all their columns."""
    duplicates = find_similar_fingerprints(docs, config).filter("NOT kept")
    return exclude_ids(deduplicate_by_id(docs), duplicates)
