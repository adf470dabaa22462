"""SentencePiece encoding with subword sampling, and lossless decoding.

Subword regularization (Kudo, 2018) makes a model robust to segmentation by training on varied
segmentations. Sampling is seeded by each row's key, so reruns and task retries produce the same
ids regardless of partitioning. Use a different seed for each epoch.
"""

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from oddsmith.errors import MissingInputError
from oddsmith.functions.sql import quoted
from oddsmith.llm.lattice import PieceTrie, sample_pieces
from oddsmith.llm.ragged import (
    as_lists,
    to_byte_buffers,
    lengths_to_offsets,
    rebatch_by_text_size,
)
from oddsmith.operators.frames import derive, project
from oddsmith.settings import SEED

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
# Low enough that byte fallback pieces are sampled only when no other path exists.
_BYTE_LOG_WEIGHT = -1000.0


@dataclass(frozen=True)
class Vocabulary:
    """The surface bytes and log probability of each piece id, and the ids available for encoding.

    Byte pieces and control symbols have no probability. ``prefix`` is prepended to every text.
    """

    surfaces: pa.Array
    log_probabilities: np.ndarray
    usable: dict[bytes, int]
    prefix: bytes

    def trie(self, sharpness: float) -> PieceTrie:
        """Build a trie of the usable pieces, with probabilities raised to the power ``sharpness``."""
        log_weights = np.nan_to_num(
            sharpness * self.log_probabilities, nan=_BYTE_LOG_WEIGHT
        )
        return PieceTrie.of(self.usable, log_weights)


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a SentencePiece model with byte fallback, defaulting to the one in ``TOKENIZER_DIR``.

    A unigram model's scores are log probabilities. A BPE model's scores are only ranks, so its
    probabilities are derived from the piece order using Zipf's law.
    """
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise MissingInputError(
            f"name a model file, or set TOKENIZER_DIR to find {DEFAULT_MODEL}"
        )
    model = SentencePieceProcessor(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    surfaces, byte_pieces, normal_pieces = [], {}, {}
    for piece_id in range(len(model)):
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            surface = bytes.fromhex(piece[3:5])
            byte_pieces[surface] = piece_id
        elif (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_unused(piece_id)
        ):
            surface = b""
        else:
            surface = piece.replace(_SPACE_MARK, " ").encode()
            normal_pieces[surface] = piece_id
        surfaces.append(surface)
    if len(byte_pieces) < 256:
        raise ValueError(
            "a model without byte fallback cannot encode every text losslessly"
        )

    scores = np.array(
        [model.get_score(piece_id) for piece_id in normal_pieces.values()]
    )
    if np.array_equal(scores, scores.round()):
        zipf = 1 / np.arange(1, len(scores) + 1)
        scores = np.log(zipf / zipf.sum())
    log_probabilities = np.full(len(model), np.nan)
    log_probabilities[list(normal_pieces.values())] = scores
    prefix = b" " if model.encode("a", out_type=str)[0].startswith(_SPACE_MARK) else b""
    return Vocabulary(
        pa.array(surfaces), log_probabilities, byte_pieces | normal_pieces, prefix
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sharpness: float = 0.5,
    seed: int = SEED,
    key: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Encode each row, returning ``doc_id``, sampled piece ``ids``, ``n_pieces`` and ``lossless``.

    A segmentation is sampled in proportion to its probability raised to ``sharpness``, so equally
    probable ones are sampled equally often. ``lossless`` confirms that the ids decode to the text.
    No normalization is applied: whitespace is preserved, and byte fallback encodes both
    out-of-vocabulary characters and the literal space marker (U+2581). Texts are never truncated.
    An empty text yields no ids, and a null text yields null. Null and duplicate document ids pass
    through, and identical texts get the same pieces if their integer ``key`` columns match.

    Extra columns are ignored regardless of name. Empty input produces empty output.
    """
    trie = vocabulary.trie(sharpness)
    surfaces = vocabulary.surfaces
    prefix = vocabulary.prefix

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_size(batches):
            texts = chunk["text"]
            prefixed = pc.binary_join_element_wise(prefix, texts, b"")
            data, offsets = to_byte_buffers(
                pc.if_else(pc.equal(texts, b""), texts, prefixed)
            )
            seeds = chunk["seed"].to_numpy().view(np.uint64)
            ids = as_lists(
                *sample_pieces(trie, data, offsets, seeds), nulls=texts.is_null()
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "ids": ids,
                    "n_pieces": ids.value_lengths().cast(pa.int64()).fill_null(0),
                    "lossless": pc.equal(
                        _decode_pieces(ids, surfaces, prefix), texts
                    ).fill_null(True),
                }
            )

    row_key = ", ".join(f"bigint({quoted(name)})" for name in key)
    seeded = project(
        docs,
        doc_id="bigint(doc_id)",
        seed=f"xxhash64({row_key}, {seed})",
        text="binary(string(text))",
    )
    schema = "doc_id bigint, ids array<int>, n_pieces bigint, lossless boolean"
    return seeded.mapInArrow(encode_batches, schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``, which is null if ``ids`` is.

    Control symbols and null or unknown piece ids are skipped. Invalid UTF-8 sequences are replaced
    with U+FFFD.
    """
    surfaces = vocabulary.surfaces
    prefix = vocabulary.prefix

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _decode_pieces(batch["ids"], surfaces, prefix)
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    typed = project(encoded, doc_id="bigint(doc_id)", ids="try_cast(ids AS array<int>)")
    decoded = typed.mapInArrow(decode_batches, "doc_id bigint, text binary")
    return derive(decoded, text="make_valid_utf8(string(text))")


def _decode_pieces(ids: pa.Array, surfaces: pa.Array, prefix: bytes) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(surfaces)))
    offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    pieces = as_lists(
        surfaces.take(valid_ids).fill_null(b""), offsets, nulls=ids.is_null()
    )
    texts = pc.binary_join(pieces, b"")
    without_prefix = pc.binary_replace_slice(texts, 0, len(prefix), b"")
    return pc.if_else(pc.starts_with(texts, prefix), without_prefix, texts)
