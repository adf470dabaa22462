"""Language identification with span-level labels for mixed-language text.

Each word's script restricts its candidates to the languages that use that script. Character n-grams
score the word for each candidate, and Viterbi decoding finds the highest-scoring label sequence for
the whole text, with a penalty for every language switch.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from oddsmith.errors import TrainingError
from oddsmith.llm.hashing import GOLDEN_GAMMA, factorize
from oddsmith.llm.ragged import (
    CHUNK_BYTES,
    as_lists,
    to_byte_buffers,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    rebatch_by_text_size,
    text_sizes,
)
from oddsmith.llm.scripts import OTHER, SCRIPTS, script_indices
from oddsmith.llm.viterbi import viterbi_decode
from oddsmith.llm.words import Words
from oddsmith.operators.frames import aggregate, project

UNDETERMINED = "und"

# The model stores one weight per language and hash bucket; this limit corresponds to 64 MB.
MAX_WEIGHTS = 2**24
_MAX_BUCKETS = 2**16
_MIN_BUCKETS = 2**8
_CHAR_NGRAM_ORDER = 3

# A language uses a script if that script accounts for more than this fraction of its letters.
_MIN_SCRIPT_SHARE = 0.02
# Interpolation weight of the all-language background in each language's n-gram distribution.
_SMOOTHING = 0.01

_TEXT = "make_valid_utf8(string(text))"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language n-gram bucket log probabilities and script usage."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    uses_script: np.ndarray

    @property
    def buckets(self) -> int:
        """Number of n-gram hash buckets, excluding the final zero column for missing n-grams."""
        return self.log_probabilities.shape[1] - 1

    @classmethod
    def from_counts(cls, languages: tuple[str, ...], counts: np.ndarray) -> Self:
        """Build a model from one row per language: n-gram bucket counts, then script counts."""
        ngram_counts, script_counts = np.hsplit(counts, [-len(SCRIPTS)])
        frequencies = ngram_counts / np.maximum(
            ngram_counts.sum(axis=1, keepdims=True), 1
        )
        background = (frequencies.mean(axis=0) + 1 / ngram_counts.shape[1]) / 2
        smoothed = np.log((1 - _SMOOTHING) * frequencies + _SMOOTHING * background)
        uses_script = script_counts > _MIN_SCRIPT_SHARE * script_counts.sum(
            axis=1, keepdims=True
        )
        return cls(
            languages,
            np.pad(smoothed, [(0, 0), (0, 1)]).astype(np.float32),
            uses_script,
        )


@dataclass(frozen=True)
class _CharFeatures:
    """Character-level features of a vocabulary, with a boundary appended to each word.

    Each character has a letter flag, a script and a column of hash buckets for the n-grams ending
    at it. Digits and punctuation are treated as boundaries, and n-grams never cross a boundary.
    """

    offsets: np.ndarray
    is_letter: np.ndarray
    scripts: np.ndarray
    grams: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Array, buckets: int) -> Self:
        padded = pc.binary_join_element_wise(
            pc.utf8_lower(vocabulary.cast(pa.string())), "", " "
        )
        encoded = to_byte_buffers(padded)[0].tobytes().decode().encode("utf-32-le")
        alphabet, codes = factorize(pa.array(np.frombuffer(encoded, np.uint32)))
        code_points = alphabet.to_numpy()
        is_letter = np.strings.isalpha(code_points.view("U1"))
        scripts = script_indices(code_points)
        symbols = (code_points * (is_letter | (scripts != OTHER))).astype(np.uint64)[
            codes
        ]

        ngram_buckets = np.empty((_CHAR_NGRAM_ORDER, len(symbols)), np.int32)
        hashes = np.zeros_like(symbols)
        in_word = [np.roll(symbols > 0, lag) for lag in range(_CHAR_NGRAM_ORDER)]
        for order in range(1, _CHAR_NGRAM_ORDER + 1):
            hashes = (np.roll(hashes ^ hashes >> 29, 1) + symbols + 1) * GOLDEN_GAMMA
            valid = np.any(in_word[:order], axis=0) & np.all(
                in_word[1 : order - 1], axis=0
            )
            ngram_buckets[order - 1] = np.where(
                valid, (hashes >> 32) * buckets >> 32, buckets
            )
        return cls(
            lengths_to_offsets(pc.utf8_length(padded).to_numpy()),
            is_letter[codes],
            scripts.astype(np.int8)[codes],
            ngram_buckets,
        )


def fit_language_id_model(
    docs: DataFrame, max_weights: int = MAX_WEIGHTS
) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang``, including duplicates.

    Counts are pre-aggregated per task, so large languages do not skew the shuffle. If there are no
    labelled rows, the model contains only ``und``.

    The model is sent to every task, so its size is capped at ``max_weights``. With the default cap,
    buckets per language decrease above 256 languages. That supports up to 65,536 labels, far more
    than there are real languages; exceeding the limit raises ``TrainingError``.
    """
    labelled = project(docs, lang="string(lang)", text=_TEXT).dropna()
    max_languages = max_weights // _MIN_BUCKETS
    lang_rows = (
        project(docs, lang="string(lang)").dropna().distinct().take(max_languages + 1)
    )
    if len(lang_rows) > max_languages:
        raise TrainingError(
            f"{max_weights} weights are too few for over {max_languages} languages"
        )
    languages = tuple(sorted(row.lang for row in lang_rows)) or (UNDETERMINED,)
    buckets = min(_MAX_BUCKETS, max_weights // len(languages))

    partial_counts = labelled.mapInArrow(
        partial(_count_features_by_language, languages, buckets),
        "cell bigint, n bigint",
    )
    totals = aggregate(partial_counts, ["cell"], n="sum(n)").toArrow()
    counts = np.zeros((len(languages), buckets + len(SCRIPTS)))
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return LanguageModel.from_counts(languages, counts)


def _count_features_by_language(
    languages: tuple[str, ...], buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_features = buckets + len(SCRIPTS)
    counts = defaultdict(lambda: np.zeros(n_features))
    for batch in batches:
        for language in batch["lang"].unique():
            language_batch = batch.filter(pc.equal(batch["lang"], language))
            for chunk in rebatch_by_text_size([language_batch], 2 * CHUNK_BYTES):
                counts[language.as_py()] += _count_word_features(
                    Words.of(chunk["text"]), buckets
                )
    for language, row in counts.items():
        cells = np.flatnonzero(row)
        offset = languages.index(language) * n_features
        yield pa.record_batch(
            {"cell": offset + cells, "n": row[cells].astype(np.int64)}
        )


def _count_word_features(words: Words, buckets: int) -> np.ndarray:
    features = _CharFeatures.of(words.vocabulary, buckets)
    occurrences = np.repeat(
        np.bincount(words.codes).astype(float), np.diff(features.offsets)
    )
    ngram_counts = sum(
        np.bincount(row, occurrences, buckets + 1) for row in features.grams
    )
    script_counts = np.bincount(
        features.scripts, occurrences * features.is_letter, len(SCRIPTS)
    )
    return np.concatenate([ngram_counts[:buckets], script_counts])


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``spans`` per row, based only on its text.

    Spans cover the whole text, and each has a ``lang`` and zero-based ``start`` and ``stop``
    character offsets. The predicted language is the one whose spans contain the most letters, with
    ties broken alphabetically. The score is its fraction of the letters, discounted for each span's
    uncertainty and for letters in scripts that no language uses. Null texts and texts without
    letters get ``und``, score 0 and no spans. Texts are never truncated. Null and duplicate ids are
    preserved.

    Extra columns are ignored regardless of name. Empty input produces empty output.
    """
    schema = (
        "doc_id bigint, lang_pred string, score double, "
        "spans array<struct<lang: string, start: bigint, stop: bigint>>"
    )

    def identify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Decoding is vectorized across texts, so batch texts of similar length together.
        chunk_bytes = 32 * CHUNK_BYTES // (8 + len(model.languages))
        sorted_batches = (
            batch.take(np.argsort(text_sizes(batch))) for batch in batches
        )
        for chunk in rebatch_by_text_size(sorted_batches, chunk_bytes):
            yield _identify_batch(chunk, model, switch_penalty)

    return project(docs, doc_id="bigint(doc_id)", text=_TEXT).mapInArrow(
        identify_partition, schema
    )


def _word_scores(vocabulary: pa.Array, model: LanguageModel) -> tuple[np.ndarray, ...]:
    """Return each word's per-language scores, letter count and known-script letter count."""
    features = _CharFeatures.of(vocabulary, model.buckets)
    scores = np.stack(
        [
            list_sums(weights[features.grams].sum(axis=0), features.offsets)
            / _CHAR_NGRAM_ORDER
            for weights in model.log_probabilities
        ]
    )
    n_letters = list_sums(features.is_letter, features.offsets)
    # Use a word's highest script index, because Latin letters appear in words of all other scripts.
    script = np.maximum.reduceat(
        features.scripts * features.is_letter, features.offsets[:-1]
    )
    candidates = model.uses_script[:, script] & (n_letters > 0)
    known = candidates.any(axis=0)
    return (
        np.where(known, np.where(candidates, scores, -np.inf), 0),
        n_letters,
        n_letters * known,
    )


def _identify_batch(
    chunk: pa.RecordBatch, model: LanguageModel, penalty: float
) -> pa.RecordBatch:
    words = Words.of(chunk["text"])
    scores, n_letters, n_known = (
        x[..., words.codes] for x in _word_scores(words.vocabulary, model)
    )
    labels = viterbi_decode(scores, words.offsets, penalty)
    word_rows = parent_indices(words.lengths)
    first_words = np.flatnonzero(
        np.diff(labels, prepend=-1) | np.diff(word_rows, prepend=-1)
    )
    span_labels = labels[first_words]
    span_rows = word_rows[first_words]

    span_scores = np.add.reduceat(scores, first_words, axis=1, dtype=float)
    confidence = 1 / np.exp(span_scores - span_scores.max(axis=0)).sum(axis=0)
    letter_counts, weighted_counts = np.zeros((2, len(chunk), len(model.languages)))
    span_letters = np.add.reduceat(n_known, first_words)
    np.add.at(letter_counts, (span_rows, span_labels), span_letters)
    np.add.at(weighted_counts, (span_rows, span_labels), span_letters * confidence)
    predicted = letter_counts.argmax(axis=1)
    text_letters = list_sums(n_letters, words.offsets)

    names = pa.array([*model.languages, UNDETERMINED])
    span_mask = text_letters[span_rows] > 0
    span_offsets = lengths_to_offsets(
        np.bincount(span_rows[span_mask], minlength=len(chunk))
    )
    bounds = _character_bounds(
        chunk["text"], words.starts[first_words[span_mask]], span_offsets
    )
    spans = pa.StructArray.from_arrays(
        [names.take(span_labels[span_mask]), *bounds], ["lang", "start", "stop"]
    )
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "lang_pred": names.take(
                np.where(text_letters > 0, predicted, len(names) - 1)
            ),
            "score": weighted_counts[np.arange(len(chunk)), predicted]
            / np.maximum(text_letters, 1),
            "spans": as_lists(spans, span_offsets),
        }
    )


def _character_bounds(
    texts: pa.Array, byte_starts: np.ndarray, span_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert span byte offsets to character starts and stops that fully cover each text."""
    data, offsets = to_byte_buffers(texts)
    continuations = np.flatnonzero(data >> 6 == 0b10)
    starts, bounds = (
        pos - np.searchsorted(continuations, pos) for pos in (byte_starts, offsets)
    )
    span_counts = np.diff(span_offsets)
    starts[span_offsets[:-1][span_counts > 0]] = bounds[:-1][span_counts > 0]
    stops = np.roll(starts, -1)
    stops[span_offsets[1:][span_counts > 0] - 1] = bounds[1:][span_counts > 0]
    text_starts = np.repeat(bounds[:-1], span_counts)
    return starts - text_starts, stops - text_starts
