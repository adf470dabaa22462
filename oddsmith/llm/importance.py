"""Quality classification by importance resampling (Xie, Santurkar, Ma and Liang, 2023).

Two bag-of-n-grams models over hashed unigrams and bigrams are fitted, one to the high-quality
documents and one to the full corpus. A document's importance weight is its likelihood ratio. Adding
Gumbel noise to the log weights and taking the top k gives a weighted sample without replacement.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from oddsmith.llm.hashing import assign_buckets, combine_hashes, hash_strings
from oddsmith.llm.ragged import to_byte_buffers, parent_indices, rebatch_by_text_size
from oddsmith.llm.tables import (
    select_texts_with_unique_ids,
    join_ids,
    deduplicate_by_id,
    exclude_ids,
)
from oddsmith.llm.words import is_space
from oddsmith.operators.frames import aggregate, derive, project
from oddsmith.operators.ordering import number_rows
from oddsmith.settings import SEED
from oddsmith.sources.scratch import ScratchSpace, materialize

_SPACE, _LETTER, _MARK = range(3)
_BYTES = np.arange(256)
_IS_LETTER = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_BYTE_CLASSES = np.select(
    [is_space(_BYTES), _IS_LETTER], [_SPACE, _LETTER], _MARK
).astype(np.int8)


@dataclass(frozen=True)
class ResamplingConfig:
    """Model size and sampling settings for importance resampling.

    A document's mean log ratio is scaled to a fixed length of ``passage_grams`` n-grams, so that
    document length does not bias its weight.
    """

    buckets: int = 2**14
    passage_grams: int = 256
    seed: int = SEED


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    config: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Return each document's ``doc_id``, ``log_weight``, 1-based sample rank ``draw`` and ``kept``.

    ``labels`` assigns a ``quality`` of 0 or 1 to a subset of documents; those labeled 1 form the
    target set. The sample size ``k`` defaults to :func:`estimate_high_quality_count`. Texts are
    never truncated. Null or blank texts have a null weight and are never sampled. Duplicate texts
    get independent noise. Rows with a null id are dropped, and duplicate ids are resolved by taking
    the maximum text. Null labels are ignored, and a document with several labels uses the lowest.

    Extra columns are ignored regardless of name, and empty input produces empty output.
    """
    texts = select_texts_with_unique_ids(docs)
    with ScratchSpace(docs.sparkSession) as scratch:
        valid_labels = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
        doc_labels = scratch.table(
            aggregate(valid_labels, ["doc_id"], good="min(int(quality)) = 1")
        )
        labeled = join_ids(texts, doc_labels, "left")
        weights = scratch.table(
            compute_log_weights(texts, fit_log_ratios(labeled, config), config)
        )
        if k is None:
            k = estimate_high_quality_count(weights.join(doc_labels, "doc_id", "left"))
        return materialize(gumbel_top_k(weights, k, config.seed))


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    config: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Return the rows that :func:`classify_quality` marks as kept, with all input columns."""
    rejected = classify_quality(docs, labels, k, config).filter("NOT kept")
    return exclude_ids(deduplicate_by_id(docs), rejected)


def fit_log_ratios(
    docs: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> np.ndarray:
    """Compute each bucket's log probability ratio of the ``good`` rows to all rows.

    Target counts are smoothed towards the corpus distribution, so an empty target gives ratios of 1.
    """
    partial_counts = project(docs, "text", good="good IS TRUE").mapInArrow(
        partial(_count_buckets, config.buckets),
        "bucket bigint, raw bigint, target bigint",
    )
    totals = aggregate(
        partial_counts, ["bucket"], raw="sum(raw)", target="sum(target)"
    ).toArrow()
    raw = np.ones(config.buckets + 1)
    target = np.zeros(config.buckets + 1)
    raw[totals["bucket"].to_numpy()] += totals["raw"].to_numpy()
    target[totals["bucket"].to_numpy()] = totals["target"].to_numpy()
    prior = len(raw)
    return np.log((target * raw.sum() / raw + prior) / (target.sum() + prior))


def compute_log_weights(
    docs: DataFrame,
    log_ratios: np.ndarray,
    config: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Return each row's ``doc_id`` and ``log_weight``. Texts with no tokens get a null weight."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_size(batches):
            row_ids, bucket_ids = hash_ngrams(chunk["text"], config.buckets)
            counts = np.bincount(row_ids, minlength=len(chunk))
            means = np.bincount(
                row_ids, log_ratios[bucket_ids], len(chunk)
            ) / np.maximum(counts, 1)
            weights = pa.array(means * config.passage_grams, mask=counts == 0)
            yield pa.record_batch({"doc_id": chunk["doc_id"], "log_weight": weights})

    texts = project(docs, "text", doc_id="bigint(doc_id)")
    return texts.mapInArrow(score_batches, "doc_id bigint, log_weight double")


def estimate_high_quality_count(weights: DataFrame) -> int:
    """Count the rows above the ``log_weight`` threshold that best predicts the ``good`` label.

    Ties are broken by taking the median threshold. Unless both label classes are present, all
    weighted rows are counted. Log weights are floored into integer bins, a few thousand in total.
    """
    binned = project(
        weights.filter("log_weight IS NOT NULL"), "good", step="floor(log_weight)"
    )
    histogram = aggregate(
        binned,
        ["step"],
        n="count(*)",
        n_good="count_if(good)",
        n_bad="count_if(NOT good)",
    )
    bins, n, n_good, n_bad = (
        c.to_numpy() for c in histogram.toArrow().sort_by("step").columns
    )
    if not (n_good.any() and n_bad.any()):
        return int(n.sum())
    thresholds = np.arange(bins[0], bins[-1] + 2)
    errors = np.cumsum([n_bad.sum(), *(n_good - n_bad)])[
        np.searchsorted(bins, thresholds)
    ]
    best_thresholds = thresholds[errors == errors.min()]
    return int(n[bins >= best_thresholds[len(best_thresholds) // 2]].sum())


def gumbel_top_k(weights: DataFrame, k: int, seed: int = SEED) -> DataFrame:
    """Add ``draw``, each row's rank in a weighted random order, and flag the top ``k`` as ``kept``.

    The noise is derived from a hash of ``doc_id``, so task retries are deterministic. Rows are
    ranked in evenly sized partitions, so no single task has to hold the top k.
    """
    uniform = f"((xxhash64(doc_id, {seed}) >>> 12) + 0.5D) / {2**52}"
    perturbed = derive(
        weights,
        unweighted="log_weight IS NULL",
        arrival=f"ln(-ln({uniform})) - log_weight",
    )
    ranked = number_rows(perturbed, [], ["unweighted", "arrival", "doc_id"], "place")
    return project(
        ranked,
        *weights.columns,
        draw="IF(unweighted, NULL, place)",
        kept=f"NOT unweighted AND place <= {k}",
    )


def hash_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every unigram and bigram.

    A token is a case-sensitive run of alphanumerics or a run of symbols. Bigrams that repeat a token
    carry much the same signal regardless of the token, so they share one extra bucket.
    """
    data, offsets = to_byte_buffers(texts)
    byte_classes = _BYTE_CLASSES[data]
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = byte_classes[boundaries[:-1]] != _SPACE
    token_hashes = hash_strings(data, boundaries)[is_token]
    row_ids = parent_indices(
        np.diff(np.searchsorted(boundaries[:-1][is_token], offsets))
    )

    first = token_hashes[:-1]
    second = token_hashes[1:]
    same_row = row_ids[:-1] == row_ids[1:]
    bigram_buckets = np.where(
        first == second, buckets, assign_buckets(combine_hashes(first, second), buckets)
    )
    return (
        np.concatenate([row_ids, row_ids[1:][same_row]]),
        np.concatenate(
            [assign_buckets(token_hashes, buckets), bigram_buckets[same_row]]
        ),
    )


def _count_buckets(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros((2, buckets + 1), np.int64)
    for chunk in rebatch_by_text_size(batches):
        row_ids, bucket_ids = hash_ngrams(chunk["text"], buckets)
        is_target = chunk["good"].to_numpy(zero_copy_only=False)
        raw += np.bincount(bucket_ids, minlength=len(raw))
        target += np.bincount(bucket_ids[is_target[row_ids]], minlength=len(raw))
    nonzero = np.flatnonzero(raw)
    yield pa.record_batch(
        {"bucket": nonzero, "raw": raw[nonzero], "target": target[nonzero]}
    )
