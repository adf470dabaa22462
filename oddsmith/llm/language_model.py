"""Text scoring with an n-gram model backed by a log-frequency Bloom filter.

N-grams are counted exactly over the whole corpus, and each shard of counts becomes one filter page.
A filter within the size limit is broadcast and probed by the scoring tasks. A larger filter stays
distributed and n-gram lookups are shuffled to its pages. Both strategies produce the same scores.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData

from oddsmith.functions.sql import double
from oddsmith.llm.bloom import (
    Quantiser,
    build_page,
    max_filter_bytes,
    read_levels,
    read_page,
)
from oddsmith.llm.exchange import (
    FAN_OUT,
    REQUEST_SCHEMA,
    RESPONSE_SCHEMA,
    Exchange,
    Keys,
    KeyCounts,
    decode_responses,
    build_responses,
    assign_shards,
)
from oddsmith.llm.ngrams import (
    NGRAM_CODEC,
    WORD_CODEC,
    Block,
    Tokens,
    build_text_blocks,
)
from oddsmith.llm.ragged import list_sums, lengths_to_offsets, rebatch_by_text_size
from oddsmith.llm.tables import (
    checkpoint_and_clean_shuffle,
    select_texts_with_unique_ids,
    deduplicate_by_id,
)
from oddsmith.operators.frames import aggregate, derive, project, union_all
from oddsmith.session import get_shuffle_partitions
from oddsmith.sources.scratch import ScratchSpace

BROADCAST_BYTES = 128 * 2**20
_KEYS_PER_SHARD = 1_500_000
_SCORE_SCHEMA = "doc_id bigint, score double, perplexity double"
_WORD_SUMS_SCHEMA = (
    "learned boolean, n_tokens bigint, n_known bigint, logs double, types double"
)


@dataclass(frozen=True)
class SmoothingConfig:
    """N-gram order, count quantisation and interpolation settings.

    The model stores every n-gram of up to ``order`` tokens, including singletons, with counts
    accurate to within a factor of ``base``. All orders are interpolated: a context seen c times has
    weight ``trust * c / (c + half_trust_count)``, and the lower-order estimate gets the remainder.
    """

    order: int = 3
    base: float = 2.0
    trust: float = 0.6
    half_trust_count: float = 200.0

    @property
    def quantiser(self) -> Quantiser:
        """Quantiser that converts between counts and filter levels."""
        return Quantiser(1, self.base)


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model with materialized filter pages: ``shard``, ``n_words`` and ``words``."""

    pages: DataFrame
    shards: int
    n_tokens: int
    smoothing: SmoothingConfig


def fit_ngram_model(
    docs: DataFrame, smoothing: SmoothingConfig = SmoothingConfig()
) -> NgramModel:
    """Fit an n-gram model on the full ``text`` of every row, for use with :func:`score_texts`.

    Tokens are ASCII-lowercased words plus one end-of-text token per text. Null texts are treated as
    empty, and rows are not deduplicated. A model fitted on no texts gives all tokens probability 1.
    """
    id_expr = "monotonically_increasing_id()"
    texts = project(docs, doc_id=id_expr, text="string(text)", learned="true")
    with ScratchSpace(docs.sparkSession) as scratch:
        blocks = scratch.table(build_text_blocks(texts))
        n_tokens, _ = _count_tokens(blocks)
        exchange = Exchange(
            NGRAM_CODEC, _choose_shard_count(blocks, n_tokens * smoothing.order)
        )
        return _fit(blocks, exchange, n_tokens, smoothing)


def score_texts(
    docs: DataFrame, model: NgramModel, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``score`` (log10 probability) and ``perplexity`` for each document.

    Texts are never truncated, and a null or empty text is scored as a single end-of-text token.
    Identical texts get identical scores. Rows with a null id are dropped, and the rest are
    deduplicated by id, keeping the maximum text.

    Extra columns are ignored regardless of name. Empty input produces empty output.
    """
    texts = select_texts_with_unique_ids(docs)
    n_words = aggregate(model.pages, [], n="coalesce(sum(n_words), 0)").first().n
    if 8 * (n_words + model.shards) <= broadcast_bytes:
        return _score_by_broadcast(texts, model)
    return _score_by_exchange(texts, model)


def score_corpus(
    docs: DataFrame,
    train_condition: str = "true",
    smoothing: SmoothingConfig = SmoothingConfig(),
    broadcast_bytes: int = BROADCAST_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Train on the rows matching the SQL predicate ``train_condition``, and score all rows.

    Unlike fitting and scoring separately, this tokenizes once and shuffles n-grams once. If the
    filter may be too large to broadcast, each page serves the same requests it was built from and
    is never materialized.

    Rows are handled as in :func:`score_texts`. The output also includes ``learned``, ``n_tokens``,
    ``n_known`` (the number of tokens seen in training), ``train_tokens`` and ``base_score``. The
    latter is an add-one unigram baseline: the sum of ``log10((c + 1) / (N + V + 1))`` over tokens,
    where c is the token's exact training count, N the training token total and V the vocabulary
    size.
    """
    is_train = f"coalesce({train_condition}, false)"
    texts = project(
        docs, doc_id="bigint(doc_id)", text="string(text)", learned=is_train
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        blocks = scratch.table(build_text_blocks(deduplicate_by_id(texts)))
        n_tokens, n_train = _count_tokens(blocks)
        word_exchange = Exchange(
            WORD_CODEC, _choose_shard_count(blocks, n_tokens), fan_out
        )
        ngram_exchange = Exchange(
            NGRAM_CODEC,
            _choose_shard_count(blocks, n_tokens * smoothing.order),
            fan_out,
        )

        response_dfs, filter_bc = [
            derive(_lookup_word_counts(blocks, word_exchange), of_words="true")
        ], None
        if (
            max_filter_bytes(n_train * smoothing.order, ngram_exchange.shards)
            <= broadcast_bytes
        ):
            filter_bc = _broadcast_model(
                _fit(blocks, ngram_exchange, n_train, smoothing)
            )
        else:
            response_dfs.append(
                derive(
                    _lookup_ngram_levels(blocks, ngram_exchange, smoothing),
                    of_words="false",
                )
            )

        def score_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
            block = Block.read(rows)
            is_word = pc.field("of_words")

            def lookup_levels(keys: np.ndarray) -> np.ndarray:
                return (
                    _probe(filter_bc, keys)
                    if filter_bc
                    else decode_responses(responses.filter(~is_word))
                )

            scores = _compute_scores(
                block.doc_ids, block.tokens, lookup_levels, n_train, smoothing
            )
            return pa.table(
                scores | _word_sums(block, decode_responses(responses.filter(is_word)))
            )

        schema = f"{_SCORE_SCHEMA}, {_WORD_SUMS_SCHEMA}"
        scored = _score_with_responses(
            blocks, union_all(response_dfs), word_exchange.shards, score_block, schema
        )

    vocab_size = round(aggregate(scored, [], n="coalesce(sum(types), 0)").first().n)
    log_denominator = double(math.log10(n_train + vocab_size + 1))
    base_score = f"logs - n_tokens * {log_denominator}"
    return derive(scored, train_tokens=f"{n_train}L", base_score=base_score).drop(
        "logs", "types"
    )


def _count_tokens(blocks: DataFrame) -> tuple[int, int]:
    """Return the total token count and the training token count."""
    sums = {name: f"coalesce(sum({name}), 0)" for name in ("n_tokens", "n_learned")}
    return tuple(aggregate(blocks, [], **sums).first())


def _choose_shard_count(blocks: DataFrame, n_keys: int) -> int:
    return max(
        math.ceil(n_keys / _KEYS_PER_SHARD), get_shuffle_partitions(blocks.sparkSession)
    )


def _parcels(
    blocks: DataFrame,
    exchange: Exchange,
    count_keys: Callable[[Block], tuple[Keys, np.ndarray]],
) -> DataFrame:
    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                block = Block.read(batch, row_index)
                yield exchange.send(block.name, *count_keys(block))

    return blocks.mapInArrow(build_requests, REQUEST_SCHEMA)


def _build_ngram_requests(
    blocks: DataFrame, exchange: Exchange, smoothing: SmoothingConfig
) -> DataFrame:
    return _parcels(
        blocks, exchange, lambda block: block.counted_grams(smoothing.order)
    )


def _build_filter_page(key_counts: KeyCounts, smoothing: SmoothingConfig) -> np.ndarray:
    return build_page(key_counts.keys, smoothing.quantiser.levels(key_counts.counts))


def _fit(
    blocks: DataFrame, exchange: Exchange, n_tokens: int, smoothing: SmoothingConfig
) -> NgramModel:
    def build_shard(requests: pa.Table) -> pa.Table:
        shard = requests["node"][:1]
        words = _build_filter_page(exchange.tally(requests), smoothing)
        return pa.table(
            {"shard": shard, "n_words": [len(words)], "words": [words.tobytes()]}
        )

    shard_requests = exchange.deliver(
        _build_ngram_requests(blocks, exchange, smoothing)
    )
    pages = shard_requests.applyInArrow(
        build_shard, "shard int, n_words bigint, words binary"
    )
    return NgramModel(
        checkpoint_and_clean_shuffle(pages), exchange.shards, n_tokens, smoothing
    )


def _lookup_word_counts(blocks: DataFrame, exchange: Exchange) -> DataFrame:
    """Return checkpointed responses with corpus-wide training counts for each block's words."""
    requests = _parcels(blocks, exchange, Block.counted_words)
    return checkpoint_and_clean_shuffle(
        exchange.ask_totals(requests, lambda key_counts: key_counts.counts)
    )


def _lookup_ngram_levels(
    blocks: DataFrame, exchange: Exchange, smoothing: SmoothingConfig
) -> DataFrame:
    """Return checkpointed responses with corpus-wide filter levels for each block's n-grams."""

    def compute_levels(key_counts: KeyCounts) -> np.ndarray:
        return read_page(_build_filter_page(key_counts, smoothing), key_counts.keys)

    return checkpoint_and_clean_shuffle(
        exchange.ask_totals(
            _build_ngram_requests(blocks, exchange, smoothing), compute_levels
        )
    )


def _score_with_responses(
    blocks: DataFrame,
    responses: DataFrame,
    n_partitions: int,
    score_block: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    grouped_blocks = blocks.repartition(n_partitions, "block").groupBy("block")
    grouped_responses = responses.repartition(n_partitions, "sender").groupBy("sender")
    return checkpoint_and_clean_shuffle(
        grouped_blocks.cogroup(grouped_responses).applyInArrow(score_block, schema)
    )


def _broadcast_model(model: NgramModel) -> Broadcast:
    """Broadcast the filter's 64-bit words and page offsets, collecting one partition at a time."""
    sizes = np.zeros(model.shards, np.int64)
    page_metadata = model.pages.select("shard", "n_words").toArrow()
    sizes[page_metadata["shard"].to_numpy()] = page_metadata["n_words"].to_numpy()
    offsets = lengths_to_offsets(sizes)
    words = np.zeros(offsets[-1], np.uint64)
    for shard, page in model.pages.select("shard", "words").toLocalIterator():
        words[offsets[shard] : offsets[shard + 1]] = np.frombuffer(page, np.uint64)
    return model.pages.sparkSession.sparkContext.broadcast((words, offsets))


def _probe(filter_bc: Broadcast, keys: np.ndarray) -> np.ndarray:
    words, offsets = filter_bc.value
    return read_levels(words, offsets, assign_shards(keys, len(offsets) - 1), keys)


def _score_by_broadcast(texts: DataFrame, model: NgramModel) -> DataFrame:
    filter_bc = _broadcast_model(model)
    smoothing = model.smoothing
    n_tokens = model.n_tokens

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_size(batches):
            ids = chunk["doc_id"]
            tokens = Tokens.of(chunk["text"])
            yield pa.record_batch(
                _compute_scores(
                    ids,
                    tokens,
                    lambda keys: _probe(filter_bc, keys),
                    n_tokens,
                    smoothing,
                )
            )

    return texts.mapInArrow(score_partition, _SCORE_SCHEMA)


def _score_by_exchange(texts: DataFrame, model: NgramModel) -> DataFrame:
    smoothing = model.smoothing
    n_tokens = model.n_tokens

    def score_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = Block.read(rows)
        levels = decode_responses(responses)
        return pa.table(
            _compute_scores(
                block.doc_ids, block.tokens, lambda _: levels, n_tokens, smoothing
            )
        )

    with ScratchSpace(texts.sparkSession) as scratch:
        blocks = scratch.table(build_text_blocks(derive(texts, learned="false")))
        n_shards = _choose_shard_count(
            blocks, _count_tokens(blocks)[0] * smoothing.order
        )
        response_df = _query_filter_pages(
            blocks, model, copies=math.ceil(n_shards / model.shards)
        )
        return _score_with_responses(
            blocks, response_df, n_shards, score_block, _SCORE_SCHEMA
        )


def _query_filter_pages(blocks: DataFrame, model: NgramModel, copies: int) -> DataFrame:
    """Look up n-grams in the model's filter pages and return the checkpointed responses.

    Each page is replicated ``copies`` times, and each replica serves part of the page's key range.
    """
    exchange = Exchange(NGRAM_CODEC, model.shards * copies)
    replica_ids = (
        f"explode(sequence(shard * {copies}, shard * {copies} + {copies - 1}))"
    )
    pages = project(model.pages, "words", owner=replica_ids).repartitionById(
        exchange.shards, "owner"
    )

    def probe_page(requests: pa.Table, page: pa.Table) -> pa.Table:
        if len(requests) == 0:
            return pa.table({})
        key_counts = exchange.tally(requests)
        words = np.frombuffer(b"".join(page["words"].to_pylist()), np.uint64)
        return build_responses(requests, key_counts, read_page(words, key_counts.keys))

    def respond(shard_requests: GroupedData) -> DataFrame:
        return shard_requests.cogroup(pages.groupBy("owner")).applyInArrow(
            probe_page, RESPONSE_SCHEMA
        )

    return checkpoint_and_clean_shuffle(
        exchange.ask(_build_ngram_requests(blocks, exchange, model.smoothing), respond)
    )


def _word_sums(block: Block, word_counts: np.ndarray) -> dict[str, np.ndarray]:
    """Compute per-text statistics for the unigram baseline.

    Each training token adds ``1 / count`` to ``types``, so the column sums to the vocabulary size.
    """
    *_, indices = WORD_CODEC.distinct(block.tokens.vocabulary)
    counts = word_counts[indices].astype(np.float64)
    offsets = lengths_to_offsets(block.tokens.lengths)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return list_sums(word_values[block.tokens.codes], offsets)

    return {
        "learned": block.learned,
        "n_tokens": block.tokens.lengths,
        "n_known": sum_per_text(counts > 0),
        "logs": sum_per_text(np.log10(counts + 1)),
        "types": sum_per_text(1 / np.maximum(counts, 1)) * block.learned,
    }


def _compute_scores(
    doc_ids: pa.Array,
    tokens: Tokens,
    lookup_levels: Callable[[np.ndarray], np.ndarray],
    n_tokens: int,
    smoothing: SmoothingConfig,
) -> dict[str, np.ndarray | pa.Array]:
    """Score a batch of texts, using ``lookup_levels`` to map all distinct keys to filter levels."""
    keys = tokens.gram_keys(smoothing.order)
    distinct_keys, _, codes = NGRAM_CODEC.distinct(keys.ravel())
    counts = smoothing.quantiser.counts(lookup_levels(distinct_keys)[codes]).reshape(
        keys.shape
    )
    probs = probabilities(counts, keys > 0, n_tokens, smoothing)
    scores = list_sums(np.log10(probs), lengths_to_offsets(tokens.lengths))
    return {
        "doc_id": doc_ids,
        "score": scores,
        "perplexity": 10 ** (-scores / tokens.lengths),
    }


def probabilities(
    ngram_counts: np.ndarray,
    valid_mask: np.ndarray,
    n_tokens: int,
    smoothing: SmoothingConfig,
) -> np.ndarray:
    """Return each token's conditional probability, given one row of counts per n-gram order.

    Each n-gram count is capped at the counts of its prefix and suffix (n-1)-grams, which corrects
    most Bloom filter errors.
    """
    counts = ngram_counts[0]
    # Out-of-vocabulary words get a pseudocount of 0.5.
    probs = np.minimum(np.maximum(counts, 0.5) / (n_tokens + 0.5), 1)
    for higher_order_counts, is_valid in zip(ngram_counts[1:], valid_mask[1:]):
        context_counts = np.where(is_valid, np.roll(counts, 1), 0)
        counts = np.minimum(np.minimum(counts, context_counts), higher_order_counts)
        scale = smoothing.trust / (context_counts + smoothing.half_trust_count)
        probs += scale * (counts - context_counts * probs)
    return probs
