"""Tests for the Bloom filter, n-gram counts and both language models against exact counts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from oddsmith.llm.bloom import Quantiser, build_page, max_filter_bytes, read_levels
from oddsmith.llm.exchange import REQUEST_SCHEMA, Exchange, decode_responses
from oddsmith.llm.hashing import mix64
from oddsmith.llm.language_model import (
    SmoothingConfig,
    fit_ngram_model,
    score_corpus,
    score_texts,
)
from oddsmith.llm.ngrams import NGRAM_CODEC, Block, build_text_blocks
from oddsmith.llm.packing import pack, unpack
from oddsmith.operators.frames import derive
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    make_text_table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

_END_TOKEN = b" "
_BASELINE_COLUMNS = ("doc_id", "n_tokens", "n_known", "base_score")


def generate_markov_texts(seed: int, n_texts: int) -> list[str]:
    """Generate texts from a Markov chain in which each word has three possible successors."""
    rng = random.Random(seed)
    vocabulary = generate_words(0, 40)
    texts = []
    for _ in range(n_texts):
        states = [rng.randrange(3)]
        for _ in range(rng.randrange(40)):
            states.append((7 * states[-1] + rng.randrange(3)) % 40)
        texts.append(" ".join(vocabulary[state] for state in states))
    return texts


def tokens_of(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), _END_TOKEN]


def extract_ngrams(text: str | None) -> list[list[tuple]]:
    """Return the n-grams (up to trigrams) ending at each token, shortest first."""
    tokens = (_END_TOKEN, *tokens_of(text))
    stops = range(2, len(tokens) + 1)
    return [[tokens[stop - n : stop] for n in (1, 2, 3) if n <= stop] for stop in stops]


TRAINING_TEXTS = [*generate_markov_texts(1, 400), *EDGE_CASE_TEXTS]
NGRAM_COUNTS = Counter(
    gram for text in TRAINING_TEXTS for grams in extract_ngrams(text) for gram in grams
)


def reference_score(text: str | None, smoothing: SmoothingConfig) -> float:
    def quantised_count(gram: tuple) -> float:
        return smoothing.quantiser.counts(
            smoothing.quantiser.levels(NGRAM_COUNTS[gram])
        )

    n_tokens = sum(len(tokens_of(text)) for text in TRAINING_TEXTS)
    score = 0.0
    for unigram, *higher_order in extract_ngrams(text):
        prob = max(quantised_count(unigram), 0.5) / (n_tokens + 0.5)
        for gram in higher_order:
            if context_count := quantised_count(gram[:-1]):
                weight = (
                    smoothing.trust
                    * context_count
                    / (context_count + smoothing.half_trust_count)
                )
                prob = (
                    weight * quantised_count(gram) / context_count + (1 - weight) * prob
                )
        score += math.log10(prob)
    return score


def build_exchange_messages(docs, exchange: Exchange, order: int) -> pa.Table:
    rows = build_text_blocks(derive(docs, learned="true")).toArrow()
    blocks = (Block.read(rows, i) for i in range(len(rows)))
    return pa.Table.from_batches(
        [exchange.send(b.name, *b.counted_grams(order)) for b in blocks]
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_ngram_model(add_conflicting_columns(documents(spark, TRAINING_TEXTS)))


@pytest.mark.parametrize("base", [1.2, 2.0, 4.0])
def test_relative_quantisation_error_is_bounded(base):
    quantiser = Quantiser(2, base)
    counts = np.array([*range(2, 3_000), 10**13])
    ratios = quantiser.counts(quantiser.levels(counts)) / counts
    assert np.abs(np.log(ratios)).max() <= math.log(base) / 2
    assert quantiser.counts(quantiser.levels(np.array([0, 1]))).tolist() == [0, 0]


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    keys = mix64(np.arange(60_000, dtype=np.uint64)) >> 12
    levels = np.random.default_rng(1).geometric(0.5, len(keys)) - 1
    page = build_page(keys, levels)
    errors = (
        read_levels(page, np.array([0, len(page)]), np.zeros(len(keys), int), keys)
        - levels
    )
    assert (
        errors.min() == 0
        and (errors > 0).mean() < 0.015
        and (errors > 1).mean() < 0.001
    )


def test_ngrams_are_counted_exactly(spark):
    exchange = Exchange(NGRAM_CODEC, 5)
    aggregated = exchange.tally(
        build_exchange_messages(documents(spark, TRAINING_TEXTS), exchange, 3)
    )
    assert sorted(aggregated.counts[aggregated.keys > 0].tolist()) == sorted(
        NGRAM_COUNTS.values()
    )


def test_keys_differing_only_in_low_bits_remain_distinct():
    keys = (
        np.random.default_rng(1).integers(2**51, 2**51 + 300, 70_000).astype(np.uint64)
    )
    distinct, _, codes = NGRAM_CODEC.distinct(keys)
    assert np.array_equal(distinct, np.unique(keys)) and np.array_equal(
        distinct[codes], keys
    )


def test_bloom_filter_size_is_bounded(model):
    n_words = sum(row.n_words for row in model.pages.collect())
    assert 8 * (n_words + model.shards) <= max_filter_bytes(
        3 * model.n_tokens, model.shards
    )


@pytest.mark.parametrize("shards", [7, 600, 23_100, 231_000, 20_000_000])
def test_message_count_and_size_are_bounded_for_any_shard_count(shards):
    exchange = Exchange(NGRAM_CODEC, shards)
    keys = mix64(np.arange(10**6, dtype=np.uint64)) >> 12
    messages = exchange.send(-5, keys, np.ones(len(keys)))
    assert len(messages) <= exchange.fan_out and len(exchange.spans) <= 3
    assert messages.nbytes < 5 * len(keys)


def test_multi_hop_exchange_returns_key_totals_to_each_sender(spark):
    exchange = Exchange(NGRAM_CODEC, 11, fan_out=3)
    rng = np.random.default_rng(2)
    keys_by_sender = {
        n: mix64(rng.zipf(1.3, 400).astype(np.uint64)) >> 12 for n in range(-3, 30)
    }
    batches = [
        exchange.send(n, keys, np.ones(len(keys))) for n, keys in keys_by_sender.items()
    ]
    messages = spark.createDataFrame(pa.Table.from_batches(batches), REQUEST_SCHEMA)
    assert exchange.spans == [9, 3, 1]
    assert (
        max(row["count"] for row in exchange.deliver(messages).count().collect()) <= 3
    )

    responses = exchange.ask_totals(
        messages, lambda aggregated: aggregated.counts
    ).toArrow()
    totals = Counter(np.concatenate(list(keys_by_sender.values())).tolist())
    for sender, keys in keys_by_sender.items():
        actual = decode_responses(responses.filter(pc.field("sender") == sender))
        assert actual.tolist() == [totals[key] for key in sorted(set(keys.tolist()))]


def test_scores_match_reference_except_for_false_positives(spark, model):
    texts = [*generate_markov_texts(2, 60), *EDGE_CASE_TEXTS]
    scores = collect_by_id(score_texts(documents(spark, texts), model))
    actual = np.array([scores[n].score for n in range(len(texts))])
    expected = np.array([reference_score(text, model.smoothing) for text in texts])
    assert np.isclose(actual, expected, rtol=1e-9).mean() > 0.4
    assert actual.sum() == pytest.approx(expected.sum(), rel=0.01)


def test_distributed_and_broadcast_filters_give_same_scores(
    spark, model, no_broadcasts
):
    rows = [
        *enumerate([*generate_markov_texts(3, 30), *EDGE_CASE_TEXTS]),
        (0, None),
        (None, "nameless"),
    ]
    docs = add_conflicting_columns(make_text_table(spark, "documents", rows))
    distributed_scores = score_texts(docs, model, broadcast_bytes=0)
    assert_same_rows(distributed_scores, score_texts(docs, model))
    assert len(collect_by_id(distributed_scores)) == len(rows) - 2


def test_page_lookup_handles_requests_split_across_arrow_batches(spark, model):
    docs = documents(spark, [*generate_markov_texts(6, 12), None, "", None])
    expected = score_texts(docs, model).toArrow()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    try:
        assert_same_rows(score_texts(docs, model, broadcast_bytes=0), expected)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_distributed_filter_handles_empty_model_and_empty_input(spark, model):
    docs = documents(spark, ["two words", None])
    empty_docs = documents(spark, [])
    scores = score_texts(docs, fit_ngram_model(empty_docs), broadcast_bytes=0)
    assert [row.score for row in scores.collect()] == [0, 0]
    assert score_texts(empty_docs, model, broadcast_bytes=0).isEmpty()


def test_ngram_requests_are_deduplicated_per_block(spark, model):
    docs = documents(spark, ["again " * 5_000] * 20).coalesce(1)
    messages = build_exchange_messages(
        docs, Exchange(NGRAM_CODEC, model.shards), order=2
    )
    # Two unigrams (the word and the end token) and the three bigrams they form.
    assert sum(messages["size"].to_pylist()) == 5


@pytest.mark.parametrize("kind", [np.int16, np.int32, np.int64, np.uint64])
def test_pack_unpack_round_trip(kind):
    limits = np.iinfo(kind)
    for values in ([], [7], [limits.min, 0, 300, limits.max]):
        restored = unpack(pack(np.array(values, kind)))
        assert (restored.dtype, restored.tolist()) == (kind, values)


def test_shuffling_words_increases_perplexity(spark, model):
    words = " ".join(generate_markov_texts(4, 20)).split()
    texts = [" ".join(words), " ".join(random.Random(1).sample(words, len(words)))]
    scores = collect_by_id(score_texts(documents(spark, texts), model))
    assert 4 * scores[0].perplexity < scores[1].perplexity


def test_singleton_ngrams_of_every_order_are_retained(spark):
    words = [f"w{n}" for n in range(200)]
    docs = documents(spark, [" ".join(words)])
    smoothing = SmoothingConfig()
    n_tokens = len(words) + 1
    weight = smoothing.trust / (1 + smoothing.half_trust_count)
    bigram_prob = weight + (1 - weight) / (n_tokens + 0.5)
    trigram_prob = weight + (1 - weight) * bigram_prob
    actual = score_texts(docs, fit_ngram_model(docs)).first()
    assert actual.perplexity == pytest.approx(1 / trigram_prob, rel=0.02)


def test_empty_models_give_every_token_probability_one(spark):
    docs = documents(spark, ["two words", None])
    empty_docs = documents(spark, [])
    assert [
        row.score for row in score_texts(docs, fit_ngram_model(empty_docs)).collect()
    ] == [0, 0]
    for limit in (0, 2**20):
        actual = collect_by_id(
            score_corpus(docs, "NULL", broadcast_bytes=limit).select(
                *_BASELINE_COLUMNS, "score"
            )
        )
        assert [tuple(actual[n]) for n in (0, 1)] == [(0, 3, 0, 0, 0), (1, 1, 0, 0, 0)]
        assert score_corpus(empty_docs, broadcast_bytes=limit).isEmpty()


@pytest.mark.parametrize(
    "route", [{}, {"broadcast_bytes": 0}, {"broadcast_bytes": 0, "fan_out": 3}]
)
def test_score_corpus_returns_exact_baseline_and_model_scores(spark, model, route):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokens_of(text))
    total = counts.total() + len(counts) + 1
    longer_than_a_block = "unheard-of " * 400_000
    texts = [
        *TRAINING_TEXTS,
        *generate_markov_texts(5, 10),
        "words never seen",
        *EDGE_CASE_TEXTS,
        longer_than_a_block,
    ]
    docs = add_conflicting_columns(documents(spark, texts))
    scored = score_corpus(docs, f"doc_id < {len(TRAINING_TEXTS)}", **route)
    assert_same_rows(
        scored.select("doc_id", "score", "perplexity"), score_texts(docs, model)
    )
    scores = collect_by_id(scored.select(*_BASELINE_COLUMNS))
    for doc_id, tokens in enumerate(map(tokens_of, texts)):
        score = sum(math.log10((counts[token] + 1) / total) for token in tokens)
        n_known = sum(token in counts for token in tokens)
        assert tuple(scores[doc_id]) == (
            doc_id,
            len(tokens),
            n_known,
            pytest.approx(score),
        )
