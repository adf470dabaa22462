"""Tests for importance weights and importance resampling."""

import math
import re
from collections import Counter
from itertools import pairwise
from struct import pack

import numpy as np
import pyarrow as pa
import pytest

from oddsmith.llm import tables
from oddsmith.llm.importance import (
    ResamplingConfig,
    classify_quality,
    drop_low_quality,
    estimate_high_quality_count,
    fit_log_ratios,
    gumbel_top_k,
    hash_ngrams,
    compute_log_weights,
)
from oddsmith.operators.frames import aggregate, derive, create_local_df, project
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    spark_xxhash64,
    make_text_table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows


def test_tokens_are_word_or_punctuation_runs_and_bigrams_do_not_cross_texts():
    rows, buckets = hash_ngrams(pa.array(["é1!! é1", None, "é1 é1", ""]), 1_000)
    assert rows.tolist() == [0, 0, 0, 2, 2, 0, 0, 2]
    assert len(set(buckets[[0, 2, 3, 4]])) == 1 and buckets[1] != buckets[0]
    assert buckets[5] != buckets[6] and buckets[7] == 1_000


def test_log_weights_match_hand_computed_example(spark):
    config = ResamplingConfig(buckets=99, passage_grams=1)
    docs = derive(documents(spark, ["a", "a", "a", "b"]), good="doc_id < 2")
    weights = collect_by_id(
        compute_log_weights(docs, fit_log_ratios(docs, config), config)
    )
    raw_prob = (3 + 1) / (4 + 100)
    assert weights[0].log_weight == pytest.approx(
        math.log((2 + 100 * raw_prob) / 102 / raw_prob)
    )
    assert weights[3].log_weight == pytest.approx(math.log(100 / 102))


def test_sampling_is_proportional_to_weights_regardless_of_partitioning(
    spark, many_slices
):
    weights = project(spark.range(60_000), doc_id="id", log_weight="ln(1 + id % 3)")
    sampled = gumbel_top_k(weights, 1_800).filter("kept")
    counts = np.bincount([row.doc_id % 3 for row in sampled.collect()])
    assert counts.sum() == 1_800 and counts == pytest.approx([300, 600, 900], abs=60)
    assert_same_rows(
        gumbel_top_k(weights.repartition(5), 1_800).filter("kept"), sampled
    )


def test_classifies_held_out_documents(spark, corpus, monkeypatch, no_broadcasts):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 0)
    docs, labels = (
        tables.read_text_table(spark, corpus, name) for name in ("documents", "labels")
    )
    predictions = classify_quality(docs, labels.filter("doc_id % 2 = 0"))
    held_out = predictions.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        aggregate(held_out, ["quality"], share="avg(int(kept))").collect()
    )
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.1


def test_without_labels_keeps_texts_with_tokens_and_handles_null_and_duplicate_ids(
    spark,
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, EDGE_CASE_TEXTS[3]), (None, "nameless")]
    docs = add_conflicting_columns(make_text_table(spark, "documents", rows))
    filtered = drop_low_quality(
        docs, make_text_table(spark, "labels", [(None, 1), (4, None)])
    )
    assert filtered.columns == docs.columns
    assert sorted(collect_by_id(filtered)) == list(range(3, len(EDGE_CASE_TEXTS)))


def test_samples_exactly_k_of_identical_texts(spark):
    labels = make_text_table(spark, "labels", [(0, 1), (0, 0), (1, 1)])
    predictions = classify_quality(
        documents(spark, ["the same text"] * 30), labels, k=7
    ).collect()
    assert sorted(row.draw for row in predictions if row.kept) == list(range(1, 8))


def plain_grams(text: str | None) -> list:
    tokens = re.findall(r"\w+|[^\w\s]+", text or "")
    return [*tokens, *(() if a == b else (a, b) for a, b in pairwise(tokens))]


def test_weights_and_sample_ranks_match_unhashed_reference(spark):
    # The synthetic texts have few enough n-grams to avoid bucket collisions. One spans two chunks.
    texts = [
        "the cat sat.",
        "the dog sat, é",
        "buy buy now!!!",
        "the cat " * 150_000,
        None,
    ]
    texts += ["the cat sat."] * 5
    labels = make_text_table(spark, "labels", [(0, 1), (1, 1), (2, 0)])
    config = ResamplingConfig(buckets=2**16)
    actual = collect_by_id(classify_quality(documents(spark, texts), labels, 4, config))

    ngrams = list(map(plain_grams, texts))
    n_buckets = config.buckets + 1
    raw, target = (
        Counter(gram for doc_ngrams in part for gram in doc_ngrams)
        for part in (ngrams, ngrams[:2])
    )
    raw_probs = {gram: (n + 1) / (raw.total() + n_buckets) for gram, n in raw.items()}
    target_probs = {
        g: (target[g] + n_buckets * p) / (target.total() + n_buckets)
        for g, p in raw_probs.items()
    }
    weights = {
        doc_id: 256
        * np.mean(
            [math.log(target_probs[gram] / raw_probs[gram]) for gram in doc_ngrams]
        )
        for doc_id, doc_ngrams in enumerate(ngrams)
        if doc_ngrams
    }

    def gumbel_score(doc_id: int) -> float:
        bits = spark_xxhash64(pack("<q", doc_id), pack("<i", config.seed)) % 2**64 >> 12
        return weights[doc_id] - math.log(-math.log((bits + 0.5) / 2**52))

    assert tuple(actual[4]) == (4, None, None, False)
    for rank, doc_id in enumerate(
        sorted(weights, key=gumbel_score, reverse=True), start=1
    ):
        assert tuple(actual[doc_id]) == (
            doc_id,
            pytest.approx(weights[doc_id]),
            rank,
            rank <= 4,
        )


def test_tied_thresholds_resolve_to_the_midpoint(spark):
    rows = [(step + 0.5, {0: False, 9: True}.get(step)) for step in range(10)]
    assert (
        estimate_high_quality_count(
            create_local_df(spark, rows, {"log_weight": "double", "good": "boolean"})
        )
        == 5
    )
