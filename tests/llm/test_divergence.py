"""Tests for count trees and the source audit against brute-force sums over all terms."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from oddsmith.llm import divergence
from oddsmith.llm.count_trees import CountTrees
from oddsmith.llm.divergence import AuditConfig, audit_sources, smoothed_proportions
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_words,
    make_text_table,
    add_conflicting_columns,
)


def reference_audit(rows: list[tuple], config: AuditConfig) -> list[tuple]:
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())

    def term_proportions(
        docs: list[list[bytes]], vocab: list[bytes]
    ) -> dict[bytes, int]:
        counts = Counter(term for terms in docs for term in terms)
        total = sum(counts[term] + 2 for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocab}

    def term_divergence(p: int, q: int) -> int:
        return (p - q) ** 2 // (p + q)

    docs, results = [
        (lang or "", source or "", tokenize(text)) for _, text, lang, source in rows
    ], []
    for lang in {doc[0] for doc in docs}:
        lang_docs = [doc[1:] for doc in docs if doc[0] == lang]
        doc_freq = Counter(term for _, terms in lang_docs for term in set(terms))
        vocab = [term for term, n in doc_freq.items() if n >= config.min_documents]
        q = term_proportions([terms for _, terms in lang_docs], vocab)
        texts = {
            source: [terms for s, terms in lang_docs if s == source]
            for source, _ in lang_docs
        }
        by_source = {source: term_proportions(texts[source], vocab) for source in texts}
        for source, p in by_source.items():
            source_terms = set(vocab).intersection(
                term for terms in texts[source] for term in terms
            )
            parts = {
                "term": {
                    term: term_divergence(p[term], q[term])
                    for term in source_terms
                    if p[term] > q[term]
                },
                "pair": {
                    name.encode(): sum(
                        term_divergence(p[term], other[term]) for term in vocab
                    )
                    for name, other in by_source.items()
                    if name != source
                },
            }
            for part, values in parts.items():
                ranked = enumerate(
                    sorted(values, key=lambda item: (-values[item], item)), 1
                )
                results += [
                    (lang, source, part, key.decode(), values[key], n)
                    for n, key in ranked
                ]
    return sorted(
        row for row in results if row[2] == "pair" or row[5] <= config.top_terms
    )


def make_skewed_sources() -> list[tuple]:
    """Build rows with a dominant source, small and identical ones, and groups with no vocabulary."""
    rng = random.Random(0)
    words = [*generate_words(0, 70), "Été", "été", "don't", "x1y", "日本"]

    def generate_text(source: str | None) -> str:
        frequent_words = random.Random(str(source)).sample(words, 20)
        return " ".join(rng.choices(words + 3 * frequent_words, k=rng.randrange(30)))

    sources = rng.choices(
        ["hot", "a", "b", "é", "Z", "", None], [9, 1, 1, 1, 1, 1, 1], k=150
    )
    rows = [
        (n, generate_text(s), rng.choice(["en", "en", "", None]), s)
        for n, s in enumerate(sources)
    ]
    rows += [(None, text, "en", "odd") for text in EDGE_CASE_TEXTS] + rows[:5]
    rows += [(0, "same words", "en", name) for name in ("twin1", "twin2")] * 2
    rows += [
        (1, None, "en", "mute"),
        (2, "once", "bare", "a"),
        (3, "twice", "bare", "b"),
    ]
    return [*rows, (4, "alone", "single", "a"), (5, "long " * 300_000, "en", "a")]


@pytest.mark.parametrize(
    "audit", [AuditConfig(3), AuditConfig(3, 2, 3, 2), AuditConfig(1, 0, 0, 5)]
)
def test_audit_matches_reference_regardless_of_partitioning(
    spark, no_broadcasts, many_slices, monkeypatch, audit
):
    monkeypatch.setattr(divergence, "_BROADCAST_BYTES", 0)
    rows = make_skewed_sources()
    docs = add_conflicting_columns(
        make_text_table(spark, "documents", rows)
    ).repartition(3)
    assert sorted(audit_sources(docs, audit).collect()) == reference_audit(rows, audit)


def test_audit_matches_hand_computed_example(spark):
    # With add-two smoothing, the proportions are 5/8 and 3/8 for x, reversed for y, and 1/2 pooled.
    docs = make_text_table(
        spark, "documents", [(1, "a A a, b", "l", "x"), (2, "a b-b b", "l", "y")]
    )
    assert sorted(audit_sources(docs, AuditConfig(2)).collect()) == [
        ("l", "x", "pair", "y", 2 * 62_499_999, 1),
        ("l", "x", "term", "a", 13_888_888, 1),
        ("l", "y", "pair", "x", 2 * 62_499_999, 1),
        ("l", "y", "term", "b", 13_888_888, 1),
    ]


def test_identical_subtrees_are_deduplicated_and_evaluated_once():
    counts = np.array(
        [np.tile([3, 0, 0, 1], 256), np.tile([0, 0, 0, 1], 256), np.zeros(1024, int)]
    )
    trees = CountTrees.build(*counts.nonzero(), counts[counts > 0], 3, 10)
    assert max(map(len, trees.children)) == 3 and trees.roots[2] == 0
    evaluated = []

    def cost_fn(pair: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        evaluated.extend(zip(pair, left, right))
        return 1 + 10 * left + 100 * right

    sums = trees.summed_prices(np.array([0, 1]), np.array([1, 2]), cost_fn)
    assert sums.tolist() == [256 * (4 + 40 + 100), 256 * (4 + 10)]
    assert sorted(evaluated) == [(0, 0, 0), (0, 1, 1), (0, 3, 0), (1, 0, 0), (1, 1, 0)]


def test_smoothed_proportions_avoid_integer_overflow():
    total = 9 * 10**15 + 7
    counts = [0, 10**10 + 1, 9 * 10**15]
    expected = [1 + 10**9 * (count + 2) // total for count in counts]
    assert (
        smoothed_proportions(np.array(counts), np.array([total])).tolist() == expected
    )
