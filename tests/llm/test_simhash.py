"""Tests for SimHash fingerprints and pigeonring search against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from oddsmith.llm.pigeonring import (
    PigeonringConfig,
    find_candidate_pairs,
    find_hamming_links,
)
from oddsmith.llm.queries import fingerprint_components
from oddsmith.llm.simhash import (
    SimHashConfig,
    drop_similar_fingerprints,
    fingerprint_texts,
)
from oddsmith.llm.tables import read_text_table
from oddsmith.operators.frames import create_local_df
from oddsmith.sources.scratch import ScratchSpace
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    make_text_table,
    add_conflicting_columns,
)
from tests.llm.test_near_duplicates import find_component_roots


def reference_fingerprint(text: str | None, width: int) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + width]), 42) for i in starts
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_pairs_within_distance(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def flip_random_bits(
    rng: random.Random, fingerprint: int, n_bits: int, positions=range(64)
) -> int:
    return fingerprint ^ sum(1 << bit for bit in rng.sample(positions, n_bits))


@pytest.mark.parametrize("width", [1, 4])
def test_fingerprints_match_majority_vote_reference(spark, width):
    texts = [
        *EDGE_CASE_TEXTS,
        "tied votes",
        "five words give two shingles",
        " ".join(generate_words(0, 30_000)),
    ]
    actual = collect_by_id(
        fingerprint_texts(
            add_conflicting_columns(documents(spark, texts)), SimHashConfig(width)
        )
    )
    expected = [reference_fingerprint(text, width) for text in texts]
    assert [actual[n].fingerprint % 2**64 for n in range(len(texts))] == expected


def test_corpus_components_match_brute_force(spark, corpus):
    docs = read_text_table(spark, corpus, "documents").orderBy("doc_id").collect()
    fingerprints = [reference_fingerprint(doc.text, 4) for doc in docs]
    roots = find_component_roots(len(docs), find_pairs_within_distance(fingerprints, 4))
    expected = [
        (doc.doc_id, f"{fingerprint:016x}", docs[root].doc_id, doc is docs[root])
        for doc, fingerprint, root in zip(docs, fingerprints, roots)
    ]
    assert sorted(fingerprint_components(spark, corpus).collect()) == expected
    assert len(set(roots)) < len(set(fingerprints)) < len(docs)


@pytest.mark.parametrize(
    "search",
    [
        PigeonringConfig(),
        PigeonringConfig(4, 5, 40),
        PigeonringConfig(2, 1, 4),
        PigeonringConfig(7, 3, 128),
    ],
)
def test_splitting_oversized_buckets_preserves_components(spark, no_broadcasts, search):
    rng = random.Random(1)
    max_distance = search.max_distance
    originals = [rng.getrandbits(64) for _ in range(300)]
    variants = [
        flip_random_bits(rng, original, max_distance + n % 2)
        for n, original in enumerate(originals)
    ]
    cluster = [
        flip_random_bits(rng, 2**64 - 1, max_distance + 1, range(0, 64, 3))
        for _ in range(400)
    ]
    fingerprints = sorted({0, *originals, *variants, *cluster})
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    table = create_local_df(
        spark, enumerate(signed), {"node": "bigint", "fingerprint": "bigint"}
    )
    with ScratchSpace(spark) as scratch:
        edges = find_hamming_links(table, scratch, search).collect()
    assert find_component_roots(len(fingerprints), edges) == find_component_roots(
        len(fingerprints), find_pairs_within_distance(fingerprints, max_distance)
    )


def test_chain_filter_prunes_nearly_all_pairs_in_a_bucket():
    fingerprints = np.random.default_rng(0).integers(
        2**64, size=500, dtype=np.uint64
    ) << np.uint64(13)
    fingerprints[7] = fingerprints[300] ^ np.uint64(
        1 << 13 | 1 << 26 | 1 << 39 | 1 << 63
    )
    chain_masks = np.array([[2**13 - 1, 2**26 - 1, 2**39 - 1, 2**52 - 1]], np.uint64)
    assert PigeonringConfig().budgets == [0, 1, 2, 3]
    candidates = np.hstack(
        list(
            find_candidate_pairs(
                fingerprints, np.array([500]), chain_masks, PigeonringConfig().budgets
            )
        )
    )
    assert candidates.T.tolist() == [[7, 300]]


def test_deduplicates_blank_texts_and_handles_null_and_duplicate_ids(spark):
    text = " ".join(generate_words(0, 50))
    rows = [
        (5, text),
        (2, text.upper()),
        (2, "0"),
        (None, "b"),
        (7, None),
        (8, " "),
        (9, "c"),
    ]
    docs = add_conflicting_columns(
        make_text_table(spark, "documents", [*rows, rows[-1]])
    )
    deduplicated = drop_similar_fingerprints(docs)
    assert deduplicated.columns == docs.columns and sorted(
        collect_by_id(deduplicated)
    ) == [2, 7, 9]


def test_rejects_bucket_size_too_small_to_reach_by_splitting():
    with pytest.raises(ValueError):
        PigeonringConfig(max_distance=4, bucket_size=15)
