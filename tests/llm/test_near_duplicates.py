"""Tests for sketches, connected components and near-duplicate detection against brute force."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from oddsmith.llm.hashing import assign_buckets, combine_hashes, mix64
from oddsmith.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from oddsmith.llm.ragged import lengths_to_offsets
from oddsmith.llm.shingles import ShingleSets
from oddsmith.llm.similarity_sketch import EMPTY, band_keys, fill_sketches
from oddsmith.llm.words import Words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    make_text_table,
    add_conflicting_columns,
)

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles_of(text: str | None) -> set:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_MAP)
    )
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def find_component_roots(n: int, edges) -> list[int]:
    roots = list(range(n))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        if low != high:
            roots = [low if root == high else root for root in roots]
    return roots


def brute_force_components(texts) -> list[int]:
    sets = list(enumerate(map(shingles_of, texts)))
    pairs = combinations(sets, 2)
    return find_component_roots(
        len(sets),
        ((i, j) for (i, a), (j, b) in pairs if a and 4 * len(a & b) >= 3 * len(a | b)),
    )


def generate_near_duplicate_texts(seed: int) -> list[str | None]:
    """Generate clusters, chains and shared passages on both sides of the similarity threshold."""
    rng = random.Random(seed)
    texts = []
    for cluster, size in enumerate([70, 30, 8, 3, 2]):
        for member in range(size):
            words = generate_words((seed, cluster), 90)
            for edit in range(rng.randint(1, 3)):
                words[rng.randrange(90)] = f"edit{member}x{edit}"
            texts.append(words)
    chain_words = generate_words((seed, "river"), 500)
    texts += [chain_words[start : start + 74] for start in rng.sample(range(420), 60)]
    passage = generate_words((seed, "passage"), 60)
    texts += [
        passage + generate_words((seed, "own", n), rng.randint(3, 40))
        for n in range(80)
    ]
    all_texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rng.shuffle(all_texts)
    return all_texts


def test_sketches_match_round_by_round_reference():
    size, lengths = 12, np.array([1, 0, 2, 7, 300])
    elements = mix64(np.arange(lengths.sum(), dtype=np.uint64))
    offsets = lengths_to_offsets(lengths)
    expected = np.full((len(lengths), size), EMPTY)
    for row, row_elements in enumerate(np.split(elements, offsets[1:-1])):
        for round_idx in range(2 * size):
            hashes = mix64(
                row_elements
                ^ combine_hashes(np.array([7], np.uint64), np.uint64(round_idx))
            )
            for hash_value, bucket in zip(
                hashes.tolist(), assign_buckets(hashes, size)
            ):
                slot = bucket if round_idx < size else round_idx - size
                expected[row, slot] = min(
                    int(expected[row, slot]), round_idx << 59 | hash_value >> 5
                )
    assert np.array_equal(fill_sketches(elements, offsets, size, 7), expected)
    assert (expected[lengths > 0] != EMPTY).all()


@pytest.mark.parametrize("unit", [1, 10, 200])
def test_sketches_estimate_jaccard_and_lsh_bands_find_pairs_at_threshold(unit):
    # Two sets of 7 units that share 6 have a Jaccard similarity of 0.75.
    pools = mix64(np.arange(500 * 8 * unit, dtype=np.uint64)).reshape(500, -1)
    a, b = (
        fill_sketches(part.ravel(), np.arange(501) * 7 * unit, 240, 1)
        for part in (pools[:, unit:], pools[:, :-unit])
    )
    estimates = (a == b).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.005) and estimates.std() < 0.03
    assert (band_keys(a, 48) == band_keys(b, 48)).any(axis=1).all()


@pytest.mark.parametrize("seed", range(4))
def test_spanning_links_match_brute_force_components(seed):
    texts = generate_near_duplicate_texts(seed)
    sets = ShingleSets.of(Words.lower_cased(pa.array(texts)), 5)
    assert sets.sizes.tolist() == [len(shingles_of(text)) for text in texts]
    assert find_component_roots(
        len(texts), sets.spanning_links(75)
    ) == brute_force_components(texts)


@pytest.mark.parametrize("seed, block_shingles", [(5, 150_000), (6, 400), (7, 60)])
def test_components_match_brute_force_for_any_block_size(
    spark, no_broadcasts, seed, block_shingles
):
    texts = generate_near_duplicate_texts(seed)
    config = NearDuplicateConfig(block_shingles=block_shingles)
    actual = collect_by_id(find_near_duplicates(documents(spark, texts), config))
    assert [
        actual[n].component_id for n in range(len(texts))
    ] == brute_force_components(texts)
    assert all(row.kept == (row.doc_id == row.component_id) for row in actual.values())


def test_threshold_is_inclusive_and_null_and_duplicate_ids_are_handled(spark):
    words = generate_words(0, 44)
    other_words = generate_words(1, 45)
    texts = {9: words, 3: words[:34], 4: other_words, 5: other_words[:34], None: words}
    rows = [(doc_id, " ".join(text)) for doc_id, text in texts.items()]
    docs = add_conflicting_columns(
        make_text_table(spark, "documents", [*rows, rows[1], (6, None), (7, None)])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and sorted(
        collect_by_id(deduplicated)
    ) == [3, 4, 5, 6, 7]
