"""Tests for script detection, Viterbi decoding and the resulting language spans."""

import math
import random
from collections import Counter
from itertools import groupby, pairwise, product

import numpy as np
import pytest

from oddsmith.errors import TrainingError
from oddsmith.llm.language_id import fit_language_id_model, identify_languages
from oddsmith.llm.ragged import lengths_to_offsets
from oddsmith.llm.scripts import SCRIPTS, script_indices
from oddsmith.llm.viterbi import viterbi_decode
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    make_text_table,
    add_conflicting_columns,
)

# Three synthetic languages, two of which share a script and most of their letters.
_ALPHABETS = {"aa": "abcdefghé", "bb": "efghijklé", "cy": "абвгдежз"}


def generate_language_text(language: str, seed: int, n_words: int) -> str:
    return " ".join(generate_words(seed, n_words, _ALPHABETS[language]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_language_text(language, n, 200), language)
        for language in _ALPHABETS
        for n in range(20)
    ]
    invalid_rows = [
        (1, None, "aa"),
        (2, "", "aa"),
        (3, generate_language_text("cy", 1, 9_000), None),
    ]
    return fit_language_id_model(
        add_conflicting_columns(
            make_text_table(spark, "documents", rows + invalid_rows)
        )
    )


def test_detects_scripts_by_code_point_range():
    actual = script_indices(
        np.array([ord(character) for character in " aÉЖαあ語한1😀"])
    )
    expected = "Other Latin Latin Cyrillic Greek Kana Han Hangul Other Other"
    assert [SCRIPTS[script] for script in actual] == expected.split()


@pytest.mark.parametrize("penalty", [0.0, 0.7, 3.0])
def test_viterbi_matches_exhaustive_search(penalty):
    rng = np.random.default_rng(1)
    offsets = lengths_to_offsets(rng.integers(0, 7, 40))
    scores = rng.normal(size=(3, offsets[-1]))
    scores[0, rng.random(offsets[-1]) < 0.2] = -np.inf
    labels = viterbi_decode(scores, offsets, penalty)
    for start, stop in pairwise(offsets):
        path_scores = {
            path: sum(scores[label, start + i] for i, label in enumerate(path))
            - penalty * sum(a != b for a, b in pairwise(path))
            for path in product(range(3), repeat=stop - start)
        }
        assert tuple(labels[start:stop]) == max(path_scores, key=path_scores.get)


def test_splits_mixed_text_at_language_boundaries(spark, model):
    parts = [("aa", 15), ("cy", 1), ("bb", 60), ("aa", 12)]
    passages = [
        f"{generate_language_text(language, 100 + n, n)}.\n" for language, n in parts
    ]
    text = "".join(passages)
    (row,) = identify_languages(documents(spark, [text]), model).collect()
    assert [span.lang for span in row.spans] == [language for language, _ in parts]
    assert [text[span.start : span.stop] for span in row.spans] == passages
    letter_fraction = sum(map(str.isalpha, passages[2])) / sum(map(str.isalpha, text))
    assert (row.lang_pred, row.score) == (
        "bb",
        pytest.approx(letter_fraction, abs=1e-4),
    )


def test_switch_penalty_suppresses_single_word_span(spark, model):
    docs = documents(
        spark,
        [
            f"{generate_language_text('aa', 50, 20)} ijk {generate_language_text('aa', 51, 20)}"
        ],
    )
    assert len(identify_languages(docs, model).first().spans) == 1
    assert len(identify_languages(docs, model, switch_penalty=2).first().spans) == 3


def test_handles_edge_case_texts_and_ids(spark, model):
    texts = [*EDGE_CASE_TEXTS, "αβγ δεζ", generate_language_text("bb", 60, 60_000)]
    predictions = collect_by_id(
        identify_languages(add_conflicting_columns(documents(spark, texts)), model)
    )
    for doc_id, text in enumerate(texts):
        row, has_letter = predictions[doc_id], any(map(str.isalpha, text or ""))
        assert (
            row.lang_pred in (_ALPHABETS if has_letter else ["und"])
            and 0 <= row.score <= 1
        )
        assert "".join(text[s.start : s.stop] for s in row.spans) == (
            text if has_letter else ""
        )
    unknown_script = predictions[len(texts) - 2]
    long_text = predictions[len(texts) - 1]
    assert (unknown_script.lang_pred, unknown_script.score, long_text.lang_pred) == (
        "aa",
        0,
        "bb",
    )

    with_duplicates = make_text_table(
        spark, "documents", [(None, None), (1, "жз"), (1, "жз")]
    ).repartition(3)
    rows = identify_languages(with_duplicates, model).collect()
    assert sorted((r.lang_pred, r.doc_id) for r in rows) == [
        ("cy", 1),
        ("cy", 1),
        ("und", None),
    ]


def test_training_with_no_languages_or_too_many(spark):
    docs = documents(spark, ["some words"])
    assert (
        identify_languages(docs, fit_language_id_model(docs)).first().lang_pred == "und"
    )
    rows = [(n, "word", str(n)) for n in range(5)]
    with pytest.raises(TrainingError):
        fit_language_id_model(
            make_text_table(spark, "documents", rows), max_weights=1_024
        )


def test_distinguishes_a_thousand_languages(spark):
    # Synthetic languages, each with a random six-letter alphabet.
    alphabets = [
        random.Random(n).sample("abcdefghijklmnopqrstuvwxyz", 6) for n in range(1_000)
    ]
    rows = [
        (n, " ".join(generate_words(n, 200, alphabet)), str(n))
        for n, alphabet in enumerate(alphabets)
    ]
    model = fit_language_id_model(
        make_text_table(spark, "documents", rows), max_weights=2**21
    )
    assert len(model.languages) * model.buckets <= 2**21
    held_out = documents(
        spark, [" ".join(generate_words(-1, 20, alphabet)) for alphabet in alphabets]
    )
    predictions = collect_by_id(identify_languages(held_out, model))
    assert sum(row.lang_pred == str(n) for n, row in predictions.items()) > 980


def test_spans_match_exact_counts_and_exhaustive_search(spark, model):
    def char_ngrams(word: str) -> list[str]:
        padded = f" {word} "
        return [
            *word,
            *(padded[i : i + n] for n in (2, 3) for i in range(len(padded) - n + 1)),
        ]

    counts = {
        lang: Counter(
            g
            for n in range(20)
            for w in generate_language_text(lang, n, 200).split()
            for g in char_ngrams(w)
        )
        for lang in _ALPHABETS
    }
    totals = {lang: counter.total() for lang, counter in counts.items()}

    def word_score(word: str, lang: str) -> float:
        if (word[0] in _ALPHABETS["cy"]) != (lang == "cy"):
            return -math.inf
        score = 0.0
        for gram in char_ngrams(word):
            probs = {other: counts[other][gram] / totals[other] for other in counts}
            background = (sum(probs.values()) / len(probs) + 1 / model.buckets) / 2
            score += math.log(0.99 * probs[lang] + 0.01 * background) / 3
        return score

    def best_path(words: list[str]) -> tuple[str, ...]:
        scores = [
            {lang: word_score(word, lang) for lang in _ALPHABETS} for word in words
        ]
        return max(
            product(_ALPHABETS, repeat=len(words)),
            key=lambda path: sum(score[lang] for score, lang in zip(scores, path))
            - 12 * sum(a != b for a, b in pairwise(path)),
        )

    rng = random.Random(3)
    alphabets = [*_ALPHABETS.values(), "aefghi"]
    texts = [
        [generate_words((n, pos), 1, rng.choice(alphabets))[0] for pos in range(6)]
        for n in range(60)
    ]
    predictions = collect_by_id(
        identify_languages(documents(spark, map(" ".join, texts)), model)
    )
    n_matches = 0
    for doc_id, words in enumerate(texts):
        text, runs = " ".join(words), groupby(best_path(words))
        spans = [
            (s.lang, len(text[s.start : s.stop].split()))
            for s in predictions[doc_id].spans
        ]
        n_matches += spans == [(lang, len(list(run))) for lang, run in runs]
    # Hash collisions between n-grams can change the result when scores are nearly tied.
    assert n_matches >= 57
