"""Tests for URL filtering with mined association rules and allow/block lists."""

import random
import re
from collections import Counter
from itertools import combinations, compress, product

import pytest

from oddsmith.llm import url_filter
from oddsmith.llm.queries import url_verdicts
from oddsmith.llm.url_filter import (
    RuleMiningConfig,
    classify_urls,
    mine_rules,
    build_rule_list,
)
from oddsmith.operators.frames import create_local_df
from tests.llm.support import (
    collect_by_id,
    generate_words,
    make_text_table,
    add_conflicting_columns,
)

_SCHEMA = {"url": "string", "verdict": "string"}


def generate_labelled_urls(seed: int, n: int) -> list[tuple[str, str]]:
    """Generate (url, verdict) pairs, blocking URLs with "casino" or both "free" and "pills"."""
    rng, rows = random.Random(seed), []
    for _ in range(n):
        host = rng.choice(["free", "news", "shop", "wiki", "casino"])
        topics = rng.sample(["pills", "sport", "maps", "jobs", "art"], 2)
        is_blocked = host == "casino" or (host == "free" and "pills" in topics)
        rows.append(
            (
                f"https://{host}.test/{'/'.join(topics)}/7",
                "block" if is_blocked else "allow",
            )
        )
    return rows


def brute_force_rules(rows, config: RuleMiningConfig) -> dict:
    itemset_counts, rule_counts = Counter(), Counter()
    for url, verdict in rows:
        _, name, domain, *topics = re.findall("[a-z]+", url)
        tokens = sorted(
            [f"host:{name}", f"host:{domain}", *(f"path:{topic}" for topic in topics)]
        )
        for size in range(len(tokens) + 1):
            itemset_counts.update(combinations(tokens, size))
            rule_counts.update(
                (subset, verdict) for subset in combinations(tokens, size)
            )
    confidences = {
        rule: n / itemset_counts[rule[0]]
        for rule, n in rule_counts.items()
        if n >= config.min_urls
    }
    strong_rules = {
        rule: confidence
        for rule, confidence in confidences.items()
        if confidence >= config.min_confidence and confidence > confidences[(), rule[1]]
    }

    def is_redundant(tokens: tuple, confidence: float) -> bool:
        subsets = (
            subset
            for size in range(len(tokens))[::-1]
            for subset in combinations(tokens, size)
        )
        subrules = (
            (subset, verdict) for subset in subsets for verdict in ("allow", "block")
        )
        return any(strong_rules.get(subrule, 0) >= confidence for subrule in subrules)

    return {rule: c for rule, c in strong_rules.items() if not is_redundant(rule[0], c)}


@pytest.fixture(scope="module")
def mined(spark):
    invalid_rows = [
        (None, "block"),
        ("https://news.test/", None),
        ("https://news.test/", "maybe"),
    ]
    return mine_rules(
        create_local_df(
            spark, generate_labelled_urls(1, 700) + invalid_rows * 30, _SCHEMA
        )
    )


def test_mined_rules_match_brute_force(mined):
    actual = {
        (tuple(rule.tokens), rule.verdict): rule.confidence for rule in mined.collect()
    }
    assert actual == pytest.approx(
        brute_force_rules(generate_labelled_urls(1, 700), RuleMiningConfig())
    )
    assert actual[("host:free", "path:pills"), "block"] == 1


@pytest.mark.parametrize("basket_tokens", [0, 10])
def test_mines_all_rules_from_long_urls(spark, basket_tokens):
    # Synthetic URLs labelled by a noisy XOR of "red" and "fox", so neither is predictive alone.
    rng, filler_words, rows = random.Random(5), generate_words(5, 14), []
    for _ in range(300):
        signal_words = [word for word in ("red", "fox") if rng.random() < 0.5]
        topics = rng.sample(filler_words, rng.choice([2, 5, 12, 13])) + signal_words
        verdict = (
            "block" if (len(signal_words) == 1) == (rng.random() < 0.9) else "allow"
        )
        rows.append((f"https://news.test/{'/'.join(topics)}", verdict))
    rows += [(url, "allow") for url, _ in rows[:30]]
    config = RuleMiningConfig(basket_tokens=basket_tokens)

    rules = mine_rules(create_local_df(spark, rows, _SCHEMA), config).collect()
    actual = {(tuple(rule.tokens), rule.verdict): rule.confidence for rule in rules}
    assert len(actual) == len(rules) and actual == pytest.approx(
        brute_force_rules(rows, config)
    )
    assert (("path:fox", "path:red"), "allow") in actual
    assert max(len(tokens) for tokens, _ in actual) > 4


@pytest.mark.parametrize("basket_tokens", [0, 4, 10])
def test_rule_length_is_not_capped(spark, monkeypatch, basket_tokens):
    monkeypatch.setattr(url_filter, "_ITEMS_PER_RUN", 7)
    monkeypatch.setattr(url_filter, "_COPIES_PER_SLICE", 3)
    # Synthetic URLs that are blocked only if they contain all six words.
    words = ["ant", "bee", "cat", "dog", "eel", "fox"]
    rows = 10 * [
        (
            f"https://news.test/{'/'.join(compress(words, mask))}",
            "block" if all(mask) else "allow",
        )
        for mask in product([False, True], repeat=len(words))
    ]
    config = RuleMiningConfig(basket_tokens=basket_tokens)

    rules = mine_rules(create_local_df(spark, rows, _SCHEMA), config).collect()
    actual = {(tuple(rule.tokens), rule.verdict): rule.confidence for rule in rules}
    assert actual == pytest.approx(brute_force_rules(rows, config))
    assert actual[tuple(f"path:{word}" for word in words), "block"] == 1


def test_does_not_enumerate_all_subsets_of_repeated_long_url(spark):
    # Synthetic URLs: forty words that are usually blocked together but allowed individually.
    words = sorted(generate_words(7, 40))
    long_url = f"https://a/{'/'.join(words)}"
    rows = [(long_url, "block")] * 18 + [(long_url, "allow")] * 2
    rows += [(f"https://a/{word}", "allow") for word in words] * 5
    rules = mine_rules(create_local_df(spark, rows, _SCHEMA)).collect()
    pairs = combinations([f"path:{word}" for word in words], 2)
    assert sorted(tuple(rule.tokens) for rule in rules) == list(pairs)
    assert {(rule.verdict, rule.confidence) for rule in rules} == {("block", 0.9)}


def test_collapses_tokens_that_always_cooccur(spark):
    words = generate_words(6, 2_000)
    path = "/".join(words)
    rows = [
        (f"https://a/{path}", "block"),
        (f"https://b/{path}", "allow"),
        ("https://a/", "allow"),
    ]
    rules = mine_rules(create_local_df(spark, rows * 10, _SCHEMA)).collect()
    assert {(*rule.tokens, rule.verdict) for rule in rules} == {
        ("host:b", "allow"),
        ("host:a", f"path:{min(words)}", "block"),
    }


def test_mined_rules_classify_unseen_urls(spark, mined, no_broadcasts):
    urls, expected = zip(*generate_labelled_urls(2, 200))
    pages_df = make_text_table(spark, "pages", enumerate(urls))
    verdicts = collect_by_id(
        classify_urls(pages_df, build_rule_list(spark, {}), mined), "page_id"
    )
    assert tuple(verdicts[n].verdict for n in range(200)) == expected


def test_rule_list_takes_precedence_and_edge_cases_are_classified(spark, mined):
    entries = {"test/a/": "block", "Casino.test/a/": "allow"}
    entries |= {"ab.org/": "allow", "org/ab/": "block"}
    expected = {
        "http://x.CASINO.test/a/b": ("casino.test/a/", "allow", None),
        "http://mycasino.test/a/": ("test/a/", "block", None),
        "http://casino.test/A/": (None, "block", "host:casino"),
        "http://ab.org/ab/": ("ab.org/", "allow", None),
        f"http://free.test/{'/'.join(generate_words(0, 30_000, 'xyz'))}/pills": (
            None,
            "block",
            "host:free path:pills",
        ),
        "casino.test/a/": (None, "allow", None),
        None: (None, "allow", None),
    }
    rows = list(zip([None, *range(6)], expected))
    pages_df = add_conflicting_columns(make_text_table(spark, "pages", rows * 2))
    classified_df = classify_urls(pages_df, build_rule_list(spark, entries), mined)
    verdicts = collect_by_id(classified_df, "page_id")
    for page_id, url in rows:
        row = verdicts[page_id]
        assert (row.rule, row.verdict, row.mined_rule) == expected[url]
    assert (verdicts[4].host, verdicts[4].path, verdicts[5].host) == ("", "", "")
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )


def test_frequent_long_url_does_not_cause_combinatorial_explosion(spark):
    long_url = f"https://spam.test/{'/'.join(generate_words(3, 60))}"
    labelled_df = create_local_df(
        spark, generate_labelled_urls(1, 100) + [(long_url, "block")] * 50, _SCHEMA
    )
    pages_df = make_text_table(spark, "pages", [(1, long_url)])
    assert (
        classify_urls(pages_df, build_rule_list(spark, {}), mine_rules(labelled_df))
        .first()
        .verdict
        == "block"
    )


def test_support_and_confidence_count_all_tokens_of_long_urls(spark):
    filler_words = generate_words(4, 25)
    long_url = f"https://{'.'.join(filler_words)}/red/fox"
    rows = [(long_url, "block")] * 30 + [(long_url, "allow"), ("https://a/", "block")]
    for path, n_allowed, n_blocked in (
        ("red/fox", 40, 0),
        ("red", 10, 20),
        ("fox", 10, 20),
    ):
        rows += [(f"https://a/{path}", "allow")] * n_allowed
        rows += [(f"https://a/{path}", "block")] * n_blocked
    rules = mine_rules(create_local_df(spark, rows, _SCHEMA)).collect()

    for rule in rules:
        words = {token.partition(":")[2] for token in rule.tokens}
        verdicts = [
            verdict for url, verdict in rows if words <= set(re.findall("[a-z]+", url))
        ]
        support_count = verdicts.count(rule.verdict)
        expected = (support_count / len(verdicts), support_count / len(rows))
        assert (rule.confidence, rule.support) == pytest.approx(expected), rule
    assert {(f"host:{word}",) for word in filler_words} <= {
        tuple(rule.tokens) for rule in rules
    }


def test_mined_rule_selection_matches_brute_force_including_ties(spark):
    rng = random.Random(8)
    words = sorted(generate_words(8, 7))
    antecedents = [
        antecedent for size in (1, 2, 3) for antecedent in combinations(words, size)
    ]
    rules = [
        (
            [f"path:{word}" for word in antecedent],
            verdict,
            rng.choice([0.8, 0.9]),
            rng.choice([0.1, 0.2]),
        )
        for antecedent in rng.sample(antecedents, 30)
        for verdict in rng.sample(["allow", "block"], rng.randint(1, 2))
    ]
    schema = {"key": "string", "tokens": "array<string>", "verdict": "string"}
    schema |= {"confidence": "double", "support": "double"}
    rules_df = create_local_df(
        spark, [(rng.choice(rule[0]), *rule) for rule in rules], schema
    )
    paths = [
        list(compress(words, mask))
        for mask in product([False, True], repeat=len(words))
    ]
    pages_df = make_text_table(
        spark, "pages", enumerate(f"https://a/{'/'.join(p)}" for p in paths)
    )

    verdicts = collect_by_id(
        classify_urls(pages_df, build_rule_list(spark, {}), rules_df), "page_id"
    )
    for page_id, path in enumerate(paths):
        matching_rules = [
            (confidence, support, -len(tokens), verdict == "block", " ".join(tokens))
            for tokens, verdict, confidence, support in rules
            if {token.removeprefix("path:") for token in tokens} <= set(path)
        ]
        actual = verdicts[page_id]
        assert (actual.verdict == "block", actual.mined_rule) == max(
            matching_rules, default=(0, None)
        )[-2:]


def test_url_verdicts_blocks_unlabelled_pages_using_mined_rules(spark, tmp_path):
    urls, expected = zip(*generate_labelled_urls(9, 900))
    pages = [(n, f"{url.removesuffix('7')}{n}") for n, url in enumerate(urls)]
    labels = [
        (n, 1, int(verdict == "block")) for n, verdict in enumerate(expected[:700])
    ]
    for name, rows in {"pages": pages, "labels": labels}.items():
        make_text_table(spark, name, rows).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    verdicts = collect_by_id(url_verdicts(spark, str(tmp_path)), "page_id")
    assert tuple(verdicts[n].verdict for n in range(900)) == expected
    assert "block" in expected[700:]
