"""URL filtering with a curated allow/block list and rules mined from labels, without Python UDFs.

FP-growth finds sets of URL tokens associated with a verdict, and each URL is classified by its
highest-confidence matching rule (Liu, Hsu and Ma, 1998). Both kinds of rule use inverted indexes,
so a URL is only compared with rules that share a token or domain with it.

FP-growth enumerates every frequent subset of a basket, and a recurring 40-token URL has a trillion
subsets. Baskets are therefore recursively split into conditional bases until all are short, using
the database projection of Han, Pei, Yin and Mao (2004). The conditional base of a token prefix
(``stem``) contains all URLs with those tokens, restricted to the tokens that could still improve
the rule.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession

from oddsmith.functions.sql import double, literal, is_in, struct
from oddsmith.llm.urls import ascii_lower, url_host, url_path, url_query
from oddsmith.operators.frames import (
    aggregate,
    derive,
    explode_rows,
    project,
    union_all,
)
from oddsmith.session import get_shuffle_partitions
from oddsmith.sources.scratch import ScratchSpace, materialize

ALLOW, BLOCK = "allow", "block"

_HAS_VERDICT = is_in("verdict", (ALLOW, BLOCK))
_UNDECIDED = "n_blocked NOT IN (0, n)"
_TALLY = {"n": "count(*)", "n_blocked": f"count_if(verdict = '{BLOCK}')"}
_SUMS = {name: f"sum({name})" for name in _TALLY}
_RAREST_FIRST = "sort_array(collect_list(item))"

# Approximate item limit per FP-growth run, since the frequent-item list is sent to every task.
_ITEMS_PER_RUN = 100_000
_COPIES_PER_SLICE = 10_000


@dataclass(frozen=True)
class RuleMiningConfig:
    """Thresholds for association rule mining.

    A rule must hold for at least a ``min_support`` fraction of the labelled URLs and for at least
    ``min_urls`` URLs. Conditional bases are split until no basket exceeds ``basket_tokens`` tokens.
    This does not truncate baskets, so the mined rules are the same for any ``basket_tokens``.
    """

    min_support: float = 0.002
    min_urls: int = 10
    min_confidence: float = 0.8
    basket_tokens: int = 10


def url_tokens(url: str) -> str:
    """Return SQL for a URL's distinct alphabetic tokens, prefixed by part, e.g. ``host:casino``."""
    parts = {"host": url_host(url), "path": url_path(url), "query": url_query(url)}
    prefixed_tokens = (
        rf"transform(regexp_extract_all(lower({part}), r'\p{{L}}+', 0), t -> concat('{name}:', t))"
        for name, part in parts.items()
    )
    return f"array_distinct(concat({', '.join(prefixed_tokens)}))"


def build_rule_list(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Parse entries like ``example.com/en/`` into rows of ``host``, ``path`` and ``verdict``."""
    entries = [[*rule.partition("/"), verdict] for rule, verdict in verdicts.items()]
    rows = spark.sql(
        f"SELECT explode(CAST({literal(entries)} AS array<array<string>>)) AS entry"
    )
    return project(
        rows, host="entry[0]", path="concat(entry[1], entry[2])", verdict="entry[3]"
    )


def mine_rules(
    labelled: DataFrame, config: RuleMiningConfig = RuleMiningConfig()
) -> DataFrame:
    """Mine association rules from ``url`` and ``verdict`` rows, ignoring unrecognized verdicts.

    Each rule has ``tokens``, ``verdict``, ``confidence``, ``support`` and an index ``key``, which
    is its rarest token. Rules that do not improve on the verdict's base rate or on a more general
    rule are pruned. In multi-token rules, tokens that occur in exactly the same URLs are
    represented by the alphabetically first one. Returns no rules if there are no labels.
    """
    valid_urls = labelled.filter(f"url IS NOT NULL AND {_HAS_VERDICT}")
    tokenized = project(
        valid_urls,
        "verdict",
        url_no="monotonically_increasing_id()",
        tokens=url_tokens("url"),
    )
    with ScratchSpace(labelled.sparkSession) as scratch:
        urls = scratch.table(tokenized)
        totals = aggregate(urls, [], **_TALLY).first()
        n_urls = max(totals.n, 1)
        min_count = max(config.min_urls, config.min_support * n_urls)

        token_rows = project(urls, "url_no", "verdict", token="explode(tokens)")
        token_counts = aggregate(
            token_rows, ["token"], **_TALLY, holders="bit_xor(xxhash64(url_no))"
        )
        frequent = scratch.table(token_counts.filter(f"n >= {double(min_count)}"))
        baskets = scratch.table(
            _build_baskets(token_rows, frequent.filter(f"n < {n_urls}"))
        )
        singletons = project(frequent, *_TALLY, tokens="array(token)")
        itemsets = union_all(
            [singletons, *_mine_itemsets(baskets, min_count, config, scratch)]
        )

        verdict_counts = {BLOCK: totals.n_blocked, ALLOW: n_urls - totals.n_blocked}
        strong = scratch.table(
            _select_strong_rules(
                itemsets, verdict_counts, min_count, config.min_confidence
            )
        )
        rules = scratch.table(
            _with_rarest_token_key(_prune_by_parent_rules(strong), frequent)
        )
        return materialize(_drop_redundant_rules(rules))


def _build_baskets(token_rows: DataFrame, frequent: DataFrame) -> DataFrame:
    """Build the root conditional base (empty ``stem``): distinct ``items`` baskets with URL counts.

    An item is a candidate token paired with its count in the base. Tokens that occur with only one
    verdict are excluded, since no larger itemset can improve on them.
    """
    distinct = aggregate(
        frequent.filter(_UNDECIDED), [*_TALLY, "holders"], token="min(token)"
    )
    items = token_rows.join(
        project(distinct, "token", item="struct(n, token)"), "token"
    )
    baskets = aggregate(items, ["url_no", "verdict"], items=_RAREST_FIRST).filter(
        "size(items) > 1"
    )
    return derive(
        aggregate(baskets, ["items"], **_TALLY), stem="CAST(array() AS array<string>)"
    )


def _mine_itemsets(
    bases: DataFrame, least: float, config: RuleMiningConfig, scratch: ScratchSpace
) -> Iterator[DataFrame]:
    """Yield DataFrames of URL counts covering each candidate multi-token itemset exactly once."""
    is_long = f"size(items) > {config.basket_tokens}"
    short_bases = []
    while not bases.filter(is_long).isEmpty():
        stems_to_split = bases.filter(is_long).select("stem").distinct()
        short_bases.append(bases.join(stems_to_split, "stem", "anti"))
        headers, bases = _build_conditional_bases(
            bases.join(stems_to_split, "stem", "semi"), least, scratch
        )
        yield project(headers, *_TALLY, tokens="sort_array(array_append(stem, token))")
    if short_bases:
        bases = scratch.table(union_all([bases, *short_bases]))

    n_items = project(bases, "stem", token="explode(items.token)").distinct().count()
    n_runs = math.ceil(n_items / _ITEMS_PER_RUN)
    bucketed = derive(bases, run=f"pmod(xxhash64(stem), {max(n_runs, 1)})")
    for run, n_baskets in aggregate(bucketed, ["run"], n="sum(n)").collect():
        yield _fp_growth(bucketed.filter(f"run = {run}"), n_baskets, least)


def _build_conditional_bases(
    bases: DataFrame, least: float, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Build a conditional base for each item from the items that follow it.

    Returns the header table of token counts and the projected baskets. A token is pruned from a
    base if it is infrequent there, occurs with only one verdict, or together with the stem matches
    the same URLs as a smaller itemset. No larger itemset containing both could then be kept.
    """
    # Repartition: Spark sizes tasks by bytes, but each row expands quadratically in its item count.
    repartitioned = bases.repartition(
        get_shuffle_partitions(bases.sparkSession), "stem", "items"
    )
    keyed = derive(
        repartitioned, basket="unhex(sha2(array_join(items.token, ' '), 256))"
    )
    exploded = keyed.selectExpr("*", "posexplode(items) AS (at, added)")
    item_pairs = project(
        derive(exploded, item="explode(slice(items, at + 2, size(items)))"),
        "basket",
        *_TALLY,
        stem="array_append(stem, added.token)",
        token="item.token",
        n_of_part="least(added.n, item.n)",
    )
    counts = aggregate(item_pairs, ["stem", "token", "n_of_part"], **_SUMS)
    has_min_support = f"greatest(n_blocked, n - n_blocked) >= {double(least)}"
    headers = scratch.table(counts.filter(f"n < n_of_part AND {has_min_support}"))

    candidates = project(
        headers.filter(_UNDECIDED), "stem", "token", item="struct(n, token)"
    )
    basket_items = item_pairs.join(candidates, ["stem", "token"])
    baskets = aggregate(basket_items, ["stem", "basket", *_TALLY], items=_RAREST_FIRST)
    merged = aggregate(baskets.filter("size(items) > 1"), ["stem", "items"], **_SUMS)
    return headers, scratch.table(merged)


def _fp_growth(bases: DataFrame, n_baskets: int, least: float) -> DataFrame:
    """Run FP-growth and return URL counts for itemsets that extend a stem by two or more items.

    An itemset must occur in at least ``least`` URLs with the same verdict. Items are prefixed with
    their stem so that multiple bases can share a run without their items colliding.
    """
    partitions = get_shuffle_partitions(bases.sparkSession)
    # FP-growth does not support weights, so replicate each basket. Slicing avoids task skew.
    slices = derive(bases, low=f"explode(sequence(0L, n - 1, {_COPIES_PER_SLICE}))")
    copy_no_expr = f"explode(sequence(low, least(low + {_COPIES_PER_SLICE}, n) - 1))"
    copies = derive(
        slices.repartition(partitions, "stem", "items", "low"), copy_no=copy_no_expr
    )
    items_expr = (
        f"array_append(items.token, IF(copy_no < n_blocked, '{BLOCK}', '{ALLOW}'))"
    )
    prefixed = project(
        copies, items=f"transform({items_expr}, item -> concat_ws(' ', stem, item))"
    )

    # FP-growth rounds the minimum count up and measures support relative to its input baskets.
    support = min(max(math.ceil(least) - 0.5, 0) / n_baskets, 1.0)
    itemsets = (
        FPGrowth(minSupport=support, numPartitions=partitions)
        .fit(prefixed)
        .freqItemsets
    )
    words = derive(itemsets, words="array_distinct(split(array_join(items, ' '), ' '))")
    verdicts = literal([ALLOW, BLOCK])
    parsed = derive(
        words,
        tokens=f"sort_array(array_except(words, {verdicts}))",
        verdict=f"get(array_intersect(words, {verdicts}), 0)",
    )
    counts = aggregate(
        parsed.filter("size(items) > IF(verdict IS NULL, 1, 2)"),
        ["tokens"],
        n="max(freq)",
        **{
            verdict: f"max(IF(verdict = '{verdict}', freq, NULL))"
            for verdict in (ALLOW, BLOCK)
        },
    )
    return project(
        counts, "tokens", "n", n_blocked=f"coalesce({BLOCK}, n - {ALLOW})"
    ).dropna()


def _select_strong_rules(
    itemsets: DataFrame,
    verdict_counts: Mapping[str, int],
    least: float,
    min_confidence: float,
) -> DataFrame:
    """Return the rules that meet the support and confidence thresholds and exceed the base rate."""
    n_urls = sum(verdict_counts.values())
    count_exprs = {BLOCK: "n_blocked", ALLOW: "n - n_blocked"}
    consequents = (
        struct(
            verdict=literal(verdict),
            backing=count_exprs[verdict],
            share=double(n / n_urls),
        )
        for verdict, n in verdict_counts.items()
    )
    scored = derive(
        explode_rows(itemsets, ["tokens", "n"], consequents), confidence="backing / n"
    )
    is_confident = f"confidence >= {double(min_confidence)} AND confidence > share"
    strong = scored.filter(f"backing >= {double(least)} AND {is_confident}")
    return project(
        strong, "confidence", "tokens", "verdict", support=f"backing / {n_urls}"
    )


def _prune_by_parent_rules(rules: DataFrame) -> DataFrame:
    """Drop rules for which a parent rule (one token fewer) has equal or higher confidence.

    This removes most redundant rules cheaply. It is safe because dominance is transitive: any rule
    dominated by a dropped rule is also dominated by that rule's parent.
    """
    subsets = derive(
        rules, part="explode(transform(tokens, token -> array_remove(tokens, token)))"
    )
    with_parents = subsets.join(
        project(rules, part="tokens", rival="confidence"), "part"
    )
    return rules.join(
        with_parents.filter("rival >= confidence"), ["tokens", "verdict"], "anti"
    )


def _with_rarest_token_key(rules: DataFrame, frequent: DataFrame) -> DataFrame:
    """Add a ``key`` column containing each rule's rarest token."""
    rule_tokens = derive(rules, token="explode(tokens)").join(frequent, "token")
    return aggregate(rule_tokens, rules.columns, key="min_by(token, struct(n, token))")


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop rules for which a more general rule has equal or higher confidence."""
    repartitioned = rules.repartition(get_shuffle_partitions(rules.sparkSession))
    dominates = "size(mined.tokens) < size(tokens) AND mined.confidence >= confidence"
    index = _build_rule_index(repartitioned)
    redundant = _join_matching_rules(
        repartitioned.select("tokens", "verdict", "confidence"), index, dominates
    )
    return rules.join(redundant, ["tokens", "verdict"], "anti")


def _build_rule_index(rules: DataFrame) -> DataFrame:
    """Index rules by ``key`` as ``mined`` structs, ordered so that the best rule is the maximum."""
    rule_struct = struct(
        confidence="confidence",
        support="support",
        brevity="-size(tokens)",
        verdict="verdict",
        tokens="tokens",
    )
    return project(rules, "key", mined=rule_struct)


def _join_matching_rules(
    rows: DataFrame, index: DataFrame, condition: str = "true"
) -> DataFrame:
    """Join each row to the indexed rules that match its ``tokens`` and satisfy ``condition``."""
    joined = derive(rows, key="explode(tokens)").join(index, "key")
    return joined.filter(
        f"{condition} AND size(array_except(mined.tokens, tokens)) = 0"
    ).drop("key")


def _match_itemsets(token_rows: DataFrame, index: DataFrame) -> DataFrame:
    """Match URLs, given as one row per ``token``, against the indexed itemsets.

    Tokens that appear in no itemset are filtered out first, so a very long URL is not replicated
    for each of them.
    """
    rule_tokens = project(index, token="explode(mined.tokens)")
    url_cols = token_rows.drop("token").columns
    baskets = aggregate(
        token_rows.join(rule_tokens, "token", "semi"),
        url_cols,
        tokens="collect_set(token)",
    )
    return _join_matching_rules(baskets, index).drop("tokens")


def _match_mined_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each URL to the mined rules that match it."""
    token_rows = project(urls, "url_id", token=f"explode({url_tokens('url')})")
    singletons = _build_rule_index(rules.filter("size(tokens) = 1")).withColumnRenamed(
        "key", "token"
    )
    itemset_matches = _match_itemsets(
        token_rows, _build_rule_index(rules.filter("size(tokens) > 1"))
    )
    return (
        token_rows.join(singletons, "token").drop("token").unionByName(itemset_matches)
    )


def _match_listed_rules(urls: DataFrame, rule_list: DataFrame) -> DataFrame:
    """Join each URL to its matching list entries, as ``entry`` structs whose maximum is best."""
    domain = ascii_lower("host")
    entry_struct = struct(
        length="length(host) + length(path)",
        host_length="length(host)",
        verdict="verdict",
        host=domain,
        path="path",
    )
    valid_rules = rule_list.filter(
        f"host <> '' AND path IS NOT NULL AND {_HAS_VERDICT}"
    )
    entries = project(valid_rules, domain=domain, entry=entry_struct)
    depth = (
        aggregate(entries, [], depth=r"max(size(split(domain, r'\.')))").first().depth
        or 1
    )
    domains = f"transform(sequence(1, {depth}), n -> substring_index(host, '.', -n))"
    url_domains = project(
        urls, "url_id", "path", domain=f"explode(array_distinct({domains}))"
    )
    matches = url_domains.join(entries, "domain").filter("startswith(path, entry.path)")
    return matches.select("url_id", "entry")


def classify_urls(
    pages: DataFrame, rule_list: DataFrame, mined: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Classify each page's ``url`` by the rule list, falling back to mined rules, then ``default``.

    A list entry matches its host and all subdomains when its path is a prefix of the URL's path.
    The longest entry takes precedence, with ties broken by the longer host. Mined rules are ranked
    by highest confidence, then highest support, then fewest tokens. Remaining ties prefer blocking.

    Returns ``page_id``, ``host``, ``path``, the matching list ``rule`` and the ``verdict``, plus
    ``mined_rule`` and ``confidence`` when a mined rule determined the verdict. A null or malformed
    URL gets an empty host and path and the default verdict. URLs are never truncated. Rows are
    deduplicated by id and URL, and a null id is treated like any other id.

    Extra columns are ignored regardless of their names. Empty input produces empty output.
    """
    urls = derive(
        project(pages, "page_id", url="string(url)"),
        url_id="struct(page_id, unhex(sha2(url, 256)) AS digest)",
        host=url_host("url"),
        path=url_path("url"),
    )
    matches = union_all(
        [
            urls.select("url_id", "host", "path"),
            _match_listed_rules(urls, rule_list),
            _match_mined_rules(urls, mined),
        ]
    )
    max_exprs = {name: f"max({name})" for name in ("host", "path", "entry", "mined")}
    best_matches = derive(
        aggregate(matches, ["url_id"], **max_exprs),
        mined="IF(entry IS NULL, mined, NULL)",
    )
    return project(
        best_matches,
        page_id="url_id.page_id",
        host="host",
        path="path",
        rule="concat(entry.host, entry.path)",
        verdict=f"coalesce(entry.verdict, mined.verdict, {literal(default)})",
        mined_rule="array_join(mined.tokens, ' ')",
        confidence="mined.confidence",
    )
