"""Tests for list ranking and the conversation prefix trie against sequential references.

All chat turns in these tests are synthetic.
"""

import hashlib
import random
from collections import defaultdict
from itertools import accumulate

import pytest

from oddsmith.errors import SPARK_ERRORS
from oddsmith.llm import list_ranking, prefix_trie
from oddsmith.llm.prefix_trie import NODE_KEY, build_prefix_trie, with_ending_digests
from oddsmith.operators.frames import derive, create_local_df
from oddsmith.sources.scratch import ScratchSpace
from tests.llm.support import EDGE_CASE_TEXTS, make_text_table, add_conflicting_columns

_ELEMENT_SCHEMA = dict.fromkeys(("id", "next", "one", "weight"), "bigint")


def reference_trie(
    rows: list[tuple], empty_conv_ids: tuple[int, ...] = ()
) -> list[tuple]:
    conversations = {conv_id: [] for conv_id in empty_conv_ids}
    ids_by_prefix = defaultdict(list)
    normalised = [
        (c, pos is not None, pos or 0, role or "", text or "")
        for c, pos, role, text in rows
    ]
    for conv_id, *_, role, text in sorted(
        row for row in normalised if row[0] is not None
    ):
        conversations.setdefault(conv_id, []).append((role, text))
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    parents = [node[:-1] for node in ids_by_prefix if node]

    def build_node_row(node: tuple) -> tuple:
        subtree = [other for other in ids_by_prefix if other[: len(node)] == node]
        ending_ids = ",".join(
            str(c) for c in ids_by_prefix[node] if len(conversations[c]) == len(node)
        )
        return (
            ids_by_prefix[node][0],
            len(node),
            ids_by_prefix[node[:-1]][0] if node else None,
            len(ids_by_prefix[node]),
            parents.count(node),
            len(set(subtree) - set(parents)),
            sum(
                (len(ids_by_prefix[other]) - 1) * len(other[-1][1])
                for other in subtree
                if other
            ),
            hashlib.sha256(ending_ids.encode()).hexdigest(),
        )

    return sorted(map(build_node_row, ids_by_prefix))


def collect_trie_nodes(spark, rows: list[tuple], conv_ids_df=None) -> list[tuple]:
    turns = add_conflicting_columns(
        make_text_table(spark, "conversations", rows)
    ).repartition(3)
    with_conflicts = derive(
        turns, **dict.fromkeys(("depth", "place", "tie", "tokens", *NODE_KEY), "'x'")
    )
    trie = build_prefix_trie(with_conflicts, conv_ids_df)
    return sorted(with_ending_digests(trie).drop(*NODE_KEY).collect())


def test_branching_trie_with_hot_nodes_matches_reference(
    spark, many_slices, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(prefix_trie, "HOT_ROWS", 50)
    rng = random.Random(0)
    ids = random.Random(1).sample(range(-9_000, 9_000), 260)
    conversations = [
        rng.choices(["a", "bb", "ccc"], k=rng.randint(1, 5)) for _ in range(100)
    ]
    conversations += [["a", "bb"]] * 80 + [["a", f"child {n}"] for n in range(78)]
    conversations += [["deep"] * 200, ["deep"] * 150 + ["end"]]
    rows = [
        (c, pos, "user", text)
        for c, turns in zip(ids, conversations)
        for pos, text in enumerate(turns)
    ]
    conv_ids_df = make_text_table(spark, "conversations", [(10_000,), (ids[-1],)] * 300)
    assert collect_trie_nodes(spark, rows, conv_ids_df) == reference_trie(
        rows, (10_000,)
    )


def test_handles_nulls_ties_duplicates_and_empty_conversations(spark):
    rows = [
        (c, turn, None, text)
        for c in (1, 2)
        for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (3, 0, "", ""),
        (3, None, "z", "first"),
        (3, -1, "a", "second"),
        (None, 0, "a", "b"),
    ]
    rows += [(4, 7, "b", "a"), (4, 7, "a", "z"), (4, 7, "a", "z"), (4, 7, "a", None)]
    rows += [(5, 1, "a", ""), (5, 2, "a", "z"), (6, 0, "ab", "c"), (7, 0, "a", "bc")]
    rows += [(8, 0, "a", "x"), (8, 1, "a", "y"), (9, 0, "a", "y"), (9, 1, "a", "x")]
    conv_ids_df = make_text_table(
        spark, "conversations", [(10,), (0,), (0,), (1,), (None,)]
    )
    assert collect_trie_nodes(spark, rows, conv_ids_df) == reference_trie(rows, (0, 10))
    assert collect_trie_nodes(spark, [], conv_ids_df) == reference_trie([], (0, 1, 10))


def test_savings_with_custom_token_count_match_hand_computed_example(spark):
    rows = [(c, 0, "system", "be very brief") for c in (1, 2, 3)]
    rows += [
        (1, 1, "user", "hi there"),
        (2, 1, "user", "hi there"),
        (3, 1, "user", "bye"),
    ]
    turns = make_text_table(spark, "conversations", rows)
    trie = build_prefix_trie(turns, tokens="size(split(text, ' '))")
    assert sorted(trie.nodes.drop(*NODE_KEY).collect()) == [
        (1, 0, None, 3, 1, 2, 2 * 3 + 2),
        (1, 1, 1, 3, 2, 2, 2 * 3 + 2),
        (1, 2, 1, 2, 0, 1, 2),
        (3, 2, 1, 1, 0, 1, 0),
    ]
    terminal_nodes = trie.ends.join(
        trie.nodes.withColumnRenamed("conv_id", "node"), list(NODE_KEY)
    )
    assert sorted(terminal_nodes.select("conv_id", "node").collect()) == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]


@pytest.mark.parametrize("scattered, most_passes", [(False, 2), (True, 7)])
def test_list_ranking_takes_few_passes_for_sequential_and_random_ids(
    spark, no_broadcasts, monkeypatch, scattered, most_passes
):
    monkeypatch.setattr(list_ranking, "MIN_TASK_ELEMENTS", 256)
    rng, n, passes = random.Random(0), 3_000, []
    ids = rng.sample(range(-(10**15), 10**15), n) if scattered else list(range(n))
    weights = [rng.randrange(-(10**12), 10**12) for _ in ids]
    elements = create_local_df(
        spark, zip(ids, [*ids[1:], None], [1] * n, weights), _ELEMENT_SCHEMA
    )
    with ScratchSpace(spark) as scratch:
        materialise = scratch.table
        monkeypatch.setattr(
            scratch, "table", lambda df: passes.append(df) or materialise(df)
        )
        actual = list_ranking.exclusive_prefix_sums(
            elements, ["one", "weight"], scratch
        ).collect()
    assert sorted(actual) == sorted(zip(ids, range(n), accumulate(weights, initial=0)))
    assert 1 < len(passes) <= most_passes


def test_list_ranking_rejects_cycles(spark):
    cycle = create_local_df(spark, [(1, 2, 1, 1), (2, 1, 1, 1)], _ELEMENT_SCHEMA)
    with ScratchSpace(spark) as scratch, pytest.raises(SPARK_ERRORS, match="cycle"):
        list_ranking.exclusive_prefix_sums(cycle, ["one"], scratch)
