"""Build a trie of conversations to find shared prefixes and measure prefix cache savings.

Each node is a distinct prefix of turns. Subtree sums use an Euler tour (Tarjan and Vishkin, 1985):
every node has an entry arc and an exit arc, all arcs form one linked list, and a subtree is the
range between its root's two arcs. After list ranking, each subtree sum is the difference of two
prefix sums, so the number of passes is independent of the trie's depth.

Texts are read only for their digests and lengths and are not shuffled. Very long conversations and
nodes with very many children are split into ordered slices, which does not affect the result.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from oddsmith.functions.sql import struct
from oddsmith.llm.list_ranking import exclusive_prefix_sums
from oddsmith.operators.frames import (
    aggregate,
    derive,
    explode_rows,
    join_null_safe,
    project,
    union_all,
)
from oddsmith.operators.ordering import (
    ALL_ROWS,
    ROWS_BEFORE_CURRENT,
    SLICE,
    ROWS_THROUGH_CURRENT,
    OrderedSlices,
    number_rows,
)
from oddsmith.operators.skew import HOT_ROWS
from oddsmith.sources.scratch import ScratchSpace, materialize

# A node is keyed by two 64-bit hashes of its turns. Both are 0 for the root.
NODE_KEY = ("key_high", "key_low")

_ROOT = -1
_ID_BLOCK_BITS = 12
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """A conversation trie stored as two tables that join on ``NODE_KEY``.

    ``nodes`` has one row per node: the smallest ``conv_id`` with that prefix, its ``depth``, the
    parent's smallest id as ``parent_conv_id``, the counts ``n_convs`` and ``n_children``, and the
    subtree totals ``n_leaves`` and ``saved_tokens``. ``ends`` maps each ``conv_id`` to the node
    where that conversation ends.
    """

    nodes: DataFrame
    ends: DataFrame


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``role``, ``text`` and ``place``, a sort key unique within a conversation.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and then text. Only tied
    rows are sorted by text. Null roles and texts become empty strings, and rows with a null
    ``conv_id`` are dropped.
    """
    fill_exprs = {name: f"coalesce(string({name}), '')" for name in ("role", "text")}
    rows = project(turns, "turn", conv_id="bigint(conv_id)", **fill_exprs).filter(
        "conv_id IS NOT NULL"
    )
    turn_key = ["conv_id", "turn"]
    ties = aggregate(rows, turn_key, n="count(*)").filter("n > 1").drop("n")
    ranked = derive(rows, tie="1L")
    if ties.count():
        ties = materialize(ties)
        tied = number_rows(
            join_null_safe(rows, ties, turn_key, "semi"),
            turn_key,
            list(fill_exprs),
            "tie",
        )
        ranked = join_null_safe(ranked, ties, turn_key, "anti").unionByName(tied)
    return project(ranked, "conv_id", "role", "text", place="struct(turn, tie)")


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: str = "length(text)",
) -> PrefixTrie:
    """Build a prefix trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``tokens`` is a SQL expression for the size of a turn. A node saves that many tokens for all but
    one of its conversations, since its turn only needs to be stored or encoded once.
    ``conversations`` may list additional ids, which have no turns and end at the root.

    Turns are ordered by :func:`ordered_turns`, so a duplicate row counts as another turn. Texts are
    never truncated. Extra columns are ignored regardless of name. If there are no conversations,
    the trie has no nodes, not even a root.
    """
    return build_trie_from_ordered_turns(ordered_turns(turns), conversations, tokens)


def build_trie_from_ordered_turns(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: str = "length(text)",
) -> PrefixTrie:
    """Like :func:`build_prefix_trie`, but takes the output of :func:`ordered_turns`."""
    digest_expr = "unhex(left(sha2(concat(length(role), ':', role, text), 256), 32))"
    rows = project(
        turns, "conv_id", "place", digest=digest_expr, tokens=f"bigint({tokens})"
    )
    if conversations is not None:
        rows = union_all(
            [rows, project(conversations, conv_id="bigint(conv_id)").dropna()]
        )
    with ScratchSpace(turns.sparkSession) as scratch:
        hashed_turns = scratch.table(rows)
        lengths = aggregate(hashed_turns, ["conv_id"], n="count(*)")
        stats_exprs = {
            "first": "min(conv_id)",
            "n_convs": "count(*)",
            "longest": "coalesce(max(n), 0)",
        }
        min_conv_id, n_convs, max_length = aggregate(lengths, [], **stats_exprs).first()
        prefixes = _with_prefix_keys(
            _slice_if_skewed(hashed_turns, ["conv_id"], ["place"], max_length)
        )
        arcs = _build_arcs(prefixes, min_conv_id, n_convs)
        tour = scratch.table(
            _build_euler_tour(_slice_if_skewed(arcs, NODE_KEY, ["id"], n_convs))
        )
        nodes = materialize(_with_subtree_totals(tour, scratch))
    return PrefixTrie(
        nodes, prefixes.filter("depth = n_turns").select("conv_id", *NODE_KEY)
    )


class _UnslicedGroups(OrderedSlices):
    """Fast path for groups known to be small: one slice each, with no state carried between slices."""

    def __init__(self, df: DataFrame, by: Sequence[str], order: Sequence[str]) -> None:
        self.by, self.order = list(by), list(order)
        self.rows = derive(df, **{SLICE: "0"})
        self.count = 1


def _slice_if_skewed(
    df: DataFrame, by: Sequence[str], order: Sequence[str], largest: int
) -> OrderedSlices:
    return (OrderedSlices if largest > HOT_ROWS else _UnslicedGroups)(df, by, order)


def _with_prefix_keys(slices: OrderedSlices) -> DataFrame:
    """Add each turn's ``depth``, the node key of the prefix it ends, and a ``step`` id.

    The key is a running XOR of each turn hashed with its depth. It can therefore be carried across
    slices, and the parent's key can be recovered from the last turn's hash (``own_*``). A
    conversation with no turns gets a single row that points to the root.
    """
    running_window = slices.within(ROWS_THROUGH_CURRENT)
    with_counts = slices.carry(
        slices.for_windows(),
        slices.summarize(slices.rows, n="count(digest)"),
        earlier=f"sum(n) OVER {slices.across(ROWS_BEFORE_CURRENT)}",
        n_turns=f"sum(n) OVER {slices.across(ALL_ROWS)}",
    )
    with_depth = derive(
        with_counts,
        depth=f"coalesce(earlier, 0) + count(digest) OVER {running_window}",
        n_turns=f"coalesce(n_turns, count(digest) OVER {slices.within(ALL_ROWS)})",
        is_first=f"earlier IS NULL AND count(*) OVER {running_window} = 1",
    ).filter("depth > 0 OR n_turns = 0 AND is_first")
    hash_exprs = {
        f"own_{key}": f"IF(depth = 0, 0, xxhash64('{key}', depth, digest))"
        for key in NODE_KEY
    }
    key_exprs = {key: f"bit_xor(own_{key}) OVER {running_window}" for key in NODE_KEY}
    output_cols = (SLICE, "conv_id", "depth", "n_turns", "tokens", *hash_exprs)
    keyed = project(derive(with_depth, **hash_exprs), *output_cols, **key_exprs)
    # Assign ids in order so that adjacent arcs in the tour stay close together for list ranking.
    materialized = materialize(derive(keyed, step="monotonically_increasing_id()"))
    with_carry = slices.carry(
        materialized,
        slices.summarize(
            materialized, **{key: f"bit_xor(own_{key})" for key in NODE_KEY}
        ),
        **{
            f"in_{key}": f"bit_xor({key}) OVER {slices.across(ROWS_BEFORE_CURRENT)}"
            for key in NODE_KEY
        },
    )
    return derive(
        with_carry, **{key: f"{key} ^ coalesce(in_{key}, 0)" for key in NODE_KEY}
    )


def _build_arcs(
    prefixes: DataFrame, min_conv_id: int | None, n_convs: int
) -> DataFrame:
    """Build an entry arc and an exit arc for each node, keyed by their destination nodes.

    The entry arc has an even ``id``. The exit arc has the next odd id and leads to the parent.
    """
    non_root_nodes = aggregate(
        prefixes.filter("depth > 0"),
        NODE_KEY,
        **{f"parent_{key}": f"min({key} ^ own_{key})" for key in NODE_KEY},
        node="min(step)",
        conv_id="min(conv_id)",
        n_convs="count(*)",
        depth="min(depth)",
        saving="(count(*) - 1) * coalesce(min(tokens), 0)",
    )
    root = project(
        prefixes.sparkSession.range(0, min(n_convs, 1), numPartitions=1),
        node=f"{_ROOT}L",
        conv_id=f"{min_conv_id or 0}L",
        n_convs=f"{n_convs}L",
        **dict.fromkeys((*NODE_KEY, "depth", "saving"), "0L"),
    )
    arc_structs = [
        struct(id="2 * node", saving="saving", **{key: key for key in NODE_KEY}),
        struct(
            id="2 * node + 1", saving="0L", **{key: f"parent_{key}" for key in NODE_KEY}
        ),
    ]
    return explode_rows(
        union_all([non_root_nodes, root]), ["conv_id", "depth", "n_convs"], arc_structs
    )


def _build_euler_tour(slices: OrderedSlices) -> DataFrame:
    """Link each arc to its successor (``next``) in the Euler tour.

    A node's incoming arcs, from its parent and its children, form a circular list. An arc's
    successor is the reverse of the next arc in that list. The list also gives the node's
    ``n_children`` and its smallest ``conv_id``, stored as ``host``.
    """
    node_aggs = {"first_arc": "min(id)", "host": "min(conv_id)", "n_arcs": "count(*)"}
    with_carry = slices.carry(
        slices.for_windows(),
        slices.summarize(slices.rows, **node_aggs),
        beyond=f"lead(first_arc) OVER {slices.across('')}",
        first_arc=f"min(first_arc) OVER {slices.across(ALL_ROWS)}",
        host=f"min(host) OVER {slices.across(ALL_ROWS)}",
        n_arcs=f"sum(n_arcs) OVER {slices.across(ALL_ROWS)}",
    )
    slice_window = slices.within(ALL_ROWS)
    with_node_stats = derive(
        with_carry,
        beyond=f"coalesce(lead(id) OVER {slices.within('')}, beyond)",
        **{
            name: f"coalesce({name}, {sql} OVER {slice_window})"
            for name, sql in node_aggs.items()
        },
    )
    return derive(
        with_node_stats,
        next=f"IF(id = {2 * _ROOT + 1}, NULL, coalesce(beyond, first_arc) ^ 1)",
        n_children="n_arcs - 1",
        leaf="bigint(n_arcs = 1)",
    ).drop(SLICE, "beyond", "first_arc", "n_arcs")


def _with_subtree_totals(tour: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the nodes with subtree totals, computed from the prefix sums at their entry and exit arcs."""
    is_entry = "id % 2 = 0"

    def build_entry_aggs(*names: str) -> dict[str, str]:
        return {name: f"max({name}) FILTER (WHERE {is_entry})" for name in names}

    prefix_sums = exclusive_prefix_sums(tour, ["leaf", "saving"], scratch)
    return aggregate(
        derive(
            union_all([tour.drop("leaf", "saving"), prefix_sums]),
            node="shiftright(id, 1)",
        ),
        ["node"],
        **build_entry_aggs(*NODE_KEY, "conv_id", "depth"),
        parent_conv_id=f"max(host) FILTER (WHERE depth > 0 AND NOT {is_entry})",
        **build_entry_aggs("n_convs", "n_children"),
        n_leaves=f"sum(IF({is_entry}, -leaf, leaf))",
        saved_tokens=f"sum(IF({is_entry}, -saving, saving))",
    ).drop("node")


def with_ending_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a checksum of the conversations that end at each node.

    The checksum is the SHA-256 of their comma-separated ids in ascending order. Ids are grouped into
    blocks by range and hashed incrementally, so no task holds a node's full list in memory.
    """
    blocks = aggregate(
        derive(trie.ends, block=f"shiftright(conv_id, {_ID_BLOCK_BITS})"),
        [*NODE_KEY, "block"],
        ids="binary(array_join(sort_array(collect_list(conv_id)), ','))",
    )
    sorted_ids = (
        blocks.repartition(*NODE_KEY)
        .sortWithinPartitions(*NODE_KEY, "block")
        .drop("block")
    )
    digests = sorted_ids.mapInArrow(
        _compute_digests, "key_high bigint, key_low bigint, ends_sha256 string"
    )
    joined = trie.nodes.join(digests, list(NODE_KEY), "left")
    return derive(joined, ends_sha256="coalesce(ends_sha256, sha2('', 256))")


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple[int, int, str]]:
        blocks = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for key, node_blocks in groupby(blocks, itemgetter(0, 1)):
            hasher = hashlib.sha256(next(node_blocks)[2])
            for *_, ids in node_blocks:
                hasher.update(b"," + ids)
            yield *key, hasher.hexdigest()

    for rows in batched(iter_digests(), _DIGESTS_PER_BATCH):
        yield pa.record_batch(
            list(map(pa.array, zip(*rows))), [*NODE_KEY, "ends_sha256"]
        )
