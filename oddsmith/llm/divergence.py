"""Measure term divergence between the sources of a language and find their overrepresented terms.

Each source has a smoothed proportion p of each term, in parts per billion. The divergence of two
sources is their triangular discrimination: the sum of ``(p - q) ** 2 / (p + q)`` over all terms.
It is computed with integer arithmetic, so results do not depend on summation order.

Term ids are assigned by descending frequency. This clusters the rare terms, for which the count
trees of all sources are similar. Term ids are partitioned into *spans* and sources into *tiles*.
Each task builds and compares the subtrees of one span for two tiles, and Spark sums over the spans.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from oddsmith.llm.count_trees import CountTrees
from oddsmith.llm.hashing import factorize
from oddsmith.llm.ragged import (
    CHUNK_BYTES,
    as_strings,
    to_byte_buffers,
    parent_indices,
    rebatch_by_text_size,
)
from oddsmith.llm.words import Words
from oddsmith.operators.frames import aggregate, derive, project, union_all
from oddsmith.operators.ordering import number_rows
from oddsmith.session import get_shuffle_partitions
from oddsmith.settings import require_range
from oddsmith.sources.scratch import ScratchSpace, materialize

_GROUP = ["lang", "source"]
_PARTS = 10**9
_PSEUDO_COUNT = 2
_CHUNK_BYTES = 4 * CHUNK_BYTES
# Broadcast threshold for the vocabulary, and the estimated overhead per term on top of its text.
_BROADCAST_BYTES = 64 * 2**20
_ROW_BYTES = 96

# UTF-8 byte translation table: lowercases A-Z and maps ASCII non-letters to a space.
_TERM_BYTES = np.array(
    [
        byte if byte > 0x7F or chr(byte).isalpha() else 0x20
        for byte in bytes(range(256)).lower()
    ],
    np.uint8,
)


@dataclass(frozen=True)
class AuditConfig:
    """Settings for vocabulary filtering and the number of terms reported per source.

    A term must occur in at least ``min_documents`` documents of its language. Each task processes
    ``2 ** span_bits`` terms for ``2 * tile_sources`` sources; neither setting affects the result.
    """

    min_documents: int = 10
    top_terms: int = 10
    span_bits: int = 12
    tile_sources: int = 16

    def __post_init__(self) -> None:
        require_range("min_documents", self.min_documents, 1)
        require_range("top_terms", self.top_terms, 0)
        require_range("span_bits", self.span_bits, 0, 16)
        require_range("tile_sources", self.tile_sources, 1, 64)


def audit_sources(docs: DataFrame, config: AuditConfig = AuditConfig()) -> DataFrame:
    """Report the pairwise divergences and most overrepresented terms of each source.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Where ``part`` is
    ``pair``, the items are the language's other sources, scored by divergence from this source.
    Where it is ``term``, they are the terms overrepresented in the source relative to its language,
    scored by how much. Items are ranked by descending value, with ties broken by item.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. Texts are never
    truncated. A null text, language or source is treated as an empty string. Every row counts as a
    document: ids are ignored and rows are not deduplicated. A source with no terms has a uniform
    distribution, and all divergences are 0 in a language with no terms. Extra columns are ignored
    regardless of name, and empty input produces empty output.
    """
    columns = (*_GROUP, "text")
    texts = project(docs, **{name: f"coalesce(string({name}), '')" for name in columns})
    with ScratchSpace(docs.sparkSession) as scratch:
        term_counts = scratch.table(count_terms(texts))
        vocabulary = scratch.table(_build_vocabulary(term_counts, config, scratch))
        in_vocabulary = term_counts.join(
            _broadcast_if_small(vocabulary), ["lang", "term"]
        )
        counts = scratch.table(in_vocabulary.drop("n_docs"))
        groups = scratch.table(
            _compute_group_stats(texts, counts, vocabulary, config, scratch)
        )
        pairs = _rank_items(_pairwise_divergences(counts, groups, config), "pair")
        terms = _rank_items(_overrepresented_terms(counts, groups), "term").filter(
            f"rank <= {config.top_terms}"
        )
        return materialize(pairs.union(terms))


def count_terms(texts: DataFrame) -> DataFrame:
    """Count occurrences (``n``) and documents (``n_docs``) per ``lang``, ``source`` and ``term``."""
    schema = "lang string, source string, term binary, n bigint, n_docs bigint"
    partial_counts = texts.mapInArrow(_tally, schema)
    return aggregate(
        partial_counts, [*_GROUP, "term"], n="sum(n)", n_docs="sum(n_docs)"
    )


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_text_size(batches, _CHUNK_BYTES):
        data, offsets = to_byte_buffers(chunk["text"])
        terms = Words.of(as_strings(_TERM_BYTES[data], offsets))
        (langs, lang_idx), (sources, source_idx) = (
            factorize(chunk[name]) for name in _GROUP
        )
        n_terms = max(len(terms.vocabulary), 1)

        doc_terms, freqs = np.unique(
            parent_indices(terms.lengths) * n_terms + terms.codes, return_counts=True
        )
        doc_idx, term_idx = np.divmod(doc_terms, n_terms)
        shape = (len(langs), n_terms, len(sources))
        keys = np.ravel_multi_index(
            (lang_idx[doc_idx], term_idx, source_idx[doc_idx]), shape
        )
        keys, inverse, n_docs = np.unique(keys, return_inverse=True, return_counts=True)
        lang_idx, term_idx, source_idx = np.unravel_index(keys, shape)
        yield pa.record_batch(
            {
                "lang": langs.take(lang_idx),
                "source": sources.take(source_idx),
                "term": terms.vocabulary.take(term_idx).cast(pa.binary()),
                "n": np.bincount(inverse, freqs).astype(np.int64),
                "n_docs": n_docs,
            }
        )


def _build_vocabulary(
    term_counts: DataFrame, config: AuditConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return each language's frequent terms with their count ``lang_n`` and a 0-based ``term_id``."""
    totals = aggregate(
        term_counts, ["lang", "term"], lang_n="sum(n)", n_docs="sum(n_docs)"
    )
    frequent = derive(
        scratch.table(totals.filter(f"n_docs >= {config.min_documents}")),
        rarity="-lang_n",
    )
    numbered = number_rows(frequent, ["lang"], ["rarity", "term"], "place")
    return project(numbered, "lang", "term", "lang_n", term_id="place - 1")


def _broadcast_if_small(vocabulary: DataFrame) -> DataFrame:
    """Add a broadcast hint if the materialized vocabulary is small; otherwise the join shuffles."""
    size_expr = (
        f"coalesce(sum({_ROW_BYTES} + 2 * (octet_length(lang) + length(term))), 0)"
    )
    can_broadcast = (
        aggregate(vocabulary, [], size=size_expr).first().size <= _BROADCAST_BYTES
    )
    return broadcast(vocabulary) if can_broadcast else vocabulary


def _compute_group_stats(
    texts: DataFrame,
    counts: DataFrame,
    vocabulary: DataFrame,
    config: AuditConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Compute each group's ``tile``, smoothed total ``mass``, language mass and vocabulary size."""
    group_rows = union_all([texts.select(*_GROUP), counts.select(*_GROUP, "n")])
    totals = scratch.table(aggregate(group_rows, _GROUP, n="coalesce(sum(n), 0)"))
    lang_stats = aggregate(
        vocabulary, ["lang"], n_terms="count(*)", lang_n="sum(lang_n)"
    )
    numbered = number_rows(totals, ["lang"], ["source"], "place", total="n_sources")
    return project(
        numbered.join(lang_stats, "lang", "left").fillna(0),
        *_GROUP,
        "n_terms",
        tile=f"(place - 1) DIV {config.tile_sources}",
        last_tile=f"(n_sources - 1) DIV {config.tile_sources}",
        mass=f"n + {_PSEUDO_COUNT} * n_terms",
        lang_mass=f"lang_n + {_PSEUDO_COUNT} * n_terms",
    )


def _pairwise_divergences(
    counts: DataFrame, groups: DataFrame, config: AuditConfig
) -> DataFrame:
    """Compute each source's divergence (``value``) from every other (``item``) in its language."""
    span_size = 2**config.span_bits
    leaves = aggregate(
        derive(
            counts,
            span=f"term_id DIV {span_size}",
            position=f"int(term_id % {span_size})",
        ),
        [*_GROUP, "span"],
        leaves="collect_list(struct(position, n))",
    )
    spans = derive(
        groups,
        span=f"explode(sequence(0L, (greatest(n_terms, 1) - 1) DIV {span_size}))",
    )
    span_leaves = spans.join(leaves, [*_GROUP, "span"], "left")
    subtrees = derive(
        derive(span_leaves, other="explode(sequence(0L, last_tile))"),
        low="least(tile, other)",
        high="greatest(tile, other)",
        unused=f"greatest((span + 1) * {span_size} - n_terms, 0)",
    )
    keys = ["lang", "span", "low", "high"]
    cells = subtrees.repartition(
        get_shuffle_partitions(counts.sparkSession), *keys
    ).groupBy(*keys)

    def compare_sources(cell: pa.Table) -> pa.Table:
        return _compute_partial_divergences(cell.sort_by("source"), config.span_bits)

    partial_sums = cells.applyInArrow(
        compare_sources, "lang string, a string, b string, value bigint"
    )
    totals = aggregate(partial_sums, ["lang", "a", "b"], value="sum(value)")
    symmetric_pairs = (
        "array(struct(a AS source, b AS item), struct(b AS source, a AS item))"
    )
    return totals.selectExpr("lang", f"inline({symmetric_pairs})", "value")


def _compute_partial_divergences(cell: pa.Table, height: int) -> pa.Table:
    """Compute one span's contribution to the divergences within a tile or between two tiles."""
    tiles = cell["tile"].to_numpy()
    masses = np.maximum(cell["mass"].to_numpy(), 1)
    first, second = np.triu_indices(len(cell), 1)
    if cell["low"][0] != cell["high"][0]:
        is_cross_tile = tiles[first] != tiles[second]
        first, second = first[is_cross_tile], second[is_cross_tile]

    def leaf_cost(pair_ids: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
        p = smoothed_proportions(n_a, masses[first][pair_ids])
        q = smoothed_proportions(n_b, masses[second][pair_ids])
        return (p - q) ** 2 // (p + q)

    leaves = cell["leaves"].combine_chunks()
    positions, counts = (field.to_numpy() for field in leaves.flatten().flatten())
    tree_ids = parent_indices(leaves.value_lengths().fill_null(0).to_numpy())
    trees = CountTrees.build(tree_ids, positions, counts, len(cell), height)
    all_pair_ids = np.arange(len(first))
    zeros = np.zeros(len(first), np.int64)
    # The last span is zero-padded. Padding leaves are not real terms, so subtract their cost.
    padding_cost = cell["unused"][0].as_py() * leaf_cost(all_pair_ids, zeros, zeros)
    return pa.table(
        {
            "lang": cell["lang"].take(first),
            "a": cell["source"].take(first),
            "b": cell["source"].take(second),
            "value": trees.summed_prices(first, second, leaf_cost) - padding_cost,
        }
    )


def smoothed_proportions(counts: np.ndarray, masses: np.ndarray) -> np.ndarray:
    """Compute smoothed proportions. Long division avoids int64 overflow for masses up to 9e15."""
    quotient, remainder = 0, counts + _PSEUDO_COUNT
    for _ in range(3):
        digits, remainder = np.divmod(1000 * remainder, masses)
        quotient = 1000 * quotient + digits
    return 1 + quotient


def _overrepresented_terms(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Return terms (``item``) overrepresented in a source versus its language, scored by ``value``."""

    def proportion_sql(count_col: str, mass_col: str) -> str:
        smoothed = f"({count_col} + {_PSEUDO_COUNT})"
        scaling = f"* {_PARTS} DIV {mass_col}"
        decimal_expr = f"CAST({smoothed} AS decimal(20)) {scaling}"
        return f"1 + IF({smoothed} < {2**63 // _PARTS}, {smoothed} {scaling}, {decimal_expr})"

    joined = derive(
        counts.join(groups, _GROUP),
        p=proportion_sql("n", "mass"),
        q=proportion_sql("lang_n", "lang_mass"),
    )
    distance = "(p - q) * (p - q) DIV (p + q)"
    return project(joined.filter("p > q"), *_GROUP, item="string(term)", value=distance)


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item)"
    return project(
        items, *_GROUP, part=f"'{part}'", item="item", value="value", rank=rank
    )
