"""Exact deduplication by most-significant-digit (MSD) radix partitioning, without content hashes.

All documents start in one bucket. Each pass splits the buckets by the next radix *digit*, a block
of bytes. Documents in singleton buckets are unique and skip later passes. A bucket whose texts are
fully consumed is a duplicate group, verified byte for byte. Most documents are ruled out by the
short first digit, so their remaining bytes are never sorted or grouped. The digit width then grows
quickly to limit the number of passes.
"""

from pyspark.sql import DataFrame

from oddsmith.llm.tables import (
    broadcast_if_small,
    select_texts_with_unique_ids,
    join_ids,
    deduplicate_by_id,
    exclude_ids,
)
from oddsmith.llm.words import CONTROL_WHITESPACE_PATTERN
from oddsmith.operators.frames import aggregate, derive, project, union_all
from oddsmith.sources.scratch import ScratchSpace, materialize

# Remove plain spaces first, because the regex is slow when it matches after every word.
TEXT_WITHOUT_WHITESPACE = f"regexp_replace(replace(coalesce(text, ''), ' ', ''), {CONTROL_WHITESPACE_PATTERN}, '')"

INITIAL_PREFIX_BYTES = 128
_PREFIX_GROWTH_FACTOR = 32
_MAX_PREFIX_STEP_BYTES = 2**22


def find_exact_duplicates(
    docs: DataFrame,
    normalize_expr: str = TEXT_WITHOUT_WHITESPACE,
    prefix_bytes: int = INITIAL_PREFIX_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id`` and ``group_size`` for each document that has a duplicate.

    Texts are duplicates if ``normalize_expr``, a SQL expression over ``text``, yields the same
    bytes. The default removes all whitespace, so null, empty and blank texts match. Texts are never
    truncated. Each group keeps the text with the most characters, breaking ties by smallest id.
    Rows with a null id are dropped, and duplicate ids are resolved by taking the maximum text.

    Empty input produces empty output.
    """
    normalized = project(
        select_texts_with_unique_ids(docs),
        "doc_id",
        n_chars="coalesce(length(text), 0)",
        rest=f"binary(coalesce({normalize_expr}, ''))",
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        prefixes = scratch.table(
            derive(normalized, keep_id="0L", rest=f"substr(rest, 1, {prefix_bytes})")
        )
        prefix_matches = scratch.table(
            _refine_buckets(prefixes, prefix_bytes, scratch).drop("n_chars", "rest")
        )
        candidates = join_ids(normalized, prefix_matches.select("doc_id"), "semi")
        suffixes = derive(candidates, rest=f"substr(rest, {prefix_bytes + 1})")
        passes = [
            scratch.table(suffixes.join(broadcast_if_small(prefix_matches), "doc_id"))
        ]

        width = prefix_bytes
        while not (pending := passes[-1].filter("NOT ended")).isEmpty():
            width = min(width * _PREFIX_GROWTH_FACTOR, _MAX_PREFIX_STEP_BYTES)
            passes.append(scratch.table(_refine_buckets(pending, width, scratch)))
        duplicates = union_all(passes).filter("ended")
        return materialize(duplicates.select("doc_id", "keep_id", "group_size"))


def _refine_buckets(
    candidates: DataFrame, width: int, scratch: ScratchSpace
) -> DataFrame:
    """Split buckets by the next ``width`` bytes and return the rows in non-singleton buckets.

    A bucket is identified by the id of the document it would keep. Digit counts are aggregated
    map-side before the shuffle. The non-singleton buckets are materialized so that Spark can
    broadcast them if there are few, or otherwise split skewed partitions.
    """
    digits = project(
        candidates,
        "doc_id",
        "n_chars",
        bucket="keep_id",
        digit=f"substr(rest, 1, {width})",
        rest=f"substr(rest, {width + 1})",
    )
    buckets = aggregate(
        digits,
        ["digit", "bucket"],
        keep_id="min_by(doc_id, struct(-n_chars, doc_id))",
        group_size="count(*)",
    )
    matches = digits.join(
        scratch.table(buckets.filter("group_size > 1")), ["digit", "bucket"]
    )
    return derive(matches, ended=f"length(digit) < {width}").drop("digit", "bucket")


def mark_exact_duplicates(
    docs: DataFrame, normalize_expr: str = TEXT_WITHOUT_WHITESPACE
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every document.

    Existing columns with these names are replaced. See :func:`find_exact_duplicates` for the rules.
    """
    duplicates = broadcast_if_small(find_exact_duplicates(docs, normalize_expr))
    marked = derive(
        deduplicate_by_id(docs.drop("keep_id", "group_size", "kept")).join(
            duplicates, "doc_id", "left"
        ),
        keep_id="coalesce(keep_id, doc_id)",
        group_size="coalesce(group_size, 1)",
    )
    return derive(marked, kept="keep_id = doc_id")


def drop_exact_duplicates(
    docs: DataFrame, normalize_expr: str = TEXT_WITHOUT_WHITESPACE
) -> DataFrame:
    """Return the rows that :func:`mark_exact_duplicates` marks as kept, with all input columns."""
    to_drop = find_exact_duplicates(docs, normalize_expr).filter("keep_id <> doc_id")
    return exclude_ids(deduplicate_by_id(docs), to_drop)
