"""Build a web archive capture index with an external merge sort.

Each task sorts its captures into runs, splits them at sampled range boundaries and materializes
them. The run segments of each key range are then shuffled to one task and merged with a loser tree.
Ranges are contiguous, so the result is globally ordered. Boundaries are full sort keys, so a
frequently captured URL is spread over many ranges and does not cause skew.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from oddsmith.llm.loser_tree import merge_order
from oddsmith.llm.ragged import as_lists, concat_ranges
from oddsmith.llm.urls import surt_key
from oddsmith.operators.frames import aggregate, derive, project
from oddsmith.session import get_shuffle_partitions
from oddsmith.settings import SEED
from oddsmith.sources.scratch import ScratchSpace, materialize

CAPTURES_PER_RANGE = 200_000
_SAMPLES_PER_RANGE = 20


def index_records(records: DataFrame) -> DataFrame:
    """Return a materialized index with one entry per response or revisit record.

    The payload is replaced by ``payload_bytes`` and ``payload_digest`` (SHA-256). A revisit inherits
    both from the response it references, along with that response's ``page_id`` as ``refers_to``.
    All three are null if the response is missing from ``records``.
    """
    captures = derive(
        records.filter("record_type IN ('response', 'revisit')"),
        payload_bytes="bigint(length(payload))",
        payload_digest="sha2(payload, 256)",
    )
    with ScratchSpace(records.sparkSession) as scratch:
        entries = scratch.table(captures.drop("payload", "stated_digest"))
        responses = entries.filter("record_type = 'response'")
        payload_cols = ["payload_bytes", "payload_digest"]
        originals = project(
            responses, *payload_cols, refers_to_record="record_id", refers_to="page_id"
        )
        revisits = entries.filter("record_type = 'revisit'").drop(*payload_cols)
        referenced = originals.join(
            revisits.select("refers_to_record").distinct(), "refers_to_record"
        )
        resolved = revisits.join(
            scratch.table(referenced.dropDuplicates(["refers_to_record"])),
            "refers_to_record",
            "left",
        )
        index = responses.unionByName(resolved, allowMissingColumns=True)
        return materialize(index.drop("refers_to_record"))


class _RangeOffset(NamedTuple):
    """The number of captures before a range, their last URL key, and that key's capture count."""

    position: int
    url_key: str | None
    history: int


def build_capture_histories(
    index: DataFrame, captures_per_range: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Sort the entries of an index, or a union of indexes, by URL key and capture time.

    Adds ``url_key``, the 1-based global ``position`` and the 1-based ``capture_no`` within the URL's
    history, replacing any existing columns with those names. Ties are broken by ``page_id``, and
    nulls come first in all three sort columns. Duplicate entries are retained and end up adjacent.
    """
    entries = derive(index.drop("position", "capture_no"), url_key=surt_key("url"))
    keyed = project(entries, key=_SORT_KEY, entry="struct(*)")
    splits = _sample_range_bounds(keyed, captures_per_range)
    schema = f"range int, last_url string, tail bigint, part array<{keyed.schema.simpleString()}>"
    segments = materialize(
        keyed.mapInArrow(partial(_partition_sorted_runs, splits), schema)
    )
    output_schema = entries.schema.add("position", "long").add("capture_no", "long")
    by_range = segments.select("range", "part").repartitionById(
        len(splits) + 1, "range"
    )
    starts = _compute_range_offsets(segments)
    return by_range.groupBy("range").applyInArrow(
        lambda group: _merge(starts, group), output_schema
    )


def _to_sortable_string(int_expr: str) -> str:
    """Return SQL that encodes a 64-bit integer as an order-preserving string, nulls first."""
    return f"coalesce(lpad(hex({int_expr} ^ {-(2**63)}L), 16, '0'), '-')"


# The separator sorts before every character, so a URL key precedes any key it is a prefix of.
_SORT_KEY = "binary(concat({}, '\\0\\0', {}, {}))".format(
    r"replace(url_key, '\0', '\0\u0001')",
    _to_sortable_string(
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', captured_at)"
    ),
    _to_sortable_string("page_id"),
)


def _sample_range_bounds(keyed: DataFrame, captures_per_range: int) -> np.ndarray:
    """Sample boundary keys for evenly sized ranges. The choice does not affect the final result."""
    n_rows = max(keyed.count(), 1)
    n_ranges = max(
        math.ceil(n_rows / captures_per_range),
        get_shuffle_partitions(keyed.sparkSession),
    )
    fraction = min(n_ranges * _SAMPLES_PER_RANGE / n_rows, 1.0)
    sample = keyed.sample(fraction, SEED).select("key").toArrow()["key"].sort()
    bound_indices = (
        np.arange(1, n_ranges if len(sample) else 0) * len(sample) // n_ranges
    )
    return sample.take(bound_indices).unique().to_numpy(zero_copy_only=False)


def _partition_sorted_runs(
    splits: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        run = batch.sort_by("key")
        range_ids = np.searchsorted(
            splits, run["key"].to_numpy(zero_copy_only=False), "right"
        )
        first_indices = np.flatnonzero(np.diff(range_ids, prepend=-1))
        offsets = np.append(first_indices, len(run))
        urls = run["entry"].field("url_key")
        last_indices = offsets[1:] - 1
        yield pa.record_batch(
            {
                "range": range_ids[first_indices].astype(np.int32),
                "last_url": urls.take(last_indices),
                "tail": np.minimum(
                    _row_numbers_within_runs(urls)[last_indices], np.diff(offsets)
                ),
                "part": as_lists(run.to_struct_array(), offsets),
            }
        )


def _compute_range_offsets(segments: DataFrame) -> dict[int, _RangeOffset]:
    """Compute each range's starting offset, collecting one summary row per range."""
    tail_counts = aggregate(
        segments, ["range", "last_url"], n="sum(size(part))", tail="sum(tail)"
    )
    summaries = aggregate(
        tail_counts,
        ["range"],
        n="sum(n)",
        url="max(last_url)",
        tail="max_by(tail, last_url)",
    )
    starts, start = {}, _RangeOffset(0, None, 0)
    for range_id, n, url, tail in sorted(summaries.collect()):
        starts[range_id] = start
        start = _RangeOffset(
            start.position + n, url, tail + start.history * (url == start.url_key)
        )
    return starts


def _merge(starts: dict[int, _RangeOffset], segments: pa.Table) -> pa.Table:
    runs = segments["part"].combine_chunks()
    keys = [run.values.field("key").to_pylist() for run in runs]
    run_ids = np.fromiter(merge_order(keys), np.int64)
    # The n-th occurrence of a run id selects that run's n-th entry; runs are stored contiguously.
    order = np.empty_like(run_ids)
    order[np.argsort(run_ids, kind="stable")] = np.arange(len(run_ids))
    merged = pa.Table.from_struct_array(runs.flatten().field("entry").take(order))

    start = starts[segments["range"][0].as_py()]
    urls = merged["url_key"].combine_chunks()
    is_continued = pc.equal(urls, pa.scalar(start.url_key, urls.type)).fill_null(False)
    capture_nos = _row_numbers_within_runs(
        urls
    ) + start.history * is_continued.to_numpy(zero_copy_only=False)
    positions = start.position + np.arange(1, len(merged) + 1)
    return merged.append_column("position", [positions]).append_column(
        "capture_no", [capture_nos]
    )


def _row_numbers_within_runs(sorted_values: pa.Array) -> np.ndarray:
    """Return 1-based row numbers within each run of consecutive equal values."""
    return concat_ranges(
        1, np.diff(pc.run_end_encode(sorted_values).run_ends.to_numpy(), prepend=0)
    )
