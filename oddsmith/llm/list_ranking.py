"""Distributed list ranking: prefix sums over a linked list stored in a table.

Each pass range-partitions the elements by id, and each task contracts its runs of consecutive list
elements into single elements. The contracted list is ranked recursively, and its sums are then
propagated back. When neighbours have similar ids, one pass leaves only a few elements per task.

To guarantee progress when ids are unrelated to list order, each link gets a hash priority, and an
element is partitioned by whichever of its two links hashes lower. A third of all links are chosen
by both endpoints, so the number of passes is at worst logarithmic in the list length and the total
work is linear.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from oddsmith.operators.frames import derive, project
from oddsmith.session import get_shuffle_partitions
from oddsmith.sources.scratch import ScratchSpace

MIN_TASK_ELEMENTS = 4_096
MAX_TASK_ELEMENTS = 500_000


def exclusive_prefix_sums(
    elements: DataFrame, weights: Sequence[str], scratch: ScratchSpace, level: int = 0
) -> DataFrame:
    """Return each element's ``id`` and the sum of each ``weights`` column over preceding elements.

    ``elements`` must be a materialized table holding a single list, with a unique ``id``, a ``next``
    id that is null only at the tail, and integer weights. Weights of 1 give the list positions.
    """
    n = elements.count()
    parallelism = min(
        math.ceil(n / MIN_TASK_ELEMENTS), get_shuffle_partitions(elements.sparkSession)
    )
    n_partitions = max(parallelism, math.ceil(n / MAX_TASK_ELEMENTS), 1 if level else 2)
    partition_key = (
        f"IF(xxhash64(next, {level}) < xxhash64(id, {level}), coalesce(next, id), id)"
    )
    keyed = project(elements, "id", "next", *weights, link=partition_key)

    sum_fields = [
        f"{name}_{suffix} bigint"
        for suffix in ("before", "through")
        for name in weights
    ]
    schema = ", ".join(
        ["id bigint, next bigint, head bigint, is_last boolean", *sum_fields]
    )
    partitioned = (
        keyed.repartitionByRange(n_partitions, "link")
        if n_partitions > 1
        else keyed.repartition(1)
    )
    runs = scratch.table(
        partitioned.drop("link").mapInArrow(partial(_rank_runs, weights), schema)
    )
    if n_partitions == 1:
        return project(runs, "id", **{name: f"{name}_before" for name in weights})

    run_totals = {name: f"{name}_through" for name in weights}
    contracted = project(runs.filter("is_last"), "next", id="head", **run_totals)
    head_sums = exclusive_prefix_sums(
        contracted, weights, scratch, level + 1
    ).withColumnRenamed("id", "head")
    global_sums = {name: f"{name} + {name}_before" for name in weights}
    return derive(runs.join(head_sums, "head"), **global_sums).select("id", *weights)


def _rank_runs(
    weights: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rank the runs within a partition by pointer jumping towards their heads (Wyllie, 1979)."""
    if not (partition_batches := list(batches)):
        return
    rows = pa.concat_batches(partition_batches)
    successors = pc.index_in(rows["next"], rows["id"]).fill_null(-1).to_numpy()
    values = np.array([rows[name].to_numpy() for name in weights], np.int64)
    non_tail = np.flatnonzero(successors >= 0)
    head, prefix_sums = np.arange(len(rows)), np.zeros_like(values)
    head[successors[non_tail]], prefix_sums[:, successors[non_tail]] = (
        non_tail,
        values[:, non_tail],
    )
    for _ in range(len(rows).bit_length()):
        prefix_sums, head = prefix_sums + prefix_sums[:, head], head[head]
    if np.isin(head, successors).any():
        raise ValueError("the elements form a cycle, not a list")
    yield pa.record_batch(
        {
            "id": rows["id"],
            "next": rows["next"],
            "head": rows["id"].take(head),
            "is_last": successors < 0,
            **{f"{name}_before": sums for name, sums in zip(weights, prefix_sums)},
            **{
                f"{name}_through": sums
                for name, sums in zip(weights, prefix_sums + values)
            },
        }
    )
