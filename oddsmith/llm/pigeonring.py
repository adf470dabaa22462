"""Find all fingerprints within a given Hamming distance using the pigeonring principle.

Split the bits into m segments arranged in a ring. If two fingerprints differ in at most d bits,
there is a starting segment from which every chain of l consecutive segments has at most
``l * d / m`` differing bits (Qin and Xiao, 2018). With ``m = d + 1`` that first segment matches
exactly, so it serves as the bucket key. Longer chains then prune pairs before the full check.

Members of a bucket can differ only in the bits that vary within it, so oversized buckets are split
recursively, using a new ring over just those bits, until every bucket is small. Splitting loses no
links and keeps tasks small, even for a large corpus or a large cluster of near duplicates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from oddsmith.functions.sql import array
from oddsmith.llm.ragged import split_by_weight, concat_ranges
from oddsmith.operators.components import merge_roots
from oddsmith.operators.frames import aggregate, derive, project, union_all
from oddsmith.session import get_shuffle_partitions
from oddsmith.settings import require_range
from oddsmith.sources.scratch import ScratchSpace

BITS = 64

_MEMBERS_PER_STEP = 32_768


@dataclass(frozen=True)
class PigeonringConfig:
    """Hamming distance threshold and candidate pruning settings.

    Chains of up to ``chain_length`` segments are checked, and buckets with more than ``bucket_size``
    fingerprints are split. Neither setting affects the result.
    """

    max_distance: int = 4
    chain_length: int = 4
    bucket_size: int = 4096

    def __post_init__(self) -> None:
        require_range("max_distance", self.max_distance, 0, 16)
        require_range("chain_length", self.chain_length, 1)
        # A bucket above this minimum has at least one varying bit per segment, so splitting shrinks it.
        require_range("bucket_size", self.bucket_size, 2**self.max_distance)

    @property
    def segments(self) -> int:
        """Number of segments in a ring."""
        return self.max_distance + 1

    @property
    def budgets(self) -> list[int]:
        """Maximum number of differing bits for each chain length, starting at one segment."""
        lengths = range(1, min(self.chain_length, self.segments) + 1)
        return [length * self.max_distance // self.segments for length in lengths]


def find_hamming_links(
    fingerprints: DataFrame,
    scratch: ScratchSpace,
    search: PigeonringConfig = PigeonringConfig(),
) -> DataFrame:
    """Return enough links (nodes ``a`` and ``b``) to connect all pairs within the distance threshold.

    ``fingerprints`` must have one ``node`` per distinct ``fingerprint``.
    """
    spark = fingerprints.sparkSession
    (masks,) = project(spark.range(1), ring=_segment_masks("-1L", search)).first()
    initial_ring = array(f"{mask}L" for mask in masks)
    pending = project(
        fingerprints, "node", "fingerprint", bucket="0L", ring=initial_ring
    )
    completed = []
    while True:
        members = scratch.table(_explode_chain_starts(pending, search))
        varying_bits_expr = "bit_or(fingerprint) ^ bit_and(fingerprint)"
        bucket_stats = aggregate(
            members, ["bucket"], n="count(*)", varying=varying_bits_expr
        )
        oversized = bucket_stats.filter(f"n > {search.bucket_size}")
        buckets_to_split = scratch.table(
            project(oversized, "bucket", ring=_segment_masks("varying", search))
        )
        completed.append(members.join(buckets_to_split, "bucket", "anti"))
        if buckets_to_split.isEmpty():
            break
        pending = members.join(buckets_to_split, "bucket")

    partitioned = union_all(completed).repartition(
        get_shuffle_partitions(spark), "bucket"
    )
    members_expr = "collect_list(struct(node, fingerprint))"
    buckets = aggregate(partitioned, ["bucket", "chains"], members=members_expr).filter(
        "size(members) > 1"
    )
    return buckets.mapInArrow(partial(_find_links, search), "a bigint, b bigint")


def _segment_masks(bits: str, search: PigeonringConfig) -> str:
    """Build SQL for the masks that split the set bits of ``bits`` evenly into consecutive segments."""
    rank = f"bit_count({bits} & ~shiftleft(-1L, at))"
    in_segment = f"{rank} * {search.segments} DIV bit_count({bits}) = segment"
    merge_expr = f"(mask, at) -> IF({in_segment}, mask | shiftleft(1L, at), mask)"
    mask = f"{bits} & aggregate(sequence(0, {BITS - 1}), 0L, {merge_expr})"
    return f"transform(sequence(0, {search.segments - 1}), segment -> {mask})"


def _explode_chain_starts(members: DataFrame, search: PigeonringConfig) -> DataFrame:
    """Explode each member into one row per starting segment, with the masks of its ``chains``."""
    exploded = derive(members, start=f"explode(sequence(0, {search.segments - 1}))")
    segment_exprs = [
        f"ring[(start + {i}) % {search.segments}]" for i in range(len(search.budgets))
    ]
    return project(
        exploded,
        "node",
        "fingerprint",
        bucket="xxhash64(bucket, start, fingerprint & ring[start])",
        chains=array(
            " | ".join(segment_exprs[: i + 1]) for i in range(len(segment_exprs))
        ),
    )


def _find_links(
    search: PigeonringConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        for start, stop in split_by_weight(sizes, _MEMBERS_PER_STEP):
            buckets = batch.slice(start, stop - start)
            nodes, fingerprints = (
                field.to_numpy() for field in buckets["members"].flatten().flatten()
            )
            chains = buckets["chains"].flatten().to_numpy().reshape(len(buckets), -1)
            fingerprints = fingerprints.view(np.uint64)
            chains = chains.view(np.uint64)
            roots = np.arange(len(nodes))
            for pairs in find_candidate_pairs(
                fingerprints, sizes[start:stop], chains, search.budgets
            ):
                distances = np.bitwise_count(
                    fingerprints[pairs[0]] ^ fingerprints[pairs[1]]
                )
                roots = merge_roots(roots, pairs[:, distances <= search.max_distance])
            is_non_root = nodes != nodes[roots]
            yield pa.record_batch(
                {"a": nodes[is_non_root], "b": nodes[roots][is_non_root]}
            )


def find_candidate_pairs(
    fingerprints: np.ndarray, sizes: np.ndarray, chains: np.ndarray, budgets: list[int]
) -> Iterator[np.ndarray]:
    """Yield the indices of same-bucket pairs whose chains all stay within their distance budgets.

    ``fingerprints`` holds consecutive buckets of the given ``sizes``, and ``chains`` has one row of
    masks per bucket. Pairs are batched by their index offset within the bucket, so a batch never
    has more pairs than there are fingerprints.
    """
    n_following = np.repeat(sizes, sizes) - 1 - concat_ranges(0, sizes)
    order = np.argsort(-n_following, kind="stable")
    left = fingerprints[order]
    masks = np.repeat(chains, sizes, axis=0)[order].T.copy()
    pair_counts = len(fingerprints) - np.bincount(n_following).cumsum()
    for offset, n in enumerate(pair_counts[:-1].tolist(), start=1):
        diff_bits = left[:n] ^ fingerprints[order[:n] + offset]
        candidates = np.arange(n)
        for mask, budget in zip(masks[1:], budgets[1:]):
            candidates = candidates[
                np.bitwise_count(diff_bits[candidates] & mask[candidates]) <= budget
            ]
        yield np.stack([order[candidates], order[candidates] + offset])
