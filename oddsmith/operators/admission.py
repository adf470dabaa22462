"""Enforce the open position limit, where rejected positions do not occupy a slot.

Each decision depends on all previous ones, so it cannot be expressed as a window function. The
state is small, however: just the close times of the occupied slots. The ledger is split into
ordered slices that are scanned in parallel. When an account spans several slices, the starting
state of each later segment is first guessed, then corrected iteratively until it matches the
ending state of the previous segment.

Accounts that never exceed the limit have no rejections and skip the scan.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Row

from oddsmith.functions.sql import is_in
from oddsmith.functions.times import epoch_micros
from oddsmith.operators.frames import project
from oddsmith.operators.ordering import SLICE, OrderedSlices
from oddsmith.operators.risk import concurrent_positions
from oddsmith.settings import RiskLimits
from oddsmith.sources.scratch import materialize

# The (slice, account) key of a segment: one account's rows within one slice.
Part = tuple[int, int]
# Close times of the occupied slots, in ascending order.
Slots = tuple[int, ...]

_NEVER = 2**63 - 1


class _AdmissionScanner:
    """Admits or rejects positions in order, given each segment's initially occupied slots."""

    def __init__(self, starts: Mapping[Part, Slots], limit: int) -> None:
        self.limit = limit
        self.slots_of = {segment: list(slots) for segment, slots in starts.items()}
        self._part: Part | None = None
        self._slots: list[int] = []

    def open_before(self, batch: pa.RecordBatch) -> list[int]:
        """Process the next batch and return the occupied slot count before each position opens."""
        counts = []
        segments = zip(batch[SLICE].to_pylist(), batch["account_id"].to_pylist())
        for segment, opened, closed in zip(
            segments, batch["opened"].tolist(), batch["closed"].tolist()
        ):
            if segment != self._part:
                self._part, self._slots = segment, self.slots_of.get(segment, [])
            while self._slots and self._slots[0] <= opened:
                heapq.heappop(self._slots)
            counts.append(len(self._slots))
            if len(self._slots) < self.limit:
                heapq.heappush(self._slots, closed)
        return counts


def _count_open_positions(
    batches: Iterable[pa.RecordBatch], starts: Mapping[Part, Slots], limit: int
) -> Iterator[pa.RecordBatch]:
    scanner = _AdmissionScanner(starts, limit)
    for batch in batches:
        counts = pa.array(scanner.open_before(batch), pa.int32())
        yield batch.select(["position_id", "account_id"]).append_column(
            "open_before", counts
        )


def _compute_ending_slots(
    batches: Iterable[pa.RecordBatch], starts: Mapping[Part, Slots], limit: int
) -> Iterator[pa.RecordBatch]:
    scanner = _AdmissionScanner(starts, limit)
    seen_slices = set()
    for batch in batches:
        scanner.open_before(batch)
        seen_slices.update(batch[SLICE].unique().to_pylist())
    segments = [segment for segment in starts if segment[0] in seen_slices]
    list_type = pa.list_(pa.int64())
    end_slots = [sorted(scanner.slots_of[segment]) for segment in segments]
    yield pa.record_batch(
        {"part": pa.array(segments, list_type), "slots": pa.array(end_slots, list_type)}
    )


def _sort_within_partitions(df: DataFrame) -> DataFrame:
    return df.sortWithinPartitions(SLICE, "account_id", "opened", "position_id")


def _compute_starting_slots(slices: OrderedSlices, limit: int) -> dict[Part, Slots]:
    """Compute the initially occupied slots for each segment of accounts that span slices.

    A slice has at most two such segments. Each pass scans, in parallel, the segments whose starting
    state changed. Every pass finalises an account's first unresolved segment, which guarantees
    termination. Segments in which all slots stay occupied leave the state as is and are skipped.
    """
    spans_by_account: dict[int, list[Row]] = defaultdict(list)
    spans_df = slices.summarize(
        slices.rows, first_opened="min(opened)", last_opened="max(opened)"
    )
    for span in sorted(spans_df.collect()):
        spans_by_account[span.account_id].append(span)

    scan_cache: dict[Part, tuple[Slots, Slots]] = {}
    while True:
        starts, changed_starts = {}, {}
        for account_id, account_spans in spans_by_account.items():
            slots: Slots = ()
            for span in account_spans:
                segment = (span[SLICE], account_id)
                starts[segment] = slots = tuple(
                    time for time in slots if time > span.first_opened
                )
                stays_full = len(slots) == limit and slots[0] > span.last_opened
                if span is not account_spans[-1] and not stays_full:
                    cached_start, slots = scan_cache.get(segment, (None, ()))
                    if cached_start != starts[segment]:
                        changed_starts[segment] = starts[segment]
        if not changed_starts:
            return starts
        slice_ids, account_ids = map(set, zip(*changed_starts))
        pending_df = slices.rows.filter(is_in(SLICE, slice_ids)).filter(
            is_in("account_id", account_ids)
        )
        end_slots_df = _sort_within_partitions(pending_df).mapInArrow(
            partial(_compute_ending_slots, starts=changed_starts, limit=limit),
            "part array<bigint>, slots array<bigint>",
        )
        for segment, end_slots in end_slots_df.collect():
            scan_cache[tuple(segment)] = (
                changed_starts[tuple(segment)],
                tuple(end_slots),
            )


def enforce_position_limit(
    positions: DataFrame, limits: RiskLimits = RiskLimits()
) -> DataFrame:
    """Return each position's ``admitted`` flag and the count of admitted positions already open."""
    open_counts_df = concurrent_positions(positions, limits)
    breached_accounts_df = materialize(
        open_counts_df.filter("breach").select("account_id").distinct()
    )
    within_limit_df = project(
        open_counts_df.join(breached_accounts_df, "account_id", "left_anti"),
        "position_id",
        "account_id",
        open_before="int(open_count - 1)",
    )
    intervals_df = project(
        positions.join(breached_accounts_df, "account_id", "left_semi"),
        "position_id",
        "account_id",
        opened=epoch_micros("opened_at"),
        closed=f"coalesce({epoch_micros('closed_at')}, {_NEVER}L)",
    )
    slices = OrderedSlices(intervals_df, ["account_id"], ["opened", "position_id"])
    limit = limits.open_positions
    scanned_df = _sort_within_partitions(slices.rows).mapInArrow(
        partial(
            _count_open_positions,
            starts=_compute_starting_slots(slices, limit),
            limit=limit,
        ),
        "position_id bigint, account_id bigint, open_before int",
    )
    return scanned_df.union(within_limit_df).selectExpr(
        "*", f"open_before < {limit} AS admitted"
    )
