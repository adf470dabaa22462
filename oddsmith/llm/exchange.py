"""Count keys across a corpus and return each sender's results in one request/response round trip.

Each of the ``shards`` nodes owns a hash range. A sender pre-aggregates its keys, so hot keys cause
no skew, and packs the keys for each node into a single request row. The response holds one number
per requested key, in the same order, so the keys do not need to be sent back.

One request from every sender to every node would make the row count quadratic in corpus size, so
each sender emits at most ``fan_out``. With more nodes than that, requests are routed through relays
as in a butterfly network: a relay merges its incoming requests, forwards them to narrower hash
ranges, and routes the responses back.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from oddsmith.llm.hashing import mix64
from oddsmith.llm.packing import downcast_unsigned, pack_each, unpack_all
from oddsmith.operators.frames import derive

# At 10^13 n-grams, this keeps the collision rate below a Bloom filter's false positive rate.
HASH_BITS = 52
FAN_OUT = 512
REQUEST_SCHEMA = "sender bigint, node int, size bigint, keys binary, counts binary"
RESPONSE_SCHEMA = "sender bigint, node int, answers binary"

Keys = np.ndarray | pa.Array


class KeyCodec(NamedTuple):
    """Deduplication and serialization functions for one key type.

    ``distinct`` returns the distinct keys sorted by hash, their hashes, and each input key's index
    among them. ``pack_each`` serializes consecutive slices, and ``unpack_all`` deserializes and
    concatenates them.
    """

    distinct: Callable[[Keys], tuple[Keys, np.ndarray, np.ndarray]]
    pack_each: Callable[[Keys, np.ndarray], list[bytes]]
    unpack_all: Callable[[list[bytes]], Keys]


class KeyCounts(NamedTuple):
    """Counts of distinct ``keys``, sorted by ``hashes``. ``codes`` maps each input key to its index."""

    keys: Keys
    hashes: np.ndarray
    codes: np.ndarray
    counts: np.ndarray


def assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Assign each hash to one of ``n_shards`` equal-width hash ranges."""
    return ((hashes >> (HASH_BITS - 32)) * np.uint64(n_shards) >> 32).view(np.int64)


def build_responses(
    requests: pa.Table, key_counts: KeyCounts, values: np.ndarray
) -> pa.Table:
    """Build a response to each request, given a non-negative value per key in ``key_counts``."""
    packed = pack_each(
        downcast_unsigned(values)[key_counts.codes], requests["size"].to_numpy()
    )
    return requests.select(["sender", "node"]).append_column(
        "answers", pa.array(packed)
    )


def decode_responses(responses: pa.Table) -> np.ndarray:
    """Decode all responses to a single sender into one value per distinct key."""
    return unpack_all(responses.sort_by("node")["answers"].to_pylist())


@dataclass(frozen=True)
class Exchange:
    """Routes requests and responses for one key type between senders and the keys' owner nodes.

    Sender data must be materialized so that a retried task sends and expects the same keys.
    """

    kind: KeyCodec
    shards: int
    fan_out: int = FAN_OUT

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError("fan_out must be at least 2")

    @property
    def spans(self) -> list[int]:
        """The size of the contiguous node range that contains a key's owner after each hop."""
        n_hops = 1
        while self.fan_out**n_hops < self.shards:
            n_hops += 1
        radix = min(self.fan_out, math.ceil(self.shards ** (1 / n_hops)))
        return [radix**remaining for remaining in reversed(range(n_hops))]

    def send(self, sender: int, keys: Keys, counts: np.ndarray) -> pa.RecordBatch:
        """Build one sender's requests. A key with count 0 is looked up without being counted."""
        salt = int(mix64(np.array([sender]).view(np.uint64))[0] >> 1)
        return self._parcels(sender, salt, self._tally(keys, counts), self.spans[0])

    def tally(self, requests: pa.Table) -> KeyCounts:
        """Sum the counts per key across one node's requests."""
        keys = self.kind.unpack_all(requests["keys"].to_pylist())
        return self._tally(keys, unpack_all(requests["counts"].to_pylist()))

    def deliver(self, requests: DataFrame) -> GroupedData:
        """Route requests to the nodes that own their keys and group them by ``node``."""
        return self._hops(requests)[-1]

    def ask(
        self, requests: DataFrame, handler: Callable[[GroupedData], DataFrame]
    ) -> DataFrame:
        """Deliver requests, apply ``handler`` to them, and route its responses back to the senders."""

        def relay_responses(
            relay_requests: pa.Table, next_hop_responses: pa.Table
        ) -> pa.Table:
            relay_requests = relay_requests.sort_by("sender")
            return build_responses(
                relay_requests,
                self.tally(relay_requests),
                decode_responses(next_hop_responses),
            )

        *relays, owners = self._hops(requests)
        responses = handler(owners)
        for relay in reversed(relays):
            by_sender = self._grouped(derive(responses, sender="int(sender)"), "sender")
            responses = relay.cogroup(by_sender).applyInArrow(
                relay_responses, RESPONSE_SCHEMA
            )
        return responses

    def ask_totals(
        self, requests: DataFrame, value_fn: Callable[[KeyCounts], np.ndarray]
    ) -> DataFrame:
        """Like :meth:`ask`, for responses that depend only on each owner's aggregated key counts."""

        def handle_requests(node_requests: pa.Table) -> pa.Table:
            key_counts = self.tally(node_requests)
            return build_responses(node_requests, key_counts, value_fn(key_counts))

        return self.ask(
            requests,
            lambda owners: owners.applyInArrow(handle_requests, RESPONSE_SCHEMA),
        )

    def _hops(self, requests: DataFrame) -> list[GroupedData]:
        hops = [self._grouped(requests, "node")]
        for span in self.spans[1:]:
            hops.append(self._grouped(self._relayed(hops[-1], span), "node"))
        return hops

    def _relayed(self, relays: GroupedData, span: int) -> DataFrame:
        def forward_requests(requests: pa.Table) -> pa.Table:
            node = requests["node"][0].as_py()
            key_counts = self.tally(requests.sort_by("sender"))
            return pa.table(self._parcels(node, node, key_counts, span))

        return relays.applyInArrow(forward_requests, REQUEST_SCHEMA)

    def _grouped(self, df: DataFrame, node_col: str) -> GroupedData:
        return df.repartitionById(self.shards, node_col).groupBy(node_col)

    def _tally(self, keys: Keys, counts: np.ndarray) -> KeyCounts:
        distinct, hashes, codes = self.kind.distinct(keys)
        return KeyCounts(
            distinct, hashes, codes, np.bincount(codes, counts).astype(np.int64)
        )

    def _parcels(
        self, sender: int, salt: int, key_counts: KeyCounts, span: int
    ) -> pa.RecordBatch:
        """Build one request per range of ``span`` nodes. ``salt`` selects the node within the range."""
        range_ids = assign_shards(key_counts.hashes, self.shards) // span
        offsets = np.flatnonzero(np.diff(range_ids, prepend=-1))
        starts = range_ids[offsets] * span
        sizes = np.diff(offsets, append=len(range_ids))
        return pa.record_batch(
            {
                "sender": np.full(len(sizes), sender),
                "node": (starts + salt % np.minimum(span, self.shards - starts)).astype(
                    np.int32
                ),
                "size": sizes,
                "keys": self.kind.pack_each(key_counts.keys, sizes),
                "counts": pack_each(downcast_unsigned(key_counts.counts), sizes),
            }
        )
