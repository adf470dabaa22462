"""Near-duplicate detection using similarity sketches, LSH banding and exact verification.

Documents whose sketches share a band fall into the same bucket. A bucket may hold a third of the
corpus, whether near duplicates or unrelated texts with a common passage, so its pairs are never
enumerated. Instead, texts are compared in *cells*: groups small enough for a single task.

1. Deduplicate identical word sequences, keeping one representative of each.
2. Pick a pivot per bucket and assign each document to the pivot it shares the most bands with.
   This shuffles each text about once and finds nearly all links.
3. Treat a bucket as resolved if its members are now connected or were all compared in one cell.
4. Run an exact similarity join on the remaining buckets' members, keyed on their rarest shingles.
   This filters out texts that only share a passage and skips texts that are already connected.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from oddsmith.llm.ragged import CHUNK_BYTES, as_lists, rebatch_by_text_size
from oddsmith.llm.shingles import ShingleSets
from oddsmith.llm.similarity_sketch import band_keys, fill_sketches
from oddsmith.llm.tables import (
    select_texts_with_unique_ids,
    join_ids,
    deduplicate_by_id,
    exclude_ids,
)
from oddsmith.llm.words import Words
from oddsmith.operators.components import LINKS_PER_TASK, connected_components
from oddsmith.operators.frames import aggregate, derive, project
from oddsmith.settings import SEED
from oddsmith.sources.scratch import ScratchSpace, materialize


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and candidate generation settings.

    With the default bands, the probability that a pair shares no band is about 2e-6 at exactly 75%
    similarity and 5e-9 at 80%. ``block_shingles`` is half the size of a cell; like
    ``links_per_task``, it bounds memory use per task.
    """

    shingle_words: int = 5
    similarity_pct: int = 75
    bands: int = 48
    band_rows: int = 5
    seed: int = SEED
    block_shingles: int = 150_000
    links_per_task: int = LINKS_PER_TASK

    def __post_init__(self) -> None:
        if not 0 < self.similarity_pct <= 100:
            raise ValueError("similarity_pct must lie in (0, 100]")

    def sets_of(self, batch: pa.RecordBatch) -> ShingleSets:
        """Build the shingle set of each text in a batch."""
        return ShingleSets.of(Words.lower_cased(batch["text"]), self.shingle_words)


def find_near_duplicates(
    docs: DataFrame, settings: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Two documents are linked if the Jaccard similarity of their shingle sets is at or above the
    threshold. Each connected component is identified by its smallest ``doc_id``, and that document
    is kept. Texts are never truncated, and those that are null or have no words are never linked.
    Rows with a null id are dropped, and duplicate ids are reduced to the row with the maximum text.

    Extra columns are ignored regardless of name. Empty input produces empty output.
    """
    texts = select_texts_with_unique_ids(docs)
    schema = "doc_id bigint, n_shingles bigint, wording binary, buckets array<bigint>"
    with ScratchSpace(docs.sparkSession) as scratch:
        sketches = scratch.table(
            texts.mapInArrow(partial(_sketch_batches, settings), schema)
        )
        representatives = scratch.table(
            aggregate(
                sketches.filter("n_shingles > 0"),
                ["wording", "n_shingles"],
                doc_id="min(doc_id)",
                copies="count(*)",
                buckets="first(buckets)",
            )
        )
        roots = _LinkSearch(texts, representatives, scratch, settings).roots()
        with_components = _with_component(representatives, roots)
        duplicates = with_components.filter("copies > 1 OR component <> doc_id").select(
            "wording", "component"
        )
        labelled = project(
            sketches.join(scratch.table(duplicates), "wording", "left"),
            "doc_id",
            "n_shingles",
            component_id="coalesce(component, doc_id)",
        )
        return derive(materialize(labelled), kept="doc_id = component_id")


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, with all their original columns."""
    duplicates = find_near_duplicates(docs, settings).filter("NOT kept")
    return exclude_ids(deduplicate_by_id(docs), duplicates)


class _LinkSearch:
    """Finds near-duplicate links between representative documents.

    Group aggregates are materialized before being joined back to their rows. This lets Spark
    broadcast an aggregate if it is small, and otherwise split skewed partitions.
    """

    def __init__(
        self,
        texts: DataFrame,
        representatives: DataFrame,
        scratch: ScratchSpace,
        settings: NearDuplicateConfig,
    ) -> None:
        self._scratch = scratch
        self._store = scratch.table
        self._settings = settings
        banded = project(
            representatives, "doc_id", "n_shingles", bucket="explode(buckets)"
        )
        buckets = aggregate(
            banded, ["bucket"], n="count(*)", pivot="min_by(doc_id, hash(doc_id))"
        )
        shared_buckets = self._store(buckets.filter("n > 1").drop("n"))
        self._members = self._store(banded.join(shared_buckets, "bucket"))
        self._visits = self._store(self._plan_visits())
        self._texts = self._store(
            join_ids(texts, self._visits.select("doc_id"), "semi")
        )

    def roots(self) -> DataFrame:
        """Return the connected components of the representatives as ``node`` and ``root``."""
        pivots = project(self._visits.filter("host <> doc_id"), "cell", doc_id="host")
        assignments = self._visits.select("cell", "doc_id").union(pivots).distinct()
        initial_roots = self._components(self._verify(assignments))
        remaining_links = self._verify(
            self._seat_parties(self._parties(self._unsettled(initial_roots)))
        )
        return self._components(
            remaining_links.union(project(initial_roots, a="node", b="root"))
        )

    def _plan_visits(self) -> DataFrame:
        """Assign each bucket member a pivot (``host``) and a ``cell``.

        A document that is the pivot of all its buckets is assigned to itself.
        """
        band_counts = aggregate(
            self._members, ["doc_id", "n_shingles", "pivot"], n="count(*)"
        )
        best_pivot_expr = "max_by(pivot, struct(pivot <> doc_id, n, pivot))"
        assignments = self._store(
            aggregate(band_counts, ["doc_id", "n_shingles"], host=best_pivot_expr)
        )
        block_counts = self._store(
            aggregate(assignments, ["host"], blocks=self._blocks_for("true"))
        )
        cell_expr = "xxhash64(host, pmod(xxhash64(doc_id), blocks))"
        return project(
            assignments.join(block_counts, "host"), "doc_id", "host", cell=cell_expr
        )

    def _unsettled(self, roots: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``component`` and ``text`` for members of buckets that may have missed links."""
        assignments = _with_component(self._visits, roots)
        is_unresolved = "min(component) < max(component) AND min(cell) < max(cell)"
        buckets = aggregate(
            self._members.join(assignments, "doc_id"), ["bucket"], open=is_unresolved
        )
        members = self._members.join(
            self._store(buckets.filter("open")), "bucket", "semi"
        )
        return _with_component(self._texts.join(members, "doc_id", "semi"), roots)

    def _rarest_shingles(self, unresolved: DataFrame) -> DataFrame:
        """Apply prefix filtering: keep shingles that could be the rarest shared with a similar text.

        Only shingles that occur in multiple components can contribute to a new link. With those
        sorted rarest first, ``rest`` counts the text's shingles from the current one onward, which
        is an upper bound on the overlap.
        """
        schema = (
            "doc_id bigint, component bigint, n_shingles bigint, shingles array<bigint>"
        )
        shingle_sets = self._store(
            unresolved.mapInArrow(partial(_hash_shingles, self._settings), schema)
        )
        doc_cols = ["doc_id", "component", "n_shingles"]
        exploded = project(shingle_sets, *doc_cols, shingle="explode(shingles)")
        stats = aggregate(
            exploded, ["shingle"], n="count(*)", mixed="min(component) < max(component)"
        )
        cross_component = exploded.join(self._store(stats.filter("mixed")), "shingle")
        ranked = aggregate(
            cross_component,
            doc_cols,
            ranked="sort_array(collect_list(struct(n, shingle)))",
        )
        slack_expr = f"size(ranked) - (n_shingles * {self._settings.similarity_pct} + 99) DIV 100"
        prefixes = ranked.selectExpr(
            *doc_cols,
            "size(ranked) AS n_crossing",
            f"posexplode(slice(ranked.shingle, 1, int(greatest({slack_expr} + 1, 0)))) AS (at, shingle)",
        )
        return project(prefixes, *doc_cols, "shingle", rest="bigint(n_crossing - at)")

    def _parties(self, unresolved: DataFrame) -> DataFrame:
        """Group candidates by ``host`` so that any two texts with an undiscovered link share a group.

        All texts with a given prefix shingle are assigned to the component where it is most frequent.
        """
        prefixes = self._store(self._rarest_shingles(unresolved))
        component_stats = aggregate(
            prefixes, ["shingle", "component"], n="count(*)", least="min(n_shingles)"
        )
        hosts = aggregate(
            component_stats,
            ["shingle"],
            components="count(*)",
            host="min_by(component, struct(-n, component))",
            least="min(least)",
        )
        pct = self._settings.similarity_pct
        can_match = f"{100 + pct} * rest >= {pct} * (n_shingles + least)"
        candidates = prefixes.join(
            self._store(hosts.filter("components > 1")), "shingle"
        ).filter(can_match)
        candidate_groups = project(
            candidates, "host", "doc_id", "n_shingles", guest="component <> host"
        )
        return self._store(candidate_groups.distinct())

    def _seat_parties(self, candidate_groups: DataFrame) -> DataFrame:
        """Assign candidates to cells that pair each ``guest`` block with every other block in its group.

        ``guest`` marks documents outside the ``host`` component. Blocks inside that component are
        already connected, so they need not be compared with each other.
        """
        block_counts = aggregate(
            candidate_groups,
            ["host"],
            guests=self._blocks_for("guest"),
            own=self._blocks_for("NOT guest"),
        )
        with_blocks = derive(
            candidate_groups.join(
                self._store(block_counts.filter("guests > 0")), "host"
            ),
            block="IF(guest, 0, guests) + pmod(xxhash64(doc_id), IF(guest, guests, own))",
            others="sequence(0L, guests - 1 + IF(guest, greatest(own, 1), 0))",
        )
        block_pairs = derive(with_blocks, other="explode(array_remove(others, block))")
        cell_expr = "xxhash64(host, least(block, other), greatest(block, other))"
        return project(block_pairs, "doc_id", cell=cell_expr)

    def _blocks_for(self, condition: str) -> str:
        return f"ceil(sum(IF({condition}, n_shingles, 0)) / {self._settings.block_shingles})"

    def _verify(self, assignments: DataFrame) -> DataFrame:
        cells = (
            assignments.join(self._texts, "doc_id")
            .repartition("cell")
            .sortWithinPartitions("cell")
        )
        return cells.mapInArrow(
            partial(_find_links, self._settings), "a bigint, b bigint"
        )

    def _components(self, links: DataFrame) -> DataFrame:
        return connected_components(links, self._scratch, self._settings.links_per_task)


def _with_component(docs: DataFrame, roots: DataFrame) -> DataFrame:
    joined = docs.join(project(roots, "root", doc_id="node"), "doc_id", "left")
    return derive(joined, component="coalesce(root, doc_id)").drop("root")


def _sketch_batches(
    settings: NearDuplicateConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    separator = pa.scalar(b" ", pa.large_binary())
    for chunk in rebatch_by_text_size(batches):
        sets = settings.sets_of(chunk)
        words = as_lists(
            sets.words.vocabulary.take(sets.words.codes), sets.words.offsets
        )
        normalized_texts = pc.binary_join(words, separator).to_pylist()
        sketch_size = settings.bands * settings.band_rows
        sketches = fill_sketches(
            sets.hashes(), sets.offsets, sketch_size, settings.seed
        )
        keys = band_keys(sketches, settings.bands)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": sets.sizes,
                "wording": [hashlib.sha256(text).digest() for text in normalized_texts],
                "buckets": as_lists(
                    keys.ravel(), settings.bands * np.arange(len(keys) + 1)
                ),
            }
        )


def _hash_shingles(
    settings: NearDuplicateConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_text_size(batches):
        sets = settings.sets_of(chunk)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "component": chunk["component"],
                "n_shingles": sets.sizes,
                "shingles": as_lists(sets.hashes().view(np.int64), sets.offsets),
            }
        )


def _find_links(
    settings: NearDuplicateConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_cell(batches):
        links = list(settings.sets_of(batch).spanning_links(settings.similarity_pct))
        a, b = batch["doc_id"].to_numpy()[np.array(links, np.int64).reshape(-1, 2).T]
        yield pa.record_batch({"a": a, "b": b})


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by cell so that small cells share a batch and no cell is split."""
    buffered: list[pa.RecordBatch] = []
    last_cell = None
    for chunk in rebatch_by_text_size(batches, CHUNK_BYTES // 4):
        cells = chunk["cell"].to_numpy()
        if cells[-1] != last_cell:
            start = int(np.searchsorted(cells, cells[-1]))
            if buffered or start:
                yield pa.concat_batches([*buffered, chunk.slice(0, start)])
            buffered = []
            last_cell = cells[-1]
            chunk = chunk.slice(start)
        buffered.append(chunk)
    if buffered:
        yield pa.concat_batches(buffered)
