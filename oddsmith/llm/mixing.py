"""Source mixing with temperature sampling.

A source with a fraction p of all tokens gets a weight proportional to ``p ** exponent``. An
exponent of 1 keeps the original distribution, and 0 weights all sources equally. The token budget
is allocated by weight. Each source is sampled in epochs over its documents, with a new random block
order per epoch, and the last epoch stops when the source's budget is exhausted.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from oddsmith.functions.sql import double
from oddsmith.llm.tables import join_ids, deduplicate_by_id
from oddsmith.llm.words import WORD_PATTERN
from oddsmith.operators.frames import aggregate, derive, project
from oddsmith.operators.ordering import ROWS_THROUGH_CURRENT, running_sum, window_spec
from oddsmith.settings import SEED
from oddsmith.sources.scratch import ScratchSpace, materialize


@dataclass(frozen=True)
class MixingConfig:
    """Targets and limits for source mixing.

    Source weights are flattened until their entropy reaches ``evenness`` times its maximum, or
    until a source would exceed ``max_epochs`` epochs, whichever comes first. ``budget`` is the
    output size relative to the corpus. ``tokens`` is a SQL expression for a document's token count.
    """

    evenness: float = 0.95
    max_epochs: float = 4.0
    budget: float = 1.0
    block_tokens: int = 65_536
    tokens: str = f"regexp_count(text, {WORD_PATTERN})"
    seed: int = SEED

    def __post_init__(self) -> None:
        if not 0 <= self.evenness <= 1:
            raise ValueError("evenness must lie in [0, 1]")
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError("budget must be positive and at most max_epochs")


def find_exponent(
    sizes: np.ndarray, n_sources: np.ndarray, config: MixingConfig = MixingConfig()
) -> float:
    """Find the sampling exponent, given ``n_sources[i]`` sources of ``sizes[i]`` tokens each."""
    shares = sizes / (sizes @ n_sources)

    def compute_weights(exponent: float) -> np.ndarray:
        return shares**exponent / (shares**exponent @ n_sources)

    def is_below_target_entropy(exponent: float) -> bool:
        entropy = (
            -(compute_weights(exponent) * np.log(compute_weights(exponent))) @ n_sources
        )
        return entropy < config.evenness * math.log(n_sources.sum())

    def is_within_max_epochs(exponent: float) -> bool:
        return (
            config.budget * (compute_weights(exponent) / shares).max()
            <= config.max_epochs
        )

    return max(
        _bisect_exponent(is_below_target_entropy),
        _bisect_exponent(is_within_max_epochs),
    )


def _bisect_exponent(predicate: Callable[[float], bool]) -> float:
    """Bisect for the smallest value in [0, 1] satisfying ``predicate``; return 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def compute_source_budgets(
    sources: DataFrame, config: MixingConfig = MixingConfig()
) -> DataFrame:
    """Add ``weight`` and ``budget`` columns based on each source's ``source_tokens``.

    The search only needs the distinct source sizes, which number at most ``sqrt(2 * N)`` for N
    tokens.
    """
    histogram = aggregate(sources, ["source_tokens"], n="count(*)").toArrow()
    sizes, n_sources = (
        column.to_numpy() for column in histogram.sort_by("source_tokens").columns
    )
    exponent = find_exponent(sizes, n_sources, config) if len(sizes) else 1.0
    normalizer = double(sizes**exponent @ n_sources)
    weight = f"try_divide(pow(source_tokens, {double(exponent)}), {normalizer})"
    total_budget = double(config.budget * (sizes @ n_sources))
    return derive(
        sources, weight=weight, budget=f"bigint(round({weight} * {total_budget}))"
    )


def mix_sources(docs: DataFrame, config: MixingConfig = MixingConfig()) -> DataFrame:
    """Sample documents by source weight and return one row per sampled occurrence.

    The columns are ``doc_id``, ``source``, ``n_tokens``, the source's ``weight``, the zero-based
    ``epoch``, and ``progress``, the fraction of the source's budget used up to and including this
    row. Reading in ``progress`` order maintains the source weights throughout. Texts are never
    truncated, so a source may fall short of its budget by less than one document, but never
    exceeds it.

    A null source is treated as its own source. Null texts and texts without tokens are never
    sampled. Ties in the random order are broken by id. Rows with a null id are dropped, and the rest
    are deduplicated by id, keeping the maximum text. Only ids and counts are shuffled, and large
    sources are split into many blocks, which are ranked in evenly sized slices.

    Extra columns are ignored regardless of name. Empty input produces empty output.
    """
    token_counts = project(
        deduplicate_by_id(docs),
        "doc_id",
        group="array(string(source))",
        n_tokens=f"bigint({config.tokens})",
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        non_empty = scratch.table(token_counts).filter("n_tokens > 0")
        totals = scratch.table(
            aggregate(non_empty, ["group"], source_tokens="sum(n_tokens)")
        )
        n_blocks = f"ceil(source_tokens / {config.block_tokens})"
        block_assignments = derive(
            non_empty.join(compute_source_budgets(totals, config), "group"),
            block=f"pmod(xxhash64(doc_id, {config.seed}), {n_blocks})",
        )
        schedule = scratch.table(_permute_blocks(block_assignments, config.seed))
        candidates = derive(
            block_assignments.join(schedule, ["group", "block"]),
            lot=f"xxhash64(doc_id, epoch, {config.seed})",
        )
        window = window_spec(
            ["group", "block", "epoch"], ["lot", "doc_id"], ROWS_THROUGH_CURRENT
        )
        cumulative = derive(
            candidates, spent=f"spent_before + sum(n_tokens) OVER {window}"
        )
        samples = project(
            cumulative.filter("spent <= budget"),
            "doc_id",
            source="group[0]",
            n_tokens="n_tokens",
            weight="weight",
            epoch="epoch",
            progress="spent / budget",
        )
        return materialize(samples)


def _permute_blocks(block_assignments: DataFrame, seed: int) -> DataFrame:
    """Permute blocks per epoch and return those starting within budget, with their token offsets."""
    source_cols = ["group", "source_tokens", "budget"]
    blocks = aggregate(
        block_assignments, [*source_cols, "block"], block_tokens="sum(n_tokens)"
    )
    per_epoch = derive(
        blocks, epoch="explode(sequence(0, int((budget - 1) DIV source_tokens)))"
    )
    keyed = derive(per_epoch, lot=f"xxhash64(group, block, epoch, {seed})")
    cumulative = running_sum(
        keyed, ["group", "epoch"], ["lot", "block"], "block_tokens", "so_far"
    )
    offsets = derive(
        cumulative, spent_before="epoch * source_tokens + so_far - block_tokens"
    )
    return offsets.filter("spent_before < budget").select(
        "group", "block", "epoch", "spent_before"
    )


def mixed_documents(
    docs: DataFrame, config: MixingConfig = MixingConfig()
) -> DataFrame:
    """Return the rows of ``docs``, each repeated as many times as :func:`mix_sources` samples it."""
    sample_counts = aggregate(mix_sources(docs, config), ["doc_id"], n="int(count(*))")
    rows = project(deduplicate_by_id(docs), "doc_id", row="struct(*)")
    return join_ids(rows, sample_counts).selectExpr("inline(array_repeat(row, n))")
