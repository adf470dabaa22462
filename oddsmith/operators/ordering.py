"""Skew-resistant ranks and running aggregates over ordered groups.

A plain window sends a whole group to one task, and one league or account can hold a third of a
table. Here the table is range-partitioned by group *and* sort keys into partitions (*slices*) of
roughly equal size, so a large group spans many slices. Window functions run within each slice, and
a small table of slice summaries propagates state across partition boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from oddsmith.functions.sql import column_list, literal, quoted
from oddsmith.operators.frames import aggregate, derive, join_null_safe, project
from oddsmith.sources.scratch import checkpoint, materialize

SLICE = "slice_no"

ROWS_THROUGH_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
ROWS_BEFORE_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
ALL_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def window_spec(by: Sequence[str], order: Sequence[str], frame: str = "") -> str:
    """Build a SQL window specification. Use it directly only on groups of bounded size."""
    partition = f"PARTITION BY {column_list(by)}" if by else ""
    return f"({partition} ORDER BY {column_list(order)} {frame})"


class OrderedSlices:
    """A DataFrame range-partitioned into ordered slices. ``order`` must be unique within a group.

    Spark chooses the number of slices unless ``num_partitions`` is given.
    """

    def __init__(
        self,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        num_partitions: int | None = None,
    ) -> None:
        self.by, self.order = list(by), list(order)
        keys = list(map(quoted, [*by, *order]))
        partitioned = (
            df.repartitionByRange(num_partitions, *keys)
            if num_partitions
            else df.repartitionByRange(*keys)
        )
        # Range boundaries are sampled, so checkpoint to give every consumer the same partitioning.
        self.rows = checkpoint(derive(partitioned, **{SLICE: "spark_partition_id()"}))
        self.count = max(self.rows.rdd.getNumPartitions(), 1)

    def for_windows(self) -> DataFrame:
        """Repartition to one slice per task, avoiding a window's hash partitioning collisions."""
        return (
            self.rows.repartitionById(self.count, SLICE)
            if self.count > 1
            else self.rows
        )

    def within(self, frame: str) -> str:
        """Return a window specification over a group's rows within one slice."""
        return window_spec([SLICE, *self.by], self.order, frame)

    def across(self, frame: str) -> str:
        """Return a window specification over a group's slice summaries."""
        return window_spec(self.by, [SLICE], frame)

    def summarize(self, rows: DataFrame, **aggregates: str) -> DataFrame:
        """Compute per-slice aggregates for groups that span multiple slices.

        A boundary splits at most one group, so the result has at most two rows per boundary.
        """
        summaries = aggregate(rows, [SLICE, *self.by], **aggregates)
        if self.count == 1:
            return summaries.filter("false")
        with_slice_count = derive(
            summaries, _slices=f"count(*) OVER {self.across(ALL_ROWS)}"
        )
        return with_slice_count.filter("_slices > 1").drop("_slices")

    def carry(
        self, rows: DataFrame, summaries: DataFrame, **expressions: str
    ) -> DataFrame:
        """Broadcast-join values derived from ``summaries``; single-slice groups get nulls."""
        slice_state = project(summaries, SLICE, *self.by, **expressions)
        return join_null_safe(rows, broadcast(slice_state), [SLICE, *self.by])


def running_sum(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    value: str,
    name: str,
    total: str | None = None,
) -> DataFrame:
    """Add the running sum of a non-null ``value``, and optionally the group's ``total``."""
    slices = OrderedSlices(df, by, order)
    with_offsets = slices.carry(
        slices.for_windows(),
        slices.summarize(slices.rows, subtotal=f"sum({value})"),
        _before=f"sum(subtotal) OVER {slices.across(ROWS_BEFORE_CURRENT)}",
        _total=f"sum(subtotal) OVER {slices.across(ALL_ROWS)}",
    )
    sums = {
        name: f"coalesce(_before, 0) + sum({value}) OVER {slices.within(ROWS_THROUGH_CURRENT)}"
    }
    if total:
        sums[total] = f"coalesce(_total, sum({value}) OVER {slices.within(ALL_ROWS)})"
    return derive(with_offsets, **sums).drop(SLICE, "_before", "_total")


def running_sums(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    num_partitions: int | None = None,
    **values: str,
) -> DataFrame:
    """Add a running sum column for each named expression. Values must be non-null."""
    slices = OrderedSlices(df, by, order, num_partitions)
    subtotals = slices.summarize(
        slices.rows, **{name: f"sum({v})" for name, v in values.items()}
    )
    offsets = {
        f"_{name}": f"sum({name}) OVER {slices.across(ROWS_BEFORE_CURRENT)}"
        for name in values
    }
    sums = {
        name: f"coalesce(_{name}, 0) + sum({value}) OVER {slices.within(ROWS_THROUGH_CURRENT)}"
        for name, value in values.items()
    }
    with_offsets = slices.carry(slices.for_windows(), subtotals, **offsets)
    return derive(with_offsets, **sums).drop(SLICE, *offsets)


def running_max(
    df: DataFrame, by: Sequence[str], order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add the running maximum of ``value``, ignoring nulls."""
    slices = OrderedSlices(df, by, order)
    with_previous_max = slices.carry(
        slices.for_windows(),
        slices.summarize(slices.rows, largest=f"max({value})"),
        _before=f"max(largest) OVER {slices.across(ROWS_BEFORE_CURRENT)}",
    )
    max_expr = (
        f"greatest(_before, max({value}) OVER {slices.within(ROWS_THROUGH_CURRENT)})"
    )
    return derive(with_previous_max, **{name: max_expr}).drop(SLICE, "_before")


def number_rows(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    name: str,
    total: str | None = None,
) -> DataFrame:
    """Number the rows of each group from 1, and optionally add the group's size as ``total``."""
    return running_sum(df, by, order, "1L", name, total)


def with_row_ids(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Add a unique id to distinguish duplicates, checkpointed to stay stable on task retries."""
    return checkpoint(derive(df, **{name: "monotonically_increasing_id()"}))


def order_statistics(df: DataFrame, by: Sequence[str], **ranks: str) -> DataFrame:
    """Compute exact order statistics of the ``value`` column, ignoring nulls.

    Returns ``by``, ``n`` and one column per rank. A rank is a 1-based SQL expression in ``n``, such
    as ``(n + 1) DIV 2``. Duplicate values are pre-aggregated before sorting, and no task has to
    hold a whole group.
    """
    counts = aggregate(
        df.filter("value IS NOT NULL"), [*by, "value"], copies="count(*)"
    )
    ranked = running_sum(counts, by, ["value"], "copies", "last_rank", total="n")
    stats = {
        name: f"min(IF(last_rank >= {rank}, value, NULL))"
        for name, rank in ranks.items()
    }
    return aggregate(ranked, [*by, "n"], **stats)


def quantile_rank(index: int, n_quantiles: int) -> str:
    """Return SQL for the rank ``ceil(n * index / n_quantiles)``, for :func:`order_statistics`."""
    return f"(n * {index} + {n_quantiles - 1}) DIV {n_quantiles}"


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    n_quantiles: int,
    accuracy: int = 1_000,
    **indexes: int,
) -> DataFrame:
    """Compute exact quantiles at the ranks ``ceil(n * index / n_quantiles)``.

    Equivalent to :func:`order_statistics` for those ranks, but sorts fewer values.
    """
    quantiles = sorted(index / n_quantiles for index in indexes.values())
    ranks = {name: quantile_rank(index, n_quantiles) for name, index in indexes.items()}
    return order_statistics(bracket_quantiles(df, by, quantiles, accuracy), by, **ranks)


def bracket_quantiles(
    df: DataFrame, by: Sequence[str], quantiles: Sequence[float], accuracy: int
) -> DataFrame:
    """Reduce each group's ``value`` cardinality while preserving the given ascending ``quantiles``.

    A sketch with a relative rank error of at most ``1 / accuracy`` brackets each quantile. Values
    outside all brackets are clamped to an adjacent bound, which preserves the sort order. Groups
    that are no larger than their sketch would be are left unchanged.
    """
    non_null = df.filter("value IS NOT NULL")
    group_sizes = aggregate(non_null, by, n="count(*)")
    large_groups = materialize(project(group_sizes.filter(f"n > {accuracy}"), *by))
    margins = (-3 / accuracy, 3 / accuracy)
    percentiles = [
        min(max(q + margin, 0.0), 1.0) for q in quantiles for margin in margins
    ]
    sketch = f"percentile_approx(value, {literal(percentiles)}, {accuracy})"
    bounds = materialize(
        aggregate(
            join_null_safe(non_null, large_groups, by, "semi"), by, _bounds=sketch
        )
    )
    when_clauses = " ".join(
        f"WHEN value <= _bounds[{upper_index}] THEN greatest(value, _bounds[{upper_index - 1}])"
        for upper_index in range(1, len(percentiles), 2)
    )
    clamped = f"CASE {when_clauses} ELSE coalesce(element_at(_bounds, -1), value) END"
    return project(join_null_safe(non_null, bounds, by), *by, value=clamped)
