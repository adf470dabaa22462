"""Joins that handle skewed keys.

Adaptive query execution (AQE) splits a join partition whose *input* is too large, which is enough
for a lookup join. It cannot detect join fan-out, where a few hundred rows per key in each of several
tables multiply to millions of rows, and it breaks a partitioning that another step needs to reuse.
For those two cases, exact key counts are computed first and kept in a table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from oddsmith.functions.sql import all_of, array, quoted, total
from oddsmith.operators.frames import (
    aggregate,
    derive,
    join_null_safe,
    observe,
    project,
    union_all,
)
from oddsmith.operators.ordering import with_row_ids
from oddsmith.session import TASK_ROWS, get_shuffle_partitions, estimate_num_partitions
from oddsmith.sources.scratch import materialize

# A key that produces more rows than this is hot, and is divided into splits of about this size.
HOT_ROWS = 50_000


def skew_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with one row per key.

    AQE splits a skewed join only if both sides come directly from a shuffle. The lookup table is
    often an aggregate that is already partitioned by the join keys, so it is rebalanced first.
    """
    return facts.join(lookup.hint("rebalance"), list(keys), how)


def skew_join_distinct(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Deduplicate the facts and left-join them to a lookup table with one row per key.

    Hot keys are salted by ``row_id``, which duplicates share, so both steps use the same
    partitioning and the facts are shuffled only once.
    """
    salted_facts, salted_lookup = _salt_join_inputs(facts, lookup, keys, row_id)
    return (
        salted_facts.distinct()
        .join(salted_lookup, [*keys, "_salt"], "left")
        .drop("_salt")
    )


def skew_join_bounded(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Join like :func:`skew_join`, but bound the fact rows per task for a downstream sort."""
    salted_facts, salted_lookup = _salt_join_inputs(facts, lookup, keys, row_id)
    return salted_facts.join(salted_lookup, [*keys, "_salt"]).drop("_salt")


def _salt_join_inputs(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], row_id: str
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides of a join.

    Return the facts in bounded partitions by key and ``_salt``, and the lookup table with each row
    replicated once per salt.
    """
    counts, observation = observe(
        aggregate(facts, keys, _n="count(*)"), n="coalesce(sum(_n), 0)"
    )
    salt_counts = project(counts, *keys, _salts=f"ceil(_n / {HOT_ROWS})")
    hot_keys = materialize(salt_counts.filter("_salts > 1"))
    on = list(keys)
    salt = f"pmod(xxhash64({quoted(row_id)}), coalesce(_salts, 1))"
    salted_facts = derive(facts.join(hot_keys, on, "left"), _salt=salt).drop("_salts")
    all_salts = "explode(sequence(0L, coalesce(_salts, 1) - 1))"
    salted_lookup = derive(lookup.join(hot_keys, on, "left"), _salt=all_salts).drop(
        "_salts"
    )
    num_partitions = estimate_num_partitions(facts.sparkSession, observation.get["n"])
    return salted_facts.repartition(num_partitions, *on, "_salt"), salted_lookup.hint(
        "merge"
    )


def left_join_all(
    base: DataFrame, right_tables: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Left-join tables on the same keys, shuffling each once. Any table may have duplicate keys."""
    keys_not_null = all_of(f"{quoted(key)} IS NOT NULL" for key in keys)
    tables = [base, *(right.filter(keys_not_null) for right in right_tables)]
    if not right_tables:
        return base
    key_counts = _count_rows_per_key(tables, keys)
    count_cols = key_counts.columns[len(keys) :]
    is_hot = f"{' * '.join(count_cols)} > {HOT_ROWS}"
    key_counts, observation = observe(
        key_counts,
        n_crowded=f"count_if({is_hot})",
        n_rows=f"coalesce(sum({total(count_cols)}), 0)",
    )
    hot_key_counts = materialize(key_counts.filter(is_hot))
    n_rows = int(observation.get["n_rows"])
    if observation.get["n_crowded"] == 0:
        return _chain_joins(_copartition(tables, keys, n_rows), keys)
    hot_keys = _with_split_counts(hot_key_counts, keys)
    non_skewed_tables = [
        join_null_safe(table, hot_keys, keys, "left_anti") for table in tables
    ]
    joined = _chain_joins(_copartition(non_skewed_tables, keys, n_rows), keys)
    return joined.unionByName(_grid_join_hot_keys(tables, hot_keys, keys))


def _copartition(
    tables: Sequence[DataFrame], keys: Sequence[str], n_rows: int
) -> Sequence[DataFrame]:
    """Co-partition the tables by ``keys``, unless their total row count ``n_rows`` is small.

    A task holds its partition of every table at once. Without the merge hint, Spark would also
    broadcast any table whose few selected columns look small on disk.
    """
    if n_rows <= TASK_ROWS * len(tables):
        return tables
    num_partitions = estimate_num_partitions(tables[0].sparkSession, n_rows)
    return [
        table.repartition(num_partitions, *map(quoted, keys)).hint("merge")
        for table in tables
    ]


def _chain_joins(tables: Sequence[DataFrame], on: Sequence[str]) -> DataFrame:
    joined, *right_tables = tables
    for right in right_tables:
        joined = joined.join(right, list(on), "left")
    return joined


def _count_rows_per_key(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Count the rows per key in each table, with a minimum count of 1."""
    tagged_keys = union_all(
        project(table, *keys, _table=str(i)) for i, table in enumerate(tables)
    )
    count_exprs = {
        f"_n_{i}": f"greatest(count_if(_table = {i}), 1D)" for i in range(len(tables))
    }
    return aggregate(tagged_keys, keys, **count_exprs)


def _with_split_counts(hot_key_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hot keys with ``_parts``, the number of splits for each table.

    A table's n rows for a key are divided into splits of ``n ** exponent`` rows. The exponent is
    chosen so that joining one split from each table produces ``HOT_ROWS`` rows.
    """
    log_counts = [f"ln({count})" for count in hot_key_counts.columns[len(keys) :]]
    exponent = f"ln({HOT_ROWS}) / ({total(log_counts)})"
    split_counts = array(
        f"bigint(round(exp({log} * (1 - {exponent}))))" for log in log_counts
    )
    return project(hot_key_counts, *keys, _parts=split_counts)


def _grid_join_hot_keys(
    tables: Sequence[DataFrame], hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join the hot keys on a grid with a cell for each combination of one split per table.

    Each row is replicated to every cell that includes its split. Splits are assigned from
    materialized row IDs, so duplicate and adjacent rows are also distributed, and task retries are
    deterministic.
    """
    on, partitioned_tables = [*keys, "_cell"], []
    for i, table in enumerate(tables):
        skewed_rows = with_row_ids(
            join_null_safe(table, hot_keys, keys, "inner"), "_row"
        )
        num_replicas = " * ".join(f"_parts[{j}]" for j in range(len(tables)) if j != i)
        stride = f"({' * '.join(f'_parts[{j}]' for j in range(i)) or 1})"
        split_id = f"pmod(_row + (_row >> 33), _parts[{i}])"
        replicated = derive(
            derive(skewed_rows, _other=f"explode(sequence(0L, {num_replicas} - 1))"),
            _cell=f"(_other DIV {stride} * _parts[{i}] + {split_id}) * {stride} + _other % {stride}",
        )
        tagged = project(
            replicated, *table.columns, "_cell", **{f"_parts_{i}": "_parts"}
        )
        partitioned_tables.append(
            tagged.repartition(
                get_shuffle_partitions(table.sparkSession), *map(quoted, on)
            )
        )
    # A table with several splits has matches for the key, so drop unmatched rows from empty splits.
    is_valid_row = all_of(
        f"(_parts_{i} IS NOT NULL OR _parts_0[{i}] = 1)" for i in range(len(tables))
    )
    return (
        _chain_joins(partitioned_tables, on)
        .filter(is_valid_row)
        .drop("_cell", *(f"_parts_{i}" for i in range(len(tables))))
    )
