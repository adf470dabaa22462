"""Per-group model fitting for any number and size of groups."""

from collections.abc import Callable, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oddsmith.models.blocks import (
    MAX_PARTITION_ROWS,
    Blocks,
    SingleBlockDataset,
    BlockDataset,
    Selector,
    every_row,
    isin_selector,
    to_block,
)
from oddsmith.operators.frames import (
    aggregate,
    join_null_safe,
    create_local_df,
    union_all,
)
from oddsmith.schema import Schema, to_ddl
from oddsmith.sources.scratch import checkpoint

# Fits one model per selector and returns one result row per model.
FitFunction = Callable[[BlockDataset, Sequence[Selector]], list[tuple]]

SMALL_GROUP_ROWS = 10_000
LARGE_GROUPS_PER_BATCH = 256


def default_task_rows(spark: SparkSession, n_rows: int) -> int:
    """Return the largest group size to fit in a single task, given ``n_rows`` rows in total."""
    target_rows = n_rows // (4 * spark.sparkContext.defaultParallelism)
    return min(max(target_rows, SMALL_GROUP_ROWS), MAX_PARTITION_ROWS)


def fit_by_group(
    df: DataFrame,
    by: Sequence[str],
    fit: FitFunction,
    result_schema: Schema,
    task_rows: int | None = None,
) -> DataFrame:
    """Run ``fit`` on each group and return the ``by`` columns plus those of ``result_schema``.

    Groups of at most ``task_rows`` rows are fitted in a single task. Larger groups are distributed
    across the cluster and fitted in multiple passes by the same function. The default limit is a
    quarter of the rows per core, clamped between ``SMALL_GROUP_ROWS`` and ``MAX_PARTITION_ROWS``.
    """
    spark, by = df.sparkSession, list(by)
    input_df = checkpoint(df)
    if task_rows is None:
        task_rows = default_task_rows(spark, input_df.count())
    key_schema = {name: dict(df.dtypes)[name] for name in by}
    large_groups_df = aggregate(input_df, by, n_rows="count(*)").where(
        f"n_rows > {task_rows}"
    )

    small_groups_df, result_dfs = input_df, []
    for batch in batched(large_groups_df.toLocalIterator(), LARGE_GROUPS_PER_BATCH):
        indexed_keys = [(*group[:-1], group_id) for group_id, group in enumerate(batch)]
        group_ids_df = broadcast(
            create_local_df(spark, indexed_keys, {**key_schema, "group_no": "int"})
        )
        batch_df = join_null_safe(input_df, group_ids_df, by, "inner").drop(*by)
        with Blocks(batch_df, sum(group.n_rows for group in batch)) as blocks:
            results = fit(
                blocks,
                [
                    isin_selector("group_no", [group_id])
                    for group_id in range(len(batch))
                ],
            )
        result_rows = [(*group[:-1], *result) for group, result in zip(batch, results)]
        result_dfs.append(
            create_local_df(spark, result_rows, {**key_schema, **result_schema})
        )
        small_groups_df = join_null_safe(small_groups_df, group_ids_df, by, "left_anti")

    schema = StructType.fromDDL(to_ddl({**key_schema, **result_schema}))
    arrow_schema = to_arrow_schema(schema)

    def fit_in_task(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        (result,) = fit(
            SingleBlockDataset(to_block(group.drop_columns(by))), [every_row]
        )
        values = [*(part.as_py() for part in key), *result]
        return pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, values))], arrow_schema
        )

    return union_all(
        [small_groups_df.groupBy(*by).applyInArrow(fit_in_task, schema), *result_dfs]
    )
