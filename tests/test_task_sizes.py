"""Test that task count scales with input size while partition sizes stay bounded."""

import pytest

from oddsmith import session
from oddsmith.models import blocks
from oddsmith.operators import cleaning, form, ordering, skew

pytestmark = pytest.mark.usefixtures("small_tasks")

ROWS = 1_000
KICKOFF = "TIMESTAMP_NTZ '2025-10-04 20:00:00'"


@pytest.fixture
def small_tasks(monkeypatch):
    for module in (session, skew):
        monkeypatch.setattr(module, "TASK_ROWS", ROWS, raising=False)
    monkeypatch.setattr(skew, "HOT_ROWS", ROWS // 10)


def get_max_partition_size(df) -> int:
    sizes_df = df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    return max(size for _, size in sizes_df.collect())


def test_multi_table_join_bounds_partition_size(spark):
    left_df, *right_dfs = (
        spark.range(10 * ROWS, numPartitions=2).selectExpr("id AS key", f"id AS {name}")
        for name in "abc"
    )
    joined_df = skew.left_join_all(left_df, right_dfs, ["key"])
    assert joined_df.filter("a = b AND b = c").count() == 10 * ROWS
    assert get_max_partition_size(joined_df) < ROWS / 2


def test_team_form_bounds_partition_size(spark, monkeypatch):
    sides_df = spark.range(5 * ROWS).selectExpr(
        *(
            "id AS match_id",
            "'home' AS side",
            "id % 7 AS team_id",
            "'H' AS result",
            "true AS won",
        ),
        *(
            "1D AS xg_for",
            "2D AS xg_against",
            f"{KICKOFF} + id * INTERVAL 1 HOUR AS kickoff_utc",
        ),
    )
    captured = []
    for_windows = ordering.OrderedSlices.for_windows
    monkeypatch.setattr(
        ordering.OrderedSlices,
        "for_windows",
        lambda s: captured.append(s) or for_windows(s),
    )
    assert (
        form.compute_team_form(sides_df).agg({"n_matches": "max"}).first()[0]
        == 21 * 24 // 7 - 1
    )
    assert get_max_partition_size(for_windows(captured[0])) < 2 * ROWS


def test_block_count_rounds_up_to_multiple_of_cores(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_PARTITION_ROWS", ROWS)
    cores = spark.sparkContext.defaultParallelism
    n_rows = (cores + 1) * ROWS
    with blocks.Blocks(spark.range(n_rows), n_rows) as row_blocks:
        assert row_blocks.reduce(lambda block: [len(block["id"]), 1]) == [
            n_rows,
            2 * cores,
        ]


def test_exact_medians_merges_one_sketch_per_core(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    partition_counts = []
    aggregate = cleaning.aggregate

    def spy_aggregate(df, by, **aggregations):
        partition_counts.append(df.rdd.getNumPartitions())
        return aggregate(df, by, **aggregations)

    monkeypatch.setattr(cleaning, "aggregate", spy_aggregate)
    medians_df = cleaning.exact_medians(
        spark.range(10 * ROWS, numPartitions=3 * cores), ["id"]
    )
    assert medians_df.collect() == [("id", 5 * ROWS - 0.5)] and partition_counts == [
        cores
    ]
