"""Ordered operations on skewed groups spanning many slices, compared with loop and window references."""

import random
from datetime import datetime, timedelta
from itertools import accumulate

import duckdb
import pytest

from oddsmith.operators import admission, ordering, skew
from oddsmith.operators.features import build_features
from oddsmith.operators.frames import create_local_df
from oddsmith.plans import quotes_sql
from oddsmith.plans.quotes import open_close_last_odds
from oddsmith.settings import RiskLimits
from tests.support import assert_same_rows, collect_column, make_input_table

pytestmark = pytest.mark.usefixtures("many_slices")

START = datetime(2025, 10, 4, 20)
MINUTE = timedelta(minutes=1)


def run_sql(statement: str, **tables):
    database = duckdb.connect()
    for name, df in tables.items():
        database.register(name, df.toArrow())
    return database.sql(statement).to_arrow_table()


def make_skewed_positions(
    max_duration_minutes: int = 12, unclosed_rate: float = 0.003
) -> list[dict]:
    """Generate positions skewed toward one account and one line, with many tied timestamps."""
    rng = random.Random(max_duration_minutes)
    rows = []
    for position_id in range(900):
        opened_at = START + rng.randrange(400) * MINUTE
        closed_at = (
            None
            if rng.random() < unclosed_rate
            else opened_at + rng.randint(-1, max_duration_minutes) * MINUTE
        )
        rows.append(
            {
                "position_id": position_id,
                "account_id": rng.choice([1, 7, 7, 7, 7, 7, 7, 8, rng.randrange(30)]),
                "match_id": rng.choice([1, 1, 1, 2, 3]),
                "bookmaker": rng.choice(["b"] * 9 + [None]),
                "selection": "H",
                "opened_at": opened_at,
                "closed_at": closed_at,
                "bankroll_cents": rng.choice([None] * 150 + [0, 20_000, 40_000]),
                "taken_odds": 2.0,
                "profit_cents": rng.randint(-100, 100),
            }
        )
    return rows


def test_hot_group_is_balanced_across_slices(spark):
    df = spark.range(8000).selectExpr("IF(id % 10 = 0, id, -1) AS account", "id")
    slices = ordering.OrderedSlices(df, ["account"], ["id"])
    sizes = dict(slices.rows.groupBy(ordering.SLICE).count().collect())
    assert max(sizes.values()) < 2000
    assert slices.summarize(slices.rows, n="count(*)").count() <= 2 * (len(sizes) - 1)


@pytest.mark.parametrize("match_null_keys", [False, True])
def test_salting_hot_keys_in_any_source_preserves_results(
    spark, monkeypatch, match_null_keys
):
    def make_source_df(value_col: str, keys: list):
        rows = [(key, i % 50) for i, key in enumerate(keys)]
        return create_local_df(
            spark, rows, {"match_id": "bigint", value_col: "int"}
        ).repartition(3)

    sources = {
        "fixtures": make_source_df(
            "a", [1] * 90 + [None] * 60 + [4] * 30 + list(range(10))
        ),
        "odds": make_source_df(
            "b", [2] * 90 + [None] * 30 + [4] * 30 + [99] * 30 + [1, 1, 3]
        ),
        "weather": make_source_df("c", [2, 2, 5]),
    }
    unsalted = build_features(sources, match_null_keys=match_null_keys).toArrow()
    monkeypatch.setattr(skew, "HOT_ROWS", 20)
    assert_same_rows(build_features(sources, match_null_keys=match_null_keys), unsalted)


def get_partition_sizes(df) -> list[int]:
    return collect_column(
        df.selectExpr("spark_partition_id() task").groupBy("task").count(), "count"
    )


def test_many_to_many_join_is_balanced_across_partitions(spark):
    keys_df = spark.range(1_200).selectExpr("IF(id < 200, -1, id) AS key", "id")
    left_df, *right_dfs = (keys_df.withColumnRenamed("id", name) for name in "abc")
    sizes = get_partition_sizes(skew.left_join_all(left_df, right_dfs, ["key"]))
    assert sum(sizes) == 200**3 + 1_000 and max(sizes) < 2 * sum(sizes) / 8


def test_join_redistributes_hot_and_null_keys_from_single_partition(
    spark, no_broadcasts
):
    left_df = spark.range(600_000, numPartitions=1).selectExpr(
        "IF(id < 100000, 1L, NULL) AS key"
    )
    right_df = spark.range(40).selectExpr("1L AS key", "id")
    joined_df = skew.left_join_all(left_df, [right_df], ["key"])
    sizes = get_partition_sizes(joined_df)
    assert sum(sizes) == 4_500_000 and max(sizes) < 2 * sum(sizes) / 8
    assert max(get_partition_sizes(joined_df.filter("key IS NULL"))) < 250_000


def test_left_join_all_handles_empty_inputs(spark):
    df = spark.range(3).toDF("key")
    for empty_df in (df.limit(0), df.filter("key % 5 = 4")):
        assert skew.left_join_all(empty_df, [empty_df], ["key"]).count() == 0
        assert skew.left_join_all(df, [empty_df], ["key"]).count() == 3
    assert skew.left_join_all(df, [], ["key"]).count() == 3


def test_skew_join_with_aggregated_lookup_lets_aqe_split_hot_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for setting in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "1k")
    facts_df = session.range(2_000_000, numPartitions=8).selectExpr(
        "IF(id < 5, id, -1) AS key"
    )
    lookup_df = session.range(-1, 5).selectExpr("id % 9 AS key").groupBy("key").count()
    sizes = get_partition_sizes(
        skew.skew_join(facts_df, lookup_df.drop("count"), ["key"])
    )
    assert sum(sizes) == 2_000_000 and max(sizes) < 400_000


def test_salting_hot_match_quotes_preserves_results(spark, data, database, monkeypatch):
    monkeypatch.setattr(skew, "HOT_ROWS", 100)
    expected = database.sql(quotes_sql.OPEN_CLOSE_LAST_ODDS).to_arrow_table()
    assert_same_rows(open_close_last_odds(spark, data), expected)


def test_running_sum_accumulates_across_slices_including_null_keys(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice([None, None, "a", str(i)]), i, rng.randint(-5, 5))
        for i in range(400)
    ]
    df = create_local_df(spark, rows, {"key": "string", "at": "int", "value": "bigint"})
    actual = ordering.running_sum(
        df, ["key"], ["at"], "value", "so_far", "total"
    ).collect()
    expected = set()
    for key in {row[0] for row in rows}:
        group = [row for row in rows if row[0] == key]
        sums = list(accumulate(row[2] for row in group))
        expected |= {
            (*row, running_total, sums[-1]) for row, running_total in zip(group, sums)
        }
    assert len(actual) == len(rows) and set(actual) == expected


def test_order_statistics_are_exact(spark):
    rng = random.Random(0)
    groups = {
        "wide": [rng.random() for _ in range(501)],
        "tied": [1] * 90 + [2] * 30,
        "one": [3],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    actual_df = ordering.order_statistics(
        create_local_df(spark, rows, {"key": "string", "value": "double"}),
        ["key"],
        third_quartile=ordering.quantile_rank(3, 4),
        largest="n",
    )
    assert set(actual_df.collect()) == {
        (key, len(v), sorted(v)[-(-3 * len(v) // 4) - 1], max(v))
        for key, v in groups.items()
    }


@pytest.mark.parametrize("accuracy", [10, 100])
def test_bracketed_quantiles_are_exact_regardless_of_sketch_accuracy(
    spark, no_broadcasts, accuracy
):
    rng = random.Random(1)
    groups = {
        str(n): [rng.gauss() for _ in range(n)]
        for n in (1, 2, 11, 100, 101, 137, 1_001)
    }
    groups |= {
        None: sorted(rng.expovariate() for _ in range(9_000)),
        "tied": [1] * 270 + [2] * 30,
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_local_df(spark, rows, {"key": "string", "value": "double"})
    deciles = {f"decile_{i}": i for i in range(1, 11)}
    actual_df = ordering.exact_quantiles(df, ["key"], 10, accuracy, **deciles)
    assert set(actual_df.collect()) == {
        (key, len(v), *(sorted(v)[-(-i * len(v) // 10) - 1] for i in deciles.values()))
        for key, v in groups.items()
    }


def test_bracket_quantiles_reduces_distinct_values_to_sort(spark):
    df = spark.range(200_000).selectExpr(
        "'hot' AS key", "double(xxhash64(id)) AS value"
    )
    bracketed_df = ordering.bracket_quantiles(df, ["key"], [0.25, 0.75], accuracy=1_000)
    assert bracketed_df.count() == 200_000 and bracketed_df.distinct().count() < 4_000


@pytest.mark.parametrize(
    ("longest", "never_closed", "limit"),
    [(3, 0, 3), (60, 0, 8), (20, 0.01, 8), (20, 0.3, 2)],
)
def test_position_limit_matches_sequential_reference(
    spark, longest, never_closed, limit
):
    rows = make_skewed_positions(longest, never_closed)
    admitted = []
    expected = set()
    for row in sorted(rows, key=lambda row: (row["opened_at"], row["position_id"])):
        account_positions = [
            position
            for position in admitted
            if position["account_id"] == row["account_id"]
        ]
        n_open = sum(
            (position["closed_at"] or datetime.max) > row["opened_at"]
            for position in account_positions
        )
        expected.add((row["position_id"], row["account_id"], n_open, n_open < limit))
        if n_open < limit:
            admitted.append(row)
    positions_df = make_input_table(spark, "bet_positions", rows)
    limits = RiskLimits(open_positions=limit)
    actual = admission.enforce_position_limit(positions_df, limits).collect()
    assert len(actual) == len(rows) and set(actual) == expected
