"""Tests for joining and filtering rows by ID."""

import random

import pytest

from oddsmith.llm import tables
from oddsmith.operators.frames import derive, create_local_df, project
from tests.support import assert_same_rows

_BOUNDARY_VALUES = [None, -(2**63), -65, -64, -1, 0, 63, 64, 2**32, 2**63 - 1]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("limit", [0, 1_000])
def test_bitmap_join_matches_regular_join(
    spark, no_broadcasts, monkeypatch, how, limit
):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", limit)
    rng, id_range = random.Random(1), range(-200, 200)
    base_df = create_local_df(
        spark, zip([*_BOUNDARY_VALUES, *id_range]), {"doc_id": "bigint"}
    )
    docs_df = derive(base_df, word="'extra'", bits="'extra'")
    id_rows = [
        (n, rng.choice([None, 1, 2]))
        for n in [*_BOUNDARY_VALUES, *rng.choices(id_range, k=300)]
    ]
    ids_df = create_local_df(spark, id_rows, {"doc_id": "bigint", "mark": "int"})
    if how in ("semi", "anti"):
        ids_df = ids_df.drop("mark")
    assert_same_rows(
        tables.join_ids(docs_df, ids_df, how),
        docs_df.join(ids_df.distinct(), "doc_id", how),
    )


def test_excluding_millions_of_ids_does_not_shuffle_documents(spark, no_broadcasts):
    docs_df = project(spark.range(4 * tables.BROADCAST_ROWS), doc_id="id")
    filtered_df = tables.exclude_ids(docs_df, docs_df.filter("doc_id % 4 > 0"))
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert filtered_df.count() == tables.BROADCAST_ROWS
