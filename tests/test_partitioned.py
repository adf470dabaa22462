"""Tests for partitioned tables: pruning, incremental writes and recovery from partial failures."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from oddsmith.errors import JobError
from oddsmith.operators.frames import create_local_df
from oddsmith.sources import partitioned
from oddsmith.sources.partitioned import PartitionedTable

SCHEMA = {"id": "bigint", "day": "date", "value": "string"}
MONDAY = date(2025, 9, 1)
TUESDAY = date(2025, 9, 2)


@pytest.fixture
def table(spark, workspace) -> PartitionedTable:
    return PartitionedTable(
        spark, workspace.table("t"), SCHEMA, ["id", "day"], "day", ["id"]
    )


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, SCHEMA)


def test_append_new_deduplicates_by_key_including_nulls(table, rows):
    assert table.read().isEmpty() and table.append_new(rows()).isEmpty()
    first_batch = [(1, MONDAY, "a"), (None, MONDAY, "b"), (2, None, "c")]
    table.append_new(rows(*first_batch, *first_batch))
    table.append_new(rows((1, MONDAY, "again"), *first_batch[1:], (1, TUESDAY, "d")))
    assert sorted(row.value for row in table.read().collect()) == ["a", "b", "c", "d"]


def test_key_lookup_prunes_unrelated_partitions(table, rows, capsys):
    table.append_new(
        rows(*((n, day, "x") for n in range(12) for day in (MONDAY, TUESDAY)))
    )
    matched_df = table.matching(rows((3, TUESDAY, None)).drop("value"))
    matched_df.explain("formatted")
    (partition_filters,) = (
        line for line in capsys.readouterr().out.splitlines() if "PartitionFilt" in line
    )
    assert (
        "bucket_of_4" in partition_filters
        and partition_filters.count("2025-09-02/") == 1
    )
    assert matched_df.collect() == [(3, TUESDAY, "x")]
    with pytest.raises(JobError, match="bucket_of_4"):
        replace(table, buckets=8).read()


def test_upsert_replaces_matching_keys_and_rewrites_only_affected_partitions(
    table, rows
):
    table = replace(table, buckets=1)
    table.upsert(
        rows((1, MONDAY, "a"), (1, MONDAY, "b"), (2, MONDAY, "c"), (3, TUESDAY, "d"))
    )
    unaffected_files = set(Path(table.path, f"day={TUESDAY}").rglob("*.parquet"))
    table.upsert(rows((1, MONDAY, "e"), (4, MONDAY, "f")))
    assert sorted(row.value for row in table.read().collect()) == ["c", "d", "e", "f"]
    assert all(file.exists() for file in unaffected_files) and unaffected_files
    assert not any(Path(table.path, "_pending").iterdir())


def test_upsert_recovers_partition_after_interrupted_overwrite(
    table, rows, monkeypatch
):
    def fail_between_delete_and_rename(*args):
        Path(table.path, f"day={MONDAY}").rename(Path(table.path, "_lost"))
        raise OSError("stopped")

    table = replace(table, buckets=1)
    table.upsert(rows((1, MONDAY, "a"), (2, MONDAY, "b")))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(partitioned, "write_periods", fail_between_delete_and_rename)
        table.upsert(rows((1, MONDAY, "c")))
    table.upsert(rows((1, MONDAY, "d")))
    table.upsert(rows((3, TUESDAY, "e")))
    assert sorted(row.value for row in table.read().collect()) == ["b", "d", "e"]
