"""Tests for jobs that process workspace files and the CLI that runs them."""

import json
from datetime import datetime
from pathlib import Path

import pytest
from oddsmith.jobs import maintenance
from oddsmith.jobs.refresh import CurrentOdds
from oddsmith.plans import matches
from oddsmith.sources.partitioned import PartitionedTable
from tests.support import collect_column, make_input_table


def write_file(path: str, content: str) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_text(content)


def stop_before_noting_files(table, rows, append=PartitionedTable.append_new):
    if list(table.layout) == ["file_id"]:
        raise OSError("stopped")
    return append(table, rows)


def test_verify_sources_continues_after_unreadable_file(workspace):
    # The last three files are intentionally malformed.
    contents = {
        "a": "x,y\n1,2\n3\n",
        "b": "x\n",
        "c": "",
        "d": "x,y\n1,2,3\n",
        "e": 'x\n"1\n2\n',
    }
    for name, content in contents.items():
        write_file(workspace.source(name), content)
    assert maintenance.verify_sources(workspace).collect() == [
        ("a.csv", 2, 25.0, "WARNING"),
        ("b.csv", 0, None, "WARNING"),
        ("c.csv", 0, None, "ERROR"),
        ("d.csv", 0, None, "ERROR"),
        ("e.csv", 0, None, "ERROR"),
    ]


def test_odds_merge_handles_out_of_order_files_replays_and_partial_failure(
    spark, workspace, monkeypatch
):
    def make_raw_file_df(file_id: int, day: int, content: str | None):
        record = {"file_id": file_id, "file_name": "odds.csv", "content": content}
        return make_input_table(
            spark, "raw_files", [{**record, "extracted_at": datetime(2025, 9, day)}]
        )

    newer_df = make_raw_file_df(1, 2, "match_id,odds_1_last\n7,2.0\n7,NA\nm8,3.0\n")
    older_df = make_raw_file_df(2, 1, "odds_1_last,match_id\n5.0,7\n6.0,9\n").union(
        make_raw_file_df(3, 3, None)
    )
    odds = CurrentOdds(workspace)
    odds.merge(newer_df)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PartitionedTable, "append_new", stop_before_noting_files)
        odds.merge(older_df)
    assert collect_column(odds.read(), "n_files", "match_id") == [2, 1]

    odds.merge(older_df.union(newer_df))
    odds.merge(older_df)
    current_df = odds.read().select("match_id", "odds_1_last", "file_id", "n_files")
    assert sorted(current_df.collect()) == [(7, None, 1, 2), (9, 6.0, 2, 1)]
    assert set(odds.set_aside().collect()) == {
        (1, 3, "no usable match id"),
        (3, None, "no header"),
    }
    assert odds.set_aside().count() == 2
