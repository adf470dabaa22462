"""Tests for file I/O round trips and recovery from interrupted writes."""

import math
from pathlib import Path
from types import SimpleNamespace

import pytest

from oddsmith.errors import SPARK_ERRORS, MissingInputError
from oddsmith.operators.frames import create_local_df
from oddsmith.sources import documents, parquet
from oddsmith.sources.filesystem import FileSystem, path_exists
from oddsmith.sources.scratch import ScratchSpace, materialize, get_checkpoint_dir
from tests.support import collect_column


def test_failed_initial_write_leaves_no_table(spark, workspace):
    with pytest.raises(SPARK_ERRORS):
        failing_df = spark.range(5).filter("assert_true(id < 4) IS NULL")
        parquet.write_parquet(failing_df, workspace.features)
    assert not path_exists(spark, workspace.features)


def test_scratch_space_deletes_only_its_own_tables_on_exit(spark):
    with ScratchSpace(spark) as scratch:
        scratch_df = scratch.table(spark.range(3))
        materialized_df = materialize(scratch_df)
        scratch_file = scratch_df.inputFiles()[0]
    assert materialized_df.count() == 3 and not FileSystem(spark, scratch_file).exists(
        scratch_file
    )


def test_failed_rewrite_preserves_original_table(spark, workspace):
    parquet.write_parquet(spark.range(5), workspace.features)
    with pytest.raises(SPARK_ERRORS):
        parquet.rewrite_parquet(
            spark,
            workspace.features,
            lambda df: df.filter("assert_true(id < 4) IS NULL"),
        )
    doubled_df = parquet.rewrite_parquet(
        spark, workspace.features, lambda df: df.selectExpr("2 * id AS id")
    )
    assert collect_column(doubled_df, "id", "id") == [0, 2, 4, 6, 8]


def test_read_completes_rewrite_interrupted_between_moves(
    spark, workspace, monkeypatch
):
    parquet.write_parquet(spark.range(5), workspace.features)
    original_move = FileSystem.move

    def fail_before_second_move(fs, source, target):
        if source.endswith(".new"):
            raise OSError("stopped")
        original_move(fs, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FileSystem, "move", fail_before_second_move)
        parquet.rewrite_parquet(
            spark, workspace.features, lambda df: df.filter("id < 2")
        )
    assert not Path(workspace.features).exists()
    assert parquet.read_parquet(spark, workspace.features).count() == 2


def test_read_parquet_rejects_missing_paths_corrupt_files_and_missing_columns(
    spark, tmp_path
):
    (tmp_path / "broken").write_text("made up for the test: this is no Parquet file")
    spark.range(1).write.parquet(str(tmp_path / "narrow"))
    for name in ("absent", "broken", "narrow"):
        with pytest.raises(MissingInputError):
            parquet.read_parquet(spark, str(tmp_path / name), require=["match_outcome"])


def test_write_periods_overwrites_only_matching_partitions(spark, workspace):
    schema = {"day": "int", "value": "string"}
    path = workspace.report("daily")
    parquet.write_periods(
        create_local_df(spark, [(1, "old"), (2, "old")], schema), path, "day"
    )
    parquet.write_periods(
        create_local_df(spark, [(2, "new"), (3, "new")], schema), path, "day"
    )
    assert collect_column(spark.read.parquet(path), "value", "day") == [
        "old",
        "new",
        "new",
    ]


def test_summary_round_trips_and_defaults_when_missing(spark, workspace):
    path = workspace.report("summary.json")
    assert documents.read_summary(spark, path) == {
        "classes": ["A", "D", "H"],
        "metrics": {},
    }
    for summary in (
        {"classes": ["Ş"], "metrics": {}},
        {"classes": ["H"], "metrics": {"ece": 0.1}},
    ):
        documents.write_json_document(spark, path, summary)
        assert documents.read_summary(spark, path) == summary


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_checkpoint_dir(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
