"""Compare each query with its reference SQL, where available, on data containing edge cases."""

import importlib
import importlib.util
from pathlib import Path

import pytest

from oddsmith.plans import deliveries, deliveries_sql, reports, reports_sql
from oddsmith.plans.calibration import choose_calibrator
from oddsmith.plans.index import QUERIES
from oddsmith.plans.inputs import AS_OF
from tests.support import assert_same_rows


def get_query_sql(name: str) -> str | None:
    sql_module_name = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(sql_module_name) is None:
        return None
    return getattr(importlib.import_module(sql_module_name), name.upper(), None)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_query_sql(name)])
def test_query_matches_reference_sql(spark, data, database, name):
    expected = database.sql(get_query_sql(name)).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, data), expected)


def test_manifest_matches_reference_sql_and_has_one_note_per_issue(
    spark, data, database, workspace
):
    manifest_df = deliveries.dataset_manifest(spark, data, workspace.root)
    expected = database.sql(deliveries_sql.MANIFEST_WITHOUT_NOTES).to_arrow_table()
    assert_same_rows(manifest_df.drop("notes"), expected)

    entries = manifest_df.collect()
    assert all(len(e.notes.split("; ")) == max(len(e.issues), 1) for e in entries)
    sample_counts_df = (
        spark.read.parquet(workspace.report("manifest_samples"))
        .groupBy("file_id")
        .count()
    )
    assert dict(sample_counts_df.collect()) == {
        e.file_id: min(e.records, 50) for e in entries if e.records
    }


def test_status_report_matches_source_queries_and_preserves_other_weeks(
    spark, data, database, workspace
):
    previous_partition = Path(
        workspace.report("weekly_status"), "week_start=2026-01-05"
    )
    previous_partition.mkdir(parents=True)
    report_df = reports.weekly_status_report(
        spark, data, workspace.root, model_version="v7"
    )
    expected = database.sql(reports_sql.STATUS_WITHOUT_CALIBRATION).to_arrow_table()
    assert_same_rows(report_df.filter("section <> 'calibration'"), expected)

    expected_calibration = {
        (row.model_name, f"{row.method}_{metric}"): row[metric]
        for row in choose_calibrator(spark, data).collect()
        for metric in ("ece", "brier")
    }
    actual_calibration = {
        row[1:3]: row.value
        for row in report_df.filter("section = 'calibration'").collect()
    }
    assert actual_calibration == pytest.approx(expected_calibration)

    stored_df = spark.read.parquet(workspace.report("weekly_status"))
    assert_same_rows(stored_df.select(report_df.columns), report_df)
    metadata = (
        stored_df.select("report_id", "model_version", "data_cutoff")
        .distinct()
        .collect()
    )
    assert (
        metadata == [("status/2026-01-12", "v7", AS_OF)] and previous_partition.exists()
    )
