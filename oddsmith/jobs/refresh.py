"""Incremental loads that update the odds and feature tables from new and revised source files."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from oddsmith.functions.sql import column_list, total
from oddsmith.operators import deliveries
from oddsmith.operators.features import with_inverse_odds
from oddsmith.operators.frames import aggregate, derive, project, union_all
from oddsmith.schema import FEATURE_TABLE_SCHEMA, KEY, SOURCES, Schema, to_ddl
from oddsmith.session import run_concurrently
from oddsmith.sources.audit import AuditLog, new_run_id
from oddsmith.sources.csv_text import explode_typed_rows
from oddsmith.sources.partitioned import BUCKETS, PartitionedTable
from oddsmith.sources.scratch import ScratchSpace
from oddsmith.sources.workspace import Workspace

# Lineage columns come first: structs compare field by field, so max() selects the latest version.
_LINEAGE_COLUMNS = {
    "version_at": "timestamp_ntz",
    "file_id": "bigint",
    "row_no": "bigint",
}
_VERSIONED_SCHEMAS = {
    source: _LINEAGE_COLUMNS
    | {name: dtype for name, dtype in schema.items() if name != KEY}
    for source, schema in SOURCES.items()
}


@dataclass(frozen=True)
class _IncrementalLoader(ABC):
    """Base class for merging source files into tables bucketed by match id.

    Files can arrive in any order or batch size. Conflicts are resolved by latest extraction time,
    then highest file id, then highest row number. Only affected buckets are rewritten.

    Files are marked as processed at the end of a run and skipped by later runs. A failed run may
    leave partial writes visible, which the next run completes.
    """

    workspace: Workspace
    buckets: int = BUCKETS

    @property
    @abstractmethod
    def name(self) -> str:
        """Prefix for the loader's table names."""

    def set_aside(self) -> DataFrame:
        """Return quarantined unreadable files and rows with invalid keys, each with a reason."""
        return self._set_aside.read()

    @abstractmethod
    def _rows_of(self, parsed_df: DataFrame) -> DataFrame:
        """Extract all data rows from parsed files, with their key, ``file_id`` and ``row_no``."""

    @abstractmethod
    def _merge(self, updates_df: DataFrame) -> None:
        """Merge rows with non-null keys. Implementations must be idempotent."""

    def _take_in(self, files_df: DataFrame, *sources: str) -> bool:
        """Ingest unprocessed files and return whether there were any."""
        processed_files = self._table(
            f"{self.name}_files", {"file_id": "bigint"}, ["file_id"], "file_id"
        )
        new_files_df = files_df.join(processed_files.read(), "file_id", "left_anti")
        with ScratchSpace(self.workspace.spark) as scratch:
            parsed_df = scratch.table(
                deliveries.parse_source_files(new_files_df, *sources)
            )
            if parsed_df.isEmpty():
                return False
            records_df = scratch.table(self._rows_of(parsed_df))
            null_key_df = derive(
                records_df.filter(f"{KEY} IS NULL"), reason="'no usable match id'"
            )
            unreadable_df = project(
                deliveries.unreadable_files(parsed_df), "file_id", reason="error"
            )
            run_concurrently(
                self.workspace.spark,
                lambda: self._merge(records_df.filter(f"{KEY} IS NOT NULL")),
                lambda: self._set_aside.append_new(
                    union_all([null_key_df, unreadable_df])
                ),
            )
            processed_files.append_new(parsed_df.select("file_id"))
        return True

    def _table(
        self,
        name: str,
        schema: Schema,
        key_cols: Sequence[str] = (KEY,),
        bucket_by: str = KEY,
    ) -> PartitionedTable:
        spark = self.workspace.spark
        path = self.workspace.table(name)
        return PartitionedTable(
            spark, path, schema, key_cols, None, [bucket_by], self.buckets
        )

    @property
    def _set_aside(self) -> PartitionedTable:
        schema = {"file_id": "bigint", "row_no": "bigint", "reason": "string"}
        return self._table(
            f"{self.name}_set_aside", schema, ["file_id", "row_no"], "file_id"
        )


class CurrentOdds(_IncrementalLoader):
    """Maintain the latest odds record for each match."""

    name = "odds"

    def read(self) -> DataFrame:
        """Return each match's latest odds, source file id and number of files containing it."""
        return self._odds.read()

    def merge(self, files_df: DataFrame) -> None:
        """Merge the unprocessed odds files in ``files_df``."""
        self._take_in(files_df, "odds")

    def _rows_of(self, parsed_df: DataFrame) -> DataFrame:
        return deliveries.odds_versions(parsed_df)

    def _merge(self, updates_df: DataFrame) -> None:
        history_table = self._table(
            "odds_versions", SOURCES["odds"] | _LINEAGE_COLUMNS, ["file_id", "row_no"]
        )
        affected_df = history_table.append_new(updates_df).join(
            updates_df.select(KEY).distinct(), KEY, "semi"
        )
        self._odds.upsert(deliveries.merge_odds(affected_df), keys=updates_df)

    @property
    def _odds(self) -> PartitionedTable:
        lineage_schema = {
            "file_id": "bigint",
            "version_at": "timestamp_ntz",
            "n_files": "bigint",
        }
        return self._table("current_odds", SOURCES["odds"] | lineage_schema)


class CurrentFeatures(_IncrementalLoader):
    """Maintain one feature row per fixture from the latest record in each of the six sources."""

    name = "features"

    def read(self) -> DataFrame:
        """Return the feature table with each match's source count and oldest version timestamp."""
        return self._features.read()

    def refresh(self, files_df: DataFrame, run_id: str | None = None) -> None:
        """Ingest the unprocessed files in ``files_df`` and record the run in the audit log."""
        status = "FAIL"
        try:
            status = "OK" if self._take_in(files_df) else "UNCHANGED"
        finally:
            audit = AuditLog(self.workspace.spark, self.workspace.audit)
            path = self._features.path
            audit.record_step(
                run_id or new_run_id(), "collector", "feature_refresh", path, status
            )

    def _rows_of(self, parsed_df: DataFrame) -> DataFrame:
        return _versions(parsed_df)

    def _merge(self, updates_df: DataFrame) -> None:
        struct_types = {
            source: f"struct<{to_ddl(schema)}>"
            for source, schema in _VERSIONED_SCHEMAS.items()
        }
        agg_exprs = {source: f"max({source})" for source in SOURCES}
        latest_df = self._table(
            "newest_source_rows", {KEY: "bigint"} | struct_types
        ).merge(
            updates_df,
            lambda existing_df: aggregate(
                union_all([existing_df, updates_df]), [KEY], **agg_exprs
            ),
        )
        self._features.upsert(_build_feature_rows(latest_df))

    @property
    def _features(self) -> PartitionedTable:
        schema = {
            **FEATURE_TABLE_SCHEMA,
            "n_sources": "int",
            "oldest_version_at": "timestamp_ntz",
        }
        return self._table("current_features", schema)


def _versions(parsed_df: DataFrame) -> DataFrame:
    """Return each record's key, file id, row number and versioned struct named after its source."""
    versioned_df = derive(parsed_df, version_at="coalesce(extracted_at, delivered_at)")

    def extract_source_records(source: str) -> DataFrame:
        files_df = versioned_df.filter(f"source_name = '{source}'")
        records_df = explode_typed_rows(
            files_df, SOURCES[source], "file_id", "version_at"
        )
        version_struct = {source: f"struct({column_list(_VERSIONED_SCHEMAS[source])})"}
        return project(records_df, KEY, "file_id", "row_no", **version_struct)

    return union_all(map(extract_source_records, SOURCES))


def _build_feature_rows(latest_df: DataFrame) -> DataFrame:
    field_exprs = {
        name: f"{s}.{name}" for s in SOURCES for name in SOURCES[s] if name != KEY
    }
    features_df = project(
        latest_df.filter("fixtures IS NOT NULL"),
        KEY,
        **field_exprs,
        n_sources=total(f"int({source} IS NOT NULL)" for source in SOURCES),
        oldest_version_at=f"least({', '.join(f'{source}.version_at' for source in SOURCES)})",
    )
    return with_inverse_odds(features_df)
