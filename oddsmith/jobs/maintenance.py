"""Jobs to validate, import, roll back and append to a workspace's CSV sources."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row

from oddsmith.errors import SPARK_ERRORS, MissingInputError
from oddsmith.functions.sql import literal
from oddsmith.functions.text import parse_class_label
from oddsmith.operators.cleaning import coerce_key, nullify_missing
from oddsmith.operators.fixtures import assign_surrogate_keys, filter_key_cutoff
from oddsmith.operators.frames import aggregate, conform_to_schema, create_local_df
from oddsmith.operators.profiling import source_quality
from oddsmith.schema import CLASSES, KEY, LABEL, SOURCES
from oddsmith.session import run_concurrently
from oddsmith.sources.csv_files import (
    append_aligned,
    read_csv_text,
    read_numbered_csv,
    refusing_long_rows,
    write_csv,
)
from oddsmith.sources.filesystem import FileSystem, path_exists
from oddsmith.sources.parquet import write_parquet
from oddsmith.sources.scratch import ScratchSpace, checkpoint
from oddsmith.sources.workspace import Workspace

log = logging.getLogger(__name__)


def verify_sources(workspace: Workspace, warn_pct: float = 10.0) -> DataFrame:
    """Profile each CSV source independently and append the results to the data quality report.

    A source with a missing header, an unclosed quote or a row with more fields than the header
    gets status ERROR. The remaining sources are still checked.
    """
    spark = workspace.spark

    def profile_source(file_name: str) -> tuple:
        try:
            source_df = nullify_missing(
                read_csv_text(spark, f"{workspace.raw}/{file_name}")
            )
            if not source_df.columns:
                raise MissingInputError("it has no header")
            return file_name, *source_quality(source_df, warn_pct).collect()[0]
        except (MissingInputError, *SPARK_ERRORS) as error:
            log.error("source %s is unreadable: %s", file_name, error)
            return file_name, 0, None, "ERROR"

    file_names = FileSystem(spark, workspace.raw).children(workspace.raw)
    report_df = create_local_df(
        spark,
        run_concurrently(
            spark,
            *(
                partial(profile_source, name)
                for name in file_names
                if name.endswith(".csv")
            ),
        ),
        {
            "file_name": "string",
            "records": "bigint",
            "missing_pct": "double",
            "status": "string",
        },
    )
    report_df.write.parquet(workspace.report("source_checks"), mode="append")
    return report_df


@refusing_long_rows()
def import_export(workspace: Workspace, source: str = "fixtures") -> DataFrame:
    """Import a CSV export of any size into a typed table, with row and line numbers.

    The file is read in parallel, even if it has multiline fields. An unclosed quote or a row with
    more fields than the header raises an error and leaves the existing table unchanged.
    """
    spark = workspace.spark
    path = workspace.source(source)
    with ScratchSpace(spark) as scratch:
        source_df = read_numbered_csv(spark, path, SOURCES[source], scratch.table)
        return write_parquet(source_df, workspace.table(f"imported_{source}"))


def trim_sources(
    workspace: Workspace,
    cutoff: int = 1055,
    sources: Sequence[str] = ("fixtures", "odds"),
) -> DataFrame:
    """Overwrite each source, keeping rows with match id <= ``cutoff``, and return row counts.

    Sources that are missing, malformed or lack the key column are logged and left unchanged.
    """

    def collect_key_stats(df: DataFrame) -> Row:
        agg_exprs = {
            "n": "count(*)",
            "keyless": f"count_if({KEY} IS NULL)",
            "largest": f"max({KEY})",
        }
        return aggregate(coerce_key(df), [], **agg_exprs).collect()[0]

    def trim_source(source: str) -> tuple | None:
        path = workspace.source(source)
        try:
            source_df = read_csv_text(workspace.spark, path)
            if KEY not in source_df.columns:
                raise MissingInputError(f"it lacks {KEY}")
            before = collect_key_stats(source_df)
            write_csv(filter_key_cutoff(source_df, cutoff), path)
            after = collect_key_stats(read_csv_text(workspace.spark, path))
            return source, before.n, after.n, before.keyless, after.largest
        except (MissingInputError, OSError, *SPARK_ERRORS) as error:
            log.warning("source %s is not trimmed: %s", source, error)
            return None

    results = run_concurrently(
        workspace.spark, *(partial(trim_source, source) for source in sources)
    )
    stats_schema = dict.fromkeys(
        ("rows_before", "rows_after", "null_keys", "max_match_id"), "bigint"
    )
    return create_local_df(
        workspace.spark,
        filter(None, results),
        {"source_name": "string", **stats_schema},
    )


@refusing_long_rows()
def append_matches(
    entries: DataFrame,
    workspace: Workspace,
    targets: Sequence[str] = ("odds", "fixtures"),
) -> DataFrame:
    """Assign surrogate keys to new matches, append them to each target and return the keyed rows.

    Keys continue from the stored fixtures, which are written last. If a run fails before that
    write, a retry assigns the same keys and skips rows that were already appended.
    """
    spark = workspace.spark
    fixtures_path = workspace.source("fixtures")
    existing_df = (
        coerce_key(read_csv_text(spark, fixtures_path))
        if path_exists(spark, fixtures_path)
        else None
    )
    keyed_df = checkpoint(assign_surrogate_keys(entries, existing_df))
    for target in targets:
        path = workspace.source(target)
        output_df = (
            keyed_df
            if path_exists(spark, path)
            else conform_to_schema(keyed_df, SOURCES[target])
        )
        append_aligned(output_df, path, once_per=KEY)
    if LABEL in keyed_df.columns:
        label = parse_class_label(LABEL, CLASSES)
        agg_exprs = {name: f"count_if({label} = {literal(name)})" for name in CLASSES}
        counts_df = aggregate(
            keyed_df, [], **agg_exprs, unlabeled=f"count_if({label} IS NULL)"
        )
        log.info("appended new matches with labels %s", counts_df.collect()[0].asDict())
    return keyed_df
