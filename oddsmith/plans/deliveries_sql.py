"""DuckDB reference SQL for the delivery queries, based on parsing files into one row per cell."""

from oddsmith.plans.inputs_sql import (
    KICKOFF,
    NULL_MARKERS,
    divide_half_even,
    trunc_to_week,
)
from oddsmith.schema import (
    FEATURE_TABLE_SCHEMA,
    INVERSE_ODDS_COLUMNS,
    ODDS_COLUMNS,
    SIDE_SOURCES,
    SOURCES,
    Schema,
)

_TOKEN = r"""'(?:"(?:[^"]|"")*")?(?:[^",\n][^,\n]*)?[,\n]'"""
_QUOTED = r"""'(?s)^"((?:[^"]|"")*)"(.*)'"""
_NUMBER = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
_REQUIRED_COLUMNS = ", ".join(
    f"('{source}', {list(schema)})" for source, schema in SOURCES.items()
)

FILES = rf"""
texts AS (
    SELECT file_id, regexp_replace(coalesce(content, ''), '^\x{{FEFF}}', '') || chr(10) AS body
    FROM raw_files
),
tokens AS MATERIALIZED (
    SELECT file_id, unnest(found) AS token, generate_subscripts(found, 1) AS token_no
    FROM (SELECT *, regexp_extract_all(body, {_TOKEN}) AS found FROM texts)
    WHERE array_to_string(found, '') = body
),
written AS (
    SELECT file_id, token_no, regexp_replace(token, '(,|\r?\n)\z', '') AS raw,
        count(*) FILTER (ends_with(token, chr(10))) OVER (
            PARTITION BY file_id ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS line_no
    FROM tokens
),
grid AS MATERIALIZED (
    SELECT file_id, dense_rank() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS row_no,
        row_number() OVER (PARTITION BY file_id, line_no ORDER BY token_no) AS column_no,
        CASE WHEN starts_with(raw, '"')
            THEN replace(regexp_extract(raw, {_QUOTED}, 1), '""', '"')
                || regexp_extract(raw, {_QUOTED}, 2)
            ELSE raw
        END AS cell
    FROM (FROM written QUALIFY raw <> '' OR count(*) OVER (PARTITION BY file_id, line_no) > 1)
),
readable AS MATERIALIZED (
    SELECT file_id, max(row_no) AS records,
        list(cell ORDER BY column_no) FILTER (row_no = 0) AS header
    FROM grid GROUP BY file_id HAVING max(column_no) = len(header)
),
cells AS MATERIALIZED (
    SELECT file_id, row_no, column_no, cell,
        CASE WHEN list_position(header, header[column_no]) = column_no
            THEN header[column_no]
        END AS name,
        CASE WHEN regexp_full_match(cell, {_NUMBER}) THEN try_cast(cell AS DOUBLE) END AS number,
        CASE WHEN number IS NOT NULL AND try_cast(cell AS DECIMAL(38, 18)) % 1 = 0
            THEN try_cast(try_cast(cell AS DECIMAL(38, 18)) AS BIGINT)
        END AS whole
    FROM grid JOIN readable USING (file_id) WHERE row_no > 0 AND cell NOT IN {NULL_MARKERS}
),
file_columns AS (
    SELECT file_id, column_no, any_value(grid.cell) AS column_name, count(cells.cell) AS n_present,
        any_value(records) - n_present AS n_missing, count(number) AS n_numbers,
        count(whole) FILTER (NOT regexp_matches(cells.cell, '[.eE]')) AS n_integers
    FROM grid JOIN readable USING (file_id) LEFT JOIN cells USING (file_id, column_no)
    WHERE grid.row_no = 0 GROUP BY file_id, column_no
),
sources AS (FROM (VALUES {_REQUIRED_COLUMNS}) AS required(source_name, fields)),
source_files AS (
    SELECT raw_files.* EXCLUDE (content), source_name, header, coalesce(records, 0) AS records,
        records * len(header) AS n_cells, n_missing,
        coalesce(extracted_at < delivered_at - INTERVAL 6 HOUR, true) AS stale
    FROM raw_files JOIN sources ON file_name = source_name || '.csv'
    LEFT JOIN readable USING (file_id)
    LEFT JOIN (SELECT file_id, sum(n_missing) AS n_missing FROM file_columns GROUP BY file_id)
        USING (file_id)
),
slots AS (
    FROM (FROM (SELECT DISTINCT drop_id FROM raw_files), sources)
    LEFT JOIN source_files USING (drop_id, source_name)
)"""


def _typed_rows(file_name: str, schema: Schema) -> str:
    column_by_type = {"bigint": "whole", "double": "number", "string": "cell"}
    columns = ", ".join(
        f"max({column_by_type[dtype]}) FILTER (name = '{name}') AS {name}"
        for name, dtype in schema.items()
    )
    return f"""
        SELECT file_id, row_no, {columns}
        FROM (SELECT file_id, unnest(range(1, records + 1)) AS row_no FROM readable)
        JOIN raw_files USING (file_id) LEFT JOIN cells USING (file_id, row_no)
        WHERE file_name = '{file_name}' GROUP BY file_id, row_no"""


VERIFY_RAW_FILES = f"""
WITH {FILES}, means AS (
    SELECT file_id, avg({divide_half_even("10000 * n_missing", "records")}) / 100 AS missing_pct
    FROM file_columns JOIN readable USING (file_id) WHERE records > 0 GROUP BY file_id
)
SELECT file_id, drop_id, file_name, coalesce(records, 0) AS records, missing_pct,
    CASE WHEN header IS NULL THEN 'ERROR' WHEN missing_pct < 10 THEN 'OK' ELSE 'WARNING' END
        AS status
FROM raw_files LEFT JOIN readable USING (file_id) LEFT JOIN means USING (file_id)
WHERE file_name LIKE '%.csv'"""

INFER_FILE_SCHEMAS = f"""
WITH {FILES}
SELECT file_id, column_no::INT AS column_no, column_name,
    CASE n_present
        WHEN 0 THEN NULL WHEN n_integers THEN 'bigint' WHEN n_numbers THEN 'double' ELSE 'string'
    END AS inferred_type,
    n_missing, n_present
FROM file_columns JOIN raw_files USING (file_id) WHERE file_name LIKE '%.csv'"""

LOAD_SOURCES = f"""
WITH {FILES}, states AS (
    SELECT drop_id, source_name,
        CASE
            WHEN file_id IS NULL THEN 'ABSENT' WHEN header IS NULL THEN 'UNREADABLE'
            WHEN records = 0 THEN 'EMPTY' WHEN list_contains(header, 'match_id') THEN 'LOADED'
            ELSE 'NO_KEY'
        END AS state,
        coalesce(records, 0) AS n_rows, coalesce(len(header), 0)::INT AS n_columns
    FROM slots
)
SELECT *, bool_and(state = 'LOADED' OR (source_name <> 'fixtures' AND state <> 'UNREADABLE'))
    OVER (PARTITION BY drop_id) AS buildable
FROM states"""

INGEST_FIXTURE_FILES = (
    f"WITH {FILES} {_typed_rows('fixtures.csv', SOURCES['fixtures'])}"
)

MERGE_ODDS_DELIVERIES = f"""
WITH {FILES}
SELECT match_id, {", ".join(ODDS_COLUMNS)}, file_id, coalesce(extracted_at, delivered_at) AS version_at,
    count(DISTINCT file_id) OVER (PARTITION BY match_id) AS n_files
FROM ({_typed_rows("odds.csv", SOURCES["odds"])}) JOIN raw_files USING (file_id)
WHERE match_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY match_id ORDER BY version_at DESC, file_id DESC, row_no DESC
) = 1"""


def _failing_sources(condition: str) -> str:
    return f"coalesce(list(source_name ORDER BY source_name) FILTER ({condition}), [])"


DATA_GATE = f"""
WITH {FILES}, faults AS (
    SELECT drop_id, {_failing_sources("coalesce(records, 0) = 0")} AS absent_sources,
        {_failing_sources("records > 0 AND stale")} AS stale_sources,
        {_failing_sources("records > 0 AND 50 * n_missing >= n_cells")} AS gappy_sources,
        {_failing_sources("records > 0 AND NOT list_has_all(header, fields)")} AS incomplete_sources
    FROM slots GROUP BY drop_id
)
SELECT drop_id,
    CASE WHEN len(absent_sources || stale_sources || gappy_sources || incomplete_sources) = 0
        THEN 'complete' ELSE 'needs_revision'
    END AS status,
    * EXCLUDE (drop_id)
FROM faults"""

MANIFEST_WITHOUT_NOTES = f"""
WITH {FILES}, keys AS (
    SELECT file_id, count(DISTINCT whole) AS n_keys FROM cells WHERE name = 'match_id' GROUP BY ALL
)
SELECT file_id, drop_id, source_name AS name, records, extracted_at AS freshness,
    coalesce(header, []) AS schema_fields, 100 * n_missing / nullif(n_cells, 0) AS missing_pct,
    CASE WHEN missing_pct < 2 THEN [] ELSE ['MISSING'] END
        || CASE WHEN stale THEN ['STALE'] ELSE [] END
        || CASE WHEN list_contains(header, 'match_id') AND coalesce(n_keys, 0) < records
            THEN ['ANOMALY'] ELSE [] END AS issues
FROM source_files LEFT JOIN keys USING (file_id)"""

DATA_GATE_RULINGS = f"""
WITH weeks AS (
    SELECT DISTINCT league, {trunc_to_week(KICKOFF)} AS week_start FROM fixtures
    WHERE league IS NOT NULL AND week_start IS NOT NULL
), counted AS (
    FROM raw_files QUALIFY file_id = max(file_id) OVER (PARTITION BY drop_id, file_name)
), served AS (
    SELECT DISTINCT drop_id, league AS served_league, arrived_at
    FROM ({INGEST_FIXTURE_FILES}) JOIN counted USING (file_id)
    JOIN (SELECT drop_id, max(delivered_at) AS arrived_at FROM counted GROUP BY ALL) USING (drop_id)
), latest AS (
    FROM weeks LEFT JOIN served
        ON league = served_league AND arrived_at >= week_start - 21 AND arrived_at < week_start
    QUALIFY row_number() OVER (
        PARTITION BY league, week_start ORDER BY arrived_at DESC, drop_id DESC
    ) = 1
)
SELECT league, week_start, drop_id, coalesce(gate.status, 'needs_revision') AS status,
    CASE WHEN drop_id IS NULL THEN {sorted(SOURCES)} ELSE list_sort(list_distinct(
        absent_sources || stale_sources || gappy_sources || incomplete_sources
    )) END AS failing_sources,
    CASE gate.status WHEN 'complete' THEN 'OK' ELSE 'THROTTLE' END AS state,
    CASE state WHEN 'OK' THEN 3 ELSE 1 END AS max_cards,
    CASE state WHEN 'OK' THEN 1 ELSE 25e-2 END AS stake_multiplier
FROM latest LEFT JOIN ({DATA_GATE}) gate USING (drop_id)"""


def _latest_rows(source: str) -> str:
    return f"""(
        SELECT found.*, coalesce(extracted_at, delivered_at) AS version_at
        FROM ({_typed_rows(f"{source}.csv", SOURCES[source])}) found JOIN raw_files USING (file_id)
        WHERE match_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY match_id
            ORDER BY coalesce(extracted_at, delivered_at) DESC, file_id DESC, row_no DESC
        ) = 1
    ) new_{source}"""


_VERSIONS = f"[{', '.join(f'new_{source}.version_at' for source in SOURCES)}]"
DAILY_FEATURE_REFRESH = f"""
WITH {FILES}
SELECT {", ".join(name for name in FEATURE_TABLE_SCHEMA if name not in INVERSE_ODDS_COLUMNS.values())},
    {", ".join(f"1 / nullif({odds}, 0) AS {name}" for odds, name in INVERSE_ODDS_COLUMNS.items())},
    list_count({_VERSIONS})::INT AS n_sources, list_min({_VERSIONS}) AS oldest_version_at
FROM {_latest_rows("fixtures")}
{" ".join(f"LEFT JOIN {_latest_rows(source)} USING (match_id)" for source in SIDE_SOURCES)}"""
