"""DuckDB SQL equivalents of the match queries."""

from oddsmith.plans.inputs_sql import (
    AS_OF,
    KICKOFF,
    KICKOFFS,
    LABEL,
    NULL_MARKERS,
    divide_half_even,
    trunc_to_week,
    strip_whitespace,
)
from oddsmith.schema import SOURCE_TABLES

SOURCE_SHAPES = " UNION ALL ".join(f"""
    SELECT '{source}' AS name, (SELECT count(*) FROM {table}) AS n_rows, count(*)::INT AS n_columns,
        list(column_name) AS column_names
    FROM (DESCRIBE {table})""" for source, table in SOURCE_TABLES.items())

VERIFY_SOURCE_FOLDER = " UNION ALL ".join(f"""
    SELECT '{source}.csv' AS file_name, records,
        avg({divide_half_even("10000 * n_missing", "nullif(records, 0)")}) / 100 AS missing_pct,
        CASE WHEN missing_pct < 10 THEN 'OK' ELSE 'WARNING' END AS status
    FROM (UNPIVOT (
        SELECT count(*) AS records, count(CASE
            WHEN coalesce(COLUMNS(*)::VARCHAR, '') IN {NULL_MARKERS} THEN 1
            WHEN COLUMNS(*)::VARCHAR = '-nan' THEN 1
        END)
        FROM {table}
    ) ON COLUMNS(* EXCLUDE records) INTO NAME column_name VALUE n_missing)
    GROUP BY records""" for source, table in SOURCE_TABLES.items())

TRIM_SOURCES = " UNION ALL ".join(f"""
    SELECT '{table}' AS source_name, count(*) AS rows_before,
        count(*) FILTER (match_id <= 1055) AS rows_after, count(*) - count(match_id) AS null_keys,
        max(match_id) FILTER (match_id <= 1055) AS max_match_id
    FROM {table}""" for table in ("fixtures", "odds"))

APPEND_NEW_MATCHES = """
SELECT (SELECT coalesce(max(match_id), 0) FROM fixtures) + row_number() OVER (ORDER BY entry_id)
        AS match_id,
    home_team_id, away_team_id, fixture_date_utc, match_outcome,
    NULL::VARCHAR AS league, NULL::VARCHAR AS status, odds_1_last, odds_x_last, odds_2_last,
    (SELECT count(*) FROM fixtures) + count(*) OVER () AS fixtures_rows,
    (SELECT count(*) FROM odds) + count(*) OVER () AS odds_rows
FROM new_matches"""

RECENT_WINDOW = f"""
SELECT match_id, home_team_id, away_team_id, {KICKOFF} AS kickoff_utc, match_outcome, status
FROM fixtures
WHERE league = 'Veldmark Union'
    AND kickoff_utc > {AS_OF} - INTERVAL 21 DAY AND kickoff_utc <= {AS_OF}"""

WRONG_SCORES = f"""
WITH matches AS (
    SELECT *, {LABEL} AS label, coalesce(home_goals >= 0 AND away_goals >= 0, false) AS has_score
    FROM fixtures WHERE match_id IS NOT NULL
)
SELECT match_id, issue, count(*) AS n_rows FROM (
    SELECT match_id, 'NEGATIVE_GOALS' AS issue FROM matches WHERE least(home_goals, away_goals) < 0
    UNION ALL
    SELECT match_id, 'LABEL_MISMATCH' FROM matches
    WHERE has_score AND label <> ['A', 'D', 'H'][sign(home_goals::HUGEINT - away_goals) + 2]
    UNION ALL
    SELECT match_id, 'NO_RESULT' FROM matches
    WHERE upper({strip_whitespace("status")}) = 'FT' AND (label IS NULL OR NOT has_score)
    UNION ALL
    SELECT match_id, 'CONFLICT' FROM matches WHERE label IS NOT NULL
    QUALIFY count(DISTINCT label) OVER (PARTITION BY match_id) > 1
) GROUP BY ALL"""

CLASS_WEIGHTS = f"""
SELECT match_id, label, (dense_rank() OVER (ORDER BY label) - 1)::INT AS label_index,
    count(*) OVER (PARTITION BY label) AS class_count,
    count(*) OVER () / (count(DISTINCT label) OVER () * class_count) AS class_weight
FROM (SELECT match_id, {LABEL} AS label FROM fixtures) WHERE label IS NOT NULL"""

WALK_FORWARD_SPLITS = f"""
WITH {KICKOFFS}, weekly AS (SELECT *, {trunc_to_week("kickoff_utc")} AS week FROM kickoffs),
folds AS (
    SELECT DISTINCT week AS test_week FROM weekly WHERE week >= (SELECT min(week) + 28 FROM weekly)
)
SELECT test_week, match_id,
    CASE test_week - week WHEN 0 THEN 'test' WHEN 7 THEN 'validation' ELSE 'train' END AS role,
    kickoff_utc
FROM folds JOIN weekly ON week BETWEEN test_week - 28 AND test_week"""
