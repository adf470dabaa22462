"""Fragments of DuckDB SQL that the statements beside the queries share."""

from oddsmith.schema import FEATURE_TABLE_SCHEMA, INVERSE_ODDS_COLUMNS, MEASURE_COLUMNS

AS_OF = "TIMESTAMP '2026-01-19 00:00:00'"
TRAINING_END = "TIMESTAMP '2025-12-29 00:00:00'"
NULL_MARKERS = "('', 'NA', 'N/A', 'n/a', 'nan', 'NaN', 'null', 'NULL', 'None')"
VALID_ODDS = "isfinite({0}) AND {0} > 1"


def strip_whitespace(text: str) -> str:
    """The text without Unicode white space at its ends."""
    return rf"regexp_replace({text}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def trunc_to_week(time: str) -> str:
    """The first day of a time's week."""
    return f"date_trunc('week', {time})::DATE"


def divide_half_even(part: str, whole: str) -> str:
    """The quotient of two counts, rounded to the nearest integer and on a tie to the even one."""
    return f"""(({part}) // ({whole}) + CASE
        WHEN 2 * (({part}) % ({whole})) > ({whole}) THEN 1
        WHEN 2 * (({part}) % ({whole})) = ({whole}) THEN (({part}) // ({whole})) % 2
        ELSE 0
    END)"""


def unpivot(table: str, keep: str, columns: tuple[str, ...] = MEASURE_COLUMNS) -> str:
    """One ``feature`` and ``value`` row for each row and column, nulls included."""
    return " UNION ALL ".join(
        f"SELECT {keep}, '{name}' AS feature, {name}::DOUBLE AS value FROM {table}"
        for name in columns
    )


def bin_index(confidence: str, bins: int) -> str:
    """The number of inner bin edges at or below a confidence."""
    width = f"(1::DOUBLE / {bins})"
    return " + ".join(
        f"({confidence} >= {edge} * {width})::INT" for edge in range(1, bins)
    )


def ece(where: str = "true", over: str = "") -> str:
    """The 15-bin calibration error of scored rows; only those meeting ``where`` are binned."""
    gaps = " + ".join(
        f"abs(sum(CASE WHEN bin = {number} AND {where} THEN hit - conf ELSE 0 END) {over})"
        for number in range(15)
    )
    return f"({gaps}) / nullif(count(hit) {over}, 0)"


def losses(a: str, d: str, h: str, prefix: str = "") -> str:
    """The log loss and summed squared error of three probabilities against ``y_true``."""
    truth = f"CASE y_true WHEN 0 THEN {a} WHEN 1 THEN {d} ELSE {h} END"
    return f"""
        -ln(least(greatest({truth}, 2 ** -52), 1 - 2 ** -52)) AS {prefix}loss,
        ({a} - (y_true = 0)::INT) ** 2 + ({d} - (y_true = 1)::INT) ** 2
            + ({h} - (y_true = 2)::INT) ** 2 AS {prefix}squared"""


LABEL = f"""CASE upper({strip_whitespace("match_outcome")})
    WHEN 'A' THEN 'A' WHEN 'D' THEN 'D' WHEN 'H' THEN 'H'
END"""

_PARSED = "try_strptime(fixture_date_utc, '%Y-%m-%d %H:%M:%S')"
KICKOFF = f"""CASE WHEN isfinite({_PARSED}) AND year({_PARSED}) > 0
    AND strftime({_PARSED}, '%Y-%m-%d %H:%M:%S') = fixture_date_utc THEN {_PARSED} END"""

KICKOFFS = f"""kickoffs AS (
    SELECT match_id, min({KICKOFF}) AS kickoff_utc FROM fixtures
    WHERE match_id IS NOT NULL GROUP BY match_id HAVING kickoff_utc IS NOT NULL
)"""

_CLEANED = {
    "string": f"CASE WHEN {{0}} NOT IN {NULL_MARKERS} THEN {{0}} END AS {{0}}",
    "double": "CASE WHEN NOT isnan({0}) THEN {0} END AS {0}",
    "bigint": "{0}",
}
_SOURCE_COLUMNS = ", ".join(
    _CLEANED[kind].format(name)
    for name, kind in FEATURE_TABLE_SCHEMA.items()
    if name not in INVERSE_ODDS_COLUMNS.values()
)
_INVERSES = ", ".join(
    f"1 / nullif({odds}, 0) AS {name}" for odds, name in INVERSE_ODDS_COLUMNS.items()
)
FEATURES = f"""features AS MATERIALIZED (
    SELECT *, {_INVERSES} FROM (
        SELECT {_SOURCE_COLUMNS} FROM fixtures
        LEFT JOIN odds USING (match_id) LEFT JOIN weather USING (match_id)
        LEFT JOIN xg_stats USING (match_id) LEFT JOIN referees USING (match_id)
        LEFT JOIN squads USING (match_id)
    )
)"""

# DuckDB may answer a range test from a file's statistics, which leave NaN out, so NaN is tested
# too.
VALID_PROBABILITIES = """proba_a BETWEEN 0 AND 1 AND proba_d BETWEEN 0 AND 1 AND proba_h BETWEEN 0 AND 1
    AND NOT isnan(proba_a + proba_d + proba_h)"""
TOP_PROBA = "greatest(proba_a, proba_d, proba_h)"
SECOND_PROBA = "list_sort([proba_a, proba_d, proba_h])[2]"
PREDICTED_LABEL = """CASE
    WHEN proba_a >= proba_d AND proba_a >= proba_h THEN 'A'
    WHEN proba_d >= proba_h THEN 'D'
    WHEN proba_h IS NOT NULL THEN 'H'
END"""
TRUE_LABEL = "CASE y_true WHEN 0 THEN 'A' WHEN 1 THEN 'D' WHEN 2 THEN 'H' END"


def scored(table: str) -> str:
    """The settled forecasts of a table with what each adds to the metrics."""
    return f"""scored AS (
        SELECT *, {TOP_PROBA} AS conf, {bin_index(TOP_PROBA, 15)} AS bin, {PREDICTED_LABEL} AS predicted,
            {TRUE_LABEL} AS truth, ({PREDICTED_LABEL} = {TRUE_LABEL})::INT AS hit,
            {losses("proba_a", "proba_d", "proba_h")}
        FROM {table} WHERE {VALID_PROBABILITIES} AND y_true IN (0, 1, 2)
    )"""


USABLE = f"usable AS (SELECT DISTINCT * EXCLUDE (raw_scores) FROM forecasts WHERE {VALID_PROBABILITIES})"
SCORED = scored("forecasts")
SCORED_DISTINCT = f"{USABLE}, {scored('usable')}"

QUOTES = f"""quotes AS (
    SELECT DISTINCT * FROM odds_quotes
    WHERE selection IN ('A', 'D', 'H') AND {VALID_ODDS.format("odds")}
)"""
