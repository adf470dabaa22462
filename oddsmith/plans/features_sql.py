"""DuckDB reference SQL for the feature table queries."""

from oddsmith.plans.inputs_sql import (
    FEATURES,
    KICKOFF,
    LABEL,
    TRAINING_END,
    divide_half_even,
    unpivot,
    trunc_to_week,
    strip_whitespace,
)
from oddsmith.schema import (
    FEATURE_TABLE_SCHEMA,
    MEASURE_COLUMNS,
    MODEL_FEATURES,
    get_measure_columns,
)

BUILD_FEATURES = f"WITH {FEATURES} SELECT * FROM features"

XG_PREFLIGHT = f"""
WITH {FEATURES}, counts AS (
    SELECT CASE grouping(league) WHEN 1 THEN 'all' ELSE 'league' END AS scope, league, feature,
        count(*) AS n_rows, count(*) - count(value) AS n_missing
    FROM ({unpivot("features", "league", get_measure_columns("xg"))})
    GROUP BY GROUPING SETS ((league, feature), (feature))
)
SELECT scope, league, n_rows,
    max({divide_half_even("1000 * n_missing", "n_rows")}) / 1000 AS max_missing_rate,
    coalesce(list(feature ORDER BY feature) FILTER (n_missing = n_rows), []) AS empty_columns,
    CASE WHEN len(empty_columns) > 0 THEN 'FAIL' WHEN max_missing_rate > 0.2 THEN 'WARN' ELSE 'OK'
    END AS status
FROM counts GROUP BY scope, league, n_rows"""

_IMPUTED_COLUMNS = ", ".join(f"""coalesce({name}::DOUBLE, (
        SELECT CASE WHEN 20 * count({name}) > count(*) THEN median({name}::DOUBLE) END FROM features
    )) AS {name}""" for name in MODEL_FEATURES)
REPAIR_FEATURES = f"""
WITH {FEATURES}
SELECT * REPLACE (
    CASE WHEN {strip_whitespace("match_outcome")} NOT IN ('', 'nan', 'NaN', 'None')
        THEN upper({strip_whitespace("match_outcome")})
    END AS match_outcome,
    {_IMPUTED_COLUMNS}
) FROM features"""

LABEL_REPORT = f"""
WITH {FEATURES}
SELECT match_outcome, count(*) AS n_rows, (SELECT count(*) FROM features) AS total_rows,
    count(*) / sum(count(*)) OVER () AS share,
    CASE WHEN match_outcome IS NOT NULL THEN row_number() OVER (
        ORDER BY match_outcome IS NULL, count(*) DESC, match_outcome
    )::INT END AS frequency_rank,
    CASE WHEN match_outcome IS NULL THEN list_sort(list_distinct(list(match_id)))[1:5] ELSE [] END
        AS sample_match_ids
FROM features GROUP BY match_outcome"""

_MISSING = " UNION ALL ".join(
    f"""SELECT league, '{name}' AS column_name, count(*) AS n_rows,
        count(*) - count({name}) AS n_missing FROM features GROUP BY league"""
    for name in FEATURE_TABLE_SCHEMA
    if name != "league"
)
MISSING_PROFILE = f"""
WITH {FEATURES}
SELECT *, {divide_half_even("10000 * n_missing", "n_rows")} / 100 AS missing_pct FROM ({_MISSING})"""

SCREEN_FEATURES = f"""
WITH {FEATURES}
SELECT league, feature, avg((value IS NULL)::INT) AS missing_rate,
    bool_and(coalesce(isfinite(value), false)) AND count(DISTINCT value) > 1 AS keep_strict,
    count(DISTINCT filled) > 1 AS keep_baseline, var_samp(filled) AS filled_variance
FROM (
    SELECT *, CASE WHEN isfinite(value) THEN value ELSE 0 END AS filled
    FROM ({unpivot("features", "league", MODEL_FEATURES)})
) GROUP BY league, feature"""

_STANDARDIZED = ", ".join(
    f"""({name} - avg({name}) FILTER (is_training) OVER ())
        / coalesce(nullif(stddev_pop({name}) FILTER (is_training) OVER (), 0), 1) AS {name}"""
    for name in MEASURE_COLUMNS
)
_FINITE = ", ".join(
    f"CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END AS {name}"
    for name in MEASURE_COLUMNS
)
STANDARDIZE_FEATURES = f"""
WITH {FEATURES}
SELECT match_id, is_training, {_STANDARDIZED} FROM (
    SELECT match_id, coalesce({KICKOFF} < {TRAINING_END}, false) AS is_training, {_FINITE}
    FROM features
)"""

_CORRELATION = """
    count(*) FILTER (paired) AS n,
    CASE WHEN count(DISTINCT x) FILTER (paired) > 1 AND count(DISTINCT y) FILTER (paired) > 1
        THEN corr(x, y) FILTER (paired)
    END AS correlation"""

FEATURE_CORRELATIONS = f"""
WITH {FEATURES}, numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM features),
long AS ({unpivot("numbered", "row_no")})
SELECT feature_a, feature_b, {_CORRELATION} FROM (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.value AS x, b.value AS y,
        isfinite(x) AND isfinite(y) AS paired
    FROM long a JOIN long b ON a.row_no = b.row_no AND a.feature < b.feature
) GROUP BY feature_a, feature_b"""

LEAKAGE_REPORT = f"""
WITH {FEATURES}, labeled AS (SELECT *, {LABEL} AS label FROM features)
SELECT feature, class_label, {_CORRELATION},
    coalesce(round(abs(correlation), 9) > 0.5, false) AS suspect
FROM (
    SELECT feature, class_label, value AS x, (label = class_label)::INT AS y,
        isfinite(value) AND label IS NOT NULL AS paired
    FROM ({unpivot("labeled", "label", (*MEASURE_COLUMNS, "home_goals", "away_goals"))}),
        unnest(['A', 'D', 'H']) AS classes(class_label)
) GROUP BY feature, class_label"""

OUTLIER_REPORT = f"""
WITH {FEATURES}, long AS MATERIALIZED ({unpivot("features", "league")}), quartiles AS (
    SELECT league, feature, count(*) AS n, list(value ORDER BY value)[ceil(n / 4)::INT] AS q1,
        list(value ORDER BY value)[ceil(3 * n / 4)::INT] AS q3
    FROM long WHERE isfinite(value) GROUP BY league, feature
)
SELECT q.league, q.feature, n, q1, q3, count(*) FILTER (value < q1 - 1.5 * (q3 - q1)) AS n_low,
    count(*) FILTER (value > q3 + 1.5 * (q3 - q1)) AS n_high
FROM quartiles q JOIN long ON q.league IS NOT DISTINCT FROM long.league AND q.feature = long.feature
GROUP BY q.league, q.feature, n, q1, q3"""

FEATURE_DRIFT_PSI = f"""
WITH {FEATURES}, dated AS MATERIALIZED (SELECT *, {KICKOFF} AS kickoff FROM features),
long AS (FROM ({unpivot("dated", "kickoff")}) WHERE isfinite(value) AND kickoff IS NOT NULL),
baseline AS (
    SELECT feature, [sorted[ceil(i * len(sorted) / 10)::INT] FOR i IN range(1, 10)] AS edges FROM (
        SELECT feature, list(value ORDER BY value) AS sorted FROM long
        WHERE kickoff < {TRAINING_END} GROUP BY feature
    )
),
periods AS (
    SELECT feature, CASE WHEN kickoff >= {TRAINING_END} THEN {trunc_to_week("kickoff")} END AS week_start,
        list(len([edge FOR edge IN edges IF edge < value])) AS bins
    FROM long JOIN baseline USING (feature) GROUP BY feature, week_start
),
shares AS (
    SELECT feature, week_start, bin, len(bins) AS n,
        greatest(len([b FOR b IN bins IF b = bin]) / len(bins), 1e-6) AS share
    FROM periods, range(10) AS numbers(bin)
)
SELECT a.feature, a.week_start, e.n AS n_base, a.n AS n_current,
    sum((a.share - e.share) * ln(a.share / e.share)) AS psi, psi > 0.2 AS drifted
FROM shares a JOIN shares e USING (feature, bin)
WHERE a.week_start IS NOT NULL AND e.week_start IS NULL
GROUP BY a.feature, a.week_start, e.n, a.n"""

TEAM_FORM_FEATURES = f"""
WITH matches AS (
    SELECT match_id, {KICKOFF} AS kickoff_utc, home_team_id, away_team_id FROM fixtures
    WHERE match_id IS NOT NULL AND home_team_id <> away_team_id AND kickoff_utc IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY match_id ORDER BY kickoff_utc, home_team_id, away_team_id
    ) = 1
), results AS (
    SELECT match_id, min({LABEL}) AS result FROM fixtures GROUP BY match_id
), xg AS (
    SELECT match_id, avg(home_xg) FILTER (isfinite(home_xg) AND home_xg >= 0) AS home_xg,
        avg(away_xg) FILTER (isfinite(away_xg) AND away_xg >= 0) AS away_xg
    FROM xg_stats GROUP BY match_id
), sides AS (
    SELECT match_id, kickoff_utc, result, unnest(['home', 'away']) AS side,
        unnest([home_team_id, away_team_id]) AS team_id, unnest(['H', 'A']) AS win,
        unnest([home_xg, away_xg]) AS own, unnest([away_xg, home_xg]) AS other
    FROM matches JOIN results USING (match_id) LEFT JOIN xg USING (match_id)
)
SELECT s.match_id, s.side, s.team_id, s.kickoff_utc, count(past.result) AS n_matches,
    count(*) FILTER (past.result = past.win) AS n_wins,
    count(*) FILTER (past.result = 'D') AS n_draws, avg(past.own) AS xg_for,
    avg(past.other) AS xg_against
FROM sides s LEFT JOIN sides past ON past.team_id = s.team_id AND past.result IS NOT NULL
    AND past.kickoff_utc < s.kickoff_utc AND past.kickoff_utc > s.kickoff_utc - INTERVAL 21 DAY
GROUP BY ALL"""
