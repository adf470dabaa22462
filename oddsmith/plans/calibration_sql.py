"""DuckDB reference SQL for the gate queries. Weekly states are computed with a recursive CTE."""

from oddsmith.plans.inputs_sql import SCORED_DISTINCT, TRAINING_END, ece, trunc_to_week

ROLLING_CALIBRATION = f"""
WITH {SCORED_DISTINCT}, windows AS (
    SELECT match_id, model_name, league, kickoff_utc, {ece(over="OVER last_200")} AS ece,
        avg(squared) OVER last_200 / 3 AS brier
    FROM scored
    WINDOW last_200 AS (
        PARTITION BY model_name, league ORDER BY kickoff_utc, match_id ROWS 199 PRECEDING
    )
    QUALIFY count(*) OVER last_200 = 200
)
SELECT *, ece - lag(ece, 200) OVER in_order > 1e-9 AS ece_rising,
    brier - lag(brier, 200) OVER in_order > 1e-9 AS brier_rising
FROM windows WINDOW in_order AS (PARTITION BY model_name, league ORDER BY kickoff_utc, match_id)"""

CALIBRATION_GATE = f"""
WITH {SCORED_DISTINCT}
SELECT model_name, league, {trunc_to_week("kickoff_utc")} AS week_start, count(*) AS n, {ece()} AS ece,
    avg(squared) / 3 AS brier,
    CASE WHEN round(ece, 9) <= 3e-2 AND round(brier, 9) <= 19e-2 THEN 'OK' ELSE 'DEGRADED' END
        AS status
FROM scored GROUP BY model_name, league, week_start"""

GATE_STATES = f"""
WITH RECURSIVE weeks AS MATERIALIZED (
    SELECT model_name, league, week_start, status = 'DEGRADED' AS breach,
        row_number() OVER (PARTITION BY model_name, league ORDER BY week_start) AS week_no
    FROM ({CALIBRATION_GATE})
), walk AS (
    SELECT *, 'OK' AS previous_state, CASE WHEN breach THEN 'THROTTLE' ELSE 'OK' END AS state
    FROM weeks WHERE week_no = 1
    UNION ALL
    SELECT weeks.*, walk.state, CASE
        WHEN weeks.breach AND walk.breach THEN 'HALT'
        WHEN NOT weeks.breach AND NOT walk.breach THEN 'OK'
        WHEN weeks.breach AND walk.state = 'OK' THEN 'THROTTLE'
        ELSE walk.state
    END
    FROM walk JOIN weeks ON weeks.model_name = walk.model_name AND weeks.league = walk.league
        AND weeks.week_no = walk.week_no + 1
)
SELECT * EXCLUDE (week_no) FROM walk"""

AUDIT_GATE_DECISIONS = f"""
SELECT CASE WHEN week_start < {TRAINING_END} THEN 'run-1' ELSE 'run-2' END AS run_id,
    model_name AS who, 'calibration_gate' AS what, league || '/' || week_start AS ref,
    state AS status, (week_start + 7)::TIMESTAMP AS ts
FROM ({GATE_STATES})"""
