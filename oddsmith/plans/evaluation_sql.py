"""DuckDB reference SQL for the evaluation queries."""

from oddsmith.plans.inputs_sql import (
    LABEL,
    PREDICTED_LABEL,
    SCORED,
    SCORED_DISTINCT,
    SECOND_PROBA,
    TOP_PROBA,
    USABLE,
    bin_index,
    ece,
    trunc_to_week,
)

PREDICTION_TABLE = f"""
WITH {USABLE}, results AS (
    SELECT match_id, min({LABEL}) AS result FROM fixtures
    GROUP BY match_id HAVING count(DISTINCT {LABEL}) = 1
)
SELECT match_id, model_name, (strpos('ADH', result) - 1)::INT AS y_true,
    (strpos('ADH', {PREDICTED_LABEL}) - 1)::INT AS y_pred, result AS y_true_label,
    {PREDICTED_LABEL} AS y_pred_label, proba_a, proba_d, proba_h,
    strpos('ADH', result) - 1 = usable.y_true AS agrees_with_log
FROM usable LEFT JOIN results USING (match_id)"""

NORMALIZE_FORECASTS = f"""
WITH started AS (
    SELECT match_id, model_name,
        CASE
            WHEN isfinite(proba_a) AND isfinite(proba_d) AND isfinite(proba_h) THEN 'probabilities'
            WHEN len(raw_scores) = 3 AND len([s FOR s IN raw_scores IF isfinite(s)]) = 3
                THEN 'scores'
            ELSE 'none'
        END AS origin,
        [exp(s - list_max(raw_scores)) FOR s IN raw_scores] AS weights,
        [proba_a, proba_d, proba_h] AS given
    FROM forecasts
), clipped AS (
    SELECT *, [least(greatest(p, 1e-6), 1 - 1e-6) FOR p IN CASE origin
        WHEN 'probabilities' THEN given WHEN 'scores' THEN [w / list_sum(weights) FOR w IN weights]
    END] AS c
    FROM started
)
SELECT *, {PREDICTED_LABEL} AS y_pred_label, {TOP_PROBA} AS confidence, {TOP_PROBA} - {SECOND_PROBA} AS top_gap FROM (
    SELECT match_id, model_name, origin,
        c[1] / list_sum(c) AS proba_a, c[2] / list_sum(c) AS proba_d, c[3] / list_sum(c) AS proba_h
    FROM clipped
)"""

WEIGHTED_ENSEMBLE = f"""
WITH {USABLE}
SELECT match_id, count(*)::INT AS n_members, sum(weight * proba_a) / sum(weight) AS proba_a,
    sum(weight * proba_d) / sum(weight) AS proba_d, sum(weight * proba_h) / sum(weight) AS proba_h
FROM usable
JOIN (VALUES ('poisson', 4e-1), ('gbm_cal', 6e-1)) AS members(model_name, weight) USING (model_name)
GROUP BY match_id"""

EVALUATION_SUMMARY = f"""
WITH {SCORED}
SELECT model_name, league, count(hit) AS n, count(logged) - count(hit) AS n_skipped,
    avg(hit) AS accuracy, avg(loss) AS log_loss, avg(squared) AS brier_sum,
    avg(squared) / 3 AS brier_mean, {ece()} AS ece, {ece("conf < 1")} AS ece_open
FROM (FROM scored UNION ALL BY NAME SELECT model_name, league, true AS logged FROM forecasts)
GROUP BY GROUPING SETS ((model_name, league), (model_name))"""

RELIABILITY_TABLE = f"""
WITH {SCORED}
SELECT model_name, printf('%.2f-%.2f', scored.bin / 15, (scored.bin + 1) / 15) AS bin,
    count(*) AS n, avg(conf) AS confidence, avg(hit) AS accuracy
FROM scored WHERE conf < 1 GROUP BY model_name, scored.bin"""

RELIABILITY_CURVE = f"""
WITH {SCORED}
SELECT model_name, league, {bin_index("conf", 10)} AS bin_no, count(*) AS n, avg(conf) AS confidence,
    avg(hit) AS accuracy
FROM scored GROUP BY ALL"""

CONFUSION_MATRIX = f"""
WITH {SCORED}
SELECT model_name, league, true_label,
    count(*) FILTER (truth = true_label AND predicted = 'A') AS pred_a,
    count(*) FILTER (truth = true_label AND predicted = 'D') AS pred_d,
    count(*) FILTER (truth = true_label AND predicted = 'H') AS pred_h
FROM scored, unnest(['A', 'D', 'H']) AS classes(true_label)
GROUP BY model_name, league, true_label"""

CLASSIFICATION_REPORT = f"""
WITH {SCORED}, counts AS (
    SELECT model_name, line, count(*) FILTER (truth = line) AS support,
        count(*) FILTER (predicted = line) AS chosen,
        count(*) FILTER (truth = line AND hit = 1) AS hits
    FROM scored, unnest(['A', 'D', 'H']) AS classes(line) GROUP BY model_name, line
), lines AS (
    SELECT model_name, line, hits / greatest(chosen, 1) AS "precision",
        hits / greatest(support, 1) AS recall, 2 * hits / greatest(chosen + support, 1) AS f1,
        support
    FROM counts
)
SELECT * FROM lines
UNION ALL
SELECT model_name, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM lines GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', weighted_avg("precision", support),
    weighted_avg(recall, support), weighted_avg(f1, support), sum(support)::BIGINT
FROM lines GROUP BY model_name
UNION ALL
SELECT model_name, 'accuracy', NULL, NULL, avg(hit), count(*) FROM scored GROUP BY model_name"""

COMPARE_CALIBRATION = f"""
WITH {SCORED_DISTINCT}
SELECT league, model_name[5:] AS variant, count(*) AS n, avg(loss) AS log_loss,
    avg(squared) / 3 AS brier, {ece("conf < 1")} AS ece
FROM (
    FROM scored WHERE model_name IN ('gbm_raw', 'gbm_cal')
    QUALIFY count(*) OVER (PARTITION BY match_id) = 2
) GROUP BY league, model_name"""

CONFIDENT_MISSES = f"""
WITH {SCORED_DISTINCT}
SELECT match_id, model_name, league, {trunc_to_week("kickoff_utc")} AS week_start, truth AS y_true_label,
    predicted AS y_pred_label, conf AS confidence,
    [proba_a, proba_d, proba_h][y_true + 1] AS true_proba,
    row_number() OVER (PARTITION BY model_name, league, week_start ORDER BY true_proba, match_id)
        AS miss_rank
FROM scored WHERE conf >= 54e-2 AND hit = 0"""

PERIOD_REPORT = f"""
WITH {SCORED_DISTINCT}
SELECT grain, period_start, model_name, grain || '/' || period_start AS report_id,
    max(logged_at) AS data_cutoff, count(*) AS n, avg(hit) AS accuracy, avg(loss) AS log_loss,
    avg(squared) / 3 AS brier, {ece()} AS ece
FROM (
    SELECT *, date_trunc(grain, kickoff_utc)::DATE AS period_start
    FROM scored, unnest(['day', 'week']) AS grains(grain)
) GROUP BY grain, period_start, model_name"""
