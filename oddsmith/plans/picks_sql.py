"""DuckDB SQL equivalents of the pick queries. Exponent notation types literals as DOUBLE."""

from oddsmith.plans.inputs_sql import (
    VALID_PROBABILITIES,
    PREDICTED_LABEL,
    SCORED,
    SECOND_PROBA,
    TOP_PROBA,
    TRUE_LABEL,
)


def _pick(min_conf: str = "54e-2", margin: str = "1e-1") -> str:
    return f"""CASE
        WHEN abs(proba_h - proba_a) <= {margin} AND (
            proba_d >= greatest(proba_a, proba_h) - {margin} OR proba_d >= 33e-2 - {margin} / 2
        ) OR {TOP_PROBA} < {min_conf} AND {TOP_PROBA} - {SECOND_PROBA} <= {margin} * 75e-2 THEN 'D'
        ELSE {PREDICTED_LABEL}
    END"""


def _macro_f1(pred_col: str) -> str:
    f1_sum = " + ".join(
        f"""2 * count(*) FILTER ({pred_col} = '{label}' AND truth = '{label}') / greatest(
            count(*) FILTER ({pred_col} = '{label}') + count(*) FILTER (truth = '{label}'), 1
        )"""
        for label in "ADH"
    )
    return f"({f1_sum}) / 3"


ENSURE_LABELS = f"""
SELECT match_id, model_name, y_true, {TRUE_LABEL} AS y_true_label,
    CASE WHEN {VALID_PROBABILITIES} THEN {PREDICTED_LABEL} END AS y_pred_label
FROM forecasts"""

MAKE_PICKS = f"""
SELECT match_id, model_name, {TRUE_LABEL} AS y_true_label,
    CASE WHEN {VALID_PROBABILITIES} THEN {_pick()} END AS pick_label,
    [proba_a, proba_d, proba_h][strpos('ADH', pick_label)] AS pick_conf
FROM forecasts"""

MARGIN_PICKS = f"""
SELECT match_id, model_name, CASE WHEN {VALID_PROBABILITIES} THEN {TOP_PROBA} END AS top_proba,
    top_proba - {SECOND_PROBA} AS top_gap,
    CASE
        WHEN top_proba < 54e-2 OR top_gap < 1e-1 THEN 'D' WHEN top_proba >= 0 THEN {PREDICTED_LABEL}
    END AS pick_label
FROM forecasts"""

_CONFUSION_COUNTS = ", ".join(
    f"count(*) FILTER (truth = '{actual}' AND pick = '{pick}')"
    for actual in "ADH"
    for pick in "ADH"
)
PICKS_SUMMARY = f"""
WITH {SCORED}
SELECT model_name, league, count(*) AS n, avg((pick = truth)::INT) AS pick_accuracy,
    {_macro_f1("pick")} AS pick_macro_f1, count(*) FILTER (pick = 'D') AS pick_draws,
    avg(hit) AS pred_accuracy, {_macro_f1("predicted")} AS pred_macro_f1,
    count(*) FILTER (predicted = 'D') AS pred_draws, [{_CONFUSION_COUNTS}] AS pick_confusion
FROM (SELECT *, {_pick()} AS pick FROM scored) GROUP BY model_name, league"""

PICK_THRESHOLD_SWEEP = f"""
WITH {SCORED}, tried AS (
    SELECT model_name, min_conf_pct, margin_pct, count(*) AS n,
        count(*) FILTER (pick = 'D') AS draw_picks, avg((pick = truth)::INT) AS accuracy,
        {_macro_f1("pick")} AS macro_f1
    FROM (
        SELECT *, {_pick("(min_conf_pct / 100)", "(margin_pct / 100)")} AS pick
        FROM scored, unnest([46, 50, 54, 58]) AS c(min_conf_pct),
            unnest([5, 9, 10, 15]) AS m(margin_pct)
    ) GROUP BY model_name, min_conf_pct, margin_pct
)
SELECT *, row_number() OVER (
    PARTITION BY model_name ORDER BY round(macro_f1, 9) DESC, min_conf_pct, margin_pct
) = 1 AS is_best
FROM tried"""
