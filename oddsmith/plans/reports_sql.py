"""DuckDB SQL equivalents of the report queries."""

from oddsmith.plans.calibration_sql import GATE_STATES
from oddsmith.plans.deliveries_sql import MANIFEST_WITHOUT_NOTES
from oddsmith.plans.evaluation_sql import PERIOD_REPORT
from oddsmith.plans.features_sql import (
    FEATURE_CORRELATIONS,
    FEATURE_DRIFT_PSI,
    LEAKAGE_REPORT,
    OUTLIER_REPORT,
)
from oddsmith.plans.inputs_sql import AS_OF
from oddsmith.plans.matches_sql import WRONG_SCORES
from oddsmith.plans.risk_sql import DAILY_DRAWDOWN, HEARTBEAT_GAPS
from oddsmith.schema import MEASURE_COLUMNS

_WEEK = f"({AS_OF} - INTERVAL 7 DAY)"


def _report_section_sql(section: str, subject: str, rows: str, **metrics: str) -> str:
    metric_exprs = ", ".join(f"({expr})::DOUBLE" for expr in metrics.values())
    return f"""
        SELECT '{section}' AS section, subject, unnest({list(metrics)}) AS metric,
            unnest(found) AS value
        FROM (SELECT ({subject})::VARCHAR AS subject, [{metric_exprs}] AS found FROM {rows} GROUP BY 1)"""


STATUS_WITHOUT_CALIBRATION = " UNION ALL ".join(
    [
        _report_section_sql(
            "data",
            "name",
            f"({MANIFEST_WITHOUT_NOTES}) JOIN raw_files USING (file_id) "
            f"WHERE delivered_at < {AS_OF}",
            records="sum(records)",
            missing_pct="avg(missing_pct)",
            age_hours=f"(epoch_us({AS_OF}) - epoch_us(max(freshness))) / 3.6e9",
        ),
        _report_section_sql(
            "features",
            "feature",
            f"(SELECT *, unnest([feature_a, feature_b]) AS feature FROM ({FEATURE_CORRELATIONS}))",
            max_correlation="max(abs(correlation))",
        ),
        _report_section_sql(
            "features",
            "feature",
            f"({LEAKAGE_REPORT}) WHERE feature IN {MEASURE_COLUMNS}",
            max_leakage="max(abs(correlation))",
        ),
        _report_section_sql(
            "features",
            "'all'",
            f"({OUTLIER_REPORT})",
            n_features="count(DISTINCT feature)",
        ),
        _report_section_sql(
            "performance",
            "model_name",
            f"({PERIOD_REPORT}) WHERE grain = 'week' AND period_start = {_WEEK}",
            **{name: f"max({name})" for name in ("n", "log_loss", "brier", "ece")},
        ),
        _report_section_sql(
            "anomalies",
            "feature",
            f"({OUTLIER_REPORT})",
            outliers="sum(n_low + n_high)",
        ),
        _report_section_sql(
            "anomalies",
            "feature",
            f"({FEATURE_DRIFT_PSI}) WHERE week_start = {_WEEK}",
            psi="max(psi)",
        ),
        _report_section_sql(
            "anomalies", "issue", f"({WRONG_SCORES})", matches="count(*)"
        ),
        _report_section_sql(
            "risk",
            "risk_day",
            f"({DAILY_DRAWDOWN}) WHERE risk_day >= {_WEEK} AND risk_day < {AS_OF}",
            max_drawdown_pct="max(max_drawdown_pct)",
            stops="count(*) FILTER (stopped)",
        ),
    ]
)

KILL_SWITCH_LOG = f"""
WITH states AS (
    SELECT *, week_start + INTERVAL 7 DAY AS week_end FROM ({GATE_STATES})
    WHERE model_name = 'gbm_cal'
), stops AS (
    SELECT 'DRAWDOWN' AS cause, account_id::VARCHAR AS subject, stopped_at AS started_at,
        risk_day + INTERVAL 1 DAY AS ended_at
    FROM ({DAILY_DRAWDOWN}) WHERE stopped
    UNION ALL
    SELECT 'CALIBRATION', league, week_end, (
        SELECT min(week_end) FROM states later
        WHERE later.league = s.league AND later.week_end > s.week_end AND later.state <> 'HALT'
    ) FROM states s WHERE state = 'HALT' AND previous_state <> 'HALT'
    UNION ALL
    SELECT 'HEARTBEAT', feed_id::VARCHAR, silent_from + INTERVAL 60 SECOND,
        CASE WHEN NOT still_silent THEN silent_until END
    FROM ({HEARTBEAT_GAPS})
), positions AS (
    FROM bet_positions LEFT JOIN (
        SELECT match_id, list(league) AS leagues FROM forecasts
        WHERE model_name = 'gbm_cal' GROUP BY match_id
    ) USING (match_id)
)
SELECT cause, subject, started_at, ended_at, count(position_id) AS n_positions,
    coalesce(sum(stake_cents), 0)::BIGINT AS stake_cents
FROM stops LEFT JOIN positions
    ON opened_at >= started_at AND opened_at < coalesce(ended_at, 'infinity') AND CASE cause
        WHEN 'DRAWDOWN' THEN subject = account_id::VARCHAR
        WHEN 'CALIBRATION' THEN list_contains(leagues, subject)
        ELSE true
    END
GROUP BY ALL"""
