"""DuckDB SQL equivalents of the streaming monitors' output after all input is processed."""

from oddsmith.plans.calibration_sql import (
    CALIBRATION_GATE,
    GATE_STATES,
    ROLLING_CALIBRATION,
)
from oddsmith.plans.deliveries_sql import FILES
from oddsmith.plans.inputs_sql import AS_OF, QUOTES, USABLE
from oddsmith.plans.risk_sql import DISTINCT_HEARTBEATS, DRAWDOWNS

_FRESH = "received_at <= quoted_at + INTERVAL 6 HOUR"

STREAM_CALIBRATION_GATE = f"""
SELECT model_name, league, week_start, n, ece, brier, breach, state
FROM ({CALIBRATION_GATE}) JOIN ({GATE_STATES}) USING (model_name, league, week_start)"""

STREAM_ROLLING_CALIBRATION = f"""
SELECT model_name, league, match_id AS last_match_id, ece, brier, ece_rising, brier_rising
FROM ({ROLLING_CALIBRATION})
QUALIFY row_number() OVER (
    PARTITION BY model_name, league ORDER BY kickoff_utc DESC, match_id DESC
) = 1"""

STREAM_QUOTE_BOARD = f"""
WITH {QUOTES}
SELECT match_id, bookmaker, selection, count(*) AS n_quotes,
    first(odds ORDER BY quoted_at, quote_id) AS open_odds,
    last(odds ORDER BY quoted_at, quote_id) AS last_odds, max(quoted_at) AS last_quoted_at,
    last(quote_id ORDER BY quoted_at, quote_id) AS last_quote_id
FROM quotes WHERE {_FRESH} GROUP BY match_id, bookmaker, selection"""

STREAM_VALUE_ALERTS = f"""
WITH {QUOTES}, {USABLE}
SELECT quote_id, match_id, bookmaker, selection, quoted_at, odds,
    [proba_a, proba_d, proba_h][strpos('ADH', selection)] AS mp, mp * odds - 1 AS ev
FROM quotes JOIN usable USING (match_id)
WHERE model_name = 'gbm_cal' AND {_FRESH} AND quoted_at <= kickoff_utc AND round(ev, 9) > 0"""

STREAM_HEARTBEAT_MONITOR = f"""
WITH {DISTINCT_HEARTBEATS}, marked AS (
    SELECT *, lag(beat_at) OVER (PARTITION BY feed_id ORDER BY beat_at) AS previous FROM beats
), numbered AS (
    SELECT *, count(*) FILTER (beat_at > previous + INTERVAL 60 SECOND)
        OVER (PARTITION BY feed_id ORDER BY beat_at) AS stretch
    FROM marked
)
SELECT feed_id, min(beat_at) AS first_beat, max(beat_at) AS last_beat, count(*) AS n_beats,
    last_beat < {AS_OF} - INTERVAL 60 SECOND AS timed_out
FROM numbered GROUP BY feed_id, stretch"""

STREAM_SILENCE_STOPS = f"""
WITH arrivals AS (
    SELECT feed_id, received_at, max(beat_at) AS beat_at FROM heartbeats
    WHERE received_at <= {AS_OF} GROUP BY ALL
), signs AS (
    SELECT * FROM arrivals QUALIFY coalesce(beat_at > max(beat_at) OVER (
        PARTITION BY feed_id ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
SELECT feed_id, received_at + INTERVAL 60 SECOND AS stopped_at, beat_at AS last_beat_at,
    lead(received_at) OVER (PARTITION BY feed_id ORDER BY received_at) AS resumed_at
FROM signs QUALIFY coalesce(resumed_at, {AS_OF}) > stopped_at"""

STREAM_DRAWDOWN_STOPS = f"""
WITH {DRAWDOWNS}
SELECT account_id, risk_day, position_id, closed_at AS stopped_at,
    drawdown::BIGINT AS drawdown_cents, bankroll AS bankroll_cents
FROM drawdowns WHERE 50 * drawdown >= bankroll
QUALIFY row_number() OVER (PARTITION BY account_id, risk_day ORDER BY closed_at, position_id) = 1"""

STREAM_SOURCE_QUALITY = f"""
WITH {FILES}
SELECT source_name, delivered_at::DATE AS delivery_day, count(*) AS n_files,
    count(*) - count(header) AS n_unreadable, count(*) FILTER (stale) AS n_stale,
    sum(records)::BIGINT AS records, 100 * sum(n_missing) / nullif(sum(n_cells), 0) AS missing_pct
FROM source_files GROUP BY source_name, delivery_day"""
