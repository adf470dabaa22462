"""DuckDB SQL equivalents of the risk queries."""

from oddsmith.plans.inputs_sql import AS_OF, VALID_ODDS

SINGLE_RISK_CAP = """
SELECT position_id, account_id,
    CASE WHEN bankroll_cents <= 0 THEN 0 ELSE bankroll_cents // 100 END AS cap_cents,
    CASE WHEN cap_cents IS NOT NULL THEN least(stake_cents, cap_cents) END AS allowed_cents,
    stake_cents > cap_cents AS breach
FROM bet_positions"""

ODDS_SLIPPAGE = f"""
SELECT position_id, account_id,
    CASE WHEN {VALID_ODDS.format("quoted_odds")} AND {VALID_ODDS.format("taken_odds")}
        THEN 10000 * (quoted_odds - taken_odds) / quoted_odds
    END AS slippage_bps,
    round(slippage_bps, 6) > 50 AS breach
FROM bet_positions"""

DRAWDOWNS = """profits AS (
    SELECT account_id, closed_at::DATE AS risk_day, position_id, closed_at, profit_cents,
        sum(profit_cents) OVER one_day AS running,
        first(CASE WHEN bankroll_cents > 0 THEN bankroll_cents END IGNORE NULLS)
            OVER (one_day ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS bankroll
    FROM bet_positions WHERE closed_at IS NOT NULL AND profit_cents IS NOT NULL
    WINDOW one_day AS (PARTITION BY account_id, closed_at::DATE ORDER BY closed_at, position_id)
), drawdowns AS (
    SELECT *, greatest(0, max(running) OVER (
        PARTITION BY account_id, risk_day ORDER BY closed_at, position_id
    )) - running AS drawdown
    FROM profits
)"""

DAILY_DRAWDOWN = f"""
WITH {DRAWDOWNS}
SELECT account_id, risk_day, count(*) AS n_positions, sum(profit_cents)::BIGINT AS profit_cents,
    bankroll AS bankroll_cents, max(drawdown)::BIGINT AS max_drawdown_cents,
    100 * max(drawdown) / bankroll AS max_drawdown_pct,
    count(*) FILTER (50 * drawdown >= bankroll) > 0 AS stopped,
    min(closed_at) FILTER (50 * drawdown >= bankroll) AS stopped_at
FROM drawdowns GROUP BY account_id, risk_day, bankroll"""

CONCURRENT_POSITIONS = """
SELECT p.position_id, p.account_id, 1 + count(held.position_id) AS open_count,
    open_count > 8 AS breach
FROM bet_positions p LEFT JOIN bet_positions held ON held.account_id = p.account_id
    AND (held.opened_at, held.position_id) < (p.opened_at, p.position_id)
    AND coalesce(held.closed_at, 'infinity') > p.opened_at
GROUP BY p.position_id, p.account_id"""

CLUSTER_EXPOSURE = """
SELECT * EXCLUDE (day_cents), stake_cents / day_cents AS share,
    cluster_name IS NOT NULL AND 5 * stake_cents::HUGEINT > 2 * day_cents AS breach
FROM (
    SELECT account_id, opened_at::DATE AS risk_day, cluster_name, count(*) AS n_positions,
        sum(stake_cents)::BIGINT AS stake_cents,
        sum(sum(stake_cents)) OVER (PARTITION BY account_id, risk_day) AS day_cents
    FROM bet_positions WHERE stake_cents > 0 GROUP BY account_id, risk_day, cluster_name
)"""

ENFORCE_POSITION_LIMIT = """
WITH RECURSIVE queue AS MATERIALIZED (
    SELECT position_id, account_id, opened_at, coalesce(closed_at, 'infinity') AS closed_at,
        row_number() OVER (PARTITION BY account_id ORDER BY opened_at, position_id) AS turn
    FROM bet_positions
), walk AS (
    SELECT *, []::TIMESTAMP[] AS held FROM queue WHERE turn = 1
    UNION ALL
    SELECT queue.*,
        [closing FOR closing IN list_append(held, walk.closed_at)[:8] IF closing > queue.opened_at]
    FROM walk JOIN queue ON queue.account_id = walk.account_id AND queue.turn = walk.turn + 1
)
SELECT position_id, account_id, len(held)::INT AS open_before, len(held) < 8 AS admitted
FROM walk"""

DAILY_RISK_REPORT = f"""
WITH opened AS (
    SELECT p.account_id, opened_at::DATE AS risk_day, count(*) AS n,
        count(*) FILTER (cap.breach) AS over_cap, count(*) FILTER (held.breach) AS over_concurrent,
        count(*) FILTER (filled.breach) AS slipped
    FROM bet_positions p JOIN ({SINGLE_RISK_CAP}) cap USING (position_id)
    JOIN ({CONCURRENT_POSITIONS}) held USING (position_id)
    JOIN ({ODDS_SLIPPAGE}) filled USING (position_id)
    GROUP BY p.account_id, risk_day
), clusters AS (
    SELECT account_id, risk_day, count(*) AS clusters_over FROM ({CLUSTER_EXPOSURE})
    WHERE breach GROUP BY account_id, risk_day
)
SELECT account_id, risk_day, coalesce(n, 0) AS n_opened, coalesce(over_cap, 0) AS n_over_cap,
    coalesce(over_concurrent, 0) AS n_over_concurrent, coalesce(slipped, 0) AS n_slipped,
    coalesce(clusters_over, 0) AS n_clusters_over,
    coalesce(d.max_drawdown_cents, 0) AS max_drawdown_cents, coalesce(d.stopped, false) AS stopped,
    CASE WHEN d.stopped OR n_over_cap + n_over_concurrent + n_slipped + n_clusters_over > 0
        THEN 'BREACH' ELSE 'OK'
    END AS status
FROM opened LEFT JOIN clusters USING (account_id, risk_day)
FULL JOIN ({DAILY_DRAWDOWN}) d USING (account_id, risk_day)"""

DISTINCT_HEARTBEATS = f"beats AS (SELECT DISTINCT feed_id, beat_at FROM heartbeats WHERE beat_at <= {AS_OF})"

HEARTBEAT_GAPS = f"""
WITH {DISTINCT_HEARTBEATS}
SELECT feed_id, beat_at AS silent_from, coalesce(next_beat, {AS_OF}) AS silent_until,
    (epoch_us(silent_until) - epoch_us(beat_at)) / 1e6 AS gap_seconds,
    next_beat IS NULL AS still_silent
FROM (SELECT *, lead(beat_at) OVER (PARTITION BY feed_id ORDER BY beat_at) AS next_beat FROM beats)
WHERE gap_seconds > 60"""
