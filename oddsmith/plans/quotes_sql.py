"""DuckDB SQL equivalents of the quote queries."""

from oddsmith.plans.inputs_sql import KICKOFFS, VALID_ODDS, QUOTES, trunc_to_week

_LAST_ODDS = "last(odds ORDER BY quoted_at, quote_id)"

OPEN_CLOSE_LAST_ODDS = f"""
WITH {QUOTES}, {KICKOFFS}
SELECT match_id, bookmaker, selection, count(*) AS n_quotes,
    first(odds ORDER BY quoted_at, quote_id) AS open_odds,
    {_LAST_ODDS} FILTER (quoted_at <= kickoff_utc) AS close_odds,
    max(quoted_at) FILTER (quoted_at <= kickoff_utc) AS close_at, {_LAST_ODDS} AS last_odds
FROM quotes LEFT JOIN kickoffs USING (match_id) GROUP BY match_id, bookmaker, selection"""

LATE_LINE_MOVES = f"""
WITH {QUOTES}, {KICKOFFS}, lines AS (
    SELECT match_id, selection,
        {_LAST_ODDS} FILTER (quoted_at <= kickoff_utc - INTERVAL 6 HOUR) AS early,
        {_LAST_ODDS} FILTER (quoted_at <= kickoff_utc) AS closing
    FROM quotes JOIN kickoffs USING (match_id) GROUP BY match_id, bookmaker, selection
)
SELECT match_id, selection, count(*) AS n_books, count(*) FILTER (closing < early) AS n_shortened,
    count(*) FILTER (closing > early) AS n_drifted, avg(early / closing) AS mean_ratio,
    n_shortened > n_drifted AS favourable
FROM lines WHERE early IS NOT NULL GROUP BY match_id, selection"""

CLOSING_LINE_VALUE = f"""
SELECT position_id, account_id, close_odds,
    CASE WHEN {VALID_ODDS.format("taken_odds")} THEN taken_odds / close_odds END AS clv,
    clv >= 1 AS meets_target
FROM bet_positions LEFT JOIN ({OPEN_CLOSE_LAST_ODDS}) USING (match_id, bookmaker, selection)"""

CLOSING_LINE_REPORT = f"""
SELECT account_id, {trunc_to_week("opened_at")} AS week_start, count(*) AS n_positions,
    count(clv) AS n_priced, count(*) FILTER (clv >= 1) AS n_meeting, avg(clv) AS mean_clv,
    sum(clv * stake_cents) FILTER (stake_cents > 0)
        / sum(stake_cents) FILTER (stake_cents > 0 AND clv IS NOT NULL) AS weighted_clv,
    round(mean_clv, 9) >= 1 AS meets_target
FROM bet_positions JOIN ({CLOSING_LINE_VALUE}) USING (position_id, account_id)
GROUP BY account_id, week_start"""

MARKET_SLIPPAGE = f"""
WITH {QUOTES}, standing AS (
    FROM quotes QUALIFY row_number() OVER (
        PARTITION BY match_id, bookmaker, selection, quoted_at ORDER BY quote_id DESC
    ) = 1
)
SELECT position_id, quote_id, odds AS market_odds, quoted_at < opened_at - INTERVAL 6 HOUR AS stale,
    CASE WHEN {VALID_ODDS.format("taken_odds")} THEN 10000 * (odds - taken_odds) / odds END
        AS slippage_bps,
    round(slippage_bps, 6) > 50 AS breach
FROM bet_positions p ASOF LEFT JOIN standing q
    ON p.match_id = q.match_id AND p.bookmaker = q.bookmaker AND p.selection = q.selection
    AND opened_at >= quoted_at"""
