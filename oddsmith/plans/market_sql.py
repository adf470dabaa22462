"""DuckDB SQL equivalents of the market and card queries."""

from oddsmith.plans.calibration_sql import GATE_STATES
from oddsmith.plans.inputs_sql import (
    AS_OF,
    VALID_ODDS,
    SCORED_DISTINCT,
    TRUE_LABEL,
    USABLE,
    ece,
    unpivot,
    losses,
    trunc_to_week,
)
from oddsmith.schema import (
    ODDS_COLUMNS,
    PRE_MATCH_MEASURE_COLUMNS,
    SIDE_SOURCES,
    SOURCE_TABLES,
    get_measure_columns,
)

_ALL_ODDS_VALID = " AND ".join(VALID_ODDS.format(name) for name in ODDS_COLUMNS)
_BOOK_SUM = "1 / odds_1_last + 1 / odds_x_last + 1 / odds_2_last"
_MARKET_PROBABILITIES = """
    1 / odds_2_last / book_sum AS mip_a, 1 / odds_x_last / book_sum AS mip_d,
    1 / odds_1_last / book_sum AS mip_h"""
_PRICES = f"""prices AS (
    SELECT *, {_BOOK_SUM} AS book_sum, {_MARKET_PROBABILITIES} FROM odds WHERE {_ALL_ODDS_VALID}
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY {", ".join(ODDS_COLUMNS)}) = 1
)"""

IMPLIED_PROBABILITIES = f"""
SELECT match_id, {_MARKET_PROBABILITIES}, book_sum
FROM (SELECT *, {_BOOK_SUM} AS book_sum FROM odds WHERE {_ALL_ODDS_VALID})
UNION ALL BY NAME
SELECT match_id FROM odds WHERE ({_ALL_ODDS_VALID}) IS NOT TRUE"""

_MODEL_ODDS = ", ".join(
    f"CASE WHEN {p} = 0 THEN 15 ELSE least(greatest(106e-2 / {p}, 115e-2), 15) END AS {name}"
    for name, p in (("odds_1", "proba_h"), ("odds_x", "proba_d"), ("odds_2", "proba_a"))
)
PRICE_FORECASTS = (
    f"WITH {USABLE} SELECT match_id, model_name, {_MODEL_ODDS} FROM usable"
)

VALUE_SELECTIONS = f"""
WITH {USABLE}, {_PRICES}
SELECT *, mp - mip AS gap, mp * odds - 1 AS ev FROM (
    SELECT match_id, model_name, unnest(['A', 'D', 'H']) AS selection, league, kickoff_utc,
        unnest([odds_2_last, odds_x_last, odds_1_last]) AS odds,
        unnest([proba_a, proba_d, proba_h]) AS mp, unnest([mip_a, mip_d, mip_h]) AS mip
    FROM usable JOIN prices USING (match_id)
)"""

MODEL_VS_MARKET = f"""
WITH {SCORED_DISTINCT}, {_PRICES}
SELECT model_name, league, count(*) AS n, avg(loss) AS model_log_loss,
    avg(market_loss) AS market_log_loss, avg(squared) / 3 AS model_brier,
    avg(market_squared) / 3 AS market_brier, market_log_loss - model_log_loss > 1e-9 AS beats_market
FROM (
    SELECT *, {losses("mip_a", "mip_d", "mip_h", prefix="market_")}
    FROM scored JOIN prices USING (match_id)
) GROUP BY model_name, league"""

_SIDE_VALUES = " UNION ALL ".join(
    unpivot(SOURCE_TABLES[source], "match_id", get_measure_columns(source))
    for source in SIDE_SOURCES
)
CONFIDENCE_SCORES = f"""
WITH {SCORED_DISTINCT}, weekly AS (SELECT *, {trunc_to_week("kickoff_utc")} AS week_start FROM usable),
history AS (
    SELECT model_name, league, week_start, count(*) AS n, {ece()} AS past_ece
    FROM (SELECT DISTINCT model_name, league, week_start FROM weekly)
    JOIN scored USING (model_name, league) WHERE kickoff_utc < week_start
    GROUP BY model_name, league, week_start
), known AS (
    SELECT match_id, count(DISTINCT feature) / 16 AS share,
        count(DISTINCT feature) FILTER (feature IN {PRE_MATCH_MEASURE_COLUMNS}) / 8 AS early_share
    FROM ({_SIDE_VALUES}) WHERE isfinite(value) GROUP BY match_id
)
SELECT match_id, model_name, coalesce(n, 0) AS n, past_ece,
    coalesce(CASE WHEN kickoff_utc < {AS_OF} THEN share ELSE early_share END, 0) AS completeness,
    100 * (1 - past_ece) * completeness AS confidence
FROM weekly LEFT JOIN history USING (model_name, league, week_start)
LEFT JOIN known USING (match_id)"""

ANOMALY_CANDIDATES = f"""
SELECT match_id, model_name, league, kickoff_utc, selection, odds, mp, mip, gap, ev, confidence,
    (count(*) OVER (PARTITION BY match_id, model_name))::INT AS n_passing
FROM ({VALUE_SELECTIONS}) JOIN ({CONFIDENCE_SCORES}) USING (match_id, model_name)
WHERE round(gap, 9) >= 6e-2 AND round(confidence, 9) >= 75 AND round(ev, 9) > 0
QUALIFY row_number() OVER (
    PARTITION BY match_id, model_name ORDER BY round(ev, 9) DESC, selection
) = 1"""

CARDS_WITHOUT_NOTES = f"""
SELECT model_name, league, {trunc_to_week("kickoff_utc")} AS week_start,
    (row_number() OVER (
        PARTITION BY model_name, league, week_start ORDER BY round(ev, 9) DESC, match_id
    ))::INT AS card_rank,
    match_id, kickoff_utc, selection, odds, mp, mip, gap, ev, confidence
FROM ({ANOMALY_CANDIDATES}) QUALIFY card_rank <= 3"""

GATED_CARDS = f"""
SELECT c.model_name, c.league, c.week_start, card_rank, match_id, selection,
    coalesce(s.state, 'OK') AS state, s.week_start AS state_week,
    CASE s.state WHEN 'HALT' THEN 0 WHEN 'THROTTLE' THEN 25e-2 * (card_rank = 1)::INT ELSE 1 END
        AS stake_multiplier,
    stake_multiplier > 0 AS released
FROM ({CARDS_WITHOUT_NOTES}) c ASOF LEFT JOIN ({GATE_STATES}) s
    ON c.model_name = s.model_name AND c.league = s.league AND c.week_start > s.week_start"""

CARD_PRECISION = f"""
SELECT model_name, league, k, count(*) AS n_cards, count(truth) AS n_settled,
    count(*) FILTER (truth = selection) AS n_hits, n_hits / nullif(n_settled, 0) AS precision_at_k,
    precision_at_k >= 6e-1 AS meets_target,
    coalesce(sum(odds) FILTER (truth = selection), 0) / nullif(n_settled, 0) AS return_per_unit
FROM ({CARDS_WITHOUT_NOTES})
JOIN (SELECT DISTINCT match_id, model_name, {TRUE_LABEL} AS truth FROM forecasts)
    USING (match_id, model_name)
JOIN unnest([1, 2, 3]) AS depths(k) ON card_rank <= k
GROUP BY model_name, league, k"""
