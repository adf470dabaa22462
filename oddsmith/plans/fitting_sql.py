"""DuckDB reference SQL for Poisson outcome probabilities, summed over scorelines."""

POISSON_OUTCOMES = """
WITH rates AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, match_id, home_xg, away_xg FROM xg_stats
    WHERE home_xg BETWEEN 0 AND 100 AND away_xg BETWEEN 0 AND 100 AND isfinite(home_xg + away_xg)
), scores AS (
    SELECT *, exp(-home_xg - away_xg) * home_xg ** home * away_xg ** away
        / (factorial(home::INT) * factorial(away::INT)) AS p
    FROM rates, range(11) AS h(home), range(11) AS a(away)
)
SELECT match_id, home_xg, away_xg, sum(p) FILTER (home < away) / sum(p) AS proba_a,
    sum(p) FILTER (home = away) / sum(p) AS proba_d, sum(p) FILTER (home > away) / sum(p) AS proba_h
FROM scores GROUP BY row_no, match_id, home_xg, away_xg"""
