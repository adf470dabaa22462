"""Point-in-time features for each team's recent form, using only matches before kickoff."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from oddsmith.functions.numeric import is_finite
from oddsmith.functions.sql import literal, struct
from oddsmith.functions.text import parse_class_label
from oddsmith.functions.times import MICROSECOND, WEEK, micros_between
from oddsmith.operators.fixtures import with_kickoff
from oddsmith.operators.frames import aggregate, derive, explode_rows, project
from oddsmith.operators.ordering import running_sums
from oddsmith.schema import CLASSES, KEY, LABEL
from oddsmith.session import estimate_num_partitions
from oddsmith.settings import require_range
from oddsmith.sources.scratch import materialize

FORM_WINDOW = 3 * WEEK

_SIDE = (KEY, "side", "team_id", "kickoff_utc")
_FORM_AGGREGATES = {
    "n_matches": "1L",
    "n_wins": "bigint(won)",
    "n_draws": "bigint(result = 'D')",
    "sum_for": "coalesce(xg_for, 0D)",
    "n_for": "bigint(xg_for IS NOT NULL)",
    "sum_against": "coalesce(xg_against, 0D)",
    "n_against": "bigint(xg_against IS NOT NULL)",
}


def explode_match_sides(fixtures: DataFrame, xg: DataFrame) -> DataFrame:
    """Explode each match into a home row and an away row, with the outcome for that ``side``.

    Kickoff and teams come from the earliest row with a valid date and two distinct teams; matches
    without such a row are dropped. The result is the alphabetically first across all rows of the
    match. Expected goals are averaged over finite, non-negative values.
    """
    is_valid = "home_team_id <> away_team_id AND kickoff_utc IS NOT NULL"
    matches = aggregate(
        with_kickoff(fixtures.filter(f"{KEY} IS NOT NULL")),
        [KEY],
        first=f"min(IF({is_valid}, struct(kickoff_utc, home_team_id, away_team_id), NULL))",
        result=f"min({parse_class_label(LABEL, CLASSES)})",
    ).filter("first IS NOT NULL")
    means = {
        n: f"avg(IF({is_finite(n)} AND {n} >= 0, {n}, NULL))"
        for n in ("home_xg", "away_xg")
    }
    side_structs = (
        struct(
            side=literal(side),
            team_id=f"first.{side}_team_id",
            kickoff_utc="first.kickoff_utc",
            won=f"result = {literal(win_label)}",
            xg_for=f"{side}_xg",
            xg_against=f"{opponent}_xg",
        )
        for side, opponent, win_label in (("home", "away", "H"), ("away", "home", "A"))
    )
    with_xg = matches.join(aggregate(xg, [KEY], **means), KEY, "left")
    return explode_rows(with_xg, [KEY, "result"], side_structs)


def compute_team_form(sides: DataFrame, span: timedelta = FORM_WINDOW) -> DataFrame:
    """Compute team form over the preceding ``span`` for each row of :func:`explode_match_sides`.

    Only matches with a result count. Both window bounds are exclusive, which prevents leakage from
    the match itself or from a simultaneous one.

    Time is bucketed into periods of length ``span``, so each window is a suffix of one period plus
    a prefix of the next, computed as a backward and a forward running sum. This avoids a self-join
    and spreads skewed teams over partitions of bounded size. Sums are never subtracted, so an
    extreme outlier affects only the windows that contain it.
    """
    span_micros = span // MICROSECOND
    require_range("span", span_micros, 1)
    sides = materialize(sides)
    with_time = derive(sides, t=micros_between(literal(datetime.min), "kickoff_utc"))
    period = f"t DIV {span_micros}"
    event_structs = [
        struct(adds="false", period=period, forwards="true", position="t"),
        struct(
            adds="false",
            period=f"{period} - 1",
            forwards="false",
            position=f"{span_micros} - t",
        ),
        struct(adds="true", period=period, forwards="true", position="t"),
        struct(adds="true", period=period, forwards="false", position="-t"),
    ]
    events = explode_rows(with_time, sides.columns, event_structs).filter(
        "NOT adds OR result IS NOT NULL"
    )
    cumulative = running_sums(
        events,
        ["team_id", "period", "forwards"],
        ["position", "adds", KEY],
        estimate_num_partitions(sides.sparkSession, len(event_structs) * sides.count()),
        **{name: f"IF(adds, {value}, 0)" for name, value in _FORM_AGGREGATES.items()},
    )
    totals = aggregate(
        cumulative.filter("NOT adds"),
        _SIDE,
        **{name: f"sum({name})" for name in _FORM_AGGREGATES},
    )
    return project(
        totals,
        *_SIDE,
        "n_matches",
        "n_wins",
        "n_draws",
        xg_for="try_divide(sum_for, n_for)",
        xg_against="try_divide(sum_against, n_against)",
    )
