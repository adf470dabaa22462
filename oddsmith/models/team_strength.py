"""Poisson score model with per-team attack and defence strengths (Maher, 1982).

A team's goal rate is ``exp(base + attack - defence)``, where ``base`` is the home or away
intercept. The fit minimises the Poisson loss plus an L2 penalty of half the squared strengths. The
parameter count grows with the number of teams, so the strengths stay in a DataFrame and are fitted
by conjugate gradients over the sparse match graph.

Each pass over the graph computes the gradient and the Hessian-vector products for two directions:
the preconditioned gradient predicted by the previous pass, and the previous step. The next step is
the optimal linear combination of these directions and the intercepts. For a quadratic loss this is
exactly the preconditioned conjugate gradient method. Every pass recomputes the true gradient, so
no line searches or restarts are needed.
"""

import numpy as np
from pyspark.sql import DataFrame

from oddsmith.errors import TrainingError
from oddsmith.functions.sql import double, column_list, struct, total
from oddsmith.models.blocks import choose_partition_count
from oddsmith.operators.frames import (
    aggregate,
    derive,
    explode_rows,
    create_local_df,
    observe,
    project,
    union_all,
)
from oddsmith.operators.ordering import number_rows
from oddsmith.operators.skew import skew_join
from oddsmith.schema import KEY
from oddsmith.sources.scratch import ScratchSpace, materialize

STRENGTH_LAYOUT = {
    "team_id": "bigint",
    "n_matches": "bigint",
    "attack": "double",
    "defence": "double",
}

_MAX_PASSES = 2000
# A step is guaranteed to reduce the loss if no log rate changes by more than this.
_MAX_CHANGE = 1.5
_VENUES = ("at_home", "away")
_DIRECTIONS = ("descent", "momentum")
# Sign of each strength term in the log goal rate.
_SIGNS = {"attack": 1, "defence": -1}
_TEAMS_PER_BUNDLE = 256
_HOPS = 3


def get_match_scores(fixtures: DataFrame) -> DataFrame:
    """Return deduplicated valid scores for matches between two different, non-null teams."""
    columns = (KEY, "home_team_id", "away_team_id", "home_goals", "away_goals")
    is_valid = "home_team_id <> away_team_id AND home_goals >= 0 AND away_goals >= 0"
    return (
        fixtures.filter(f"{KEY} IS NOT NULL AND {is_valid}").select(*columns).distinct()
    )


def fit_team_strengths(matches: DataFrame, tolerance: float = 5e-7) -> DataFrame:
    """Fit the model and return each team's match count, ``attack`` and ``defence``.

    The result is empty if there are no home goals or no away goals. The fit converges when every
    gradient component is within ``tolerance`` of zero.

    Team pairs are partitioned once, so each pass shuffles only strengths and per-team sums. Teams
    that play each other are grouped into blocks, so a team's partial sums mostly come from a single
    task rather than one task per opponent.
    """

    def build_side_struct(side: str, opponent_side: str) -> str:
        return struct(
            team_id=f"{side}_team_id",
            rival=f"{opponent_side}_team_id",
            is_home=str(side == "home"),
            scored=f"double({side}_goals)",
            conceded=f"double({opponent_side}_goals)",
        )

    spark = matches.sparkSession
    with ScratchSpace(spark) as scratch:
        side_structs = [
            build_side_struct("home", "away"),
            build_side_struct("away", "home"),
        ]
        team_matches_df = scratch.table(explode_rows(matches, [], side_structs))
        venue_stats = aggregate(
            team_matches_df, ["is_home"], n="count(*)", goals="sum(scored)"
        ).collect()
        if not venue_stats or not all(venue.goals for venue in venue_stats):
            return create_local_df(spark, [], STRENGTH_LAYOUT)

        goal_aggs = {"attack_goals": "sum(scored)", "defence_goals": "sum(conceded)"}
        teams = aggregate(
            team_matches_df, ["team_id"], n_matches="count(*)", **goal_aggs
        )
        count_aggs = dict(zip(_VENUES, ("count_if(is_home)", "count_if(NOT is_home)")))
        pairs = scratch.table(
            aggregate(team_matches_df, ["rival", "team_id"], **count_aggs)
        )
        teams = scratch.table(teams.join(_index_teams_by_locality(pairs), "team_id"))
        pairs = _partition_by_opponent(
            pairs, teams, choose_partition_count(pairs, venue_stats[0].n)
        ).persist()
        try:
            goal_totals = np.array(
                [venue.goals for venue in sorted(venue_stats, reverse=True)]
            )
            strengths_df = _optimize_strengths(
                pairs, teams, goal_totals, venue_stats[0].n, tolerance, scratch
            )
            return materialize(project(strengths_df, *STRENGTH_LAYOUT))
        finally:
            pairs.unpersist()


def _index_teams_by_locality(pairs: DataFrame) -> DataFrame:
    """Assign each team a 0-based index, ``place``, ordered by the minimum id within ``_HOPS``."""
    min_id_expr = "least(team_id, min({}))".format
    clusters_df = aggregate(pairs, ["team_id"], circle=min_id_expr("rival"))
    for _ in range(_HOPS - 1):
        joined_df = skew_join(
            pairs, project(clusters_df, "circle", rival="team_id"), ["rival"]
        )
        clusters_df = aggregate(joined_df, ["team_id"], circle=min_id_expr("circle"))
    indexed_df = number_rows(clusters_df, [], ["circle", "team_id"], "place")
    return project(indexed_df, "team_id", place="place - 1")


def _partition_by_opponent(
    pairs: DataFrame, teams: DataFrame, n_partitions: int
) -> DataFrame:
    """Partition pairs by the opponent's block (``bundle``), adding its block offset (``slot``)."""
    indexed_df = project(
        skew_join(pairs, project(teams, "place", rival="team_id"), ["rival"]),
        *("team_id", *_VENUES),
        bundle=f"place DIV {_TEAMS_PER_BUNDLE}",
        slot=f"int(place % {_TEAMS_PER_BUNDLE})",
    )
    return indexed_df.repartition(n_partitions, "bundle").sortWithinPartitions("bundle")


def _optimize_strengths(
    pairs: DataFrame,
    teams: DataFrame,
    goals: np.ndarray,
    n_matches: int,
    tolerance: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Update the strengths until convergence. ``goals`` holds the total home and away goals."""
    direction_cols = [
        f"{strength}_{name}" for strength in _SIGNS for name in _DIRECTIONS
    ]
    teams = derive(teams, **dict.fromkeys([*_SIGNS, *direction_cols], "0D"))
    bases = np.log(goals / n_matches)
    axes = (*_DIRECTIONS, *_VENUES)
    for _ in range(_MAX_PASSES):
        gradients_df, observation = observe(
            _measure(pairs, teams, bases), **_inner_products()
        )
        materialized_df, metrics = scratch.table(gradients_df), observation.get
        expected = np.array([metrics[venue] for venue in _VENUES])
        if (
            max(metrics["steepest"], *(np.abs(expected - goals) - 1e-12 * goals))
            < tolerance
        ):
            return materialized_df

        upper_block = np.array(
            [[metrics[f"{name}_{axis}"] for axis in axes] for name in _DIRECTIONS]
        )
        hessian = np.vstack(
            [upper_block, np.hstack([upper_block[:, 2:].T, np.diag(expected)])]
        )
        gradient = np.append(
            [metrics[f"{name}_slope"] for name in _DIRECTIONS], expected - goals
        )
        scale = np.sqrt(np.where(hessian.diagonal() > 0, hessian.diagonal(), 1))
        step = (
            -np.linalg.lstsq(hessian / np.outer(scale, scale), gradient / scale)[0]
            / scale
        )
        update_bound = np.abs(step[:2]) @ [
            metrics[f"{name}_reach"] for name in _DIRECTIONS
        ]
        step *= _MAX_CHANGE / max(
            2 * update_bound + np.abs(step[2:]).max(), _MAX_CHANGE
        )
        teams = _apply_step(materialized_df, dict(zip(axes, step))).select(
            teams.columns
        )
        bases = bases + step[2:]
    raise TrainingError(f"the team strengths did not converge in {_MAX_PASSES} passes")


def _measure(pairs: DataFrame, teams: DataFrame, bases: np.ndarray) -> DataFrame:
    """Add each strength's gradient (``slope``) and Hessian-vector products (``turns``).

    There is one product per search direction and one per intercept in ``bases``.
    """
    rates = np.exp(bases)
    opponent_exprs = {}
    pair_exprs = {}
    output_exprs = {}
    for (strength, sign), opponent_strength in zip(_SIGNS.items(), reversed(_SIGNS)):
        # The home intercept applies to goals scored at home and to goals conceded away.
        exposures = [
            f"{n} * {double(r)} * {strength}_factor"
            for n, r in zip(_VENUES[::sign], rates)
        ]
        team_factor = f"exp({sign} * {strength})"
        expected = (
            f"{team_factor} * {total(f'{strength}_{venue}' for venue in _VENUES)}"
        )
        opponent_exprs[f"{strength}_factor"] = f"exp({-sign} * {opponent_strength})"
        output_exprs[f"{strength}_slope"] = (
            f"{strength} + {sign} * ({expected} - {strength}_goals)"
        )
        output_exprs[f"{strength}_scale"] = (
            f"greatest({expected}, {strength}_goals) + 1"
        )
        for venue, exposure in zip(_VENUES, exposures):
            pair_exprs[f"{strength}_{venue}"] = exposure
            output_exprs[f"{strength}_turns_{venue}"] = (
                f"{sign} * {team_factor} * {strength}_{venue}"
            )
        for name in _DIRECTIONS:
            cross_term = f"{strength}_pull_{name}"
            opponent_exprs[cross_term], pair_exprs[cross_term] = (
                f"{opponent_strength}_{name}",
                f"{total(exposures)} * {cross_term}",
            )
            output_exprs[f"{strength}_turns_{name}"] = (
                f"({expected} + 1) * {strength}_{name} - {team_factor} * {cross_term}"
            )
    opponents_df = project(
        teams, "place", bundle=f"place DIV {_TEAMS_PER_BUNDLE}", **opponent_exprs
    )
    block_agg = (
        f"sort_array(collect_list(struct(place, {column_list(opponent_exprs)})))"
    )
    blocks_df = aggregate(opponents_df, ["bundle"], rivals=block_agg)
    joined_df = project(
        pairs.join(blocks_df, "bundle"), "team_id", *_VENUES, rival="rivals[slot]"
    )
    joined_df = joined_df.select("team_id", *_VENUES, "rival.*")
    team_totals_df = aggregate(
        union_all([teams, project(joined_df, "team_id", **pair_exprs)]),
        ["team_id"],
        **{name: f"max({name})" for name in teams.columns if name != "team_id"},
        **{name: f"sum({name})" for name in pair_exprs},
    )
    return project(team_totals_df, *teams.columns, **output_exprs)


def _inner_products() -> dict[str, str]:
    """Return the global aggregate expressions needed to compute the next step."""

    def dot(left: str, right: str) -> str:
        return f"sum{total(f'{strength}_{left} * {strength}_{right}' for strength in _SIGNS)}"

    # Allow for rounding error, which limits gradient precision for teams with large goal totals.
    adjusted_gradients = (
        f"abs({strength}_slope) - 1e-12D * {strength}_goals" for strength in _SIGNS
    )
    aggs = {"steepest": f"max(greatest({', '.join(adjusted_gradients)}))"}
    aggs |= {venue: f"sum(attack_turns_{venue})" for venue in _VENUES}
    for name in _DIRECTIONS:
        aggs |= {
            f"{name}_{axis}": dot(name, f"turns_{axis}")
            for axis in (*_DIRECTIONS, *_VENUES)
        }
        aggs[f"{name}_slope"] = dot(name, "slope")
        aggs[f"{name}_reach"] = (
            f"max(greatest(abs(attack_{name}), abs(defence_{name})))"
        )
    return aggs


def _apply_step(gradients_df: DataFrame, step: dict[str, float]) -> DataFrame:
    """Update strengths and search directions, given a step size per direction and intercept."""
    updates = {}
    for strength in _SIGNS:
        delta = total(
            f"{double(step[name])} * {strength}_{name}" for name in _DIRECTIONS
        )
        gradient_delta = total(
            f"{double(size)} * {strength}_turns_{axis}" for axis, size in step.items()
        )
        updates |= {
            strength: f"{strength} + {delta}",
            f"{strength}_descent": f"({strength}_slope + {gradient_delta}) / {strength}_scale",
            f"{strength}_momentum": delta,
        }
    return derive(gradients_df, **updates)
