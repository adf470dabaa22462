"""Convert away, draw and home probabilities into picks.

A draw is rarely the most probable outcome, although a fifth of all matches are drawn. Both rules
here pick the draw instead of the favourite when the forecast is not decisive.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from oddsmith.functions import probability as pr
from oddsmith.functions.numeric import round_for_comparison
from oddsmith.functions.sql import array, double, nth, struct
from oddsmith.operators.confusion import ConfusionMatrix, with_predictions
from oddsmith.operators.forecasts import filter_settled
from oddsmith.operators.frames import aggregate, derive, explode_rows, project
from oddsmith.operators.ordering import window_spec
from oddsmith.schema import CLASSES
from oddsmith.settings import PickRule

DRAW = CLASSES.index("D")

# Draw rule constants: the probability of each outcome in an open match, and the fraction of the
# margin within which the two most probable outcomes are treated as tied.
OPEN_MATCH_THRESHOLD = 0.33
EVEN_MATCH_MARGIN_RATIO = 0.75


def draw_rule_index(min_conf: str, margin: str) -> str:
    """Return a SQL expression for the draw rule's class index, null for invalid probabilities.

    The rule picks the draw when home and away are close and the draw is probable enough, or when
    the favourite is below ``min_conf`` and nearly tied with the runner-up. Otherwise it picks the
    favourite.
    """
    probas = away, draw, home = pr.probabilities()
    is_close_match = f"abs({home} - {away}) <= {margin}"
    draw_threshold = f"least(greatest({away}, {home}) - {margin}, {double(OPEN_MATCH_THRESHOLD)} - {margin} / 2)"
    is_near_tie = (
        f"{pr.top_gap(probas)} <= {margin} * {double(EVEN_MATCH_MARGIN_RATIO)}"
    )
    return f"""CASE
        WHEN {pr.are_valid_probabilities(probas)} IS NOT TRUE THEN NULL
        WHEN {is_close_match} AND {draw} >= {draw_threshold} THEN {DRAW}
        WHEN {pr.largest(probas)} < {min_conf} AND {is_near_tie} THEN {DRAW}
        ELSE {pr.argmax(probas)}
    END"""


def _with_pick(forecasts: DataFrame, rule: PickRule) -> DataFrame:
    return derive(
        forecasts, pick=draw_rule_index(double(rule.min_conf), double(rule.margin))
    )


def pick_draw_rule(forecasts: DataFrame, rule: PickRule = PickRule()) -> DataFrame:
    """Add the draw rule's ``pick_label`` and its probability, ``pick_conf``."""
    return derive(
        _with_pick(forecasts, rule),
        pick_label=pr.class_label("pick"),
        pick_conf=nth("pick", pr.probabilities()),
    ).drop("pick")


def pick_margin_rule(forecasts: DataFrame, rule: PickRule = PickRule()) -> DataFrame:
    """Add ``top_proba``, ``top_gap`` and the margin rule's ``pick_label``.

    The rule picks the favourite if it meets both ``min_conf`` and ``margin``, otherwise the draw.
    """
    probas = pr.probabilities()
    with_top_proba = derive(
        forecasts,
        top_proba=f"IF({pr.are_valid_probabilities(probas)}, {pr.largest(probas)}, NULL)",
        top_gap=f"IF({pr.are_valid_probabilities(probas)}, {pr.top_gap(probas)}, NULL)",
    )
    is_decisive = (
        f"top_proba >= {double(rule.min_conf)} AND top_gap >= {double(rule.margin)}"
    )
    pick = f"CASE {is_decisive} WHEN true THEN {pr.argmax(probas)} WHEN false THEN {DRAW} END"
    return derive(with_top_proba, pick_label=pr.class_label(pick))


def picks_summary(
    forecasts: DataFrame, by: Sequence[str] = (), rule: PickRule = PickRule()
) -> DataFrame:
    """Compute accuracy, macro F1 and draw counts for draw rule picks and plain predictions."""
    pick_matrix = ConfusionMatrix("pick")
    pred_matrix = ConfusionMatrix("y_pred")
    picks = _with_pick(with_predictions(forecasts), rule)
    counts = aggregate(
        picks, by, n="count(*)", **pick_matrix.cells(), **pred_matrix.cells()
    )
    metrics = {}
    for prefix, matrix in (("pick", pick_matrix), ("pred", pred_matrix)):
        metrics[f"{prefix}_accuracy"] = matrix.accuracy()
        metrics[f"{prefix}_macro_f1"] = matrix.macro_f1()
        metrics[f"{prefix}_draws"] = matrix.times_chosen(DRAW)
    return project(
        counts, *by, "n", **metrics, pick_confusion=array(pick_matrix.cells())
    )


def threshold_sweep(
    forecasts: DataFrame,
    min_confs: Sequence[float],
    margins: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Evaluate the draw rule for every combination of thresholds in a single scan.

    ``is_best`` marks the highest macro F1 in each group. Ties go to the smaller thresholds.
    """
    rules = [
        PickRule(min_conf, margin) for min_conf, margin in product(min_confs, margins)
    ]
    param_grid = (
        struct(min_conf=double(r.min_conf), margin=double(r.margin)) for r in rules
    )
    exploded = explode_rows(
        filter_settled(forecasts), [*by, "y_true", *pr.proba_column_names()], param_grid
    )
    pick_matrix = ConfusionMatrix("pick")
    counts = aggregate(
        derive(exploded, pick=draw_rule_index("min_conf", "margin")),
        [*by, "min_conf", "margin"],
        **pick_matrix.cells(),
    )
    metrics = project(
        counts,
        *by,
        "min_conf",
        "margin",
        n=pick_matrix.n(),
        draw_picks=pick_matrix.times_chosen(DRAW),
        accuracy=pick_matrix.accuracy(),
        macro_f1=pick_matrix.macro_f1(),
        shortfall=f"-{round_for_comparison(pick_matrix.macro_f1())}",
    )
    rank_window = window_spec(by, ["shortfall", "min_conf", "margin"])
    return derive(metrics, is_best=f"row_number() OVER {rank_window} = 1").drop(
        "shortfall"
    )
