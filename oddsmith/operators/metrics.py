"""Accuracy, log loss, Brier score and calibration error of forecasts.

Every metric is derived from a few additive *partial aggregates*. One aggregation therefore serves
any grouping, and totals, cumulative histories and streaming metrics are computed from the partial
aggregates instead of raw rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from oddsmith.functions import probability as pr
from oddsmith.functions.sql import double, literal, nth, is_in, quoted, struct, total
from oddsmith.functions.times import utc_date, start_of_week
from oddsmith.operators.forecasts import once, filter_settled
from oddsmith.operators.frames import (
    aggregate,
    derive,
    explode_rows,
    project,
    union_all,
)
from oddsmith.operators.ordering import number_rows
from oddsmith.schema import CLASSES, KEY
from oddsmith.settings import ECE_BINS


def score_rows(forecasts: DataFrame, classes: Sequence[str] = CLASSES) -> DataFrame:
    """Add ``top_proba``, ``hit``, ``loss`` and ``squared_error``, all null unless settled."""
    probs = pr.probabilities(classes)
    is_settled = f"{pr.are_valid_probabilities(probs)} AND {pr.is_class_index('y_true', len(classes))}"
    scores = {
        "top_proba": pr.largest(probs),
        "hit": f"int({pr.argmax(probs)} = y_true)",
        "loss": pr.log_loss(probs, "y_true"),
        "squared_error": pr.squared_error(probs, "y_true"),
    }
    masked_scores = {
        name: f"IF({is_settled}, {sql}, NULL)" for name, sql in scores.items()
    }
    return derive(forecasts, **masked_scores)


def calibration_gap_columns(bins: int = ECE_BINS) -> list[str]:
    """Return the gap (hits minus confidence) column names: one per bin and one for confidence 1."""
    return [f"gap_{i}" for i in range(bins + 1)]


def aggregate_columns(bins: int = ECE_BINS) -> list[str]:
    """Return the names of all partial aggregate columns."""
    return [
        "n",
        "n_skipped",
        "hits",
        "losses",
        "squared_errors",
        *calibration_gap_columns(bins),
    ]


def tally(
    forecasts: DataFrame,
    by: Sequence[str],
    classes: Sequence[str] = CLASSES,
    bins: int = ECE_BINS,
    **extra_aggs: str,
) -> DataFrame:
    """Compute partial aggregates and ``extra_aggs`` per group. Unsettled rows count as skipped."""
    binned = derive(
        score_rows(forecasts, classes),
        bin_no=pr.confidence_bin("top_proba", bins, closed=False),
        gap="hit - top_proba",
    )
    return aggregate(
        binned,
        by,
        n="count(hit)",
        n_skipped="count_if(hit IS NULL)",
        hits="sum(hit)",
        losses="sum(loss)",
        squared_errors="sum(squared_error)",
        **{
            name: f"sum(IF(bin_no = {i}, gap, 0D))"
            for i, name in enumerate(calibration_gap_columns(bins))
        },
        **extra_aggs,
    )


def roll_up_aggregates(
    partials: DataFrame, by: Sequence[str], bins: int = ECE_BINS, **extra_aggs: str
) -> DataFrame:
    """Roll up partial aggregates to a coarser grouping."""
    return aggregate(
        partials,
        by,
        **{name: f"sum({name})" for name in aggregate_columns(bins)},
        **extra_aggs,
    )


def metric_formulas(
    n_classes: int = len(CLASSES), bins: int = ECE_BINS
) -> dict[str, str]:
    """Return each metric as a SQL expression over the partial aggregates, null where ``n`` is 0.

    ``brier_sum`` sums the squared errors over the classes and ``brier_mean`` averages them. ``ece``
    includes a confidence of 1 in the last bin, while ``ece_open`` excludes it from all bins.
    """
    *lower_gaps, last_gap, full_confidence_gap = calibration_gap_columns(bins)
    lower_gap_sum = total(f"abs({gap})" for gap in lower_gaps)
    return {
        "accuracy": "try_divide(hits, n)",
        "log_loss": "try_divide(losses, n)",
        "brier_sum": "try_divide(squared_errors, n)",
        "brier_mean": f"try_divide(squared_errors, {n_classes} * n)",
        "ece": f"try_divide({lower_gap_sum} + abs({last_gap} + {full_confidence_gap}), n)",
        "ece_open": f"try_divide({lower_gap_sum} + abs({last_gap}), n)",
    }


def evaluate(
    forecasts: DataFrame,
    by: Sequence[str] = (),
    classes: Sequence[str] = CLASSES,
    bins: int = ECE_BINS,
    totals_by: Sequence[str] | None = None,
) -> DataFrame:
    """Compute ``n``, ``n_skipped`` and all metrics for each group in a single scan.

    ``totals_by`` adds rollup rows for a coarser grouping, with the other group columns set to null.
    """
    partials = tally(forecasts, by, classes, bins)
    if totals_by is not None:
        partials = union_all([partials, roll_up_aggregates(partials, totals_by, bins)])
    return project(
        partials, *by, "n", "n_skipped", **metric_formulas(len(classes), bins)
    )


def _aggregate_reliability_bins(
    forecasts: DataFrame,
    by: Sequence[str],
    classes: Sequence[str],
    bins: int,
    closed: bool,
) -> DataFrame:
    scored = score_rows(filter_settled(forecasts, classes), classes)
    return aggregate(
        derive(scored, bin_no=pr.confidence_bin("top_proba", bins, closed=closed)),
        [*by, "bin_no"],
        n="count(*)",
        confidence="avg(top_proba)",
        accuracy="avg(hit)",
    )


def reliability_curve(
    forecasts: DataFrame,
    by: Sequence[str] = (),
    classes: Sequence[str] = CLASSES,
    bins: int = 10,
) -> DataFrame:
    """Compute mean confidence and accuracy for each non-empty bin. The last bin includes 1."""
    return _aggregate_reliability_bins(forecasts, by, classes, bins, closed=True)


def reliability_table(
    forecasts: DataFrame,
    by: Sequence[str] = (),
    classes: Sequence[str] = CLASSES,
    bins: int = ECE_BINS,
) -> DataFrame:
    """Compute reliability bins with labels such as ``0.33-0.40``, excluding a confidence of 1."""
    width = 1 / bins
    bin_labels = [
        literal(f"{i * width:.2f}-{(i + 1) * width:.2f}") for i in range(bins)
    ]
    bin_stats = _aggregate_reliability_bins(
        forecasts, by, classes, bins, closed=False
    ).filter(f"bin_no < {bins}")
    labeled = derive(bin_stats, bin=nth("bin_no", bin_labels))
    return project(labeled, *by, "bin", "n", "confidence", "accuracy")


def compare_variants(
    forecasts: DataFrame,
    variants: Mapping[str, str],
    by: Sequence[str] = (),
    classes: Sequence[str] = CLASSES,
    bins: int = ECE_BINS,
) -> DataFrame:
    """Evaluate models only on the matches for which all of them have a settled forecast.

    ``variants`` maps a display name, such as ``raw`` or ``cal``, to a model name.
    """
    fields = [*by, "y_true", *pr.proba_column_names(classes)]
    settled = filter_settled(
        forecasts.filter(is_in("model_name", variants.values())), classes
    )
    pivot_exprs = {}
    for i, (variant, model) in enumerate(variants.items()):
        forecast = struct(
            variant=literal(variant), **{name: quoted(name) for name in fields}
        )
        pivot_exprs[f"side_{i}"] = (
            f"max(IF(model_name = {literal(model)}, {forecast}, NULL))"
        )
    common_matches = aggregate(settled, [KEY], **pivot_exprs).dropna(
        subset=list(pivot_exprs)
    )
    return evaluate(
        explode_rows(common_matches, [], pivot_exprs), [*by, "variant"], classes, bins
    )


def period_metrics(
    forecasts: DataFrame, by: Sequence[str] = ("model_name",), bins: int = ECE_BINS
) -> DataFrame:
    """Compute daily and weekly metrics, with the latest ``logged_at`` as ``data_cutoff``."""
    settled = once(filter_settled(forecasts), *by, "kickoff_utc", "logged_at", "y_true")
    daily = tally(
        derive(settled, day=utc_date("kickoff_utc")),
        [*by, "day"],
        bins=bins,
        data_cutoff="max(logged_at)",
    )
    grains = [
        struct(grain="'day'", period_start="day"),
        struct(grain="'week'", period_start=start_of_week("day")),
    ]
    group_keys = ["grain", "period_start", *by]
    periods = roll_up_aggregates(
        explode_rows(daily, daily.columns, grains),
        group_keys,
        bins,
        data_cutoff="max(data_cutoff)",
    )
    return project(
        periods, *group_keys, "data_cutoff", "n", **metric_formulas(bins=bins)
    )


def confident_misses(
    forecasts: DataFrame, min_conf: float, by: Sequence[str] = ()
) -> DataFrame:
    """Rank high-confidence errors per group and week, lowest true-class probability first."""
    probs = pr.probabilities()
    misclassified = filter_settled(forecasts).filter(
        f"{pr.largest(probs)} >= {double(min_conf)} AND {pr.argmax(probs)} <> y_true"
    )
    misses = project(
        once(misclassified, *by, "kickoff_utc", "y_true"),
        *dict.fromkeys([KEY, "model_name", *by]),
        week_start=start_of_week("kickoff_utc"),
        y_true_label=pr.class_label("y_true"),
        y_pred_label=pr.class_label(pr.argmax(probs)),
        confidence=pr.largest(probs),
        true_proba=nth("y_true", probs),
    )
    return number_rows(
        misses, [*by, "week_start"], ["true_proba", KEY, "model_name"], "miss_rank"
    )
