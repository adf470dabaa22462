"""Forecast operators: filtering, labelling, normalization and ensembling.

A forecast is *usable* if all its probabilities lie within [0, 1], and *settled* if in addition
``y_true`` is a valid class index.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from oddsmith.errors import MissingInputError
from oddsmith.functions import probability as pr
from oddsmith.functions.numeric import clip, is_finite
from oddsmith.functions.sql import all_of, double, lookup, is_in, quoted, total
from oddsmith.operators.fixtures import get_match_results
from oddsmith.operators.frames import aggregate, derive, project
from oddsmith.schema import CLASSES, KEY

FORECAST_KEY = (KEY, "model_name")


def usable(forecasts: DataFrame, classes: Sequence[str] = CLASSES) -> DataFrame:
    """Keep forecasts whose probabilities all lie within [0, 1]."""
    return forecasts.filter(pr.are_valid_probabilities(pr.probabilities(classes)))


def filter_settled(forecasts: DataFrame, classes: Sequence[str] = CLASSES) -> DataFrame:
    """Keep usable forecasts whose ``y_true`` is a valid class index."""
    return usable(forecasts, classes).filter(pr.is_class_index("y_true", len(classes)))


def once(
    forecasts: DataFrame, *extra_columns: str, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Select the forecast key, ``extra_columns`` and probabilities, then deduplicate.

    Rows for the same match and model are exact duplicates, so map-side aggregation collapses them
    before the shuffle.
    """
    columns = dict.fromkeys(
        [*FORECAST_KEY, *extra_columns, *pr.proba_column_names(classes)]
    )
    return project(forecasts, *columns).distinct()


def predicted_index(classes: Sequence[str] = CLASSES) -> str:
    """Return SQL for the index of the most probable class, null unless the forecast is usable."""
    probs = pr.probabilities(classes)
    return f"IF({pr.are_valid_probabilities(probs)}, {pr.argmax(probs)}, NULL)"


def infer_classes(predictions: DataFrame) -> list[str]:
    """Infer the class labels from the probability column names, in column order."""
    names = [name for name in predictions.columns if name.startswith("proba_")]
    return [name.removeprefix("proba_").upper() for name in names]


def ensure_labels(
    predictions: DataFrame, classes: Sequence[str] | None = None
) -> DataFrame:
    """Add the ``y_true_label`` and ``y_pred_label`` columns if they are missing.

    The predicted label comes from ``y_pred`` if that column exists, otherwise from the
    probabilities. An out-of-range index yields a null label.
    """
    classes = classes or infer_classes(predictions)
    columns = predictions.columns
    if not classes:
        raise MissingInputError("the predictions have no probability columns")
    labels = {}
    if "y_true_label" not in columns:
        if "y_true" not in columns:
            raise MissingInputError(
                "the predictions have neither y_true nor y_true_label"
            )
        labels["y_true_label"] = pr.class_label("y_true", classes)
    if "y_pred_label" not in columns:
        index = "y_pred" if "y_pred" in columns else predicted_index(classes)
        labels["y_pred_label"] = pr.class_label(index, classes)
    return derive(predictions, **labels)


def prediction_table(forecasts: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Left-join usable forecasts to match results and flag whether the logged outcome agrees."""
    logged = once(usable(forecasts), "y_true").withColumnRenamed("y_true", "logged")
    actual = pr.class_index("result")
    predicted = pr.argmax(pr.probabilities())
    return project(
        logged.join(get_match_results(fixtures), KEY, "left"),
        *FORECAST_KEY,
        y_true=actual,
        y_pred=predicted,
        y_true_label="result",
        y_pred_label=pr.class_label(predicted),
        **{name: name for name in pr.proba_column_names()},
        agrees_with_log=f"{actual} = logged",
    )


def normalize(
    df: DataFrame, classes: Sequence[str] = CLASSES, prefix: str = "proba"
) -> DataFrame:
    """Divide each row's probabilities by their sum, using a uniform distribution if it is 0."""
    names = pr.proba_column_names(classes, prefix)
    uniform = double(1 / len(classes))
    normalized = {
        name: f"IF(_sum = 0, {uniform}, {quoted(name)} / _sum)" for name in names
    }
    return derive(derive(df, _sum=total(map(quoted, names))), **normalized).drop("_sum")


def clip_normalize(
    df: DataFrame, classes: Sequence[str] = CLASSES, epsilon: float = 1e-6
) -> DataFrame:
    """Clip probabilities to ``[epsilon, 1 - epsilon]``, then normalize them to sum to 1."""
    clipped = {
        name: clip(quoted(name), epsilon, 1 - epsilon)
        for name in pr.proba_column_names(classes)
    }
    return normalize(derive(df, **clipped), classes)


def normalize_forecasts(
    forecasts: DataFrame, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Clip and normalize probabilities, then add the predicted label, confidence and top-2 margin.

    Clipping avoids ``log(0)``. The input probabilities are used if all are finite, falling back to
    the softmax of ``raw_scores``. ``origin`` records which was used, or ``none``.
    """
    names = pr.proba_column_names(classes)
    probs = pr.probabilities(classes)
    scores = [f"get(raw_scores, {index})" for index in range(len(classes))]
    with_origin = derive(
        forecasts,
        origin=f"""CASE
            WHEN {all_of(map(is_finite, probs))} THEN 'probabilities'
            WHEN size(raw_scores) = {len(classes)} AND {all_of(map(is_finite, scores))}
                THEN 'scores'
            ELSE 'none'
        END""",
    )
    prob_exprs = [
        lookup("origin", {"probabilities": input_prob, "scores": softmax_prob})
        for input_prob, softmax_prob in zip(probs, pr.softmax(scores))
    ]
    with_probs = derive(with_origin, **dict(zip(names, prob_exprs)))
    return derive(
        clip_normalize(with_probs, classes),
        y_pred_label=pr.class_label(pr.argmax(probs), classes),
        confidence=pr.largest(probs),
        top_gap=pr.top_gap(probs),
    )


def weighted_ensemble(
    forecasts: DataFrame, weights: Mapping[str, float], classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Compute the weighted mean of usable forecasts per match over the models in ``weights``."""
    if not weights or min(weights.values()) <= 0:
        raise ValueError("an ensemble needs members, each with a positive weight")
    members = once(
        usable(forecasts.filter(is_in("model_name", weights)), classes), classes=classes
    )
    weight = lookup(
        "model_name", {name: double(value) for name, value in weights.items()}
    )
    weighted_means = {
        name: f"IF(count(*) = 1, max({p}), sum({weight} * {p}) / sum({weight}))"
        for name, p in zip(pr.proba_column_names(classes), pr.probabilities(classes))
    }
    return aggregate(members, [KEY], n_members="int(count(*))", **weighted_means)
