"""Row-wise SQL expressions for class probabilities.

``probs`` is a sequence of expressions, one per class. Operations are unrolled over the classes
instead of using arrays so they remain eligible for Spark code generation.
"""

import sys
from collections.abc import Sequence
from itertools import combinations

from oddsmith.functions.numeric import clip
from oddsmith.functions.sql import all_of, double, literal, lookup, nth, quoted, total
from oddsmith.schema import CLASSES
from oddsmith.settings import require_range

EPSILON = sys.float_info.epsilon


def proba_column_names(
    classes: Sequence[str] = CLASSES, prefix: str = "proba"
) -> list[str]:
    """Return the probability column names: ``proba_a``, ``proba_d``, ``proba_h`` by default."""
    return [f"{prefix}_{label.lower()}" for label in classes]


def probabilities(classes: Sequence[str] = CLASSES, prefix: str = "proba") -> list[str]:
    """Return the probability columns as quoted SQL identifiers."""
    return [quoted(name) for name in proba_column_names(classes, prefix)]


def are_valid_probabilities(probs: Sequence[str]) -> str:
    """Check that every probability is in [0, 1]. They need not sum to 1."""
    return all_of(f"{prob} >= 0 AND {prob} <= 1" for prob in probs)


def is_class_index(index: str, n_classes: int) -> str:
    """Check that ``index`` is a valid class index."""
    return f"({index} >= 0 AND {index} < {n_classes})"


def largest(values: Sequence[str]) -> str:
    """Return the row-wise maximum, which for probabilities is the prediction confidence."""
    return f"greatest({', '.join(values)})" if len(values) > 1 else values[0]


def argmax(values: Sequence[str]) -> str:
    """Return the index of the maximum value, using the first index on a tie."""
    cases = " ".join(f"WHEN {value} THEN {index}" for index, value in enumerate(values))
    return f"(CASE {largest(values)} {cases} END)"


def top_gap(values: Sequence[str]) -> str:
    """Return the difference between the two largest values, or 0 on a tie."""
    second_largest = largest([f"least({a}, {b})" for a, b in combinations(values, 2)])
    return f"({largest(values)} - {second_largest})"


def class_label(index: str, classes: Sequence[str] = CLASSES) -> str:
    """Map a class index to its label, or null if out of range."""
    return nth(index, [literal(label) for label in classes])


def class_index(label: str, classes: Sequence[str] = CLASSES) -> str:
    """Map a class label to its index, or null if the label is unknown."""
    return f"int({lookup(label, {name: str(index) for index, name in enumerate(classes)})})"


def one_hot(index: str, n_classes: int) -> list[str]:
    """One-hot encode a class index as one double expression per class."""
    return [f"double({index} = {position})" for position in range(n_classes)]


def softmax(logits: Sequence[str]) -> list[str]:
    """Convert logits to probabilities, subtracting the maximum first to avoid overflow."""
    weights = [f"exp({logit} - {largest(logits)})" for logit in logits]
    return [f"({weight} / {total(weights)})" for weight in weights]


def log_loss(probs: Sequence[str], y_true: str) -> str:
    """Return the negative log probability of the true class, clipped to keep the loss finite."""
    return f"(-ln({clip(nth(y_true, probs), EPSILON, 1 - EPSILON)}))"


def squared_error(probs: Sequence[str], y_true: str) -> str:
    """Return the Brier score of one prediction, summed over the classes."""
    errors = [
        f"({prob} - {target})"
        for prob, target in zip(probs, one_hot(y_true, len(probs)))
    ]
    return total(f"{error} * {error}" for error in errors)


def confidence_bin(confidence: str, n_bins: int, *, closed: bool) -> str:
    """Return the equal-width bin index for a confidence value.

    Bin ``i`` starts at the double ``i * (1 / n_bins)``, so the result can differ from
    ``floor(confidence * n_bins)``: with ten bins, 0.3 falls just below the bin edge. A confidence
    of 1 maps to the last bin if ``closed`` is true, otherwise to the overflow index ``n_bins``.
    """
    require_range("bins", n_bins, 2, 100)
    nearest_edge = f"int({confidence} * {n_bins} + 0.5D)"
    is_below_edge = f"int({confidence} < {nearest_edge} * {double(1 / n_bins)})"
    return f"""CASE
        WHEN {confidence} >= 1 THEN {n_bins - 1 if closed else n_bins}
        WHEN {confidence} >= 0 THEN least({nearest_edge} - {is_below_edge}, {n_bins - 1})
    END"""
