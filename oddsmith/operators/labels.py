"""Label encoding, class counts and class weights."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from oddsmith.errors import TrainingError
from oddsmith.functions.probability import class_index
from oddsmith.functions.sql import double, lookup, quoted
from oddsmith.functions.text import parse_class_label
from oddsmith.operators.frames import aggregate, derive
from oddsmith.schema import CLASSES, LABEL

MAX_CLASSES = 1000


def filter_labeled(
    df: DataFrame, label_column: str = LABEL, classes: Sequence[str] | None = CLASSES
) -> DataFrame:
    """Parse ``label_column`` into ``label`` and keep the rows with a valid class.

    With ``classes=None``, any non-null string is valid. Returns no rows if the column is missing.
    """
    raw_label = (
        f"string({quoted(label_column) if label_column in df.columns else 'NULL'})"
    )
    label = raw_label if classes is None else parse_class_label(raw_label, classes)
    return derive(df, label=label).filter("label IS NOT NULL")


def class_counts(labeled: DataFrame) -> dict[str, int]:
    """Return the row count for each class, sorted alphabetically by label."""
    counts = (
        aggregate(labeled, ["label"], n="count(*)")
        .orderBy("label")
        .take(MAX_CLASSES + 1)
    )
    if len(counts) > MAX_CLASSES:
        raise TrainingError(f"the label has more than {MAX_CLASSES} values")
    return dict(counts)


def encode_labels(labeled: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Add ``label_index``, the index of each row's label in ``classes``."""
    return derive(labeled, label_index=class_index("label", classes))


def balanced_weights(counts: Mapping[str, int]) -> dict[str, float]:
    """Compute per-class sample weights that give every class the same total weight."""
    return {
        label: sum(counts.values()) / (len(counts) * n) for label, n in counts.items()
    }


def attach_class_weights(
    labeled: DataFrame, counts: Mapping[str, int] | None = None
) -> DataFrame:
    """Add ``label_index``, ``class_count`` and the balanced ``class_weight``."""
    counts = class_counts(labeled) if counts is None else counts
    count_literals = {label: f"{n}L" for label, n in counts.items()}
    weight_literals = {
        label: double(weight) for label, weight in balanced_weights(counts).items()
    }
    return derive(
        encode_labels(labeled, list(counts)),
        class_count=f"bigint({lookup('label', count_literals)})",
        class_weight=f"double({lookup('label', weight_literals)})",
    )
