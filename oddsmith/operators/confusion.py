"""Classification metrics for predicted labels, derived from a single confusion matrix."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from oddsmith.functions.probability import proba_column_names
from oddsmith.functions.sql import literal, struct, total
from oddsmith.operators.forecasts import predicted_index, filter_settled
from oddsmith.operators.frames import aggregate, derive, explode_rows
from oddsmith.schema import CLASSES


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


@dataclass(frozen=True)
class ConfusionMatrix:
    """Builds SQL expressions for counts of true vs. predicted class indexes and derived metrics.

    All classes are included, even those that never occur, and 0/0 evaluates to 0.
    """

    chosen: str
    n_classes: int = len(CLASSES)
    truth: str = "y_true"

    @property
    def _indexes(self) -> range:
        return range(self.n_classes)

    def cell(self, actual: int, predicted: int) -> str:
        """Return the column name for one matrix cell."""
        return f"{self.chosen}_{actual}_{predicted}"

    def cells(self) -> dict[str, str]:
        """Return the aggregate expression for each cell, in row-major order."""
        return {
            self.cell(
                actual, predicted
            ): f"count_if({self.truth} = {actual} AND {self.chosen} = {predicted})"
            for actual in self._indexes
            for predicted in self._indexes
        }

    def n(self) -> str:
        """Return SQL for the total number of predictions."""
        return total(self.cells())

    def support(self, index: int) -> str:
        """Return SQL for the number of actual occurrences of a class."""
        return total(self.cell(index, predicted) for predicted in self._indexes)

    def times_chosen(self, index: int) -> str:
        """Return SQL for the number of times a class was predicted."""
        return total(self.cell(actual, index) for actual in self._indexes)

    def precision(self, index: int) -> str:
        """Return SQL for a class's precision: true positives over predicted positives."""
        return _safe_divide(self.cell(index, index), self.times_chosen(index))

    def recall(self, index: int) -> str:
        """Return SQL for a class's recall: true positives over actual positives."""
        return _safe_divide(self.cell(index, index), self.support(index))

    def f1(self, index: int) -> str:
        """Return SQL for a class's F1 score: the harmonic mean of precision and recall."""
        denominator = total([self.times_chosen(index), self.support(index)])
        return _safe_divide(f"2 * {self.cell(index, index)}", denominator)

    def accuracy(self) -> str:
        """Return SQL for the fraction of correct predictions."""
        return _safe_divide(
            total(self.cell(index, index) for index in self._indexes), self.n()
        )

    def macro_f1(self) -> str:
        """Return SQL for the unweighted mean of the per-class F1 scores."""
        return f"({total(map(self.f1, self._indexes))} / {self.n_classes})"


def with_predictions(
    forecasts: DataFrame, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Filter to settled forecasts and add ``y_pred``, the index of the most probable class."""
    return derive(filter_settled(forecasts, classes), y_pred=predicted_index(classes))


def confusion_matrix(
    predictions: DataFrame,
    by: Sequence[str] = (),
    prediction_col: str = "y_pred",
    classes: Sequence[str] = CLASSES,
) -> DataFrame:
    """Count predictions of each class by group and true class, including zero counts."""
    matrix = ConfusionMatrix(prediction_col, len(classes))
    columns = list(enumerate(proba_column_names(classes, prefix="pred")))
    row_structs = (
        struct(
            true_label=literal(label),
            **{name: matrix.cell(actual, i) for i, name in columns},
        )
        for actual, label in enumerate(classes)
    )
    return explode_rows(aggregate(predictions, by, **matrix.cells()), by, row_structs)


def classification_report(
    predictions: DataFrame,
    by: Sequence[str] = (),
    prediction_col: str = "y_pred",
    classes: Sequence[str] = CLASSES,
) -> DataFrame:
    """Return per-class precision, recall, F1 and support, accuracy and macro/weighted averages."""
    matrix = ConfusionMatrix(prediction_col, len(classes))
    indexes = range(len(classes))
    metrics = {"precision": matrix.precision, "recall": matrix.recall, "f1": matrix.f1}
    metrics_df = derive(
        aggregate(predictions, by, **matrix.cells()),
        n=matrix.n(),
        accuracy=matrix.accuracy(),
        **{f"support_{i}": matrix.support(i) for i in indexes},
        **{
            f"{name}_{i}": metric(i)
            for name, metric in metrics.items()
            for i in indexes
        },
    )

    def build_row(label: str, values: Sequence[str], support: str) -> str:
        return struct(
            line=literal(label), **dict(zip(metrics, values)), support=support
        )

    macro_avgs = [
        f"{total(f'{name}_{i}' for i in indexes)} / {len(classes)}" for name in metrics
    ]
    weighted_avgs = [
        _safe_divide(total(f"{name}_{i} * support_{i}" for i in indexes), "n")
        for name in metrics
    ]
    row_structs = [
        *(
            build_row(classes[i], [f"{name}_{i}" for name in metrics], f"support_{i}")
            for i in indexes
        ),
        build_row("accuracy", ["double(NULL)", "double(NULL)", "accuracy"], "n"),
        build_row("macro avg", macro_avgs, "n"),
        build_row("weighted avg", weighted_avgs, "n"),
    ]
    return explode_rows(metrics_df, by, row_structs)
