"""Training datasets, classifier interfaces and batch inference helpers."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from oddsmith.errors import TrainingError
from oddsmith.functions.probability import class_index, proba_column_names
from oddsmith.functions.sql import array, quoted
from oddsmith.models.blocks import (
    Blocks,
    Selector,
    every_row,
    choose_partition_count,
    isin_selector,
    to_arrow,
    to_numpy,
)
from oddsmith.operators.frames import derive, project
from oddsmith.operators.labels import attach_class_weights, class_counts
from oddsmith.operators.profiling import select_usable_features
from oddsmith.operators.splits import stratified_split
from oddsmith.schema import KEY
from oddsmith.session import run_concurrently
from oddsmith.settings import SEED
from oddsmith.sources.scratch import checkpoint

# The training folds for a single fit; None means all rows.
Folds = Collection[int] | None


def feature_array(features: Sequence[str]) -> str:
    """Return a SQL expression that assembles the feature columns into an array of doubles."""
    return f"CAST({array(f'double({quoted(name)})' for name in features)} AS array<double>)"


@dataclass(frozen=True)
class Examples:
    """A dataset with ``label`` and feature columns, plus optional ``fold`` and ``class_weight``."""

    rows: DataFrame
    features: tuple[str, ...]
    counts: Mapping[str, int]

    @classmethod
    def of(
        cls, labeled: DataFrame, features: Sequence[str], keep: Sequence[str] = (KEY,)
    ) -> "Examples":
        """Create examples with exactly the given features, checkpointed for reuse across passes."""
        rows = checkpoint(project(labeled, *keep, "label", *features))
        return cls(rows, tuple(features), class_counts(rows))

    @classmethod
    def screened(
        cls, labeled: DataFrame, candidates: Sequence[str], keep: Sequence[str] = (KEY,)
    ) -> "Examples":
        """Create examples using the candidate features that are always finite and not constant."""
        rows = checkpoint(project(labeled, *keep, "label", *candidates))
        features, counts = run_concurrently(
            rows.sparkSession,
            lambda: select_usable_features(rows, candidates),
            lambda: class_counts(rows),
        )
        return cls(rows, tuple(features), counts)

    @property
    def classes(self) -> tuple[str, ...]:
        """The distinct class labels, in alphabetical order."""
        return tuple(self.counts)

    @property
    def n(self) -> int:
        """The number of examples."""
        return sum(self.counts.values())

    def require_trainable(self) -> None:
        """Raise ``TrainingError`` if there are no features or fewer than two classes."""
        if not self.features:
            raise TrainingError("no column is usable as a feature")
        if len(self.classes) < 2:
            raise TrainingError("the examples hold fewer than two classes")

    def balanced(self) -> "Examples":
        """Return a copy weighted so that every class has the same total weight."""
        weighted = attach_class_weights(self.rows, self.counts)
        return replace(self, rows=weighted.drop("label_index", "class_count"))

    def split(
        self, test_fraction: float, n_folds: int, seed: int = SEED
    ) -> tuple[DataFrame, "Examples"]:
        """Return all rows with a stratified ``split`` and ``fold``, and the training examples."""
        n_partitions = choose_partition_count(self.rows, self.n)
        rows = checkpoint(
            stratified_split(
                self.rows, None, test_fraction, n_folds, seed, n_partitions
            )
        )
        train_rows = rows.filter("split = 'train'")
        return rows, replace(self, rows=train_rows, counts=class_counts(train_rows))

    def weight(self) -> str:
        """Return the SQL expression for a row's sample weight."""
        return "class_weight" if "class_weight" in self.rows.columns else "1D"

    def blocks(self, block_rows: int = 1, /, **extra_cols: str) -> Blocks:
        """Build blocks of ``x``, class index ``y``, ``weight``, ``fold`` and any extra columns."""
        projected = project(
            self.rows,
            x=feature_array(self.features),
            y=class_index("label", self.classes),
            weight=self.weight(),
            fold="fold" if "fold" in self.rows.columns else "0",
            **extra_cols,
        )
        return Blocks(projected, self.n, block_rows)


def fold_selectors(subsets: Sequence[Folds]) -> list[Selector]:
    """Return a row selector for each set of folds."""
    return [
        every_row if folds is None else isin_selector("fold", folds)
        for folds in subsets
    ]


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class Classifier:
    """Base class for fitted classifiers. Input matrices have a column for each of ``features``."""

    features: tuple[str, ...]
    classes: tuple[str, ...]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Return unnormalized log scores (logits) with shape ``(n_rows, n_classes)``."""
        raise NotImplementedError

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Return class probabilities with shape ``(n_rows, n_classes)``."""
        return softmax(self.scores(x))

    def predict(self, df: DataFrame, output_cols: Sequence[str]) -> DataFrame:
        """Add class probabilities as ``output_cols`` to a DataFrame containing the features."""
        return apply_in_batches(
            df, self.probabilities, [feature_array(self.features)], output_cols
        )


class Learner(Protocol):
    """Interface for estimators that fit classifiers."""

    def fit_folds(
        self, examples: Examples, subsets: Sequence[Folds]
    ) -> list[Classifier]:
        """Fit one classifier per set of folds, sharing passes over the data."""


def apply_in_batches(
    df: DataFrame,
    func: Callable[..., np.ndarray],
    input_exprs: Sequence[str],
    output_cols: Sequence[str],
) -> DataFrame:
    """Apply ``func`` to Arrow batches of ``input_exprs`` and add the results as ``output_cols``."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        return to_arrow(func(*map(to_numpy, columns)))

    computed = arrow_udf(process_batch, "array<double>")(*map(expr, input_exprs))
    columns = {
        name: f"_computed[{position}]" for position, name in enumerate(output_cols)
    }
    return derive(df.withColumn("_computed", computed), **columns).drop("_computed")


def with_all_classes(
    df: DataFrame, classes: Sequence[str], prefix: str = "proba"
) -> DataFrame:
    """Add a zero-filled probability column for each class that is missing one."""
    missing_cols = [
        name for name in proba_column_names(classes, prefix) if name not in df.columns
    ]
    return derive(df, **dict.fromkeys(missing_cols, "0D"))


def predict_proba(
    model: Classifier, df: DataFrame, prefix: str = "proba", classes: Sequence[str] = ()
) -> DataFrame:
    """Add the model's probability columns, with zeros for any ``classes`` unseen in training."""
    return with_all_classes(
        model.predict(df, proba_column_names(model.classes, prefix)), classes, prefix
    )
