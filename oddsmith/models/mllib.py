"""Calibration and cross-validation for probabilistic MLlib classifiers."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import ProbabilisticClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from oddsmith.errors import TrainingError
from oddsmith.functions.probability import class_index, proba_column_names
from oddsmith.models.base import Examples
from oddsmith.models.blocks import choose_partition_count
from oddsmith.models.calibration import fit_calibration
from oddsmith.models.cross_calibration import Calibration, average_members
from oddsmith.operators.frames import aggregate, derive, project, union_all
from oddsmith.operators.splits import assign_ordered_folds
from oddsmith.schema import CLASSES, KEY
from oddsmith.session import run_concurrently
from oddsmith.settings import require_range
from oddsmith.sources.documents import read_json_document, write_json_document
from oddsmith.sources.filesystem import replacing
from oddsmith.sources.scratch import checkpoint, materialize

_COLUMNS = {
    "featuresCol": "_features",
    "labelCol": "y_true",
    "probabilityCol": "_probability",
    "rawPredictionCol": "_raw",
    "predictionCol": "_prediction",
}
# Each running fit caches its own copy of the data, so too many concurrent fits cause eviction.
_TRAINING_ROWS_PER_CORE = 500_000


def _get_fit_parallelism(spark: SparkSession, n_rows: int, min_parallelism: int) -> int:
    """Return how many fits of ``n_rows`` rows each should run concurrently."""
    row_budget = _TRAINING_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    return min(max(row_budget // n_rows, min_parallelism), 8)


def _build_stages(
    classifier: ProbabilisticClassifier, features: Sequence[str]
) -> tuple[VectorAssembler, ProbabilisticClassifier]:
    estimator = classifier.copy(
        {classifier.getParam(param): name for param, name in _COLUMNS.items()}
    )
    return VectorAssembler(inputCols=list(features), outputCol="_features"), estimator


def fit_pipeline(
    classifier: ProbabilisticClassifier, examples: Examples, where: str = "true"
) -> PipelineModel:
    """Fit a classifier on the examples matching ``where``, overriding only its column params."""
    train_df = derive(
        examples.rows.filter(where), y_true=class_index("label", examples.classes)
    )
    return Pipeline(stages=list(_build_stages(classifier, examples.features))).fit(
        train_df
    )


def with_probabilities(
    model: Transformer, df: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Add a fitted pipeline's class probabilities as the columns in ``names``."""
    scored_df = model.transform(df).withColumn(
        "_probability", vector_to_array("_probability")
    )
    proba_exprs = {name: f"_probability[{index}]" for index, name in enumerate(names)}
    return project(
        scored_df,
        *(name for name in df.columns if name not in proba_exprs),
        **proba_exprs,
    )


@dataclass(frozen=True)
class CalibratedPipelines:
    """An ensemble of one fitted pipeline per fold, with calibrators by ``member`` and class."""

    features: tuple[str, ...]
    classes: tuple[str, ...]
    method: str
    members: tuple[PipelineModel, ...]
    maps: DataFrame

    @classmethod
    def fit(
        cls,
        classifier: ProbabilisticClassifier,
        examples: Examples,
        calibration: Calibration,
    ) -> Self:
        """For each ``fold``, train on the other folds and calibrate on the held-out fold.

        Each fit reads its data several times, so feature vectors are assembled once and cached.
        """
        spark = examples.rows.sparkSession
        classes = examples.classes
        assembler, estimator = _build_stages(classifier, examples.features)
        # Keep feature columns that are referenced by a param, such as the weight column.
        unused_cols = set(examples.features) - set(
            map(str, estimator.extractParamMap().values())
        )
        assembled_df = derive(
            assembler.transform(examples.rows), y_true=class_index("label", classes)
        )
        # Providing the class count as metadata saves the classifier a pass over the data.
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(classes)}}
        assembled_df = (
            assembled_df.drop(*unused_cols)
            .withMetadata("y_true", label_metadata)
            .persist()
        )
        try:
            train_dfs = (
                assembled_df.filter(f"fold <> {fold}")
                for fold in range(calibration.folds)
            )
            fit_jobs = (
                partial(estimator.copy().fit, train_df) for train_df in train_dfs
            )
            models = run_concurrently(
                spark, *fit_jobs, at_once=_get_fit_parallelism(spark, examples.n, 2)
            )
            holdout_df = union_all(
                with_probabilities(
                    model,
                    assembled_df.filter(f"fold = {fold}"),
                    proba_column_names(classes),
                )
                for fold, model in enumerate(models)
            )
            labeled_df = project(
                holdout_df, *proba_column_names(classes), "y_true", member="fold"
            )
            calibrators_df = checkpoint(
                fit_calibration(labeled_df, calibration.method, ["member"], classes)
            )
        finally:
            assembled_df.unpersist()
        members = tuple(PipelineModel([assembler.copy(), model]) for model in models)
        return cls(
            examples.features, classes, calibration.method, members, calibrators_df
        )

    def predict(self, df: DataFrame, names: Sequence[str]) -> DataFrame:
        """Add the ensemble's mean calibrated probabilities as the columns in ``names``."""
        scorers = dict(
            enumerate(partial(with_probabilities, member) for member in self.members)
        )
        return average_members(df, names, scorers, self.maps, self.method, self.classes)

    def save(self, path: str) -> None:
        """Save the model as a directory, overwriting anything at ``path``."""
        spark = self.maps.sparkSession
        metadata = {
            "features": self.features,
            "classes": self.classes,
            "method": self.method,
        }
        with replacing(spark, path) as output_dir:
            write_json_document(spark, f"{output_dir}/model.json", metadata)
            self.maps.write.parquet(f"{output_dir}/maps")
            PipelineModel(list(self.members)).save(f"{output_dir}/members")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model from ``path``."""
        metadata = read_json_document(spark, f"{path}/model.json")
        return cls(
            tuple(metadata["features"]),
            tuple(metadata["classes"]),
            metadata["method"],
            tuple(PipelineModel.load(f"{path}/members").stages),
            spark.read.parquet(f"{path}/maps"),
        )


def cross_validate(
    classifier: ProbabilisticClassifier,
    examples: Examples,
    folds: int = 5,
    calibration: Calibration | None = None,
    classes: Sequence[str] = CLASSES,
) -> DataFrame:
    """Return the examples with their ``fold`` and out-of-fold predicted probabilities.

    The fold is the key modulo ``folds``, or 0 for a null key, so all rows of a match share a fold.
    Calibration is nested: each training set is split into inner folds. An error is raised if a
    training set has too few examples of any of the ``classes``.

    Randomized learners sample by row position, so each training set is partitioned and sorted by
    its own content only. Nothing in a held-out fold, including its labels, can affect its model.
    """
    require_range("folds", folds, 2, 20)
    folds_df = derive(examples.rows, fold=f"int(coalesce(pmod({KEY}, {folds}), 0))")
    label_counts = aggregate(folds_df, ["fold", "label"], n="count(*)").collect()
    train_counts = {
        fold: {
            c: sum(row.n for row in label_counts if row.label == c and row.fold != fold)
            for c in classes
        }
        for fold in {count_row.fold for count_row in label_counts}
    }
    min_class_count = min(
        (n for counts in train_counts.values() for n in counts.values()), default=0
    )
    if not min_class_count:
        raise TrainingError("the training examples of a fold lack a class")
    if calibration:
        calibration.require_examples(min_class_count)

    def predict_fold(fold: int) -> DataFrame:
        train_df = folds_df.filter(f"fold <> {fold}").drop("fold")
        holdout_df = folds_df.filter(f"fold = {fold}")
        order_cols = [KEY, *examples.features]
        inner_folds = calibration.folds if calibration else 1
        inner_folds_df = assign_ordered_folds(train_df, order_cols, inner_folds)
        partitioned_df = inner_folds_df.repartition(
            choose_partition_count(inner_folds_df, sum(train_counts[fold].values())),
            "class_rank",
        )
        sorted_df = checkpoint(
            partitioned_df.sortWithinPartitions("class_rank", "label")
        )
        train_examples = replace(examples, rows=sorted_df, counts=train_counts[fold])
        if calibration:
            predict = CalibratedPipelines.fit(
                classifier, train_examples, calibration
            ).predict
        else:
            predict = partial(
                with_probabilities, fit_pipeline(classifier, train_examples)
            )
        return materialize(predict(holdout_df, proba_column_names(classes)))

    spark = folds_df.sparkSession
    fits_per_fold = calibration.folds if calibration else 1
    parallelism = _get_fit_parallelism(spark, examples.n * fits_per_fold, 1)
    fold_jobs = (partial(predict_fold, fold) for fold in train_counts)
    return union_all(run_concurrently(spark, *fold_jobs, at_once=parallelism))
