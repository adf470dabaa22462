"""Spark ML stages for median imputation and calibrated classification.

These stages can be used in a ``Pipeline`` alongside MLlib stages. Settings are exposed as ``Param``
objects for tuning with ``CrossValidator``, and fitted stages persist with their ``PipelineModel``.
"""

from abc import abstractmethod
from dataclasses import fields, replace
from typing import Any, Self

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasInputCols,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import NumericType

from oddsmith.errors import TrainingError
from oddsmith.functions import probability as pr
from oddsmith.functions.numeric import finite_or_null
from oddsmith.functions.sql import array, double, quoted
from oddsmith.models.base import Classifier, Examples, Learner
from oddsmith.models.boosting import Boosting
from oddsmith.models.cross_calibration import Calibration, fit_calibrated
from oddsmith.models.logistic import Logistic
from oddsmith.models.store import load_model, save_model
from oddsmith.operators.cleaning import exact_medians
from oddsmith.operators.forecasts import clip_normalize
from oddsmith.operators.frames import derive, project
from oddsmith.operators.labels import class_counts
from oddsmith.operators.splits import assign_ordered_folds
from oddsmith.sources.scratch import ScratchSpace, checkpoint


def _make_param(name: str, doc: str, converter: Any) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for persistable stages that accept params as keyword arguments."""

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._setDefault(**self._defaults())
        self.setParams(**params)

    def setParams(self, **params: Any) -> Self:
        """Set parameters by name."""
        return self._set(**params)

    def _defaults(self) -> dict[str, Any]:
        return {}


class MedianImputer(_Stage, Estimator, HasInputCols):
    """Computes the exact median of the finite values in each of ``inputCols`` (0 if none exist).

    MLlib's ``Imputer`` uses an approximate median and treats infinities as valid values.
    """

    def _fit(self, dataset: DataFrame) -> "MedianImputerModel":
        columns = self.getInputCols()
        finite_df = project(
            dataset, **{name: finite_or_null(quoted(name)) for name in columns}
        )
        medians = dict(exact_medians(finite_df, columns).collect())
        return MedianImputerModel(
            inputCols=columns, medians=[medians.get(name, 0.0) for name in columns]
        )


class MedianImputerModel(_Stage, Model, HasInputCols):
    """Replaces null, NaN and infinite values with the column's median."""

    medians = _make_param(
        "medians", "the median of each input column", TypeConverters.toListFloat
    )

    def getMedians(self) -> list[float]:
        """Return the median of each input column."""
        return self.getOrDefault(self.medians)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fill_exprs = {
            name: f"coalesce({finite_or_null(quoted(name))}, {double(median)})"
            for name, median in zip(self.getInputCols(), self.getMedians(), strict=True)
        }
        return derive(dataset, **fill_exprs)


class _CalibrationParams(
    _Stage, HasFeaturesCol, HasLabelCol, HasProbabilityCol, HasPredictionCol
):
    """Params shared by a calibrated estimator and its fitted model."""

    method = _make_param(
        "method", "the kind of map: isotonic or sigmoid", TypeConverters.toString
    )
    numFolds = _make_param(
        "numFolds", "the number of calibration folds", TypeConverters.toInt
    )
    orderCol = _make_param(
        "orderCol",
        "orders each class, before its features do, when it is cut into folds; if it is not set, "
        "a hash of the features does",
        TypeConverters.toString,
    )
    classes = _make_param(
        "classes",
        "the labels to learn, as text and in the order of the probabilities; all if it is not set",
        TypeConverters.toListString,
    )

    def getMethod(self) -> str:
        """Return the calibration method."""
        return self.getOrDefault(self.method)

    def getNumFolds(self) -> int:
        """Return the number of calibration folds."""
        return self.getOrDefault(self.numFolds)

    def getClasses(self) -> list[str]:
        """Return the class labels in probability vector order."""
        return self.getOrDefault(self.classes)

    def _defaults(self) -> dict[str, Any]:
        return {"method": "isotonic", "numFolds": 10, "classes": []}


class _CalibratedEstimator(_CalibrationParams, Estimator):
    """Fits a base model and calibrators per fold, skipping rows with a null or unlisted label."""

    def setMethod(self, value: str) -> Self:
        """Set the calibration method: ``isotonic`` or ``sigmoid``."""
        return self._set(method=value)

    def setNumFolds(self, value: int) -> Self:
        """Set the number of calibration folds."""
        return self._set(numFolds=value)

    @abstractmethod
    def _learner(self) -> Learner:
        """Return the configured base learner."""

    @abstractmethod
    def _blank_model(self) -> "_CalibratedModel":
        """Return an empty instance of this estimator's model class."""

    def _fit(self, dataset: DataFrame) -> "_CalibratedModel":
        calibration = Calibration(self.getMethod(), self.getNumFolds())
        learner = self._learner()
        label_field = dataset.schema[self.getLabelCol()]
        with ScratchSpace(dataset.sparkSession) as scratch:
            examples = self._examples(dataset, scratch)
            calibration.require_examples(min(examples.counts.values()))
            folds_df = assign_ordered_folds(
                examples.rows, ["order", *examples.features], calibration.folds
            )
            classifier = fit_calibrated(
                learner, replace(examples, rows=checkpoint(folds_df)), calibration
            )
        model = self._copyValues(self._blank_model())._resetUid(self.uid)
        model.classifier = classifier
        return model.setParams(
            classes=list(classifier.classes),
            labelType=label_field.dataType.simpleString(),
            featureNames=_get_feature_names(
                dataset, self.getFeaturesCol(), len(classifier.features)
            ),
        )

    def _examples(self, dataset: DataFrame, scratch: ScratchSpace) -> Examples:
        label_col = self.getLabelCol()
        has_order = self.isSet(self.orderCol)
        df = project(
            dataset.withColumn(
                "_vector", vector_to_array(col(quoted(self.getFeaturesCol())))
            ),
            "_vector",
            label=f"string({quoted(label_col)})",
            order=(
                quoted(self.getOrDefault(self.orderCol))
                if has_order
                else "xxhash64(_vector)"
            ),
        )
        label_filter = (
            df.label.isin(self.getClasses())
            if self.getClasses()
            else df.label.isNotNull()
        )
        df = scratch.table(df.filter(label_filter))
        if not (counts := class_counts(df)):
            raise TrainingError("there are no labelled rows")
        is_numeric = isinstance(dataset.schema[label_col].dataType, NumericType)
        classes = self.getClasses() or sorted(counts, key=float if is_numeric else str)
        features = _element_columns(len(df.first()["_vector"]))
        flattened_df = project(df, "label", "order", **features)
        return Examples(
            flattened_df,
            tuple(features),
            {name: counts.get(name, 0) for name in classes},
        )


class _CalibratedModel(_CalibrationParams, Model):
    """Adds the ensemble's mean probabilities, clipped away from 0 and 1, and the prediction."""

    classifier: Classifier | None = None

    featureNames = _make_param(
        "featureNames", "the features in order", TypeConverters.toListString
    )
    labelType = _make_param(
        "labelType", "the SQL type of the labels", TypeConverters.toString
    )

    def getFeatureNames(self) -> list[str]:
        """Return the feature names in vector order."""
        return self.getOrDefault(self.featureNames)

    def write(self) -> "_ModelWriter":
        """Return a writer that saves the params, base models, feature scaling and calibrators."""
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> "_ModelReader":
        """Return a reader for models saved with :meth:`write`."""
        return _ModelReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        classes = self.classifier.classes
        features = _element_columns(len(self.classifier.features))
        class_aliases = [f"_{index}" for index in range(len(classes))]
        proba_cols = pr.proba_column_names(class_aliases)
        proba_exprs = pr.probabilities(class_aliases)
        size_error = (
            f"raise_error('the model needs vectors of {len(features)} features')"
        )
        vector = vector_to_array(col(quoted(self.getFeaturesCol())))
        validated_df = derive(
            dataset.withColumn("_vector", vector),
            _vector=f"IF(size(_vector) = {len(features)}, _vector, {size_error})",
        )
        scored_df = clip_normalize(
            self.classifier.predict(derive(validated_df, **features), proba_cols),
            class_aliases,
        )
        prediction = expr(pr.class_label(pr.argmax(proba_exprs), classes))
        outputs = {
            self.getProbabilityCol(): array_to_vector(expr(array(proba_exprs))),
            self.getPredictionCol(): prediction.cast(self.getOrDefault(self.labelType)),
        }
        return scored_df.withColumns(outputs).drop("_vector", *features, *proba_cols)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        save_model(
            self.sparkSession, f"{path}/classifier.json", self.instance.classifier
        )


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> _CalibratedModel:
        model = super().load(path)
        model.classifier = load_model(self.sparkSession, f"{path}/classifier.json")
        return model


class _LogisticParams(_CalibrationParams):
    c = _make_param(
        "c", "the inverse strength of the L2 penalty", TypeConverters.toFloat
    )

    def _defaults(self) -> dict[str, Any]:
        return super()._defaults() | vars(Logistic())


class CalibratedLogisticModel(_LogisticParams, _CalibratedModel):
    """Model fitted by :class:`CalibratedLogistic`."""


class CalibratedLogistic(_LogisticParams, _CalibratedEstimator):
    """Multinomial logistic regression on standardised features, calibrated by cross-validation."""

    def _learner(self) -> Logistic:
        return Logistic(self.getOrDefault(self.c))

    def _blank_model(self) -> CalibratedLogisticModel:
        return CalibratedLogisticModel()


class _BoostingParams(_CalibrationParams):
    rounds = _make_param("rounds", "the number of trees", TypeConverters.toInt)
    rate = _make_param("rate", "the weight of each tree", TypeConverters.toFloat)
    depth = _make_param("depth", "the depth of each tree", TypeConverters.toInt)
    subsample = _make_param(
        "subsample", "the share of rows for each tree", TypeConverters.toFloat
    )
    seed = _make_param(
        "seed", "the seed by which those rows are drawn", TypeConverters.toInt
    )
    bins = _make_param(
        "bins", "the quantile bins of each feature", TypeConverters.toInt
    )

    def _defaults(self) -> dict[str, Any]:
        return (
            super()._defaults()
            | vars(Boosting())
            | {"method": "sigmoid", "numFolds": 5}
        )


class CalibratedBoostingModel(_BoostingParams, _CalibratedModel):
    """Model fitted by :class:`CalibratedBoosting`."""


class CalibratedBoosting(_BoostingParams, _CalibratedEstimator):
    """Multiclass gradient boosting, calibrated by cross-validation."""

    def _learner(self) -> Boosting:
        return Boosting(
            **{field.name: self.getOrDefault(field.name) for field in fields(Boosting)}
        )

    def _blank_model(self) -> CalibratedBoostingModel:
        return CalibratedBoostingModel()


def _element_columns(size: int) -> dict[str, str]:
    """Return a temporary column name and SQL expression for each element of ``_vector``."""
    return {f"_feature_{index}": f"_vector[{index}]" for index in range(size)}


def _get_feature_names(dataset: DataFrame, vector_col: str, size: int) -> list[str]:
    """Read feature names from the vector column's metadata, falling back to indexed names."""
    attr_groups = (
        dataset.schema[vector_col].metadata.get("ml_attr", {}).get("attrs", {})
    )
    names_by_index = {
        attr["idx"]: attr.get("name")
        for attrs in attr_groups.values()
        for attr in attrs
    }
    return [
        names_by_index.get(index) or f"{vector_col}_{index}" for index in range(size)
    ]
