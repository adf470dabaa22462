"""Fit, save and apply the Spark ML pipeline that maps raw features to calibrated probabilities."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from oddsmith.errors import MissingInputError
from oddsmith.functions.probability import proba_column_names
from oddsmith.functions.sql import literal
from oddsmith.functions.text import parse_class_label
from oddsmith.functions.times import parse_timestamp
from oddsmith.models.cross_calibration import Calibration
from oddsmith.models.stages import CalibratedLogistic, MedianImputer
from oddsmith.operators.frames import derive
from oddsmith.operators.labels import filter_labeled
from oddsmith.schema import CLASSES, KEY, LABEL, PRE_MATCH_MEASURE_COLUMNS
from oddsmith.sources.filesystem import path_exists, replacing
from oddsmith.sources.parquet import read_parquet
from oddsmith.sources.workspace import Workspace

MODEL_CHAIN = "model_chain"


def build_outcome_pipeline(
    feature_cols: Sequence[str] = PRE_MATCH_MEASURE_COLUMNS,
    calibration: Calibration = Calibration("isotonic", 10),
) -> Pipeline:
    """Build a pipeline of median imputation, vector assembly and calibrated logistic regression."""
    classifier = CalibratedLogistic(
        method=calibration.method,
        numFolds=calibration.folds,
        classes=list(CLASSES),
        orderCol=KEY,
    )
    assembler = VectorAssembler(
        inputCols=list(feature_cols), outputCol=classifier.getFeaturesCol()
    )
    return Pipeline(
        stages=[MedianImputer(inputCols=list(feature_cols)), assembler, classifier]
    )


def is_training_row(training_end: datetime) -> str:
    """Check that a row has a valid label and a valid date before ``training_end``; never null."""
    is_before_cutoff = (
        f"{parse_timestamp('fixture_date_utc')} < {literal(training_end)}"
    )
    return f"coalesce({is_before_cutoff} AND {parse_class_label(LABEL, CLASSES)} IS NOT NULL, false)"


def fit_model_pipeline(
    workspace: Workspace,
    training_end: datetime = datetime.max,
    calibration: Calibration = Calibration("isotonic", 10),
    feature_cols: Sequence[str] = PRE_MATCH_MEASURE_COLUMNS,
) -> None:
    """Fit the pipeline on labeled matches before ``training_end`` and save the fitted model."""
    spark = workspace.spark
    required_cols = [KEY, LABEL, "fixture_date_utc", *feature_cols]
    features_df = read_parquet(spark, workspace.features, require=required_cols)
    train_df = filter_labeled(features_df.filter(is_training_row(training_end)))
    model = build_outcome_pipeline(feature_cols, calibration).fit(
        train_df.select(KEY, "label", *feature_cols)
    )
    with replacing(spark, workspace.model_folder(MODEL_CHAIN)) as output_path:
        model.save(output_path)


def score_with_model_pipeline(workspace: Workspace) -> DataFrame:
    """Load the saved pipeline model and return the feature table with class probabilities."""
    spark = workspace.spark
    path = workspace.model_folder(MODEL_CHAIN)
    if not path_exists(spark, path):
        raise MissingInputError(f"there is no model at {path}")
    model = PipelineModel.load(path)
    classifier = model.stages[-1]
    features_df = read_parquet(
        spark, workspace.features, require=classifier.getFeatureNames()
    )
    scored_df = model.transform(features_df).withColumn(
        "_p", vector_to_array(classifier.getProbabilityCol())
    )
    proba_exprs = {
        name: f"_p[{i}]"
        for i, name in enumerate(proba_column_names(classifier.getClasses()))
    }
    return derive(scored_df, **proba_exprs).select(*features_df.columns, *proba_exprs)
