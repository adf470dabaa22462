"""Tests for the Spark ML stages: pipeline integration, hyperparameter tuning and persistence."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

from oddsmith.errors import TrainingError
from oddsmith.functions.probability import proba_column_names
from oddsmith.jobs import chain
from oddsmith.models.stages import CalibratedBoosting, CalibratedLogistic, MedianImputer
from tests.brute_force import noisy


def build_indexed_pipeline(*stages) -> Pipeline:
    indexer = StringIndexer(
        inputCol="label", outputCol="y", stringOrderType="alphabetAsc"
    )
    assembler = VectorAssembler(inputCols=["a", "b"], outputCol="features")
    return Pipeline(stages=[indexer, assembler, *stages])


def test_pipeline_and_model_save_load_round_trip(spark, tmp_path):
    df = spark.createDataFrame(noisy(120))
    stage = CalibratedBoosting(labelCol="y", rounds=3)
    build_indexed_pipeline(stage.setMethod("isotonic").setNumFolds(2)).save(
        str(tmp_path / "plan")
    )
    fitted = Pipeline.load(str(tmp_path / "plan")).fit(df)
    fitted.save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))

    expected, actual = (
        m.transform(df).orderBy("match_id").collect() for m in (fitted, loaded)
    )
    assert expected == actual and list(expected[0].asDict())[-2:] == [
        "probability",
        "prediction",
    ]
    assert all(row.prediction == row.probability.toArray().argmax() for row in actual)
    model = loaded.stages[-1]
    assert (model.getMethod(), model.getOrDefault("rounds")) == ("isotonic", 3)
    assert [member.settings.rounds for member in model.classifier.members] == [3, 3]


def test_train_validation_split_tunes_stage_params(spark):
    df = spark.createDataFrame(noisy(300))
    stage = CalibratedLogistic(labelCol="y", method="sigmoid", numFolds=2)
    grid = ParamGridBuilder().addGrid(stage.numFolds, [2, 3]).build()
    evaluator = MulticlassClassificationEvaluator(labelCol="y", metricName="logLoss")
    search = TrainValidationSplit(
        estimator=stage, estimatorParamMaps=grid, evaluator=evaluator
    )
    tuned = search.setSeed(1).fit(build_indexed_pipeline().fit(df).transform(df))
    losses = tuned.validationMetrics
    assert max(losses) < math.log(3) and stage.getNumFolds() == 2
    assert len(tuned.bestModel.classifier.members) == 2 + np.argmin(losses)


def test_median_imputer_uses_exact_median_of_finite_values(spark):
    values = [1, 2, 3, 10, math.inf, math.inf, math.nan, None]
    df = spark.createDataFrame(pd.DataFrame({"a.b": values, "empty": -math.inf}))
    imputed_df = MedianImputer(inputCols=["a.b", "empty"]).fit(df).transform(df)
    assert imputed_df.collect() == [
        (value, 0) for value in (1, 2, 3, 10, 2.5, 2.5, 2.5, 2.5)
    ]


def test_fit_raises_when_class_has_no_training_examples(spark):
    pdf = noisy(90)
    with pytest.raises(TrainingError, match="0 training examples"):
        chain.build_outcome_pipeline(["a", "b"]).fit(
            spark.createDataFrame(pdf[pdf.label != "D"])
        )
