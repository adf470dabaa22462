"""Tests for label leakage in out-of-fold forecasts from MLlib classifiers."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from oddsmith.functions.probability import proba_column_names
from oddsmith.models.base import Examples
from oddsmith.models.mllib import cross_validate
from tests.brute_force import noisy

P, FEATURES = proba_column_names(), ["a", "b"]


def make_examples(spark, rows) -> Examples:
    return Examples.of(spark.createDataFrame(rows), FEATURES)


@pytest.mark.parametrize("calibration", [None])
def test_out_of_fold_forecasts_have_no_label_leakage(spark, calibration):
    rows = noisy(120)
    forest = RandomForestClassifier(numTrees=3, maxDepth=2, seed=1)
    relabelled = rows.assign(
        label=rows.label.where(rows.match_id % 2 == 1, rows.label.shift(-1))
    )
    before, after = (
        cross_validate(forest, examples, 2, calibration).orderBy("match_id").toPandas()
        for examples in (
            make_examples(spark, rows),
            make_examples(spark, relabelled[::-1]),
        )
    )
    assert np.array_equal(before[P][::2], after[P][::2])
    assert not np.allclose(before[P][1::2], after[P][1::2])
