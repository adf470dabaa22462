"""Test metrics, pick rules, the calibration gate and cards against hand-computed results."""

from datetime import date, timedelta

import pytest

from oddsmith.errors import MissingInputError
from oddsmith.functions.probability import proba_column_names
from oddsmith.operators import confusion, forecasts, metrics, picks
from oddsmith.operators.frames import create_local_df
from oddsmith.settings import CardRules, PickRule, RiskLimits
from tests.support import collect_column

FORECAST_SCHEMA = {
    "y_true": "int",
    "proba_a": "double",
    "proba_d": "double",
    "proba_h": "double",
}
SAMPLE_FORECASTS = [
    (2, 0.1, 0.2, 0.7),
    (0, 0.5, 0.25, 0.25),
    (1, 0.25, 0.25, 0.5),
    (0, 0, 0, 1),
]
WEEKLY_KEY_SCHEMA = {"model_name": "string", "league": "string", "week_start": "date"}


def week(offset: int) -> date:
    return date(2025, 8, 4) + timedelta(weeks=offset)


def test_metrics_include_zero_probability_outcomes_and_skip_incomplete_rows(spark):
    df = create_local_df(
        spark,
        [*SAMPLE_FORECASTS, (None, 0.3, 0.3, 0.4), (1, None, 1, 0)],
        FORECAST_SCHEMA,
    )
    expected = {
        "n": 4,
        "n_skipped": 2,
        "accuracy": 0.5,
        "log_loss": (3 * 0.812039 + 36.043653) / 4,
        "brier_sum": 0.8475,
        "brier_mean": 0.2825,
        "ece": 0.325,
        "ece_open": 0.075,
    }
    assert metrics.evaluate(df).first().asDict() == pytest.approx(expected)


def test_metrics_support_custom_classes(spark):
    schema = {"y_true": "int", **dict.fromkeys(proba_column_names("WXYZ"), "double")}
    df = create_local_df(spark, [(3, 0.25, 0.25, 0.25, 0.25)], schema)
    actual = metrics.evaluate(df, classes="WXYZ", bins=4).first()
    assert (actual.accuracy, actual.brier_sum, actual.brier_mean) == (0, 0.75, 0.1875)


def test_confusion_matrix_and_macro_f1_include_unpredicted_classes(spark):
    predictions_df = confusion.with_predictions(
        create_local_df(spark, SAMPLE_FORECASTS, FORECAST_SCHEMA)
    )
    matrix = confusion.confusion_matrix(predictions_df).collect()
    assert matrix == [("A", 1, 0, 1), ("D", 0, 0, 1), ("H", 0, 0, 1)]
    f1_scores = {
        row.line: row.f1
        for row in confusion.classification_report(predictions_df).collect()
    }
    assert (f1_scores["D"], f1_scores["macro avg"]) == pytest.approx((0, 7 / 18))


def test_clipped_probabilities_are_positive_and_sum_to_one(spark):
    _, *clipped = forecasts.clip_normalize(
        create_local_df(spark, [(0, -1, 0, 60)], FORECAST_SCHEMA)
    ).first()
    assert min(clipped) > 0 and sum(clipped) == pytest.approx(1)


def test_draw_and_margin_rules_return_expected_picks(spark):
    cases = {
        (0.10, 0.20, 0.70): ("H", 0.70, "H"),
        (0.60, 0.25, 0.15): ("A", 0.60, "A"),
        (0.35, 0.30, 0.35): ("D", 0.30, "D"),
        (0.20, 0.30, 0.50): ("H", 0.50, "D"),
        (0.47, 0.04, 0.49): ("D", 0.04, "D"),
        (0.45, 0.01, 0.54): ("H", 0.54, "D"),
        (0.30, 0.30, 0.40): ("H", 0.40, "D"),
        (None, 0.30, 0.70): (None, None, None),
    }
    df = create_local_df(spark, [(None, *p) for p in cases], FORECAST_SCHEMA)
    draw_picks = picks.pick_draw_rule(df).select("pick_label", "pick_conf").collect()
    margin_labels = collect_column(picks.pick_margin_rule(df), "pick_label")
    assert [(*pick, label) for pick, label in zip(draw_picks, margin_labels)] == [
        *cases.values()
    ]


def test_ensure_labels_prefers_existing_columns(spark):
    df = create_local_df(
        spark, [(-1, 0.1, 0.2, 0.7, 0)], {**FORECAST_SCHEMA, "y_pred": "int"}
    )
    assert forecasts.ensure_labels(df).first()[-2:] == (None, "A")
    assert forecasts.ensure_labels(df.drop("y_pred")).first().y_pred_label == "H"
    labeled_df = forecasts.ensure_labels(df.selectExpr("*", "'mine' AS y_pred_label"))
    assert labeled_df.first().y_pred_label == "mine"
    with pytest.raises(MissingInputError):
        forecasts.ensure_labels(df.drop("y_true"))


@pytest.mark.parametrize(
    "make",
    [
        lambda: PickRule(margin=0.6),
        lambda: CardRules(top=0),
        lambda: RiskLimits(cluster_share=40),
    ],
)
def test_out_of_range_settings_are_rejected(make):
    with pytest.raises(ValueError):
        make()
