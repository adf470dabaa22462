"""Queries that fit, evaluate and apply individual outcome and goal models."""

import logging
import math
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from oddsmith.functions import probability as pr
from oddsmith.functions.numeric import finite_or_null, is_finite
from oddsmith.functions.sql import literal
from oddsmith.models import poisson, team_strength, validation
from oddsmith.models.base import Examples, predict_proba, with_all_classes
from oddsmith.models.boosting import Boosting
from oddsmith.models.ensemble import fit_ensemble
from oddsmith.models.logistic import Logistic
from oddsmith.models.store import load_model, save_model
from oddsmith.operators.fixtures import dated
from oddsmith.operators.frames import (
    aggregate,
    conform_to_schema,
    derive,
    create_local_df,
    project,
)
from oddsmith.operators.labels import filter_labeled
from oddsmith.operators.metrics import evaluate
from oddsmith.plans import inputs
from oddsmith.schema import (
    CLASSES,
    KEY,
    LABEL,
    MODEL_FEATURES,
    PRE_MATCH_MEASURE_COLUMNS,
    SCORE_COLUMNS,
    get_measure_columns,
)
from oddsmith.settings import CalibrationThresholds
from oddsmith.sources.catalog import read_table
from oddsmith.sources.documents import write_json_document
from oddsmith.sources.parquet import write_parquet
from oddsmith.sources.scratch import checkpoint
from oddsmith.sources.workspace import Workspace

log = logging.getLogger(__name__)


def _load_repaired_examples(spark: SparkSession, data_dir: str, keep: str) -> Examples:
    features_df = inputs.load_repaired_features(
        spark, data_dir, keep, LABEL, *MODEL_FEATURES
    )
    return Examples.screened(filter_labeled(features_df), MODEL_FEATURES, keep=[keep])


def fit_logistic(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    learner: Logistic = Logistic(),
) -> DataFrame:
    """Fit the logistic outcome model and return exponentiated coefficients per class and term."""
    examples = _load_repaired_examples(spark, data_dir, KEY)
    exp_coefficients = []
    if len(examples.classes) > 1:
        model = learner.fit(examples)
        save_model(spark, Workspace.at(spark, workspace).model("logistic"), model)
        exp_coefficients = [
            (label, term, math.exp(weight))
            for term, weights in zip(["intercept", *model.features], model.weights)
            for label, weight in zip(model.classes, weights)
        ]
    schema = {"class_label": "string", "term": "string", "exp_coefficient": "double"}
    return create_local_df(spark, exp_coefficients, schema)


def fit_league_models(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    learner: Logistic = Logistic(),
) -> DataFrame:
    """Fit and save a logistic model per league, regardless of size, and return training metrics."""
    examples = _load_repaired_examples(spark, data_dir, "league")
    league_examples = replace(examples, rows=examples.rows.filter("league IS NOT NULL"))
    models_df = learner.fit_groups(league_examples, ["league"])
    saved_df = write_parquet(
        models_df, Workspace.at(spark, workspace).table("league_models")
    )
    return saved_df.select("league", "n", "n_classes", "objective", "log_loss")


def leave_one_out_logistic(
    spark: SparkSession, data_dir: str, learner: Logistic = Logistic()
) -> DataFrame:
    """Compute leave-one-out logistic regression predictions for all labeled matches."""
    examples = _load_repaired_examples(spark, data_dir, KEY)
    schema = {
        KEY: "bigint",
        "label": "string",
        **dict.fromkeys(pr.proba_column_names(), "double"),
    }
    if any(examples.counts.get(label, 0) < 2 for label in CLASSES):
        return create_local_df(spark, [], schema)
    return conform_to_schema(
        validation.leave_one_out_logistic(examples, learner), schema
    )


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    train_weeks: int = 3,
    learner: Logistic = Logistic(),
) -> DataFrame:
    """Backtest a pre-match logistic model, refitting it each week on the preceding weeks."""
    labeled_df = filter_labeled(dated(inputs.load_features(spark, data_dir)))
    examples = Examples.of(labeled_df, PRE_MATCH_MEASURE_COLUMNS, keep=["kickoff_utc"])
    predictions_df = validation.walk_forward_predict(
        learner, examples, "kickoff_utc", train_weeks, CLASSES
    )
    forecasts_df = derive(
        with_all_classes(predictions_df, CLASSES), y_true=pr.class_index("label")
    )
    return evaluate(forecasts_df, ["test_week", "n_train"]).selectExpr(
        "test_week", "n_train", "n AS n_test", "log_loss", "brier_mean AS brier"
    )


def score_upcoming_matches(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    as_of: datetime = inputs.AS_OF,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Train a gradient-boosted model on pre-match features and score upcoming matches."""
    columns = (KEY, "fixture_date_utc", LABEL, *PRE_MATCH_MEASURE_COLUMNS)
    features_df = dated(inputs.load_repaired_features(spark, data_dir, *columns))
    finite_checks = {
        name: f"count_if({is_finite(name)}) = count(*)"
        for name in PRE_MATCH_MEASURE_COLUMNS
    }
    features = [
        name
        for name, ok in aggregate(features_df, [], **finite_checks)
        .first()
        .asDict()
        .items()
        if ok
    ]

    train_df = filter_labeled(features_df.filter(f"kickoff_utc < {literal(as_of)}"))
    path = Workspace.at(spark, workspace).model("pre_match")
    save_model(spark, path, boosting.fit(Examples.of(train_df, features).balanced()))

    upcoming_df = features_df.filter(f"kickoff_utc >= {literal(as_of)}")
    predictions_df = predict_proba(
        load_model(spark, path), upcoming_df, classes=CLASSES
    )
    predicted_label = pr.class_label(pr.argmax(pr.probabilities()))
    return project(
        predictions_df,
        KEY,
        "kickoff_utc",
        *pr.proba_column_names(),
        y_pred_label=predicted_label,
    )


def fit_poisson_goals(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Fit home and away Poisson regressions on squad ratings and return goal rates per match."""
    rating_columns = get_measure_columns("squads")
    mean_exprs = {name: f"avg({finite_or_null(name)})" for name in rating_columns}
    ratings_df = aggregate(
        read_table(spark, data_dir, "squads"), [KEY], **mean_exprs
    ).dropna()
    scores_df = (
        read_table(spark, data_dir, "fixtures").select(KEY, *SCORE_COLUMNS).distinct()
    )
    joined_df = checkpoint(scores_df.join(ratings_df, KEY))
    has_valid_score = "home_goals >= 0 AND away_goals >= 0"

    ws = Workspace.at(spark, workspace)
    rate_exprs = {}
    models = poisson.fit_poisson(
        joined_df.filter(has_valid_score), rating_columns, SCORE_COLUMNS
    )
    for side, model in zip(("home", "away"), models):
        save_model(spark, ws.model(f"{side}_goals"), model)
        rate_exprs[f"{side}_rate"] = model.rate() if model else "double(NULL)"
    matches_df = aggregate(
        joined_df, [KEY, *rating_columns], n_examples=f"count_if({has_valid_score})"
    )
    return project(matches_df, KEY, "n_examples", **rate_exprs)


def fit_team_poisson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's multiplicative attack and defence factors for Poisson goal rates."""
    matches_df = team_strength.get_match_scores(read_table(spark, data_dir, "fixtures"))
    factor_exprs = {"attack_factor": "exp(attack)", "defence_factor": "exp(defence)"}
    return project(
        team_strength.fit_team_strengths(matches_df),
        "team_id",
        "n_matches",
        **factor_exprs,
    )


def poisson_outcomes(
    spark: SparkSession, data_dir: str, max_goals: int = 10
) -> DataFrame:
    """Compute outcome probabilities using each match's expected goals as Poisson rates."""
    rates_df = read_table(spark, data_dir, "xg_stats").select(KEY, "home_xg", "away_xg")
    valid_df = rates_df.filter(
        "home_xg BETWEEN 0 AND 100 AND away_xg BETWEEN 0 AND 100"
    )
    return poisson.poisson_outcomes(valid_df, "home_xg", "away_xg", max_goals)


def train_calibrated_ensemble(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    validation_start: datetime = inputs.VALIDATION_START,
    test_start: datetime = inputs.TRAINING_END,
    boosting: Boosting = Boosting(),
    limits: CalibrationThresholds = CalibrationThresholds(),
) -> DataFrame:
    """Train the Poisson and GBM ensemble using a time-based split and return test set forecasts."""
    columns = (KEY, "label", "kickoff_utc", *SCORE_COLUMNS, *PRE_MATCH_MEASURE_COLUMNS)
    labeled_df = checkpoint(
        filter_labeled(dated(inputs.load_features(spark, data_dir))).select(*columns)
    )
    model = fit_ensemble(labeled_df, validation_start, test_start, boosting)
    ws = Workspace.at(spark, workspace)
    save_model(spark, ws.model("ensemble"), model)

    predictions_df = model.predict(
        labeled_df.filter(f"kickoff_utc >= {literal(test_start)}")
    )
    with_weight_df = derive(
        predictions_df, poisson_weight=literal(model.poisson_weight)
    )
    forecasts_df = checkpoint(
        with_weight_df.select(KEY, "label", "poisson_weight", *pr.proba_column_names())
    )
    metrics = evaluate(derive(forecasts_df, y_true=pr.class_index("label"))).collect()[
        0
    ]
    summary = {
        "n": metrics.n,
        "metrics": {
            "ece": metrics.ece,
            "brier": metrics.brier_mean,
            "log_loss": metrics.log_loss,
        },
        "limits": vars(limits),
        "accepted": bool(metrics.n)
        and metrics.ece <= limits.ece
        and metrics.brier_mean <= limits.brier,
    }
    log.info("tested the ensemble: %s", summary)
    write_json_document(spark, ws.report("ensemble_summary.json"), summary)
    return forecasts_df
