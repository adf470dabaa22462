"""Queries that normalize logged forecasts and evaluate model performance."""

from pyspark.sql import DataFrame, SparkSession

from oddsmith.functions.probability import proba_column_names
from oddsmith.functions.sql import literal, struct
from oddsmith.operators import confusion, forecasts, metrics
from oddsmith.operators.frames import aggregate, explode_rows, project
from oddsmith.schema import CLASSES
from oddsmith.session import run_concurrently
from oddsmith.settings import ECE_BINS, PickRule
from oddsmith.sources.catalog import read_table
from oddsmith.sources.documents import write_json
from oddsmith.sources.parquet import write_periods
from oddsmith.sources.scratch import checkpoint
from oddsmith.sources.workspace import Workspace

_MODEL = ("model_name",)
_LEAGUE = ("model_name", "league")


def prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each forecast to its match outcome from the fixtures table."""
    return forecasts.prediction_table(
        read_table(spark, data_dir, "forecasts"),
        read_table(spark, data_dir, "fixtures"),
    )


def normalize_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize raw scores and probabilities into positive probabilities that sum to 1."""
    normalized_df = forecasts.normalize_forecasts(
        read_table(spark, data_dir, "forecasts")
    )
    return normalized_df.select(
        *forecasts.FORECAST_KEY,
        "origin",
        *proba_column_names(),
        "y_pred_label",
        "confidence",
        "top_gap",
    )


def weighted_ensemble(
    spark: SparkSession, data_dir: str, poisson_weight: float = 0.4
) -> DataFrame:
    """Compute a weighted average of the Poisson and calibrated GBM forecasts for each match."""
    weights = {"poisson": poisson_weight, "gbm_cal": 1 - poisson_weight}
    return forecasts.weighted_ensemble(
        read_table(spark, data_dir, "forecasts"), weights
    )


def evaluation_summary(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    bins: int = ECE_BINS,
) -> DataFrame:
    """Evaluate each model's accuracy and calibration per league and overall, and save as JSON."""
    forecasts_df = read_table(spark, data_dir, "forecasts")
    metrics_df = metrics.evaluate(forecasts_df, _LEAGUE, bins=bins, totals_by=_MODEL)
    base_columns = (*_LEAGUE, "n", "n_skipped")
    metrics_struct = struct(**{name: name for name in metrics.metric_formulas()})
    report_df = project(
        metrics_df, *base_columns, classes=literal(CLASSES), metrics=metrics_struct
    )
    saved_df = write_json(
        report_df, Workspace.at(spark, workspace).report("model_summaries")
    )
    return saved_df.select(*base_columns, "metrics.*")


def reliability_table(
    spark: SparkSession, data_dir: str, bins: int = ECE_BINS
) -> DataFrame:
    """Compare each model's mean confidence with its accuracy per confidence bin."""
    return metrics.reliability_table(
        read_table(spark, data_dir, "forecasts"), _MODEL, bins=bins
    )


def reliability_curve(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Compute reliability curve points per model and league."""
    return metrics.reliability_curve(
        read_table(spark, data_dir, "forecasts"), _LEAGUE, bins=bins
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of actual versus predicted outcomes per model and league."""
    predictions_df = confusion.with_predictions(
        read_table(spark, data_dir, "forecasts")
    )
    return confusion.confusion_matrix(predictions_df, _LEAGUE)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class and average precision, recall and F1."""
    predictions_df = confusion.with_predictions(
        read_table(spark, data_dir, "forecasts")
    )
    return confusion.classification_report(predictions_df, _MODEL)


def compare_calibration(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    raw: str = "gbm_raw",
    calibrated: str = "gbm_cal",
) -> DataFrame:
    """Compare raw and calibrated model metrics per league, on matches that both models forecast."""
    forecasts_df = read_table(spark, data_dir, "forecasts")
    variants = {"raw": raw, "cal": calibrated}
    metrics_df = metrics.compare_variants(forecasts_df, variants, ["league"])
    metric_columns = {
        "n": "n",
        "log_loss": "log_loss",
        "brier": "brier_mean",
        "ece": "ece_open",
    }
    metric_structs = {
        name: struct(
            **{v: f"max(IF(variant = {literal(v)}, {metric}, NULL))" for v in variants}
        )
        for name, metric in metric_columns.items()
    }
    report_df = aggregate(
        metrics_df, ["league"], classes=literal(CLASSES), **metric_structs
    )
    saved_df = write_json(
        report_df, Workspace.at(spark, workspace).report("calibration_comparison")
    )
    variant_structs = (
        struct(variant=literal(v), **{n: f"{n}.{v}" for n in metric_columns})
        for v in variants
    )
    return explode_rows(saved_df, ["league"], variant_structs).filter("n IS NOT NULL")


def confident_misses(
    spark: SparkSession, data_dir: str, min_conf: float = PickRule.min_conf
) -> DataFrame:
    """Rank high-confidence misclassifications, worst first, per model, league and week."""
    return metrics.confident_misses(
        read_table(spark, data_dir, "forecasts"), min_conf, _LEAGUE
    )


def period_report(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Compute each model's daily and weekly metrics and write one directory per period."""
    metrics_df = metrics.period_metrics(read_table(spark, data_dir, "forecasts"))
    report_df = checkpoint(
        metrics_df.selectExpr(
            "grain",
            "period_start",
            "model_name",
            "concat(grain, '/', period_start) AS report_id",
            "data_cutoff",
            "n",
            "accuracy",
            "log_loss",
            "brier_mean AS brier",
            "ece",
        )
    )
    ws = Workspace.at(spark, workspace)
    daily_df = report_df.filter("grain = 'day'")
    weekly_df = report_df.filter("grain = 'week'")
    run_concurrently(
        spark,
        lambda: write_periods(daily_df, ws.report("daily"), "period_start"),
        lambda: write_periods(weekly_df, ws.report("weekly"), "period_start"),
    )
    return report_df
