"""Queries that generate picks from forecasts and evaluate the pick rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from oddsmith.functions.probability import proba_column_names
from oddsmith.jobs import predictions
from oddsmith.jobs.training import PREDICTIONS
from oddsmith.operators import picks
from oddsmith.operators.forecasts import FORECAST_KEY
from oddsmith.operators.frames import conform_to_schema
from oddsmith.settings import PickRule
from oddsmith.sources.catalog import read_table
from oddsmith.sources.csv_files import write_csv
from oddsmith.sources.workspace import Workspace

_FORECAST = {"match_id": "bigint", "model_name": "string"}


def _create_predictions_workspace(
    spark: SparkSession, data_dir: str, root: str | None
) -> Workspace:
    workspace = Workspace.at(spark, root)
    forecasts_df = read_table(spark, data_dir, "forecasts")
    write_csv(
        forecasts_df.select(*FORECAST_KEY, "y_true", *proba_column_names()),
        workspace.report(PREDICTIONS),
    )
    return workspace


def ensure_labels(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Add true and predicted outcome labels to a CSV copy of the forecasts."""
    labeled_df = predictions.ensure_stored_labels(
        _create_predictions_workspace(spark, data_dir, workspace)
    )
    label_schema = {"y_true": "int", "y_true_label": "string", "y_pred_label": "string"}
    return conform_to_schema(labeled_df, {**_FORECAST, **label_schema})


def make_picks(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    rule: PickRule = PickRule(),
) -> DataFrame:
    """Apply the draw rule to each forecast and write the picks to CSV."""
    picks_df = predictions.make_picks(
        _create_predictions_workspace(spark, data_dir, workspace), rule
    )
    pick_schema = {
        "y_true_label": "string",
        "pick_label": "string",
        "pick_conf": "double",
    }
    return conform_to_schema(picks_df, {**_FORECAST, **pick_schema})


def margin_picks(
    spark: SparkSession, data_dir: str, rule: PickRule = PickRule()
) -> DataFrame:
    """Pick the favourite if it meets the confidence and margin thresholds, otherwise the draw."""
    picks_df = picks.pick_margin_rule(read_table(spark, data_dir, "forecasts"), rule)
    return picks_df.select(*FORECAST_KEY, "top_proba", "top_gap", "pick_label")


def picks_summary(
    spark: SparkSession, data_dir: str, rule: PickRule = PickRule()
) -> DataFrame:
    """Compare draw-rule picks with argmax predictions by model and league."""
    forecasts_df = read_table(spark, data_dir, "forecasts")
    return picks.picks_summary(forecasts_df, ["model_name", "league"], rule)


def pick_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    min_confs: Sequence[float] = (0.46, 0.50, 0.54, 0.58),
    margins: Sequence[float] = (0.05, 0.09, 0.10, 0.15),
) -> DataFrame:
    """Grid-search draw-rule thresholds for each model and flag the best combination."""
    forecasts_df = read_table(spark, data_dir, "forecasts")
    return picks.threshold_sweep(
        forecasts_df, min_confs, margins, by=["model_name"]
    ).selectExpr(
        "model_name",
        "int(round(100 * min_conf)) AS min_conf_pct",
        "int(round(100 * margin)) AS margin_pct",
        "* EXCEPT (model_name, min_conf, margin)",
    )
