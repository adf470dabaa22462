"""Jobs that derive labels, picks and diagnostic tables from a workspace's stored predictions."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from oddsmith.errors import MissingInputError
from oddsmith.functions.probability import class_index, proba_column_names
from oddsmith.functions.sql import array
from oddsmith.jobs.training import EVALUATION_SUMMARY, PREDICTIONS
from oddsmith.operators import confusion, metrics
from oddsmith.operators.cleaning import coerce
from oddsmith.operators.forecasts import infer_classes, ensure_labels
from oddsmith.operators.frames import derive, create_local_df, observe, project
from oddsmith.operators.picks import DRAW, pick_draw_rule
from oddsmith.schema import CLASSES
from oddsmith.session import run_concurrently
from oddsmith.settings import PickRule
from oddsmith.sources.csv_files import read_csv_text, refusing_long_rows, write_csv
from oddsmith.sources.documents import read_summary, write_json_document
from oddsmith.sources.parquet import write_parquet
from oddsmith.sources.scratch import checkpoint
from oddsmith.sources.workspace import Workspace

log = logging.getLogger(__name__)


def read_predictions(workspace: Workspace) -> DataFrame:
    """Read predictions, casting class indexes and probabilities. Other columns remain strings."""
    raw_df = read_csv_text(workspace.spark, workspace.report(PREDICTIONS))
    index_types = {
        name: "int" for name in raw_df.columns if name in ("y_true", "y_pred")
    }
    proba_types = {
        name: "double" for name in raw_df.columns if name.startswith("proba_")
    }
    return coerce(raw_df, {**index_types, **proba_types})


@refusing_long_rows()
def ensure_stored_labels(workspace: Workspace) -> DataFrame:
    """Backfill missing label columns in the stored predictions and return the result.

    Classes come from the evaluation summary, falling back to the probability columns.
    """
    predictions_df = read_predictions(workspace)
    summary_path = workspace.report(EVALUATION_SUMMARY)
    summary = read_summary(
        workspace.spark, summary_path, classes=infer_classes(predictions_df)
    )
    labeled_df = ensure_labels(predictions_df, summary["classes"])
    if labeled_df.columns == predictions_df.columns:
        return predictions_df
    write_csv(labeled_df, workspace.report(PREDICTIONS))
    return read_predictions(workspace)


def _with_outcome_columns(workspace: Workspace) -> tuple[DataFrame, dict]:
    """Return labeled predictions with A, D and H probabilities, and the evaluation summary."""
    summary = read_summary(workspace.spark, workspace.report(EVALUATION_SUMMARY))
    predictions_df = read_predictions(workspace)
    if missing := [
        label
        for label in summary["classes"]
        if label not in infer_classes(predictions_df)
    ]:
        raise MissingInputError(
            f"the predictions have no probabilities of {', '.join(missing)}"
        )
    unseen_class_cols = proba_column_names(
        [label for label in CLASSES if label not in summary["classes"]]
    )
    labeled_df = ensure_labels(predictions_df, summary["classes"])
    return derive(labeled_df, **dict.fromkeys(unseen_class_cols, "0D")), summary


@refusing_long_rows()
def make_picks(workspace: Workspace, rule: PickRule = PickRule()) -> DataFrame:
    """Apply the draw rule to the predictions, then write the picks and their evaluation metrics."""
    log.info("picking with min_conf %s and margin %s", rule.min_conf, rule.margin)
    predictions_df, summary = _with_outcome_columns(workspace)
    picks_df = pick_draw_rule(predictions_df, rule)

    matrix = confusion.ConfusionMatrix("_pick", truth="_truth")
    indexes = range(len(CLASSES))
    indexed_df = derive(
        picks_df, _truth=class_index("y_true_label"), _pick=class_index("pick_label")
    )
    observed_df, observation = observe(indexed_df, **matrix.cells())
    write_csv(observed_df.drop("_truth", "_pick"), workspace.report("picks.csv"))
    counts = observation.get
    metrics_row = project(
        create_local_df(
            workspace.spark, [counts.values()], dict.fromkeys(counts, "bigint")
        ),
        confusion=array(
            array(matrix.cell(actual, pick) for pick in indexes) for actual in indexes
        ),
        macro_f1=matrix.macro_f1(),
        accuracy=matrix.accuracy(),
        draws=matrix.times_chosen(DRAW),
    ).first()
    report = {
        "rule": vars(rule),
        "model": summary,
        "classes": CLASSES,
        "picks": metrics_row.asDict(),
    }
    log.info("made the picks: %s", report)
    write_json_document(workspace.spark, workspace.report("picks_summary.json"), report)
    return picks_df


def write_diagnostics(workspace: Workspace) -> None:
    """Write the predictions' confusion matrix, classification report and reliability tables."""
    predictions_df, _ = _with_outcome_columns(workspace)
    proba_df = checkpoint(
        project(
            predictions_df, *proba_column_names(), y_true=class_index("y_true_label")
        )
    )
    classified_df = confusion.with_predictions(proba_df)
    tables = {
        "confusion_matrix": confusion.confusion_matrix(classified_df),
        "classification_report": confusion.classification_report(classified_df),
        "reliability_curve": metrics.reliability_curve(proba_df),
        "reliability_table": metrics.reliability_table(proba_df),
    }
    writes = (
        partial(write_parquet, df, workspace.report(name))
        for name, df in tables.items()
    )
    run_concurrently(workspace.spark, *writes)
