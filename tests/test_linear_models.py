"""Compare logistic and Poisson models with brute-force reference fits."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from oddsmith.functions.probability import proba_column_names
from oddsmith.models import team_strength
from oddsmith.models.base import Examples
from oddsmith.plans import fitting
from oddsmith.plans.features_sql import BUILD_FEATURES, REPAIR_FEATURES
from oddsmith.plans.inputs_sql import KICKOFF, LABEL, trunc_to_week
from oddsmith.schema import CLASSES, PRE_MATCH_MEASURE_COLUMNS
from tests import brute_force
from tests.support import create_duckdb_connection, make_input_table


def make_toy_examples(spark, n: int) -> tuple[pd.DataFrame, Examples]:
    """Build a small noisy dataset with an outlier and a feature that is nonzero in only one row."""
    rng = np.random.default_rng(n)
    pdf = pd.DataFrame(
        {"match_id": range(n), "label": np.resize(CLASSES, n), "rare": 0.0}
    )
    pdf["signal"] = np.resize([0, 1, 2], n) + rng.normal(size=n)
    pdf.loc[0, "rare"], pdf.loc[1, "signal"] = 1.0, 40.0
    return pdf, Examples.of(spark.createDataFrame(pdf), ["signal", "rare"])


def predict_leave_one_out(
    pdf: pd.DataFrame, features: list[str], label_col: str
) -> np.ndarray:
    x = pdf[features].to_numpy()
    labels = pdf[label_col].to_numpy()
    models = (
        brute_force.ReferenceLogisticRegression(
            np.delete(x, i, 0), np.delete(labels, i)
        )
        for i in pdf.index
    )
    return np.vstack([model.probabilities(x[[i]]) for i, model in enumerate(models)])


def test_per_league_models_match_reference_fits(spark, data, database, workspace):
    pdf, features = brute_force.get_training_examples(
        database.sql(REPAIR_FEATURES).df()
    )
    fits_df = fitting.fit_league_models(spark, data, workspace.root)
    actual = {row.league: row[1:] for row in fits_df.collect()}
    stored_models = {
        r.league: r
        for r in spark.read.parquet(workspace.table("league_models")).collect()
    }
    assert set(actual) == set(pdf.league.dropna()) and actual["One Match"] == (
        1,
        1,
        None,
        None,
    )
    for league, league_pdf in pdf.groupby("league"):
        if (n_classes := league_pdf.match_outcome.nunique()) > 1:
            model = brute_force.ReferenceLogisticRegression(
                league_pdf[features].to_numpy(), league_pdf.match_outcome
            )
            expected = (len(league_pdf), n_classes, model.objective, model.log_loss)
            assert actual[league] == pytest.approx(expected, rel=1e-7)
            weights = np.column_stack(
                [stored_models[league].intercepts, stored_models[league].coefficients]
            )
            assert np.allclose(weights.T, model.weights, 0, 1e-6)


def test_leave_one_out_approximates_exact_refits(spark, small_data):
    pdf, features = brute_force.get_training_examples(
        create_duckdb_connection(small_data).sql(REPAIR_FEATURES).df()
    )
    expected = predict_leave_one_out(pdf, features, "match_outcome")
    actual = (
        fitting.leave_one_out_logistic(spark, small_data)
        .toPandas()
        .fillna({"match_id": -1})
    )
    assert len(actual) == len(pdf)
    for match_id, expected_proba in zip(pdf.match_id.fillna(-1), expected):
        errors = np.abs(
            actual.loc[actual.match_id == match_id, proba_column_names()]
            - expected_proba
        ).max(axis=1)
        assert errors.min() < 2 / len(pdf)


def test_one_step_leave_one_out_meets_tighter_tolerance_on_larger_dataset(
    spark, data, database
):
    pdf, features = brute_force.get_training_examples(
        database.sql(REPAIR_FEATURES).df()
    )
    actual = (
        fitting.leave_one_out_logistic(spark, data).toPandas().set_index("match_id")
    )
    for i, match_id in (
        pdf.match_id.drop_duplicates(keep=False).sample(10, random_state=0).items()
    ):
        train = pdf.drop(i)
        model = brute_force.ReferenceLogisticRegression(
            train[features].to_numpy(), train.match_outcome
        )
        expected_proba = model.probabilities(pdf.loc[[i], features].to_numpy())
        assert np.allclose(
            actual.loc[[match_id], proba_column_names()],
            expected_proba,
            0,
            2 / len(pdf),
        )


def test_backtest_refits_every_week(spark, data, database):
    query = f"SELECT *, {LABEL} AS label, {trunc_to_week(KICKOFF)} AS week FROM ({BUILD_FEATURES})"
    pdf = database.sql(query).df().dropna(subset=["label", "week"])
    features = list(PRE_MATCH_MEASURE_COLUMNS)
    actual = {
        row[0]: row[1:] for row in fitting.walk_forward_backtest(spark, data).collect()
    }
    for week, test in pdf.groupby("week"):
        train = pdf[(pdf.week < week) & (pdf.week >= week - timedelta(21))]
        if train.label.nunique() == 3:
            model = brute_force.ReferenceLogisticRegression(
                train[features].to_numpy(), train.label
            )
            proba = model.probabilities(test[features].to_numpy())
            one_hot = test.label.to_numpy()[:, None] == np.array(CLASSES)
            losses = -np.log(np.maximum(proba[one_hot], 2**-52))
            expected = (
                len(train),
                len(test),
                losses.mean(),
                ((proba - one_hot) ** 2).mean(),
            )
            assert actual.pop(week.date()) == pytest.approx(expected, rel=1e-7)
    assert not actual


def test_poisson_rates_satisfy_likelihood_equations(spark, data, database):
    rates = fitting.fit_poisson_goals(spark, data).toPandas()
    examples = database.sql("""
        SELECT * FROM (SELECT DISTINCT match_id, home_goals, away_goals FROM fixtures) JOIN (
            SELECT match_id,
                avg(home_overall_rating) FILTER (isfinite(home_overall_rating)) AS home,
                avg(away_overall_rating) FILTER (isfinite(away_overall_rating)) AS away
            FROM squads GROUP BY match_id
        ) USING (match_id) WHERE home + away IS NOT NULL""").df()
    assert sorted(rates.match_id) == sorted(set(examples.match_id))
    examples = (
        examples.dropna().query("home_goals >= 0 and away_goals >= 0").merge(rates)
    )
    assert rates.n_examples.sum() == len(examples)
    design_matrix = np.column_stack(
        [np.ones(len(examples)), examples.home, examples.away]
    )
    for side in ("home", "away"):
        rate = examples[f"{side}_rate"]
        goals = examples[f"{side}_goals"].astype(float)
        assert np.allclose(rate @ design_matrix, goals @ design_matrix, 1e-10, 0)
        assert np.linalg.lstsq(design_matrix, np.log(rate))[1] < 1e-18


def assert_team_optimum(
    matches: pd.DataFrame, strengths: pd.DataFrame, tolerance: float
) -> None:
    strengths = strengths.set_index("team_id").sort_index()
    home_idx, away_idx = (
        strengths.index.get_indexer(matches[f"{s}_team_id"]) for s in ("home", "away")
    )
    assert list(strengths.n_matches) == list(np.bincount([*home_idx, *away_idx]))
    gradient = strengths[["attack", "defence"]].to_numpy().copy()
    sides = (
        (home_idx, away_idx, matches.home_goals),
        (away_idx, home_idx, matches.away_goals),
    )
    for attack_idx, defence_idx, goals in sides:
        rate = np.exp(
            strengths.attack.to_numpy()[attack_idx]
            - strengths.defence.to_numpy()[defence_idx]
        )
        residuals = rate * goals.sum() / rate.sum() - goals
        gradient[:, 0] += np.bincount(attack_idx, residuals, len(gradient))
        gradient[:, 1] -= np.bincount(defence_idx, residuals, len(gradient))
    assert np.abs(gradient).max() < tolerance


def test_team_strengths_converge_in_few_passes(spark, data, database, monkeypatch):
    calls = []
    original_measure = team_strength._measure
    monkeypatch.setattr(
        team_strength,
        "_measure",
        lambda *args: calls.append(1) or original_measure(*args),
    )
    matches = database.sql("""
        SELECT DISTINCT match_id, home_team_id, away_team_id, home_goals, away_goals FROM fixtures
        WHERE home_team_id <> away_team_id AND least(home_goals, away_goals) >= 0""")
    actual = fitting.fit_team_poisson(spark, data).toPandas()
    actual = actual.assign(
        attack=np.log(actual.attack_factor), defence=np.log(actual.defence_factor)
    )
    assert_team_optimum(matches.df().dropna().astype(int), actual, 1e-6)
    assert len(calls) <= 50


def test_team_strengths_handle_disconnected_teams_and_zero_goals(spark):
    scores = [
        (1, 2, 2, 0),
        (2, 3, 1, 1),
        (3, 1, 0, 2),
        (1, 2, 1, 0),
        (4, 5, 0, 0),
        (6, 1, 90, 0),
    ]
    columns = ("match_id", "home_team_id", "away_team_id", "home_goals", "away_goals")
    fixtures = [
        dict(zip(columns, (match_id, *score))) for match_id, score in enumerate(scores)
    ]
    matches_df = team_strength.get_match_scores(
        make_input_table(spark, "fixtures", fixtures)
    )
    strengths_df = team_strength.fit_team_strengths(matches_df)
    assert_team_optimum(matches_df.toPandas(), strengths_df.toPandas(), 1e-6)
    assert team_strength.fit_team_strengths(
        matches_df.where("away_goals = 0")
    ).isEmpty()


def test_team_opponents_are_colocated_in_few_partitions(spark, monkeypatch):
    divisions = np.random.default_rng(0).permutation(2_000).reshape(-1, 8).tolist()
    games = [
        (home, away)
        for teams in divisions
        for home in teams
        for away in teams
        if home < away
    ]
    columns = ("match_id", "home_team_id", "away_team_id", "home_goals", "away_goals")
    fixtures = [
        dict(zip(columns, (match_id, *game, 1, 1)))
        for match_id, game in enumerate(games)
    ]
    partial_sum_counts = []
    original_measure = team_strength._measure

    def count_partial_sums(pairs_df, *args):
        partial_sum_counts.append(
            pairs_df.selectExpr("team_id", "spark_partition_id()").distinct().count()
        )
        return original_measure(pairs_df, *args)

    monkeypatch.setattr(team_strength, "_measure", count_partial_sums)
    matches_df = make_input_table(spark, "fixtures", fixtures).select(*columns)
    strengths_df = team_strength.fit_team_strengths(matches_df)
    assert_team_optimum(matches_df.toPandas(), strengths_df.toPandas(), 1e-6)
    assert max(partial_sum_counts) < 2_100
