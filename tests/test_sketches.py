"""Test that approximate queries match exact results within their error bounds."""

import numpy as np

from oddsmith.plans import features, quotes
from oddsmith.plans.features_sql import BUILD_FEATURES
from oddsmith.schema import MEASURE_COLUMNS, MODEL_FEATURES


def assert_approx_quantile(
    estimate: float, values: np.ndarray, q: float, rank_error: float
) -> None:
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (q + rank_error) * len(values) + 1
    assert (values > estimate).sum() <= (1 - q + rank_error) * len(values) + 1


def assert_approx_distinct_count(estimate: int, values: np.ndarray) -> None:
    exact_count = len(np.unique(values))
    assert abs(estimate - exact_count) <= max(3, 0.05 * exact_count)


def test_approx_median_impute_fills_missing_values_in_stored_table(
    spark, data, database, workspace
):
    features_pdf = database.sql(BUILD_FEATURES).df()
    report = features.approx_median_impute(spark, data, workspace.root).collect()
    stored_pdf = spark.read.parquet(workspace.features).toPandas()
    assert {row.feature for row in report} == set(MODEL_FEATURES)
    for row in report:
        values = features_pdf[row.feature].dropna().to_numpy(float)
        assert (row.n_values, row.n_filled) == (
            len(values),
            len(features_pdf) - len(values),
        )
        assert_approx_quantile(row.fill_value, values, 0.5, 0.001)
        assert sorted(stored_pdf[row.feature]) == sorted(
            [*values, *[row.fill_value] * row.n_filled]
        )


def test_approx_feature_profile_is_within_error_bounds(spark, data, database):
    long_pdf = (
        database.sql(BUILD_FEATURES)
        .df()
        .fillna({"league": ""})
        .melt("league", list(MEASURE_COLUMNS))
    )
    groups = (
        long_pdf[np.isfinite(long_pdf.value.astype(float))]
        .groupby(["league", "variable"])
        .value
    )
    summaries = features.approx_feature_profile(spark, data).collect()
    assert len(summaries) == groups.ngroups
    for row in summaries:
        values = groups.get_group((row.league or "", row.feature)).to_numpy(float)
        assert row[2:5] == (len(values), values.min(), values.max())
        assert_approx_distinct_count(row.approx_distinct, values)
        for estimate, q in ((row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)):
            assert_approx_quantile(estimate, values, q, 0.01)


def test_approx_quote_freshness_is_within_error_bounds(spark, data, database):
    quote_delays = database.sql("""
        SELECT bookmaker, date_trunc('week', received_at)::DATE::VARCHAR AS week, match_id,
            (epoch_us(received_at) - epoch_us(quoted_at)) / 1e6 AS delay
        FROM odds_quotes""")
    groups = quote_delays.df().groupby(["bookmaker", "week"])
    summaries = quotes.approx_quote_freshness(spark, data).collect()
    assert len(summaries) == groups.ngroups
    for row in summaries:
        group_pdf = groups.get_group((row.bookmaker, str(row.week_start)))
        assert (row.n_rows, row.n_stale) == (
            len(group_pdf),
            (group_pdf.delay > 6 * 3600).sum(),
        )
        assert_approx_distinct_count(row.approx_matches, group_pdf.match_id)
        assert_approx_quantile(row.delay_p50, group_pdf.delay, 0.5, 0.002)
        assert_approx_quantile(row.delay_p99, group_pdf.delay, 0.99, 0.002)
