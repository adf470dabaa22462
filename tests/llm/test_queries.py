"""Tests for the text queries against reference SQL or expected properties, including edge cases."""

import pytest

from oddsmith.llm import queries, queries_sql
from oddsmith.operators.frames import derive
from tests.support import assert_same_rows

ALL_QUERIES = [
    queries.quality_verdicts,
    queries.near_duplicate_components,
    queries.url_verdicts,
    queries.document_languages,
    queries.quality_sample,
    queries.language_model_scores,
    queries.exact_duplicate_groups,
    queries.archived_captures,
    queries.source_mix,
    queries.sampled_pieces,
    queries.fingerprint_components,
    queries.source_divergences,
    queries.shared_openings,
]


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.quality_verdicts, queries_sql.QUALITY_VERDICTS),
        (queries.near_duplicate_components, queries_sql.NEAR_DUPLICATE_COMPONENTS),
        (queries.exact_duplicate_groups, queries_sql.EXACT_DUPLICATE_GROUPS),
        (queries.archived_captures, queries_sql.ARCHIVED_RECORDS),
        (queries.source_divergences, queries_sql.SOURCE_DIVERGENCES),
        (queries.shared_openings, queries_sql.PREFIX_TRIE),
    ],
    ids=[
        "quality",
        "near_duplicates",
        "exact_duplicates",
        "archives",
        "divergences",
        "trie",
    ],
)
def test_query_matches_reference_sql(spark, corpus, corpus_database, query, sql):
    expected = corpus_database.sql(sql).to_arrow_table()
    assert_same_rows(query(spark, corpus).select(*expected.column_names), expected)


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_listed_urls_match_their_rule_and_all_urls_are_classified(
    spark, corpus, corpus_database
):
    verdicts = queries.url_verdicts(spark, corpus)
    expected = corpus_database.sql(queries_sql.LISTED_URL_VERDICTS).to_arrow_table()
    rule_verdicts = derive(verdicts, verdict="IF(rule IS NULL, NULL, verdict)")
    assert_same_rows(rule_verdicts.select(*expected.column_names), expected)
    assert {row.verdict for row in verdicts.collect()} == {"allow", "block"}


def _query_summary(database, result, sql: str) -> tuple:
    database.register("result", result)
    try:
        return database.sql(sql).fetchall()[0]
    finally:
        database.unregister("result")


def test_trigram_model_outperforms_unigram_baseline_on_held_out_texts(
    spark, corpus, corpus_database
):
    scores = queries.language_model_scores(spark, corpus).toArrow()
    expected = corpus_database.sql(queries_sql.UNIGRAM_BASELINE).to_arrow_table()
    assert_same_rows(scores.select(expected.column_names), expected)
    sql = "SELECT sum(base_score), sum(score), max(score) FROM result WHERE held_out"
    baseline_score, trigram_score, max_score = _query_summary(
        corpus_database, scores, sql
    )
    assert baseline_score < trigram_score and max_score < 0


def test_identifies_languages_of_held_out_documents(spark, corpus, corpus_database):
    predictions = queries.document_languages(spark, corpus).toArrow()
    sql = rf"""
        SELECT avg((lang = lang_pred)::INT) FILTER (held_out), bool_and(score BETWEEN 0 AND 1),
            bool_and(held_out = {queries_sql.held_out(4)}),
            bool_and((lang_pred <> 'und') = regexp_matches(coalesce(text, ''), '\p{{L}}')),
            count(lang_pred) = count(*)
        FROM documents LEFT JOIN result USING (doc_id)"""
    accuracy, *invariants = _query_summary(corpus_database, predictions, sql)
    assert accuracy > 0.97 and all(invariants)


def test_quality_sample_agrees_with_labels(spark, corpus, corpus_database):
    sql = """
        SELECT avg(kept::INT) FILTER (quality = 1), avg(kept::INT) FILTER (quality = 0)
        FROM result JOIN labels USING (doc_id)"""
    recall, false_positive_rate = _query_summary(
        corpus_database, queries.quality_sample(spark, corpus).toArrow(), sql
    )
    assert recall > 0.98 and false_positive_rate < 0.05


def test_encoding_is_lossless(spark, corpus, corpus_database):
    encoded = queries.sampled_pieces(spark, corpus).toArrow()
    sql = "SELECT bool_and(lossless IS TRUE) FROM documents LEFT JOIN result USING (doc_id)"
    assert _query_summary(corpus_database, encoded, sql) == (True,)
