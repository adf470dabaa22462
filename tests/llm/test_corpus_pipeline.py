"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from oddsmith.llm.pieces import decode, load_vocabulary
from oddsmith.llm.tables import read_text_table
from oddsmith.sources.scratch import materialize
from tests.llm.support import make_text_table, add_conflicting_columns
from tests.llm.test_near_duplicates import brute_force_components
from tests.support import assert_same_rows


def test_applies_every_stage_and_ignores_invalid_and_duplicate_rows(spark, corpus):
    source_df = read_text_table(spark, corpus, "documents")
    null_id_df = make_text_table(spark, "documents", [(None, "nameless"), (None, None)])
    docs_df = add_conflicting_columns(
        source_df.union(source_df.filter("doc_id < 20")).union(null_id_df)
    )
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(
            materialize(stage(spark, outputs[-1] if outputs else docs_df, corpus))
        )
    *filtered_dfs, encoded_df = outputs
    assert all(df.columns == docs_df.columns for df in filtered_dfs)
    high_quality, exact_deduped, near_deduped, mixed = (
        df.orderBy("doc_id").collect() for df in filtered_dfs
    )

    labels = {
        row.doc_id: row.quality
        for row in read_text_table(spark, corpus, "labels").collect()
    }
    counts_before = Counter(labels.values())
    counts_after = Counter(labels.get(row.doc_id) for row in high_quality)
    assert (
        counts_after[1] > 0.98 * counts_before[1]
        and counts_after[0] < 0.05 * counts_before[0]
    )

    def get_dedup_keys(rows) -> list[bytes]:
        return [b"".join(row.text.encode().split()) for row in rows]

    assert sorted(get_dedup_keys(exact_deduped)) == sorted(
        set(get_dedup_keys(high_quality))
    ) and set(exact_deduped) < set(high_quality)
    roots = brute_force_components([row.text for row in exact_deduped])
    assert (
        near_deduped
        == [exact_deduped[root] for root in sorted(set(roots))]
        != exact_deduped
    )
    assert set(mixed) <= set(near_deduped) and len(mixed) > 0.9 * len(near_deduped)

    assert_same_rows(
        decode(encoded_df, load_vocabulary()), filtered_dfs[-1].select("doc_id", "text")
    )
    assert_same_rows(corpus_pipeline.run(spark, corpus), encoded_df)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_returns_no_rows_for_empty_input(spark, empty_corpus, stage):
    docs_df = read_text_table(spark, empty_corpus, "documents")
    assert stage(spark, docs_df, empty_corpus).collect() == []
