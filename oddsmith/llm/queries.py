"""Text queries, each applying one operator to a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from oddsmith.llm.capture_index import build_capture_histories, index_records
from oddsmith.llm.divergence import audit_sources
from oddsmith.llm.exact_duplicates import TEXT_WITHOUT_WHITESPACE, mark_exact_duplicates
from oddsmith.llm.importance import classify_quality
from oddsmith.llm.language_id import fit_language_id_model, identify_languages
from oddsmith.llm.language_model import score_corpus
from oddsmith.llm.mixing import mix_sources
from oddsmith.llm.near_duplicates import find_near_duplicates
from oddsmith.llm.pieces import encode, load_vocabulary
from oddsmith.llm.prefix_trie import NODE_KEY, build_prefix_trie, with_ending_digests
from oddsmith.llm.quality_rules import evaluate_quality
from oddsmith.llm.simhash import SimHashConfig, find_similar_fingerprints
from oddsmith.llm.tables import read_text_table
from oddsmith.llm.url_filter import (
    ALLOW,
    BLOCK,
    classify_urls,
    mine_rules,
    build_rule_list,
)
from oddsmith.llm.urls import url_path
from oddsmith.llm.warc import read_archives, write_archives
from oddsmith.operators.frames import derive, project
from oddsmith.sources.scratch import new_temp_path

URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def _held_out(n_folds: int) -> str:
    return f"crc32(binary(string(doc_id))) % {n_folds} = 2"


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against quality thresholds adapted to its language and source."""
    return evaluate_quality(read_text_table(spark, data_dir, "documents"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by five-word shingle Jaccard similarity >= 0.75; keep one per cluster."""
    return find_near_duplicates(read_text_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by the rule list, falling back to rules mined from labels.

    A page's path ends in its document's id. If that document is labelled, the page becomes a
    training example: block if it is toxic or low quality, otherwise allow.
    """
    pages = read_text_table(spark, data_dir, "pages")
    doc_id_expr = rf"regexp_extract({url_path('url')}, r'/(\d+)(\.html|/)?$', 1)"
    doc_urls = project(pages, "url", doc_id=f"try_cast({doc_id_expr} AS bigint)")
    labelled = project(
        doc_urls.join(read_text_table(spark, data_dir, "labels"), "doc_id"),
        "url",
        verdict=f"CASE quality = 0 OR toxic = 1 WHEN true THEN '{BLOCK}' "
        f"WHEN false THEN '{ALLOW}' END",
    )
    return classify_urls(pages, build_rule_list(spark, URL_RULES), mine_rules(labelled))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages, holding out a quarter of the corpus from training."""
    docs = read_text_table(spark, data_dir, "documents")
    model = fit_language_id_model(docs.filter(f"NOT {_held_out(4)}"))
    predictions = derive(identify_languages(docs, model), held_out=_held_out(4))
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "spans")


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by similarity to those labelled good, and sample the ones to keep."""
    docs, labels = (
        read_text_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return classify_quality(docs, labels)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text with a trigram model and a unigram baseline, using a one-seventh holdout."""
    docs = read_text_table(spark, data_dir, "documents")
    scores = derive(score_corpus(docs, f"NOT {_held_out(7)}"), held_out="NOT learned")
    count_columns = ("n_tokens", "n_known", "train_tokens")
    return scores.select(
        "doc_id", "held_out", *count_columns, "base_score", "score", "perplexity"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical ignoring whitespace, and keep the longest per group."""
    docs = read_text_table(spark, data_dir, "documents")
    marked = mark_exact_duplicates(
        derive(docs, text_sha256=f"sha2({TEXT_WITHOUT_WHITESPACE}, 256)")
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def archived_captures(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive every page as WARC, read the files back, and list the captures by URL and time."""
    folder = folder or new_temp_path(spark, "archives")
    write_archives(read_text_table(spark, data_dir, "pages"), folder)
    histories = build_capture_histories(index_records(read_archives(spark, folder)))
    record_columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return histories.select(*record_columns, "url_key", "position", "capture_no")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus at its original size with the sources weighted more evenly."""
    return mix_sources(read_text_table(spark, data_dir, "documents"))


def sampled_pieces(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each text as a sampled sequence of subword pieces, and check that it round-trips."""
    return encode(
        read_text_table(spark, data_dir, "documents"), load_vocabulary(model_path)
    )


def fingerprint_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle SimHashes are within Hamming distance 4."""
    docs = read_text_table(spark, data_dir, "documents")
    return find_similar_fingerprints(docs, SimHashConfig(shingle_words=4))


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each source's peers by term distribution divergence, and list its distinctive terms."""
    return audit_sources(read_text_table(spark, data_dir, "documents"))


def shared_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct conversation prefix and the savings from caching it."""
    trie = build_prefix_trie(read_text_table(spark, data_dir, "conversations"))
    return with_ending_digests(trie).drop(*NODE_KEY)
