"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except tokenization preserve the input schema, including extra columns. They also drop
rows with a null id and deduplicate by id, keeping the maximum text value. Empty input produces
empty output, and text is never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from oddsmith.llm.exact_duplicates import drop_exact_duplicates
from oddsmith.llm.importance import drop_low_quality
from oddsmith.llm.mixing import mixed_documents
from oddsmith.llm.near_duplicates import drop_near_duplicates
from oddsmith.llm.pieces import encode, load_vocabulary
from oddsmith.llm.tables import number_duplicate_rows, read_text_table
from oddsmith.sources.scratch import ScratchSpace, materialize


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents similar to those labeled high quality. Drops null and blank text."""
    return drop_low_quality(docs, read_text_table(spark, sf_dir, "labels"))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by whitespace-normalized text, treating null as empty.

    Keeps the longest document in each group, or the first on a tie.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster and all documents with no words."""
    return drop_near_duplicates(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones.

    Null is treated as its own source. Documents with no words are dropped.
    """
    return mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with subword sampling, resampling each duplicate row. Null text yields null ids."""
    return encode(
        number_duplicate_rows(docs), load_vocabulary(), key=("doc_id", "copy_no")
    )


STAGES = [
    ("quality_classifier", select_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", balance_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read_text_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
