"""Text table readers and helpers for filtering rows by id without shuffling the text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from oddsmith.functions.sql import column_list, quoted
from oddsmith.operators.frames import aggregate, conform_to_schema, derive, project
from oddsmith.session import BATCH_DEFAULTS, apply_defaults, get_shuffle_partitions
from oddsmith.sources.catalog import table_path
from oddsmith.sources.scratch import checkpoint, materialize

TEXT_TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}

# Keep Arrow batches small: each is copied several times off-heap on its way to a Python worker.
TEXT_DEFAULTS = {**BATCH_DEFAULTS, "spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

# Broadcasting a million rows of a few numeric columns takes tens of megabytes.
BROADCAST_ROWS = 1_000_000
_COPIES_PER_SLICE = 256


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the ``TEXT_TABLES`` from ``data_dir`` and conform it to its declared schema."""
    apply_defaults(spark, TEXT_DEFAULTS)
    return conform_to_schema(
        spark.read.parquet(table_path(data_dir, name)), TEXT_TABLES[name]
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``BROADCAST_ROWS`` rows.

    Expects a materialized DataFrame of fixed-width columns. Broadcasting avoids shuffling the text
    side of a join; larger tables fall back to a shuffle join.
    """
    return broadcast(df) if df.count() <= BROADCAST_ROWS else df


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and delete its shuffle files without waiting for garbage collection."""
    checkpointed = checkpoint(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", by: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep one row per id.

    Among duplicates, the row with the greatest ``by`` value is kept. Only ids are shuffled to
    detect duplicates, and deduplication is skipped if there are none.
    """
    non_null = df.filter(f"{quoted(key)} IS NOT NULL")
    dup_ids = aggregate(non_null, [key], n="count(*)").filter("n > 1").select(key)
    if dup_ids.count() == 0:
        return non_null
    row = f"struct({column_list(df.columns)})"
    max_row = f"max_by({row}, struct({quoted(by)}, to_json({row})))"
    deduped = aggregate(non_null.join(dup_ids, key, "semi"), [key], row=max_row).select(
        "row.*"
    )
    return deduped.unionByName(non_null.join(dup_ids, key, "anti"))


def select_texts_with_unique_ids(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated with :func:`deduplicate_by_id`."""
    return deduplicate_by_id(
        project(docs, doc_id="bigint(doc_id)", text="string(text)")
    )


def join_ids(
    df: DataFrame, ids: DataFrame, how: str = "inner", key: str = "doc_id"
) -> DataFrame:
    """Join ``df`` to the distinct rows of ``ids`` on an integer key.

    Any other columns of ``ids`` should have low cardinality. Ids are packed into bitmaps of 64
    consecutive values per word, so tens of millions of sequential ids still fit in a small
    broadcast, while sparse ids need no more rows than they would unpacked.
    """
    value_cols = ids.drop(key).columns
    id_expr = f"bigint({quoted(key)})"
    word = f"shiftright({id_expr}, 6)"
    bit = f"shiftleft(1L, int({id_expr} & 63))"
    id_bits = project(ids, *value_cols, word=word, bit=bit)
    bitmaps = materialize(aggregate(id_bits, [*value_cols, "word"], bits="bit_or(bit)"))
    condition = (expr(word) == bitmaps["word"]) & (
        expr(bit).bitwiseAND(bitmaps["bits"]) != 0
    )
    joined = df.join(broadcast_if_small(bitmaps), condition, how)
    return joined.select(df["*"], *(bitmaps[name] for name in value_cols))


def exclude_ids(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in ``excluded_ids``, preserving column order."""
    return join_ids(docs, excluded_ids.select("doc_id"), "anti")


def number_duplicate_rows(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``text`` with a zero-based ``copy_no`` within that pair.

    Text is shuffled only for duplicate ids. To avoid skew, duplicates are counted and regenerated
    in slices, so no task receives every copy of a row. Rows with a null id all get ``copy_no`` 0.
    """
    texts = project(docs, doc_id="bigint(doc_id)", text="string(text)")
    id_counts = aggregate(texts, ["doc_id"], n="count(doc_id)")
    dup_ids = materialize(id_counts.filter("n > 1").select("doc_id"))
    copy_counts = aggregate(
        join_ids(texts, dup_ids, "semi"), texts.columns, n="count(*)"
    )
    slices = derive(
        copy_counts, low=f"explode(sequence(0L, n - 1, {_COPIES_PER_SLICE}))"
    )
    repartitioned = slices.repartition(
        get_shuffle_partitions(docs.sparkSession), "doc_id", "low"
    )
    copy_no_expr = f"explode(sequence(low, least(low + {_COPIES_PER_SLICE}, n) - 1))"
    non_duplicates = derive(exclude_ids(texts, dup_ids), copy_no="0L")
    return non_duplicates.unionByName(
        project(repartitioned, *texts.columns, copy_no=copy_no_expr)
    )
