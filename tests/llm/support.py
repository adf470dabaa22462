"""Synthetic texts and helpers for building small test DataFrames."""

import random
from collections.abc import Iterable, Mapping, Sequence

import xxhash
from pyspark.sql import DataFrame, Row, SparkSession

from oddsmith.llm.tables import TEXT_TABLES
from oddsmith.operators.frames import derive, create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    " one\n",
    "Été two three",
    "été two three",
    "no\u00a0break em\u2003space next\x85line unit\x1fseparator",
    "a a a a a a a a",
    "x y z x y z\n\nx y z\r\nx y z\n \n \nx y z",
    "nul\x00byte ▁mark 😀😀 日本語のテキスト <s> </s> #*$%&|<>",
    "12345 67890 !!!",
    "w" * 70_000,
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "words n kept keep_id group group_size bucket block rest row good key value n_tokens weight "
    "component_id cell host path verdict rule digest original position score ids seed epoch"
).split()


def generate_words(
    seed: object, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate random words. Different seeds are unlikely to produce overlapping words."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(n_words)]


def make_text_table(
    spark: SparkSession, name: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build the named text table from rows, padding missing trailing columns with nulls."""
    schema = TEXT_TABLES[name]
    return create_local_df(
        spark, [[*row, *[None] * (len(schema) - len(row))] for row in rows], schema
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition documents DataFrame with sequential IDs starting at 0."""
    return make_text_table(spark, "documents", enumerate(texts)).repartition(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return derive(df, **dict.fromkeys(CONFLICTING_COLUMN_NAMES, "'extra'"))


def collect_by_id(df: DataFrame, key_col: str = "doc_id") -> Mapping[int, Row]:
    """Collect rows into a dict keyed by ID, asserting that the IDs are unique."""
    rows = df.collect()
    rows_by_id = {row[key_col]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def spark_xxhash64(*values: bytes) -> int:
    """Reproduce Spark's ``xxhash64`` for values encoded as little-endian bytes."""
    digest = 42
    for value in values:
        digest = xxhash.xxh64_intdigest(value, digest)
    return digest - (digest >> 63 << 64)
