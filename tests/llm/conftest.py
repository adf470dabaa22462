"""Shared fixtures for the text tables."""

import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from oddsmith.llm.tables import TEXT_TABLES
from tests.llm.support import EDGE_CASE_TEXTS, generate_words

_EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "HTTP://WWW.Example.COM/en/1",
    "http://example.com",
    "http://example.com/EN/",
    "http://notexample.com/en/",
    "http://a.www.example.com/en/?x=http://b.net/es/",
    "http://example.com:8080/en/",
    "http://net/fr/#top",
    "x://É.NET/es/a b\r\nc",
    "http://example.net?/es/",
]
_EDGE_CASE_PAYLOADS = [
    None,
    "",
    "é" * 49 + "x",
    "é" * 50,
    "WARC/1.1\r\n\r\n" * 20,
    "\x00" * 300_000,
]

_EDGE_CASE_ROWS = {
    "documents": [
        {"doc_id": -1 - i, "text": text}
        for i, text in enumerate(
            [*EDGE_CASE_TEXTS, " ".join(generate_words(0, 3_000) * 3)] * 2
        )
    ],
    "pages": [
        {"page_id": -1 - i, "url": url, "html": html}
        for i, (url, html) in enumerate(
            zip(_EDGE_CASE_URLS, _EDGE_CASE_PAYLOADS * 2, strict=True)
        )
    ],
    "labels": [
        {"doc_id": -1},
        {"doc_id": -2, "quality": 1},
        {"doc_id": 10**12, "quality": 0},
    ],
    # Synthetic conversation turns.
    "conversations": [
        {"conv_id": conv_id, "turn": turn, "role": role, "text": text}
        for conv_id in (-1, -2, 2**62)
        for turn, role, text in [
            (None, None, None),
            (0, "b", "é"),
            (0, "a", "é"),
            (0, "a", "é"),
        ]
    ],
}


@pytest.fixture(scope="session")
def corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the medium-sized text tables with edge-case rows appended."""
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in _EDGE_CASE_ROWS.items():
        table = pq.read_table(
            Path(os.environ["TEST_DATA_DIR"], "sf0.01", f"{name}.parquet")
        )
        combined_table = pa.concat_tables(
            [table, pa.Table.from_pylist(rows, table.schema)]
        )
        pq.write_table(combined_table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_corpus(corpus: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TEXT_TABLES:
        schema = pq.read_schema(f"{corpus}/{name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="session")
def corpus_database(corpus: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TEXT_TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{corpus}/{name}.parquet'"
        )
    return connection
