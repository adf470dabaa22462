"""Tests for parallel reads of a single multiline CSV file against a sequential reader."""

import csv
import io
import random
from pathlib import Path

import pytest

from oddsmith.errors import MalformedInputError
from oddsmith.jobs.maintenance import import_export
from oddsmith.sources.workspace import Workspace

SCHEMA = {"id": "bigint", "text": "string", "more": "string"}


@pytest.fixture(scope="module")
def split(spark):
    """Create a Spark session that splits input files into very small partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "400")
    return session


def generate_edge_case_csv(seed: int, extra_tokens: tuple[str, ...] = ()) -> str:
    """Generate CSV text with fields that resemble records or blank lines, or span partitions."""
    rng = random.Random(seed)
    tokens = ['"', '""', ",", "\n", "\n\n", "\r\n", "7,a,b", " é", *extra_tokens]

    def generate_field() -> str:
        text = "".join(rng.choices(tokens, k=rng.choice([0, 1, 2, 5, 5, 5, 9])))
        return rng.choice(
            ['5" tall', "", "plain", *['"' + text.replace('"', '""') + '"'] * 4]
        )

    line_endings = ["\n", "\n", "\r\n", "\n\n"] if extra_tokens else ["\n"]
    records = [
        f"{n},{generate_field()},{generate_field()}{rng.choice(line_endings)}"
        for n in range(150)
    ]
    records[70] = '70,"' + "1,x,y\n" * 300 + '"\n'
    return "id,text,more\n" + "".join(records) + '150,"last\nline"'


def test_malformed_export_leaves_imported_table_unchanged(split, tmp_path):
    workspace = Workspace.at(split, str(tmp_path))
    path = Path(workspace.source("weather"))
    header = 'conditions,"match_id",conditions\n'
    path.parent.mkdir()
    path.write_text(header + '"NA",12.0,x\n\n"rain,\nwind",m1\n')
    imported = import_export(workspace, "weather").orderBy("row_no").collect()
    assert imported == [(1, 2, 12, *[None] * 4), (2, 4, *[None] * 4, "rain,\nwind")]

    # These files are intentionally malformed.
    unclosed_quote_csv = header + '"a\nb",1\n"never closed\n' + "x,2\n" * 300
    for content in (unclosed_quote_csv, header + '"a\nb",1,,\n', ""):
        path.write_text(content)
        with pytest.raises(MalformedInputError):
            import_export(workspace, "weather")
    assert (
        sorted(split.read.parquet(workspace.table("imported_weather")).collect())
        == imported
    )
