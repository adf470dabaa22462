"""Tests for parsing delivered files, using Python's CSV reader as the reference."""

import csv
import io
import random

from oddsmith.sources.csv_text import parse_files
from tests.support import make_input_table


def read_with_python(content: str) -> tuple[list[list[str]], str | None]:
    # Append a sentinel row to detect unclosed quotes: an open quoted field would consume it.
    *rows, last_row = filter(
        None, csv.reader(io.StringIO(content + "\nend", newline=""))
    )
    if last_row != ["end"]:
        return [], "unclosed quote"
    if not rows:
        return [], "no header"
    if max(map(len, rows)) > len(rows[0]):
        return [], "row longer than the header"
    return rows, None


def parse_csv_contents(
    spark, contents: list[str]
) -> list[tuple[list[list[str]], str | None]]:
    files = [
        {"file_id": file_id, "content": text} for file_id, text in enumerate(contents)
    ]
    parsed = (
        parse_files(make_input_table(spark, "raw_files", files))
        .orderBy("file_id")
        .collect()
    )
    return [
        ([row.header, *row.data_rows] if row.header else [], row.error)
        for row in parsed
    ]


def test_parser_matches_python_csv_reader_on_random_input(spark):
    # The inputs are synthetic, and most are intentionally malformed.
    rng = random.Random(1)
    tokens = ["a", "é", " ", ",", ",", '"', '"', '""', "\n", "\r\n", "\\"]
    contents = [
        rng.choice(["", "a,b,c,d\n"])
        + "".join(rng.choices(tokens, k=rng.randrange(14)))
        for _ in range(3000)
    ]
    expected = list(map(read_with_python, contents))
    assert len({error for _, error in expected}) == 4
    assert parse_csv_contents(spark, contents) == expected


def test_large_files_and_fields_are_not_truncated(spark):
    field = 'x"\n,' * 50_000
    quoted = '"' + field.replace('"', '""') + '"'
    ((rows, error),) = parse_csv_contents(
        spark, ["a,b\n" + '1,"2"\n' * 50_000 + f"3,{quoted}"]
    )
    assert (error, len(rows), rows[-1]) == (None, 50_002, ["3", field])
