"""Parse CSV files stored one per table row, each with its own header.

Spark's CSV reader applies one schema to all files and tolerates malformed quoting, so it cannot
validate deliveries. These expressions parse each file within its row, with no shuffle or Python UDF.

Format: comma-delimited with LF or CRLF line endings. Double-quoted fields may contain commas, line
breaks and doubled quotes; a quote inside an unquoted field is literal text. A leading byte-order
mark and empty lines are ignored.
"""

from pyspark.sql import DataFrame

from oddsmith.functions import text
from oddsmith.functions.sql import literal, quoted, struct
from oddsmith.operators.frames import project
from oddsmith.schema import Schema

_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"'
_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_LINE_END_PATTERN = r"\r?\n"
_LINE_PATTERN = (
    rf"\G({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:{_LINE_END_PATTERN}|\z)"
)
_VALID_QUOTING_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:(?:,|{_LINE_END_PATTERN}){_FIELD_PATTERN})*+\z"
)
_BYTE_ORDER_MARK = "\ufeff"


def _split_lines(body: str) -> str:
    """Return SQL that splits CSV text into non-empty lines, or is null on an unclosed quote."""
    return f"""array_remove(CASE
        WHEN NOT contains({body}, '"') THEN split({body}, {literal(_LINE_END_PATTERN)})
        WHEN {body} RLIKE {literal(_VALID_QUOTING_PATTERN)} THEN regexp_extract_all({body}, {literal(_LINE_PATTERN)})
    END, '')"""


def split_raw_fields(record: str) -> str:
    """Return SQL that splits a record into raw fields, preserving quotes."""
    fields_expr = (
        f"regexp_extract_all(concat({record}, ','), {literal(f'({_FIELD_PATTERN}),')})"
    )
    return f"""IF(contains({record}, '"'), {fields_expr}, split({record}, ','))"""


def unquote_field(field: str) -> str:
    """Return SQL that strips a field's enclosing quotes and unescapes doubled quotes."""
    quoted_prefix_pattern = literal(rf"\A{_QUOTED_FIELD_PATTERN}")
    unquoted_expr = f"""concat(
        replace(regexp_extract({field}, {quoted_prefix_pattern}), '""', '"'), regexp_replace({field}, {quoted_prefix_pattern}, '')
    )"""
    return f"""IF(startswith({field}, '"'), {unquoted_expr}, {field})"""


def _parse_fields(line: str) -> str:
    """Return SQL that splits a line into unquoted fields."""
    unquoted_expr = (
        f"transform({split_raw_fields(line)}, cell -> {unquote_field('cell')})"
    )
    return f"""IF(contains({line}, '"'), {unquoted_expr}, split({line}, ','))"""


def has_unclosed_quote(line: str) -> str:
    """Return SQL that checks for an unclosed quote, assuming the line starts outside quotes."""
    return f"({line} NOT RLIKE {literal(_VALID_QUOTING_PATTERN)})"


def has_more_fields(record: str, max_fields: int) -> str:
    """Return SQL that checks whether a raw record has more than ``max_fields`` fields."""
    pattern = rf"\A[\r\n]*+(?:{_FIELD_PATTERN},){{{max_fields}}}"
    return f"({record} RLIKE {literal(pattern)})"


def add_columns_without_inlining(df: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns without letting the optimizer inline their expressions.

    A plain projection would be inlined into downstream filters and higher-order functions and
    evaluated repeatedly. Generator output is never inlined.
    """
    return df.selectExpr("*", f"inline(array({struct(**expressions)}))")


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse ``content`` and replace it with ``header``, ``data_rows`` and ``error``.

    A file is malformed if it has no header, an unclosed quote or a row longer than its header.
    In that case, ``error`` gives the reason and both arrays are empty.
    """
    body_expr = f"IF(startswith(content, {literal(_BYTE_ORDER_MARK)}), substr(content, 2), content)"
    text_df = files_df.selectExpr(
        "* EXCEPT (content)", f"coalesce({body_expr}, '') AS body"
    )
    parsed_df = add_columns_without_inlining(
        text_df,
        grid=f"transform({_split_lines('body')}, line -> {_parse_fields('line')})",
    )
    validated_df = add_columns_without_inlining(
        parsed_df,
        error="""CASE
            WHEN grid IS NULL THEN 'unclosed quote'
            WHEN size(grid) = 0 THEN 'no header'
            WHEN array_max(transform(grid, cells -> size(cells))) > size(grid[0])
                THEN 'row longer than the header'
        END""",
    )
    return add_columns_without_inlining(
        validated_df,
        header="IF(error IS NULL, grid[0], array())",
        data_rows="IF(error IS NULL, slice(grid, 2, size(grid)), array())",
    ).drop("body", "grid")


def find_column_index(name: str) -> str:
    """Return SQL for the zero-based index of the first ``name`` in the header, or -1 if absent."""
    return f"int(array_position(header, {literal(name)}) - 1)"


def get_non_missing_values(column_index: str) -> str:
    """Return SQL for the non-missing values in one column of a parsed file."""
    values_expr = f"transform(data_rows, cells -> get(cells, {column_index}))"
    return f"filter({values_expr}, cell -> {text.is_present('cell')})"


def build_cast_expressions(schema: Schema) -> dict[str, str]:
    """Build SQL casts from strings to the schema's types. Missing or invalid values become null."""
    converters = {
        "bigint": text.to_whole_number,
        "double": text.to_double,
        "string": text.null_if_missing,
    }
    return {
        name: converters[data_type](quoted(name)) for name, data_type in schema.items()
    }


def explode_typed_rows(
    parsed_df: DataFrame, schema: Schema, *keep_columns: str
) -> DataFrame:
    """Explode parsed files into rows of ``keep_columns``, a 1-based ``row_no`` and schema columns.

    Fields are resolved by header name. Absent columns, missing values and values that cannot be
    cast become null.
    """
    indexed_df = add_columns_without_inlining(
        parsed_df, at=struct(**{name: find_column_index(name) for name in schema})
    )
    exploded_df = indexed_df.selectExpr(
        *keep_columns, "at", "posexplode(data_rows) AS (row_index, cells)"
    )
    field_exprs = {name: f"get(cells, at.{quoted(name)})" for name in schema}
    untyped_df = project(
        exploded_df, *keep_columns, row_no="row_index + 1L", **field_exprs
    )
    return project(
        untyped_df, *keep_columns, "row_no", **build_cast_expressions(schema)
    )
