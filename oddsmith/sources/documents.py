"""JSON I/O: single documents for run summaries and tables for grouped summaries."""

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from oddsmith.errors import MissingInputError
from oddsmith.schema import CLASSES
from oddsmith.sources.filesystem import FileSystem, path_exists, replacing


def write_json_document(
    spark: SparkSession, path: str, document: Any, indent: int | None = 2
) -> None:
    """Write a small JSON document, replacing any existing content at ``path``."""
    content = json.dumps(document, indent=indent, ensure_ascii=False, default=str)
    with replacing(spark, path) as staging_path:
        FileSystem(spark, staging_path).write_text(staging_path, content + "\n")


def read_json_document(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document, raising ``MissingInputError`` if it does not exist."""
    if not path_exists(spark, path):
        raise MissingInputError(f"there is no document at {path}")
    return json.loads(FileSystem(spark, path).read_text(path))


def read_summary(
    spark: SparkSession, path: str, classes: Sequence[str] = CLASSES
) -> dict[str, Any]:
    """Read an evaluation summary, defaulting to ``classes`` and empty metrics if it is missing."""
    summary = read_json_document(spark, path) if path_exists(spark, path) else {}
    return {"classes": list(classes), "metrics": {}, **summary}


def write_json(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as JSON Lines and read it back with the same schema."""
    with replacing(df.sparkSession, path) as staging_path:
        df.write.json(staging_path, ignoreNullFields=False)
    return df.sparkSession.read.json(path, schema=df.schema, mode="FAILFAST")
