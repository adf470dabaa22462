"""DataFrame helpers that take named SQL expressions."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oddsmith.functions.sql import all_of, quoted
from oddsmith.schema import Schema, to_ddl


def _alias_expressions(expressions: dict[str, str]) -> list[str]:
    return [f"{sql} AS {quoted(name)}" for name, sql in expressions.items()]


def project(df: DataFrame, /, *columns: str, **expressions: str) -> DataFrame:
    """Select the given columns, followed by the named expressions."""
    return df.selectExpr(*map(quoted, columns), *_alias_expressions(expressions))


def derive(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add the named expressions as columns, replacing any existing columns of the same name."""
    if not expressions:
        return df
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})


def aggregate(df: DataFrame, by: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by the given columns and compute the named aggregates."""
    return df.groupBy(*map(quoted, by)).agg(*map(expr, _alias_expressions(aggregates)))


def observe(df: DataFrame, /, **aggregates: str) -> tuple[DataFrame, Observation]:
    """Attach an ``Observation`` that collects the named aggregates during the next action."""
    observation = Observation()
    return (
        df.observe(observation, *map(expr, _alias_expressions(aggregates))),
        observation,
    )


def explode_rows(
    df: DataFrame, id_columns: Sequence[str], structs: Iterable[str]
) -> DataFrame:
    """Explode each row into one row per struct, with ``id_columns`` before the struct fields."""
    return df.selectExpr(
        *map(quoted, id_columns), f"inline(array({', '.join(structs)}))"
    )


def melt(df: DataFrame, id_columns: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns into ``feature`` and ``value`` rows, converting NaN to null."""
    values = {name: f"nanvl(double({quoted(name)}), NULL)" for name in columns}
    return project(df, *id_columns, **values).unpivot(
        list(map(quoted, id_columns)), None, "feature", "value"
    )


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast columns to match ``schema``, filling missing columns with null."""
    existing_columns = set(df.columns)
    values = {
        name: quoted(name) if name in existing_columns else "NULL" for name in schema
    }
    return project(
        df, **{name: f"CAST({values[name]} AS {schema[name]})" for name in schema}
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join with null-safe equality, so null keys match each other as they do in ``groupBy``."""
    aliases = {name: f"_joined_{position}" for position, name in enumerate(by)}
    condition = all_of(f"{quoted(name)} <=> {alias}" for name, alias in aliases.items())
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: Schema
) -> DataFrame:
    """Create a DataFrame of known size from a few driver-side rows, such as fitted parameters."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
