"""Type coercion, missing value imputation and feature table repair."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from oddsmith.functions import text
from oddsmith.functions.numeric import clip, finite_or_null
from oddsmith.functions.sql import double, literal, quoted, struct
from oddsmith.operators.frames import aggregate, derive, explode_rows, melt, project
from oddsmith.operators.ordering import order_statistics
from oddsmith.schema import INVERSE_ODDS_COLUMNS, KEY, LABEL, SCORE_COLUMNS, Schema

MAX_MISSING_TO_FILL = 0.95

_REBUILT_INVERSES = {
    name: f"IF(nanvl({odds}, 0D) > 0, 1D / {odds}, NULL)"
    for odds, name in INVERSE_ODDS_COLUMNS.items()
}


def nullify_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN and missing-value strings with null in the given columns (default: all)."""
    dtypes, clean_exprs = dict(df.dtypes), {}
    for name in dtypes if columns is None else columns:
        if dtypes[name] == "string":
            clean_exprs[name] = text.null_if_missing(quoted(name))
        elif dtypes[name] in ("double", "float"):
            clean_exprs[name] = f"nanvl({quoted(name)}, NULL)"
    return derive(df, **clean_exprs)


def coerce(df: DataFrame, schema: Schema) -> DataFrame:
    """Cast columns to ``schema``. Invalid values and fractions in integer columns become null."""
    dtypes = dict(df.dtypes)

    def build_cast_expr(name: str, dtype: str) -> str:
        string_expr = f"string({quoted(name)})"
        if dtype in ("bigint", "int"):
            return f"try_cast({text.to_whole_number(string_expr)} AS {dtype})"
        if dtype == "double" and dtypes[name] == "string":
            return text.to_double(string_expr, infinities=True)
        return f"try_cast({quoted(name)} AS {dtype})"

    to_cast = {name: dtype for name, dtype in schema.items() if dtypes[name] != dtype}
    return derive(
        df, **{name: build_cast_expr(name, dtype) for name, dtype in to_cast.items()}
    )


def coerce_key(df: DataFrame, key: str = KEY) -> DataFrame:
    """Cast the key to bigint: ``12.0`` becomes 12, while ``12.5`` and ``m12`` become null."""
    return coerce(df, {key: "bigint"})


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns to double. Invalid values become null."""
    return coerce(df, dict.fromkeys(columns, "double"))


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric columns."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric_cols if name not in exclude]


def measure_columns(df: DataFrame, label: str = LABEL) -> list[str]:
    """Return the numeric column names, excluding id, score and label columns."""
    numeric_cols = numeric_columns(df, exclude=(label, *SCORE_COLUMNS))
    return [name for name in numeric_cols if not name.endswith("_id")]


def columns_by_prefix(df: DataFrame, prefixes: Sequence[str]) -> list[str]:
    """Return the column names that start with any of the given prefixes."""
    return [name for name in df.columns if name.startswith(tuple(prefixes))]


def normalize_label(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Normalise the label column, if present, without dropping rows."""
    return (
        derive(df, **{label: text.tidy_label(quoted(label))})
        if label in df.columns
        else df
    )


def fill_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns to double, replacing null, NaN and infinite values with 0."""
    return derive(
        df,
        **{name: f"coalesce({finite_or_null(quoted(name))}, 0D)" for name in columns},
    )


def count_values(df: DataFrame) -> tuple[int, dict[str, int]]:
    """Return the row count and the number of non-null, non-NaN values per column."""
    dtypes = dict(df.dtypes)
    count_aggs = {
        name: f"count_if({has_value(name, dtypes[name])})" for name in df.columns
    }
    n_rows, *valid_counts = aggregate(df, [], _rows="count(*)", **count_aggs).collect()[
        0
    ]
    return n_rows, dict(zip(df.columns, valid_counts))


def has_value(name: str, kind: str) -> str:
    """Return a SQL predicate checking that a column of type ``kind`` is neither null nor NaN."""
    value = (
        f"nanvl({quoted(name)}, NULL)" if kind in ("double", "float") else quoted(name)
    )
    return f"({value} IS NOT NULL)"


def exact_medians(
    df: DataFrame, columns: Sequence[str], accuracy: int = 2_000
) -> DataFrame:
    """Return each ``feature`` and its ``median``, averaging the middle two values on even counts.

    A quantile sketch with a relative rank error of at most ``1 / accuracy`` first bounds each
    median. Clipping a column to those bounds preserves the median and collapses almost all values
    onto the two bounds. Tasks only count those, so only values in between are shuffled and sorted.
    """
    value_exprs = {name: f"nanvl(double({quoted(name)}), NULL)" for name in columns}
    quantiles = literal([0.5 - 4 / accuracy, 0.5 + 4 / accuracy])
    sketches = {
        n: f"percentile_approx({x}, {quantiles}, {accuracy})"
        for n, x in value_exprs.items()
    }
    # A single task merges every partition's sketch, so cap the number of partitions.
    coalesced_df = df.coalesce(df.sparkSession.sparkContext.defaultParallelism)
    column_bounds = zip(
        value_exprs.items(), aggregate(coalesced_df, [], **sketches).first()
    )
    clip_exprs = {
        name: clip(x, *bounds) if bounds else x for (name, x), bounds in column_bounds
    }
    long_df = melt(project(df, **clip_exprs), [], columns)
    middle_values_df = order_statistics(
        long_df, ["feature"], low="(n + 1) DIV 2", high="n DIV 2 + 1"
    )
    return project(
        middle_values_df, "feature", median="nanvl(low / 2 + high / 2, NULL)"
    )


def approx_fill_values(
    df: DataFrame,
    columns: Sequence[str],
    max_missing: float = MAX_MISSING_TO_FILL,
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute each column's approximate median fill value and fill count in a single pass.

    The relative rank error of each median is at most ``1 / accuracy``.
    """
    stats_aggs = {
        name: struct(
            feature=literal(name),
            n_values=f"count({value})",
            n_missing=f"count_if({value} IS NULL)",
            median=f"percentile_approx(double({value}), 0.5, {accuracy})",
        )
        for name, value in zip(columns, map(quoted, columns))
    }
    wide_df = aggregate(nullify_missing(df, columns), [], **stats_aggs)
    stats_df = explode_rows(wide_df, [], map(quoted, columns))
    missing_ratio = "try_divide(n_missing, n_missing + n_values)"
    is_fillable = f"n_missing > 0 AND {missing_ratio} < {double(max_missing)}"
    return project(
        stats_df,
        "feature",
        "n_values",
        n_filled=f"IF({is_fillable}, n_missing, 0L)",
        fill_value=f"IF({is_fillable}, median, NULL)",
    )


def fill_missing(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Replace null and NaN with each column's fill value, skipping columns without one."""
    fill_exprs = {
        name: f"coalesce(nanvl(double({quoted(name)}), NULL), {double(value)})"
        for name, value in fill_values.items()
        if value is not None
    }
    return derive(df, **fill_exprs)


@dataclass(frozen=True)
class Repair:
    """Feature table repair plan: inverse odds to rebuild, columns to drop and medians to impute."""

    n_rows: int
    rebuilt: tuple[str, ...]
    dropped: tuple[str, ...]
    medians: Mapping[str, float | None]

    @classmethod
    def learn(
        cls, features: DataFrame, max_missing: float = MAX_MISSING_TO_FILL
    ) -> "Repair":
        """Profile a feature table and build its repair plan.

        A measure column is imputed only if its missing ratio is below ``max_missing``.
        """
        df = _with_numeric_odds(features)
        inverse_to_odds = {
            name: odds
            for odds, name in INVERSE_ODDS_COLUMNS.items()
            if odds in df.columns
        }
        candidates = {
            f"_rebuilt_{name}": _REBUILT_INVERSES[name] for name in inverse_to_odds
        }
        n_rows, valid_counts = count_values(derive(df, **candidates))

        rebuilt_cols = []
        for name, odds in inverse_to_odds.items():
            rebuilt_count = valid_counts.pop(f"_rebuilt_{name}")
            if rebuilt_count and not valid_counts.get(name):
                rebuilt_cols.append(name)
                valid_counts[name] = rebuilt_count
            elif name in valid_counts and not valid_counts[odds]:
                # If the odds column is empty, drop its inverse too, even if it is populated.
                valid_counts[name] = 0
        df = derive(df, **{name: _REBUILT_INVERSES[name] for name in rebuilt_cols})

        incomplete_cols = [
            name for name in measure_columns(df) if valid_counts[name] < n_rows
        ]
        fillable_cols = [
            name
            for name in incomplete_cols
            if (n_rows - valid_counts[name]) / n_rows < max_missing
        ]
        medians = (
            dict(exact_medians(df, fillable_cols).collect()) if fillable_cols else {}
        )
        dropped_cols = tuple(
            name for name, count in valid_counts.items() if n_rows and not count
        )
        return cls(n_rows, tuple(rebuilt_cols), dropped_cols, medians)

    def apply(self, features: DataFrame) -> DataFrame:
        """Apply the repair plan and cast all measure columns to double."""
        df = _with_numeric_odds(features)
        df = derive(df, **{name: _REBUILT_INVERSES[name] for name in self.rebuilt})
        df = fill_missing(df.drop(*self.dropped), self.medians)
        return coerce_numeric(df, measure_columns(df))


def repair_features(
    features: DataFrame, max_missing: float = MAX_MISSING_TO_FILL
) -> DataFrame:
    """Normalise labels, rebuild inverse odds, drop empty columns and impute exact medians."""
    normalized_df = normalize_label(features)
    return Repair.learn(normalized_df, max_missing).apply(normalized_df)


def _with_numeric_odds(features: DataFrame) -> DataFrame:
    return coerce_numeric(
        features, [odds for odds in INVERSE_ODDS_COLUMNS if odds in features.columns]
    )
