"""Data profiling: table shapes, missing values, label counts and column statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from oddsmith.functions.numeric import finite_or_null, is_finite, rounded_ratio
from oddsmith.functions.sql import (
    array,
    double,
    decimal_literal,
    literal,
    matching_names,
    quoted,
    struct,
    total,
)
from oddsmith.operators.cleaning import columns_by_prefix, has_value
from oddsmith.operators.frames import (
    aggregate,
    derive,
    explode_rows,
    melt,
    project,
    union_all,
)
from oddsmith.operators.ordering import number_rows
from oddsmith.schema import KEY, LABEL, XG_PREFIXES
from oddsmith.session import run_concurrently


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its name, row count, column count and column names."""
    return union_all(
        aggregate(
            df,
            [],
            name=literal(name),
            n_rows="count(*)",
            n_columns=literal(len(df.columns)),
            column_names=f"CAST({literal(df.columns)} AS array<string>)",
        )
        for name, df in tables.items()
    )


def _count_missing(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Return ``n_rows`` and missing counts per group, plus a map from column to count alias."""
    dtypes = dict(df.dtypes)
    aliases = {column: f"missing_{i}" for i, column in enumerate(columns)}
    count_exprs = {
        aliases[c]: f"count_if(NOT {has_value(c, dtypes[c])})" for c in columns
    }
    return aggregate(df, by, n_rows="count(*)", **count_exprs), aliases


def missing_profile(
    df: DataFrame, by: Sequence[str] = (), columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the missing count and percentage (to two decimal places) per group and column."""
    counts, aliases = _count_missing(
        df, by, columns or [c for c in df.columns if c not in by]
    )
    column_structs = (
        struct(column_name=literal(column), n_rows="n_rows", n_missing=alias)
        for column, alias in aliases.items()
    )
    percentage = f"{rounded_ratio('n_missing', 'n_rows', 10_000)} / 100"
    return derive(explode_rows(counts, by, column_structs), missing_pct=percentage)


def quality_status_expressions(
    total_bps: str, n_columns: str, warn_pct: float
) -> dict[str, str]:
    """Build the SQL expressions for ``missing_pct`` and ``status``.

    ``total_bps`` is the sum of the per-column missing rates, each rounded to whole basis points.
    """
    return {
        "missing_pct": f"try_divide({total_bps}, 100 * {n_columns})",
        "status": f"IF({total_bps} < {decimal_literal(warn_pct)} * 100 * {n_columns}, 'OK', 'WARNING')",
    }


def source_quality(df: DataFrame, warn_pct: float = 10.0) -> DataFrame:
    """Return one row with the record count, mean missing percentage and OK or WARNING status."""
    counts, aliases = _count_missing(df, [], df.columns)
    total_bps = total(
        rounded_ratio(alias, "n_rows", 10_000) for alias in aliases.values()
    )
    totals = project(counts, records="n_rows", hundredths=total_bps)
    return project(
        totals,
        "records",
        **quality_status_expressions("hundredths", str(len(aliases)), warn_pct),
    )


def check_coverage(
    df: DataFrame,
    prefixes: Sequence[str] = XG_PREFIXES,
    by: Sequence[str] = (),
    warn_threshold: float = 0.20,
) -> DataFrame:
    """Check coverage of columns matching ``prefixes``, per group and overall (scope ``all``).

    FAIL means that a column is entirely missing. WARN means that no column matches, or that the
    highest missing rate, rounded to three decimal places, exceeds ``warn_threshold``.
    """
    counts, aliases = _count_missing(df, by, sorted(columns_by_prefix(df, prefixes)))
    sum_exprs = {
        name: f"coalesce(sum({name}), 0L)" for name in ("n_rows", *aliases.values())
    }
    scopes = [aggregate(counts, [], scope="'all'", **sum_exprs)]
    if by:
        scopes.append(derive(counts, scope=literal(", ".join(by))))
    max_missing_count = f"bigint(array_max({array(aliases.values())}))"
    coverage = project(
        union_all(scopes),
        "scope",
        *by,
        "n_rows",
        max_missing_rate=f"{rounded_ratio(max_missing_count, 'n_rows', 1000)} / 1000",
        empty_columns=matching_names(
            {column: f"{n} = n_rows" for column, n in aliases.items()}
        ),
    )
    return derive(
        coverage,
        status=f"""CASE
            WHEN size(empty_columns) > 0 THEN 'FAIL'
            WHEN max_missing_rate <= {double(warn_threshold)} THEN 'OK'
            ELSE 'WARN'
        END""",
    )


def unlabeled_sample(
    df: DataFrame, label: str = LABEL, key: str = KEY, n: int = 5
) -> DataFrame:
    """Return the ``n`` smallest distinct non-null keys among the unlabeled rows."""
    keys = project(
        df.filter(f"{quoted(label)} IS NULL AND {quoted(key)} IS NOT NULL"), key
    )
    return keys.distinct().orderBy(quoted(key)).limit(n)


def label_distribution(df: DataFrame, label: str = LABEL, key: str = KEY) -> DataFrame:
    """Return the count, share and rank of each raw label, with sample keys for the null label."""
    counts = aggregate(df, [label], n_rows="count(*)", rarity="-count(*)")
    counts = derive(counts, unlabeled=f"{quoted(label)} IS NULL")
    total_rows, sample, ranked = run_concurrently(
        df.sparkSession,
        df.count,
        unlabeled_sample(df, label, key).collect,
        lambda: number_rows(counts, ["unlabeled"], ["rarity", label], "position"),
    )
    sample_keys = f"CAST({literal([row[0] for row in sample])} AS array<bigint>)"
    return project(
        ranked,
        label,
        "n_rows",
        total_rows=f"{total_rows}L",
        share=f"try_divide(n_rows, {total_rows}L)",
        frequency_rank="IF(unlabeled, NULL, int(position))",
        sample_match_ids=f"IF(unlabeled, {sample_keys}, array())",
    )


def screen_features(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Flag whether each column is usable for training in each group.

    ``keep_strict`` requires a finite value in every row and at least two distinct values.
    ``keep_baseline`` requires two distinct values after filling null and non-finite values with 0.
    """
    melted = derive(
        melt(df, by, columns), filled=f"coalesce({finite_or_null('value')}, 0D)"
    )
    has_variance = "min(filled) < max(filled)"
    return aggregate(
        melted,
        [*by, "feature"],
        missing_rate="count_if(value IS NULL) / count(*)",
        keep_strict=f"count_if({is_finite('value')}) = count(*) AND {has_variance}",
        keep_baseline=has_variance,
        filled_variance=f"CASE WHEN {has_variance} THEN var_samp(filled) WHEN count(*) > 1 THEN 0D END",
    )


def select_usable_features(
    df: DataFrame, columns: Sequence[str], max_missing: float = 0.0
) -> list[str]:
    """Return the finite, non-constant columns whose null rate is at most ``max_missing``."""
    if not columns:
        return []
    is_usable = f"""
        count_if(value IS NULL) / count(*) <= {double(max_missing)}
        AND bool_and({is_finite("value")}) AND min(value) < max(value)
    """
    usable_flags = dict(
        aggregate(melt(df, [], columns), ["feature"], usable=is_usable).collect()
    )
    return [name for name in columns if usable_flags.get(name)]


def approx_distinct(value: str) -> str:
    """Return a SQL aggregate for the HyperLogLog distinct count (standard error below 1%)."""
    return f"hll_sketch_estimate(hll_sketch_agg(IF({value} IS NULL, NULL, xxhash64({value})), 14))"


def sketch_features(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the range, approximate distinct count and approximate quantiles of finite values."""
    finite_values = project(
        df, *by, **{name: finite_or_null(quoted(name)) for name in columns}
    )
    sketches = {
        name: struct(
            feature=literal(name),
            n_values=f"count({value})",
            min_value=f"min({value})",
            max_value=f"max({value})",
            approx_distinct=approx_distinct(value),
            quantiles=f"percentile_approx({value}, array(0.05, 0.5, 0.95), 1000)",
        )
        for name, value in zip(columns, map(quoted, columns))
    }
    stats = explode_rows(
        aggregate(finite_values, by, **sketches), by, map(quoted, columns)
    )
    quantiles = {"p05": "quantiles[0]", "p50": "quantiles[1]", "p95": "quantiles[2]"}
    return derive(stats.filter("n_values > 0"), **quantiles).drop("quantiles")
