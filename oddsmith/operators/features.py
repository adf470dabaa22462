"""Join the match sources into one wide feature table."""

import logging
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame

from oddsmith.errors import MissingInputError
from oddsmith.functions.numeric import is_finite
from oddsmith.functions.sql import quoted, total
from oddsmith.operators.cleaning import coerce_key, nullify_missing
from oddsmith.operators.frames import aggregate, derive, project, union_all
from oddsmith.operators.skew import left_join_all
from oddsmith.schema import (
    INVERSE_ODDS_COLUMNS,
    KEY,
    PRE_MATCH_MEASURE_COLUMNS,
    get_measure_columns,
)

log = logging.getLogger(__name__)


def build_features(
    sources: Mapping[str, DataFrame],
    base: str = "fixtures",
    key: str = KEY,
    match_null_keys: bool = False,
) -> DataFrame:
    """Left-join the other sources to ``base``, nullify missing-value markers and add inverse odds.

    Duplicate join keys fan out rows. Base rows with a null key are kept but match nothing, unless
    ``match_null_keys`` is set. Sources without the key column are skipped. Colliding column names
    get the suffix ``_x`` in the earlier source and ``_y`` in the later one.
    """
    if base not in sources or key not in sources[base].columns:
        raise MissingInputError(f"source {base} is absent, empty or lacks {key}")
    tables = []
    for name in dict.fromkeys([base, *sources]):
        if key not in sources[name].columns:
            log.warning("source %s lacks %s and is skipped", name, key)
            continue
        table = coerce_key(sources[name], key)
        existing_columns = {column for df in tables for column in df.columns} - {key}
        if collisions := existing_columns.intersection(table.columns):
            tables = [_add_suffix(df, collisions, "_x") for df in tables]
            table = _add_suffix(table, collisions, "_y")
        tables.append(table)

    if match_null_keys:
        key_exprs = {
            "_keyless": f"{quoted(key)} IS NULL",
            key: f"coalesce({quoted(key)}, 0)",
        }
        tables = [derive(table, **key_exprs) for table in tables]
        joined = left_join_all(tables[0], tables[1:], [key, "_keyless"])
        joined = derive(joined, **{key: f"IF(_keyless, NULL, {quoted(key)})"}).drop(
            "_keyless"
        )
    else:
        joined = left_join_all(tables[0], tables[1:], [key])
    return with_inverse_odds(nullify_missing(joined))


def _add_suffix(df: DataFrame, columns: Collection[str], suffix: str) -> DataFrame:
    return df.withColumnsRenamed({name: name + suffix for name in columns})


def with_inverse_odds(df: DataFrame) -> DataFrame:
    """Add inverse odds if all three odds columns are present. Odds of 0 yield null."""
    if not set(INVERSE_ODDS_COLUMNS) <= set(df.columns):
        return df
    return derive(
        df,
        **{
            name: f"try_divide(1D, {odds})"
            for odds, name in INVERSE_ODDS_COLUMNS.items()
        },
    )


def compute_completeness(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the fraction of measures with a finite value per match, overall and pre-match."""
    measures = list(
        dict.fromkeys([*get_measure_columns(*sources), *PRE_MATCH_MEASURE_COLUMNS])
    )

    def build_bitmask(names: Sequence[str]) -> str:
        return total(
            f"IF({is_finite(quoted(n))}, {1 << measures.index(n)}L, 0L)" for n in names
        )

    bitmasks = union_all(
        project(df, KEY, flags=build_bitmask(get_measure_columns(name)))
        for name, df in sources.items()
    )
    pre_match_mask = sum(
        1 << measures.index(name) for name in PRE_MATCH_MEASURE_COLUMNS
    )
    return aggregate(
        bitmasks,
        [KEY],
        share=f"bit_count(bit_or(flags)) / {len(measures)}",
        pre_match_share=f"bit_count(bit_or(flags) & {pre_match_mask}) / {len(PRE_MATCH_MEASURE_COLUMNS)}",
    )
