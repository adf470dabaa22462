"""Train, validation and test splits, and feature scaling fitted on the training set."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from oddsmith.functions.numeric import finite_or_null, is_finite
from oddsmith.functions.sql import double, decimal_literal, column_list, quoted
from oddsmith.functions.times import start_of_week
from oddsmith.operators.frames import aggregate, derive, melt, project
from oddsmith.operators.ordering import (
    ALL_ROWS,
    ROWS_BEFORE_CURRENT,
    number_rows,
    window_spec,
)
from oddsmith.session import get_shuffle_partitions
from oddsmith.settings import SEED, require_range

# Mean and standard deviation per column; None for a column with no finite values.
Scales = Mapping[str, tuple[float, float] | None]

_BUCKETS_PER_TASK = 16


def stratified_split(
    labeled: DataFrame,
    key: Sequence[str] | None = None,
    test_share: float = 0.333,
    folds: int = 5,
    seed: int = SEED,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``split`` and ``fold``, keeping exact class proportions in the test set and every fold.

    Each class is sorted by a seeded hash, returned in the ``draw`` column. The first ``test_share``
    of its rows, rounded half up, is held out and the rest are assigned to folds round-robin.
    The hash is computed from the unique ``key``, or the whole row if none is given, so the result
    does not depend on row order or partitioning.

    Rows are first counted in equal-width hash buckets, so they are shuffled only once, to be ranked
    within their bucket. The counts table has one row per class and bucket, and the number of
    buckets grows with ``num_partitions``.
    """
    require_range("test_share", test_share, 0, 1)
    require_range("folds", folds, 1)
    num_partitions = num_partitions or get_shuffle_partitions(labeled.sparkSession)
    key_cols = key or labeled.columns
    row_hash = f"xxhash64({seed}, {column_list(key_cols)})"
    bucket_bits = (num_partitions * _BUCKETS_PER_TASK).bit_length()
    hashed = derive(labeled, draw=row_hash, _bucket=f"{row_hash} >> {64 - bucket_bits}")
    bucket_cols = ["label", "_bucket"]
    offsets = project(
        aggregate(hashed, bucket_cols, n="count(*)"),
        *bucket_cols,
        _before=f"coalesce(sum(n) OVER {window_spec(['label'], ['_bucket'], ROWS_BEFORE_CURRENT)}, 0)",
        _size=f"sum(n) OVER {window_spec(['label'], ['_bucket'], ALL_ROWS)}",
    )
    with_offsets = hashed.repartition(num_partitions, *bucket_cols).join(
        broadcast(offsets), bucket_cols
    )
    rank = (
        f"_before + row_number() OVER {window_spec(bucket_cols, ['draw', *key_cols])}"
    )
    ranked = project(with_offsets, *labeled.columns, "draw", "_size", _rank=rank)
    n_test = f"bigint(floor(_size * {decimal_literal(test_share)} + 0.5))"
    return derive(
        ranked,
        split=f"IF(_rank <= {n_test}, 'test', 'train')",
        fold=f"IF(_rank <= {n_test}, NULL, int((_rank - {n_test} - 1) % {folds}))",
    ).drop("_rank", "_size")


def assign_ordered_folds(
    labeled: DataFrame, order_by: Sequence[str], folds: int
) -> DataFrame:
    """Add ``fold`` and ``class_rank`` by sorting each class into equal-sized contiguous folds.

    Rows with a null in the first ``order_by`` column sort last.
    """
    flagged = derive(labeled, _last=f"{quoted(order_by[0])} IS NULL")
    ranked = number_rows(
        flagged, ["label"], ["_last", *order_by], "class_rank", total="_size"
    )
    fold = f"int({folds} * (class_rank - 1) DIV _size)"
    return project(ranked, *labeled.columns, "class_rank", fold=fold)


def get_distinct_weeks(df: DataFrame, time_col: str) -> list[date]:
    """Return the sorted start dates (Mondays) of the weeks that contain data.

    The result is bounded by the date range, so it is safe to collect.
    """
    weeks = (
        project(df, week=start_of_week(quoted(time_col)))
        .filter("week IS NOT NULL")
        .distinct()
    )
    return sorted(row.week for row in weeks.collect())


def walk_forward_splits(
    df: DataFrame,
    time_col: str = "kickoff_utc",
    train_weeks: int = 3,
    validation_weeks: int = 1,
) -> DataFrame:
    """Replicate each row for every weekly fold it belongs to, adding ``test_week`` and ``role``.

    There is a fold for every week that has data and enough preceding weeks. Empty weeks still
    count, so training always ends before validation starts, and validation before the test week.
    """
    lookback_weeks = train_weeks + validation_weeks
    weeks = get_distinct_weeks(df, time_col)
    test_weeks = [
        week for week in weeks if (week - weeks[0]).days >= 7 * lookback_weeks
    ]
    exploded = df.selectExpr("*", f"explode(sequence(0, {lookback_weeks})) AS _ahead")
    with_roles = derive(
        exploded,
        test_week=f"date_add({start_of_week(quoted(time_col))}, 7 * _ahead)",
        role=f"""CASE
            WHEN _ahead = 0 THEN 'test'
            WHEN _ahead <= {validation_weeks} THEN 'validation'
            ELSE 'train'
        END""",
    )
    return with_roles.filter(with_roles["test_week"].isin(test_weeks)).drop("_ahead")


def fit_scales(train_df: DataFrame, columns: Sequence[str]) -> Scales:
    """Compute the mean and population standard deviation of each column's finite values.

    Constant columns get a standard deviation of 1.
    """
    stats = aggregate(
        melt(train_df, [], columns).filter(is_finite("value")),
        ["feature"],
        mean="IF(min(value) < max(value), avg(value), min(value))",
        deviation="IF(min(value) < max(value) AND stddev_pop(value) > 0, stddev_pop(value), 1D)",
    )
    return dict.fromkeys(columns) | {
        name: (mean, stddev) for name, mean, stddev in stats.collect()
    }


def standardize(df: DataFrame, scales: Scales) -> DataFrame:
    """Centre and scale columns. Non-finite values and columns whose scale is None become null."""
    scaled_exprs = dict.fromkeys(scales, "double(NULL)")
    for name, scale in scales.items():
        if scale is not None:
            mean, stddev = scale
            centred = f"{finite_or_null(quoted(name))} - {double(mean)}"
            scaled_exprs[name] = f"({centred}) * {double(1 / stddev)}"
    return derive(df, **scaled_exprs)
