"""Mergeable quantile sketches of non-negative values, represented as DataFrames.

A sketch counts values in logarithmically spaced buckets, so every quantile has a small *relative*
error (DDSketch; Masson, Rim and Lee, 2019). Merging sums the bucket counts, so it is exact and
results are independent of partitioning and order. A sketch of ratios of 32-bit counts has at most
2,200 buckets, regardless of the number of values.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from oddsmith.functions.sql import double
from oddsmith.operators.frames import aggregate, derive, project
from oddsmith.operators.ordering import ALL_ROWS, ROWS_THROUGH_CURRENT, window_spec

RELATIVE_ERROR = 0.01

_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# log(0) is undefined, so zero gets a sentinel bucket low enough that its value underflows to zero.
_ZERO_BUCKET = -1_000_000


def build_quantile_sketch(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sketch the non-null ``value`` column per group, returning ``by``, ``bucket`` and ``n``."""
    bucket = (
        f"IF(value > 0, ceil(ln(value) / {double(math.log(_GAMMA))}), {_ZERO_BUCKET})"
    )
    buckets = project(values.filter("value IS NOT NULL"), *by, bucket=bucket)
    return aggregate(buckets, [*by, "bucket"], n="count(*)")


def merge(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge any number of sketches, such as those from multiple batches, into one per group."""
    return aggregate(sketches, [*by, "bucket"], n="sum(n)")


def quantiles(
    sketches: DataFrame, by: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return each sketch's ``by``, count ``n``, and values at rank ``ceil(probability * n)``."""
    cumulative = derive(
        sketches,
        so_far=f"sum(n) OVER {window_spec(by, ['bucket'], ROWS_THROUGH_CURRENT)}",
        total=f"sum(n) OVER {window_spec(by, ['bucket'], ALL_ROWS)}",
    )

    def quantile_expr(probability: float) -> str:
        bucket = f"min(IF(so_far >= {double(probability)} * total, bucket, NULL))"
        return f"pow({double(_GAMMA)}, {bucket}) * {double(1 - RELATIVE_ERROR)}"

    return aggregate(
        cumulative,
        by,
        n="sum(n)",
        **{name: quantile_expr(p) for name, p in probabilities.items()},
    )
