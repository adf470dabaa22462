"""Numeric expressions that safely handle NaN, infinities and rounding boundaries."""

from oddsmith.functions.sql import double


def is_finite(value: str) -> str:
    """Check that a value is finite, propagating nulls. Spark orders NaN above infinity."""
    return f"(abs(double({value})) < double('inf'))"


def finite_or_null(value: str) -> str:
    """Return the value as a double if it is finite, otherwise null."""
    return f"IF({is_finite(value)}, double({value}), NULL)"


def clip(value: str, low: float, high: float) -> str:
    """Clip the value to ``[low, high]``, preserving nulls."""
    return f"IF({value} IS NULL, NULL, least(greatest({value}, {double(low)}), {double(high)}))"


def round_for_comparison(value: str, decimals: int = 9) -> str:
    """Round the value so floating-point error cannot affect a threshold check or ranking."""
    return f"(rint(({value}) * 1e{decimals}) / 1e{decimals})"


def rounded_ratio(numerator: str, denominator: str, scale: int) -> str:
    """Return ``scale * numerator / denominator`` rounded half-even to an integer.

    Both operands are counts, and a zero denominator yields null. Integer arithmetic detects exact
    ties that floating-point arithmetic could miss.
    """
    scaled = f"({scale}L * {numerator})"
    divisor = f"nullif({denominator}, 0)"
    quotient = f"({scaled} DIV {divisor})"
    return (
        f"({quotient} + int(2 * ({scaled} % {divisor}) + {quotient} % 2 > {divisor}))"
    )


def pearson(x: str, y: str) -> str:
    """Build a Pearson correlation aggregate for non-null inputs; null if either is constant."""
    correlation = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return f"IF(min({x}) < max({x}) AND min({y}) < max({y}), {correlation}, NULL)"
