"""SQL expressions for decimal odds."""

from collections.abc import Sequence

from oddsmith.functions.numeric import clip, round_for_comparison
from oddsmith.functions.sql import double, total


def is_valid_odds(odds: str) -> str:
    """Check that the odds are finite and greater than 1."""
    return f"({odds} > 1 AND {odds} < double('inf'))"


def book_sum(odds: Sequence[str]) -> str:
    """Sum the inverse odds. The excess over 1 is the bookmaker's margin (overround)."""
    return total(f"1D / {price}" for price in odds)


def implied_probability(price: str, odds: Sequence[str]) -> str:
    """Return the implied probability of ``price``, normalized to remove the margin in ``odds``."""
    return f"(1D / {price} / {book_sum(odds)})"


def expected_value(probability: str, odds: str) -> str:
    """Return the expected profit per unit stake."""
    return f"({probability} * {odds} - 1)"


def probability_to_odds(
    probability: str,
    margin: float = 1.06,
    min_odds: float = 1.15,
    max_odds: float = 15.0,
) -> str:
    """Return ``margin / probability`` clipped to the bounds, or ``max_odds`` for probability 0."""
    price = clip(f"try_divide({double(margin)}, {probability})", min_odds, max_odds)
    return f"IF({probability} = 0, {double(max_odds)}, {price})"


def slippage_bps(offered: str, filled: str) -> str:
    """Return slippage from offered to filled odds in basis points; positive means a worse fill."""
    both_valid = f"{is_valid_odds(offered)} AND {is_valid_odds(filled)}"
    return f"IF({both_valid}, 10000 * ({offered} - {filled}) / {offered}, NULL)"


def exceeds_slippage_limit(bps: str, limit: float) -> str:
    """Check if slippage exceeds the limit. Rounding makes 2.00 filled at 1.99 exactly 50 bps."""
    return f"({round_for_comparison(bps, 6)} > {double(limit)})"
