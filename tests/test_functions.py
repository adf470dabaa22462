"""Tests for scalar expressions against hand-computed values and exact arithmetic."""

import math
from datetime import date, datetime, timedelta, timezone
from fractions import Fraction

import numpy as np
import pytest

from oddsmith.functions import numeric, odds, probability, text, times
from oddsmith.functions.sql import array, literal
from oddsmith.operators.frames import create_local_df


@pytest.fixture
def apply(spark):
    def evaluate_expression(expression: str, values, data_type: str = "string") -> list:
        df = create_local_df(spark, [(value,) for value in values], {"v": data_type})
        return [row[0] for row in df.selectExpr(expression).collect()]

    return evaluate_expression


def test_literals_round_trip(spark):
    values = [
        "it's \\ ${env:HOME} `x`\n",
        0.1,
        -3,
        -math.inf,
        True,
        None,
        date(2025, 10, 5),
        ["a"],
    ]
    values += [datetime(2025, 10, 5, 2, 30, 0, 1), timedelta(hours=6, microseconds=1)]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_timezone_aware_literal_is_converted_to_utc():
    noon_in_istanbul = datetime(2025, 10, 5, 12, tzinfo=timezone(timedelta(hours=3)))
    assert literal(noon_in_istanbul) == literal(datetime(2025, 10, 5, 9))


def test_integer_parsing_preserves_precision(apply):
    cases = {
        "12": 12,
        " 0012 ": 12,
        "12.0": 12,
        "+12.": 12,
        "1.20e1": 12,
        "1200E-2": 12,
        "-.5e1": -5,
        "0e999999999999": 0,
        "9007199254740993.000": 9007199254740993,
        "-9223372036854775808.0": -(2**63),
        "0" * 50 + "7." + "0" * 50: 7,
        "12." + "0" * 50 + "1": None,
        "9223372036854775808": None,
        "1e19": None,
        "1e999999999999": None,
        "12.5": None,
        "m12": None,
        "\t12": None,
        "12\n": None,
        ".": None,
        "": None,
        None: None,
    }
    assert apply(text.to_whole_number("v"), cases) == list(cases.values())


def test_to_double_rejects_nonstandard_number_formats(apply):
    values = ["2.5", " -1e2 ", "2,10", "1d", "0x1p3", "NaN", "-inf"]
    assert apply(text.to_double("v"), values) == [
        2.5,
        -100.0,
        None,
        None,
        None,
        None,
        None,
    ]
    assert apply(text.to_double("v", infinities=True), values[-2:]) == [None, -math.inf]


def test_label_null_markers_are_replaced_before_uppercasing(apply):
    labels = [" h ", "H\xa0", "", " nan", "None", "none", "üç", None]
    assert apply(text.tidy_label("v"), labels) == [
        "H",
        "H",
        None,
        None,
        None,
        "NONE",
        "ÜÇ",
        None,
    ]
    assert apply(text.parse_class_label("v", "ADH"), labels) == ["H", "H"] + [None] * 6


def test_parses_only_valid_timestamps_in_exact_format(apply):
    invalid = [
        "2025-11-31 15:00:00",
        "2025-10-05",
        "2025-10-05 24:00:00",
        "0000-01-01 00:00:00",
        "?",
    ]
    parsed = apply(times.parse_timestamp("v"), ["2025-10-05 02:30:00", *invalid])
    assert parsed == [datetime(2025, 10, 5, 2, 30)] + [None] * len(invalid)


def test_ratios_round_half_to_even(apply):
    pairs = [(num, denom) for denom in (7, 16, 32, 800, 20_000) for num in range(8)]
    ratio_expr = numeric.rounded_ratio("v[0]", "v[1]", 10_000)
    rounded = apply(ratio_expr, [*pairs, (0, 0)], "array<bigint>")
    assert rounded == [round(Fraction(10_000 * num, denom)) for num, denom in pairs] + [
        None
    ]


@pytest.mark.parametrize("bins", [2, 10, 15, 49, 100])
def test_confidence_bins_respect_floating_point_edges(apply, bins):
    edges = np.linspace(0, 1, bins + 1)
    values = np.concatenate([edges, np.nextafter(edges, 0), np.arange(101) / 100])
    expected = np.digitize(values, edges) - 1
    for closed, max_bin in ((False, bins), (True, bins - 1)):
        actual = apply(
            probability.confidence_bin("v", bins, closed=closed), values, "double"
        )
        assert actual == np.minimum(expected, max_bin).tolist()


def test_argmax_returns_first_class_on_tie(apply):
    p = ["v[0]", "v[1]", "v[2]", "v[3]"]
    rows = [[0.1, 0.4, 0.4, 0.1], [0.0, 0.25, 0.0, 0.75]]
    assert apply(probability.argmax(p), rows, "array<double>") == [1, 3]
    assert apply(probability.top_gap(p), rows, "array<double>") == [0.0, 0.5]
    assert apply(array(probability.one_hot("v", 3)), [1], "int") == [[0.0, 1.0, 0.0]]


def test_softmax_is_shift_invariant(apply):
    score_exprs = ["v[0]", "v[1]", "v[2]"]
    scores = [[0, 1, 2], [900, 901, 902]]
    unshifted, shifted = apply(
        array(probability.softmax(score_exprs)), scores, "array<double>"
    )
    assert (
        unshifted
        == shifted
        == pytest.approx(np.exp([0, 1, 2]) / np.exp([0, 1, 2]).sum())
    )


def test_odds_are_clamped_to_limits(apply):
    prices = apply(odds.probability_to_odds("v"), [0.0, 0.01, 0.5, 1.0, None], "double")
    assert prices == [15.0, 15.0, 2.12, 1.15, None]


def test_slippage_equal_to_limit_is_not_a_breach(apply):
    breach_expr = odds.exceeds_slippage_limit(odds.slippage_bps("2D", "v"), 50)
    assert apply(breach_expr, [1.99, 1.989, 1.0, math.nan], "double") == [
        False,
        True,
        None,
        None,
    ]
