"""SQL expressions for parsing labels, numbers and missing values from raw strings."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from oddsmith.functions.sql import literal, is_in

# Strings that represent a missing value.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "nan", "NaN", "null", "NULL", "None")

# Strings that represent a missing label after trimming whitespace.
EMPTY_LABELS = ("", "nan", "NaN", "None")

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_INTEGER = literal(r"\A *+[+-]?[0-9]++ *+\z")
_INFINITY = literal(r"\A *+[+-]?(?i:inf|infinity) *+\z")
# Capture groups: sign, integer part, fractional part, exponent.
_NUMBER = literal(
    r"\A *+([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))? *+\z"
)


def strip(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def is_present(text: str) -> str:
    """Check that the text is not a missing-value marker, propagating nulls."""
    return f"(NOT {is_in(text, MISSING_MARKERS)})"


def null_if_missing(text: str) -> str:
    """Replace missing-value markers with null, leaving other values unchanged."""
    return f"IF({is_present(text)}, {text}, NULL)"


def upper(text: str) -> str:
    """Convert to uppercase. ASCII input skips Spark's ``upper``, whose first call takes seconds."""
    ascii_upper = f"translate({text}, '{ascii_lowercase}', '{ascii_uppercase}')"
    return f"IF(length({text}) < octet_length({text}), upper({text}), {ascii_upper})"


def tidy_label(text: str) -> str:
    """Trim, replace empty labels with null, then uppercase, so ``none`` becomes ``NONE``."""
    return f"IF({is_in(strip(text), EMPTY_LABELS)}, NULL, {upper(strip(text))})"


def parse_class_label(text: str, classes: Sequence[str]) -> str:
    """Parse a class label, ignoring case and surrounding whitespace; null if unknown."""
    position = f"int(array_position({literal(list(classes))}, {upper(strip(text))}))"
    return f"IF({is_in(text, classes)}, {text}, get({literal(list(classes))}, {position} - 1))"


def is_number(text: str) -> str:
    """Match ASCII digits with an optional sign, decimal point, exponent and surrounding spaces."""
    return f"({text} RLIKE {_NUMBER})"


def is_plain_integer(text: str) -> str:
    """Check that the text is a 64-bit integer with no decimal point or exponent."""
    return f"({text} RLIKE {_INTEGER} AND try_cast({text} AS bigint) IS NOT NULL)"


def to_double(text: str, *, infinities: bool = False) -> str:
    """Parse a double, or null if invalid. Stricter than Spark's cast, which accepts ``1d``."""
    is_valid = (
        f"{is_number(text)} OR {text} RLIKE {_INFINITY}"
        if infinities
        else is_number(text)
    )
    return f"IF({is_valid}, try_cast({text} AS double), NULL)"


def to_whole_number(text: str) -> str:
    """Parse a 64-bit integer (e.g. ``0012``, ``12.0``, ``1.2e1``), or null if invalid.

    Shifts the decimal point in the string to avoid losing precision in a double or decimal cast.
    """
    sign, integer, fraction, exponent = (
        f"regexp_extract({text}, {_NUMBER}, {group})" for group in (1, 2, 3, 4)
    )
    digits = f"trim(TRAILING '0' FROM concat({integer}, {fraction}))"
    n_zeros = f"(coalesce(try_cast({exponent} AS double), 0) + length({integer}) - length({digits}))"
    return f"""CASE
        WHEN {text} RLIKE {_INTEGER} THEN try_cast({text} AS bigint)
        WHEN NOT {is_number(text)} THEN NULL
        WHEN {digits} = '' THEN 0L
        WHEN {n_zeros} BETWEEN 0 AND 18
            THEN try_cast(concat({sign}, {digits}, repeat('0', int({n_zeros}))) AS bigint)
    END"""
