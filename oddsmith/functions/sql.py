"""Helpers for safely embedding identifiers and Python values in SQL strings."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from typing import Any


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column_list(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def double(value: float) -> str:
    """Build a double literal. SQL parses a bare ``0.1`` as decimal, which compares differently."""
    value = float(value)
    return f"({value!r}D)" if math.isfinite(value) else f"double('{value}')"


def decimal_literal(value: float) -> str:
    """Build a decimal literal from ``str(value)``, for use in monetary limits."""
    return f"({Decimal(str(value)):f}BD)"


def literal(value: Any) -> str:
    """Convert a Python value to a typed SQL literal. Naive datetimes are treated as UTC."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return f"({value})"
        case float():
            return double(value)
        case str():
            # Escape dollar signs to prevent Spark variable substitution inside the string.
            escaped = (
                value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            )
            return f"'{escaped}'"
        case datetime():
            utc = (
                value.astimezone(timezone.utc).replace(tzinfo=None)
                if value.tzinfo
                else value
            )
            return f"TIMESTAMP_NTZ '{utc.isoformat(sep=' ')}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case timedelta():
            return f"INTERVAL '{value.total_seconds():.6f}' SECOND"
        case list() | tuple():
            return array(map(literal, value))
    raise TypeError(f"no SQL literal for {value!r}")


def array(exprs: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(exprs)})"


def struct(**fields: str) -> str:
    """Build a struct from named expressions. Structs compare field by field, in argument order."""
    return f"struct({', '.join(f'{expr} AS {quoted(name)}' for name, expr in fields.items())})"


def total(terms: Iterable[str]) -> str:
    """Sum the given expressions from left to right."""
    return f"({' + '.join(terms)})"


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with ``AND``."""
    return f"({' AND '.join(conditions)})"


def is_in(value: str, options: Iterable[Any]) -> str:
    """Build an ``IN`` predicate that tests ``value`` against the given Python values."""
    return f"({value} IN ({', '.join(map(literal, options))}))"


def lookup(key: str, mapping: Mapping[Any, str]) -> str:
    """Build a ``CASE`` expression that looks up ``key`` in ``mapping``; null if not found."""
    cases = " ".join(
        f"WHEN {literal(value)} THEN {expr}" for value, expr in mapping.items()
    )
    return f"(CASE {key} {cases} END)" if mapping else "NULL"


def nth(index: str, exprs: Sequence[str]) -> str:
    """Select the expression at a zero-based index, or null if out of range."""
    return lookup(index, dict(enumerate(exprs)))


def matching_names(conditions: Mapping[str, str]) -> str:
    """Build an array of the names whose condition is true, preserving order."""
    matches = array(
        f"IF({expr}, {literal(name)}, NULL)" for name, expr in conditions.items()
    )
    return f"array_compact(CAST({matches} AS array<string>))"
