"""Helpers for building Spark SQL identifiers, literals and expressions."""

from __future__ import annotations

from collections.abc import Iterable


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_literal_list(values: Iterable[str]) -> str:
    """Format comma-separated string literals for `IN (...)` or `array(...)`."""
    return ", ".join(map(string, values))


def double(value: float) -> str:
    """Format a full-precision double literal. Without the `D` suffix, Spark would parse it as a decimal."""
    return f"{float(value)!r}D"


def let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` within the expression `body`, evaluating `value` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
