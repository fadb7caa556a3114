"""SQL expressions for handling missing values and parsing numeric strings."""

from __future__ import annotations

# Spark's casts also accept "NaN", "1d", hexadecimal and padded strings, so validate the format before casting.
INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?+"
_ZERO_PATTERN = r"[+-]?(?:0++\.?0*+|\.0++)(?:[eE][+-]?[0-9]++)?"


def nan_to_null(value: str) -> str:
    """Cast the value to a double, replacing NaN with null."""
    return f"nanvl(try_cast({value} AS DOUBLE), NULL)"


def is_finite(value: str) -> str:
    """Check that the value is neither infinite nor NaN, which Spark sorts above infinity."""
    return f"abs({value}) < double('inf')"


def finite_or_null(value: str) -> str:
    return f"IF({is_finite(value)}, {value}, NULL)"


def is_bigint(value: str) -> str:
    """Check that a double is an integer within the bigint range."""
    return f"({value} = rint({value}) AND {value} >= -power(2, 63) AND {value} < power(2, 63))"


def is_bigint_string(text: str) -> str:
    """Check that a string is an optionally signed integer within the bigint range."""
    in_range = f"octet_length({text}) < 19 OR try_cast({text} AS BIGINT) IS NOT NULL"
    return f"(NOT contains({text}, '.') AND {_full_match(text, INTEGER_PATTERN)} AND ({in_range}))"


def is_decimal_string(text: str) -> str:
    return _full_match(text, DECIMAL_PATTERN)


def parse_decimal(text: str) -> str:
    """Parse a decimal string as a double. Overflow returns infinity, and invalid input returns null."""
    return f"IF({is_decimal_string(text)}, CAST({text} AS DOUBLE), NULL)"


def parse_whole(text: str) -> str:
    """Parse an integer-valued string such as `7`, `-12.0` or `1e3` as a bigint without precision loss, else null."""
    as_decimal = f"try_cast({text} AS DECIMAL(38, 18))"
    return f"""CASE
        WHEN {_full_match(text, INTEGER_PATTERN)} THEN try_cast({text} AS BIGINT)
        WHEN {_full_match(text, _ZERO_PATTERN)} THEN 0
        WHEN abs({parse_decimal(text)}) BETWEEN 1 AND 1e19 THEN IF({as_decimal} % 1 = 0, try_cast({as_decimal} AS BIGINT), NULL)
    END"""


def _full_match(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'^{pattern}\z'"
