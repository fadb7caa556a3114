"""Strict parsing of JSON objects whose keys and value types are not known in advance."""

from __future__ import annotations

from collections.abc import Iterable

from riskframe.functions.numbers import finite_or_null, parse_decimal
from riskframe.functions.sql_text import let

_STRICT_JSON_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"


def parse_numeric_fields(body: str, keys: Iterable[str]) -> str:
    """Parse `body` into a struct with one double per key. `unfit` is set on malformed JSON or a type mismatch."""
    schema = ", ".join([*(f"{key} double" for key in keys), "unfit string"])
    return f"from_json({body}, '{schema}', map({_STRICT_JSON_OPTIONS}, 'columnNameOfCorruptRecord', 'unfit'))"


def ends_at_first_brace(body: str) -> str:
    """Check cheaply that an object has no trailing content. Only works for objects without nested objects."""
    return f"(endswith({body}, '}}') AND octet_length(substring_index({body}, '}}', 1)) = octet_length({body}) - 1)"


def is_object(body: str) -> str:
    """Check that `body` is exactly one JSON object.

    `from_json` stops after the first value and ignores trailing content, so the body is parsed as the first element
    of an array that must end with a sentinel. The sentinel is the body's own hash, which the body cannot contain.
    """
    sentinel = f"string(xxhash64({body}))"
    json_array = f"""concat('[', {body}, ',{{"end":"', {sentinel}, '"}}]')"""
    items = f"from_json({json_array}, 'array<map<string,string>>', map({_STRICT_JSON_OPTIONS}))"
    return let(
        "items",
        items,
        f"(size(items) = 2 AND items[0] IS NOT NULL AND items[1]['end'] = {sentinel}) IS TRUE",
    )


def _texts(body: str, field_map: str) -> str:
    """Return the values of `field_map`, quoting the strings "true" and "false" to distinguish them from booleans.

    Only bodies with such a value are reparsed, with both words replaced by `null`: booleans become null, while
    strings remain non-null.
    """
    values = f"map_values({field_map})"
    reparsed_values = f"map_values(from_json(regexp_replace({body}, 'true|false', 'null'), 'map<string,string>'))"
    return f"""IF(array_contains({values}, 'true') OR array_contains({values}, 'false'),
        zip_with({values}, {reparsed_values},
            (text, survivor) -> IF(text IN ('true', 'false') AND survivor IS NOT NULL, concat('"', text, '"'), text)),
        {values})"""


def extract_fields_as_strings(body: str, keys: str) -> str:
    """Extract the value of each key in the array `keys` from a valid JSON object, as a string.

    Duplicate keys resolve to their last value. Missing keys and JSON nulls return null.
    """
    lookup_expr = f"transform({keys}, key -> get(last_first.texts, int(array_position(last_first.keys, key)) - 1))"
    reversed_fields = f"struct(reverse(map_keys(members)) AS keys, reverse({_texts(body, 'members')}) AS texts)"
    return let(
        "members",
        f"from_json({body}, 'map<string,string>')",
        let("last_first", reversed_fields, lookup_expr),
    )


def parse_field_as_double(text: str) -> str:
    """Parse a value from `extract_fields_as_strings` as a finite double, or null if it is not one.

    Accepts numbers, numeric strings and booleans (as 1 or 0).
    """
    return f"CASE {text} WHEN 'true' THEN 1D WHEN 'false' THEN 0D ELSE {finite_or_null(parse_decimal(f'trim({text})'))} END"
