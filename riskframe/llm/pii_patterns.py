"""Regex detection of fixed-format PII: email addresses, IP addresses, card numbers and international phone numbers."""

from __future__ import annotations

from collections.abc import Iterable

import regex

PATTERN_KINDS = ("email", "ip", "card", "phone")

# (*SKIP) does not affect the matches. It only stops a failed search from retrying at each later character of the run.
_PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_REQUIRED_CHARS = {"email": "@", "ip": "0123456789", "card": "0123456789", "phone": "+"}

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    weighted_digits = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0


def _is_valid(kind: str, matched_text: str) -> bool:
    if kind == "ip":
        return all(
            not octet[:-3].strip("0") and int(octet[-3:]) <= 255
            for octet in matched_text.split(".")
        )
    digits = "".join(filter(str.isdigit, matched_text))
    if kind == "card":
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Return (kind, start, end) spans in code points, sorted by start and then kind.

    Each kind uses its leftmost non-overlapping matches. A match that fails validation is dropped, not shortened.
    """
    kinds = (
        kind
        for kind in PATTERN_KINDS
        if any(character in text for character in _REQUIRED_CHARS[kind])
    )
    matches = (
        (kind, match) for kind in kinds for match in _PATTERNS[kind].finditer(text)
    )
    return by_start(
        (kind, *match.span()) for kind, match in matches if _is_valid(kind, match[0])
    )


def by_start(spans: Iterable[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: span[1])
