"""Line-level quality filtering: drop non-prose lines, then reject documents that lose too much text.

All logic uses built-in per-row expressions, so the plan has no shuffles or Python UDFs.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.documents import let, text_or_empty, with_struct_fields

LINE_RULES = ("navigation", "boilerplate", "punctuation")

# Link and button labels that appear on a line of their own.
MENU_LABELS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "login",
    "menu",
    "next",
    "next page",
    "previous",
    "previous page",
    "print",
    "read more",
    "search",
    "share",
    "sign in",
    "sign up",
    "skip to content",
)

# Phrases found in legal footers, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "alle rechte vorbehalten",
    "cookie policy",
    "enable javascript",
    "javascript is disabled",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "todos los derechos reservados",
    "tous droits réservés",
    "use of cookies",
    "uses cookies",
)

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_NOISE_MARK = r"[#*$%&!?~^=]"
_MENU_SEPARATOR = r"[|•·›]| [>»/] "
_SENTENCE_END = r"""[。！？।؟]|[.!?…]["'’”»)\]]*+(?:\s|\z)|[:;]\s*+\z"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the document-level filter, the three line rules and the fraction of text cleaning may remove."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_menu_entry_chars: int = 25
    menu_labels: tuple[str, ...] = MENU_LABELS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_boilerplate_chars: int = 300
    max_noise_share: float = 0.1
    max_lost_share: float = 0.4


def _count(value: Column, pattern: str) -> Column:
    return F.regexp_count(value, F.lit(pattern))


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _regex_alternation(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases)) or '(?!)'})"


def first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the first of `LINE_RULES` that the line fails, or null if it passes. Blank lines always pass.

    - navigation: a menu label, or short entries between separators such as `|`;
    - boilerplate: a short line containing a boilerplate phrase;
    - punctuation: no letters, no sentence-ending punctuation, or noise characters such as `#` and `!` that number
      more than two and exceed `max_noise_share` of the line.
    """
    length = F.length(line)
    is_menu = let(
        _count(line, _MENU_SEPARATOR),
        lambda n: (n > 0)
        & (length <= (n.cast("long") + 1) * rules.max_menu_entry_chars),
    )
    is_label = line.rlike(
        rf"(?iu)^\P{{L}}*+{_regex_alternation(rules.menu_labels)}\P{{L}}*+\z"
    )
    has_phrase = F.concat(F.lit(" "), F.lower(line)).rlike(
        f"[^a-z]{_regex_alternation(rules.boilerplate_phrases)}"
    )
    is_noisy = _count(line, _NOISE_MARK) > F.greatest(
        F.lit(2), length * rules.max_noise_share
    )
    return (
        F.when(~line.rlike(_WORD), F.lit(None).cast("string"))
        .when(is_label | is_menu, "navigation")
        .when((length <= rules.max_boilerplate_chars) & has_phrase, "boilerplate")
        .when(
            ~line.rlike(r"\p{L}") | ~line.rlike(_SENTENCE_END) | is_noisy, "punctuation"
        )
    )


def _count_repeat_coverage(windows: Column, width: int) -> Column:
    """Count the words covered by duplicate windows.

    Sorting makes equal windows adjacent. Each duplicate contributes the words up to the start of the next duplicate,
    capped at `width`, so overlaps are counted once.
    """

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_entries, i - 1)["window"],
                F.get(sorted_entries, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return _total(
            F.transform(
                starts,
                lambda start, i: F.least(F.lit(width), F.get(starts, i + 1) - start),
            )
        )

    entries = F.transform(
        windows, lambda window, i: F.struct(window.alias("window"), i.alias("start"))
    )
    return let(let(F.sort_array(entries), find_duplicate_starts), count_covered_words)


def _has_duplicate_window_hash(words: Column, width: int) -> Column:
    """Return whether any two windows have the same hash. Each step doubles the hashed window size, up to `width`."""

    def extend_hashes(hashes: Column, step: int) -> Column:
        return F.zip_with(
            hashes,
            F.slice(hashes, step + 1, F.size(hashes)),
            lambda a, b: F.xxhash64(a, b),
        )

    hashes, hashed_width = words, 1
    while hashed_width < width:
        step = min(hashed_width, width - hashed_width)
        hashes, hashed_width = (
            let(hashes, partial(extend_hashes, step=step)),
            hashed_width + step,
        )
    return F.size(F.array_distinct(hashes)) < F.size(words)


def count_repeated_words(words: Column, width: int) -> Column:
    """Count the words in any `width`-word window that occurs more than once, including its first occurrence.

    A cheap hash check rules out most texts. Only the remaining texts need an exact comparison of their windows.
    """
    starts = F.sequence(F.lit(0), F.size(words) - width)
    windows = F.transform(
        starts,
        lambda i: F.concat_ws(
            " ", *(F.get(words, i + shift) for shift in range(width))
        ),
    )
    return F.when(
        (F.size(words) > width) & _has_duplicate_window_hash(words, width),
        _count_repeat_coverage(windows, width),
    ).otherwise(0)


def _compute_metrics(text: Column, words: Column, rules: QualityRules) -> Column:
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": _count(text, _SYMBOL),
        "n_dup_lines": let(
            non_blank_lines,
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ),
        "n_repeat_words": count_repeated_words(words, rules.repeat_window),
    }
    return F.struct(
        *(value.cast("long").alias(name) for name, value in metrics.items())
    )


def _build_cleaning_result(judged: Column) -> Column:
    def count_failed_lines(rule: str) -> Column:
        return (
            F.size(F.filter(judged, lambda entry: entry["rule"] == rule))
            .cast("long")
            .alias(f"n_{rule}_lines")
        )

    valid_lines = F.filter(judged, lambda entry: entry["rule"].isNull())["line"]
    return F.struct(
        F.array_join(valid_lines, "\n").alias("clean_text"),
        *map(count_failed_lines, LINE_RULES),
    )


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add the cleaned text, quality metrics for the original text, and the `kept` flag.

    - `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier line) and
      `n_repeat_words` describe the original. `base_failed` is true if it has too few words or too many repeated ones.
    - `clean_text` holds the passing lines in order. `n_<rule>_lines` counts removed lines by `first_failed_rule`, and
      `lost_share` is the fraction of characters removed.
    - `kept` is true unless `base_failed` is true or `lost_share` exceeds its threshold. Values at a threshold pass.

    Rows are evaluated independently. Null or empty text gets zero metrics and an empty `clean_text`, and fails the
    minimum word count.
    """
    text = text_or_empty()
    words = F.regexp_extract_all(text, F.lit(_WORD), 0)
    labelled_lines = F.transform(
        F.split(text, "\n"),
        lambda line: F.struct(
            line.alias("line"), first_failed_rule(line, rules).alias("rule")
        ),
    )
    metrics_df = with_struct_fields(
        docs, let(words, lambda bound_words: _compute_metrics(text, bound_words, rules))
    )
    cleaned_df = with_struct_fields(
        metrics_df, let(labelled_lines, _build_cleaning_result)
    )

    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | too_repetitive
    lost_share = (F.length(text) - F.length("clean_text")) / F.greatest(
        F.length(text), F.lit(1)
    )
    flagged_df = cleaned_df.withColumns(
        {"lost_share": lost_share, "base_failed": base_failed}
    )
    return flagged_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("lost_share") <= rules.max_lost_share)
    )
