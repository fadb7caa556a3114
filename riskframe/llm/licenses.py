"""License detection by canonical digest: texts that differ only in formatting share a SHA-256, used as the join key.

Uses only built-in expressions and shuffles only digests and ids, never the text.
"""

from __future__ import annotations

import json
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.frames import broadcast_if_small, create_local_df
from riskframe.llm.documents import (
    KEY_COLUMNS,
    key_columns,
    let,
    stored,
    text_or_empty,
    join_attributes,
)
from riskframe.llm.license_texts import iter_license_variants

# Maps each spelling variant to its canonical spelling, based on the SPDX matching guidelines.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "per cent": "percent",
    "programme": "program",
    "recognised": "recognized",
    "sub license": "sublicense",
    "sublicence": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_START = r"(?imd)^[^\p{L}\p{N}\n©(]*+"
# Require a symbol, year or placeholder after "copyright", since a wrapped line can start with "copyright notice".
_COPYRIGHT_LINE = (
    _LINE_START
    + r"(?:copyright[ \t:]*+(?:\(c\)|©|\d{4}|[\[<{])|©|\(c\)[ \t]*+\d{4}).*+"
    r"(?:\n[^\p{L}\p{N}\n]*+all rights reserved\.?)?"
)
_LIST_NUMBER = _LINE_START + r"(?:\d{1,2}[.)]|\(?[a-z\d]\))(?=[ \t]++\S)"
_TWO_WORD_SPELLINGS = [
    variant.split() for variant in EQUIVALENT_SPELLINGS if " " in variant
]
_LINE_WRAP = r"[^\p{L}\p{N}&\n]*+\n[^\p{L}\p{N}&]*+"
_N_PREFIX_BUCKETS = 4096


def strip_copyright_lines(text: Column) -> Column:
    return F.regexp_replace(text, _COPYRIGHT_LINE, "")


def canonical_form(text: Column) -> Column:
    """Normalize text to lowercase words separated by single spaces, with canonical spellings and no list numbers."""

    def normalize_spelling(padded: Column) -> Column:
        def replace_variant(acc: Column, variant: str) -> Column:
            return F.regexp_replace(
                acc, f" {variant}(?= )", f" {EQUIVALENT_SPELLINGS[variant]}"
            )

        has_variant = padded.rlike(f" (?:{'|'.join(EQUIVALENT_SPELLINGS)}) ")
        return F.trim(
            F.when(
                has_variant, reduce(replace_variant, EQUIVALENT_SPELLINGS, padded)
            ).otherwise(padded)
        )

    lowercased = F.replace(
        F.lower(F.regexp_replace(text, _LIST_NUMBER, "")), F.lit(" & "), F.lit(" and ")
    )
    return let(
        F.regexp_replace(
            F.concat(F.lit(" "), lowercased, F.lit(" ")), r"[^\p{L}\p{N}]+", " "
        ),
        normalize_spelling,
    )


def _digest(form: Column) -> Column:
    """Return the SHA-256 of a canonical form, or null for an empty form so that it never matches."""
    return F.when(form != "", F.sha2(form, 256))


def _prefix_bucket(form: Column) -> Column:
    """Hash the first two words of a canonical form into one of `_N_PREFIX_BUCKETS` buckets."""
    return F.pmod(F.hash(F.substring_index(form, " ", 2)), F.lit(_N_PREFIX_BUCKETS))


def default_catalog(spark: SparkSession) -> DataFrame:
    return create_local_df(
        spark, iter_license_variants(), "license_id string, text string"
    )


def build_digest_lookup(catalog: DataFrame) -> DataFrame:
    """Map the `digest` of each catalog text to one `license_id`, keeping the smallest id if texts share a digest.

    `opening` (the prefix bucket) and `n_words` are used to prune candidate matches within longer texts.
    """

    def build_fingerprint(form: Column) -> Column:
        n_words = F.size(F.split(form, " ")).alias("n_words")
        return F.struct(
            _digest(form).alias("digest"),
            _prefix_bucket(form).alias("opening"),
            n_words,
        )

    fingerprint = let(
        canonical_form(strip_copyright_lines(text_or_empty())), build_fingerprint
    )
    digests_df = catalog.select("license_id", F.inline(F.array(fingerprint)))
    return (
        digests_df.groupBy("digest", "opening", "n_words")
        .agg(F.min("license_id").alias("license_id"))
        .dropna()
    )


def _lengths_by_prefix_bucket(catalog_digests_df: DataFrame) -> Column:
    """Return a constant array, indexed by prefix bucket, of the word counts of the catalog texts in each bucket."""
    lengths = dict(
        catalog_digests_df.groupBy("opening").agg(F.collect_set("n_words")).collect()
    )
    return F.from_json(
        F.lit(
            json.dumps([lengths.get(bucket, []) for bucket in range(_N_PREFIX_BUCKETS)])
        ),
        "array<array<int>>",
    )


def _canonicalize_lines(text: Column) -> Column:
    """Return the canonical form of each line with words, merging lines that split a two-word spelling variant."""
    first_words = "|".join(
        rf"{first}(?={_LINE_WRAP}{second}\b)" for first, second in _TWO_WORD_SPELLINGS
    )
    second_words = "|".join(second for _, second in _TWO_WORD_SPELLINGS)

    def unwrap_lines(col: Column) -> Column:
        may_wrap = col.rlike(rf"(?i)\n[^\p{{L}}\p{{N}}\n]*+(?:{second_words})")
        return F.when(
            may_wrap,
            F.regexp_replace(col, rf"(?i)\b({first_words}){_LINE_WRAP}", "$1 "),
        ).otherwise(col)

    return F.array_remove(
        F.transform(F.split(let(text, unwrap_lines), "\n"), canonical_form), ""
    )


def _candidate_digests(forms: Column, lengths: Column) -> Column:
    """Return the digests of the full text, then of each line, then of each candidate span of lines.

    A span is a candidate if its prefix bucket and word count match those of a catalog text.
    """

    def hash_spans_from_line(_: Column, line_idx: Column) -> Column:
        def hash_span(n_words: Column) -> Column:
            joined_lines = F.concat(
                F.array_join(F.slice(forms, line_idx + 1, n_words), "\n "), F.lit("\n")
            )
            return let(
                F.call_function("substring_index", joined_lines, F.lit(" "), n_words),
                hash_if_line_aligned,
            )

        return F.transform(
            lengths[_prefix_bucket(F.array_join(F.slice(forms, line_idx + 1, 2), " "))],
            hash_span,
        )

    def hash_if_line_aligned(span: Column) -> Column:
        return F.when(span.endswith("\n"), F.sha2(F.replace(span, F.lit("\n")), 256))

    full_digest = let(F.array_join(forms, " "), _digest)
    return F.concat(
        F.array(full_digest),
        F.transform(forms, _digest),
        F.flatten(F.transform(forms, hash_spans_from_line)),
    )


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Match each document against a catalog of `license_id` and `text`, and add these columns:

    - `digest`: the SHA-256 of the full text's canonical form, or null if the text is null or no words remain;
    - `license_id`: the license matching the full text, or null;
    - `licenses`: a sorted array of all licenses matching the full text or any span of consecutive lines.

    Matching is exact after normalization, so a one-word difference prevents a match. The catalog is broadcast only if
    its measured size is small enough.
    """
    catalog_digests_df = stored(
        build_digest_lookup(
            default_catalog(docs.sparkSession) if catalog is None else catalog
        ),
        "licenses",
    )
    lookup_df = broadcast_if_small(
        catalog_digests_df.select("digest", "license_id"),
        "octet_length(digest) + octet_length(license_id) + 32",
    )

    forms = _canonicalize_lines(strip_copyright_lines(text_or_empty()))
    candidates = let(
        forms,
        partial(
            _candidate_digests, lengths=_lengths_by_prefix_bucket(catalog_digests_df)
        ),
    )
    digests_df = docs.select(
        *key_columns(), F.posexplode(candidates).alias("unit_no", "digest")
    )
    is_full_text = F.col("unit_no") == 0
    matches_df = digests_df.join(lookup_df, "digest", "left").filter(
        is_full_text | F.col("license_id").isNotNull()
    )
    attributes_df = matches_df.groupBy(*KEY_COLUMNS).agg(
        F.max(F.when(is_full_text, F.col("digest"))).alias("digest"),
        F.max(F.when(is_full_text, F.col("license_id"))).alias("license_id"),
        F.sort_array(F.collect_set("license_id")).alias("licenses"),
    )
    return join_attributes(docs, attributes_df)
