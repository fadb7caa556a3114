"""Build the features for a model or a baseline from validated requests.

Each feature is resolved from the request's declared fields first, falling back to a numeric extra with the same name.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from riskframe.frames import with_sql_columns
from riskframe.functions import json_text
from riskframe.functions.sql_text import (
    quote_identifier,
    let,
    string,
    string_literal_list,
)
from riskframe.operators.features import EXTERNAL_SCORE_FEATURES, MODEL_RATIOS
from riskframe.operators.requests import FIELD_NAMES
from riskframe.schema import APPLICATION_COLUMNS

# Unlike in training, denominators are clamped to at least 1 instead of giving null, and zero tenure means unemployed.
DERIVED_FEATURES = {
    **{
        name: f"{numerator} / greatest({denominator}, 1D)"
        for name, (numerator, denominator) in MODEL_RATIOS.items()
    },
    **EXTERNAL_SCORE_FEATURES,
    "is_unemployed": "bigint(years_employed <= 0)",
}

_RAW_FIELD_EXPRS = {name: name for name in FIELD_NAMES}


@dataclass(frozen=True)
class FeatureAlignment:
    """Options for mapping a request to a feature vector.

    With `case_sensitive`, names must match exactly, and raw application columns use their upper-case header names, so
    lower-case request fields do not match them. With `keep_missing`, a missing feature stays null, as it would in
    training, instead of being filled with 0.
    """

    case_sensitive: bool = False
    keep_missing: bool = False

    def key_for(self, feature: str) -> str:
        if not self.case_sensitive:
            return feature.lower()
        return feature.upper() if feature.lower() in APPLICATION_COLUMNS else feature

    def fields_among(self, feature_names: Sequence[str]) -> list[str]:
        """Return the features that map directly to a request field."""
        return [name for name in feature_names if self.key_for(name) in FIELD_NAMES]


DEFAULT_ALIGNMENT = FeatureAlignment()


def compute_derived_features(requests_df: DataFrame) -> DataFrame:
    return requests_df.selectExpr(
        "request_id", *(f"{expr} AS {name}" for name, expr in DERIVED_FEATURES.items())
    )


def align_features(
    requests_df: DataFrame,
    feature_names: Sequence[str],
    alignment: FeatureAlignment = DEFAULT_ALIGNMENT,
    output: str = "features",
) -> DataFrame:
    """Add the model's feature vector. Order of precedence: derived feature, request field, numeric extra, then 0."""
    source_df, feature_exprs = _resolve_feature_exprs(
        requests_df, feature_names, _RAW_FIELD_EXPRS | DERIVED_FEATURES, alignment
    )
    elements = ", ".join(
        expr if alignment.keep_missing else f"coalesce({expr}, 0D)"
        for expr in feature_exprs
    )
    return source_df.selectExpr(*requests_df.columns, f"array({elements}) AS {output}")


def extract_raw_features(
    requests_df: DataFrame,
    feature_names: Sequence[str],
    keep_cols: Sequence[str] = (),
    alignment: FeatureAlignment = DEFAULT_ALIGNMENT,
) -> DataFrame:
    """Return one column per feature with the submitted value. Nothing is derived, and missing values stay null."""
    source_df, feature_exprs = _resolve_feature_exprs(
        requests_df, feature_names, _RAW_FIELD_EXPRS, alignment
    )
    return source_df.selectExpr(
        *keep_cols,
        *(
            f"{expr} AS {quote_identifier(name)}"
            for name, expr in zip(feature_names, feature_exprs)
        ),
    )


def _resolve_feature_exprs(
    requests_df: DataFrame,
    feature_names: Sequence[str],
    known_exprs: Mapping[str, str],
    alignment: FeatureAlignment,
) -> tuple[DataFrame, list[str]]:
    """Resolve each feature from `known_exprs`, else the extras. Return the DataFrame to select from and the SQL."""
    keys = [alignment.key_for(name) for name in feature_names]
    if extra_keys := [key for key in keys if key not in known_exprs]:
        requests_df = with_sql_columns(
            requests_df,
            _extras=_numeric_extras_sql(extra_keys, alignment.case_sensitive),
        )
    return requests_df, [
        (
            f"double({known_exprs[key]})"
            if key in known_exprs
            else f"_extras[{extra_keys.index(key)}]"
        )
        for key in keys
    ]


def _numeric_extras_sql(names: Sequence[str], case_sensitive: bool) -> str:
    """Return SQL for an array of each name's numeric extra. If several match, the last in code point order is used.

    Keys are checked first because most requests have no matching extra, in which case the values need not be parsed.
    """
    # Unlike `lower`, the regex flag and `translate` both case-fold ASCII letters only.
    regex_flag, key_expr = (
        ("", "key")
        if case_sensitive
        else ("(?i)", f"translate(key, '{ascii_uppercase}', '{ascii_lowercase}')")
    )
    name_pattern = string(f"{regex_flag}^(?:{'|'.join(map(re.escape, names))})$")
    matches_expr = f"map_filter(numbers, (key, number) -> number IS NOT NULL AND {key_expr} = name)"
    values_expr = let(
        "numbers",
        f"transform_values(extras, (key, text) -> {json_text.parse_field_as_double('text')})",
        f"transform(array({string_literal_list(names)}), name -> array_max(map_entries({matches_expr})).value)",
    )
    return (
        f"IF(exists(extra_keys, key -> key RLIKE {name_pattern}), {values_expr}, NULL)"
    )
