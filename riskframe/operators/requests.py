"""Parse and validate raw JSON scoring requests.

Except for `deduplicate_requests`, all transformations run row by row in the JVM and support both batch and streaming.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskframe.frames import with_pushdown_barrier, with_sql_columns
from riskframe.functions import json_text
from riskframe.functions.numbers import finite_or_null, is_bigint, is_finite
from riskframe.functions.sql_text import string_literal_list


@dataclass(frozen=True)
class RequestField:
    """Schema of a request field. A missing optional field defaults to 0, or null if `nullable`. Bounds are exclusive."""

    name: str
    kind: str = "double"
    required: bool = False
    nullable: bool = False
    above: float | None = None
    below: float | None = None


# The scoring request schema. Any other key is an "extra".
FIELDS = (
    RequestField("amt_credit", required=True, above=0),
    RequestField("amt_annuity", required=True, above=0),
    RequestField("amt_income_total", required=True, above=0),
    RequestField("amt_goods_price"),
    RequestField("age_years", required=True, above=18, below=100),
    RequestField("years_employed"),
    RequestField("ext_source_1", nullable=True),
    RequestField("ext_source_2", nullable=True),
    RequestField("ext_source_3", nullable=True),
    RequestField("is_male", "bigint"),
    RequestField("is_cash_loan", "bigint"),
    RequestField("education_encoded", "bigint"),
    RequestField("bureau_loan_count", "bigint"),
    RequestField("bureau_active_loans", "bigint"),
    RequestField("bureau_total_debt"),
    RequestField("bureau_overdue_count", "bigint"),
    RequestField("prev_app_count", "bigint"),
    RequestField("prev_approval_rate"),
    RequestField("install_late_count", "bigint"),
    RequestField("install_avg_delay_days"),
)
FIELD_NAMES = tuple(field.name for field in FIELDS)

_BODY_COL = "request_body"
_INVALID_NUMBER_SQL = "double('nan')"


def deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate by `request_id`. Map-side aggregation keeps a heavily redelivered request from becoming a hot key."""
    return requests_df.dropDuplicates(["request_id"])


def _parse_fields(requests_df: DataFrame) -> DataFrame:
    """Add a double per field (null if missing, non-finite if invalid) and `extra_keys` (null for a non-object body).

    Fields are almost always plain JSON numbers, which Spark parses directly into doubles. Only the remaining bodies
    take the slow path, which extracts the fields as strings first.
    """
    field_names_expr = f"array({string_literal_list(FIELD_NAMES)})"
    use_fast_path = "_plain IS NOT NULL AND _plain.unfit IS NULL"
    is_object = f"{use_fast_path} AND {json_text.ends_at_first_brace(_BODY_COL)} OR {json_text.is_object(_BODY_COL)}"
    number_expr = f"IF(text IS NULL, NULL, coalesce({json_text.parse_field_as_double('text')}, {_INVALID_NUMBER_SQL}))"
    slow_path_expr = f"transform({json_text.extract_fields_as_strings(_BODY_COL, field_names_expr)}, text -> {number_expr})"
    fast_path_expr = f"array({', '.join(f'_plain.{name}' for name in FIELD_NAMES)})"

    def field_value_sql(index: int, field: RequestField) -> str:
        null_fallback = (
            "NULL"
            if field.nullable
            else f"IF(array_contains(_keys, '{field.name}'), {_INVALID_NUMBER_SQL}, NULL)"
        )
        return f"coalesce(_numbers[{index}], {null_fallback}) AS {field.name}"

    parsed_df = requests_df.selectExpr(
        "*",
        f"{json_text.parse_numeric_fields(_BODY_COL, FIELD_NAMES)} AS _plain",
        f"IF({is_object}, json_object_keys({_BODY_COL}), NULL) AS _keys",
        f"CASE WHEN _keys IS NULL THEN NULL WHEN {use_fast_path} THEN {fast_path_expr} ELSE {slow_path_expr} END AS _numbers",
        f"struct({', '.join(field_value_sql(index, field) for index, field in enumerate(FIELDS))}) AS _fields",
        f"sort_array(array_distinct(filter(_keys, key -> key NOT IN ({string_literal_list(FIELD_NAMES)})))) AS extra_keys",
    )
    return with_pushdown_barrier(parsed_df, "_fields", "extra_keys").select(
        *requests_df.columns, "_fields.*", "extra_keys"
    )


def _with_extras(requests_df: DataFrame) -> DataFrame:
    """Add `extras`, a map from `extra_keys` to their string values. Applied last so Spark can prune it when unused."""
    values_expr = f"IF(size(extra_keys) = 0, array(), {json_text.extract_fields_as_strings(_BODY_COL, 'extra_keys')})"
    return with_sql_columns(
        requests_df, extras=f"map_from_arrays(extra_keys, {values_expr})"
    )


def parse(requests_df: DataFrame) -> DataFrame:
    """Add `is_object`, a double per field, and the other top-level members as sorted `extra_keys` and `extras`."""
    field_exprs = (f"{finite_or_null(name)} AS {name}" for name in FIELD_NAMES)
    is_object = "extra_keys IS NOT NULL AS is_object"
    return _with_extras(
        _parse_fields(requests_df).selectExpr(
            *requests_df.columns, is_object, *field_exprs, "extra_keys"
        )
    )


def _field_error_sql(field: RequestField) -> str:
    """Return SQL for a field's first validation error, or null if the field is valid."""
    name = field.name
    checks = [
        ("missing", field.required, f"{name} IS NULL"),
        (
            "type",
            True,
            f"NOT {is_bigint(name) if field.kind == 'bigint' else is_finite(name)}",
        ),
        ("range", field.above is not None, f"{name} <= {field.above}"),
        ("range", field.below is not None, f"{name} >= {field.below}"),
    ]
    cases = (
        f"WHEN {condition} THEN '{name}:{reason}'"
        for reason, enabled, condition in checks
        if enabled
    )
    return f"CASE {' '.join(cases)} END"


def _validate_fields(fields_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Validate the output of `_parse_fields`. The checks are ordered so that the errors come out sorted."""
    error_exprs = ", ".join(
        map(_field_error_sql, sorted(FIELDS, key=lambda field: f"{field.name}:"))
    )
    checked_df = with_sql_columns(
        fields_df,
        _errors=f"IF(extra_keys IS NULL, 'body:malformed', concat_ws(',', {error_exprs}))",
    )
    value_exprs = {
        field: field.name if field.nullable else f"coalesce({field.name}, 0D)"
        for field in FIELDS
    }
    return with_sql_columns(
        with_pushdown_barrier(checked_df, "_errors"), accepted="_errors = ''"
    ).selectExpr(
        *keep_cols,
        "accepted",
        "IF(accepted, array(), split(_errors, ',')) AS errors",
        *(
            f"IF(accepted, {field.kind}({expr}), NULL) AS {field.name}"
            for field, expr in value_exprs.items()
        ),
        "extra_keys",
    )


def validate(requests_df: DataFrame) -> DataFrame:
    """Parse requests and add sorted `errors` and `accepted`. Fields are cast and defaulted, or null if rejected."""
    return _with_extras(
        _validate_fields(_parse_fields(requests_df), requests_df.columns)
    )


def validate_columns(table: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Validate requests that have a numeric column per field instead of a JSON body. Nulls are treated as missing."""
    field_exprs = (f"double({name}) AS {name}" for name in FIELD_NAMES)
    fields_df = table.selectExpr(
        *keep_cols, *field_exprs, "CAST(array() AS array<string>) AS extra_keys"
    )
    return with_sql_columns(
        _validate_fields(with_pushdown_barrier(fields_df, *FIELD_NAMES), keep_cols),
        extras="CAST(map() AS map<string, string>)",
    )


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the valid requests as stored in the prediction log: typed fields and extras, without the body."""
    return validated_df.filter("accepted").drop("accepted", "errors", "request_body")


def select_validation_results(validated_df: DataFrame) -> DataFrame:
    """Select the columns needed for error counts and quarantine. Only rejected requests retain their body."""
    body_expr = "IF(accepted, NULL, request_body) AS request_body"
    return validated_df.selectExpr(
        "request_id", "requested_at", body_expr, "accepted", "errors"
    )


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the invalid requests in the quarantine schema."""
    return validated_df.filter("NOT accepted").select(
        "request_id", "requested_at", "request_body", "errors"
    )
