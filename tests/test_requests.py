"""Tests for request parsing, validation and feature alignment. All bodies, including malformed ones, are synthetic."""

from __future__ import annotations

import json
import math
import random
import re

import pytest

from riskframe.frames import create_local_df
from riskframe.operators import requests
from riskframe.operators.request_features import FeatureAlignment, align_features
from tests.odd_tables import VALID_REQUEST

VALID_BODY = json.dumps(VALID_REQUEST)


def body_with_fields(fields: str) -> str:
    return f"{VALID_BODY[:-1]}, {fields}}}"


VALIDATION_CASES = {
    VALID_BODY: [],
    f" \n{VALID_BODY}\t": [],
    body_with_fields('"amt_credit": " 1.2e1 "'): [],
    body_with_fields('"ext_source_1": null, "is_male": 3.0, "is_cash_loan": true'): [],
    body_with_fields(
        '"AMT_CREDIT": -1, "basket": {"amt_credit": 0, "amt_credit": 0}'
    ): [],
    '{"amt_credit": "no", ' + VALID_BODY[1:]: [],
    body_with_fields('"amt_credit": 0'): ["amt_credit:range"],
    body_with_fields('"amt\\u005fcredit": 0'): ["amt_credit:range"],
    body_with_fields('"age_years": 18'): ["age_years:range"],
    body_with_fields('"age_years": 100'): ["age_years:range"],
    body_with_fields('"is_male": null'): ["is_male:type"],
    body_with_fields('"is_male": 0.5'): ["is_male:type"],
    body_with_fields('"is_male": "true"'): ["is_male:type"],
    body_with_fields('"is_male": 1e19'): ["is_male:type"],
    body_with_fields('"ext_source_1": "NaN", "amt_credit": 1e999'): [
        "amt_credit:type",
        "ext_source_1:type",
    ],
    body_with_fields('"amt_credit": "12d", "amt_annuity": [1]'): [
        "amt_annuity:type",
        "amt_credit:type",
    ],
    '{"amt_credit": 1}': [
        "age_years:missing",
        "amt_annuity:missing",
        "amt_income_total:missing",
    ],
    **dict.fromkeys(
        [
            None,
            "",
            " ",
            "null",
            "7",
            VALID_BODY[:-1],
            f"[{VALID_BODY}]",
            VALID_BODY + VALID_BODY,
            VALID_BODY + "]",
            VALID_BODY + " x",
        ],
        ["body:malformed"],
    ),
    **dict.fromkeys(
        [
            VALID_BODY.replace('"', "'"),
            body_with_fields(""),
            body_with_fields('"a": NaN'),
            body_with_fields('"is_male": 01'),
            "{," + VALID_BODY[1:],
        ],
        ["body:malformed"],
    ),
}


def make_requests_df(spark, bodies):
    return create_local_df(
        spark, enumerate(bodies), "request_id bigint, request_body string"
    )


def get_feature_vector(spark, body: str, feature_names: list[str], **options) -> list:
    return (
        align_features(
            requests.validate(make_requests_df(spark, [body])),
            feature_names,
            FeatureAlignment(**options),
        )
        .first()
        .features
    )


def random_body(rng: random.Random) -> str:
    keys = [
        *requests.FIELD_NAMES,
        *requests.FIELD_NAMES[:8],
        "Amt_Credit",
        "note",
        "",
        "größe",
        'say "is_male',
    ]
    common_values = [
        "0",
        "7",
        "-3",
        "0.25",
        "12.5",
        "1e3",
        "123456789012345678901234",
        "null",
    ]
    edge_case_values = [
        "true",
        "false",
        '"true"',
        '"4"',
        '" -.5 "',
        '"x,}"',
        '""',
        "1e999",
        "[1]",
        '{"is_male":1,"a":null}',
    ]
    values = [
        rng.choice(common_values if rng.random() < 0.8 else edge_case_values)
        for _ in range(rng.randrange(9))
    ]
    comma, colon = rng.choice([(",", ":"), (", ", ": "), (" ,\n", " :  ")])
    body = (
        "{"
        + comma.join(
            json.dumps(rng.choice(keys), ensure_ascii=False) + colon + value
            for value in values
        )
        + "}"
    )
    position = rng.randrange(len(body) + 1)
    corrupted_body = (
        body[:position]
        + rng.choice(['"', ",", "}", "]", " ", "0", ""])
        + body[position + rng.randrange(2) :]
    )
    return corrupted_body if rng.random() < 0.4 else body


def parse_with_python(body: str) -> tuple:
    def to_finite_float(value: object) -> float | None:
        is_numeric_string = isinstance(value, str) and re.fullmatch(
            r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", value
        )
        return (
            float(value)
            if (is_numeric_string or isinstance(value, int | float))
            and math.isfinite(float(value))
            else None
        )

    try:
        fields = json.loads(body)
    except ValueError:
        return False, *[None] * (len(requests.FIELD_NAMES) + 1)
    extra_keys = sorted(set(fields) - set(requests.FIELD_NAMES))
    return (
        True,
        *(to_finite_float(fields.get(name)) for name in requests.FIELD_NAMES),
        extra_keys,
    )


def test_parse_matches_strict_parser_on_fuzzed_bodies(spark):
    rng = random.Random(4)
    bodies = [random_body(rng) for _ in range(5000)]
    parsed_rows = (
        requests.parse(make_requests_df(spark, bodies).repartition(4))
        .drop("request_id", "extras")
        .collect()
    )
    assert len(parsed_rows) == len(bodies)
    for body, *actual in parsed_rows:
        assert tuple(actual) == parse_with_python(body), body


def test_validate_reports_all_errors(spark):
    rows = requests.validate(make_requests_df(spark, VALIDATION_CASES)).collect()
    assert {row.request_body: row.errors for row in rows} == VALIDATION_CASES
    assert all(row.accepted == (not row.errors) for row in rows)


def test_large_bodies_are_parsed_without_truncation(spark):
    duplicate_keys_body = "{" + '"amt_credit":1,' * 20_000 + VALID_BODY[1:]
    many_extras_body = json.dumps(
        {"note": "é" * 300_000, **{f"k{n}": n for n in range(5000)}, **VALID_REQUEST}
    )
    rows = sorted(
        requests.validate(
            make_requests_df(spark, [duplicate_keys_body, many_extras_body])
        ).collect()
    )
    assert [(row.amt_credit, len(row.extra_keys)) for row in rows] == [
        (500.0, 0),
        (500.0, 5001),
    ]
    assert len(rows[1].extras["note"]) == 300_000


def test_missing_fields_use_defaults(spark):
    feature_names = [
        "amt_goods_price",
        "ext_source_1",
        "credit_goods_ratio",
        "ext_source_nulls",
        "is_unemployed",
        "flag_mobil",
    ]
    assert get_feature_vector(spark, VALID_BODY, feature_names) == [0, 0, 500, 3, 1, 0]
    assert get_feature_vector(spark, VALID_BODY, feature_names, keep_missing=True) == [
        0,
        None,
        500,
        3,
        1,
        None,
    ]


@pytest.mark.parametrize(
    ("case_sensitive", "expected"),
    [(False, [500, 0, 0.5, 2, 5]), (True, [9, 0, 0.5, 1, 0])],
)
def test_extras_only_fill_features_with_no_other_source(
    spark, case_sensitive, expected
):
    extras = (
        '"AMT_CREDIT": 9, "IS_MALE": 1, "credit_income_ratio": 8, "PREV_REFUSED": "5"'
    )
    case_variants = '"flag_mobil": "none", "Flag_Mobil": 2, "FLAG_MOBIL": true'
    feature_names = [
        "amt_credit",
        "is_male",
        "credit_income_ratio",
        "flag_mobil",
        "prev_refused",
    ]
    assert (
        get_feature_vector(
            spark,
            body_with_fields(f"{extras}, {case_variants}"),
            feature_names,
            case_sensitive=case_sensitive,
        )
        == expected
    )


@pytest.mark.parametrize(("size", "errors"), [(900, []), (1200, ["body:malformed"])])
def test_request_is_quarantined_when_extra_field_exceeds_json_parser_limits(
    spark, size, errors
):
    """Spark's JSON parser accepts up to 1,000 levels of nesting and numbers of up to 1,000 digits."""
    bodies = body_with_fields(f'"deep": {"[" * size}{"]" * size}'), body_with_fields(
        f'"long": {"1" * size}'
    )
    raw_df = create_local_df(
        spark, enumerate(bodies), "request_id bigint, request_body string"
    )
    assert [row.errors for row in requests.validate(raw_df).collect()] == [
        errors,
        errors,
    ]
