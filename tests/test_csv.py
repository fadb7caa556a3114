"""Tests for CSV ingestion. All CSV content, including the malformed lines, is synthetic."""

from __future__ import annotations

import csv
import random
import re

import pytest

from riskframe.frames import create_local_df
from riskframe.sources import deliveries, tables
from tests.comparing import assert_same_rows


def make_lines_df(spark, *lines: str):
    rows = [("a.csv", line_no, line) for line_no, line in enumerate(lines, start=1)]
    return create_local_df(
        spark, rows, "file_name string, line_no bigint, line_text string"
    )


@pytest.fixture
def tiny_splits(settings) -> None:
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, tiny_splits):
    files = {
        "big.csv": [f"line {n}" if n % 7 else "" for n in range(1, 600)],
        "small +1%.csv": ["x", "y"],
    }
    files |= {"day=d1/a.csv": ["one", "two"], "day=d2/a.csv": ["three"]}
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    expected = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    assert_same_rows(deliveries.read_delivery(spark, str(tmp_path)), expected)


def test_invalid_lines_report_rejection_reason(spark):
    expected_reasons = {
        "1,0,-12.0,1e2,ignored": None,
        '"9007199254740993.0",1': None,
        "1,0,1.5": "unfit_value:days_birth",
        "1,0,1e19": "unfit_value:days_birth",
        "1,0,1,1e999": "unfit_value:amt_credit",
        "1,0,1, 5": "unfit_value:amt_credit",
        "1,0,1,0x1p3": "unfit_value:amt_credit",
        "NULL,0": "missing_id",
        "1,2": "bad_target",
        "1": "bad_target",
        "1,0,,,,": "too_many_fields",
        '1,"0': "broken_quoting",
        '1,"0"0': "broken_quoting",
    }
    lines_df = make_lines_df(
        spark, "SK_ID_CURR,Target,days_birth,amt_credit,TARGET", "", *expected_reasons
    )
    rows = sorted(deliveries.validate_applications(lines_df).collect())
    assert {row.line_text: row.reason for row in rows} == expected_reasons
    assert (rows[0].days_birth, rows[0].amt_credit, rows[1].sk_id_curr) == (
        -12,
        100.0,
        9007199254740993,
    )


def test_large_quoted_field_is_not_truncated(spark):
    lines_df = make_lines_df(
        spark, "sk_id_curr,target,organization_type", '1,0,"' + 'a,""' * 100_000 + '"'
    )
    assert (
        deliveries.validate_applications(lines_df).first().organization_type
        == 'a,"' * 100_000
    )
