"""Edge-case tests for every operator: nulls, duplicate rows, very long texts, column name conflicts and empty tables."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from riskframe.frames import create_local_df
from riskframe.llm import (
    decontamination,
    jaccard,
    kneser_ney,
    language_id,
    licenses,
    line_dedup,
    packing,
    pii,
    quality,
    substring_dedup,
    tokens,
)
from tests.llm import corpus

STORY = corpus.random_text(Random(1), 12)
OTHER = corpus.random_text(Random(2), 12)
ITEM = corpus.random_sentence(Random(3), 20)
SCHEMA = "case string, doc_id long, text string, lang string"
# The email address at the end of the long text is fictional.
ROWS = [
    ("first", 1, STORY, "north"),
    ("repeated row", 1, STORY, None),
    ("same id", 1, OTHER, "north"),
    ("copy", 2**62, STORY, "north"),
    ("no id", None, STORY, "north"),
    ("null", 3, None, "north"),
    ("all null", None, None, None),
    ("empty", 4, "", None),
    ("blank", 5, " \n\n\t", "north"),
    ("one long word", 6, "ø" * 600_000, None),
    (
        "long",
        -7,
        f"{corpus.random_text(Random(4), 20_000)}\n{ITEM} a@example.com\nReleased under the MIT License.",
        "north",
    ),
    ("broken bytes", 8, "replaced below", None),
]
CONFLICTING_COLUMNS = (
    "variant",
    "_id",
    "_variant",
    "_facts",
    "_result",
    "_spans",
    "spans",
    "start",
    "hash",
    "content",
    "row",
    "size",
    "token",
    "set_id",
    "n",
    "count",
    "group",
    "total",
    "item_id",
    "with.dot",
    "Score",
    "n_tokens",
    "removed_bytes",
    "kept",
    "n_words",
    "digest",
    "license_id",
    "component_id",
    "contaminated",
    "pii_spans",
)
EMPTY_CASES = ("null", "all null", "empty")


def mark_contamination(docs):
    benchmark = create_local_df(
        docs.sparkSession, [(None, ITEM)], "item_id long, text string"
    )
    return decontamination.mark_contamination(docs, benchmark)


# Maps each name to (operator, output column to check, expected values for selected cases).
OPERATORS = {
    "tokens": (tokens.with_token_counts, "n_tokens", dict.fromkeys(EMPTY_CASES, 1)),
    "decontamination": (
        mark_contamination,
        "contaminated",
        {"long": True, "first": False, "all null": False},
    ),
    "language": (
        lambda docs: language_id.identify(docs, language_id.fit(docs)),
        "lang_pred",
        {"no id": "north", "blank": "und", **dict.fromkeys(EMPTY_CASES, "und")},
    ),
    "passages": (
        substring_dedup.remove_repeated_passages,
        "text",
        {
            "first": STORY,
            "repeated row": STORY,
            "same id": OTHER,
            "copy": "",
            "no id": "",
            "null": None,
            "empty": "",
        },
    ),
    "lines": (
        line_dedup.remove_repeated_lines,
        "text",
        {
            "first": STORY,
            "repeated row": STORY,
            "same id": OTHER,
            "copy": "",
            "no id": "",
            "null": None,
            "empty": "",
        },
    ),
    "perplexity": (
        lambda docs: kneser_ney.score(docs, kneser_ney.fit(docs)),
        "n_tokens",
        {"one long word": 2, "blank": 1, **dict.fromkeys(EMPTY_CASES, 1)},
    ),
    "personal data": (
        lambda docs: pii.detect_pii(docs, pii.fit_on_surrogates(docs, n_examples=300)),
        "pii_spans",
        dict.fromkeys(EMPTY_CASES, []),
    ),
    "quality": (
        quality.clean_lines,
        "kept",
        {"no id": True, "long": True, **dict.fromkeys(EMPTY_CASES, False)},
    ),
    "near duplicates": (
        jaccard.near_duplicate_classes,
        "n_links",
        {
            "first": 2,
            "repeated row": 2,
            "copy": 2,
            "no id": 2,
            "same id": 0,
            **dict.fromkeys(EMPTY_CASES, 0),
        },
    ),
    "licences": (
        licenses.scan_licenses,
        "licenses",
        {"long": ["MIT"], **dict.fromkeys(EMPTY_CASES, [])},
    ),
}


@pytest.fixture(scope="module")
def odd_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents") / "odd")
    text_col = F.when(
        F.col("case") == "broken bytes", F.lit(b"a\xff\x80b").cast("string")
    ).otherwise(F.col("text"))
    docs = create_local_df(spark, ROWS, SCHEMA).withColumns(
        {"text": text_col, **dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))}
    )
    docs.repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("name", OPERATORS)
def test_edge_case_rows_produce_expected_results(odd_docs, settings, name):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    operator, column, expected = OPERATORS[name]
    result = operator(odd_docs)
    rows = result.collect()
    assert sorted(row["case"] for row in rows) == sorted(row[0] for row in ROWS)
    assert {
        row["case"]: row[column] for row in rows if row["case"] in expected
    } == expected
    assert len({col_name.lower() for col_name in result.columns}) == len(result.columns)
    assert {
        row[col_name]
        for row in rows
        for col_name in CONFLICTING_COLUMNS[: CONFLICTING_COLUMNS.index("Score")]
    } == {"mine"}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(odd_docs, name):
    operator, column, _ = OPERATORS[name]
    result = operator(odd_docs.select("doc_id", "text", "lang").filter("doc_id = 99"))
    assert result.collect() == [] and column in result.columns


def test_packing_places_each_edge_case_document_once(odd_docs):
    docs_with_counts = tokens.with_token_counts(odd_docs)
    assert (
        packing.pack(docs_with_counts).filter("piece_no = 0").count() == len(ROWS) - 1
    )
    assert packing.pack(docs_with_counts.filter("doc_id = 99")).collect() == []
