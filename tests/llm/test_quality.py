from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from riskframe.llm import quality, queries, queries_sql
from riskframe.sources.tables import table_path
from tests.comparing import assert_matches_sql
from tests.llm import corpus

# Synthetic lines, some deliberately low quality, mapped to the first rule each fails (None if it passes).
LINE_CASES = {
    "A plain sentence.": None,
    'She said: "Stop!"': None,
    "It ends. But goes on": None,
    "这是一个句子。": None,
    "Either a | b holds, or the opposite does, as we showed in the last section.": None,
    " \t": None,
    "Home | Shop | About us": "navigation",
    "News > World > Europe": "navigation",
    "  Sign in »": "navigation",
    "This site uses cookies.": "boilerplate",
    "© 2020 Nobody. All Rights Reserved.": "boilerplate",
    "no end in sight": "punctuation",
    "12.5.": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "win$$$ big### today.": "punctuation",
}


def test_first_failed_rule_classifies_each_line(spark):
    result_df = corpus.table(spark, LINE_CASES).select(
        "text", quality.first_failed_rule(F.col("text"), quality.QualityRules())
    )
    assert dict(result_df.collect()) == LINE_CASES


def test_clean_lines_drops_failing_lines_and_rejects_heavily_filtered_documents(spark):
    rng = Random(1)
    first = corpus.random_text(rng, 4)
    second = corpus.random_text(rng, 4)
    menu = " | ".join(corpus.words(rng, 90))
    texts = [
        f"Home | Shop\n{first}\n\nPrivacy policy.\n{second}\n???",
        f"{first}\n{menu}",
    ]
    texts += ["Too short.", first * 3, None]
    rows = corpus.collect_sorted_by_id(quality.clean_lines(corpus.table(spark, texts)))
    assert [row.clean_text for row in rows] == [
        f"{first}\n\n{second}",
        first,
        "Too short.",
        first * 3,
        "",
    ]
    assert [(row.base_failed, row.kept) for row in rows] == [
        (False, True),
        (False, False),
        *[(True, False)] * 3,
    ]
    assert (
        rows[0].n_navigation_lines,
        rows[0].n_boilerplate_lines,
        rows[0].n_punctuation_lines,
    ) == (1, 1, 1)


@pytest.fixture
def tricky_dir(spark, tmp_path):
    rng = Random(2)
    fragments = ["a ", "a ", "a ", "a\n", "b\n", "\n", " \x0b\r", "😀<", "\xa0"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(300)]
    corpus.table(spark, [*texts, None, "x " * 8, "x " * 9]).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    return str(tmp_path)


@pytest.mark.parametrize("tables", ["small_dir", "tricky_dir"])
def test_quality_metrics_match_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    quality_df = queries.quality_verdicts(spark, data_dir)
    assert_matches_sql(
        quality_df.select(quality_df.columns[:7]),
        queries_sql.QUALITY_MEASURES,
        data_dir,
    )


def test_quality_verdicts_agree_with_labels(spark, medium_dir):
    labels_df = spark.read.parquet(table_path(medium_dir, "labels"))
    labeled_df = queries.quality_verdicts(spark, medium_dir).join(labels_df, "doc_id")
    keep_rates = dict(
        labeled_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.05


def test_plan_has_no_shuffle_or_python_udf(spark, small_dir, capsys):
    queries.quality_verdicts(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert (
        "Exchange" not in plan
        and "Python" not in plan
        and "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    )
