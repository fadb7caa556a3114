from __future__ import annotations

from random import Random

from pyspark.sql import functions as F

import corpus_pipeline
from riskframe.frames import create_local_df
from riskframe.llm.documents import stored
from riskframe.sources.tables import table_path
from tests.llm import corpus

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "score",
    "row",
    "others",
    "removed_bytes",
    "variant",
    "component_id",
    "contaminated",
    "n_tokens",
    "a.b",
)


def write_benchmark(spark, data_dir: str, items: list[str]) -> None:
    create_local_df(spark, enumerate(items), "item_id long, text string").write.parquet(
        table_path(data_dir, "benchmark")
    )


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = Random(1)
    footer = corpus.random_text(rng, 12)
    item = corpus.random_sentence(rng, 25)
    line_words = corpus.words(rng, 200)
    texts = {doc_id: corpus.random_text(rng, 8) for doc_id in range(10, 30)} | {
        0: None,
        1: "12 34",
        2: f"{corpus.random_text(rng, 9)}\n{footer}",
        3: f"{corpus.random_text(rng, 9)}\n{footer}",
        4: " ".join(line_words),
        5: " ".join(corpus.apply_random_edits(rng, line_words, 2)),
        6: f"{corpus.random_text(rng, 5)} {item}",
        7: corpus.random_text(rng, 2000),
        8: "",
        None: corpus.random_text(rng, 3),
    }
    texts[99] = texts[10]
    rows = [
        (doc_id, text, "north" if doc_id else None, None, len(text) if text else None)
        for doc_id, text in texts.items()
    ]
    docs = (
        create_local_df(spark, [*rows, rows[0]], SCHEMA)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))
        .coalesce(2)
    )
    write_benchmark(spark, str(tmp_path), [item])

    expected_ids = set(texts)
    expected_dtypes = docs.dtypes
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (name, stage), removed_ids in zip(
        filter_stages, ({0, 1, 8}, {99}, {5}, {6}), strict=True
    ):
        docs, expected_ids = (
            stored(stage(spark, docs, str(tmp_path)), name),
            expected_ids - removed_ids,
        )
        assert (
            docs.dtypes == expected_dtypes
            and {row.doc_id for row in docs.collect()} == expected_ids
        ), name
    for row in docs.collect():
        assert row.n_chars == len(row.text) and (row.text == texts[row.doc_id]) == (
            row.doc_id != 3
        )
        assert {row[name] for name in CONFLICTING_COLUMNS} == {"mine"}
    assert {
        row.doc_id for row in pack_stage(spark, docs, str(tmp_path)).collect()
    } == expected_ids


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    create_local_df(spark, [], SCHEMA).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    write_benchmark(spark, str(tmp_path), [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
