from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from riskframe.frames import create_local_df
from riskframe.llm import language_id, queries, text
from tests.llm import corpus


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [
        (corpus.random_text(rng, 5, language), language)
        for language in [*corpus.SYLLABLES] * 20
    ]
    rows += [("unlabelled words", None), (None, "north"), ("123", "digits")]
    return language_id.fit(
        create_local_df(spark, rows, "text string, lang string").coalesce(3)
    )


def bucket_counts(texts: list[str]) -> np.ndarray:
    config = language_id.CharNgramConfig()
    counts = np.zeros((len(texts), config.n_buckets), np.int64)
    for rows, buckets in config.sparse_rows(pa.array(texts), text.character_classes()):
        np.add.at(counts, (rows[buckets.rows], buckets.values), 1)
    return counts


def test_features_use_only_letters_and_are_batch_independent():
    long_text = corpus.random_text(Random(2), 3000)
    batch_counts = bucket_counts(["Öl, 12 Mal!", "", long_text, "öl mal", "4 + 4"])
    assert np.array_equal(batch_counts[0], batch_counts[3]) and batch_counts[
        0
    ].sum() == 4 * len(" öl mal ")
    assert (
        np.array_equal(batch_counts[2], bucket_counts([long_text])[0])
        and not batch_counts[[1, 4]].any()
    )


def test_scores_are_naive_bayes_posteriors(spark, model):
    texts = ["ga", "la ga", "x", "да"]
    logits = (
        bucket_counts(texts) @ model.log_probabilities.T.astype(float) / 4
        + model.log_priors
    )
    posteriors = np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)
    rows = corpus.collect_sorted_by_id(
        language_id.identify(corpus.table(spark, texts), model)
    )
    assert model.languages == ("east", "north", "south")
    assert np.exp(model.log_probabilities).sum(axis=1) == pytest.approx(1, abs=1e-4)
    assert [row.lang_pred for row in rows] == [
        model.languages[best] for best in posteriors.argmax(axis=1)
    ]
    assert [row.score for row in rows] == pytest.approx(posteriors.max(axis=1).tolist())


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    rng = Random(3)
    docs = corpus.table(
        spark,
        [
            corpus.random_text(rng, 1500) + corpus.random_text(rng, 4000, "south"),
            None,
            "",
            "1 + 2",
        ],
    )
    rows = corpus.collect_sorted_by_id(language_id.identify(docs, model))
    assert [(row.lang_pred, row.score) for row in rows] == [
        ("south", 1),
        *[("und", 0)] * 3,
    ]
    assert [
        row.doc_id for row in language_id.filter_by_language(docs, model).collect()
    ] == [0]
    assert language_id.filter_by_language(docs, model, languages=["north"]).isEmpty()


def test_ties_are_broken_alphabetically(spark):
    tied_model = language_id.fit(
        create_local_df(
            spark, [("same", "b"), ("same", "a")], "text string, lang string"
        )
    )
    assert language_id.identify(corpus.table(spark, ["same"]), tied_model).first()[
        2:
    ] == ("a", 0.5)


def test_accuracy_on_held_out_documents(spark, medium_dir):
    predictions = queries.language_predictions(spark, medium_dir).filter("held_out")
    labeled_predictions = predictions.join(
        queries.read_documents(spark, medium_dir), "doc_id"
    )
    n_docs, accuracy = labeled_predictions.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert n_docs > 200 and accuracy > 0.98
