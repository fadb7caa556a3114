from __future__ import annotations

import math
from collections import Counter, defaultdict
from random import Random

import pytest

from riskframe.llm import hash_arrays, kneser_ney, queries
from tests.llm import corpus

BEGIN, END = " begin", " end"


class ReferenceKneserNey:
    """Reference implementation of interpolated modified Kneser-Ney, using dictionaries keyed by word tuples."""

    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.following = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            count_of_counts = Counter(counts.values())
            y = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
            self.discounts[n] = [
                0,
                *(
                    c - (c + 1) * y * count_of_counts[c + 1] / count_of_counts[c]
                    for c in (1, 2, 3)
                ),
            ]
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text: str | None) -> list[tuple[str, ...]]:
        tokens = [BEGIN] * (self.order - 1) + corpus.lower_words(text) + [END]
        return list(zip(*(tokens[shift:] for shift in range(self.order))))

    def probability(self, ngram: tuple[str, ...]) -> float:
        if not ngram:
            return 1 / (len(self.following[()]) + 1)
        backoff_prob = self.probability(ngram[1:])
        counts = self.following[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        ngram_count = counts.get(ngram[-1], 0)
        discount_mass = sum(discounts[min(count, 3)] for count in counts.values())
        return (
            (
                ngram_count
                - discounts[min(ngram_count, 3)]
                + discount_mass * backoff_prob
            )
            / sum(counts.values())
            if counts
            else backoff_prob
        )


def zipfian_texts(rng: Random, n: int) -> list[str]:
    return [
        " ".join(f"W{int(rng.paretovariate(0.4))}" for _ in range(rng.randint(0, 60)))
        for _ in range(n)
    ]


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, many_partitions, order):
    rng = Random(1)
    train_texts = [*zipfian_texts(rng, 400), None, "w1 " * 3000]
    eval_texts = [
        *train_texts[:10],
        *zipfian_texts(rng, 20),
        None,
        "never\tseen É é w1",
    ]
    model = kneser_ney.fit(corpus.table(spark, train_texts), order, 700)
    reference = ReferenceKneserNey(train_texts, order)
    assert model.vocabulary.n_shards > 1
    for n, order_model in enumerate(model.orders, 1):
        assert order_model.discounts == pytest.approx(reference.discounts[n][1:])

    counts = Counter(
        ngram[-1] for text in train_texts for ngram in reference.grams(text)
    )
    for row, text in zip(
        corpus.collect_sorted_by_id(
            kneser_ney.score(corpus.table(spark, eval_texts), model)
        ),
        eval_texts,
        strict=True,
    ):
        unigram_counts = [counts[ngram[-1]] for ngram in reference.grams(text)]
        assert (row.n_tokens, row.n_known, model.n_tokens) == (
            len(unigram_counts),
            sum(map(bool, unigram_counts)),
            counts.total(),
        )
        laplace_probs = [
            (count + 1) / (counts.total() + len(counts) + 1) for count in unigram_counts
        ]
        assert row.base_score == pytest.approx(sum(map(math.log10, laplace_probs)))
        assert row.score == pytest.approx(
            sum(
                math.log10(reference.probability(ngram))
                for ngram in reference.grams(text)
            )
        )
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


@pytest.mark.parametrize("context", [(BEGIN, BEGIN), ("w1", "w2"), ("unseen", "w1")])
def test_reference_model_probabilities_sum_to_one(context):
    model = ReferenceKneserNey(zipfian_texts(Random(2), 200), 3)
    assert sum(
        model.probability((*context, word)) for word in [*model.following[()], "unseen"]
    ) == pytest.approx(1)


def test_model_in_unmounted_storage_can_be_fetched_and_reloaded(
    spark, tmp_path, monkeypatch
):
    docs = corpus.table(spark, zipfian_texts(Random(3), 30))
    expected = corpus.collect_sorted_by_id(
        kneser_ney.score(docs, kneser_ney.fit(docs, order=2))
    )
    monkeypatch.setattr(hash_arrays, "_is_mounted", lambda folder: False)
    model = kneser_ney.fit(docs, order=2, folder=tmp_path.as_uri())
    assert kneser_ney.load(spark, tmp_path.as_uri()) == model
    assert corpus.collect_sorted_by_id(kneser_ney.score(docs, model)) == expected


def test_empty_training_set_treats_all_words_as_out_of_vocabulary(spark):
    row = kneser_ney.score(
        corpus.table(spark, ["a b"]), kneser_ney.fit(corpus.table(spark, []))
    ).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    held_out = queries.perplexity_scores(spark, medium_dir).filter("held_out")
    base_score, score = held_out.groupBy().sum("base_score", "score").first()
    assert base_score < score < 0
