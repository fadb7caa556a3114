from __future__ import annotations

import math
from random import Random

import numpy as np
import pytest

from riskframe.frames import create_local_df
from riskframe.llm import bm25, decontamination, text
from riskframe.llm.decontamination import DecontaminationConfig
from tests.llm import corpus


@pytest.mark.parametrize("block_size", [1, 8, 1000])
@pytest.mark.parametrize("threshold", [0.15, 0.5, 0.9])
def test_block_max_wand_matches_exhaustive_scoring(block_size, threshold):
    rng = np.random.default_rng(1)
    term_probs = 1 / np.arange(1, 201) ** 0.8
    weights = (
        (rng.random((300, 200)) < term_probs) * rng.random((300, 200)) / term_probs
    )
    weights /= weights.sum(axis=1, keepdims=True)
    entries, terms = np.nonzero(weights)
    index = bm25.BlockMaxIndex.build(
        terms, entries, weights[entries, terms], block_size
    )

    query_mask = np.vstack(
        [
            rng.random((200, 200)) < 3 * term_probs,
            weights[:30] > 0,
            np.zeros((2, 200), bool),
        ]
    )
    indexed_mask = query_mask[:, index.terms]
    queries = text.RaggedArray(
        np.nonzero(indexed_mask)[1], text.lengths_to_offsets(indexed_mask.sum(axis=1))
    )
    hits = sorted(index.search(queries, threshold))
    scores = query_mask @ weights.T
    assert [[query, entry] for query, entry, _ in hits] == np.argwhere(
        scores >= threshold
    ).tolist()
    assert [score for *_, score in hits] == pytest.approx(
        scores[scores >= threshold].tolist()
    )


def test_posting_weights_are_normalized_bm25_scores(spark):
    entries = create_local_df(
        spark, [(0, [1, 1, 2]), (1, [2])], "entry int, terms array<long>"
    )
    postings = bm25.build_weighted_postings(
        entries, ["entry"], k1=1.2, b=0.75
    ).collect()
    length_norm = 1.2 * (0.25 + 0.75 * 3 / 2)
    rare_score = math.log(2) * 2 * 2.2 / (2 + length_norm)
    common_score = math.log(1.2) * 2.2 / (1 + length_norm)
    expected = {
        (0, 1): rare_score / (rare_score + common_score),
        (0, 2): common_score / (rare_score + common_score),
        (1, 2): 1,
    }
    assert {(row.entry, row.term): row.weight for row in postings} == pytest.approx(
        expected
    )


@pytest.mark.parametrize("max_index_terms", [2_000_000, 900])
def test_detects_quoted_items_at_any_position(spark, max_index_terms):
    rng = Random(2)
    items = [
        (
            corpus.random_sentence(rng, rng.randint(12, 50)),
            corpus.random_sentence(rng, 6),
        )
        for _ in range(30)
    ]
    items += [
        (corpus.random_sentence(rng, 300), "42"),
        (corpus.random_sentence(rng, 20), corpus.random_sentence(rng, 20)),
    ]
    rows = [(i, *item) for i, item in enumerate(items)] + [
        (0, *items[0]),
        (40, None, None),
        (41, "Ja", "sk"),
    ]
    benchmark = create_local_df(
        spark, rows, "item_id long, question string, answer string"
    )
    quotes = [" ".join(item) for item in items]

    def add_context(quote: str, n_before: int = 100) -> str:
        return f"{corpus.random_sentence(rng, n_before)} {quote} {corpus.random_sentence(rng, rng.randint(0, 90))}"

    cases = [(add_context(quote, 13 * i), [i]) for i, quote in enumerate(quotes)] + [
        (add_context(quotes[3], 30_000), [3]),
        (add_context(quotes[4].upper().replace(" ", " | ")), [4]),
        (
            add_context(
                " ".join(corpus.apply_random_edits(rng, quotes[30].split(), 15))
            ),
            [30],
        ),
        (add_context(quotes[2]) + add_context(quotes[1]), [1, 2]),
        (add_context(" ".join(reversed(quotes[5].split()))), []),
        (add_context(items[31][0]), []),
        (add_context(items[31][1]), []),
        *((corpus.random_text(rng, 40), []) for _ in range(30)),
    ]
    docs = corpus.table(spark, (doc for doc, _ in cases))
    config = DecontaminationConfig(max_index_terms=max_index_terms)
    marked = corpus.collect_sorted_by_id(
        decontamination.mark_contamination(docs, benchmark, config)
    )
    assert [(row.contaminated, row.item_ids) for row in marked] == [
        (bool(ids), ids) for _, ids in cases
    ]
    assert {
        (row.question_overlap, row.answer_overlap, row.bm25_score)
        for row in marked[:32]
    } == {(1, 1, 1)}


def test_text_only_item_uses_last_sentence_as_answer(spark):
    texts = ["It is 3.5 m long. How long is it? 3.5 m.", "No end", None]
    result = decontamination.extract_questions_and_answers(
        create_local_df(spark, enumerate(texts), "item_id long, text string")
    )
    assert result.collect() == [
        (0, "It is 3.5 m long. How long is it? ", "3.5 m."),
        (1, "", "No end"),
        (2, None, None),
    ]


def find_contaminating_item_ids(
    spark, items: list[str], texts: list[str]
) -> list[list[int]]:
    benchmark = create_local_df(spark, enumerate(items), "item_id long, text string")
    docs = corpus.table(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    return [
        row.item_ids
        for row in corpus.collect_sorted_by_id(
            decontamination.mark_contamination(docs, benchmark)
        )
    ]


def test_long_verbatim_overlap_is_contamination_without_explicit_answer(spark):
    rng = Random(3)
    terms = [f"term{i}" for i in range(57)]
    item = f"{' '.join(terms[:45])}. {' '.join(terms[45:])}."
    quotes = [
        " ".join(excerpt)
        for excerpt in (terms[:39], terms[20:33], terms[38:51], terms[20:32])
    ]
    texts = [
        f"{corpus.random_sentence(rng, 120)} {quote} {corpus.random_sentence(rng, 30)}"
        for quote in quotes
    ]
    texts += [" ".join(terms[:7]), " ".join(terms[7:14])]
    assert find_contaminating_item_ids(spark, [item], texts) == [
        [0],
        [0],
        [0],
        [],
        [],
        [],
    ]


def test_detects_short_items_by_exact_match(spark):
    # The items and texts are synthetic test data.
    items = [
        "哪一座山最高？那座白色的山最高。",
        "Name the tallest mountain.",
        "Yes",
        "...",
    ]
    cases = {
        f"前言。{items[0]}后记。": [0],
        "They said NAME the tallest mountain and left.": [1],
        "Name the tallest tree on the mountain.": [],
        "A title\nYes.\nAn end": [2],
        "Yes, they said yes": [],
    }
    assert find_contaminating_item_ids(spark, items, list(cases)) == list(
        cases.values()
    )


def test_empty_benchmark_drops_no_documents(spark):
    benchmark = create_local_df(spark, [], "item_id long, text string")
    assert (
        decontamination.drop_contaminated(
            corpus.table(spark, ["a b c", None]), benchmark
        ).count()
        == 2
    )
