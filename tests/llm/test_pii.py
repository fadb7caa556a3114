"""Tests for PII detection and masking. All names, addresses, accounts and numbers are fictional."""

from __future__ import annotations

import hashlib
import re
from dataclasses import replace
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.llm import pii, queries, skip_chain
from riskframe.llm.pii_patterns import PATTERN_KINDS, passes_luhn, pattern_spans
from riskframe.llm.pii_surrogates import insert_surrogates
from tests.llm import corpus

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    spans = []
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            is_valid = {
                "email": True,
                "ip": kind == "ip" and max(map(int, match[0].split("."))) <= 255,
                "card": 14 <= len(digits) <= 19 and passes_luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }
            spans += [(kind, *match.span())] * is_valid[kind]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    return pii.fit_on_surrogates(queries.read_documents(spark, medium_dir))


def find_pii_spans(spark, texts: list[str], model: pii.PiiModel) -> list[list]:
    return [
        row.pii_spans
        for row in corpus.collect_sorted_by_id(
            pii.detect_pii(corpus.table(spark, texts), model)
        )
    ]


def test_pattern_spans_match_reference_regexes():
    rng = Random(1)
    fragments = [
        "a",
        "_",
        "@",
        "@b.c",
        ".",
        ".",
        "1",
        "0025",
        "256",
        "1.2",
        " ",
        "-",
        "+1",
        "(",
        "😀",
    ]
    fragments.append("4111 1111 1111 1111")
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(3000)]
    assert list(map(pattern_spans, texts)) == list(map(plain_spans, texts))
    assert {span[0] for text in texts for span in pattern_spans(text)} == set(
        PATTERN_KINDS
    )
    assert passes_luhn("79927398713") and not passes_luhn("79927398714")


def test_patterns_avoid_excessive_backtracking_on_long_input():
    assert pattern_spans("7" * 1_000_000 + ".1.1.1 " + "a" * 1_000_000 + " @ +") == []


def test_marginals_are_exact_on_trees_and_approximate_on_loopy_graphs():
    rng = np.random.default_rng(2)
    weights = skip_chain.Weights(rng.normal(size=(6, 3)), rng.normal(size=(2, 3, 3)))
    for breaks, tolerance in (([2], 1e-9), ([], 0.03)):
        exact = np.zeros((3, 6))
        for labels in product(range(3), repeat=6):
            chain_score = sum(
                weights.pairwise[0, labels[i], labels[i + 1]]
                for i in range(5)
                if i not in breaks
            )
            score = (
                weights.unary[range(6), labels].sum()
                + chain_score
                + weights.pairwise[1, labels[0], labels[4]]
            )
            exact[labels, range(6)] += np.exp(score)
        graph = skip_chain.Graph(
            np.arange(6)[None], np.array(breaks, int), [(np.array([0]), np.array([4]))]
        )
        assert skip_chain.compute_marginals(graph, weights) == pytest.approx(
            exact / exact.sum(axis=0), abs=tolerance
        )


def test_label_propagates_to_distant_and_similar_mentions_within_document(spark, model):
    suffix = (
        "and so on " * 5000
        + "then Okafor said that the Bridge was shut, and so OKAFOR went over the Bridge."
    )
    texts = [f"We met Dr. Okafor in the hall, {suffix}", suffix]
    spans_with_cue, spans_without_cue = find_pii_spans(spark, texts, model)
    assert [
        (kind, texts[0][start:end].title()) for kind, start, end in spans_with_cue
    ] == [("name", "Okafor")] * 3 and not spans_without_cue


@pytest.mark.parametrize("n_before, n_after", [(0, 100), (100, 0), (1000, 1000)])
def test_single_context_cue_propagates_to_all_mentions(spark, model, n_before, n_after):
    mention = "and then Okafor said that the Bridge was shut, "
    texts = [
        f"{mention * n_before}we met Dr. Okafor in the hall, {mention * n_after}",
        mention * (n_before + n_after),
    ]
    spans_with_cue, spans_without_cue = find_pii_spans(spark, texts, model)
    assert (
        spans_with_cue
        == [("name", *match.span()) for match in re.finditer("Okafor", texts[0])]
        and not spans_without_cue
    )


def test_skip_edges_improve_recall_on_held_out_examples(spark, model, small_dir):
    rng = Random(3)
    examples = [
        insert_surrogates(row.text[-500:], rng)
        for row in queries.read_documents(spark, small_dir).collect()
    ]
    expected = {
        (i, kind, end)
        for i, (_, spans) in enumerate(examples)
        for kind, _, end in spans
    }

    def precision_and_recall(tagger: pii.PiiModel) -> tuple[float, float]:
        spans = find_pii_spans(spark, [text for text, _ in examples], tagger)
        predicted = {
            (i, kind, end)
            for i, doc_spans in enumerate(spans)
            for kind, _, end in doc_spans
            if kind in tagger.kinds
        }
        return len(predicted & expected) / len(predicted), len(
            predicted & expected
        ) / len(expected)

    linear_chain_weights = replace(
        model.weights,
        pairwise=model.weights.pairwise * np.float32([1, 0, 0])[:, None, None],
    )
    precision, recall = precision_and_recall(model)
    assert precision > 0.9 and recall > 0.8
    assert (
        recall
        > precision_and_recall(replace(model, weights=linear_chain_weights))[1] + 0.1
    )


def test_masking_uses_code_point_offsets(spark, model):
    docs = corpus.table(
        spark, ["😀 a@1.2.3.4 or +1 (555) 010-0000, ok", "nothing", None]
    )
    masked = pii.detect_pii(docs, model).select(
        "doc_id", pii.mask_spans(F.col("text"), F.col("pii_spans"))
    )
    assert [text for _, text in corpus.collect_sorted_by_id(masked)] == [
        "😀 [EMAIL] or [PHONE], ok",
        "nothing",
        None,
    ]


def test_query_keeps_all_pattern_spans_with_few_false_positives(spark, medium_dir):
    rows = corpus.collect_sorted_by_id(queries.personal_data_spans(spark, medium_dir))
    n_docs_with_extra_spans = 0
    for row, document in zip(
        rows,
        corpus.collect_sorted_by_id(queries.read_documents(spark, medium_dir)),
        strict=True,
    ):
        expected_spans = [
            ":".join(map(str, span)) for span in plain_spans(document.text)
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in PATTERN_KINDS
        ]
        assert set(expected_spans) <= set(row.spans.split(","))
        n_docs_with_extra_spans += row.spans != ",".join(expected_spans)
    assert n_docs_with_extra_spans <= len(rows) // 200
