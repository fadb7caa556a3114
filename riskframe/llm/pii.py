"""Finding and masking personal data with fixed patterns and a skip-chain conditional random field.

Patterns find what has a fixed form. The field adds names, accounts, street addresses and local phone numbers. Its skip
edges carry a label from the mention that a cue makes clear to the bare mentions elsewhere in the same document.
The model is small and of fixed size, so it is broadcast, and the corpus is read once without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, cycle, islice
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm import documents, pii_features, skip_chain, text
from riskframe.llm.pii_patterns import Span, by_start, pattern_spans
from riskframe.llm.pii_surrogates import insert_surrogates

_SPAN_SCHEMA = "pii_spans array<struct<kind: string, start: int, end: int>>"
_EXAMPLES_PER_STEP = 50
_TAGGING_BYTES = 1 << 17


@dataclass(frozen=True)
class PiiModel:
    """Label 0 is any token that is no personal data; the others are the `kinds`."""

    kinds: tuple[str, ...]
    lexicon: pii_features.Lexicon
    weights: skip_chain.Weights


def fit(examples: Sequence[tuple[str, Sequence[Span]]]) -> PiiModel:
    """Train on texts labelled with (kind, start, end) spans. With no labelled spans, the model detects nothing."""
    kinds = sorted({span[0] for _, spans in examples for span in spans})
    alphabet = text.TermHasher()
    batches = []
    for batch in batched(examples, _EXAMPLES_PER_STEP):
        texts, spans = zip(*batch)
        tokens = pii_features.tokenize(
            pa.array(texts), list(map(pattern_spans, texts)), alphabet
        )
        labels = np.zeros(len(tokens.rows), np.int64)
        for row, row_spans in enumerate(spans):
            for kind, start, end in row_spans:
                labels[tokens.within(row, start, end)] = 1 + kinds.index(kind)
        batches.append((tokens, labels))

    lexicon = pii_features.Lexicon.of([tokens for tokens, _ in batches])
    initial_weights = skip_chain.Weights.untrained(
        pii_features.N_FEATURES, 1 + len(kinds), pii_features.N_SKIP_KINDS
    )
    graphs = [
        (pii_features.build_graph(tokens, lexicon), labels)
        for tokens, labels in batches
        if len(labels)
    ]
    return PiiModel(tuple(kinds), lexicon, skip_chain.train(graphs, initial_weights))


def fit_on_surrogates(
    docs: DataFrame, n_examples: int = 3000, passage_chars: int = 400, seed: int = 42
) -> PiiModel:
    """Train on corpus passages with synthetic PII inserted. The original text supplies the negative examples.

    The sample is bounded: one passage of `passage_chars` from each of at most `n_examples` documents, chosen by hash.
    """
    content = documents.text_or_empty()
    sample_hash = F.xxhash64("doc_id", content, F.lit(seed))
    start = 1 + F.pmod(
        F.xxhash64(sample_hash), F.greatest(F.length(content) - passage_chars, F.lit(1))
    )
    passages_df = docs.select(
        sample_hash.alias("draw"),
        F.substring(content, start, passage_chars).alias("passage"),
    )
    # Pre-filter by hash; otherwise every task would send its own top `n_examples` rows.
    candidates_df = passages_df.filter(
        F.pmod("draw", F.lit(max(docs.count() // (2 * n_examples), 1))) == 0
    ).distinct()
    passages = [
        row.passage for row in candidates_df.orderBy("draw").limit(n_examples).collect()
    ]
    rng = Random(seed)
    return fit(
        [
            insert_surrogates(passage, rng)
            for passage in islice(cycle(passages), n_examples)
        ]
    )


def _detect_spans(
    texts: pa.Array, model: PiiModel, alphabet: text.TermHasher, min_probability: float
) -> list[list[list[Span]]]:
    spans_by_row = list(map(pattern_spans, texts.to_pylist()))
    tokens = pii_features.tokenize(texts, spans_by_row, alphabet)
    marginals = skip_chain.compute_marginals(
        pii_features.build_graph(tokens, model.lexicon), model.weights
    )
    labels = np.zeros(len(tokens.rows), np.int64)
    pii_indices = np.flatnonzero(
        (1 - marginals[0] >= min_probability) & ~tokens.in_pattern
    )
    labels[pii_indices] = marginals[:, pii_indices].argmax(axis=0)

    run_offsets = text.run_offsets(tokens.rows * len(marginals) + labels)
    for run in np.flatnonzero(labels[run_offsets[:-1]]):
        first, last, row = (
            run_offsets[run],
            run_offsets[run + 1] - 1,
            tokens.rows[run_offsets[run]],
        )
        start, end = (
            int(pos - tokens.points.offsets[row])
            for pos in (tokens.starts[first], tokens.ends[last])
        )
        spans_by_row[row].append((model.kinds[labels[first] - 1], start, end))
    return [list(map(by_start, spans_by_row))]


def detect_pii(
    docs: DataFrame, model: PiiModel, min_probability: float = 0.8
) -> DataFrame:
    """Add a `pii_spans` column of (kind, start, exclusive end) in code points, sorted by start.

    Includes all spans from `pii_patterns.pattern_spans`. The model adds runs of tokens outside those spans whose PII
    probability is at least `min_probability`. Null or empty text has no spans. Each row is processed independently
    and in full.
    """
    kinds = model.kinds
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (vars(model.lexicon), vars(model.weights))
    )

    def make_kernel() -> documents.Kernel:
        lexicon, weights = broadcast_model.value
        local_model = PiiModel(
            kinds, pii_features.Lexicon(**lexicon), skip_chain.Weights(**weights)
        )
        return partial(
            _detect_spans,
            model=local_model,
            alphabet=text.TermHasher(),
            min_probability=min_probability,
        )

    return documents.with_struct_fields(
        docs, documents.apply_text_kernel(make_kernel, _SPAN_SCHEMA, _TAGGING_BYTES)
    )


def mask_spans(content: Column, spans: Column) -> Column:
    """Replace each span with `[KIND]`. Overlapping spans are merged and take the kind of the first span."""

    def mask_span(state: Column, span: Column) -> Column:
        preceding_text = F.substring(
            content, state["done"] + 1, span["start"] - state["done"]
        )
        appended_text = F.concat(
            state["text"], preceding_text, F.lit("["), F.upper(span["kind"]), F.lit("]")
        )
        masked_text = F.when(span["start"] >= state["done"], appended_text).otherwise(
            state["text"]
        )
        return F.struct(
            masked_text.alias("text"),
            F.greatest(state["done"], span["end"]).alias("done"),
        )

    def append_remainder(state: Column) -> Column:
        return F.concat(state["text"], F.substr(content, state["done"] + 1))

    return F.aggregate(
        spans,
        F.struct(F.lit("").alias("text"), F.lit(0).alias("done")),
        mask_span,
        append_remainder,
    )
