"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training takes one pass: each task counts n-grams per language, and Spark sums the nonzero counts. The model size is
languages x buckets regardless of corpus size, so the model is broadcast and scoring needs no shuffle.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm import documents, text

UNDETERMINED = "und"
MAX_MODEL_CELLS = 1 << 26

_COUNT_SCHEMA = "lang string, bucket int, n long"
_DOCUMENT_BUCKET = -1
_BLOCK_CHARS = 1 << 16


@dataclass(frozen=True)
class CharNgramConfig:
    """Hashed 1- to `longest`-grams of lowercased text, with each run of non-letters collapsed to a single space."""

    longest: int = 4
    bucket_bits: int = 18

    @property
    def n_buckets(self) -> int:
        return 1 << self.bucket_bits

    def sparse_rows(
        self, texts: pa.Array, classes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, text.RaggedArray]]:
        """Yield the sparse texts x buckets matrix in bounded-size blocks of row indices and their n-gram buckets.

        A long text may span several blocks. Texts without letters are skipped.
        """
        letters = _normalize_letters(texts, classes)
        ends = letters.offsets[1:]
        for start in range(0, len(letters.values), _BLOCK_CHARS):
            stop = min(start + _BLOCK_CHARS, len(letters.values))
            lengths = np.diff(np.clip(letters.offsets, start, stop))
            rows = np.flatnonzero(lengths)
            n_remaining = np.repeat(ends[rows], lengths[rows]) - np.arange(start, stop)
            lookahead = np.pad(
                letters.values[start : stop + self.longest], (0, self.longest)
            )
            state = np.zeros(stop - start, np.uint32)
            buckets = np.empty((stop - start, self.longest), np.int64)
            for shift in range(self.longest):
                state = (
                    (state ^ (state >> 15))
                    + lookahead[shift : shift + len(state)] * (n_remaining > shift)
                    + 1
                )
                state *= 0x9E3779B1
                buckets[:, shift] = state >> (32 - self.bucket_bits)
            yield rows, text.RaggedArray(
                buckets.ravel(), text.lengths_to_offsets(lengths[rows]) * self.longest
            )


def _normalize_letters(texts: pa.Array, classes: np.ndarray) -> text.RaggedArray:
    """Return the code points of each text normalized to ` word word `, or an empty row if it has no letters."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    code_points = text.code_points(padded)
    is_letter = (classes.take(code_points.values) & text.LETTER).view(bool)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[code_points.offsets[:-1]] = np.logical_or.reduceat(
        is_letter, code_points.offsets[:-1]
    )
    positions = np.flatnonzero(keep_mask)
    normalized = np.maximum(code_points.values * is_letter, ord(" "))
    return text.RaggedArray(
        normalized[positions], np.searchsorted(positions, code_points.offsets)
    )


@dataclass(frozen=True)
class LanguageModel:
    grams: CharNgramConfig
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], grams: CharNgramConfig, schema: pa.Schema
):
    classes = text.character_classes()
    counts = defaultdict(lambda: np.zeros(grams.n_buckets, np.int64))
    n_documents = Counter()
    for batch in documents.slice_batches(batches):
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            n_documents[language] += len(texts)
            for _, buckets in grams.sparse_rows(texts, classes):
                np.add.at(counts[language], buckets.values, 1)
    for language, n in n_documents.items():
        nonzero = np.flatnonzero(counts[language])
        buckets = np.append(nonzero, _DOCUMENT_BUCKET)
        totals = np.append(counts[language][nonzero], n)
        yield documents.to_batch(
            [pa.repeat(language, len(buckets)), buckets, totals], schema
        )


def fit(
    labelled_df: DataFrame,
    grams: CharNgramConfig = CharNgramConfig(),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train on the full `text` of every row with a non-null `lang`. Duplicate rows are counted each time.

    A language is included only if at least one of its texts contains a letter. Raises `ValueError` if the model would
    exceed `MAX_MODEL_CELLS`.
    """
    examples_df = labelled_df.select(
        F.col("lang").cast("string").alias("lang"),
        documents.text_or_empty().alias("text"),
    )
    count_partition = partial(
        _count_ngrams, grams=grams, schema=documents.arrow_schema(_COUNT_SCHEMA)
    )
    partial_counts_df = examples_df.filter("lang IS NOT NULL").mapInArrow(
        count_partition, _COUNT_SCHEMA
    )
    counts_df = documents.stored(
        partial_counts_df.groupBy("lang", "bucket").agg(F.sum("n").alias("n")),
        "gram-counts",
    )

    max_languages = MAX_MODEL_CELLS // grams.n_buckets
    lang_rows = (
        counts_df.filter(F.col("bucket") != _DOCUMENT_BUCKET)
        .select("lang")
        .distinct()
        .limit(max_languages + 1)
        .collect()
    )
    if len(lang_rows) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages do not fit a model with {grams.n_buckets:,} buckets"
        )
    languages = sorted(row.lang for row in lang_rows)

    row_idx = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")).cast(
            "int"
        )
        - 1
    )
    cells = (
        counts_df.select(row_idx.alias("row"), "bucket", "n")
        .filter("row >= 0")
        .toArrow()
    )
    matrix = np.zeros((len(languages), grams.n_buckets + 1), np.float32)
    matrix[cells["row"].to_numpy(), cells["bucket"].to_numpy()] = cells["n"].to_numpy()
    n_documents = matrix[:, _DOCUMENT_BUCKET]
    smoothed = matrix[:, :_DOCUMENT_BUCKET] + np.float32(smoothing)
    smoothed /= smoothed.sum(axis=1, keepdims=True)
    return LanguageModel(
        grams,
        tuple(languages),
        np.log(n_documents / n_documents.sum()),
        np.log(smoothed),
    )


def _classify(
    texts: pa.Array, model: LanguageModel, classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if not model.languages:
        return predictions, scores
    log_likelihoods = np.zeros((len(model.languages), len(texts)))
    has_letter = np.zeros(len(texts), bool)
    for rows, buckets in model.grams.sparse_rows(texts, classes):
        has_letter[rows] = True
        for log_likelihood, weights in zip(log_likelihoods, model.log_probabilities):
            log_likelihood[rows] += np.add.reduceat(
                weights.take(buckets.values), buckets.offsets[:-1], dtype=np.float64
            )
    logits = (
        log_likelihoods[:, has_letter] / model.grams.longest + model.log_priors[:, None]
    )
    predictions[has_letter] = np.array(model.languages, object)[logits.argmax(axis=0)]
    scores[has_letter] = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)
    return predictions, scores


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of the whole text, and `score`, its posterior probability.

    Log-likelihoods are averaged over n-gram lengths because all lengths cover the same characters. Ties go to the
    language that sorts first. Null texts and texts without letters get `und` with score 0, as do all texts if the
    model is empty.
    """
    grams = model.grams
    languages = model.languages
    log_priors = model.log_priors
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def make_kernel() -> documents.Kernel:
        local_model = LanguageModel(
            grams, languages, log_priors, broadcast_log_probs.value
        )
        return partial(_classify, model=local_model, classes=text.character_classes())

    return documents.with_struct_fields(
        docs, documents.apply_text_kernel(make_kernel, "lang_pred string, score double")
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.8,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return the unmodified rows predicted to be in one of `languages` with a score of at least `min_score`.

    `languages` defaults to all languages in the model.
    """
    allowed_languages = list(model.languages if languages is None else languages)
    predictions_df = identify(docs.select(F.struct("*").alias("row"), "text"), model)
    return predictions_df.filter(
        F.col("lang_pred").isin(allowed_languages) & (F.col("score") >= min_score)
    ).select("row.*")
