"""Queries that run each corpus operator with default parameters on the full `documents` table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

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
from riskframe.llm.pii_patterns import PATTERN_KINDS
from riskframe.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def _is_held_out(n_folds: int) -> Column:
    """Return whether a document is in fold 2, which is excluded from training. A null `doc_id` is never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(2)
        .alias("held_out")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences of 512 to 8,192 tokens and return the position of each chunk."""
    return packing.pack(tokens.with_token_counts(_texts(spark, data_dir))).drop(
        "variant"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document is contaminated with items from the `benchmark` table, and with which ones."""
    return decontamination.mark_contamination(
        _texts(spark, data_dir), read_benchmark(spark, data_dir)
    ).drop("text")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained with one of four folds held out."""
    docs = read_documents(spark, data_dir)
    model = language_id.fit(docs.filter(~_is_held_out(4)))
    return language_id.identify(docs, model).select(
        "doc_id", _is_held_out(4), "lang_pred", "score"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus, returning each deduplicated text and the removed spans."""
    return substring_dedup.remove_repeated_passages(_texts(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line blocks that occur earlier in the corpus, returning each deduplicated text and the removed ranges."""
    return line_dedup.remove_repeated_lines(_texts(spark, data_dir))


def perplexity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram language model trained with one of seven folds held out."""
    docs = _texts(spark, data_dir)
    model = kneser_ney.fit(docs.filter(~_is_held_out(7)))
    count_cols = (
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
    )
    return kneser_ney.score(docs, model).select(
        "doc_id", _is_held_out(7), *count_cols, "base_score", "score", "perplexity"
    )


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """All personal data in every document, with counts and a digest of the part that fixed patterns find."""
    docs = _texts(spark, data_dir)
    regex_spans = F.filter("pii_spans", lambda span: span.kind.isin(*PATTERN_KINDS))

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("pii_spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    span_cols = F.sha2(_format_spans(regex_spans), 256).alias(
        "base_sha256"
    ), _format_spans(F.col("pii_spans")).alias("spans")
    pii_df = pii.detect_pii(docs, pii.fit_on_surrogates(docs))
    return pii_df.select("doc_id", *map(count_spans, PATTERN_KINDS), *span_cols)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, `kept` flag and line removal statistics."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    removed_line_cols = (f"n_{rule}_lines" for rule in quality.LINE_RULES)
    cleaned_df = quality.clean_lines(_texts(spark, data_dir))
    return cleaned_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "lost_share", *removed_line_cols
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near duplicates at a Jaccard similarity of 0.75, and its number of links."""
    return jaccard.near_duplicate_classes(_texts(spark, data_dir)).drop("text")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest, the licence it matches as a whole, and the licences it contains."""
    return licenses.scan_licenses(_texts(spark, data_dir)).drop("text")
