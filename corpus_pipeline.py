"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Results are checkpointed to Parquet between stages, so losing
an executor recomputes at most part of one stage.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import (
    decontamination,
    jaccard,
    language_id,
    line_dedup,
    packing,
    tokens,
)
from riskframe.llm.queries import read_benchmark, read_documents
from riskframe.session import build_session, make_scratch_path


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the documents labeled with `lang`, and keep those it classifies confidently.

    Null texts and texts with no letters are dropped. If no document has a `lang`, the result is empty.
    """
    return language_id.filter_by_language(docs, language_id.fit(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove blocks of lines that occur earlier in the corpus, and drop documents left blank as a result.

    `n_chars` is recomputed for shortened texts.
    """
    passthrough_cols = F.struct("*").dropFields("text").alias("others")
    deduped_df = line_dedup.remove_repeated_lines(
        docs.select("doc_id", "text", passthrough_cols)
    )
    is_unchanged = F.col("removed_bytes") == 0
    updated_cols = {
        "text": F.col("text"),
        "n_chars": F.when(is_unchanged, F.col("others.n_chars")).otherwise(
            F.length("text")
        ),
    }
    filtered_df = deduped_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return filtered_df.select(
        *(
            updated_cols.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Of each group of near duplicates, keep the document with the least id."""
    return jaccard.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return decontamination.drop_contaminated(docs, read_benchmark(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into training sequences."""
    return packing.pack(tokens.with_token_counts(docs)).drop("variant")


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_near_duplicates", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run `STAGES` on the `documents` table in `sf_dir`, writing each result under `output_dir` or a scratch path."""
    docs = read_documents(spark, sf_dir)
    output_dir = output_dir or make_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder, which gets one table per stage")
    parser.add_argument(
        "--master", help="the Spark master, if `spark-submit` names none"
    )
    args = parser.parse_args()
    with build_session(args.master) as spark:
        run(spark, args.tables, args.output)


if __name__ == "__main__":
    main()
