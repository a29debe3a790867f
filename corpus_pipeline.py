"""Pipeline that turns raw documents into a shuffled training mixture.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory, and processes
the full output of the previous stage. Every stage except the last preserves its input columns.

    spark-submit corpus_pipeline.py DATA OUT

checkpoints each stage's output under OUT. A rerun resumes after the last completed stage.
"""

from __future__ import annotations

import argparse
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from pitchdex.llm.decontamination import drop_contaminated
from pitchdex.llm.jaccard_join import drop_near_copies
from pitchdex.llm.language import filter_by_language, train_language_model
from pitchdex.llm.mixing import mix_sources
from pitchdex.llm.queries import read_corpus_table
from pitchdex.llm.results import materialize_job
from pitchdex.llm.suffix_dedup import remove_repeated_passages
from pitchdex.session import build_session
from pitchdex.sources.scratch import temporary_tables
from pitchdex.sources.store import Store


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or are not classified as one of the labelled languages.

    Labels are only used to train the model. If no document is labelled, all documents are kept.
    """
    model = train_language_model(docs)
    return filter_by_language(docs, model) if model.languages else docs


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the first document in each cluster."""
    return drop_near_copies(docs, shingle_words=5, threshold=0.8)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in earlier documents, dropping documents that become blank."""
    packed_df = docs.select(
        "doc_id", "text", struct(docs.drop("text")["*"]).alias("others")
    )
    deduped_df = remove_repeated_passages(packed_df, min_bytes=50)
    is_unchanged = col("n_removed") == 0
    text = col("text")
    metadata = col("others")
    n_chars = when(is_unchanged, metadata["n_chars"]).otherwise(length(text))
    updated_columns = {"text": text, "n_chars": n_chars}
    columns = (
        updated_columns.get(name, metadata[name]).alias(name) for name in docs.columns
    )
    return deduped_df.where(is_unchanged | text.rlike(r"\S")).select(*columns)


def without_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Decontaminate the corpus by dropping documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(docs, exponent=0.5, epochs=1.0)


STAGES = [
    ("language_id", known_languages),
    ("jaccard_join", one_of_each_group),
    ("suffix_array_dedup", without_repeats),
    ("decontamination", without_leaks),
    ("source_mixing", mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is materialized as Parquet on shared storage, so losing an executor does not
    recompute completed stages. A stage's input is released as soon as its output is written.
    """
    docs, table = read_corpus_table(spark, sf_dir, "documents"), None
    for _, stage in STAGES:
        previous_table = table
        table = materialize_job(spark, lambda: stage(spark, docs, sf_dir))
        if previous_table:
            previous_table.release()
        docs = table.df
    return docs


def read_stage_output(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the documents written by a stage of `run_with_checkpoints`."""
    return Store(spark, f"{folder}/{name}").latest().read("documents")


def run_with_checkpoints(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Run all stages, committing each output to a store named after the stage under `folder`.

    Stages that already have a checkpoint are skipped, so an interrupted job resumes where it left
    off. Use a new folder when the input changes.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        store = Store(spark, f"{folder}/{name}")
        if not store.exists():
            with temporary_tables():
                store.publish(documents=stage(spark, docs, sf_dir))
        docs = read_stage_output(spark, folder, name)
    return docs


def compute_stage_sizes(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Return (step, stage, n_docs, n_bytes) for the input (step 0) and each checkpointed stage."""
    tables = {"input": read_corpus_table(spark, sf_dir, "documents")}
    tables |= {name: read_stage_output(spark, folder, name) for name, _ in STAGES}
    n_bytes = zeroifnull(F.sum(octet_length("text")))
    sizes = (
        docs.agg(lit(step), lit(name), count("*"), n_bytes)
        for step, (name, docs) in enumerate(tables.items())
    )
    return (
        reduce(DataFrame.union, sizes)
        .toDF("step", "stage", "n_docs", "n_bytes")
        .orderBy("step")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mixture."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="the folder for the result of each stage")
    args = parser.parse_args(argv)
    spark = build_session()
    run_with_checkpoints(spark, args.data, args.out)
    compute_stage_sizes(spark, args.data, args.out).show()


if __name__ == "__main__":
    main()
