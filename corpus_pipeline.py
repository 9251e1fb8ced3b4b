"""From raw documents to tokens: drop toxic, low-quality, repeated and contaminated texts, then encode the rest.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. It is
stored as Parquet, and the next stage starts from the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import bpe, fingerprints, line_rules, phrase_index, queries, toxicity
from tidemark.sources import store


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents scored under 0.5 by a network trained on the labelled documents."""
    return toxicity.without_toxic(docs, queries.toxicity_model(spark, tables_dir))


def clean_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the text measures and the line rules, without their failing lines."""
    return line_rules.clean(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return fingerprints.keep_one(spark, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return phrase_index.without_benchmark(spark, docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with their tokens."""
    return bpe.encode(docs, queries.tokenizer_file(queries.BYTE_BPE))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", clean_lines),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("token encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's stored result."""
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), store.new_run_dir(spark, "corpus_pipeline")
    for n, (_, stage) in enumerate(STAGES):
        docs = store.write_and_reread(spark, stage(spark, docs, tables_dir), f"{folder}/{n}")
    return docs
