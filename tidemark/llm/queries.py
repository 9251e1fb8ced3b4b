"""The text operators applied to whole tables of a folder, with results in fixed columns.

Each function takes ``(spark, tables_dir)``. ``TOKENIZER_DIR`` names the folder
of the tokenizer files.
"""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    bpe,
    collocations,
    fingerprints,
    license_scan,
    line_rules,
    phrase_index,
    quality,
    ranked_search,
    shards,
    token_files,
    toxicity,
    url_rules,
    warc,
)
from tidemark.sources import store

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
END_ID = 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document's label is kept for testing: every fifth id by its CRC-32; null ids are."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.Model:
    """Trained on labelled documents that are not held out."""
    return toxicity.train(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels").where(~held_out()))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document: score from 0 to 1, and 1 for scores of 0.5 or more."""
    model = toxicity_model(spark, tables_dir)
    scored = _table(spark, tables_dir, "documents").select("doc_id", toxicity.score("text", model).alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every page in WARC files and report what they hold after reading them back."""
    pages = _table(spark, tables_dir, "pages")
    records = warc.read_records(warc.write_archives(spark, pages))
    kind = pages.schema["page_id"].dataType
    page = lambda c: F.nullif(F.col(c), F.lit("")).cast(kind)
    return records.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        F.coalesce(F.sha2("payload", 256), "digest").alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document, with digests of its tokens and of the decoded text."""
    path = tokenizer_file(BYTE_BPE)
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = bpe.encode(docs, path, name="found", finish=lambda tokens: bpe.digests(tokens, path))
    return found.select("doc_id", "found.*")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies it belongs to."""
    found = fingerprints.near_copies(spark, _table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of every document and whether it is kept after its bad lines are taken out."""
    return line_rules.judged(_table(spark, tables_dir, "documents")).select(
        F.col("row.doc_id").alias("doc_id"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark items occur in every document, and how many of its words they cover."""
    found = phrase_index.find_phrases(spark, _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    found = found.select("*", phrase_index.covered("hits").alias("n_hit"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("bigint").alias("n_near_items"),
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to files and report each document as read back."""

    @F.arrow_udf("bigint")
    def crc32(rows: pa.Array) -> pa.Array:
        return pa.array([zlib.crc32(x) for x in rows.to_pylist()], pa.int64())

    folder = token_files.write_tokens(spark, _table(spark, tables_dir, "documents"), tokenizer_file(WORD_BPE), END_ID)
    return token_files.read_tokens(spark, folder).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"), crc32("tokens").alias("ids_crc32")
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    docs = _table(spark, tables_dir, "documents")
    counts = license_scan.template_word_counts(docs, "text", license_scan.TEMPLATES)
    base, found = F.col("f.phrases"), docs.select("doc_id", license_scan.scan("text", counts).alias("f"))
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    surest = F.coalesce(F.array_max(F.col("f.blocks.containment")), F.lit(0.0))
    return found.select(
        "doc_id",
        "f.n_words",
        F.size(base).cast("bigint").alias("n_base"),
        F.array_min(base["word"]).alias("first_word"),
        F.array_max(base["word"]).alias("last_word"),
        listed(base["label"]).alias("base_labels"),
        listed(F.concat(base["label"], F.col("f.blocks.label"))).alias("labels"),
        F.when(F.size(base) > 0, F.lit(1.0)).otherwise(surest).alias("score"),
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document: score from 0 to 1, and 1 for scores of 0.3 or more."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", quality.packed_statistics("text").alias("stats"))
    docs = store.write_and_reread(spark, docs, store.new_run_dir(spark, "quality_scores") + "/statistics")
    labels = _table(spark, tables_dir, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    model = quality.fit(docs.join(labels.where("label is not null").distinct(), "doc_id"))
    scored = docs.select("doc_id", quality.score("stats", model).alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    return url_rules.judge(_table(spark, tables_dir, "pages"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents in eight shards of near equal bytes and report where each one stands."""
    found = shards.read_shards(spark, shards.write_shards(spark, _table(spark, tables_dir, "documents"), shards=8))
    return found.select(
        "doc.doc_id",
        shards.size("doc.text").alias("size"),
        F.crc32(F.coalesce("doc.text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that rank highest for each benchmark item."""
    return ranked_search.search(spark, _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words most belong together."""
    return collocations.collocations(spark, _table(spark, tables_dir, "documents"))
