"""The text operators applied to whole tables, with production parameters.

Each function takes the session and the folder that holds ``<table>.parquet`` and returns a
DataFrame.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm import (
    audit, bpe, codes, decontaminate, lattice, neardup, packing, passages,
    pii, quality, scoring, secrets, substrings,
)
from martlake.operators.joins import row_count_at_most


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_file() -> str:
    """The vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def rank_file() -> str:
    """The token ranks in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of at most 2048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), rank_file())


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    return secrets.find_secrets(table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return pii.find_personal_data(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold an item of the benchmark, small edits included."""
    return decontaminate.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being poor or toxic, and whether it is kept."""
    return quality.judge(table(spark, folder, "documents"), table(spark, folder, "labels"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 50-word passages that earlier documents have."""
    return passages.drop_repeated_passages(table(spark, folder, "documents")).drop("kept")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with at least 85 % of their five-word shingles in common."""
    return neardup.near_duplicates(table(spark, folder, "documents"), percent=85)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's score under a model learned from four fifths of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False)))
    return scoring.score_texts(docs, docs.where(~F.col("held_out")))


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 200-byte strings that occur more than once."""
    return substrings.drop_repeated_substrings(table(spark, folder, "documents")).drop("kept")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with one label and a cosine of at least 0.93."""
    return lattice.near_vectors(table(spark, folder, "embeddings"))


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from every source, in each order of application."""
    return audit.audit_text_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as eight entries of small codebooks, with its error and that of its label."""
    found, codebooks = codes.compress_vectors(table(spark, folder, "embeddings"))
    labels = found.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    if row_count_at_most(labels, 1_000_000):
        labels = F.broadcast(labels)
    components = ",".join(str(x) for book in codebooks for entry in book for x in entry)
    return found.join(labels, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", F.lower(F.concat_ws("", F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")))).alias("code"),
        "error", "label_error", F.lit(hashlib.sha256(components.encode()).hexdigest()).alias("codebooks_sha256"))


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document's token ids, and of the text that they decode to."""
    encoded = bpe.encode_texts(table(spark, folder, "documents").select("doc_id", "text"), vocabulary_file())
    hashed = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                            F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), "ids")
    return bpe.decode_ids(hashed, vocabulary_file()).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
