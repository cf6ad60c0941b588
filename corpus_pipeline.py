"""From raw documents to training sequences, in stages that each write a table.

Poor and toxic documents go first, then all but one of each group of near-duplicates, then
documents that hold benchmark items; secrets are masked, and what is left is packed into
sequences of tokens. Every stage takes the session, the documents left by the one before it
and the folder of the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.decontaminate import find_leaks
from martlake.llm.neardup import near_duplicates
from martlake.llm.packing import pack_documents
from martlake.llm.quality import judge
from martlake.llm.queries import rank_file, table
from martlake.llm.rows import KEY, keyed, without
from martlake.llm.secrets import mask_secrets
from martlake.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are neither poor nor toxic."""
    verdicts = judge(keyed(docs), table(spark, folder, "labels"), keep=(KEY,))
    return without(docs, verdicts.where("not kept"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near-duplicates, and one of repeated rows.

    Documents are near-duplicates with 80 % of their shingles in common: training data loses
    little by a copy too many, unlike the stricter reports on single groups.
    """
    return without(docs, near_duplicates(keyed(docs), keep=(KEY,)).where("not kept"), single=True)


def keep_unseen(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without items of the benchmark."""
    return without(docs, find_leaks(keyed(docs), table(spark, folder, "benchmark"), id_column=KEY))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials masked."""
    return mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of at most 2048 tokens."""
    return pack_documents(docs, rank_file())


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("benchmark", keep_unseen),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; tables between them go to the shared scratch folder.

    Returns the places of all pieces in the sequences, with the folder of the texts that were
    packed: their token ids from ``start`` on, ``length`` of them, belong there.
    """
    docs, path = table(spark, folder, "documents"), folder
    for name, stage in STAGES:
        packed, path = path, scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs.withColumn("texts", F.lit(packed))
