"""Taking out whole rows of a document table by a key that needs no unique ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "row_key"


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a hash of id and text; only repeated rows share it."""
    return docs.withColumn(KEY, F.xxhash64("doc_id", "text"))


def without(docs: DataFrame, found: DataFrame, single: bool = False) -> DataFrame:
    """``docs`` without the rows whose key is in ``found``; with ``single``, repeated rows go too."""
    left = keyed(docs).join(found.select(KEY).distinct(), KEY, "left_anti")
    return (left.dropDuplicates([KEY]) if single else left).select(docs.columns)
