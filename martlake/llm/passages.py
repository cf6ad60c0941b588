"""Removing passages of words that an earlier document already has."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.superkmers import HOT_RUNS, Words, merged, repeated_ranges

NO_ID = 2**63 - 1


def drop_repeated_passages(docs: DataFrame, size: int = 50, hot_runs: int = HOT_RUNS) -> DataFrame:
    """Remove every word covered by a ``size``-word window that a document with a smaller id has.

    ``docs`` has an integer doc_id and text. Windows are judged on the input, not on what is
    left. Returns one row per input row: doc_id, n_words, n_removed, kept_sha256 (of the kept
    words joined by single spaces) and kept (these words as text). NULL and empty texts have
    no words; a NULL id counts as larger than any other; rows that share an id never remove
    each other's words; an empty table gives no rows; further columns are ignored.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
                       F.xxhash64("text").alias("row"), "text")
    ranges = repeated_ranges(rows, Words, size, earlier=True, hot_runs=hot_runs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, gone in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or "").encode().split()
                kept, at = [], 0
                for start, end in merged(gone.as_py()):
                    kept += words[at:start]
                    at = end
                kept += words[at:]
                joined = b" ".join(kept)
                out.append((len(words), len(words) - len(kept), hashlib.sha256(joined).hexdigest(), joined.decode()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(list(c), t) for c, t in zip(zip(*out) if out else [()] * 4, types))],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])

    types = pa.int64(), pa.int64(), pa.string(), pa.string()
    return (rows.join(ranges, ["id", "row"], "left")
            .select(F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"), "text", "ranges")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"))
