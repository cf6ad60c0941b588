"""Removing byte strings that occur more than once anywhere in a corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.superkmers import HOT_RUNS, Bytes, merged, repeated_ranges


def drop_repeated_substrings(docs: DataFrame, size: int = 200, hot_runs: int = HOT_RUNS) -> DataFrame:
    """Remove every byte covered by a ``size``-byte string that also starts anywhere else.

    ``docs`` has doc_id and text, taken as UTF-8. Strings never cross documents, may overlap,
    and are judged on the input, not on what is left. Returns one row per input row: doc_id,
    n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 and kept (the remaining
    bytes). NULL and empty texts have no bytes; repeated rows remove each other; an empty
    table gives no rows; further columns are ignored.
    """
    # Equal texts lose the same bytes, whatever their ids.
    rows = docs.select("doc_id", F.lit(0).cast("long").alias("id"), F.xxhash64("text").alias("row"), "text")
    ranges = repeated_ranges(rows, Bytes, size, earlier=False, hot_runs=hot_runs).drop("id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, gone in zip(batch.column(1), batch.column(2)):
                data, spans = (text.as_py() or "").encode(), merged(gone.as_py())
                starts, ends = [0, *(e for _, e in spans)], [*(s for s, _ in spans), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(starts, ends))
                out.append((len(data), len(data) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(list(c), t) for c, t in zip(zip(*out) if out else [()] * 5, types))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    types = pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.join(ranges, "row", "left").select("doc_id", "text", "ranges").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
