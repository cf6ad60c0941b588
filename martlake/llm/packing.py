"""Best-two-fit packing of tokenised documents into training sequences.

Documents are tokenised, closed with an end token and, where longer than a sequence, cut.
The pieces are dealt at random into shards of bounded size, and each shard is packed in one
task: a sequence is filled greedily with the longest piece that still fits; then its
smallest piece is exchanged for two unpacked pieces if these fill the widened gap better.
"""

from __future__ import annotations

import base64
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.blocks import row_slices
from martlake.session import materialize

# How byte-level BPE vocabularies of this family split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_TOKEN = np.uint32(0).tobytes()
CACHED_CHUNKS = 100_000  # about 25 MB
# Special tokens of these vocabularies; a text may hold them.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
OTHER_SPACE = re.compile("[\t\r\x0b\x0c\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


class ChunkCache(dict):
    """Token ids (as little-endian bytes) of text chunks; forgets everything when full."""

    def __init__(self, ranks: bytes):
        import tiktoken

        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        encoding = tiktoken.Encoding(
            "chunks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens=SPECIAL_TOKENS)
        self._encode = encoding.encode_ordinary
        self._encode_special = partial(encoding.encode, allowed_special="all")

    def __missing__(self, chunk: str) -> bytes:
        ids = np.array(self._encode(chunk), np.uint32).tobytes()
        if len(chunk) < 64:
            if len(self) >= CACHED_CHUNKS:
                self.clear()
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text. A lone space before a visible character always starts a new
        token, so the text may be cut there and each chunk looked up on its own."""
        if any(token in text for token in SPECIAL_TOKENS):
            return np.array(self._encode_special(text), np.uint32).tobytes()
        if "  " in text or " \n" in text or "\n " in text or OTHER_SPACE.search(text):
            return np.array(self._encode(text), np.uint32).tobytes()
        head, *rest = text.split(" ")
        return self[head] + b"".join(map(self.__getitem__, [" " + x for x in rest]))


def token_pieces(docs: DataFrame, ranks_path: str, max_tokens: int, id_column: str, text_column: str) -> DataFrame:
    """One row per piece: id, piece, start, length, ids_crc32 and a number for dealing pieces out."""
    with open(ranks_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    id_type = docs.schema[id_column].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = ChunkCache(ranks.value)
        seen = TaskContext.get().partitionId() << 40
        for batch in row_slices(batches, 1):
            rows, source = [], []
            for i, text in enumerate(batch.column(1)):
                ids = cache.encode(text.as_py() or "") + END_TOKEN
                n = len(ids) // 4
                cuts = [0, *range((n - 1) % max_tokens + 1, n + 1, max_tokens)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((piece, start, end - start, zlib.crc32(ids[4 * start:4 * end])))
                    source.append(i)
            columns = np.array(rows, np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(source, pa.int64())), pa.array(columns[:, 0].astype(np.int32)),
                 *(pa.array(columns[:, k]) for k in (1, 2, 3)),
                 pa.array(np.arange(seen, seen + len(rows), dtype=np.int64))],
                ["doc_id", "piece", "start", "length", "ids_crc32", "number"])
            seen += len(rows)

    return docs.select(id_column, text_column).mapInArrow(
        cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, number long")


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece (lengths from 1 to ``capacity``)."""
    order = np.argsort(lengths, kind="stable")
    values, counts = np.unique(lengths, return_counts=True)
    stacks = {int(v): list(part) for v, part in zip(values, np.split(order, np.cumsum(counts)[:-1]))}
    left = [int(v) for v in values]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)

    def take(size: int) -> int:
        item = stacks[size].pop()
        if not stacks[size]:
            left.pop(bisect_right(left, size) - 1)
        return item

    def put_back(size: int, item: int) -> None:
        if not stacks[size]:
            left.insert(bisect_right(left, size), size)
        stacks[size].append(item)

    number = 0
    while left:
        chosen: list[tuple[int, int]] = []
        gap = capacity
        while gap and (at := bisect_right(left, gap)):
            size = left[at - 1]
            chosen.append((size, take(size)))
            gap -= size
        if gap and len(chosen) > 1 and left:
            smallest, item = chosen[-1]
            pair = _closest_pair(left, stacks, smallest + gap)
            if pair and sum(pair) > smallest:
                chosen.pop()
                chosen += [(size, take(size)) for size in pair]
                put_back(smallest, item)
        at = 0
        for size, item in chosen:
            sequence[item], offset[item] = number, at
            at += size
        number += 1
    return sequence, offset


def _closest_pair(left: list[int], stacks: dict[int, list], room: int) -> tuple[int, int] | None:
    """Two unpacked lengths whose sum is the largest that fits into ``room``."""
    low, high, best = 0, bisect_right(left, room - left[0]) - 1, None
    while low <= high:
        total = left[low] + left[high]
        if total > room or low == high and len(stacks[left[low]]) < 2:
            high -= 1
            continue
        if best is None or total > sum(best):
            best = left[high], left[low]
            if total == room:
                break
        low += 1
    return best


def pack_documents(
    docs: DataFrame,
    ranks_path: str,
    max_tokens: int = 2048,
    shard_pieces: int = 50_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack every document into sequences of at most ``max_tokens`` tokens.

    ``ranks_path`` is a vocabulary file of token ranks, read once on the driver. Returns
    doc_id, piece, start, length, ids_crc32 (over the piece's ids as unsigned 32-bit
    little-endian integers), sequence_id and offset. NULL and empty texts give the end token
    alone; repeated rows and NULL ids are packed like any other row; an empty table gives no
    rows; further columns are ignored. A shard leaves at most one sequence badly filled.
    """
    pieces = materialize(token_pieces(docs, ranks_path, max_tokens, id_column, text_column))
    shards = max(1, round(pieces.count() / shard_pieces))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("number", ignore_index=True)
        sequence, offset = best_two_fit(group["length"].to_numpy(), max_tokens)
        group["sequence_id"] = (group["shard"].iloc[0] << 32) + sequence
        group["offset"] = offset
        return group.drop(columns=["number", "shard"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema if f.name != "number")
    return (pieces.withColumn("shard", F.pmod(F.xxhash64("number"), F.lit(shards)))
            .groupBy("shard").applyInPandas(pack, schema + ", sequence_id long, offset long"))
