"""Finding repeated windows of words or bytes with super-k-mer partitioning.

Every window has a minimiser: the smallest hash among its k-grams. Neighbouring windows
mostly share it, so they travel as one packed string (a run) to the minimiser's bucket, where
sorting the windows finds each one's occurrences.

Equal windows have equal minimisers. So a light pass first counts minimisers, and only runs
whose minimiser occurs at least twice are packed. Copies of a run are merged before the
shuffle; what the bucket finds about a run goes back to all its places by the run's hash. A
minimiser with very many runs would make a large bucket: its windows are dealt out singly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm import bloom
from martlake.llm.blocks import Block, RangeHash, mix, text_blocks, whole_groups, windows
from martlake.session import materialize

FILTER_BYTES = 64 << 20
PROBES = 4
HOT_RUNS = 50_000
PLACE = np.uint64((1 << 24) - 1)


class Words:
    """Windows of whole words, compared without the white space between them."""

    gram = 12

    @staticmethod
    def layout(block: Block) -> tuple[np.ndarray, RangeHash]:
        return block.words()[2], RangeHash(block.word_hashes())

    @staticmethod
    def spell(block: Block, first: np.ndarray, last: np.ndarray) -> list[bytes]:
        starts, ends, _ = block.words()
        raw = block.data.tobytes()
        return [b" ".join(raw[a:b].split()) for a, b in zip(starts[first].tolist(), ends[last - 1].tolist())]


class Bytes:
    """Windows of bytes."""

    gram = 50

    @staticmethod
    def layout(block: Block) -> tuple[np.ndarray, RangeHash]:
        return block.offsets, block.byte_hash()

    @staticmethod
    def spell(block: Block, first: np.ndarray, last: np.ndarray) -> list[bytes]:
        raw = block.data.tobytes()
        return [raw[a:b] for a, b in zip(first.tolist(), last.tolist())]


def window_runs(grams: np.ndarray, first: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one minimiser: the minimiser, the first window, the number of windows.

    ``grams`` are the k-gram hashes by place, ``first`` the places of all windows, and
    ``span`` the number of k-grams in a window.
    """
    if not len(first):
        return np.zeros(0, np.uint64), first, first
    # The place in the low bits tells equal k-grams apart, so each run has one minimiser place.
    least, width = (grams | PLACE) ^ (~np.arange(len(grams), dtype=np.uint64) & PLACE), 1
    while width * 2 <= span:  # minima over stretches of doubling width
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[first], least[first + span - width])
    new = np.ones(len(first), bool)
    new[1:] = (least[1:] != least[:-1]) | (first[1:] != first[:-1] + 1)
    at = np.flatnonzero(new)
    return mix(least[at] >> np.uint64(24)), first[at], np.diff(np.append(at, len(first)))


def _runs(block: Block, unit: type, size: int) -> tuple[np.ndarray, ...]:
    bounds, hashes = unit.layout(block)
    starts = np.arange(max(0, int(bounds[-1]) - unit.gram + 1))
    return *window_runs(hashes(starts, starts + unit.gram), windows(bounds, size), size - unit.gram + 1), bounds, hashes


def minimiser_filters(rows: DataFrame, unit: type, size: int, hot_runs: int) -> tuple[np.ndarray, np.ndarray]:
    """Bloom filters of the minimisers with more than one run, and with more than ``hot_runs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_runs(block, unit, size)[0] for block in text_blocks(batch.column(0))]
            found, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["minimiser", "n"])

    counts = rows.select("text").mapInArrow(count, "minimiser long, n long").groupBy("minimiser").agg(F.sum("n").alias("n"))
    repeated = materialize(counts.where("n > 1"))
    hot = repeated.where(F.col("n") > hot_runs)
    return tuple(bloom.build(x, "minimiser", x.count(), 12, PROBES, FILTER_BYTES) for x in (repeated, hot))


def _shared_runs(block: Block, unit: type, size: int, filters: Broadcast) -> tuple[np.ndarray, ...]:
    """Runs that may hold a repeated window: bucket, first place, places in all, row, hash of the run."""
    least, first, n, bounds, hashes = _runs(block, unit, size)
    keep = bloom.contains(filters.value[0], least, PROBES)
    least, first, n = least[keep], first[keep], n[keep]
    hot = bloom.contains(filters.value[1], least, PROBES)
    if hot.any():
        split = np.repeat(first[hot] - np.cumsum(n[hot]) + n[hot], n[hot]) + np.arange(n[hot].sum())
        least = np.append(least[~hot], hashes(split, split + size))
        first, n = np.append(first[~hot], split), np.append(n[~hot], np.ones(len(split), np.int64))
    length = n + size - 1
    return (least, first, length, np.searchsorted(bounds, first, side="right") - 1,
            mix(hashes(first, first + length) + length.astype(np.uint64)) ^ least, bounds)


def repeated_ranges(rows: DataFrame, unit: type, size: int, earlier: bool, hot_runs: int = HOT_RUNS) -> DataFrame:
    """Ranges covered by repeated windows, as id, row and a sorted array of (start, end).

    ``rows`` has id (long, not NULL), row (a long that tells rows with one id apart) and text.
    A window counts as repeated if it also starts anywhere else or, with ``earlier``, in a row
    with a smaller id.
    """
    filters = rows.sparkSession.sparkContext.broadcast(minimiser_filters(rows, unit, size, hot_runs))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each run once per batch, with its least id and its number of places."""
        for batch in batches:
            ids, columns, texts = batch.column(0).to_numpy(), [], []
            for block in text_blocks(batch.column(2)):
                bucket, first, length, row, run, _ = _shared_runs(block, unit, size, filters)
                order = np.lexsort((ids[row + block.first_row], run))
                new = np.flatnonzero(np.append(True, run[order][1:] != run[order][:-1])) if len(run) else order
                at = order[new]
                columns.append((bucket[at].view(np.int64), run[at].view(np.int64), ids[row[at] + block.first_row],
                                np.diff(np.append(new, len(run)))))
                texts += unit.spell(block, first[at], first[at] + length[at])
            if texts:
                bucket, run, least, n = (np.concatenate(c) for c in zip(*columns))
                kinds, at, back = np.unique(run, return_index=True, return_inverse=True)
                low = np.full(len(kinds), 2**63 - 1)
                np.minimum.at(low, back, least)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket[at]), pa.array(kinds), pa.array(low),
                     pa.array(np.bincount(back, n, len(kinds)).astype(np.int64)),
                     pa.array(texts, pa.binary()).take(pa.array(at))], ["bucket", "run", "least", "n", "units"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What whole buckets tell about each run: stretches of repeated windows and their least id."""
        for table in whole_groups(batches, "bucket"):
            bucket, run, least, n = (table[c].to_numpy() for c in ("bucket", "run", "least", "n"))
            strings, first, keys = [], [], []
            for block in text_blocks(table["units"]):
                bounds, hashes = unit.layout(block)
                at = windows(bounds, size)
                string = np.searchsorted(bounds, at, side="right") - 1
                strings.append(string + block.first_row)
                first.append(at - bounds[string])
                keys.append(hashes(at, at + size))
            string, first = np.concatenate(strings), np.concatenate(first)
            kinds, back = np.unique(mix(np.concatenate(keys)) ^ bucket[string].view(np.uint64), return_inverse=True)
            places = np.bincount(back, n[string], len(kinds))[back]
            low = np.full(len(kinds), 2**63 - 1)
            np.minimum.at(low, back, least[string])
            low = low[back] if earlier else np.zeros(len(back), np.int64)
            _, once = np.unique(run, return_index=True)
            mine = np.zeros(len(run), bool)
            mine[once] = True
            at = np.flatnonzero((places > 1) & mine[string])
            new = np.ones(len(at), bool)
            new[1:] = ((string[at][1:] != string[at][:-1]) | (first[at][1:] != first[at][:-1] + 1)
                       | (low[at][1:] != low[at][:-1]))
            begin = np.flatnonzero(new)
            last = np.append(begin[1:], len(at))[:len(begin)] - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(run[string[at[begin]]]), pa.array(first[at[begin]].astype(np.int32)),
                 pa.array((first[at[last]] + size).astype(np.int32)), pa.array(low[at[begin]])],
                ["run", "from", "to", "least"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(2)):
                _, first, _, row, run, bounds = _shared_runs(block, unit, size, filters)
                at = pa.array(row + block.first_row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(1).take(at), pa.array((first - bounds[row]).astype(np.int32)),
                     pa.array(run.view(np.int64))], ["id", "row", "first", "run"])

    rows = rows.select("id", "row", "text")
    found = (rows.mapInArrow(pack, "bucket long, run long, least long, n long, units binary")
             .repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(compare, "run long, from int, to int, least long"))
    places = rows.mapInArrow(place, "id long, row long, first int, run long")
    hits = places.join(found, "run")
    if earlier:
        hits = hits.where("id > least")
    return hits.groupBy("id", "row").agg(F.array_sort(F.collect_set(F.struct(
        (F.col("first") + F.col("from")).alias("start"), (F.col("first") + F.col("to")).alias("end")))).alias("ranges"))


def merged(ranges: list[dict] | None) -> list[tuple[int, int]]:
    """Sorted ranges with overlapping and touching ones joined."""
    out: list[tuple[int, int]] = []
    for r in ranges or ():
        if out and r["start"] <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], r["end"])
        else:
            out.append((r["start"], r["end"]))
    return out
