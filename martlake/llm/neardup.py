"""Near-duplicate documents: banded MinHash candidates, verified in batches with early exit.

Documents with the same set of word shingles are one class from the start. The signatures of
the classes are cut into bands; classes that agree on a band are candidates. Candidates are
compared batch by batch along their signatures, and a pair is dropped as soon as the
posterior probability that it is similar enough falls below a chosen miss probability.
Survivors are confirmed on their full shingle sets.

Within a band's bucket, members are first compared only with the bucket's hub, the member
that shares buckets with the most others. This joins almost every group in linear time.
Members that are still apart are then compared pair by pair, where they lie; only links that
join groups are written out.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm import bloom
from martlake.llm.blocks import Block, RangeHash, mix, packed_rows, text_blocks, whole_groups
from martlake.operators.components import connected_components, stored

BANDS, BAND_ROWS = 24, 5
HASHES = BANDS * BAND_ROWS
STEP = 24  # signature values compared at a time
_draw = np.random.default_rng(7)
_FACTORS = _draw.integers(0, 2**31, HASHES, dtype=np.int64).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _draw.integers(0, 2**32, HASHES, dtype=np.int64).astype(np.uint32)
BLOCK_ROWS = 2_000
FILTER_BYTES, PROBES = 64 << 20, 4


def shingle_sets(block: Block, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every row, ascending, and each row's bounds."""
    _, _, bounds = block.words()
    counts = np.diff(bounds)
    per_row = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    ends = np.cumsum(per_row)
    rows = np.repeat(np.arange(len(block)), per_row)
    first = np.arange(ends[-1] if len(ends) else 0) - (ends - per_row)[rows] + bounds[:-1][rows]
    hashes = RangeHash(block.word_hashes())(first, np.minimum(first + words, bounds[1:][rows]))
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], np.searchsorted(rows[new], np.arange(len(block) + 1))


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """MinHash signatures (rows without shingles are left out)."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), HASHES), np.uint32)
    for i in range(HASHES if len(starts) else 0):
        out[:, i] = np.minimum.reduceat(values * _FACTORS[i] + _SHIFTS[i], starts)
    return out


def least_matches(similarity: float, miss: float) -> dict[int, int]:
    """Matches needed after each batch to go on: below, P(similar enough | matches) < ``miss``.

    With a uniform prior the posterior after m matches in n values is Beta(m + 1, n - m + 1),
    whose upper tail at s equals the chance of at most m successes in n + 1 trials at s.
    """
    needed = {}
    for n in range(STEP, HASHES + 1, STEP):
        tail, m = (1 - similarity) ** (n + 1), 0
        while tail < miss:
            m += 1
            tail += comb(n + 1, m) * similarity ** m * (1 - similarity) ** (n + 1 - m)
        needed[n] = m
    return needed


def plausible(left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray, needed: dict[int, int]) -> np.ndarray:
    """Positions of the pairs (left[a], right[b]) that survive every batch."""
    alive, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
    for end, least in needed.items():
        part = slice(end - STEP, end)
        matches = matches + (left[a[alive], part] == right[b[alive], part]).sum(1)
        keep = matches >= least
        alive, matches = alive[keep], matches[keep]
    return alive


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, HASHES)


def signed_documents(docs: DataFrame, words: int, keep: tuple[str, ...]) -> DataFrame:
    """id, n_shingles, set_id (a hash of the whole set, NULL if empty) and signature of every document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1), lower=True):
                hashes, bounds = shingle_sets(block, words)
                n = np.diff(bounds)
                sums = np.zeros(len(hashes) + 1, np.uint64)
                np.cumsum(mix(hashes), out=sums[1:])
                set_id = mix(sums[bounds[1:]] - sums[bounds[:-1]] + n.astype(np.uint64))
                made = signatures(hashes, bounds)
                ends = np.cumsum(np.append(0, n > 0)) * HASHES
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(block.first_row, len(block)) for i in range(len(names)) if i != 1), pa.array(n),
                     pa.array(set_id.view(np.int64), mask=n == 0), packed_rows(made.reshape(-1), ends)],
                    [*(x for x in names if x != "text"), "n_shingles", "set_id", "signature"])

    names = ["doc_id", "text", "text_id", *keep]
    chosen = docs.select("doc_id", "text", F.xxhash64("text").alias("text_id"), *keep)
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in chosen.schema if f.name != "text")
    return chosen.mapInArrow(sign, schema + "n_shingles long, set_id long, signature binary")


def band_members(sets: DataFrame) -> DataFrame:
    """set_id and band key of every set in a bucket with others; the bucket's size is ``n``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch.column(1)).astype(np.uint64).reshape(-1, BAND_ROWS)
            bands = RangeHash(values.reshape(-1))(*(np.arange(len(values)) * BAND_ROWS + x for x in (0, BAND_ROWS)))
            bands = mix(bands + np.tile(np.arange(BANDS, dtype=np.uint64), len(batch)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column(0).to_numpy(), BANDS)), pa.array(bands.view(np.int64))], ["set_id", "band"])

    members = sets.select("set_id", "signature").mapInArrow(cut, "set_id long, band long")
    sizes = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    return members.join(sizes, "band")


def hub_pairs(members: DataFrame) -> DataFrame:
    """Every member of a bucket with the bucket's hub, as a and b, without repeats."""
    reach = members.groupBy("set_id").agg(F.sum("n").alias("reach"))
    hubs = members.join(reach, "set_id").groupBy("band").agg(F.max(F.struct("reach", "set_id")).alias("hub"))
    return (members.join(hubs, "band").select(F.col("set_id").alias("a"), F.col("hub.set_id").alias("b"))
            .where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def likely_pairs(pairs: DataFrame, sets: DataFrame, needed: dict[int, int]) -> DataFrame:
    """The pairs that pass the batchwise comparison of their signatures."""

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right, every = _matrix(batch.column(2)), _matrix(batch.column(3)), np.arange(len(batch))
            yield batch.select(["a", "b"]).take(pa.array(plausible(left, right, every, every, needed)))

    side = sets.select("set_id", "signature")
    return (pairs.join(side.toDF("a", "left"), "a").join(side.toDF("b", "right"), "b")
            .select("a", "b", "left", "right").mapInArrow(prune, "a long, b long"))


def dealt(rows: DataFrame, group: str) -> DataFrame:
    """Rows of a ``group`` of ``n`` members dealt out in pairs of blocks (``cell``), so that any two
    members meet and no task holds more than two blocks."""
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    return (rows.withColumn("block", F.pmod(F.xxhash64("set_id"), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("cell", F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other")))
            .withColumn("alone", F.col("block") == F.col("other")))


def pairs_in_cells(table: pa.Table, made: np.ndarray, needed: dict[int, int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Likely pairs of rows that share a cell but not a component, rows a fixed distance apart at a time."""
    cell, part, block, alone = (table[c].to_numpy() for c in ("cell", "part", "block", "alone"))
    at = np.arange(len(cell))
    for step in range(1, len(cell)):
        at = at[at < len(cell) - step]
        at = at[cell[at] == cell[at + step]]
        if not len(at):
            return
        a = at[(part[at] != part[at + step]) & (alone[at] | (block[at] != block[at + step]))]
        a = a[plausible(made, made, a, a + step, needed)]
        yield a, a + step


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of every pair (a, b) in place; ``root`` names each row's final root before and after."""
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        # Only roots are given a new parent, so no earlier link is lost; the loop repeats for roots in several pairs.
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root[:] = root[root]


def possible_groups(members: DataFrame, sets: DataFrame, parts: DataFrame, needed: dict[int, int]) -> DataFrame:
    """Sets that may still be linked across components: set_id and a group for those that may meet.

    Only a forest of the likely pairs is written, so a group costs no more rows than members.
    """
    placed = members.join(parts, "set_id", "left").withColumn("part", F.coalesce("part", "set_id"))
    split = placed.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low != high")
    rows = (dealt(placed.join(split.select("band"), "band"), "band").join(sets.select("set_id", "signature"), "set_id")
            .select("cell", "set_id", "part", "block", "alone", "signature"))

    def forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            ids, root = table["set_id"].to_numpy(), np.arange(len(table))
            for a, b in pairs_in_cells(table, _matrix(table["signature"]), needed):
                join_roots(root, a, b)
            joined = root != np.arange(len(root))
            yield pa.RecordBatch.from_arrays([pa.array(ids[joined]), pa.array(ids[root[joined]])], ["a", "b"])

    links = rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(forest, "a long, b long").distinct()
    return connected_components(links).toDF("set_id", "group")


def links_apart(
    groups: DataFrame, docs: DataFrame, sets: DataFrame, parts: DataFrame, needed: dict[int, int], words: int, percent: int,
) -> DataFrame:
    """Links that join components: likely pairs of each group, confirmed where they are compared."""
    placed = groups.join(parts, "set_id", "left").withColumn("part", F.coalesce("part", "set_id"))
    sizes = groups.groupBy("group").agg(F.count("*").alias("n"))
    rows = (dealt(placed.join(sizes, "group"), "group").join(sets.select("set_id", "signature"), "set_id")
            .join(full_sets(groups, docs, sets, words), "set_id")
            .select("cell", "set_id", "part", "block", "alone", "signature", "shingles"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            ids, found = table["set_id"].to_numpy(), []
            shingles = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
            names, part = np.unique(table["part"].to_numpy(), return_inverse=True)
            root = list(range(len(names)))

            def top(x: int) -> int:
                while root[x] != x:
                    root[x] = x = root[root[x]]
                return x

            for a, b in pairs_in_cells(table, _matrix(table["signature"]), needed):
                for i, j in zip(a.tolist(), b.tolist()):
                    x, y = top(part[i]), top(part[j])
                    if x != y and similar(shingles[i], shingles[j], percent):
                        root[x] = y
                        found.append((ids[i], ids[j]))
            pairs = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(link, "a long, b long")


def similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """True if two sets of distinct hashes have ``percent`` % of their union in common."""
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    both = np.sort(np.concatenate([x, y]))
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def full_sets(wanted: DataFrame, docs: DataFrame, sets: DataFrame, words: int) -> DataFrame:
    """set_id and all shingles of the wanted sets.

    Only texts that may be wanted leave the scan, as shingles; the join removes false answers.
    """
    owners = stored(sets.join(wanted.select("set_id"), "set_id").select("set_id", "text_id"))
    maybe = docs.sparkSession.sparkContext.broadcast(
        bloom.build(owners, "text_id", owners.count(), 12, PROBES, FILTER_BYTES))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, first = np.unique(batch.column(0).to_numpy(), return_index=True)
            batch = batch.take(pa.array(first[bloom.contains(maybe.value, kinds.view(np.uint64), PROBES)]))
            for block in text_blocks(batch.column(1), lower=True):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first_row, len(block)), packed_rows(*shingle_sets(block, words))],
                    ["text_id", "shingles"])

    texts = docs.select(F.xxhash64("text").alias("text_id"), "text").mapInArrow(spell, "text_id long, shingles binary")
    return stored(texts.join(owners, "text_id").dropDuplicates(["set_id"]).select("set_id", "shingles"))


def confirmed(pairs: DataFrame, docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [similar(*(np.frombuffer(v.as_buffer(), np.uint64) for v in pair), percent)
                    for pair in zip(batch.column(2), batch.column(3))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    full = full_sets(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct(), docs, sets, words)
    return (pairs.join(full.toDF("a", "left"), "a").join(full.toDF("b", "right"), "b")
            .select("a", "b", "left", "right").mapInArrow(measure, "a long, b long"))


def near_duplicates(
    docs: DataFrame, percent: int = 80, words: int = 5, miss: float = 1e-6, keep: tuple[str, ...] = (),
) -> DataFrame:
    """Groups of documents linked by shingle sets with at least ``percent`` % in common.

    Words are compared in lower case (A-Z). Returns one row per input row: doc_id, n_shingles,
    component_id (the smallest doc_id reachable over links), kept (doc_id is that one) and the
    columns in ``keep``.
    A text shorter than a shingle is one shingle; NULL and empty texts have none, are linked
    with nothing and are kept. Repeated rows are answered alike. A row without doc_id is kept
    only if nothing with an id is in its group. An empty table gives no rows.
    """
    needed = least_matches(percent / 100, miss)
    signed = stored(signed_documents(docs, words, keep))
    filled = signed.where("set_id is not null")
    sets = stored(filled.dropDuplicates(["set_id"]).select("set_id", "text_id", "signature"))
    members = stored(band_members(sets))
    links = stored(confirmed(likely_pairs(hub_pairs(members), sets, needed), docs, sets, words, percent))
    parts = connected_components(links).toDF("set_id", "part")
    groups = possible_groups(members, sets, parts, needed)
    if not groups.isEmpty():
        more = links_apart(groups, docs, sets, parts, needed, words, percent)
        parts = connected_components(links.unionAll(more)).toDF("set_id", "part")
    owners = filled.groupBy("set_id").agg(F.min("doc_id").alias("first"))
    grouped = owners.join(parts, "set_id", "left").withColumn("part", F.coalesce("part", "set_id"))
    least = grouped.groupBy("part").agg(F.min("first").alias("component_id"))
    named = grouped.join(least, "part").select("set_id", "component_id")
    return (signed.join(named, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), *keep)
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())))
