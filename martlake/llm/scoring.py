"""Language-model scores from n-gram counts held in a log-frequency Bloom filter.

Pair counts are quantised to a ladder of levels that is exact for small counts and geometric
beyond. The filter holds every level up to a pair's own, so its count comes back by probing
level after level until one is missing. Counts of each history (how often it is followed by
anything, and by how many different words) are held the same way. Witten-Bell smoothing
joins them with exact single-word frequencies.

The filter is built in cells, each by one task from the histories that fall into it and as
large as their levels need, so the share of false answers is the same for every history and
corpus. Cells are broadcast in portions of bounded size, one after another. Each portion
answers the tokens whose history it holds; a text's score is the sum over the portions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.blocks import Block, mix, packed_rows, text_blocks
from martlake.llm.rows import KEY
from martlake.session import materialize

END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text, and for its start as history
LADDER = np.unique(np.floor(1.25 ** np.arange(160)).astype(np.int64))
# Middle of the counts that share a level; level 0 is a count of 0.
LEVEL_VALUES = np.append(0.0, (LADDER + np.append(LADDER[1:], LADDER[-1] + 1) - 1) / 2)
PROBES = 3
BITS_PER_LEVEL = 8
FOLLOWED, VARIETY = np.uint64(1), np.uint64(2)
HALF = np.uint64(32)
FLUSH_TOKENS = 3_000_000
COMMON_WORDS = 500_000
CELL_TEXTS = 2_000
FOLD_BYTES = 64 << 20


def tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of a block, an end token closing every row, and each row's bounds."""
    _, _, bounds = block.words()
    return np.insert(block.word_hashes(), bounds[1:], END), bounds + np.arange(len(bounds))


def pair_keys(found: np.ndarray) -> np.ndarray:
    """Each token with the one before it: half of the key from either. Texts follow an end."""
    before = np.append(END, found[:-1])
    return (before >> HALF << HALF) | (found >> HALF)


def _bit_places(keys: np.ndarray, level: int, probe: int, size: np.ndarray | np.uint64) -> np.ndarray:
    """The place (below ``size``) that one probe of one level checks for each key."""
    step = np.uint64((level * PROBES + probe) * 0x9E3779B97F4A7C15 % 2**64)
    return (mix(keys + step) >> HALF) * size >> HALF


def cell_filter(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Bits of one cell: every level up to the count's own, for each key."""
    level = np.searchsorted(LADDER, counts, side="right")
    size = int(level.sum()) * BITS_PER_LEVEL // 8 + 8
    bits = np.zeros(size * 8, bool)
    for step in range(1, int(level.max(initial=0)) + 1):
        keys, level = keys[level >= step], level[level >= step]
        for probe in range(PROBES):
            bits[_bit_places(keys, step, probe, np.uint64(size * 8))] = True
    return np.packbits(bits, bitorder="little").tobytes()


def added(rows: list[tuple[bytes, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Different keys of packed rows, ascending, with their counts summed."""
    keys = np.concatenate([np.frombuffer(k, np.uint64) for k, _ in rows])
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], np.concatenate([np.frombuffer(n, np.int64) for _, n in rows])[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts, first)


class CountFilter:
    """Neighbouring cells side by side; ``lookup`` gives the quantised counts of keys."""

    def __init__(self, cells: list[bytes]):
        self.bits = np.frombuffer(b"".join(cells), np.uint8)
        self.first = np.cumsum([0, *map(len, cells)]).astype(np.uint64) * np.uint64(8)

    def lookup(self, cell: np.ndarray, keys: np.ndarray) -> np.ndarray:
        first, size = self.first[cell], self.first[cell + 1] - self.first[cell]
        level, alive = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for step in range(1, len(LADDER) + 1):
            for probe in range(PROBES):
                at = first + _bit_places(keys, step, probe, size)
                keep = (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
                alive, keys, first, size = alive[keep], keys[keep], first[keep], size[keep]
            if not len(alive):
                break
            level[alive] = step
        return LEVEL_VALUES[level]


def count_tokens(docs: DataFrame, cells: int) -> DataFrame:
    """Cells of pair counts (cell, bits) and of exact word counts (cell + cells, words, counts)."""

    def packed(keys: list[np.ndarray], offset: int) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(keys), return_counts=True)
        bounds = np.searchsorted((found >> HALF) * np.uint64(cells) >> HALF, np.arange(cells + 1))
        full = np.flatnonzero(np.diff(bounds))
        part = pa.RecordBatch.from_arrays(
            [pa.array((np.arange(cells) + offset).astype(np.int32)), packed_rows(found, bounds),
             packed_rows(n.astype(np.int32), bounds)], ["cell", "keys", "counts"])
        return part.take(pa.array(full))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs, held = [], [], 0
        for batch in batches:
            for block in text_blocks(batch.column(0), lower=True):
                found, _ = tokens(block)
                words.append(found)
                pairs.append(pair_keys(found))
                held += len(found)
                if held >= FLUSH_TOKENS:
                    yield packed(words, cells)
                    yield packed(pairs, 0)
                    words, pairs, held = [], [], 0
        if held:
            yield packed(words, cells)
            yield packed(pairs, 0)

    def add(cell: int, rows: list[tuple[bytes, bytes]]) -> tuple:
        keys, counts = added(rows)
        if cell >= cells:
            return cell, None, keys.tobytes(), counts.tobytes(), len(keys), int(counts.sum())
        history = keys >> HALF
        first = np.flatnonzero(np.append(True, history[1:] != history[:-1]))
        history = history[first] << HALF
        events = np.concatenate([mix(keys), history + FOLLOWED, history + VARIETY])
        sizes = np.concatenate([counts, np.add.reduceat(counts, first), np.diff(np.append(first, len(keys)))])
        return cell, cell_filter(events, sizes), None, None, 0, 0

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, rows, held, limit = None, [], 0, FOLD_BYTES
        for batch in batches:
            for cell, keys, counts in zip(*(c.to_pylist() for c in batch.columns)):
                if rows and cell != now:
                    yield _one(add(now, rows))
                    rows, held, limit = [], 0, FOLD_BYTES
                now = cell
                rows.append((keys, np.frombuffer(counts, np.int32).astype(np.int64).tobytes()))
                held += 2 * len(keys)
                if held > limit:  # the rows of a very common history are summed as they come
                    rows = [tuple(x.tobytes() for x in added(rows))]
                    held = 2 * len(rows[0][0])
                    limit = max(FOLD_BYTES, 2 * held)
        if rows:
            yield _one(add(now, rows))

    def _one(row: tuple) -> pa.RecordBatch:
        kinds = pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.int64(), pa.int64()
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, kinds)],
                                          ["cell", "bits", "words", "counts", "different", "total"])

    return (docs.select("text").mapInArrow(count, "cell int, keys binary, counts binary")
            .repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(merge, "cell int, bits binary, words binary, counts binary, different long, total long"))


def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per word from packed word counts."""
    for batch in batches:
        for words, counts in zip(batch.column(0), batch.column(1)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.frombuffer(x.as_buffer(), np.int64)) for x in (words, counts)], ["word", "count"])


def score_texts(docs: DataFrame, training: DataFrame, portion_bytes: int = 256 << 20) -> DataFrame:
    """Log10 probability of every text under a pair model learned from ``training``.

    Both tables have ``text``; tokens are words in lower case (A-Z) and one end per text.
    Returns the columns of ``docs`` without text, and: n_tokens, n_known (tokens seen in
    training), train_tokens, base_score (single words with 0.5 added to each exact count and
    one place for unseen words) and score (the pair model). NULL and empty texts are an end
    alone; an empty training table makes every token equally unlikely; repeated rows are each
    answered. Words are told apart by 64-bit hashes. ``portion_bytes`` bounds what is broadcast
    at a time (one cell at least); it has no influence on the scores.
    """
    context = docs.sparkSession.sparkContext
    cells = training.count() // CELL_TEXTS + 8
    counted = materialize(count_tokens(training, cells))
    total, different = (int(x or 0) for x in counted.agg(F.sum("total"), F.sum("different")).first())
    words = counted.where("words is not null").select("words", "counts").mapInArrow(spread, "word long, count long")
    # The most common words go along with the model; their number is bounded by the histogram.
    sizes = words.groupBy(F.floor(F.log2("count") * 4).alias("size")).count().orderBy(F.desc("size")).collect()
    least, held = float("inf"), 0
    for row in sizes:
        held += row["count"]
        if held > COMMON_WORDS:
            break
        least = row["size"]
    is_common = F.floor(F.log2("count") * 4) >= least
    common = words.where(is_common).toArrow().sort_by("word")
    known = context.broadcast((common["word"].to_numpy(), common["count"].to_numpy()))
    scale = float(np.log10(total + 0.5 * (different + 1)))

    # Columns of ``docs`` go by number meanwhile, so that none is taken for one made here.
    own = {f"_{i}": c for i, c in enumerate(docs.columns) if c != "text"}
    names = list(own)
    keyed = docs.select(*(F.col(c).alias(n) for n, c in own.items()), F.xxhash64(*docs.columns).alias(KEY), "text")
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in keyed.schema if f.name != "text")
    sums = ["n_tokens", "n_known", "base_score", "score"]
    scored = None
    for low, high in portions(counted, cells, portion_bytes):
        parts = [bytes(8)] * (high - low)
        bits = counted.where(F.col("bits").isNotNull() & F.col("cell").between(low, high - 1)).select("cell", "bits")
        for row in bits.toLocalIterator():
            parts[row["cell"] - low] = bytes(row["bits"])
        model = context.broadcast(parts)
        part = materialize(keyed.mapInArrow(
            scorer(model, known, low, cells, scale),
            schema + "n_tokens long, n_known long, base_score double, score double, "
                     "rare array<struct<word:long,held:double,rest:double>>")
            .withColumn("row", F.monotonically_increasing_id()))
        model.unpersist()
        part = with_rare_words(part, words.where(~is_common), scale)
        if scored is None:
            scored = part
        else:
            more = part.dropDuplicates([KEY]).select(KEY, *(F.col(c).alias(f"more_{c}") for c in sums))
            scored = scored.join(more, KEY).select(*names, KEY, *((F.col(c) + F.col(f"more_{c}")).alias(c) for c in sums))
    return scored.select(*(F.col(n).alias(c) for n, c in own.items()), "n_tokens", "n_known",
                         F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def portions(counted: DataFrame, cells: int, most_bytes: int) -> list[tuple[int, int]]:
    """Ranges of neighbouring cells (first, end) of at most ``most_bytes`` of bits, or of one cell."""
    sizes = dict(counted.where("bits is not null").select("cell", F.octet_length("bits")).collect())
    starts, held = [0], 0
    for cell in range(cells):
        size = sizes.get(cell, 8)
        if held and held + size > most_bytes:
            starts.append(cell)
            held = 0
        held += size
    return list(zip(starts, [*starts[1:], cells]))


def scorer(model: Broadcast, known: Broadcast, low: int, cells: int, scale: float) -> Callable:
    """A scan that scores the tokens whose history lies in the cells of ``model``, from ``low`` on.

    Tokens that are not among the ``known`` common words come back as ``rare``: their chance
    is held + rest * (the chance of the word alone).
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filter_, (common_words, common_counts) = CountFilter(model.value), known.value
        held_cells = len(filter_.first) - 1
        for batch in batches:
            for block in text_blocks(batch.column(batch.num_columns - 1), lower=True):
                found, bounds = tokens(block)
                kinds, back = np.unique(found, return_inverse=True)
                slot = np.minimum(np.searchsorted(common_words, kinds.view(np.int64)), max(0, len(common_words) - 1))
                hit = common_words[slot] == kinds.view(np.int64) if len(common_words) else np.zeros(len(kinds), bool)
                count = np.where(hit, common_counts[slot], 0) if len(common_words) else np.zeros(len(kinds))
                base = np.where(hit, np.log10(count + 0.5) - scale, 0)
                cell = ((kinds >> HALF) * np.uint64(cells) >> HALF).astype(np.int64) - low
                here = (cell >= 0) & (cell < held_cells)
                followed, variety = np.zeros(len(kinds)), np.zeros(len(kinds))
                history = kinds[here] >> HALF << HALF
                followed[here], variety[here] = (filter_.lookup(cell[here], history + tag) for tag in (FOLLOWED, VARIETY))
                before = np.append(np.searchsorted(kinds, END), back[:-1])
                mine = np.flatnonzero(here[before])
                before, word, bounds = before[mine], back[mine], np.searchsorted(mine, bounds)
                pair = filter_.lookup(cell[before], mix(pair_keys(found)[mine]))
                seen, kept = followed[before], np.maximum(variety[before], 1)
                held, rest = np.minimum(pair, seen) / (seen + kept), kept / (seen + kept)
                usual = hit[word]
                chance = np.where(usual, np.log10(held + rest * (count[word] + 0.5) / 10 ** scale), 0)
                rare = np.flatnonzero(~usual)
                terms = pa.StructArray.from_arrays(
                    [pa.array(kinds[word[rare]].view(np.int64)), pa.array(held[rare]), pa.array(rest[rare])],
                    ["word", "held", "rest"])
                part = batch.slice(block.first_row, len(block))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(np.diff(bounds)), pa.array(row_sums(usual.astype(np.int64), bounds)),
                     pa.array(row_sums(base[word], bounds)), pa.array(row_sums(chance, bounds)),
                     pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, bounds).astype(np.int32)), terms)],
                    [*part.schema.names[:-1], "n_tokens", "n_known", "base_score", "score", "rare"])

    return score


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each row's values; rows may be empty."""
    out = np.zeros(len(bounds) - 1, values.dtype)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        out[full] = np.add.reduceat(values, bounds[full])
    return out


def with_rare_words(scored: DataFrame, words: DataFrame, scale: float) -> DataFrame:
    """Scores with the terms of ``rare`` words added, by their exact counts in ``words``."""
    single = F.coalesce("count", F.lit(0)) + 0.5
    terms = (scored.select("row", F.explode("rare").alias("term")).select("row", "term.*").join(words, "word", "left")
             .groupBy("row").agg(F.count("count").alias("known"), F.sum(F.log10(single) - scale).alias("base"),
                                 F.sum(F.log10(F.col("held") + F.col("rest") * single / 10 ** scale)).alias("pairs")))
    more = {"n_known": "known", "base_score": "base", "score": "pairs"}
    return scored.join(terms, "row", "left").withColumns(
        {c: F.col(c) + F.coalesce(x, F.lit(0)) for c, x in more.items()}).drop("row", "rare", *more.values())
