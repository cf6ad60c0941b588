"""Finding benchmark items inside documents, small edits included.

A copy of an item with at most ``e`` edits keeps at least ``m + 1 - q * (e + 1)`` of its
``m``-character text's q-grams, all near one diagonal (document position minus item
position). Documents are scanned for q-grams of the items; the hits are counted in
overlapping bands of diagonals; bands that reach the bound are aligned within the band.

Texts are compared in lower case (A-Z) with each run of white space as one space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.blocks import Block, byte_grams, is_space, text_blocks

# Items are broadcast in portions of at most this many bytes of text.
PORTION_BYTES = 16 << 20
EXPANDED_HITS = 4_000_000
TABLE_BITS = 22


def normalise(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text with white space folded: bytes, offsets per row, and each byte's place before."""
    space = is_space(block.data)
    keep = ~space
    keep[1:] |= ~space[:-1]
    inner = block.offsets[:-1][block.offsets[:-1] < len(keep)]
    keep[inner] = True
    places = np.flatnonzero(keep)
    data = block.data[places]
    data[space[places]] = 32
    return data, np.searchsorted(places, block.offsets), places


class ItemIndex:
    """The q-grams of benchmark items, with the bounds that follow from their lengths."""

    def __init__(self, items: list[tuple[object, str]], q: int, edit_share: float):
        self.q, self.ids = q, [item for item, _ in items]
        column = pa.array([text for _, text in items], pa.string())
        blocks = [normalise(b) for b in text_blocks(column, lower=True, size=1 << 30)]
        data, self.offsets, _ = blocks[0] if blocks else (np.zeros(0, np.uint8), np.zeros(1, np.int64), None)
        self.data = data
        lengths = np.diff(self.offsets)
        self.edits = np.floor(lengths * edit_share).astype(np.int64)
        self.needed = np.maximum(1, lengths + 1 - q * (self.edits + 1))
        grams, at = byte_grams(data, self.offsets, q)
        order = np.argsort(grams, kind="stable")
        self.grams, self.first, self.count = np.unique(grams[order], return_index=True, return_counts=True)
        self.item = np.searchsorted(self.offsets, at[order], side="right") - 1
        self.place = at[order] - self.offsets[self.item]
        self.table = np.zeros(1 << TABLE_BITS, bool)
        self.table[self.grams >> np.uint64(64 - TABLE_BITS)] = True

    def bands(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Rows (row, item, band) whose count of shared q-grams reaches the bound."""
        grams, at = byte_grams(data, offsets, self.q)
        maybe = self.table[grams >> np.uint64(64 - TABLE_BITS)]
        grams, at = grams[maybe], at[maybe]
        slot = np.minimum(np.searchsorted(self.grams, grams), max(0, len(self.grams) - 1))
        real = self.grams[slot] == grams if len(self.grams) else np.zeros(0, bool)
        slot, at = slot[real], at[real]
        counts = self.count[slot]
        parts = np.searchsorted(np.cumsum(counts), np.arange(EXPANDED_HITS, counts.sum(), EXPANDED_HITS))
        bands = len(self.data) + len(data) + 3
        keys, sums = [], []
        for slots, places in zip(np.split(slot, parts), np.split(at, parts)):
            n = self.count[slots]
            posting = np.repeat(self.first[slots] - np.cumsum(n) + n, n) + np.arange(n.sum())
            where = np.repeat(places, n)
            row = np.searchsorted(offsets, where, side="right") - 1
            item = self.item[posting]
            diagonal = where - offsets[row] - self.place[posting] + len(self.data)
            band = diagonal // (2 * self.edits[item] + 1)
            wide = (row * len(self.ids) + item) * bands + band + 1
            found, n = np.unique(np.concatenate([wide, wide - 1]), return_counts=True)
            keys.append(found)
            sums.append(n)
        found, back = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(back, np.concatenate(sums), len(found))
        pairs, band = np.divmod(found, bands)
        row, item = np.divmod(pairs, len(self.ids))
        return np.stack([row, item, band - 1], axis=1)[total >= self.needed[item]]


def align(item: np.ndarray, text: np.ndarray, most: int) -> tuple[int, int, int] | None:
    """Least edits that turn ``item`` into some part of ``text``: (edits, start, end), or None.

    The text is a band around one diagonal, so each row of the table is as wide as the band.
    """
    width = len(text) - len(item) + 1 + 2 * most
    if width <= 0:
        return None
    steps = np.arange(width)
    padded = np.concatenate([text, np.zeros(2 * most + 1, np.uint8)])
    cost, start = np.zeros(width, np.int64), steps.copy()
    for i, byte in enumerate(item):
        # Column j of this row is the text position i + j + 1 - most: a diagonal of the table.
        at = i + steps - most
        same = np.where(at >= 0, padded[np.maximum(at, 0)] == byte, False)
        swap = cost + ~same
        drop = np.append(cost[1:], most + 1) + 1
        take = drop < swap
        new = np.where(take, drop, swap)
        origin = np.where(take, np.append(start[1:], 0), start)
        lead = np.minimum.accumulate((new - steps) * width + steps)  # skip text: one edit a step
        source = lead % width
        cost, start = new[source] + steps - source, origin[source]
    cost = np.where(len(item) + steps - most <= len(text), cost, most + 1)
    best = int(cost.argmin())
    if cost[best] > most:
        return None
    return int(cost[best]), max(0, int(start[best]) - most), len(item) + best - most


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, q: int = 12, edit_share: float = 0.06,
    id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """Documents that hold a benchmark item with at most ``edit_share`` of its length edited.

    One row per document row, item and place: the document's id, the item's id, edits,
    start and end (code points of the document's text). NULL and empty texts match nothing,
    as do items shorter than ``q`` characters, which ordinary prose would contain; repeated
    documents and items are each reported; an empty table on either side gives no rows.
    """
    items = benchmark.select(F.col(item_column).alias("item"), F.col(item_text).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    portions = size // PORTION_BYTES + 1
    kinds = docs.schema[id_column].dataType.simpleString(), items.schema["item"].dataType.simpleString()
    schema = f"`{id_column}` {kinds[0]}, `{item_column}` {kinds[1]}, edits int, start long, end long"
    found = None
    for k in range(portions):
        portion = items.where(F.pmod(F.xxhash64("text"), F.lit(portions)) == k).collect()
        index = docs.sparkSession.sparkContext.broadcast(
            ItemIndex([(r["item"], r["text"]) for r in portion], q, edit_share))

        def scan(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [hit for block in text_blocks(batch.column(1), lower=True) for hit in _hits(block, index.value)]
                columns = list(zip(*rows)) if rows else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(columns[0], pa.int64())),
                     pa.array(columns[1], item_type), pa.array(columns[2], pa.int32()),
                     pa.array(columns[3], pa.int64()), pa.array(columns[4], pa.int64())],
                    [id_column, item_column, "edits", "start", "end"])

        item_type = {"string": pa.string(), "int": pa.int32()}.get(kinds[1], pa.int64())
        part = docs.select(id_column, text_column).mapInArrow(scan, schema)
        found = part if found is None else found.unionAll(part)
    return found


def _hits(block: Block, index: ItemIndex) -> Iterator[tuple]:
    data, offsets, places = normalise(block)
    found = []
    for row, item, band in index.bands(data, offsets).tolist():
        text = data[offsets[row]:offsets[row + 1]]
        wanted = index.data[index.offsets[item]:index.offsets[item + 1]]
        most = int(index.edits[item])
        first = band * (2 * most + 1) - len(index.data)
        low, high = max(0, first - most), max(0, first + 4 * most + 2 + len(wanted) + most)
        region = text[low:high]
        exact = region.tobytes().find(wanted.tobytes())
        hit = (0, exact, exact + len(wanted)) if exact >= 0 else align(wanted, region, most)
        if hit:
            found.append((hit[0], row, item, low + hit[1], low + hit[2]))
    taken: dict[tuple, list] = {}
    for edits, row, item, start, end in sorted(found):  # bands overlap: keep the best of overlapping hits
        if all(end <= s or e <= start for s, e in taken.setdefault((row, item), [])):
            taken[row, item].append((start, end))
            base = block.offsets[row]
            ends = places[offsets[row] + np.array([start, end - 1])] + [0, 1]
            begin, stop = (len(block.data[base:x].tobytes().decode("utf-8", "ignore")) for x in ends)
            yield block.first_row + row, index.ids[item], edits, begin, stop
