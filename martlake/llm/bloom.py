"""Bloom filters built by Spark and broadcast as plain bit arrays of bounded size.

The bit array is cut into segments. A key's high bits choose its segment, further bits its
places inside, so each segment is built in a task of its own from one shuffle of the keys.
The size follows the number of keys up to a fixed limit; beyond it nothing is left out, only
the share of false positives grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT_BITS = 1 << 20


def bit_places(keys: np.ndarray, segments: int, probes: int) -> Iterator[np.ndarray]:
    """Bit numbers of each key (64-bit hashes), one array per probe."""
    keys = keys.astype(np.uint64, copy=False)
    base = ((keys >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)) * np.uint64(SEGMENT_BITS)
    step = keys * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)
    for i in range(probes):
        yield base + ((keys * np.uint64(0xD6E8FEB86659FD93) + step * np.uint64(i)) >> np.uint64(44))


def contains(bits: np.ndarray, keys: np.ndarray, probes: int) -> np.ndarray:
    """True for every key in the filter and, rarely, for others. Later probes see survivors only."""
    segments = len(bits) * 8 // SEGMENT_BITS
    alive = np.arange(len(keys))
    for i in range(probes):
        at = list(bit_places(keys[alive], segments, i + 1))[-1] if i else next(bit_places(keys, segments, 1))
        alive = alive[(bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1]
    found = np.zeros(len(keys), bool)
    found[alive] = True
    return found


def build(keys: DataFrame, column: str, count: int, bits_per_key: int, probes: int, most_bytes: int) -> np.ndarray:
    """The filter of all 64-bit hashes in ``column`` (``count`` of them, roughly) as bytes."""
    segments = max(1, min(count * bits_per_key // SEGMENT_BITS + 1, most_bytes * 8 // SEGMENT_BITS))
    place = F.shiftrightunsigned(F.shiftrightunsigned(column, 32) * segments, 32).cast("int")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine: dict[int, np.ndarray] = {}
        for batch in batches:
            segment = batch.column(0).to_numpy()
            hashes = batch.column(1).to_numpy().view(np.uint64)
            order = np.argsort(segment, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(segment[order])) + 1) if len(order) else []:
                bits = mine.setdefault(int(segment[part[0]]), np.zeros(SEGMENT_BITS // 8, np.uint8))
                for at in bit_places(hashes[part], segments, probes):
                    inner = at & np.uint64(SEGMENT_BITS - 1)
                    np.bitwise_or.at(bits, inner >> np.uint64(3), np.uint8(1) << (inner & np.uint64(7)).astype(np.uint8))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(mine), pa.int32()), pa.array([x.tobytes() for x in mine.values()], pa.binary())],
            ["segment", "bits"])

    parts = (keys.select(place.alias("segment"), F.col(column).alias("key")).repartition("segment")
             .mapInArrow(fill, "segment int, bits binary"))
    out = np.zeros((segments, SEGMENT_BITS // 8), np.uint8)
    for row in parts.collect():  # at most ``most_bytes``, in one job
        out[row["segment"]] |= np.frombuffer(row["bits"], np.uint8)
    return out.reshape(-1)
