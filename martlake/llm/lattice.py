"""Near-duplicate vectors by lattice hashing.

Unit vectors are projected at random to eight dimensions and decoded to the nearest point of
the E8 lattice, the densest packing there; vectors in one cell are candidates. Several tables
with projections of their own, and a neighbouring cell probed beside the nearest one, make it
very unlikely that a close pair never meets. Candidates are verified by their cosine. Equal
vectors are one class from the start, and links are counted, not written out, so a large
group of close vectors costs no more rows than it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.blocks import mix, packed_rows, whole_groups
from martlake.operators.components import connected_components
from martlake.session import materialize

TABLES = 12
SCALE = 0.25  # distance, in lattice units, between projections of a pair at the limit, per dimension
BLOCK_ROWS = 1_000


def decode_e8(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest point of E8 to each row, and a near neighbour of it, in half units.

    E8 is the union of D8 (whole numbers with an even sum) and D8 shifted by one half; the
    best point of either coset is found by rounding and, for an odd sum, correcting the
    coordinate that was rounded the furthest.
    """
    found, distances = [], []
    for shift in (0.0, 0.5):
        moved = points - shift
        near = np.rint(moved)
        error = moved - near
        odd = np.flatnonzero(near.sum(1).astype(np.int64) & 1)
        worst = np.abs(error[odd]).argmax(1)
        near[odd, worst] += np.where(error[odd, worst] >= 0, 1, -1)
        distances.append(((moved - near) ** 2).sum(1))
        found.append(np.rint(2 * (near + shift)).astype(np.int64))
    nearer = (distances[1] < distances[0])[:, None]
    return np.where(nearer, found[1], found[0]), np.where(nearer, found[0], found[1])


def cells(unit: np.ndarray, label: np.ndarray, limit: float) -> np.ndarray:
    """Cell keys of every vector: two (nearest, neighbour) for each table."""
    out, width = np.empty((len(unit), 2 * TABLES), np.uint64), SCALE / np.sqrt(2 - 2 * min(limit, 0.9999))
    for t in range(TABLES):
        projection = np.random.default_rng((t, unit.shape[1])).standard_normal((unit.shape[1], 8)) * width
        for k, point in enumerate(decode_e8(unit @ projection)):
            key = mix(label.astype(np.uint64) * np.uint64(TABLES) + np.uint64(t))
            for i in range(8):
                key = mix(key ^ (point[:, i].astype(np.uint64) + np.uint64(i * 0x9E3779B97F4A7C15 % 2**64)))
            out[:, 2 * t + k] = key
    return out


def first_meeting(own: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest cell mark that both vectors of each pair have: where the pair is counted."""
    least = np.full(len(a), 2**32 - 1, np.uint32)
    for t in range(TABLES):
        for i in (0, 1):
            for j in (0, 1):
                mark = own[a, t, i]
                least = np.where(mark == own[b, t, j], np.minimum(least, mark), least)
    return least


def near_vectors(
    rows: DataFrame, limit: float = 0.93, id_column: str = "vec_id", vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Groups of vectors with equal labels and a cosine of at least ``limit``.

    Returns one row per input row: the id, n_links (other rows linked directly), component_id
    (the smallest id reachable over links) and kept (id is that one). Rows whose label is
    NULL and vectors that are NULL, empty, zero or hold NULL or non-finite numbers are linked
    with nothing and are kept; vectors of different lengths are never linked; repeated rows
    are linked with each other; an empty table gives no rows; further columns are ignored.
    """
    vector = F.transform(vector_column, lambda x: x.cast("double"))
    usable = (F.col(label_column).isNotNull() & (F.size(vector) > 0)
              & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
              & F.exists(vector, lambda x: x != 0))
    named = rows.select(F.col(id_column).alias("id"), F.when(usable, vector).alias("vector"),
                        F.xxhash64(label_column).alias("label"))
    named = materialize(named.withColumn("kind", F.when(F.col("vector").isNotNull(), F.xxhash64("label", "vector"))))
    kinds = named.where("kind is not null").groupBy("kind", "label", "vector").agg(
        F.count("*").alias("n"), F.min("id").alias("first"))

    def hash_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind, label, n = (batch.column(i).to_numpy() for i in range(3))
            sizes = batch.column(3).value_lengths().to_numpy()
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                raw = batch.column(3).take(pa.array(at)).flatten().to_numpy().reshape(-1, size)
                unit = raw / np.abs(raw).max(1)[:, None]
                unit /= np.sqrt((unit ** 2).sum(1))[:, None]
                keys = cells(unit, label[at].view(np.uint64) + np.uint64(size), limit)
                each = np.repeat(np.arange(len(at)), 2 * TABLES)
                stored = packed_rows(unit.reshape(-1), np.arange(len(at) + 1) * size)
                own = packed_rows((keys >> np.uint64(32)).astype(np.uint32).reshape(-1), np.arange(len(at) + 1) * 2 * TABLES)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.reshape(-1).view(np.int64)), pa.array(kind[at][each]), pa.array(n[at][each]),
                     own.take(pa.array(each)), stored.take(pa.array(each))], ["cell", "kind", "n", "own", "unit"])

    members = kinds.select("kind", "label", "n", "vector").mapInArrow(
        hash_cells, "cell long, kind long, n long, own binary, unit binary")
    blocks = F.ceil(F.col("size") / BLOCK_ROWS).cast("int")
    sizes = members.groupBy("cell").agg(F.count("*").alias("size")).where("size > 1")
    spread = (members.join(sizes, "cell").withColumn("block", F.pmod(F.xxhash64("kind"), blocks).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .withColumn("part", F.xxhash64("cell", F.least("block", "other"), F.greatest("block", "other")))
              .withColumn("alone", F.col("block") == F.col("other")).drop("size", "other"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links of every vector that are counted in this cell, and its root among those linked here."""
        for table in whole_groups(batches, "part"):
            part, kind, n, block, alone = (table[c].to_numpy() for c in ("part", "kind", "n", "block", "alone"))
            mark = (table["cell"].to_numpy().view(np.uint64) >> np.uint64(32)).astype(np.uint32)
            units = table["unit"].to_pylist()
            own = np.frombuffer(b"".join(table["own"].to_pylist()), np.uint32).reshape(-1, TABLES, 2)
            links, root = np.zeros(len(part), np.int64), np.arange(len(part))
            starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            for low, high in zip(starts, np.append(starts[1:], len(part))):
                if high - low < 2:
                    continue
                rows = np.frombuffer(b"".join(units[low:high]), np.float64).reshape(high - low, -1)
                a, b = np.nonzero(np.triu(rows @ rows.T >= limit, 1))
                a, b = a + low, b + low
                keep = alone[a] | (block[a] != block[b])
                a, b = a[keep], b[keep]
                while (root[a] != root[b]).any():
                    least = np.minimum(root[a], root[b])
                    np.minimum.at(root, a, least)
                    np.minimum.at(root, b, least)
                here = first_meeting(own, a, b) == mark[low]
                np.add.at(links, a[here], n[b[here]])
                np.add.at(links, b[here], n[a[here]])
            useful = pa.array((links > 0) | (root != np.arange(len(root))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(kind).filter(useful), pa.array(kind[root]).filter(useful), pa.array(links).filter(useful)],
                ["a", "b", "links"])

    found = materialize(spread.repartition("part").sortWithinPartitions("part")
                        .mapInArrow(verify, "a long, b long, links long"))
    links = found.groupBy(F.col("a").alias("kind")).agg(F.sum("links").alias("links"))
    parts = connected_components(found.select("a", "b").distinct()).toDF("kind", "group")
    grouped = (kinds.select("kind", "n", "first").join(parts, "kind", "left").join(links, "kind", "left")
               .withColumn("group", F.coalesce("group", "kind")))
    least = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    answers = grouped.join(least, "group").select(
        "kind", "component_id", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return named.join(answers, "kind", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.col("component_id").isNull()).alias("kept"))
