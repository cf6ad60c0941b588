"""Product quantisation of vectors with integer k-means whose members stay where they live.

Every vector is cut into parts, and each part position has a codebook of a few entries. A part
belongs to the owner of its entry: one of several partitions chosen by position, entry and a
salt, so that an entry holding most of the rows is still spread out. In each round the owners
sum up their resident members, which gives the new entries; then every owner looks for members
that are nearer to another entry, and only these travel in the next shuffle. The others are
carried over in place: stayers and newcomers have one partitioner, so their union moves nothing.

Lost partitions are computed again from the shuffled files and the input. All arithmetic is on
integers, so the result does not depend on the order or the place of the rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.session import materialize

LIMIT = 2**27
BLOCK_MEMBERS = 20_000

# An owner's number, and the keys and components of some of its members.
Block = tuple[int, tuple[bytes, bytes]]


@dataclass(frozen=True)
class Owners:
    """Numbers of the owners: one for each part position, entry and salt."""

    entries: int
    salts: int
    width: int

    def number(self, position: int, entry: int, salt: int) -> int:
        return (position * self.entries + entry) * self.salts + salt

    def of(self, number: int) -> tuple[int, int, int]:
        group, salt = divmod(number, self.salts)
        return *divmod(group, self.entries), salt

    def members(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Keys and components (as long integers) of a block's members."""
        keys, values = block[1]
        return np.frombuffer(keys, np.int64), np.frombuffer(values, np.int32).reshape(-1, self.width).astype(np.int64)


def place(owner: int) -> int:
    """An owner's partition is its number modulo the number of partitions."""
    return owner


def whole_components(vectors: np.ndarray, scale: int, width: int, parts: int) -> np.ndarray:
    """Rows of floor(scale * x), filled up with zeros to equal parts: (rows, parts, width)."""
    whole = np.floor(vectors.astype(np.float64) * scale).clip(-LIMIT, LIMIT).astype(np.int64)
    return np.pad(whole, ((0, 0), (0, parts * width - whole.shape[1]))).reshape(-1, parts, width)


def nearest(values: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every row (of equally near ones the first) and its squared distance."""
    distance = (codebook**2).sum(1) - 2 * (values @ codebook.T)
    entry = distance.argmin(1)
    return entry, distance[np.arange(len(values)), entry] + (values**2).sum(1)


def packed(pieces: Iterable[tuple[int, np.ndarray, np.ndarray]]) -> Iterator[Block]:
    """Blocks of moderate size from (owner, keys, components) pieces."""
    waiting: dict[int, list] = defaultdict(list)
    sizes: dict[int, int] = defaultdict(int)
    held = 0

    def block(owner: int) -> Block:
        keys, values = zip(*waiting.pop(owner))
        return owner, (np.concatenate(keys).tobytes(), np.concatenate(values).astype(np.int32).tobytes())

    for owner, keys, values in pieces:
        if len(keys):
            waiting[owner].append((keys, values))
            sizes[owner] += len(keys)
            held += len(keys)
            if held >= 8 * BLOCK_MEMBERS:
                fullest = max(sizes, key=sizes.get)
                held -= sizes.pop(fullest)
                yield block(fullest)
    yield from map(block, list(waiting))


def settle(owners: Owners, codebooks: np.ndarray, move: bool) -> Callable[[Iterator[Block]], Iterator[Block]]:
    """The members that stay with their owner or, with ``move``, those that go to another."""

    def split(blocks: Iterator[Block]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for block in blocks:
            position, old, salt = owners.of(block[0])
            keys, values = owners.members(block)
            entry, _ = nearest(values, codebooks[position])
            for new in np.unique(entry).tolist():
                if (new != old) == move:
                    chosen = entry == new
                    yield owners.number(position, new, salt), keys[chosen], values[chosen]

    return lambda blocks: packed(split(blocks))


def updated(members: RDD, owners: Owners, codebooks: np.ndarray) -> np.ndarray:
    """Every entry replaced by the floored mean of its members; entries without members stay."""

    def sums(blocks: Iterator[Block]) -> Iterator[tuple[int, np.ndarray]]:
        totals: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(owners.width + 1, np.int64))
        for block in blocks:
            values = owners.members(block)[1]
            totals[block[0] // owners.salts] += np.append(values.sum(0), len(values))
        return iter(totals.items())

    new = codebooks.copy()
    # One small row per position and entry.
    for group, total in members.mapPartitions(sums).reduceByKey(np.add, len(codebooks)).collect():
        new[divmod(group, owners.entries)] = total[:-1] // total[-1]
    return new


def compress_vectors(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    carry: tuple[str, ...] = ("label",),
) -> tuple[DataFrame, list[list[list[int]]]]:
    """Codes of all vectors, and the codebooks (by part, entry and component).

    Components become floor(scale * x), limited to 2**27 either way. The codebooks start as the
    parts of the vectors with the smallest ids. The table has the id and the columns of
    ``carry`` (which further columns of the input never disturb), ``codes`` (an array with one
    entry index per part) and ``error`` (the squared distance to the entries, long).

    Left out are vectors that are NULL, hold NULL or non-finite components, or differ in length
    from the one with the smallest id. With fewer vectors than ``entries`` the codebooks are
    smaller; an empty table gives no rows and no codebooks. Repeated rows and ids are coded each.
    Parts that cannot be equal are filled up with zeros, which are not in the codebooks returned.
    """
    spark = vectors.sparkSession
    x = F.col(vector_column)
    kept = vectors.where(x.isNotNull() & (F.size(x) > 0) & F.forall(
        x, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False))))
    seeds = kept.select(id_column, x).orderBy(id_column, x).limit(entries).collect()
    size = len(seeds[0][1]) if seeds else 0
    seeds = [seed[1] for seed in seeds if len(seed[1]) == size]
    columns = [F.col(c) for c in dict.fromkeys((id_column, *carry))]
    kept = kept.where(F.size(x) == size).select(*columns, x.alias("_vector"), F.xxhash64(*columns, x).alias("_key"))
    if not seeds:
        return kept.select(*columns, F.array().cast("array<int>").alias("codes"), F.lit(0).cast("long").alias("error")), []

    width = -(-size // parts)
    codebooks = first = whole_components(np.array(seeds), scale, width, parts).transpose(1, 0, 2)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # So many salts that all partitions have work even if every position has a single busy entry.
    owners = Owners(len(seeds), -(-partitions // parts), width)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
            for batch in batches:
                keys = batch.column(0).to_numpy()
                if not len(keys):
                    continue
                rows = whole_components(batch.column(1).flatten().to_numpy().reshape(len(keys), size), scale, width, parts)
                salt = int(keys[0]) % owners.salts
                for position in range(parts):
                    entry, _ = nearest(rows[:, position], first[position])
                    for e in np.unique(entry).tolist():
                        yield owners.number(position, e, salt), keys[entry == e], rows[entry == e, position]

        for owner, (keys, values) in packed(pieces()):
            yield pa.RecordBatch.from_arrays(
                [pa.array([owner]), pa.array([keys], pa.binary()), pa.array([values], pa.binary())], ["owner", "keys", "parts"])

    blocks = kept.select("_key", "_vector").mapInArrow(cut, "owner long, keys binary, parts binary").rdd.map(
        lambda r: (r[0], (bytes(r[1]), bytes(r[2]))))
    members = previous = blocks.partitionBy(partitions, place)
    for step in range(1, rounds + 1):
        codebooks = updated(members, owners, codebooks)
        if previous is not members:
            previous.unpersist()
        if step < rounds:
            previous = members
            stay = members.mapPartitions(settle(owners, codebooks, False), preservesPartitioning=True)
            move = members.mapPartitions(settle(owners, codebooks, True)).partitionBy(partitions, place)
            members = stay.union(move).persist(StorageLevel.MEMORY_AND_DISK)

    def code(blocks: Iterator[Block]) -> Iterator[tuple]:
        for block in blocks:
            position = owners.of(block[0])[0]
            keys, values = owners.members(block)
            entry, distance = nearest(values, codebooks[position])
            yield position, keys.tobytes(), entry.astype(np.int64).tobytes(), distance.tobytes()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for position, *packed_columns in zip(*(c.to_pylist() for c in batch.columns)):
                found = [pa.array(np.frombuffer(c, np.int64)) for c in packed_columns]
                yield pa.RecordBatch.from_arrays(
                    [found[0], pa.array(np.full(len(found[0]), position, np.int32)), *found[1:]],
                    ["_key", "position", "entry", "distance"])

    coded = spark.createDataFrame(members.mapPartitions(code), "position int, keys binary, entries binary, distances binary") \
        .mapInArrow(unpack, "_key long, position int, entry long, distance long") \
        .groupBy("_key").agg(*(F.max(F.when(F.col("position") == p, F.col(c))).alias(f"{c}{p}")
                               for c in ("entry", "distance") for p in range(parts)))
    coded = coded.select("_key", F.array(*(F.col(f"entry{p}").cast("int") for p in range(parts))).alias("codes"),
                         sum(F.col(f"distance{p}") for p in range(parts)).alias("error"))
    found = materialize(kept.drop("_vector").join(coded, "_key").drop("_key"))
    members.unpersist()
    return found, [book[:, :max(0, size - p * width)].tolist() for p, book in enumerate(codebooks)]
