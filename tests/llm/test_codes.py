"""Vector codes on small made-up vectors, against plain k-means on Python integers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from martlake.llm import codes


def brute_force(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[dict, list]:
    kept = sorted((i, v) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = {i: [[math.floor(4096 * x) for x in v[p * width:(p + 1) * width]] for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:entries]] for p in range(parts)]

    def closest(part: list, book: list) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            chosen = {i: closest(cut[i][p], books[p])[1] for i in cut}
            for e in range(len(books[p])):
                members = [cut[i][p] for i in cut if chosen[i] == e]
                if members:
                    books[p][e] = [sum(column) // len(members) for column in zip(*members)]
    found = {i: [closest(cut[i][p], books[p]) for p in range(parts)] for i in cut}
    return {i: ([e for _, e in f], sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("count", [400, 9])
def test_codes_match_plain_k_means(spark, count):
    draw = np.random.default_rng(4)
    vectors = draw.standard_normal((count, 16)).round(3)
    vectors[count // 2:] = vectors[0]  # a large group of copies
    vectors[:, 8:10] = 0.25  # ties in one part
    rows = [(i * 3, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(-9, None), (-8, [None] + [0.1] * 15), (-7, [float("nan")] * 16), (-6, [float("inf")] * 16)]
    schema = "vec_id long, embedding array<double>, label int, position int, codes string"
    table = spark.createDataFrame([(*r, r[0] % 3 or None, 1, "x") for r in rows + odd + [rows[1]]], schema).repartition(5)
    found, books = codes.compress_vectors(table)
    want, want_books = brute_force(rows + [(3.5, rows[1][1])], 8, 16, 6)  # the repeated row, beside the first
    got = found.collect()
    assert len(got) == count + 1 and found.columns == ["vec_id", "label", "codes", "error"]
    assert books == want_books
    assert all((r["codes"], r["error"]) == want[r["vec_id"]] for r in got)


def test_members_that_stay_are_not_shuffled(spark):
    owners = codes.Owners(2, 3, 1)
    books = np.array([[[0], [10]]])
    blocks = list(codes.packed([(owners.number(0, 0, s), np.arange(3) + 3 * s, np.array([[0], [1], [9]])) for s in range(3)]))
    members = spark.sparkContext.parallelize(blocks, 2).partitionBy(4, codes.place)
    stay = members.mapPartitions(codes.settle(owners, books, False), preservesPartitioning=True)
    move = members.mapPartitions(codes.settle(owners, books, True))
    assert sorted(k for b in move.collect() for k in owners.members(b)[0]) == [2, 5, 8]
    assert sorted(k for b in stay.collect() for k in owners.members(b)[0]) == [0, 1, 3, 4, 6, 7]
    both = stay.union(move.partitionBy(4, codes.place))
    assert both.getNumPartitions() == 4
    where = both.mapPartitionsWithIndex(lambda i, part: [(i, b[0] % 4) for b in part]).collect()
    assert all(a == b for a, b in where)


def test_odd_lengths_and_empty_tables(spark):
    schema = "vec_id long, embedding array<float>, label int"
    rows = [(i, [float(i), 1.0, 2.0], None) for i in range(5)] + [(9, [1.0], 1), (10, [], 1)]
    found, books = codes.compress_vectors(spark.createDataFrame(rows, schema), parts=2)
    assert sorted(r["vec_id"] for r in found.collect()) == [0, 1, 2, 3, 4]
    assert [len(book[0]) for book in books] == [2, 1]
    found, books = codes.compress_vectors(spark.createDataFrame([], schema))
    assert (found.count(), found.columns, books) == (0, ["vec_id", "label", "codes", "error"], [])
