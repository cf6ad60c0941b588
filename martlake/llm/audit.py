"""How filters overlap: what each removes in every order in which they could be applied.

A row that fails some of n filters is removed by the first of these in the order. All orders
that begin alike are neighbours in lexicographic order, so a set of failed filters is removed
at one step within a few intervals of ranks. The audit therefore counts rows once per set,
adds the counts where the intervals begin, subtracts them where they end, and a running sum
over the ranks gives every order's figures.
"""

from __future__ import annotations

from collections import Counter
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_FILTERS = 6
SPACES = r"[\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def first_rank(head: tuple[int, ...], n: int) -> int:
    """Lexicographic rank of the smallest permutation of range(n) that begins with ``head``."""
    return sum((x - sum(y < x for y in head[:i])) * factorial(n - 1 - i) for i, x in enumerate(head))


def interval_ends(n: int) -> list[tuple[int, int, int, int]]:
    """(failed set as bits, step, rank, change): +1 where removals at the step begin, -1 where they end."""
    ends: Counter[tuple[int, int, int]] = Counter()
    for failed in range(1, 1 << n):
        passed = [i for i in range(n) if not failed >> i & 1]
        for step in range(1, len(passed) + 2):
            for head in permutations(passed, step - 1):
                for remover in (i for i in range(n) if failed >> i & 1):
                    low = first_rank((*head, remover), n)
                    ends[failed, step, low] += 1
                    ends[failed, step, low + factorial(n - step)] -= 1
    return [(*place, change) for place, change in ends.items() if change]


def audit_filters(rows: DataFrame, filters: dict[str, Column], part: Column, losses: dict[str, Column]) -> DataFrame:
    """What every filter removes at every step of every order, per part of the table.

    ``filters`` holds one to six conditions (true: the row fails; NULL: it passes), each named by
    one character; ``losses`` holds conditions whose removed rows are counted too. Returns one row
    per part, ``filter_order`` (the names in order of application) and ``step`` (from 1), zeros
    included, with long counts: kept (after the step), removed (at it), redundant (fail the step's
    filter, removed earlier), unique_fails (fail only this filter), one column per loss, and
    shapley (removed by this filter, summed over all orders). Repeated rows count each; NULL parts
    count as the empty string; an empty table gives no rows; columns of the table never clash, as
    only the given conditions are read.
    """
    names, n = sorted(filters), len(filters)
    if not 1 <= n <= MAX_FILTERS or any(len(name) != 1 for name in names):
        raise ValueError(f"give 1 to {MAX_FILTERS} filters, each named by one character")
    failed = sum((F.coalesce(filters[name], F.lit(False)).cast("int") * (1 << i) for i, name in enumerate(names)), F.lit(0))
    flags = {loss: F.coalesce(condition, F.lit(False)).cast("long") for loss, condition in losses.items()}
    sets = rows.select(F.coalesce(part, F.lit("")).alias("part"), failed.alias("failed"),
                       *(flag.alias(loss) for loss, flag in flags.items())) \
        .groupBy("part", "failed").agg(F.count("*").alias("removed"), *(F.sum(loss).alias(loss) for loss in losses))
    counts = ["removed", *losses]

    orders = ["".join(names[i] for i in order) for order in permutations(range(n))]
    ends = F.broadcast(rows.sparkSession.createDataFrame(interval_ends(n), "failed int, step int, rank int, change int"))
    changes = sets.join(ends, "failed").select(
        "part", "step", "rank", *((F.col("change") * F.col(c)).alias(c) for c in counts))
    parts = sets.groupBy("part").agg(
        F.sum("removed").alias("rows"),
        F.array(*(F.sum(F.when(F.col("failed").bitwiseAND(1 << i) > 0, F.col("removed")).otherwise(0))
                  for i in range(n))).alias("fails"),
        F.array(*(F.sum(F.when(F.col("failed") == 1 << i, F.col("removed")).otherwise(0))
                  for i in range(n))).alias("unique"))
    grid = parts.select("part", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step")).select(
        "part", "step", F.explode(F.sequence(F.lit(0), F.lit(len(orders) - 1))).alias("rank"),
        *(F.lit(0).cast("long").alias(c) for c in counts))

    along = Window.partitionBy("part", "step").orderBy("rank")
    steps = Window.partitionBy("part", "rank").orderBy("step")
    at = F.array_position(F.lit(names), F.col("filter")).cast("int")
    return (
        changes.unionByName(grid).where(F.col("rank") < len(orders))
        .groupBy("part", "step", "rank").agg(*(F.sum(c).alias(c) for c in counts))
        .select("part", "step", "rank", *(F.sum(c).over(along).alias(c) for c in counts))
        .join(parts, "part")
        .withColumn("kept", F.col("rows") - F.sum("removed").over(steps))
        .withColumn("filter_order", F.lit(orders)[F.col("rank")])
        .withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
        .select(
            "part", "filter_order", "step", "kept", "removed",
            (F.element_at("fails", at) - F.col("removed")).alias("redundant"),
            F.element_at("unique", at).alias("unique_fails"), *losses,
            F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"))
    )


def audit_text_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of five text filters per source, with the good and toxic documents that each removes.

    A document fails A with under 200 words, B if under half of its words are distinct, C if over 2%
    of its characters are capitals A-Z, D if it holds any of ``#$%&*|``, E if a smaller
    doc_id has the same text. NULL texts count as empty, NULL ids as the largest, and a document
    that is labelled twice has what any of its labels says. Texts are compared by SHA-256, so
    neither long texts nor groups of copies are shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, SPACES), "")
    rows = docs.select(
        "doc_id", F.col("source").alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), F.size(words).alias("words"),
        F.size(F.array_distinct(words)).alias("distinct"),
        F.length(text).alias("characters"), F.length(F.translate(text, CAPITALS, "")).alias("others"),
        text.rlike("[#$%&*|]").alias("signs"))
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("first_id")).withColumnRenamed("digest", "first_digest")
    marks = labels.groupBy(F.col("doc_id").alias("labelled_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("bad"))
    rows = rows.join(marks, F.col("doc_id") == F.col("labelled_id"), "left").join(
        firsts, F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("digest") == F.col("first_digest")), "left")
    return audit_filters(
        rows,
        {"A": F.col("words") < 200, "B": 100 * F.col("distinct") < 50 * F.col("words"),
         "C": 100 * (F.col("characters") - F.col("others")) > 2 * F.col("characters"),
         "D": F.col("signs"), "E": F.col("first_digest").isNull()},
        F.col("part"), {"good_lost": F.col("good"), "toxic_lost": F.col("bad")})
