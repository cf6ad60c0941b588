"""Global numbering without a single-partition window.

A window with no partition key runs in one task. These helpers instead split rows
into buckets, count each bucket (a small table of at most ``buckets`` rows), turn the
counts into running offsets and add a per-bucket ``row_number``:

* ``assign_keys``: distinct consecutive integers in any order (hash buckets).
* ``number_rows``: the same for a table that is written or materialized, without moving its rows.
* ``ordered_running_total``: a running total in a global order, e.g. a rank, using
  range buckets whose boundaries come from a bounded sample.
* ``exact_quantiles``: interpolated quantiles at sorted positions, found from running
  totals over distinct values, so heavily repeated values never overload one task.
"""

from __future__ import annotations

import math
from fractions import Fraction
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.session import materialize


# Upper bound on range buckets: the bucket expression is a binary search with one branch
# per boundary, which must stay small enough for generated code.
MAX_BUCKETS = 1024


def _buckets_for(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return min(buckets, MAX_BUCKETS)
    return min(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), MAX_BUCKETS)


def _offsets(counts: DataFrame, bucket: str, weight: str) -> DataFrame:
    # ``counts`` holds one row per bucket: at most ``buckets`` rows, so a global window is cheap.
    w = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(bucket, F.coalesce(F.sum(weight).over(w), F.lit(0)).alias("__offset"))


def assign_keys(
    rows: DataFrame, order_column: str, key_column: str, start_after: int = 0, buckets: int | None = None
) -> DataFrame:
    """Add ``key_column`` = start_after + 1 .. start_after + n, distinct and without gaps.

    ``order_column`` must be unique and non-NULL; keys follow its order inside each hash
    bucket, so the same input always gets the same keys.
    """
    b = buckets or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    bucketed = rows.withColumn("__bucket", F.pmod(F.xxhash64(order_column), F.lit(b)))
    counts = bucketed.groupBy("__bucket").agg(F.count("*").alias("__n"))
    offsets = F.broadcast(_offsets(counts, "__bucket", "__n"))
    numbered = bucketed.withColumn(
        "__rn", F.row_number().over(Window.partitionBy("__bucket").orderBy(order_column))
    )
    return (
        numbered.join(offsets, "__bucket")
        .withColumn(key_column, (F.lit(start_after) + F.col("__offset") + F.col("__rn")).cast("bigint"))
        .drop("__bucket", "__rn", "__offset")
    )


def number_rows(rows: DataFrame, key_column: str, start_after: int = 0, in_files: bool = False) -> DataFrame:
    """Add ``key_column`` = start_after + 1 .. start_after + n, distinct and without gaps, where the rows lie.

    Nothing is shuffled but one count per partition. ``rows`` must be materialized, since both
    the counts and the numbers depend on how they are dealt. With ``in_files`` they are all rows of
    some Parquet files instead, and numbered by file, however Spark splits these among its tasks.
    """
    placed = rows.withColumns(
        {"__part": F.col("_metadata.file_path"), "__at": F.col("_metadata.row_index")} if in_files else
        {"__part": F.spark_partition_id(), "__at": F.monotonically_increasing_id()})
    counts = placed.groupBy("__part").agg(F.count("*").alias("__n"))
    offsets = F.broadcast(_offsets(counts, "__part", "__n"))
    # The lower 33 bits of the increasing id are the row's place in its partition.
    place = F.col("__at").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(offsets, "__part").withColumn(
        key_column, (F.lit(start_after + 1) + F.col("__offset") + place).cast("bigint")).drop("__part", "__at", "__offset")


def _at_least(cols: Sequence[str], bound: Sequence) -> Column:
    """Lexicographic ``(cols) >= bound`` for non-NULL values."""
    expr = None
    for i in reversed(range(len(cols))):
        c, v = F.col(cols[i]), F.lit(bound[i])
        expr = (c >= v) if expr is None else ((c > v) | ((c == v) & expr))
    return expr


def _bucket_expr(cols: Sequence[str], cuts: list) -> Column:
    """Number of cut points <= the row's key, as a balanced binary search (depth log2 of cuts)."""

    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(_at_least(cols, cuts[mid]), search(mid + 1, hi)).otherwise(search(lo, mid))

    return search(0, len(cuts))


def ordered_running_total(
    df: DataFrame,
    order_columns: Sequence[str],
    out_column: str,
    weight_column: str | None = None,
    buckets: int | None = None,
    sample_per_bucket: int = 50,
    seed: int = 7,
    num_rows: int | None = None,
) -> DataFrame:
    """Add ``out_column`` = running total of ``weight_column`` (default 1) in ascending order.

    With unique order keys and no weight this is the 1-based rank. Order columns must
    be non-NULL. Bucket boundaries are taken from a sample of at most
    ``buckets * sample_per_bucket`` keys; the only other values brought to the driver
    are the bucket count and the sample.
    """
    cols = list(order_columns)
    b = _buckets_for(df, buckets)
    n = df.count() if num_rows is None else num_rows
    if n == 0:
        return df.withColumn(out_column, F.lit(None).cast("bigint"))
    target = b * sample_per_bucket
    fraction = min(1.0, 2.0 * target / n)
    sample = df.select(*cols).sample(False, fraction, seed).limit(4 * target).collect()
    keys = sorted(tuple(r[c] for c in cols) for r in sample)
    step = max(1, math.ceil(len(keys) / b))
    cuts = sorted(set(keys[i] for i in range(step, len(keys), step)))
    weight = F.col(weight_column) if weight_column else F.lit(1)
    bucketed = df.withColumn("__bucket", _bucket_expr(cols, cuts) if cuts else F.lit(0)).withColumn("__w", weight)
    counts = bucketed.groupBy("__bucket").agg(F.sum("__w").alias("__n"))
    offsets = F.broadcast(_offsets(counts, "__bucket", "__n"))
    within = Window.partitionBy("__bucket").orderBy(*cols).rowsBetween(Window.unboundedPreceding, 0)
    running = bucketed.withColumn("__run", F.sum("__w").over(within))
    return (
        running.join(offsets, "__bucket")
        .withColumn(out_column, (F.col("__offset") + F.col("__run")).cast("bigint"))
        .drop("__bucket", "__w", "__run", "__offset")
    )


def exact_quantiles(df: DataFrame, column: str, probabilities: Sequence[float], buckets: int | None = None) -> list:
    """Quantiles of non-NULL ``column`` at sorted 0-based positions (n-1)p, linearly interpolated.

    Values are first reduced to (value, count) pairs; running counts over the distinct
    values locate the few values at the wanted positions, which are the only rows
    collected. Returns floats (None for an empty column).
    """
    values = df.select(F.col(column).alias("__v")).where(F.col("__v").isNotNull())
    # The (value, count) table is scanned several times below; materialise it once.
    counted = materialize(values.groupBy("__v").agg(F.count("*").alias("__c")))
    total_row = counted.agg(F.sum("__c").alias("n"), F.count("*").alias("d")).first()
    n = int(total_row["n"] or 0)
    if n == 0:
        return [None for _ in probabilities]
    positions = []
    for p in probabilities:
        # Exact rational positions: (n - 1) * 0.6 must give 3, not 3.0000000000000004.
        pos = (n - 1) * Fraction(str(p))
        positions.append((pos, math.floor(pos), math.ceil(pos)))
    wanted = sorted({i for _, lo, hi in positions for i in (lo, hi)})
    cum = ordered_running_total(counted, ["__v"], "__cum", "__c", buckets=buckets, num_rows=int(total_row["d"]))
    # A value covers 0-based positions cum - count .. cum - 1.
    hit = None
    for i in wanted:
        cond = (F.col("__cum") - F.col("__c") <= F.lit(i)) & (F.col("__cum") > F.lit(i))
        hit = cond if hit is None else hit | cond
    found = cum.where(hit).select("__v", "__c", "__cum").collect()

    def value_at(i: int):
        for r in found:
            if r["__cum"] - r["__c"] <= i < r["__cum"]:
                return float(r["__v"])
        raise RuntimeError(f"position {i} not found")

    out = []
    for pos, lo, hi in positions:
        a, b = value_at(lo), value_at(hi)
        out.append(a + (b - a) * float(pos - lo))
    return out
