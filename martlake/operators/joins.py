"""Joins against dimension and lookup tables with a checked broadcast size.

A side is broadcast only after a count, which reads no columns and stays distributed, proves
it has at most ``max_rows`` rows; otherwise the join is a shuffle join, where adaptive
execution splits skewed partitions (for example one seller holding a large share of
all lines).
"""

from __future__ import annotations

import threading
import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension side broadcast to every executor: key-only rows of short ids, so about
# a few tens of MB per executor at the bound.
DEFAULT_BROADCAST_ROWS = 1_000_000


# Answers are remembered per DataFrame object (weakly), so a table checked once in a job
# is not counted again by the next join that uses it.
_checked: "weakref.WeakKeyDictionary[DataFrame, dict[int, bool]]" = weakref.WeakKeyDictionary()
# Jobs may be planned from several threads at once (concurrent loads).
_lock = threading.RLock()


# Tables whose checks are deferred: each maps to (weak references to) its whole group, so
# the first decision that needs one of them checks the group in a single job.
_deferred: "weakref.WeakKeyDictionary[DataFrame, list]" = weakref.WeakKeyDictionary()


def defer_size_checks(frames: list[DataFrame], max_rows: int = DEFAULT_BROADCAST_ROWS) -> None:
    """Check these tables together, in one job, when the first of them is needed."""
    refs = [weakref.ref(df) for df in frames]
    with _lock:
        for df in frames:
            _deferred[df] = (refs, max_rows)


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows."""
    with _lock:
        if max_rows not in _checked.get(df, {}) and df in _deferred:
            refs, group_rows = _deferred[df]
            if group_rows == max_rows:
                check_sizes([f for f in (r() for r in refs) if f is not None], max_rows)
        known = _checked.setdefault(df, {})
        if max_rows not in known:
            known[max_rows] = df.count() <= max_rows
        return known[max_rows]


def check_sizes(frames: list[DataFrame], max_rows: int = DEFAULT_BROADCAST_ROWS) -> None:
    """Run the row counts of several tables in one Spark job and remember them."""
    with _lock:
        _check_sizes(frames, max_rows)


def _check_sizes(frames: list[DataFrame], max_rows: int) -> None:
    pending = [df for df in frames if max_rows not in _checked.get(df, {})]
    if not pending:
        return
    parts = [df.select(F.lit(i).alias("t")) for i, df in enumerate(pending)]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionAll(part)
    counts = {r["t"]: r["n"] for r in union.groupBy("t").agg(F.count("*").alias("n")).collect()}
    for i, df in enumerate(pending):
        _checked.setdefault(df, {})[max_rows] = counts.get(i, 0) <= max_rows


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df``, marked for a broadcast if it has at most ``DEFAULT_BROADCAST_ROWS`` rows."""
    return F.broadcast(df) if row_count_at_most(df, DEFAULT_BROADCAST_ROWS) else df


def keep_known(
    df: DataFrame,
    column: str,
    parent: DataFrame,
    parent_column: str | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Rows of ``df`` whose non-NULL ``column`` exists in ``parent`` (a semi join)."""
    keys = parent.select(F.col(parent_column or column).alias(column)).where(F.col(column).isNotNull())
    if row_count_at_most(parent, max_broadcast_rows):
        return df.join(F.broadcast(keys), column, "left_semi")
    return df.join(keys.distinct(), column, "left_semi")


def drop_known(
    df: DataFrame,
    column: str,
    parent: DataFrame,
    parent_column: str | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Rows of ``df`` whose ``column`` is NULL or missing from ``parent`` (an anti join)."""
    keys = parent.select(F.col(parent_column or column).alias(column)).where(F.col(column).isNotNull())
    if row_count_at_most(parent, max_broadcast_rows):
        return df.join(F.broadcast(keys), column, "left_anti")
    return df.join(keys.distinct(), column, "left_anti")


def lookup(
    df: DataFrame,
    table: DataFrame,
    left_column: str,
    key_column: str,
    value_columns: dict[str, str],
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join a lookup whose ``key_column`` is unique, adding ``value_columns`` (source -> alias).

    Matching is exact (case and spaces matter); unmatched or NULL keys give NULL values.
    """
    right = table.select(
        F.col(key_column).alias("__lookup_key"),
        *[F.col(src).alias(alias) for src, alias in value_columns.items()],
    )
    if row_count_at_most(table, max_broadcast_rows):
        right = F.broadcast(right)
    joined = df.join(right, df[left_column] == right["__lookup_key"], "left")
    return joined.drop("__lookup_key")
