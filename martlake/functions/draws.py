"""Reproducible pseudo-random draws derived from a seed, a salt and a row key.

A draw depends only on its inputs, never on partitioning or execution order, so the
same seed gives the same result on any cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uniform_draw(seed: int | str, salt: str, key: str | Column) -> Column:
    """Uniform value in [0, 1): first 8 hex digits of md5('seed:salt:key') / 2^32."""
    digest = F.md5(F.concat(F.lit(f"{seed}:{salt}:"), _col(key).cast("string")))
    as_int = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return as_int / F.lit(4294967296.0)


def pick_by_cumulative_share(u: Column, labels: Sequence[str], shares: Sequence[float]) -> Column:
    """Label whose cumulative share interval contains ``u``; the last label takes the rest."""
    if len(labels) != len(shares) or not labels:
        raise ValueError("labels and shares must be non-empty and of equal length")
    cumulative = 0.0
    expr = None
    for label, share in zip(labels[:-1], shares[:-1]):
        # Rounded so that shares such as 0.4 + 0.3 give the threshold 0.7 exactly.
        cumulative = round(cumulative + share, 12)
        cond = u < F.lit(cumulative)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    last = F.lit(labels[-1])
    return last if expr is None else expr.otherwise(last)
