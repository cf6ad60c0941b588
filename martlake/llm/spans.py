"""Marked ranges of text: finding them by pattern and writing them down.

A span is (kind, start, end) in code points, end exclusive.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable

import pyarrow as pa
import pyarrow.compute as pc

Span = tuple[str, int, int]


class Finder:
    """One kind of span: a linear-time test for whole columns, then an exact search.

    ``screen`` must match every text that holds a span; only those texts are searched.
    """

    def __init__(self, kind: str, screen: str, search: Callable[[str], Iterable[tuple[int, int]]]):
        self.kind, self.screen, self.search = kind, screen, search


def find_all(column: pa.Array, finders: list[Finder]) -> list[dict[str, list[tuple[int, int]]]]:
    """Spans of every text, by kind; texts without any share one empty answer."""
    found: list[dict[str, list[tuple[int, int]]]] = [{} for _ in range(len(column))]
    for finder in finders:
        hit = pc.fill_null(pc.match_substring_regex(column, finder.screen), False)
        for i in pc.indices_nonzero(hit).to_pylist():
            if spans := list(finder.search(column[i].as_py())):
                found[i][finder.kind] = spans
    return found


def join(spans: Iterable[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def digest(spans: Iterable[Span]) -> str:
    return hashlib.sha256(join(spans).encode()).hexdigest()


def overlaps(start: int, end: int, spans: Iterable[Span]) -> bool:
    return any(start < e and s < end for _, s, e in spans)
