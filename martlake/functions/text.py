"""Name clean-up expressed with built-in string functions.

Accent folding works like canonical decomposition followed by dropping the combining
marks U+0300-U+036F: precomposed letters are mapped to their base letter with one
``translate`` table that is derived at import time from the Unicode database, and
combining marks already present in decomposed input are removed with a regular
expression. D with stroke is not a decomposable letter, so it is mapped explicitly.
Only names with letters outside the Latin blocks are decomposed in Python, in Arrow batches.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

COMBINING_MARKS = r"[\x{0300}-\x{036F}]"
BEYOND_LATIN = r"[^\x{0000}-\x{024F}\x{0300}-\x{036F}\x{1E00}-\x{1EFF}]"
# Whitespace by the Unicode White_Space property plus the ASCII separators U+001C-U+001F.
WHITESPACE_RUN = r"(?U)[\s\x{1C}-\x{1F}]+"
# Letters with stroke that do not decompose but are folded: capital and small D with stroke.
STROKE_LETTERS = {"Đ": "D", "đ": "d"}


def _is_mark(ch: str) -> bool:
    return 0x0300 <= ord(ch) <= 0x036F


@lru_cache(maxsize=1)
def accent_translation() -> tuple[str, str]:
    """(from, to) strings mapping each precomposed letter to its decomposed base letter.

    A code point qualifies when its canonical decomposition is one base character
    followed only by marks in U+0300-U+036F. The table is generated from the Unicode
    database rather than written out.
    """
    src, dst = [], []
    for cp in range(0x00C0, 0x3000):
        ch = chr(cp)
        nfd = unicodedata.normalize("NFD", ch)
        if nfd == ch or len(nfd) < 2:
            continue
        base, marks = nfd[0], nfd[1:]
        if _is_mark(base) or not all(_is_mark(m) for m in marks):
            continue
        src.append(ch)
        dst.append(base)
    for ch, base in STROKE_LETTERS.items():
        src.append(ch)
        dst.append(base)
    return "".join(src), "".join(dst)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _decomposed(c: Column) -> Column:
    """Canonical decomposition of names in other scripts; Latin names stay as they are."""

    def decompose(names: pd.Series) -> pd.Series:
        return names.map(lambda x: unicodedata.normalize("NFD", x), na_action="ignore")

    return F.coalesce(F.pandas_udf(decompose, StringType())(F.when(c.rlike(BEYOND_LATIN), c)), c)


def fold_accents(c: str | Column) -> Column:
    """Strip Vietnamese-style diacritics: ``Nguyễn Đức`` becomes ``Nguyen Duc``.

    Letters without a canonical decomposition (for example ß and Ø) are kept.
    """
    src, dst = accent_translation()
    without_marks = F.regexp_replace(_decomposed(_col(c)), COMBINING_MARKS, "")
    return F.translate(without_marks, src, dst)


def standardize_name(c: str | Column) -> Column:
    """Fold accents, collapse whitespace runs to one space, trim, capitalise each word.

    NULL stays NULL and the empty string stays empty. Idempotent.
    """
    folded = fold_accents(c)
    spaced = F.regexp_replace(folded, WHITESPACE_RUN, " ")
    return F.initcap(F.trim(spaced))
