"""The filter audit on small made-up rows, against applying the filters in every order."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations

from pyspark.sql import functions as F

from martlake.llm import audit


def test_intervals_cover_each_removal_once():
    for n in range(1, 6):
        orders = list(permutations(range(n)))
        changes = Counter()
        for failed, step, rank, change in audit.interval_ends(n):
            changes[failed, step, rank] += change
        for failed in range(1, 1 << n):
            for step in range(1, n + 1):
                level = 0
                for rank, order in enumerate(orders):
                    level += changes[failed, step, rank]
                    first = next(i for i, x in enumerate(order, 1) if failed >> x & 1)
                    assert level == (first == step)


def brute_force(rows: list[tuple], labels: dict) -> set[tuple]:
    """Every figure by applying the five filters one after another in each order."""
    ids = defaultdict(list)
    for i, text, _ in rows:
        ids[text or ""].append(i)
    parts = defaultdict(list)
    for i, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        known = [x for x in ids[text] if x is not None]
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": bool(known) and (i is None or min(known) < i),
        }
        parts[source or ""].append(({f for f in fails if fails[f]}, *labels.get(i, (0, 0))))
    out = set()
    for part, docs in parts.items():
        removed_by, found = Counter(), []
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                removed_by[name] += len(gone)
                found.append((name, part, "".join(order), step, len(left), len(gone),
                              sum(name in d[0] for d in docs) - len(gone), sum(d[0] == {name} for d in docs),
                              sum(d[1] for d in gone), sum(d[2] for d in gone)))
        out |= {(*f[1:], removed_by[f[0]]) for f in found}
    return out


def test_text_filters_match_brute_force(spark):
    long = " ".join(f"w{i}" for i in range(220))
    texts = [long, long, long + " A" * 30, "ab " * 400, long + " 100%", "SHOUTING | " * 30, "", None, "", "é" * 40 + " B", long * 90]
    rows = [(i, t, f"s{i % 3}" if i % 4 else None) for i, t in enumerate(texts * 3)]
    rows += [rows[2], (None, long, ""), (None, "only here", "s1")]
    marks = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 30, 2)] + [(4, 1, None), (None, 1, 1), (999, 1, 1)]
    labels = defaultdict(lambda: (0, 0))
    for i, good, toxic in marks:
        if i is not None:
            labels[i] = (max(labels[i][0], good), max(labels[i][1], toxic or 0))
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, source string, step int, rank string")
    found = audit.audit_text_filters(docs, spark.createDataFrame(marks, "doc_id long, quality int, toxic int"))
    got = [tuple(r) for r in found.collect()]
    assert len(got) == 4 * 600
    assert set(got) == brute_force(rows, labels)
    assert audit.audit_text_filters(docs.limit(0), spark.createDataFrame(marks, "doc_id long, quality int, toxic int")).count() == 0


def test_filters_are_any_conditions(spark):
    rows = spark.range(10)
    found = audit.audit_filters(rows, {"x": F.col("id") < 4, "y": F.col("id") % 2 == 0}, F.lit(None).cast("string"), {})
    assert sorted(map(tuple, found.collect())) == [
        ("", "xy", 1, 6, 4, 0, 2, 6), ("", "xy", 2, 3, 3, 2, 3, 8), ("", "yx", 1, 5, 5, 0, 3, 8), ("", "yx", 2, 3, 2, 2, 2, 6)]
