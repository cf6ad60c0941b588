"""Personal data in text: fixed patterns, and identifiers learned from their contexts.

Fixed patterns find e-mail and IP addresses, payment cards and phone numbers. Those seed a
bootstrapping search: the words around a seed form a lexical pattern, and every other
identifier-like token that stands in the same surroundings is an instance of it. Spark
scores the graph of patterns and instances in rounds: a pattern is as good as the share of
its instances that are known to be personal data. The other instances of good patterns become
known in turn, and bring in the patterns around their other places. They are reported as
``learned``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.spans import Finder, Span, digest, find_all, join, overlaps
from martlake.session import materialize

KINDS = ("email", "ip", "card", "phone")

LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Tokens that could identify somebody: they hold a digit, an at sign or an underscore.
CANDIDATE = re.compile(r"[^\x20\x09-\x0D]*[0-9@_][^\x20\x09-\x0D]*")
CONTEXT = re.compile(r"[^\x20\x09-\x0D]+")
EDGE = ".,;:!?()[]{}<>\"'"


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses around each at sign: what precedes it is followed back, so time stays linear."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_CHARS:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        else:
            done = max(done, start if start == at else done)
        at = text.find("@", max(done, at + 1))


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def find_cards(text: str) -> Iterator[tuple[int, int]]:
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            yield m.span()


FINDERS = [
    Finder("email", r"[A-Za-z0-9._%+-]@[A-Za-z0-9-]+\.[A-Za-z0-9-]", find_emails),
    Finder("ip", r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
           lambda text: (m.span() for m in IP.finditer(text)
                         if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")))),
    Finder("card", r"[0-9](?:[\x20-]?[0-9]){15}", find_cards),
    Finder("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
           lambda text: (m.span() for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15)),
]


def base_spans(found: dict[str, list[tuple[int, int]]]) -> list[Span]:
    """Spans of the fixed patterns by kind in the order of ``KINDS``, then by start."""
    return [(kind, s, e) for kind in KINDS for s, e in found.get(kind, ())]


def contexts(text: str, start: int, end: int) -> list[str]:
    """Lexical patterns of a place: the two words before it, and one word on either side."""
    before = CONTEXT.findall(text[max(0, start - 60):start].lower())[-2:]
    after = CONTEXT.findall(text[end:end + 40].lower())[:1]
    out = [f"{' '.join(before)} _"] if len(before) == 2 else []
    return out + ([f"{before[-1]} _ {after[0]}"] if before and after else [])


def instance_name(text: str) -> int:
    """A 64-bit hash of the whole identifier, in whatever case it is written."""
    return int.from_bytes(hashlib.blake2b(text.strip(EDGE).lower().encode(), digest_size=8).digest(), "big", signed=True)


def places(text: str, base: list[Span]) -> list[tuple[int, int, int, list[str], bool]]:
    """Candidate places of a text: start, end, instance, patterns, and whether it is a seed."""
    out = [(s, e, instance_name(text[s:e]), contexts(text, s, e), True) for _, s, e in base]
    for m in CANDIDATE.finditer(text):
        core = m[0].strip(EDGE)
        start = m.start() + m[0].find(core) if core else m.start()
        if core and not overlaps(start, start + len(core), base):
            out.append((start, start + len(core), instance_name(core), contexts(text, start, start + len(core)), False))
    return out


def learn_instances(edges: DataFrame, rounds: int, min_support: int, min_score: float) -> DataFrame:
    """Instances that the patterns around them show to be personal data, seeds left out.

    ``edges`` has instance, pattern and seed (boolean), in any number of repeats. Every round
    scores all patterns anew: the share of a pattern's different instances that are known,
    damped by one unknown. Patterns with ``min_score`` and ``min_support`` known instances make
    their other instances known too, and these count as support for further patterns in the
    next round. The search ends after ``rounds`` or when a round learns nothing.
    """
    graph = materialize(edges.groupBy("instance", "pattern").agg(F.max("seed").alias("seed")).withColumn("known", F.col("seed")))
    for _ in range(rounds):
        patterns = graph.groupBy("pattern").agg(F.count_if("known").alias("support"), F.count("*").alias("n"))
        trusted = patterns.where((F.col("support") >= min_support) & (F.col("support") < F.col("n"))
                                 & (F.col("support") / (F.col("n") + 1) >= min_score)).select("pattern")
        new = materialize(graph.where(~F.col("known")).join(trusted, "pattern").select("instance").distinct())
        if new.isEmpty():
            break
        graph = materialize(graph.join(new.withColumn("new", F.lit(True)), "instance", "left").select(
            "instance", "pattern", "seed", (F.col("known") | F.coalesce("new", F.lit(False))).alias("known")))
    return graph.groupBy("instance").agg(F.max("seed").alias("seed"), F.max("known").alias("known")).where(
        "known AND NOT seed").select("instance")


def find_personal_data(
    docs: DataFrame, rounds: int = 6, min_support: int = 3, min_score: float = 0.7,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Personal data of every text: one row per input row, in no order.

    Returns the id, n_email, n_ip, n_card, n_phone, base_sha256 (of the fixed patterns'
    spans) and spans (all, with ``learned`` for identifiers found through their contexts).
    NULL and empty texts hold none; repeated rows are each answered; an empty table gives no
    rows; further columns are ignored.
    """
    place = "struct<start:int,end:int,instance:long,patterns:array<string>,seed:boolean>"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            base = [base_spans(x) for x in find_all(texts, FINDERS)]
            found: list[list] = [[] for _ in base]
            for i in pc.indices_nonzero(pc.fill_null(pc.match_substring_regex(texts, "[0-9@_]"), False)).to_pylist():
                found[i] = [dict(zip(("start", "end", "instance", "patterns", "seed"), x))
                            for x in places(texts[i].as_py(), base[i])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([sum(s[0] == k for s in x) for x in base], pa.int64()) for k in KINDS),
                 pa.array([digest(x) for x in base]), pa.array([join(x) for x in base]), pa.array(found, place_type)],
                ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "base", "places"])

    place_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("instance", pa.int64()),
                                     ("patterns", pa.list_(pa.string())), ("seed", pa.bool_())]))
    scanned = materialize(docs.select(id_column, text_column).mapInArrow(
        scan, f"doc_id {docs.schema[id_column].dataType.simpleString()}, n_email long, n_ip long, n_card long, "
              f"n_phone long, base_sha256 string, base string, places array<{place}>")
        .withColumn("row", F.monotonically_increasing_id()))
    every = scanned.select("row", F.explode("places").alias("place")).select("row", "place.*")
    learned = learn_instances(
        every.select("instance", F.explode("patterns").alias("pattern"), "seed"), rounds, min_support, min_score)
    new = (every.where(~F.col("seed")).join(learned, "instance")
           .groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("new")))
    extra = F.transform("new", lambda x: F.concat(F.lit("learned:"), x["start"], F.lit(":"), x["end"]))
    parts = F.concat(F.when(F.col("base") != "", F.array("base")).otherwise(F.array()), F.coalesce(extra, F.array()))
    return scanned.join(new, "row", "left").select(
        F.col("doc_id").alias(id_column), *(f"n_{k}" for k in KINDS), "base_sha256", F.array_join(parts, ",").alias("spans"))
