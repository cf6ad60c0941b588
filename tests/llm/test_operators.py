"""The text operators on small made-up rows, against brute force, with odd rows and empty tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from martlake.llm import (
    decontaminate, lattice, neardup, packing, passages, pii, quality, scoring, secrets, substrings,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, row string, path string"
RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


def made_up_rows() -> list[tuple]:
    """Invented texts: copies, near copies, a shared passage, periodic and odd ones."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefghé", k=draw.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 300))) for _ in range(40)]
    shared = " ".join(draw.choices(words, k=70))
    texts += texts[:5] + [f"{texts[i]} {shared}\n{texts[i + 1]}" for i in range(8)]
    long = texts[7].split() * 3
    texts += [" ".join(long[:200] + ["x"] + long[200:]), " ".join(long), "ab " * 300, "ab " * 301, "", None, "one", "one"]
    rows = [(i, t, "en", f"s{i % 3}", 0, 5, "r", None) for i, t in enumerate(texts)]
    return rows + [rows[3], (None, texts[9], None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("hot_runs", [50_000, 1])
def test_repeated_passages(docs, hot_runs):
    rows = [(r[0], words_of(r[1])) for r in made_up_rows()]
    order = [2**63 if i is None else i for i, _ in rows]
    first = {}
    for i, w in zip(order, (w for _, w in rows)):
        for k in range(len(w) - 49):
            key = tuple(w[k:k + 50])
            first[key] = min(i, first.get(key, i))
    want = Counter()
    for (i, w), at in zip(rows, order):
        gone = {x for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < at for x in range(k, k + 50)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        want[i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept] += 1
    assert Counter(map(tuple, passages.drop_repeated_passages(docs, hot_runs=hot_runs).collect())) == want


@pytest.mark.parametrize("hot_runs", [50_000, 1])
def test_repeated_substrings(docs, hot_runs):
    rows = [(r[0], (r[1] or "").encode()) for r in made_up_rows()]
    counts = Counter(t[k:k + 200] for _, t in rows for k in range(len(t) - 199))
    want = Counter()
    for i, t in rows:
        gone = bytearray(len(t))
        for k in range(len(t) - 199):
            if counts[t[k:k + 200]] > 1:
                gone[k:k + 200] = b"\1" * 200
        kept = bytes(x for x, y in zip(t, gone) if not y)
        want[i, len(t), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest(), kept] += 1
    got = substrings.drop_repeated_substrings(docs, hot_runs=hot_runs).collect()
    assert Counter((*r[:5], bytes(r[5])) for r in got) == want


def test_near_duplicates(docs):
    sets = []
    for r in made_up_rows():
        w = words_of(r[1])
        sets.append((r[0], {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()))
    group = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min((i for (i, _), h in zip(sets, group) if h == g and i is not None), default=None) for g in group}
    want = Counter((i, len(x), least[g]) for (i, x), g in zip(sets, group))
    got = neardup.near_duplicates(docs).collect()
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got) == want


def test_versions_in_a_chain_stay_in_one_group(spark):
    # Six edited versions in one bucket; only (3, 5), (0, 3) and (1, 5) are alike.
    root = np.arange(6)
    for a, b in ((3, 5), (0, 3), (1, 5)):
        neardup.join_roots(root, np.array([a]), np.array([b]))
    assert root.tolist() == [0, 0, 2, 0, 4, 0]
    draw = np.random.default_rng(2)
    for _ in range(50):
        root, group = np.arange(30), list(range(30))
        for _ in range(4):
            a, b = draw.integers(0, 30, (2, 5))
            neardup.join_roots(root, a, b)
            for x, y in zip(a, b):
                group = [group[x] if g == group[y] else g for g in group]
        assert root.tolist() == [group.index(g) for g in group]


def test_near_vectors(spark):
    draw = np.random.default_rng(5)
    base = draw.standard_normal((40, 16))
    rows = [(i, (base[i % 40] + (i >= 40) * 0.09 * draw.standard_normal(16)).tolist(), i % 40 % 2) for i in range(120)]
    odd = [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, rows[0][1], None), (204, rows[0][1], 0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows + odd[4:]}
    label = {i: x for i, _, x in rows + odd[4:]}
    want = {i: sum(i != j and label[i] == label[j] and unit[i] @ unit[j] >= 0.93 for j in unit) for i in unit}
    got = {r["vec_id"]: r for r in lattice.near_vectors(df).collect()}
    assert {i: r["n_links"] for i, r in got.items()} == want | dict.fromkeys((200, 201, 202, 203), 0)
    assert got[204]["component_id"] == 0 and not got[204]["kept"] and got[203]["kept"]


@pytest.mark.skipif(not os.path.exists(RANKS), reason="TOKENIZER_DIR has no rank file")
def test_packing_keeps_every_token_in_place(docs):
    pieces = packing.pack_documents(docs, RANKS, max_tokens=256).collect()
    assert sum(p["piece"] == 0 for p in pieces) == len(made_up_rows())
    places = Counter()
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == places[p["sequence_id"]]
        places[p["sequence_id"]] += p["length"]
    assert max(places.values()) <= 256
    assert len(places) <= sum(places.values()) / 256 * 1.1 + 1


@pytest.mark.skipif(not os.path.exists(RANKS), reason="TOKENIZER_DIR has no rank file")
def test_packed_pieces_hold_the_ids_of_the_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(RANKS.replace("tiktoken", "json"))
    texts = [t for _, t, *_ in made_up_rows()] + ["<|endoftext|>", "a <|endoftext|>b  c", "odd\n \u2003 spaces", "very long " * 40_000]
    pieces = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), RANKS).collect()
    want = {}
    for i, text in enumerate(texts):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], np.uint32)
        first = (len(ids) - 1) % 2048 + 1
        for piece, start in enumerate([0, *range(first, len(ids), 2048)]):
            end = first if piece == 0 else start + 2048
            want[i, piece] = start, end - start, zlib.crc32(ids[start:end].tobytes())
    assert {(p["doc_id"], p["piece"]): (p["start"], p["length"], p["ids_crc32"]) for p in pieces} == want


def test_scores_prefer_seen_texts(docs):
    texts = docs.select("doc_id", "text")
    rows = scoring.score_texts(texts, texts.where("doc_id < 30")).collect()
    assert len(rows) == len(made_up_rows()) and all(r["score"] < 0 for r in rows)
    seen = [r for r in rows if r["doc_id"] is not None and r["doc_id"] < 30]
    assert sum(r["score"] for r in seen) > sum(r["base_score"] for r in seen)
    assert all(r["n_known"] == r["n_tokens"] for r in seen)


def test_scores_are_those_of_exact_counts_in_portions_of_any_size(docs):
    texts = docs.select("doc_id", "text")
    rows = [[*words_of(r[1] and re.sub("[A-Z]", lambda m: m[0].lower(), r[1])), None] for r in made_up_rows()]
    words = Counter(w for r in rows for w in r)
    pairs = Counter(p for r in rows for p in zip([None, *r], r))
    variety = Counter(h for h, _ in pairs)
    places = sum(words.values()) + 0.5 * (len(words) + 1)
    want = {r[0]: sum(np.log10((pairs[h, w] + variety[h] * (words[w] + 0.5) / places) / (words[h] + variety[h]))
                      for h, w in zip([None, *t], t)) / len(t) for r, t in zip(made_up_rows(), rows)}
    whole, cut = ({r["doc_id"]: (r["score"] / r["n_tokens"], r["base_score"], r["n_known"]) for r in found.collect()}
                  for found in (scoring.score_texts(texts, texts), scoring.score_texts(texts, texts, 8_000)))
    assert whole.keys() == cut.keys() == want.keys() and all(np.allclose(whole[k], cut[k]) for k in whole)
    # Counts of a level differ by at most a quarter.
    assert max(abs(cut[k][0] - want[k]) for k in want) < np.log10(1.25)


def test_leaks_with_edits_are_found(spark):
    item = " ".join(f"word{i} of the item" for i in range(12))
    texts = [(1, f"Before.\n{item.upper()} after"), (2, "x " + item.replace("word5", "wor5").replace("word9", "ward9")),
             (3, item[:80]), (4, None), (5, "")]
    found = decontaminate.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"),
                                     spark.createDataFrame([(7, item), (8, None), (9, "tiny")], "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"], r["edits"]) for r in found.collect()) == [(1, 7, 0), (2, 7, 2)]


def test_secrets_are_masked(spark):
    # Invented credentials.
    texts = [(1, 'say token = "abcdef123456" now', 0, "s"), (2, "AKIA" + "Q7" * 8, 0, "s"), (3, None, None, None), (4, "plain words", 0, "s")]
    df = spark.createDataFrame(texts, "doc_id long, text string, n_chars long, spans string")
    got = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(df).collect()}
    assert "abcdef123456" not in got[1] and "AKIA" not in got[2] and got[3] is None and got[4] == "plain words"


def test_personal_data_patterns_and_learned_identifiers(spark):
    # Invented people: the words around known addresses also stand around an identifier of another form.
    texts = [(i, f"please write to user{i}@mail.example.com today") for i in range(12)]
    texts += [(20, "please write to member-4711 today"), (21, None), (22, "pay 4111 1111 1111 1111 or 10.0.0.300")]
    got = {r["doc_id"]: r for r in pii.find_personal_data(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert got[0]["spans"] == "email:16:38" and got[20]["spans"] == "learned:16:27"
    assert (got[22]["n_card"], got[22]["n_ip"], got[21]["spans"]) == (1, 0, "")


def test_personal_data_shares_contexts_only_with_learned_identifiers(spark):
    # Invented people: members 0-7 stand where addresses do, member 9999 only where other members do.
    texts = [f"please write to user{i}@mail.example.com today" for i in range(30)]
    texts += [f"please write to m_{i} today" for i in range(8)] + [f"the card of m_{i} has expired" for i in range(8)]
    texts += ["the card of m_9999 has expired", "about 17 people came", "about 18 people came"]
    got = pii.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    spans = {r["doc_id"]: r["spans"] for r in got}
    assert spans[46] == "learned:12:18" and spans[38] == "learned:12:15" and spans[47] == spans[48] == ""


def test_quality_on_held_out_labels(spark):
    draw = random.Random(1)
    good = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(200)]
    rows = []
    for i in range(600):
        words = draw.choices(good, k=40)
        rows.append((i, " ".join(w.upper() + "!!" for w in words) if i % 3 == 0 else " ".join(words), f"s{i % 5}", None))
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0), 0) for i in range(300)], "doc_id long, quality int, toxic int")
    got = quality.judge(df, labels).where("doc_id >= 300").collect()
    assert sum(r["kept"] == (r["doc_id"] % 3 != 0) for r in got) >= 0.98 * len(got)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    for made in (passages.drop_repeated_passages(none), substrings.drop_repeated_substrings(none), neardup.near_duplicates(none),
                 scoring.score_texts(none, none), decontaminate.find_leaks(none, items), secrets.find_secrets(none),
                 pii.find_personal_data(none), quality.judge(none, labels), lattice.near_vectors(vectors)):
        assert made.count() == 0
    assert secrets.mask_secrets(none).count() == 0
    assert decontaminate.find_leaks(docs, items).count() == 0
    assert quality.judge(docs, labels).where("not kept").count() == 0
