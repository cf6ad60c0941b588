"""Byte-pair encoding against the tokenizers library and back, on invented and odd texts."""

from __future__ import annotations

import os
import random

import pytest

from martlake.llm import bpe

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR has no vocabulary")


def odd_texts() -> list[str | None]:
    draw = random.Random(7)
    letters = "aaab -_.'s\n\t1é漢🙂́\x85\xa0\x1c  "
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 80))) for _ in range(500)]
    return texts + [None, "", "<|endoftext|>", "x<|endoftext|> <|endoftext|>y<|endo", "same words", "same words",
                    "a" * 5000 + "é" * 3000 + " " * 3000, "many words of one long text, " * 50_000]


def test_texts_match_the_library_and_come_back(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(PATH)
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids int, last string")
    encoded = bpe.encode_texts(docs.repartition(3), PATH)
    assert {r["doc_id"]: r["ids"] for r in encoded.collect()} == {
        i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    decoded = bpe.decode_ids(encoded, PATH)
    assert decoded.columns == ["text", "doc_id", "last"]
    assert {r["doc_id"]: r["text"] for r in decoded.collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert bpe.decode_ids(bpe.encode_texts(docs.limit(0), PATH), PATH).count() == 0


def test_any_ids_decode_like_the_library(spark):
    from tokenizers import Tokenizer

    library, draw = Tokenizer.from_file(PATH), random.Random(2)
    rows = [(i, draw.choices(range(50_300), k=20)) for i in range(300)]
    decoded = bpe.decode_ids(spark.createDataFrame([*rows, (999, None)], "n long, ids array<int>"), PATH)
    assert {r["n"]: r["text"] for r in decoded.collect()} == {
        i: library.decode(ids, skip_special_tokens=False) for i, ids in rows} | {999: None}


def test_every_space_of_the_pattern_is_known():
    spaces = {chr(c) for c in range(0x110000) if bpe.regex.match(r"\s", chr(c))}
    assert spaces <= {" ", "\n", *bpe.OTHER_SPACES}


def test_shared_prefixes_are_encoded_once():
    with open(PATH, encoding="utf-8") as file:
        vocabulary = bpe.Vocabulary(file.read())

    class Counted(dict):
        asked = 0

        def get(self, *key):
            self.asked += 1
            return super().get(*key)

    stem = b"qzxvjk" * 20
    words = [stem + bytes([c]) for c in range(97, 123)]
    vocabulary.tokens = once = Counted(vocabulary.tokens)
    list(vocabulary.encode_words(words[:1]))
    vocabulary.tokens = all_words = Counted(once)
    list(vocabulary.encode_words(words))
    assert all_words.asked < 2 * once.asked


def test_small_caches_and_slices_change_nothing(monkeypatch):
    with open(PATH, encoding="utf-8") as file:
        vocabulary = bpe.Vocabulary(file.read())
    texts = [t or "" for t in odd_texts()[:-1]]
    want = bpe.Encoder(vocabulary).encode(texts)
    monkeypatch.setattr(bpe, "SLICE_CHARACTERS", 20)
    monkeypatch.setattr(bpe, "KNOWN_WORDS", 5)
    monkeypatch.setattr(bpe, "KNOWN_PAIRS", 5)
    assert bpe.Encoder(vocabulary).encode(texts) == want
