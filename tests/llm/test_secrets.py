"""The secret tagger against brute force, and on credentials that no fixed pattern knows."""

from __future__ import annotations

import itertools
import random
import string

import numpy as np

from martlake.llm import secrets


def made_up_texts() -> list[str]:
    """Invented prose; every third text assigns an invented credential."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefghé", k=draw.randint(2, 9))) for _ in range(300)]
    texts = []
    for i in range(300):
        text = draw.choices(words, k=60) + [f"{draw.choice(words).title()},", str(draw.randint(1, 99999)), f"{draw.choice(words)}."]
        draw.shuffle(text)
        if i % 3 == 0:
            value = "".join(draw.choices(string.ascii_letters + "-_./+", k=draw.randint(9, 20)))
            text[30:30] = [draw.choice(["password", "the secret", "token"]), draw.choice(["=", ":"]), value]
        texts.append(" ".join(text))
    return texts


def fitted(texts: list[str]) -> secrets.TokenTagger:
    pieces = []
    for text in texts:
        base = [("assign", *m.span()) for m in secrets.ASSIGN.finditer(text)]
        pieces += secrets.training_pieces(text, base, 4)
    return secrets.TokenTagger.fit(pieces)


def test_decoding_equals_brute_force():
    draw = np.random.default_rng(1)
    for _ in range(60):
        steps = draw.normal(size=(3, 3))
        steps[secrets.OUTSIDE, secrets.INSIDE] = -np.inf
        tagger = secrets.TokenTagger({}, np.zeros((0, 3)), steps)
        scores = draw.normal(size=(6, 3)) * 3
        scores[[0, -1]] = [0, -1e9, -1e9]
        best = max(itertools.product(range(3), repeat=6), key=lambda tags: sum(scores[i, t] for i, t in enumerate(tags))
                   + sum(steps[a, b] for a, b in zip((0, *tags), (*tags, 0))))
        assert tagger.viterbi(scores) == list(best)
        assert all(tagger.open_places(scores)[i] for i, t in enumerate(best) if t != secrets.OUTSIDE)


def test_scores_sum_the_named_features():
    texts = [*made_up_texts()[:40], "", None, "one", "token"]
    tagger, row = fitted(texts[:40]), secrets.WordRow(texts)
    scores = tagger.scores(row)
    for first, last in row.bounds:
        for at in range(first, last):
            want = sum(tagger.weights[tagger.names[f]] for f in row.names(at) if f in tagger.names)
            assert np.allclose(scores[at], want)


def test_password_of_letters_and_signs_in_running_text(spark):
    # Invented credentials: the last texts name theirs in a sentence, which no fixed pattern covers.
    texts = [*made_up_texts(), "abc dea the password is Kx#vPq!mTzW and gab edc", "abc dea fed gab", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in secrets.find_secrets(df).collect()}
    assert got[300]["spans"] == "tagged:24:35" and got[300]["n_assign"] == 0
    assert got[301]["spans"] == got[302]["spans"] == got[303]["spans"] == ""
    assert not any("tagged" in got[i]["spans"] for i in range(300))
