"""Finding credentials in text with a linear-chain conditional random field.

Fixed patterns find the common forms (assignments, access keys, long hexadecimal strings).
They also label the training tokens of a conditional random field, which tags every token
as the beginning of a secret, inside one or outside, from the token's shape, its neighbours
and facts about the whole file; Viterbi decoding gives the best tag sequence. Scores are
looked up once per distinct word. Where they leave no doubt that a word is outside, the text
falls apart into short runs that are decoded on their own with the same result.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.blocks import row_slices
from martlake.llm.spans import Finder, Span, digest, find_all, join, overlaps

KINDS = ("assign", "access", "hex")
OUTSIDE, BEGIN, INSIDE = range(3)

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KEYWORD = re.compile(r"password|passwd|secret|token|api_?key", re.I | re.A)

FINDERS = [
    Finder("assign", r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]""",
           lambda text: (m.span() for m in ASSIGN.finditer(text) if len(m[2]) >= 6)),
    Finder("access", r"AKIA[A-Z0-9]{16}", lambda text: (m.span() for m in ACCESS.finditer(text))),
    Finder("hex", r"[0-9a-f]{24}", lambda text: (m.span() for m in HEX.finditer(text))),
]

WORD = re.compile(r"[^\x20\x09-\x0D]+")
QUOTES = "\"'`.,;:!?()[]{}<>"
FOLDS = [(re.compile(p), to) for p, to in (
    (r"[a-z\x80-\U0010FFFF]+", "a"), (r"[A-Z]+", "A"), (r"[0-9]+", "9"), (r"[^aA9]+", "#"))]
NEAR = 3  # so many words after a keyword count as near it; texts lie as far apart in a row of words
PIECE = 12
TRAIN_STEPS, TRAIN_RATE, PENALTY = 60, 0.5, 1e-3


def base_spans(found: dict[str, list[tuple[int, int]]]) -> list[Span]:
    """Spans of the fixed patterns by start, then in the order of ``KINDS``."""
    return sorted(((kind, s, e) for kind in KINDS for s, e in found.get(kind, ())),
                  key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


@lru_cache(4096)
def _plain_features(size: int) -> tuple[str, ...]:
    return "bias", f"size={size}", "kinds=a"


def word_features(word: str) -> tuple[str, ...]:
    """What the form of a word tells: its length, kinds of characters, and how often these change."""
    if word.isalpha() and word.islower() and not KEYWORD.search(word):
        return _plain_features(len(word).bit_length())
    core = word.strip(QUOTES)
    folded = core
    for pattern, to in FOLDS:
        folded = pattern.sub(to, folded)
    out = ["bias", f"size={len(core).bit_length()}", f"kinds={''.join(sorted(set(folded)))}"]
    out += [f"changes>={n}" for n in (2, 4, 7, 12) if len(folded) > n]
    if len(folded) <= 4:
        out.append(f"shape={folded}")
    if len(set(core)) >= 9:
        out.append("varied")
    if KEYWORD.search(word):
        out.append("keyword")
    return tuple(out)


class WordRow:
    """The words of several texts in one row, with gaps between the texts.

    ``codes`` gives each place's number in ``words`` (the distinct words; a gap is the empty
    word), ``near`` whether a keyword stands just before it, and ``facts`` the class of its
    text: how much of it is other than plain words, and its length.
    """

    def __init__(self, texts: list[str | None]):
        row, self.bounds = [""] * NEAR, []
        for text in texts:
            first = len(row)
            row += WORD.findall(text or "")
            self.bounds.append((first, len(row)))
            row += [""] * NEAR
        coded = pa.array(row, pa.string()).dictionary_encode()
        self.codes, self.words = coded.indices.to_numpy(), coded.dictionary.to_pylist()
        self.features = [word_features(w) for w in self.words]
        keyword = np.array(["keyword" in f for f in self.features])[self.codes]
        self.near = np.zeros(len(row), bool)
        for back in range(1, NEAR + 1):
            self.near[back:] |= keyword[:-back]
        self.facts = np.zeros(len(row), np.int64)
        other = np.concatenate([[0], np.cumsum(np.array(["kinds=a" not in f for f in self.features])[self.codes])])
        for first, last in self.bounds:
            if last > first:
                share = int(4 * (other[last] - other[first]) / (last - first + 1))
                self.facts[first:last] = 8 * share + min(7, (last - first).bit_length() // 2)

    def names(self, at: int) -> list[str]:
        """All features of the word at one place."""
        before, after = self.words[self.codes[at - 1]], self.words[self.codes[at + 1]]
        return [*self.features[self.codes[at]], f"before={before.lower()}", f"after={after.lower()}",
                f"near={self.near[at]}", f"file={self.facts[at]}"]


class TokenTagger:
    """A linear-chain conditional random field over three tags."""

    def __init__(self, names: dict[str, int], weights: np.ndarray, steps: np.ndarray):
        self.names, self.weights, self.steps = names, np.vstack([weights, np.zeros(3)]), steps

    def _table(self, features: list[str]) -> np.ndarray:
        return self.weights[[self.names.get(f, -1) for f in features]]

    def scores(self, row: WordRow) -> np.ndarray:
        """Score of every tag at every place; each distinct word is looked up once. Gaps are outside."""
        forms = {f: i for i, f in enumerate(dict.fromkeys(row.features))}
        own = np.array([self._table(list(f)).sum(0) for f in forms])[[forms[f] for f in row.features]]
        lowered = [w.lower() for w in row.words]
        before, after = (self._table([f"{side}={w}" for w in lowered]) for side in ("before", "after"))
        out = own[row.codes]
        out[1:] += before[row.codes[:-1]]
        out[:-1] += after[row.codes[1:]]
        out += self._table(["near=False", "near=True"])[row.near.astype(int)]
        out += self._table([f"file={i}" for i in range(40)])[row.facts]
        out[np.array([not w for w in row.words])[row.codes]] = [0, -1e9, -1e9]
        return out

    def open_places(self, scores: np.ndarray) -> np.ndarray:
        """Places that the best tag sequence may hold for part of a secret.

        Elsewhere, changing the tag to outside (and an inside tag that follows to begin) makes
        any sequence better, whatever stands around it. So only runs of open places need decoding.
        """
        s, held = self.steps, np.zeros(len(scores), bool)
        following = np.append(scores[1:, INSIDE] - scores[1:, BEGIN], 0)
        for tag in (BEGIN, INSIDE):
            enter = (s[:, tag] - s[:, OUTSIDE]).max()
            gain = scores[:, tag] - scores[:, OUTSIDE] + enter
            held |= gain + max(s[tag, b] - s[OUTSIDE, b] for b in (OUTSIDE, BEGIN)) >= 0
            held |= gain + following + s[tag, INSIDE] - s[OUTSIDE, BEGIN] + (s[INSIDE] - s[BEGIN]).max() >= 0
        return held

    def tag(self, row: WordRow) -> dict[int, int]:
        """Tags of all places that are not outside, in order."""
        scores, out = self.scores(row), {}
        places = np.flatnonzero(self.open_places(scores))
        for run in np.split(places, np.flatnonzero(np.diff(places) > 1) + 1) if len(places) else ():
            out |= {at: tag for at, tag in zip(run.tolist(), self.viterbi(scores[run])) if tag != OUTSIDE}
        return out

    def viterbi(self, scores: np.ndarray) -> list[int]:
        """The best tag sequence; a run starts and ends next to outside tokens."""
        best, back = scores[0] + self.steps[OUTSIDE], []
        for row in scores[1:]:
            paths = best[:, None] + self.steps
            back.append(paths.argmax(0))
            best = paths.max(0) + row
        tags = [int((best + self.steps[:, OUTSIDE]).argmax())]
        for pointers in reversed(back):
            tags.append(int(pointers[tags[-1]]))
        return tags[::-1]

    @classmethod
    def fit(cls, pieces: list[tuple[list[list[str]], list[int], float]]) -> TokenTagger:
        """Maximum likelihood by gradient steps over all pieces at once (forward-backward).

        A piece has the features and tags of its words, and the number of pieces it stands for.
        Features that occur only once are left out.
        """
        seen = Counter(f for x, _, _ in pieces for token in x for f in token)
        names = {f: i for i, f in enumerate(sorted(f for f, n in seen.items() if n > 1))}
        steps = np.array([[0.0, 0, -np.inf], [0, 0, 0], [0, 0, 0]])  # an inside token never follows an outside one
        allowed = np.isfinite(steps)
        weights = np.zeros((len(names) + 1, 3))
        if not any(any(y) for _, y, _ in pieces):  # nothing to learn from: all is outside
            return cls({"bias": 0}, np.array([[100.0, 0, 0]]), steps)
        n, length, width = len(pieces), max(len(y) for _, y, _ in pieces), max(len(t) for x, _, _ in pieces for t in x)
        index, gold = np.full((n, length, width), len(names)), np.zeros((n, length), int)
        real = np.zeros((n, length), bool)
        share = np.array([w for _, _, w in pieces])
        share /= share.sum()
        for i, (x, y, _) in enumerate(pieces):
            gold[i, :len(y)], real[i, :len(y)] = y, True
            for t, token in enumerate(x):
                index[i, t, :len(token)] = [names.get(f, len(names)) for f in token]
        target = np.eye(3)[gold] * real[..., None]
        squares, step_squares = np.full_like(weights, 1e-8), np.full((3, 3), 1e-8)
        pairs = np.zeros((3, 3))
        np.add.at(pairs, (gold[:, :-1][real[:, 1:]], gold[:, 1:][real[:, 1:]]), np.repeat(share, real[:, 1:].sum(1)))
        np.add.at(pairs, (np.zeros(n, int), gold[:, 0]), share)
        for _ in range(TRAIN_STEPS):
            emit = weights[index].sum(2)
            emit[~real] = [0, -np.inf, -np.inf]  # padding is outside
            forward, backward = np.zeros_like(emit), np.zeros_like(emit)
            forward[:, 0] = emit[:, 0] + steps[OUTSIDE]
            for t in range(1, length):
                forward[:, t] = emit[:, t] + np.logaddexp.reduce(forward[:, t - 1, :, None] + steps, axis=1)
            for t in range(length - 2, -1, -1):
                backward[:, t] = np.logaddexp.reduce(steps + (emit[:, t + 1] + backward[:, t + 1])[:, None], axis=2)
            total = np.logaddexp.reduce(forward[:, -1], axis=1)
            error = (np.exp(forward + backward - total[:, None, None]) * real[..., None] - target) * share[:, None, None]
            slope = np.stack([np.bincount(index.reshape(-1), np.repeat(error[..., k].reshape(-1), width), len(weights))
                              for k in range(3)], axis=1) + PENALTY * weights
            first = np.exp(emit[:, 0] + steps[OUTSIDE] + backward[:, 0] - total[:, None])
            expected = (share @ first) * np.eye(3)[0][:, None]
            for t in range(1, length):
                both = forward[:, t - 1, :, None] + steps + (emit[:, t] + backward[:, t])[:, None] - total[:, None, None]
                expected += np.einsum("n,nij->ij", share * real[:, t], np.exp(both))
            step_slope = np.where(allowed, expected - pairs + PENALTY * np.where(allowed, steps, 0), 0)
            squares += slope ** 2
            step_squares += step_slope ** 2
            weights -= TRAIN_RATE * slope / np.sqrt(squares)
            weights[-1] = 0
            steps -= TRAIN_RATE * step_slope / np.sqrt(step_squares)
        return cls(names, weights[:-1], steps)


def _labels(words: list[tuple[int, int]], base: list[Span]) -> list[int]:
    """Tags of a text's words by the fixed patterns: the word holding a secret's value begins one."""
    tags, ends = [OUTSIDE] * len(words), [end for _, end in words]
    for _, start, end in base:
        at = bisect_left(ends, end)
        if words[at][0] < end and start < ends[at]:
            tags[at] = BEGIN
    return tags


def training_pieces(text: str, base: list[Span], plain_pieces: int) -> Iterator[tuple[list[list[str]], list[int], float]]:
    """Pieces of ``PIECE`` words: all that hold a labelled secret, and ``plain_pieces`` others from all over the text."""
    row = WordRow([text])
    tags = _labels([m.span() for m in WORD.finditer(text)], base)
    first, last = row.bounds[0]
    places = range(0, last - first, PIECE)
    plain = [p for p in places if not any(tags[p:p + PIECE])]
    kept = [plain[i * len(plain) // plain_pieces] for i in range(plain_pieces)] if len(plain) > plain_pieces else plain
    for p in places:
        if any(tags[p:p + PIECE]) or p in kept:
            yield ([row.names(first + i) for i in range(p, min(p + PIECE, last - first))], tags[p:p + PIECE],
                   len(plain) / len(kept) if p in kept else 1.0)


def fit_tagger(docs: DataFrame, sample_texts: int, plain_pieces: int, text_column: str) -> TokenTagger:
    """Train on at most ``sample_texts`` different texts, chosen by a hash of the text."""
    texts = docs.select(F.xxhash64(text_column).alias("at"), F.col(text_column).alias("text")).where("text != ''")
    smallest = texts.groupBy("at").agg(F.lit(1).alias("one")).orderBy("at").limit(sample_texts).select("at")
    chosen = F.broadcast(smallest)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, 1):
            rows = [(at, *piece) for at, text, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                                            find_all(batch.column(1), FINDERS))
                    for piece in training_pieces(text, base_spans(found), plain_pieces)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(zip(*rows) if rows else ((), (), (), ()), types)],
                ["at", "features", "tags", "stands_for"])

    types = pa.int64(), pa.list_(pa.list_(pa.string())), pa.list_(pa.int32()), pa.float64()
    rows = (texts.join(chosen, "at").dropDuplicates(["at"])
            .mapInArrow(pieces, "at long, features array<array<string>>, tags array<int>, stands_for double").collect())
    return TokenTagger.fit([(r["features"], r["tags"], r["stands_for"]) for r in sorted(rows, key=lambda r: (r["at"], str(r)))])


def find_secrets(
    docs: DataFrame, sample_texts: int = 2000, plain_pieces: int = 4, id_column: str = "doc_id",
    text_column: str = "text", keep: tuple[str, ...] = (),
) -> DataFrame:
    """Secrets of every text: one row per input row, in no order.

    Returns the id, n_assign, n_access, n_hex, base_sha256 (of the fixed patterns' spans),
    spans (all, with ``tagged`` for those that only the random field found) and the columns
    in ``keep``. The tagger learns from at most ``sample_texts`` texts: from every
    labelled secret in them and from ``plain_pieces`` other pieces of each. NULL and empty texts
    hold none; repeated rows are each answered; an empty table gives no rows.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_tagger(docs, sample_texts, plain_pieces, text_column))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, 1):
            firsts, all_spans = all_secrets(batch.column(1), model.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([sum(s[0] == k for s in x) for x in firsts], pa.int64()) for k in KINDS),
                 pa.array([digest(x) for x in firsts]), pa.array([join(x) for x in all_spans]), *batch.columns[2:]], names)

    names = [id_column, "n_assign", "n_access", "n_hex", "base_sha256", "spans", *keep]
    chosen = docs.select(id_column, text_column, *keep)
    kept = "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return chosen.mapInArrow(
        scan, f"`{id_column}` {docs.schema[id_column].dataType.simpleString()}, n_assign long, n_access long, "
              f"n_hex long, base_sha256 string, spans string{kept}")


def all_secrets(texts: pa.Array, tagger: TokenTagger) -> tuple[list[list[Span]], list[list[Span]]]:
    """Per text, the fixed patterns' spans, and these with the random field's among them."""
    firsts = [base_spans(x) for x in find_all(texts, FINDERS)]
    found, row = list(firsts), WordRow(texts.to_pylist())
    tags = tagger.tag(row)
    starts = [first for first, _ in row.bounds]
    for i in sorted({bisect_right(starts, at) - 1 for at in tags}):
        words = [m.span() for m in WORD.finditer(texts[i].as_py())]
        found[i] = sorted(firsts[i] + tagged_spans(words, [tags.get(starts[i] + j, OUTSIDE) for j in range(len(words))], firsts[i]),
                          key=lambda x: (x[1], (*KINDS, "tagged").index(x[0])))
    return firsts, found


def tagged_spans(words: list[tuple[int, int]], tags: list[int], base: list[Span]) -> list[Span]:
    """Secrets that the random field finds beside the fixed patterns' spans."""
    open_from, out = 0, []
    for (start, end), tag, following in zip(words, tags, [*tags[1:], OUTSIDE]):
        if tag == BEGIN:
            open_from = start
        if tag != OUTSIDE and following != INSIDE and not overlaps(open_from, end, base):
            out.append(("tagged", open_from, end))
    return out


def mask_secrets(
    docs: DataFrame, mask: str = "[secret]", sample_texts: int = 2000, plain_pieces: int = 4, id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``docs`` with every secret in its texts replaced by ``mask``, and ``n_chars`` (if there) brought up to date.

    NULL and empty texts stay as they are; repeated rows are masked each; texts of any length are
    searched whole; an empty table stays empty; further columns of any name are kept.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_tagger(docs, sample_texts, plain_pieces, text_column))
    columns = docs.columns
    place = columns.index(text_column)

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, place):
            texts = batch.column(place).to_pylist()
            for i, spans in enumerate(all_secrets(batch.column(place), model.value)[1]):
                if spans:
                    parts, at = [], 0
                    for _, start, end in spans:
                        if start >= at:
                            parts += [texts[i][at:start], mask]
                        at = max(at, end)
                    texts[i] = "".join([*parts, texts[i][at:]])
            new = {text_column: pa.array(texts, pa.string())}
            if "n_chars" in columns:
                new["n_chars"] = pc.cast(pc.utf8_length(new[text_column]), batch.column(columns.index("n_chars")).type)
            yield pa.RecordBatch.from_arrays([new.get(c, batch.column(i)) for i, c in enumerate(columns)], columns)

    return docs.mapInArrow(cover, docs.schema)
