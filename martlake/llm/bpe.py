"""Byte-pair encoding of whole texts, and back.

Texts are cut into words as the vocabulary prescribes, and each distinct word is encoded once,
in a trie. Sorted words visit the trie's nodes depth first, so only the current branch is held.
A node's state is the last token of the encoding of its prefix. It follows from the states above
it: of the tokens that end at the node, exactly one may follow the last token of the prefix
before it. A word's tokens are read by walking back from its end; a state is worked out when
first needed and kept while its branch is, so a prefix that many words share is encoded once.
"""

from __future__ import annotations

import gc
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from martlake.llm.blocks import row_slices

# How byte-level vocabularies of this family cut texts into words.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# A single space between visible characters always begins a word.
BREAK = regex.compile(r"(?<=\S) (?=\S)")
OTHER_SPACES = [chr(c) for c in range(0x3001) if chr(c).isspace() and chr(c) not in " \n"]
SLICE_CHARACTERS = 1 << 20
KNOWN_WORDS = 400_000
KNOWN_LENGTH = 32
KNOWN_PAIRS = 200_000
NEVER = 1 << 40
STEP = 100


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself where printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {chr(b if b in printable else next(others)): b for b in range(256)}


class Spelling(dict):
    """The bytes of every token id; unknown ids have none."""

    def __missing__(self, token_id: int) -> bytes:
        return b""


class Vocabulary:
    """Tokens and merges of a byte-level BPE vocabulary in the JSON format of ``tokenizers``.

    Inside, tokens are numbered by age: 256 bytes, then one per merge. ``id_bytes`` has
    the vocabulary's own number of each, as four bytes.
    """

    def __init__(self, text: str):
        file = json.loads(text)
        model, letters = file["model"], byte_letters()
        if file["normalizer"] or file["pre_tokenizer"] != file["pre_tokenizer"] | {"type": "ByteLevel", "add_prefix_space": False}:
            raise ValueError("only byte-level vocabularies without normalisation are supported")
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in file["added_tokens"]):
            raise ValueError("added tokens must match exactly")
        number = dict(letters)
        self.merged: dict[tuple[int, int], int] = {}
        for merge in model["merges"]:
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            if left + right in number:
                raise ValueError(f"two merges make {left + right!r}")
            self.merged[number[left], number[right]] = number[left + right] = len(number)
        spelled = [bytes(letters[c] for c in token) for token in number]
        ids = [model["vocab"][token] for token in number]
        self.id_bytes = [i.to_bytes(4, "little") for i in ids]
        self.tokens = dict(zip(spelled, range(len(spelled))))
        self.lengths = [len(s) for s in spelled]
        # Tokens along the right and the left edge of each token, oldest first.
        self.right_edge: list[tuple[int, ...]] = [(b,) for b in range(256)]
        self.left_edge = list(self.right_edge)
        for (left, right), made in self.merged.items():
            self.right_edge.append((*self.right_edge[right], made))
            self.left_edge.append((*self.left_edge[left], made))
        # No token that ends with these three bytes is longer.
        self.longest: dict[bytes, int] = {}
        for s in spelled:
            if len(s) > 2:
                self.longest[s[-3:]] = max(len(s), self.longest.get(s[-3:], 3))
        self.spelling = Spelling(zip(ids, spelled))
        self.spelling.update((i, t.encode()) for t, i in self.special.items())

    def fits(self, left: int, right: int) -> bool:
        """Whether two tokens stay apart when their bytes are encoded together.

        Merges happen by age, so the tokens that meet at the border grow along their edges. They
        would join if a merge of two that meet is older than the next step of either; of equally
        old merges, the one further left comes first.
        """
        lefts, rights = iter(self.right_edge[left]), iter(self.left_edge[right])
        a, b = next(lefts), next(rights)
        next_a, next_b = next(lefts, NEVER), next(rights, NEVER)
        while True:
            joined = self.merged.get((a, b), NEVER)
            if joined < next_a and joined <= next_b and joined != NEVER:
                return False
            if next_a == next_b == NEVER:
                return True
            if next_a <= next_b:
                a, next_a = next_a, next(lefts, NEVER)
            else:
                b, next_b = next_b, next(rights, NEVER)

    def encode_words(self, words: Iterable[bytes], pairs: dict[int, bool] | None = None) -> Iterator[list[int]]:
        """Tokens of every word; ``words`` are distinct and sorted, so they walk the trie depth first.

        ``pairs`` remembers which tokens fit together, for further calls.
        """
        pairs = {} if pairs is None else pairs
        token_of, known_pair, lengths, longest = self.tokens.get, pairs.get, self.lengths, self.longest.get
        last: list[int] = []  # the last token of each prefix on the current branch, or -1 while nobody asked
        branch = b""

        def state(end: int) -> int:
            """The last token of the branch's first ``end`` bytes."""
            for start in range(max(0, end - longest(branch[end - 3:end], 2)) if end > 2 else 0, end):
                token = token_of(branch[start:end])
                if token is None:
                    continue
                if start:
                    before = last[start - 1]
                    if before < 0:
                        before = state(start)
                    pair = before << 32 | token
                    apart = known_pair(pair)
                    if apart is None:
                        apart = pairs[pair] = self.fits(before, token)
                    if not apart:
                        continue
                last[end - 1] = token
                return token
            raise ValueError("the vocabulary lacks single bytes")

        for word in words:
            shared = 0
            for x, y in zip(branch, word):
                if x != y:
                    break
                shared += 1
            branch = word
            last[shared:] = [-1] * (len(word) - shared)
            for end in range(STEP, len(word), STEP):  # so that no question leads far back
                if last[end - 1] < 0:
                    state(end)
            found, end = [], len(word)
            while end:
                token = last[end - 1]
                if token < 0:
                    token = state(end)
                found.append(token)
                end -= lengths[token]
            yield found[::-1]


class Encoder:
    """Encodes texts and remembers a bounded number of short words between them."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._known: dict[str, bytes] = {}
        self._pairs: dict[int, bool] = {}
        self._specials = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") \
            if vocabulary.special else None

    def _slices(self, text: str) -> Iterator[str]:
        """The text in slices that no word crosses; a slice is long only if it has no place to cut."""
        start = 0
        while len(text) - start > SLICE_CHARACTERS and (cut := BREAK.search(text, start + SLICE_CHARACTERS)):
            yield text[start:cut.start()]
            start = cut.start()
        yield text[start:]

    @staticmethod
    def _cut(text: str) -> list[str]:
        """The text in chunks that no word crosses: at its single spaces, if it has no wider gaps."""
        if "  " in text or " \n" in text or "\n " in text or any(space in text for space in OTHER_SPACES):
            return WORDS.findall(text)
        first, *rest = text.split(" ")
        return [first, *[" " + chunk for chunk in rest]]

    def _spell(self, slices: list[str]) -> list[bytes]:
        known, letters = self._known, self._vocabulary.id_bytes
        chunks = [self._cut(s) for s in slices]
        distinct = set().union(*chunks)
        missing = distinct.difference(known)
        mixed = {chunk: WORDS.findall(chunk) for chunk in missing if not (chunk[1:].isalpha() and chunk.isascii() and
                                                                          (chunk[0] == " " or chunk[0].isalpha()))}
        new = sorted((missing - mixed.keys()).union(*mixed.values()).difference(known))
        for word, tokens in zip(new, self._vocabulary.encode_words((w.encode() for w in new), self._pairs)):
            known[word] = b"".join([letters[t] for t in tokens])
        for chunk, parts in mixed.items():
            known[chunk] = b"".join([known[w] for w in parts])
        spelled = [b"".join(map(known.__getitem__, found)) for found in chunks]
        if len(known) > KNOWN_WORDS:  # common words are among the latest
            self._known = known = {w: known[w] for w in distinct}
        for word in missing.union(new) & known.keys():
            if len(word) > KNOWN_LENGTH:
                del known[word]
        if len(self._pairs) > KNOWN_PAIRS:
            self._pairs.clear()
        return spelled

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text as little-endian unsigned 32-bit integers."""
        out: list[list[bytes]] = [[] for _ in texts]
        waiting, held = [], 0
        # No cycles are made here, and searching the large tables for some takes a third of the time.
        collecting = gc.isenabled()
        gc.disable()

        def flush() -> None:
            for (row, at, _), ids in zip(waiting, self._spell([w[2] for w in waiting])):
                out[row][at] = ids
            waiting.clear()

        for row, text in enumerate(texts):
            for i, part in enumerate(self._specials.split(text) if self._specials else [text]):
                if i % 2:
                    out[row].append(np.uint32(self._vocabulary.special[part]).tobytes())
                    continue
                for piece in self._slices(part):
                    waiting.append((row, len(out[row]), piece))
                    out[row].append(b"")
                    held += len(piece)
                    if held > SLICE_CHARACTERS:
                        flush()
                        held = 0
        flush()
        if collecting:
            gc.enable()
        return [b"".join(parts) for parts in out]


def encode_texts(docs: DataFrame, vocabulary_path: str, text_column: str = "text", ids_column: str = "ids") -> DataFrame:
    """The table with its texts replaced by ``ids_column``, an array of token ids.

    ``vocabulary_path`` is a JSON file of a byte-level BPE vocabulary, read once on the driver.
    Its special tokens are recognised in texts. NULL and empty texts have no tokens; repeated
    rows are encoded each; texts of any length are taken in slices; an empty table stays empty.
    Other columns are kept, and one named ``ids_column`` is replaced.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(file.read()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value)
        for rows in row_slices(batches, 0):
            spelled = encoder.encode([t or "" for t in rows.column(0).to_pylist()])
            ends = np.cumsum([0, *(len(s) // 4 for s in spelled)])
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(spelled), np.int32)))
            yield pa.RecordBatch.from_arrays([ids, *rows.columns[1:]], [ids_column, *rows.schema.names[1:]])

    rest = [f for f in docs.schema if f.name not in (text_column, ids_column)]
    return docs.select(text_column, *(f.name for f in rest)).mapInArrow(
        encode, StructType([StructField(ids_column, ArrayType(IntegerType())), *rest]))


def decode_ids(rows: DataFrame, vocabulary_path: str, ids_column: str = "ids", text_column: str = "text") -> DataFrame:
    """The table with its token ids replaced by ``text_column``, the text they stand for.

    Special tokens are spelled out, ids outside the vocabulary are skipped, and bytes that are
    no valid text become replacement characters. NULL arrays give NULL, empty ones empty texts.
    Other columns are kept, and one named ``text_column`` is replaced.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        spelling = rows.sparkSession.sparkContext.broadcast(Vocabulary(file.read()).spelling)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spell = spelling.value.__getitem__
        for batch in batches:
            texts = [None if not ids.is_valid else b"".join(map(spell, ids.values.to_numpy().tolist()))
                     .decode("utf-8", "replace") for ids in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()), *batch.columns[1:]], [text_column, *batch.schema.names[1:]])

    rest = [f for f in rows.schema if f.name not in (text_column, ids_column)]
    return rows.select(ids_column, *(f.name for f in rest)).mapInArrow(
        decode, StructType([StructField(text_column, StringType()), *rest]))
