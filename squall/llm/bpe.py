"""Byte-pair encoding and decoding with a public tokenizer's vocabulary file.

The vocabulary must be of the kind that lower-cases text, splits it into words
by a pattern, spells each word in printable byte characters, marks the end of
the word and merges neighbouring symbols by rank. Within a word, candidate
merges wait in a priority queue while the symbols form a doubly linked list.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import unicodedata
from array import array
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from squall.llm.tables import add_columns, without
from squall.llm.words import PieceCache, Texts, Words


def byte_characters() -> list[str]:
    """A printable character for each byte: itself where it is printable in Latin-1, else one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


@lru_cache(maxsize=1)
def _new_characters() -> frozenset[str]:
    """Letters and numbers that only the newest Unicode versions have.

    The regex module is ahead of the tokenizers library, which still takes them for
    other characters, as does Python's own table.
    """
    everything = "".join(map(chr, [*range(0x80, 0xD800), *range(0xE000, 0x110000)]))
    return frozenset(c for c in regex.findall(r"[\p{L}\p{N}]", everything) if unicodedata.category(c) == "Cn")


class WordPattern:
    """A tokenizer's pattern with letters and numbers as the tokenizers library knows them."""

    def __init__(self, text: str):
        self.usual, self.new = regex.compile(text), _new_characters()
        for kind in (r"\p{L}", r"\p{N}"):
            text = text.replace(kind, f"[{kind}--[{''.join(sorted(self.new))}]]")
        self.exact_text = text

    def findall(self, text: str) -> list[str]:
        if text.isascii() or self.new.isdisjoint(text):
            return self.usual.findall(text)
        return regex.findall(self.exact_text, text, regex.V1)


class Vocabulary:
    """Merge ranks, token ids and splitting rules read from a tokenizer's JSON text."""

    def __init__(self, spec: str):
        data = json.loads(spec)
        model = data["model"]
        ids = model["vocab"]
        self.size = len(ids)
        self.pairs = [(ids[a], ids[b], ids[a + b]) for a, b in model["merges"]]
        self.ranks = {a * self.size + b: rank for rank, (a, b, _) in enumerate(self.pairs)}
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.word_pattern = WordPattern(data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        strings = {i: s for s, i in [*ids.items(), *self.special.items()]}
        self.strings = np.array([strings.get(i, "") for i in range(max(strings) + 1)], object)
        self.inner = [ids[c] for c in byte_characters()]
        self.final = [ids[c + model["end_of_word_suffix"]] for c in byte_characters()]
        self.pieces = PieceCache(self.encode_pieces, limit=200_000)
        self.words: dict[str, list[int]] = {}

    def merge(self, symbols: list[int]) -> list[int]:
        """Merge neighbours, lowest rank first and leftmost among equals, until no merge applies."""
        ranks, pairs, size, n = self.ranks, self.pairs, self.size, len(symbols)
        # A queue entry holds the rank above 32 bits of position, so that plain numbers order the queue.
        queue = [ranks[pair] << 32 | i for i, pair in enumerate([a * size + b for a, b in zip(symbols, symbols[1:])])
                 if pair in ranks]
        heapq.heapify(queue)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        while queue:
            entry = heapq.heappop(queue)
            i = entry & 0xFFFFFFFF
            j = after[i]
            left, right, merged = pairs[entry >> 32]
            if j >= n or symbols[i] != left or symbols[j] != right:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = merged, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                pair = merged * size + symbols[k]
                if pair in ranks:
                    heapq.heappush(queue, ranks[pair] << 32 | i)
            h = before[i]
            if h >= 0:
                pair = symbols[h] * size + merged
                if pair in ranks:
                    heapq.heappush(queue, ranks[pair] << 32 | h)
        return [s for s in symbols if s >= 0]

    def encode(self, text: str) -> list[int]:
        """Token ids of any text; the strings of special tokens stand for those tokens."""
        out: list[int] = []
        for part in self.special_pattern.split(text):
            if part in self.special:
                out.append(self.special[part])
                continue
            part = unicodedata.normalize("NFC", part)
            # str.lower treats a final capital sigma by its context; the vocabulary's rule goes letter by letter.
            part = "".join(map(str.lower, part)) if "Σ" in part else part.lower()
            for word in self.word_pattern.findall(part):
                out += self.words.get(word) or self.encode_word(word)
        return out

    def encode_word(self, word: str) -> list[int]:
        spelled = word.encode()
        ids = self.merge([*map(self.inner.__getitem__, spelled[:-1]), self.final[spelled[-1]]])
        if len(self.words) >= 200_000:
            self.words.clear()
        self.words[word] = ids
        return ids

    def encode_pieces(self, pieces: list[str]) -> Iterable[bytes]:
        return (array("i", self.encode(piece)).tobytes() for piece in pieces)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' vocabulary strings, word-end marks included, with a space between."""
        return " ".join(self.strings[ids].tolist())


@lru_cache(maxsize=2)
def _vocabulary(digest: str, shared) -> Vocabulary:
    return Vocabulary(shared.value)


def _loader(df: DataFrame, vocabulary_file: str):
    """A function that gives tasks the vocabulary; they get its text by broadcast (a few megabytes)."""
    with open(vocabulary_file, encoding="utf-8") as file:
        spec = file.read()
    digest, shared = hashlib.sha256(spec.encode()).hexdigest(), df.sparkSession.sparkContext.broadcast(spec)
    return lambda: _vocabulary(digest, shared)


def encode(df: DataFrame, vocabulary_file: str, text: str = "text", ids: str = "token_ids",
           decoded: str | None = None) -> DataFrame:
    """Add the array ``ids`` with the tokens of each whole text; a null or empty text has none.

    With ``decoded``, a column of that name gets the text that the tokens spell.
    """
    load = _loader(df, vocabulary_file)

    def compute(column: pa.Array) -> dict[str, object]:
        texts = Texts(column)
        words = Words(texts)
        pieces = load().pieces.lookup(texts, words.hash, words.start, words.end)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
        bounds = np.concatenate(([0], np.cumsum(sizes)))[words.first].astype(np.int32)
        flat = np.frombuffer(b"".join(pieces), np.int32)
        new: dict[str, object] = {ids: pa.ListArray.from_arrays(bounds, flat)}
        if decoded:
            new[decoded] = [load().decode(flat[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        return new

    return add_columns(df, text, f"`{ids}` array<int>" + (f", `{decoded}` string" if decoded else ""), compute)


def decode(df: DataFrame, vocabulary_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the string ``text`` that the tokens in ``ids`` spell; a null array gives an empty text."""
    load = _loader(df, vocabulary_file)
    source = without(df, [text])
    schema = T.StructType([*source.schema.fields, T.StructField(text, T.StringType())])

    def run(batches):
        for batch in batches:
            column, vocabulary = batch.column(ids), load()
            values, bounds = column.values.to_numpy(), column.offsets.to_numpy()
            decoded = pa.array([vocabulary.decode(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], names=schema.names)

    return source.mapInArrow(run, schema)
