"""Packing of tokenized documents into training sequences of several lengths."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.llm.bpe import byte_characters
from squall.llm.words import slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: White space as the pattern's engine sees it, in runs that may exhaust that engine.
_LONG_SPACE = regex.compile(r"\p{White_Space}{1000,}")


def byte_level_encoding(spec: str, pattern: str = PATTERN) -> tiktoken.Encoding:
    """A public byte-level tokenizer's JSON text as an encoding that works several times as fast.

    The ids are the same, because such a vocabulary numbers its tokens in the order of their merges.
    """
    data = json.loads(spec)
    values = {character: bytes([value]) for value, character in enumerate(byte_characters())}
    ranks = {b"".join(values[c] for c in token): i for token, i in data["model"]["vocab"].items()}
    special = {token["content"]: token["id"] for token in data["added_tokens"]}
    return tiktoken.Encoding("byte level", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)


class Encoder:
    """Token ids of any text, however long its runs of white space are."""

    def __init__(self, spec: str):
        self.encoding = byte_level_encoding(spec)
        self.one_piece = byte_level_encoding(spec, r"(?s).+")
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.encoding.special_tokens_set))) + ")")

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # The pattern gives up on white space of about a million characters.
            return np.concatenate([part for piece in self.special.split(text) for part in self._around_spaces(piece)])

    def _around_spaces(self, text: str) -> Iterator[np.ndarray]:
        """Ids of a special token, or of text without one, with long white space encoded apart."""
        at = 0
        for run in _LONG_SPACE.finditer(text):
            # Such a run is one piece, save its last character if text follows.
            end = run.end() - (run.end() < len(text))
            yield self.encoding.encode_to_numpy(text[at:run.start()], allowed_special="all")
            yield self.one_piece.encode_to_numpy(text[run.start():end])
            at = end
        yield self.encoding.encode_to_numpy(text[at:], allowed_special="all")


@lru_cache(maxsize=2)
def _encoder(digest: str, shared) -> Encoder:
    return Encoder(shared.value)


class Tiers:
    """Packs one task's documents into sequences of a few lengths.

    A document's full windows of the longest length become sequences of their
    own. What remains is routed to the shortest tier that holds it. A tier's open
    sequence takes pieces until it is full, and the piece that overflows is cut.
    At the end the open sequences of shorter tiers fill the gaps of longer ones,
    so a task leaves at most one sequence that needs padding.
    """

    def __init__(self, lengths: tuple[int, ...], first_sequence: int):
        self.lengths = sorted(lengths)
        self.open: dict[int, list[tuple]] = {n: [] for n in self.lengths}
        self.filled = dict.fromkeys(self.lengths, 0)
        self.closed = dict.fromkeys(self.lengths, 0)
        self.next_sequence = first_sequence
        self.rows: list[tuple] = []

    def _close(self, length: int) -> None:
        offset = 0
        # As many sequences of a tier make a step group as hold the tokens of a fixed number of the longest.
        group = self.closed[length] // (8 * self.lengths[-1] // length)
        for key, start, ids, total in self.open[length]:
            self.rows.append((key, start, ids, total, self.next_sequence, offset, length, group))
            offset += len(ids)
        self.open[length], self.filled[length] = [], 0
        self.closed[length] += 1
        self.next_sequence += 1

    def _put(self, length: int, key, start: int, ids: np.ndarray, total: int) -> None:
        while len(ids):
            taken = ids[:length - self.filled[length]]
            self.open[length].append((key, start, taken, total))
            self.filled[length] += len(taken)
            start, ids = start + len(taken), ids[len(taken):]
            if self.filled[length] == length:
                self._close(length)

    def add(self, key, ids: np.ndarray) -> None:
        longest, total = self.lengths[-1], len(ids)
        whole = total - total % longest
        for start in range(0, whole, longest):
            held, self.open[longest] = self.open[longest], [(key, start, ids[start:start + longest], total)]
            filled = self.filled[longest]
            self._close(longest)
            self.open[longest], self.filled[longest] = held, filled
        rest = ids[whole:]
        if len(rest):
            self._put(next(n for n in self.lengths if n >= len(rest)), key, whole, rest, total)

    def finish(self) -> None:
        longest = self.lengths[-1]
        for length in self.lengths[:-1]:
            pieces, self.open[length] = self.open[length], []
            for piece in pieces:
                self._put(longest, *piece)
        if self.open[longest]:
            self._close(longest)

    def take(self) -> list[tuple]:
        rows, self.rows = self.rows, []
        return rows


PIECES = ("`{key}` {type}, start long, token_ids array<int>, doc_tokens long, sequence_id long, "
          "offset long, tier int, step_group long")


def pack(df: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
         lengths: tuple[int, ...] = (128, 256, 512, 1024), end_id: int = 0) -> DataFrame:
    """Cut documents into pieces and lay them into sequences of at most the longest length.

    Returns a row per piece: the document's key, the tokens before the piece,
    its token ids, the document's token count, its sequence and the offset there,
    the sequence's tier, and the step group (within the task's share of the tier)
    whose sequences hold equally many tokens for every tier. Each document ends
    with ``end_id``; a null or empty text is that token alone. Repeated rows are
    packed each on its own. Packing needs no shuffle: each task packs what it reads.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()
    digest, shared = hashlib.sha256(spec.encode()).hexdigest(), df.sparkSession.sparkContext.broadcast(spec)
    docs = df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    end = np.array([end_id], "<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(digest, shared)
        tiers = Tiers(lengths, TaskContext.get().partitionId() << 40)

        def packed() -> pa.RecordBatch:
            rows = tiers.take()
            keys, start, ids, total, sequence, offset, tier, group = zip(*rows) if rows else [()] * 8
            bounds = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
            flat = np.concatenate(ids).astype(np.int32) if rows else np.zeros(0, np.int32)
            return pa.RecordBatch.from_arrays(
                [pa.array(keys, key_type), pa.array(start, pa.int64()), pa.ListArray.from_arrays(bounds, flat),
                 pa.array(total, pa.int64()), pa.array(sequence, pa.int64()), pa.array(offset, pa.int64()),
                 pa.array(tier, pa.int32()), pa.array(group, pa.int64())],
                names=[key, "start", "token_ids", "doc_tokens", "sequence_id", "offset", "tier", "step_group"])

        key_type = None
        for batch in batches:
            key_type = batch.schema.field("key").type
            for part in slices(batch, "text"):
                for name, value in zip(part.column("key").to_pylist(), part.column("text").to_pylist()):
                    ids = encoder.encode(value or "")
                    tiers.add(name, np.concatenate((ids, end)))
                yield packed()
        if key_type is not None:
            tiers.finish()
            yield packed()

    return docs.mapInArrow(run, PIECES.format(key=key, type=docs.schema["key"].dataType.simpleString()))
