"""Word splitting and hashing for whole Arrow string columns at once.

A word is a run of bytes other than space and the control characters tab to
carriage return. These separators are single bytes in UTF-8, so all work happens
on the column's byte buffer, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SLICE_ROWS = 2048

_BASE = np.uint64(0x9E3779B97F4A7C15)
# Byte ranges hash as polynomials at two points, modulo a prime.
_PRIME = (1 << 31) - 1
_POINTS = (0x5851F42D, 0x2C9277B5)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE) % np.uint64(_PRIME)
_LOWER_BYTES = np.arange(256, dtype=np.uint8)
_LOWER_BYTES[0x41:0x5B] += 0x20


def _powers_of(base: int, size: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < size:
        powers = np.concatenate((powers, powers * np.uint64(base) % np.uint64(_PRIME)))
        base = base * base % _PRIME
    return powers.astype(np.uint32)


@lru_cache(maxsize=1)
def _powers(bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Powers of each point and of its inverse, for positions below ``2 ** bits``."""
    return [(_powers_of(point, 1 << bits), _powers_of(pow(point, -1, _PRIME), 1 << bits)) for point in _POINTS]


class Texts:
    """The bytes of some rows' texts; a null text counts as empty."""

    def __init__(self, column: pa.Array):
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_string())
        if column.null_count:
            column = column.fill_null("")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        size = int(bounds[-1] - bounds[0])
        self.bytes = (np.frombuffer(data, np.uint8, size, int(bounds[0])) if size
                      else np.zeros(0, np.uint8))
        self.bounds = bounds - bounds[0]
        self.column = column

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text have their flag set."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[self.bounds[1:]] - total[self.bounds[:-1]]


class Words:
    """The words of some texts: byte positions, words per text and 64-bit hashes.

    With ``lower`` the letters A to Z hash like a to z. ``first[i]`` to
    ``first[i + 1]`` are the words of text ``i``.
    """

    def __init__(self, texts: Texts, lower: bool = False):
        data, bounds = texts.bytes, texts.bounds
        inside = ~_IS_SPACE[data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = bounds[:-1][bounds[:-1] < bounds[1:]]
        opens[edges] = inside[edges]
        closes[edges[1:] - 1] = inside[edges[1:] - 1]
        self.start = np.flatnonzero(opens)
        self.end = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.start, bounds)
        self.count = np.diff(self.first)
        values = (_BYTE_VALUES[_LOWER_BYTES] if lower else _BYTE_VALUES)[data]
        self._sums = []
        for up, down in _powers(max(21, len(data).bit_length())):
            terms = values * up[:len(data)]
            total = np.zeros(len(data) + 1, np.uint64)
            # Two halves of a product add up to its remainder, or that plus the prime.
            np.cumsum((terms & np.uint64(_PRIME)) + (terms >> np.uint64(31)), out=total[1:])
            self._sums.append((total, down))
        self.hash = self.span_hash(self.start, self.end)

    def span_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte ranges; equal bytes have equal hashes wherever they stand."""
        prime = np.uint64(_PRIME)
        low, high = ((total[end] - total[start]) % prime * down[start] % prime for total, down in self._sums)
        return mix(low | high << np.uint64(31))

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.count)), self.count)


def windows(words: Words, size: int, short: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, in order.

    Returns the hashes, each run's first word, and the bounds of each text's
    runs. With ``short``, a text of fewer words gives its whole sequence as one
    run; without it, no run.
    """
    per_text = np.maximum(words.count - size + 1, 0)
    if short:
        per_text = np.where(words.count > 0, np.maximum(per_text, 1), 0)
    bounds = np.concatenate(([0], np.cumsum(per_text)))
    at = np.arange(bounds[-1]) + np.repeat(words.first[:-1] - bounds[:-1], per_text)
    last = np.repeat(words.first[1:], per_text)
    padded = np.concatenate((words.hash, np.zeros(size, np.uint64)))
    steps = np.arange(1, size + 1, dtype=np.uint64) * _BASE
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        part = mix(padded[at + k] + steps[k])
        total += part if not short else np.where(at + k < last, part, np.uint64(0))
    return mix(total), at, bounds


def slices(batch: pa.RecordBatch, column: str, max_rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about a megabyte, so that work arrays stay small."""
    texts = batch.column(column).cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else [0]
    row = 0
    while row < batch.num_rows:
        stop = int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, "right")) - 1
        stop = min(max(stop, row + 1), row + max_rows, batch.num_rows)
        yield batch.slice(row, stop - row)
        row = stop


def _same_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> bool:
    """Whether the bytes from each ``a`` equal those from ``b``, for ``sizes`` bytes; eight are compared at a time."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    apart = a != b
    a, b, sizes = a[apart], b[apart], sizes[apart]
    while len(a):
        unused = (8 * np.maximum(8 - sizes, 0)).astype(np.uint64)
        if np.any((eights[a] ^ eights[b]) << unused):
            return False
        more = sizes > 8
        a, b, sizes = a[more] + 8, b[more] + 8, sizes[more] - 8
    return True


class PieceCache:
    """Bytes that ``make`` derives from a piece of text, worked out once per distinct piece.

    Most running text repeats a few thousand words, so a bounded memory of
    recent pieces saves nearly all the work.
    """

    def __init__(self, make: Callable[[list[str]], Iterable[bytes]], limit: int = 400_000):
        self.make, self.limit = make, limit
        self.known: dict[bytes, bytes] = {}

    def lookup(self, texts: Texts, hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[bytes]:
        """What belongs to each piece from ``start`` to ``end``; equal hashes only speed up finding equal pieces."""
        _, first, group = np.unique(hashes, return_index=True, return_inverse=True)
        sizes = end - start
        if np.any(sizes != sizes[first][group]) or not _same_bytes(texts.bytes, start, start[first][group], sizes):
            first = group = np.arange(len(start))
        raw, known = texts.bytes.tobytes(), self.known
        keys = [raw[a:b] for a, b in zip(start[first].tolist(), end[first].tolist())]
        new = list(dict.fromkeys(key for key in keys if key not in known))
        if new:
            if len(known) + len(new) > self.limit:
                self.known = known = {key: known[key] for key in keys if key in known}
            known.update(zip(new, self.make([key.decode() for key in new])))
        return np.fromiter((known[key] for key in keys), object, len(keys))[group].tolist()
