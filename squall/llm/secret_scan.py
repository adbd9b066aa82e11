"""Credentials in texts, also where they are hidden under layers of encoding.

Every text is scanned as it stands. Then a worklist unwraps what looks encoded:
percent and backslash escapes, base64 and compressed data. Each new layer is
scanned and searched for further layers until nothing new appears. A layer keeps,
for each of its characters, the range of the original text that it comes from.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import codecs
import lzma
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall.llm.tables import add_columns

#: Kinds of secret in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ASSIGN_HINTS = ("password", "passwd", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

_ESCAPE = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\x[0-9A-Fa-f]{2})+|\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|&#(?:[0-9]{1,7}|x[0-9A-Fa-f]{1,6});")
_ESCAPE_HINTS = ("%", "\\", "&#")
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
_LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
_LINES = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}(?:[ \t]*\r?\n[ \t]*[A-Za-z0-9+/_-]+)+={0,2}")
_UNPRINTED = re.compile(r"[\x00-\x08\x0E-\x1F\x7F]")
_UNPRINTED_LATIN = re.compile(r"[\x00-\x08\x0E-\x1F\x7F-\x9F]")
_OPENERS = ((b"\x1f\x8b", lambda: zlib.decompressobj(31)), (b"\x78", zlib.decompressobj),
            (b"BZh", bz2.BZ2Decompressor), (b"\xfd7zXZ", lzma.LZMADecompressor))

# Escaped bytes that compressed data starts with, and how its other bytes are written: in URLs and in string literals.
_STARTS = (b"\x1f\x8b\x08", b"x\x01", b"x\x5e", b"x\x9c", b"x\xda", b"BZh", b"\xfd7zXZ")
_PACKED = re.compile("(?=[%xB\\\\])(?:" + "|".join(
    "".join(rf"(?:(?i:%{b:02x}|\\x{b:02x})" + (f"|{chr(b)})" if chr(b).isascii() and chr(b).isalnum() else ")") for b in start)
    for start in _STARTS) + ")")
_URL_BYTES = re.compile(r"%[0-9A-Fa-f]{2}|[A-Za-z0-9_.~!*'()/+-]")
_LITERAL_BYTES = re.compile(r"""\\x[0-9A-Fa-f]{2}|\\[abfnrtv0\\'"]|[\x20-\x5B\x5D-\x7E]""")
_CONTROLS = dict(zip("abfnrtv0", b"\a\b\f\n\r\t\v\0"))

#: Large layers are read in pieces of PIECE bytes. Windows overlap by OVERLAP characters, or an encoded run of up to RUN.
PIECE, OVERLAP, RUN = 1 << 20, 1 << 12, 1 << 22
_ENCODED = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-=%\\&#;\r\n"


def plain_secrets(text: str) -> list[tuple[int, int, int]]:
    """Start, kind number and end of the secrets that stand openly in ``text``."""
    found = []
    lower = text.lower()
    if any(hint in lower for hint in _ASSIGN_HINTS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


@dataclass
class Layer:
    """Decoded text, and where each of its characters starts and ends in the original."""

    text: str
    start: np.ndarray
    end: np.ndarray

    def origin(self, a: int, b: int) -> tuple[int, int]:
        return int(self.start[a:b].min()), int(self.end[a:b].max())


def _unescaped(code: str) -> tuple[str, np.ndarray]:
    """The characters that an escape stands for, and where each starts in ``code``, with its end last."""
    if code[0] == "%" or code[1] == "x":
        step = 3 if code[0] == "%" else 4
        data = bytes.fromhex(code.replace("%", "").replace("\\x", ""))
        text, sizes = _decoded(data) or (data.decode("utf-8", "surrogateescape"), None)
        if sizes is None:
            sizes = [1 if "\ud800" <= c < "\ue000" else len(c.encode()) for c in text]
            text = re.sub("[\ud800-\udfff]", "�", text)
        return text, step * np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
    number = int(code.strip("&#;x"), 16 if "x" in code else 10) if code[0] == "&" else int(code[2:], 16)
    return chr(number) if number < 0x110000 and not 0xD800 <= number < 0xE000 else "�", np.array([0, len(code)])


def _without_escapes(layer: Layer) -> Layer | None:
    """The layer with each escape replaced by its characters, or nothing if it has none."""
    if not any(hint in layer.text for hint in _ESCAPE_HINTS):
        return None
    parts, starts, ends, at = [], [], [], 0
    for found in _ESCAPE.finditer(layer.text):
        a, b = found.span()
        new, bounds = _unescaped(found[0])
        parts += [layer.text[at:a], new]
        starts += [layer.start[at:a], layer.start[a + bounds[:-1]]]
        ends += [layer.end[at:a], layer.end[a + bounds[1:] - 1]]
        at = b
    if not parts:
        return None
    return Layer("".join(parts) + layer.text[at:], np.concatenate([*starts, layer.start[at:]]),
                 np.concatenate([*ends, layer.end[at:]]))


def _escaped_data(text: str) -> Iterator[tuple[int, int, bytes]]:
    """Spans of escaped bytes that start like compressed data, and the bytes."""
    at = 0
    while found := _PACKED.search(text, at):
        at = found.start()
        literal = "\\" in text[at:at + 12]
        pattern, data, start = _LITERAL_BYTES if literal else _URL_BYTES, bytearray(), at
        while one := pattern.match(text, at):
            code, at = one[0], one.end()
            if len(code) == 1:
                data += code.encode()
            elif len(code) == 2:
                data.append(_CONTROLS.get(code[1], ord(code[1])))
            else:
                data.append(int(code[-2:], 16))
        yield start, at, bytes(data)


def _decompressed(data: bytes, limit: int) -> bytes | None:
    """What compressed ``data`` holds, all its members joined; nothing if it isn't compressed.

    Raises OverflowError with the data beyond ``limit``.
    """
    for magic, opener in _OPENERS:
        out, rest = [], data
        while rest.startswith(magic):
            try:
                tool = opener()
                out.append(tool.decompress(rest, limit + 1))
            except (zlib.error, OSError, lzma.LZMAError, EOFError, ValueError):
                break
            if sum(map(len, out)) > limit:
                raise OverflowError(data)
            rest = tool.unused_data
        if out:
            return b"".join(out)
    return None


def _decoded(data: bytes) -> tuple[str, np.ndarray] | None:
    """``data`` as text in UTF-8, UTF-16 or Latin-1, and the bytes of each character; nothing if it isn't text."""
    wide = data[:2] in (b"\xff\xfe", b"\xfe\xff") or len(data) > 3 and 0 in data[:2]
    order = "be" if data[:2] == b"\xfe\xff" or data[:1] == b"\0" else "le"
    for code in [f"utf-16-{order}"] if wide else ["utf-8", "latin-1"]:
        try:
            text = data.decode(code)
        except UnicodeDecodeError:
            continue
        if (_UNPRINTED_LATIN if code == "latin-1" else _UNPRINTED).search(text):
            return None
        # Bytes that are no text at all nearly always hold control characters, or few letters of the alphabet.
        if code == "latin-1" and 4 * sum(c < 128 for c in data) < 3 * len(data):
            return None
        return text, np.array([len(c.encode(code)) for c in text], np.int64)
    return None


def _wrapped_runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Spans of neighbouring lines that may be one base64 run: equally long ones and a shorter last one."""
    for found in _LINES.finditer(text):
        lines = [line.span() for line in _LINE.finditer(text, *found.span())]
        sizes = [b - a for a, b in lines]
        at = 0
        while at < len(lines) - 1:
            # Text before the first line can make that one shorter.
            width, stop = max(sizes[at], sizes[at + 1]), at + 1
            while stop < len(lines) and sizes[stop] == width:
                stop += 1
            if stop < len(lines) and sizes[stop] < width:
                end = lines[stop][1]
                # After short lines, a word that begins a line of prose isn't their rest.
                if width >= 60 or text[end - 1] == "=" or not re.match(r"[ \t]+\S|[.,;:!?]", text[end:end + 80]):
                    stop += 1
            if stop - at > 1 and sizes[at] >= 16:
                yield lines[at:stop]
            at = max(stop, at + 1)


def _packed_layer(layer: Layer, a: int, b: int, data: bytes, limit: int) -> Layer | None:
    """The text under all compression of ``data``, if any. Its characters come from the whole of ``a`` to ``b``."""
    unpacked = None
    while (inner := _decompressed(data, limit)) is not None and inner != data:
        unpacked = data = inner
    text = unpacked and _decoded(unpacked)
    if not text:
        return None
    start, end = layer.origin(a, b)
    return Layer(text[0], np.full(len(text[0]), start), np.full(len(text[0]), end))


def _base64_layer(layer: Layer, lines: list[tuple[int, int]], limit: int) -> Layer | None:
    """What the base64 run on ``lines`` (their spans) decodes to, if that is text or compressed text."""
    a, b = lines[0][0], lines[-1][1]
    code = "".join(layer.text[i:j] for i, j in lines).rstrip("=").replace("-", "+").replace("_", "/")
    if len(code) % 4 == 1:
        code = code[:-1]
    try:
        data = base64.b64decode(code + "=" * (-len(code) % 4))
    except binascii.Error:
        return None
    packed = _packed_layer(layer, a, b, data, limit)
    decoded = None if packed else _decoded(data)
    if not decoded or not decoded[0]:
        return packed
    # A byte stands in one or two of the run's characters.
    text, sizes = decoded
    last = np.cumsum(sizes)
    first = last - sizes
    place = np.concatenate([np.arange(i, j) for i, j in lines])
    return Layer(text, layer.start[place[first * 4 // 3]], layer.end[place[(last * 4 - 1) // 3]])


def _unpacked(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """The data that ``pieces`` hold under all their compression, a megabyte at a time."""
    first = next(pieces, b"")
    opener = next((opener for magic, opener in _OPENERS if first.startswith(magic)), None)
    try:
        start = opener and opener().decompress(first, 64)
    except (zlib.error, OSError, lzma.LZMAError, EOFError, ValueError):
        start = None
    if not start:
        yield first
        yield from pieces
        return

    def opened() -> Iterator[bytes]:
        tool, data = opener(), first
        while data is not None:
            if tool.eof:  # a further member may follow
                data = tool.unused_data or next(pieces, None)
                if not data or not any(data.startswith(magic) for magic, _ in _OPENERS):
                    return
                tool = opener()
            try:
                out = tool.decompress(data, PIECE)
            except (zlib.error, OSError, lzma.LZMAError, EOFError, ValueError):
                return
            if out:
                yield out
            if tool.eof:
                continue
            data = getattr(tool, "unconsumed_tail", b"")
            if not data and len(out) < PIECE and getattr(tool, "needs_input", True):
                data = next(pieces, None)

    yield from _unpacked(opened())


def _kinds_within(data: bytes, limit: int) -> tuple[set[int], bool]:
    """Kinds of secret in the text that compressed ``data`` holds, however long, and whether all of it was opened.

    The text is read in windows. One starts before the encoded run that the last one
    ended in; only a run longer than ``limit`` or RUN is cut, so its layers may stay closed.
    """
    kinds, whole, held = set(), True, ""
    decoder, longest = codecs.getincrementaldecoder("utf-8")(), min(limit, RUN)
    fresh = 0
    for piece in _unpacked(iter([data])):
        try:
            text = decoder.decode(piece)
        except UnicodeDecodeError:
            return set(), True
        if _UNPRINTED.search(text):
            return set(), True
        held, fresh = held + text, fresh + len(text)
        if fresh < len(held) - fresh:
            continue
        found, closed = all_secrets(held, limit)
        kinds.update(kind for _, kind, _, _ in found)
        run = len(held) - len(held.rstrip(_ENCODED))
        whole = whole and not closed and run <= longest
        held, fresh = held[-max(OVERLAP, min(run, longest)):], 0
    if fresh:
        found, closed = all_secrets(held, limit)
        kinds.update(kind for _, kind, _, _ in found)
        whole = whole and not closed
    return kinds, whole


def hidden_secrets(text: str, limit: int) -> tuple[set[tuple[int, int, int]], int]:
    """Secrets in the layers encoded in ``text``, as plain_secrets gives them, and the layers left closed.

    A layer that unpacks to over ``limit`` bytes is read in windows, and counts as closed
    if it holds an encoded run that is too long for them. A layer seen before at
    the same place isn't opened again, so data that decodes to itself ends.
    """
    escaped = any(hint in text for hint in _ESCAPE_HINTS) and (_ESCAPE.search(text) or _PACKED.search(text))
    if not escaped and not _BASE64.search(text):
        return set(), 0
    place = np.arange(len(text) + 1)
    work = [Layer(text, place[:-1], place[1:])]
    seen, found, closed = {(text, 0, len(text))}, set(), 0
    while work:
        layer = work.pop()
        inner, joined = [_without_escapes(layer)], set()

        def read_large(data: bytes, a: int, b: int) -> None:
            nonlocal closed
            kinds, whole = _kinds_within(data, limit)
            start, end = layer.origin(a, b)
            found.update((start, kind, end) for kind in kinds)
            closed += not whole

        for a, b, data in _escaped_data(layer.text):
            try:
                inner.append(_packed_layer(layer, a, b, data, limit))
            except OverflowError as large:
                read_large(large.args[0], a, b)
        for lines in [*_wrapped_runs(layer.text), *([run.span()] for run in _BASE64.finditer(layer.text))]:
            if lines[0] in joined:
                continue
            try:
                new = _base64_layer(layer, lines, limit)
            except OverflowError as large:
                read_large(large.args[0], lines[0][0], lines[-1][1])
            else:
                if new is None:
                    continue
                inner.append(new)
            # Single lines of an opened run would only show its secrets cut.
            joined.update(lines)
        for new in inner:
            if new is None or not new.text:
                continue
            key = (new.text, *new.origin(0, len(new.text)))
            if key in seen:
                continue
            seen.add(key)
            work.append(new)
            for a, kind, b in plain_secrets(new.text):
                start, end = new.origin(a, b)
                found.add((start, kind, end))
    return found, closed


def all_secrets(text: str, limit: int) -> tuple[list[tuple[int, int, int, bool]], int]:
    """Start, kind number, end and hiddenness of all secrets in order, and the number of closed layers."""
    plain = plain_secrets(text)
    hidden, closed = hidden_secrets(text, limit)
    return sorted([(*s, False) for s in plain] + [(*s, True) for s in hidden.difference(plain)]), closed


SPANS = "array<struct<kind:string,start:int,end:int,hidden:boolean>>"


def scan(df: DataFrame, text: str = "text", layer_bytes: int = 1 << 25) -> DataFrame:
    """Add ``secrets``, the spans of all secrets in each whole text, and ``closed_layers``.

    Spans count code points, end exclusive, and are ordered by start, then kind.
    ``hidden`` marks those found only in an encoded layer. Compressed data
    that unpacks to more than ``layer_bytes`` is read in windows; ``closed_layers`` counts
    where these were too short for a further encoded layer, so that such documents can
    be looked at separately. A null or empty text has no secrets.
    """
    def compute(texts: pa.Array) -> dict[str, object]:
        found = [all_secrets(value or "", layer_bytes) for value in texts.to_pylist()]
        return {"secrets": [[{"kind": KINDS[kind], "start": a, "end": b, "hidden": hidden}
                             for a, kind, b, hidden in spans] for spans, _ in found],
                "closed_layers": [closed for _, closed in found]}

    return add_columns(df, text, f"secrets {SPANS}, closed_layers int", compute)


def span_list(secrets: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def masked(text: str, marker: str, limit: int) -> str:
    kept, at = [], 0
    for start, _, end, _ in all_secrets(text, limit)[0]:
        if end > at:
            if start >= at:
                kept += [text[at:start], marker]
            at = end
    return "".join(kept) + text[at:]


def mask(df: DataFrame, text: str = "text", marker: str = "[secret]", layer_bytes: int = 1 << 25) -> DataFrame:
    """Replace every secret in ``text``, overlapping ones together, by ``marker``.

    Other columns and a null text stay as they are.
    """
    def compute(texts: pa.Array) -> dict[str, object]:
        return {text: [value and masked(value, marker, layer_bytes) for value in texts.to_pylist()]}

    return add_columns(df, text, f"`{text}` string", compute).select(*[F.col(f"`{c}`") for c in df.columns])
