"""All credentials here are made up for the tests."""

import base64
import bz2
import gzip
import lzma
import random
import re
import urllib.parse
import zlib

from odd_rows import ODD_TEXTS, no_documents, odd_documents
from squall.llm import secret_scan

SECRET = 'api_key = "Zq81_kkPw0aa"'
PADDING = "Some words before. "


def brute_force(text):
    """Plain matches by the patterns with every match first taken and then judged."""
    assign = r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_plain_secrets_equal_brute_force():
    texts = [SECRET, "token=ab token=secret=abcdef", "PassWD:'x' SECRET : hunter22", "toKen=abcdefgh",
             "AKIA" + "A1" * 8 + " AKIAAKIA" + "B" * 14, "g" + "0a" * 12 + "f", "password==" * 3, "api-key=abcdefg"]
    for text in texts + ["İ " + " ".join(texts)]:
        assert secret_scan.plain_secrets(text) == brute_force(text)


def spans(text):
    return [(a, secret_scan.KINDS[k], b) for a, k, b in sorted(secret_scan.hidden_secrets(text, 1 << 20)[0])]


def test_layers_are_unwrapped_to_the_original_span():
    def b64(data):
        return base64.b64encode(data).decode()

    codes = [urllib.parse.quote(SECRET), "".join(f"\\u{ord(c):04x}" for c in SECRET), b64(SECRET.encode()),
             b64(gzip.compress(SECRET.encode())), b64(b64(gzip.compress(b64(SECRET.encode()).encode())).encode()),
             urllib.parse.quote(b64(SECRET.encode()), safe="")]
    for code in codes:
        text = f"é {PADDING}{code} and after"
        (start, kind, end), = [s for s in spans(text) if s[1] == "assign"]
        at = text.index(code)
        assert at <= start < at + 4 and at + len(code) - 8 <= end <= at + len(code)


def test_escapes_map_one_by_one():
    text = "é " + "".join(f"%{b:02X}" for b in f"häufig {SECRET} und".encode())
    at = 2 + 3 * len("häufig ".encode())
    assert spans(text) == [(at, "assign", at + 3 * len(SECRET.rstrip('"')))]
    text = "".join(f"\\x{b:02x}" for b in b"\xff " + SECRET.encode())
    assert spans(text) == [(8, "assign", 8 + 4 * len(SECRET.rstrip('"')))]


def test_compressed_data_under_escapes():
    for pack in (gzip.compress, zlib.compress, bz2.compress, lzma.compress):
        data = pack(f"{PADDING}{SECRET}".encode())
        for code in (urllib.parse.quote(data), repr(data)[2:-1], "".join(f"%{b:02x}" for b in data)):
            # Some formats also keep short texts readable.
            assert (6, "assign", 6 + len(code)) in spans(f"data: {code}")


def test_all_members_of_a_compressed_file_are_read():
    for pack in (gzip.compress, bz2.compress, lzma.compress):
        for size, limit in ((1, 1 << 20), (300_000, 1 << 20)):
            code = base64.b64encode(pack(b"quiet words " * size) + pack(SECRET.encode())).decode()
            assert secret_scan.hidden_secrets(code, limit) == ({(0, 0, len(code))}, 0)


def test_other_text_encodings():
    plain = f"Größe {SECRET} end"
    for code in ("utf-16", "utf-16-be", "utf-16-le", "latin-1"):
        coded = base64.b64encode(plain.encode(code)).decode()
        before = len(plain[:6].encode(code))
        inside = len(SECRET.rstrip('"').encode(code.replace("utf-16", "utf-16-le")[:9]))
        assert spans(coded) == [(before * 4 // 3, "assign", -(-(before + inside) * 4 // 3))]


def test_line_wrapped_base64_is_one_run():
    rng = random.Random(4)
    words = " ".join("".join(rng.choices("ghijklmnop", k=6)) for _ in range(60))
    for data in (gzip.compress(f"{words} {SECRET}".encode()), f"{words[:50]} {SECRET} {words}".encode()):
        for code in (base64.encodebytes(data).decode(), base64.encodebytes(data).decode().replace("\n", "\r\n  ")):
            text = f"{PADDING}\n{code}\nand after"
            (start, kind, end), = spans(text)
            assert kind == "assign" and text.index(code) <= start < end <= text.index(code) + len(code)
            assert "after" in secret_scan.masked(text, "[secret]", 1 << 20)
    whole = f"{words[:50]} {SECRET} {words}".encode()
    text = base64.encodebytes(whole).decode()
    (start, _, end), = spans(text)
    assert "\n" in text[start:end]


def test_single_line_before_prose_keeps_its_span():
    code = base64.b64encode(b"token = abcdefghijk").decode().rstrip("=")
    assert spans(f"{code}\nand after") == spans(code)


def test_large_layers_are_read_whole():
    text = "some quiet words\n" * 200_000 + SECRET + "\nmore words" * 200_000
    for pack in (gzip.compress, bz2.compress, lambda data: gzip.compress(gzip.compress(data))):
        code = base64.b64encode(pack(text.encode())).decode()
        assert secret_scan.hidden_secrets(code, 1 << 20) == ({(0, 0, len(code))}, 0)


def test_a_run_too_long_for_a_window_is_counted():
    bomb = base64.b64encode(gzip.compress(b"a" * 5000)).decode()
    assert secret_scan.hidden_secrets(bomb, 1000) == ({(0, 2, len(bomb))}, 1)


def test_masking_keeps_everything_else(spark):
    rows = [(1, f"{SECRET}, then {urllib.parse.quote(SECRET)} end", "a"), (2, None, "b"), (3, "plain", None)]
    out = secret_scan.mask(spark.createDataFrame(rows, "doc_id int, text string, secrets string")).collect()
    assert out[0].text == '[secret]", then [secret]%22 end' and out[0].secrets == "a"
    assert [tuple(r) for r in out[1:]] == rows[1:]


def test_odd_rows(spark):
    rows = secret_scan.scan(odd_documents(spark)).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    assert all(r.closed_layers == 0 for r in rows)
    assert secret_scan.mask(no_documents(spark)).count() == 0
    assert secret_scan.mask(odd_documents(spark)).columns == odd_documents(spark).columns
