"""The pages are made up for the tests."""

import base64
import gzip
import hashlib
import urllib.parse

from squall.llm import warc

PAGES = [(5, "http://a.example/", "<p>é"), (3, "http://b.example/\r\nX: y", "<p>é"), (9, None, None), (8, "u", ""), (1, "u", "x" * 300000),
         (2, "u", "\r\n\r\nWARC/1.1\r\n\r\n"), (3, "http://b.example/", "<p>é")]


def test_archives_give_back_every_page(spark):
    pages = spark.createDataFrame([(*p, "extra") for p in PAGES], "page_id long, url string, html string, digest string").repartition(3)
    index = warc.write(pages)
    rows = warc.read(index).collect()
    assert len(rows) == len(PAGES)
    html = {i: (text or "").encode() for i, _, text in PAGES}
    for r in rows:
        payload = html[r.page_id]
        first = min(i for i in html if html[i] == payload)
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if first == r.page_id else ("revisit", first))
        assert r.payload == (payload if first == r.page_id else None)
    assert [bytes(r.payload) for r in warc.read(index.where("page_id = 1")).collect()] == [html[1]]

    for entry in index.collect():
        store, path = warc.fs.FileSystem.from_uri(entry.archive)
        data = gzip.decompress(store.open_input_file(path).read_at(entry.length, entry.start))
        uri = warc.parse(data)[0].get("WARC-Target-URI")
        assert (uri and urllib.parse.unquote(uri)) == entry.url
    assert warc.read(warc.write(pages.limit(0))).count() == 0
