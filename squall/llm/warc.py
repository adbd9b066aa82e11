"""Web archives written with an index, and read back by byte ranges.

Every task writes its pages as compressed records into an archive of its own in
shared storage and returns an index entry per record. Reading starts from the
index: the wanted records are sorted by place, and neighbouring ones are fetched in
one request. An archive that a failed task left behind is in no index.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.llm.tables import saved
from squall.session import run_folder

INDEX = "archive string, start long, length long, url string, digest string, page_id {kind}"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header_value(value: object) -> str:
    """A value that stays on its header line; control characters and percent signs are percent-encoded."""
    return "".join(f"%{ord(c):02X}" if ord(c) < 0x20 or c in "%\x7f" else c for c in str(value))


def record(page_id: object, url: str | None, payload: bytes, digest: str, refers_to: object) -> bytes:
    """A gzip-compressed record: a response, or a revisit without payload if ``refers_to`` isn't null.

    Both keep the response's own header lines, so a revisit still tells the payload's length.
    """
    kind = "response" if refers_to is None else "revisit"
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        block += payload
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest}')}>",
             "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http; msgtype=response",
             f"WARC-Payload-Digest: sha1:{digest}", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {_header_value(url)}")
    if refers_to is not None:
        lines += [f"WARC-Profile: {PROFILE}", f"X-Refers-To-Page: {refers_to}"]
    squeezed = zlib.compressobj(1, zlib.DEFLATED, 31)
    return squeezed.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + squeezed.flush()


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Record headers, response headers and payload of one decompressed record."""
    def fields(lines: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])

    head, _, rest = data.partition(b"\r\n\r\n")
    headers = fields(head)
    response, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers, fields(response), payload


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) and return the index, a row per record.

    Of pages with equal payloads, the one with the smallest id is kept in full and
    the others refer to it; rows that repeat this id are kept in full, too. A null html
    is an empty payload. Without ``folder``, archives go to a fresh one in the
    session's shared folder.
    """
    folder = folder or run_folder(pages.sparkSession, "archives")
    kind = pages.schema["page_id"].dataType.simpleString()
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("sha", F.sha1(F.col("html").cast("binary")))
    firsts = saved(rows.groupBy("sha").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
                   .where("copies > 1").select("sha", "first_id"), "repeated_payloads")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    described = rows.join(firsts, "sha", "left").select("page_id", "url", "html", refers.alias("refers_to"))

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        name, out, at = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            out = out or store.open_output_stream(f"{base}/{name}", compression=None)
            starts, lengths, digests = [], [], []
            for page_id, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                payload = html.encode()
                digests.append(payload_digest(payload))
                data = record(page_id, url, payload, digests[-1], refers_to)
                out.write(data)
                starts.append(at)
                lengths.append(len(data))
                at += len(data)
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * n, pa.string()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                 batch.column("url"), pa.array(digests, pa.string()), batch.column("page_id")],
                names=["archive", "start", "length", "url", "digest", "page_id"])
        if out:
            out.close()

    index = saved(described.mapInArrow(archive, INDEX.format(kind=kind)), "archive_index")
    return index.withColumn("archive", F.concat(F.lit(folder + "/"), "archive"))


def read(index: DataFrame, request: int = 1 << 23, gap: int = 1 << 16) -> DataFrame:
    """Fetch the records that ``index`` lists: their page, type, payload and reference.

    Records are dealt out by stretches of ``request`` bytes of an archive. Within a
    stretch, records at most ``gap`` bytes apart come in one request. A revisit has no
    payload (null), but the length and digest of the one it refers to.
    """
    kind = index.schema["page_id"].dataType.simpleString()
    spread = index.withColumn("stretch", F.floor(F.col("start") / request))
    # As many tasks as the records' bytes ask for; the index itself is far smaller.
    tasks = int(index.agg(F.sum("length")).first()[0] or 0) // (2 * request) + 1
    ordered = spread.repartition(tasks, "archive", "stretch").sortWithinPartitions("archive", "start").select("archive", "start", "length", "page_id")

    def ranges(batch: pa.RecordBatch) -> Iterator[tuple[str, int, int, list[tuple]]]:
        """Archive, start and end of each request, with its records."""
        held: list[tuple] = []
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if held:
                archive, first, end = held[0][0], held[0][1], held[-1][1] + held[-1][2]
                if row[0] != archive or row[1] > end + gap or row[1] + row[2] > first + request:
                    yield archive, first, end, held
                    held = []
            held.append(row)
        if held:
            yield held[0][0], held[0][1], held[-1][1] + held[-1][2], held

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, file = None, None
        for batch in batches:
            for archive, first, end, records in ranges(batch):
                if archive != opened:
                    store, path = fs.FileSystem.from_uri(archive)
                    opened, file = archive, store.open_input_file(path)
                data = file.read_at(end - first, first)
                out = []
                for _, start, length, page_id in records:
                    headers, response, payload = parse(zlib.decompress(data[start - first:start - first + length], 31))
                    full = headers["WARC-Type"] == "response"
                    out.append({"page_id": page_id, "record_type": headers["WARC-Type"], "payload": payload if full else None,
                                "payload_bytes": int(response["Content-Length"]),
                                "payload_digest": headers["WARC-Payload-Digest"].partition(":")[2],
                                "refers_to": headers.get("X-Refers-To-Page")})
                yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
                    batch.schema.field("page_id"), ("record_type", pa.string()), ("payload", pa.binary()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.string())]))

    return (ordered.mapInArrow(fetch, f"page_id {kind}, record_type string, payload binary, payload_bytes long, "
                                      "payload_digest string, refers_to string")
            .withColumn("refers_to", F.col("refers_to").cast(kind)))
