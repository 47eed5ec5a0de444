"""Web archives (WARC): writing records with an index, and reading by byte range."""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadledger.llm.storage import stored

#: Payloads of at least this many bytes are stored once and revisited by others.
LEAST_REVISIT_BYTES = 0

#: Wanted records closer than this are read in one go, up to the second figure.
GAP_BYTES, RANGE_BYTES = 64 << 10, 8 << 20

_INDEX = "page_id long, url string, digest string, file string, offset long, length long"
_RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
_RECORD_NAMES = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
_RECORD_TYPES = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of a payload in base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _file_system(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder.replace("file:/", "file:///", 1) if folder.startswith("file:/") and not folder.startswith("file://") else folder)


def _record(page_id: int, url: str, html: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record as a gzip member. A revisit keeps the reply's headers only."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(html)
    block = http if refers_to is not None else http + html
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Target-URI": url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    text = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in head.items()) + "\r\n"
    return gzip.compress(text.encode() + block + b"\r\n\r\n", 6, mtime=0)


def _parsed(data: bytes) -> tuple:
    """The fields of ``_RECORD`` from one gzip member."""
    head, _, block = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    number = lambda name: int(fields[name].rpartition(":")[2].rstrip(">")) if name in fields else None
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else payload_digest(payload)
    return number("WARC-Record-ID"), fields["WARC-Target-URI"], fields["WARC-Type"], number("WARC-Refers-To"), size, digest, None if revisit else payload


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Writes one record for each row of ``pages`` (``page_id``, ``url``, ``html``)
    into WARC files in ``folder`` and returns their index: page, URL, payload
    digest, file, offset and length, stored beside them.

    Of the records with equal payloads of at least ``least_revisit_bytes``, the one
    with the smallest page_id is a response and the others revisit it. A null html
    or URL counts as empty. Rows without page_id are left out, as nothing could
    find them. Of rows that repeat a page_id, each gets a record; copies of the
    response with its page_id and payload are responses too.

    ``folder`` must be storage that all executors share. A task that is run again
    writes a new file, and only the index of finished tasks counts.
    """

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _file_system(folder)
        system.create_dir(root, recursive=True)
        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
        location = f"{folder}/{name}"
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                rows = []
                for page_id, url, html, sha, first in zip(*(c.to_pylist() for c in batch.columns)):
                    digest = base64.b32encode(bytes.fromhex(sha)).decode()
                    record = _record(page_id, url, html, digest, first if first is not None and first != page_id else None)
                    out.write(record)
                    rows.append({"page_id": page_id, "url": url, "digest": digest, "file": location, "offset": at, "length": len(record)})
                    at += len(record)
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("digest", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]))

    html = F.coalesce(F.encode(F.col("html").cast("string"), "utf-8"), F.lit(b""))
    rows = pages.where("page_id IS NOT NULL").select(F.col("page_id").cast("long").alias("page_id"), F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"), html.alias("html"))
    rows = rows.withColumn("sha", F.sha1("html"))
    alike = rows.where(F.octet_length("html") >= least_revisit_bytes).groupBy("sha").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
    firsts = stored(alike.where("first < last").select("sha", "first"), "shared-payloads")
    linked = rows.join(firsts, "sha", "left").select("page_id", "url", "html", "sha", "first")
    return stored(linked.mapInArrow(written, _INDEX), "warc-index")


def read_archives(index: DataFrame) -> DataFrame:
    """The records that rows of an archive index name, read back from their files:
    ``page_id``, ``url``, ``record_type``, ``refers_to`` (the response of a revisit),
    ``payload_bytes`` and ``payload_digest`` of the full payload, and ``payload``,
    which is null for revisits.

    Records are sorted by file and offset within ranges of bounded size, and
    neighbouring ones are fetched with one read, so selecting a few records of a
    large archive reads little more than those.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, source = None, None
        for batch in batches:
            entries = list(zip(*(c.to_pylist() for c in batch.columns)))
            at = 0
            while at < len(entries):
                name, begin, _ = entries[at]
                end = at
                while end < len(entries) and entries[end][0] == name and entries[end][1] <= sum(entries[max(end - 1, at)][1:]) + GAP_BYTES and (end == at or sum(entries[end][1:]) - begin <= RANGE_BYTES):
                    end += 1
                if opened != name:
                    system, path = _file_system(name)
                    opened, source = name, system.open_input_file(path)
                data = source.read_at(sum(entries[end - 1][1:]) - begin, begin)
                found = [_parsed(data[offset - begin : offset - begin + length]) for _, offset, length in entries[at:end]]
                yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*found), _RECORD_TYPES)], names=_RECORD_NAMES)
                at = end

    part = F.floor(F.col("offset") / RANGE_BYTES)
    ordered = index.select("file", "offset", "length", part.alias("part")).repartition("file", "part").sortWithinPartitions("file", "offset")
    return ordered.select("file", "offset", "length").mapInArrow(records, _RECORD)
