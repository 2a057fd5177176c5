"""Web archives with a compression dictionary.

Each archive file starts with a skippable Zstandard frame that holds a dictionary built from its own
records; then every record is a frame of its own, so a record can be read alone by its offset.
Of pages with equal payloads the one with the largest id is archived as a response, the others as
revisits that name it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmart.llm.columns import dealt, open_folder, stored, write_file
from rxmart.session import scratch_path

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 * 1024
SAMPLE_BYTES = 4_000_000
FILE_BYTES = 48_000_000
CRAWLED = "1970-01-01T00:00:00Z"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(kind: str, own: str, url: str | None, payload: bytes, digest: str, size: int, refers: str | None, date: str) -> bytes:
    """One WARC record. ``own`` and ``refers`` name pages, ``digest`` and ``size`` are the full payload's."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    clean = re.sub(r"[\x00-\x20]+", "%20", url or "about:blank")
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{own}>", f"WARC-Date: {date}", f"WARC-Target-URI: {clean}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(http) + len(payload)}"]
    if refers is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    return "\r\n".join([*head, "", ""]).encode() + http + payload + b"\r\n\r\n"


def read_records(archive: io.BufferedIOBase):
    """Headers (lower-case names), HTTP headers and payload of every record of an archive."""
    import zstandard

    dictionary = None
    lead = archive.read(8)
    if len(lead) == 8 and struct.unpack("<I", lead[:4])[0] == DICTIONARY_FRAME:
        dictionary = zstandard.ZstdCompressionDict(archive.read(struct.unpack("<I", lead[4:])[0]))
    else:
        archive.seek(0)
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(archive, read_across_frames=True), 1 << 20)

    def headers():
        found = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            found[name.lower()] = value
        return found

    while stream.readline():
        head = headers()
        before = int(head["content-length"])
        status = stream.readline()
        http, used = {}, len(status)
        while (line := stream.readline()).strip():
            used += len(line)
            name, _, value = line.decode().strip().partition(": ")
            http[name.lower()] = value
        payload = stream.read(before - used - len(line))
        stream.read(4)
        yield head, http, payload


def planned(pages: DataFrame) -> DataFrame:
    """A row per record to write: (kind, page_id, url, digest, size, html, refers_to, copy).

    Payloads are compared by SHA-1 and size. Each distinct payload travels about once and revisits
    travel without it, so a payload that a third of all pages share is no burden. Rows that repeat a
    page id stay apart: one is the response, the others revisit it.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"), F.octet_length(html).cast("long").alias("size"))
    answers = rows.groupBy("digest", "size").agg(F.max(F.struct("page_id", "url")).alias("page"), F.first("html").alias("html"))
    copies = rows.groupBy("digest", "size", "page_id", "url").agg(F.count(F.lit(1)).alias("n"))
    named = rows.groupBy("digest", "size").agg(F.max(F.struct("page_id", "url")).alias("answer"))
    others = F.col("n") - F.struct("page_id", "url").eqNullSafe(F.col("answer")).cast("long")
    revisits = copies.join(named, ["digest", "size"]).where(others > 0).select(
        F.lit("revisit").alias("kind"), "page_id", "url", "digest", "size", F.lit(None).cast("string").alias("html"),
        F.col("answer.page_id").alias("refers_to"), F.explode(F.sequence(F.lit(1).cast("long"), others)).alias("copy"))
    responses = answers.select(F.lit("response").alias("kind"), "page.page_id", "page.url", "digest", "size", "html",
                               F.lit(None).cast("long").alias("refers_to"), F.lit(0).cast("long").alias("copy"))
    return responses.unionByName(revisits)


def write_archives(pages: DataFrame, folder: str, date: str = CRAWLED, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` (null: empty) in ``folder``.

    Returns the files: (path, records). A file holds about ``file_bytes`` of records before
    compression; its dictionary is built from at most ``SAMPLE_BYTES`` of them, spread evenly.
    """

    def write(batches):
        import zstandard

        held, size, part, segment = [], 0, TaskContext.get().partitionId(), 0

        def flush():
            step = max(1, -(-size // SAMPLE_BYTES))
            try:
                trained = zstandard.train_dictionary(DICTIONARY_BYTES, [r[:DICTIONARY_BYTES] for r in held[::step]], level=3)
            except zstandard.ZstdError:  # too few records to learn from: the first one serves as it is
                trained = zstandard.ZstdCompressionDict(held[0][:DICTIONARY_BYTES], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words = trained.as_bytes()
            press = zstandard.ZstdCompressor(level=3, dict_data=trained)
            lead = struct.pack("<II", DICTIONARY_FRAME, len(words)) + words
            path = write_file(folder, f"pages-{part:06d}-{segment:04d}.warc.zst", [lead, *map(press.compress, held)])
            return pa.RecordBatch.from_pydict({"path": [path], "records": [len(held)]})

        for batch in batches:
            for kind, page, url, digest, n, html, refers, copy in zip(*(c.to_pylist() for c in batch.columns)):
                name = "" if page is None else page
                answer = None if kind == "response" else f"{'' if refers is None else refers}:0"
                sha = base64.b32encode(bytes.fromhex(digest)).decode()
                held.append(record(kind, f"{name}:{copy}", url, (html or "").encode(), sha, n, answer, date))
                size += len(held[-1])
                if size >= file_bytes:
                    yield flush()
                    held, size, segment = [], 0, segment + 1
        if held:
            yield flush()

    columns = ["kind", "page_id", "url", "digest", "size", "html", "refers_to", "copy"]
    return planned(pages).select(columns).mapInArrow(write, "path string, records long")


def read_archives(files: DataFrame) -> DataFrame:
    """A row per record of the listed archives.

    Columns: page_id, payload_bytes, payload_digest (base32 SHA-1), record_type, refers_to. A response
    whose payload doesn't match its digest raises an error.
    """

    def page(name: str) -> int | None:
        own = name.removeprefix("<urn:page:").partition(":")[0]
        return int(own) if own else None

    def read(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, at = open_folder(path)
                found = {name: [] for name in listed.names}
                with store.open_input_file(at) as archive:
                    for head, http, payload in read_records(archive):
                        digest, kind = head["warc-payload-digest"].removeprefix("sha1:"), head["warc-type"]
                        if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                            raise ValueError(f"{path}: damaged payload of {head['warc-record-id']}")
                        values = (page(head["warc-record-id"]), int(http["content-length"]), digest, kind, page(head["warc-refers-to"]) if kind == "revisit" else None)
                        for column, value in zip(found.values(), values):
                            column.append(value)
                yield pa.RecordBatch.from_pydict(found, schema=listed)

    listed = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
    return dealt(files.select("path"), files.count(), "path").mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write all pages as archives in the shared folder and read them back."""
    folder = scratch_path(pages.sparkSession, "archives")
    return read_archives(stored(write_archives(pages, folder), "archive-files"))
