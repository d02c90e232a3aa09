"""Web pages as WARC archives with a two-level capture index.

:func:`write_archives` writes one WARC record per page.  A payload that several pages share is
stored once: the page with the largest id is a response, and the others are revisit records that
name it.  Archives are plain (uncompressed) WARC files, so a record can be read by its offset alone.

The capture index sorts captures by URL key, with the host reversed so that the pages of a domain
are neighbours, and cuts them into compressed blocks.  A sparse directory holds the first key of
each block.  :class:`CaptureIndex` searches the directory by bisection, reads that one block, and
reads the wanted record as a byte range of its archive.

All files are written and read through Spark's file systems, never through local paths.

Defined cases: a null html is an empty payload, a null url leaves the target out and gets an empty
key.  Rows that repeat the largest ``page_id`` of a shared payload are all responses.  A null
``page_id`` is written as an empty name and read back as null.  Other columns are not read.
"""

from __future__ import annotations

import hashlib
import json
import re
import zlib
from bisect import bisect_left
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dirkit.llm.tables import written
from dirkit.sources.storage import fresh_folder

#: Payloads of fewer bytes are always stored in full.
MIN_SHARED_BYTES = 1000
#: Aimed size of an archive file, which is read as a whole by one task.
FILE_BYTES = 32 << 20
#: Captures in an index block; more if the directory would pass MAX_BLOCKS entries.
BLOCK_CAPTURES = 3000
MAX_BLOCKS = 1_000_000

_END = "\r\n\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = ("url_key string, page_id long, record_type string, payload_bytes long, payload_digest string, "
           "refers_to long, file string, offset long, length long")


#: Characters that can't stand in a record's header.
UNSAFE = r"[\x00-\x20\x7f]"


def url_key(url: str | None) -> str:
    """``http://www.a.example.com:80/x?y#z`` as ``com,example,a)/x?y``."""
    if not url:
        return ""
    try:
        parts = urlsplit(re.sub(UNSAFE, "%20", url))
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> str:
    """Write ``pages`` (page_id, url, html) as WARC files to the new ``folder`` and return it."""
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"),
                         F.octet_length(html).alias("size"), F.sha1(F.encode(html, "UTF-8")).alias("digest"))
    # Written first, so that Spark knows its size when it plans the join and need not shuffle the pages.
    shared = written(pages.where(F.col("size") >= MIN_SHARED_BYTES).groupBy("digest")
                         .agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
                         .where("n > 1").drop("n"), "shared-payloads")
    mean = pages.agg(F.avg("size").alias("mean")).first()["mean"] or 0
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    revisit = F.col("stored").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("stored"))
    block = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                     F.col("size"), F.lit(_END), F.when(revisit, "").otherwise(F.col("html")))
    line = lambda key, value: F.concat(F.lit(f"{key}: "), value)
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", name("page_id")), F.lit(f"WARC-Date: {date}"),
        line("WARC-Target-URI", F.regexp_replace("url", UNSAFE, "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, line("WARC-Refers-To", name("stored"))), F.when(revisit, F.lit(f"WARC-Profile: {_REVISIT}")),
        F.lit("Content-Type: application/http;msgtype=response"), line("Content-Length", F.octet_length("block")))
    records = (pages.join(shared, F.when(F.col("size") >= MIN_SHARED_BYTES, pages["digest"]) == shared["digest"], "left")
               .select("page_id", "url", "size", "stored", pages["digest"], block.alias("block"))
               .select(F.concat(head, F.lit(_END), F.col("block")).alias("value")))
    records.write.option("lineSep", _END).option("maxRecordsPerFile", max(1, int(FILE_BYTES / (mean + 600)))).text(folder)
    return folder


def parse_archive(content: bytes):
    """(offset, length, headers, HTTP head, payload) of each record of a WARC file."""
    at = 0
    while at < len(content):
        body = content.index(b"\r\n\r\n", at) + 4
        headers = dict(h.split(": ", 1) for h in content[at:body - 4].decode("utf-8", "replace").split("\r\n")[1:])
        end = body + int(headers["Content-Length"])
        http = content.index(b"\r\n\r\n", body) + 4
        yield at, end - at, headers, content[body:http], content[http:end]
        at = end + 4


def _page_of(name: str | None) -> int | None:
    digits = (name or "")[len("<urn:page:"):-1]
    return int(digits) if digits else None


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """One row of :data:`CAPTURE` per record of the archives in ``folder``.  Payloads are hashed again, and a record
    that does not match its digest is an error."""

    def scan(frames):
        for frame in frames:
            for path, content in zip(frame["path"], frame["content"]):
                rows = []
                for at, length, headers, http, payload in parse_archive(content):
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    kind = headers["WARC-Type"]
                    size = int(http.split(b"Content-Length: ", 1)[1].split(b"\r\n", 1)[0])
                    if kind == "response" and (hashlib.sha1(payload).hexdigest(), len(payload)) != (digest, size):
                        raise ValueError(f"damaged record at {at} of {path}")
                    rows.append((url_key(headers.get("WARC-Target-URI")), _page_of(headers["WARC-Record-ID"]), kind, size,
                                 digest, _page_of(headers.get("WARC-Refers-To")), path, at, length))
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in CAPTURE.split(", ")]).astype(
                    {"page_id": "Int64", "refers_to": "Int64"})

    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
            .select("path", "content").mapInPandas(scan, CAPTURE))


def write_index(captures: DataFrame, folder: str) -> str:
    """Write the index of ``captures`` to the new ``folder``: sorted compressed blocks, each with its first key."""
    captures = written(captures, "captures")  # range partitioning reads its input twice
    size = max(BLOCK_CAPTURES, -(-captures.count() // MAX_BLOCKS))
    columns = [c for c in captures.columns if c != "url_key"]

    def block(rows):
        lines = [f"{key} {json.dumps(rest)}" for key, rest in rows]
        return rows[0][0], rows[-1][0], len(rows), zlib.compress("\n".join(lines).encode())

    def compress(frames):
        held = []
        for frame in frames:
            plain = frame.astype(object).where(frame.notna(), None)
            held += zip(plain["url_key"], plain[columns].to_dict("records"))
            full = len(held) // size * size
            yield pd.DataFrame([block(held[i:i + size]) for i in range(0, full, size)],
                               columns=["first_key", "last_key", "n", "block"])
            held = held[full:]
        if held:
            yield pd.DataFrame([block(held)], columns=["first_key", "last_key", "n", "block"])

    (captures.repartitionByRange("url_key", "page_id", "offset").sortWithinPartitions("url_key", "page_id", "offset")
     .mapInPandas(compress, "first_key string, last_key string, n long, block binary").write.parquet(folder))
    return folder


def _lines(block: bytes):
    for line in zlib.decompress(block).decode().split("\n"):
        key, _, rest = line.partition(" ")
        yield key, json.loads(rest)


def indexed_captures(spark: SparkSession, folder: str) -> DataFrame:
    """All captures of the index in ``folder``."""
    def expand(frames):
        names = [c.split()[0] for c in CAPTURE.split(", ")]
        for frame in frames:
            for block in frame["block"]:
                yield pd.DataFrame([{"url_key": k, **rest} for k, rest in _lines(block)], columns=names).astype(
                    {"page_id": "Int64", "refers_to": "Int64"})

    return spark.read.parquet(folder).select("block").mapInPandas(expand, CAPTURE)


class CaptureIndex:
    """Finds single captures.  Holds the sparse directory (MAX_BLOCKS entries at most) in memory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.blocks = spark, spark.read.parquet(folder)
        self.directory = sorted(tuple(r) for r in self.blocks.select("last_key", "first_key").distinct().collect())

    def find(self, url: str) -> list[dict]:
        """The captures of ``url``."""
        key, found = url_key(url), []
        at = bisect_left(self.directory, (key, ""))
        while at < len(self.directory) and self.directory[at][1] <= key:
            last, first = self.directory[at]
            for row in self.blocks.where((F.col("first_key") == first) & (F.col("last_key") == last)).select("block").collect():
                lines = list(_lines(row["block"]))
                i = bisect_left(lines, key, key=lambda x: x[0])
                while i < len(lines) and lines[i][0] == key:
                    found.append({"url_key": key, **lines[i][1]})
                    i += 1
            at += 1
        return found

    def payload(self, capture: dict) -> bytes:
        """The payload of a response capture, read as a byte range of its archive."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(capture["file"])
        stream = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).open(path)
        try:
            stream.seek(capture["offset"])
            record = jvm.org.apache.commons.io.IOUtils.toByteArray(stream, int(capture["length"]))
        finally:
            stream.close()
        return next(parse_archive(bytes(record)))[4]


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, index the archives and return what the index holds about each page."""
    archives = write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), fresh_folder(spark, "archives"))
    index = write_index(read_captures(spark, archives), fresh_folder(spark, "capture-index"))
    return indexed_captures(spark, index).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                                 "refers_to", "url_key", "file", "offset", "length")
