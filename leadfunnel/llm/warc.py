"""WARC archives with revisit records for repeated payloads.

Payloads are digested, and the digests alone are grouped to find the original response of each
payload.  Every other record of that payload becomes a revisit that refers to it.  Spark's text
writer separates rows by the two line ends that close a WARC record, so each part file is a
valid archive, on any file system that Spark can reach.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CLOSE = "\r\n\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE32_HEX = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base32, as WARC headers write it."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), BASE32_HEX, BASE32)


def resolve_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """(page_id, url, html, payload_digest, refers_to): refers_to is null for original responses.

    Of equal payloads of at least ``least_bytes`` bytes, the one with the smallest page_id is the
    original.  A null payload counts as empty, and null page ids are never originals.  Repeated
    rows of one page stay as they are.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html"), payload_digest(payload.cast("binary")).alias("payload_digest"))
    repeated = (
        pages.where(F.octet_length("html") >= least_bytes)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .select("payload_digest", "original")
    )
    refers_to = F.when(F.col("original") != F.col("page_id"), F.col("original")).alias("refers_to")
    return pages.join(repeated, "payload_digest", "left").select("page_id", "url", "html", "payload_digest", refers_to)


def record_id(page_id: Column) -> Column:
    """A name for a page's record: an address of the form urn:uuid made from the page id."""
    digest = F.md5(F.concat(F.lit("page:"), page_id.cast("string")).cast("binary"))
    return F.regexp_replace(digest, r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")


def write_archives(resolved: DataFrame, path: str, date: str) -> None:
    """Write one record per row as compressed WARC files under ``path``, which must be new.

    Revisits have headers only.  ``date`` is the WARC-Date of the records, e.g. 2024-05-01T00:00:00Z.
    """
    revisit = F.col("refers_to").isNotNull()
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    size = F.octet_length("html").cast("string")
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", record_id(F.col("page_id"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " ")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("WARC-X-Page-ID", F.col("page_id").cast("string")),
        line("WARC-X-Payload-Length", size),
        F.when(revisit, line("WARC-Refers-To", record_id(F.col("refers_to")))).otherwise(""),
        F.when(revisit, line("WARC-X-Refers-To-Page-ID", F.col("refers_to").cast("string"))).otherwise(""),
        F.when(revisit, line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(""),
        line("Content-Length", F.when(revisit, "0").otherwise(size)),
        F.lit("\r\n"),
        F.when(revisit, "").otherwise(F.col("html")),
    )
    resolved.select(record).write.option("lineSep", CLOSE).option("compression", "gzip").text(path)


def parse_records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, content) of each record, from the pieces between ``CLOSE`` in an archive.

    Content may hold ``CLOSE`` itself; Content-Length says where it ends.
    """
    close, rest = CLOSE.encode(), b""
    while True:
        rest = rest.lstrip(b"\r\n")
        while close not in rest:
            piece = next(pieces, None)
            if piece is None:
                return
            rest = (rest + piece + close).lstrip(b"\r\n")
        head, _, rest = rest.partition(close)
        headers = dict(re.findall(r"([^\r\n:]+): ([^\r\n]*)", head.decode()))
        length = int(headers["Content-Length"])
        found, size = [rest], len(rest)
        while size < length:
            found.append(next(pieces) + close)
            size += len(found[-1])
        content = b"".join(found)
        yield headers, content[:length]
        rest = content[length:]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of each record under ``path``.

    The payload of each response is checked against its length and digest.
    """
    names = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    types = pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (piece for batch in batches for piece in batch.column(0).cast(pa.binary()).to_pylist())
        rows = []
        for headers, content in parse_records(pieces):
            digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
            if headers["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(content).digest()).decode() != digest:
                raise ValueError(f"record {headers['WARC-Record-ID']} does not match its digest")
            number = lambda name: int(headers[name]) if name in headers else None
            rows.append((number("WARC-X-Page-ID"), number("WARC-X-Payload-Length"), digest, headers["WARC-Type"], number("WARC-X-Refers-To-Page-ID")))
            if len(rows) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return spark.read.option("lineSep", CLOSE).text(path).mapInArrow(run, schema)
