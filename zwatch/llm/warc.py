"""Write pages as web archives that store each payload once, and read them back.

Payload digests are counted from headers alone, and each repeated digest names
the record with the smallest page id as the original response. Every other
record with that payload becomes a revisit record, which refers to the response
by its record id, address and date, and has no payload. All records get fresh
headers. The pages themselves stay where they are while at most
``BROADCAST_ROWS`` payloads repeat; with more, they are shuffled once by digest.

Archives hold one gzip member per record, as web archive readers expect. They
are written by Spark's text writer, so they can go to any store Spark writes to
and appear only when their task commits.

Null payloads count as empty. A page without an id is a revisit if any page
with an id has its payload, else a response; of rows that repeat the smallest
id, all are responses. Rows that are equal in id and address share a record id.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zwatch.sources.staging import broadcast_if_small, shared_folder, stored
from zwatch.sources.tables import read_table

#: Records per archive file are chosen so that a file holds about so many payload bytes.
ARCHIVE_BYTES = 64 << 20
#: The date of every fresh header, unless the caller gives one.
DATE = "2026-01-01T00:00:00Z"

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: A gzip member that unpacks to nothing.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)

RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base-32 SHA-1; five hex digits make four base-32 digits."""
    hexes = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(hexes, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(pages: DataFrame) -> DataFrame:
    """pages (page_id, url, payload) with payload_digest and original.

    ``original`` holds page_id and url of the earlier record that has the
    payload; it is null for responses.
    """
    hashed = pages.withColumn("payload_digest", base32_sha1(F.col("payload")))
    smallest = F.min(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url")))
    originals = stored(hashed.groupBy("payload_digest").agg(smallest.alias("first"), F.count("*").alias("n"))
                       .filter("n > 1 and first is not null").drop("n"), "repeated-payloads")
    is_first = F.col("page_id").eqNullSafe(F.col("first.page_id"))
    return (hashed.join(broadcast_if_small(originals), "payload_digest", "left")
            .withColumn("original", F.when(~is_first, F.col("first"))).drop("first"))


def record_id(page_id: int | None, url: str | None) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url}').urn}>"


def target_uri(url: str | None) -> str | None:
    return None if url is None else "".join(url.split())


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, original: dict | None,
                 date: str) -> bytes:
    """One archive record. X-Page-ID, X-Refers-To-Page-ID and X-Payload-Length carry what readers need."""
    block = HTTP_HEAD + (payload if original is None else b"")
    fields = {
        "WARC-Type": "response" if original is None else "revisit", "WARC-Record-ID": record_id(page_id, url),
        "WARC-Date": date, "WARC-Target-URI": target_uri(url), "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if original is not None:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": record_id(original["page_id"], original["url"]),
            "WARC-Refers-To-Target-URI": target_uri(original["url"]), "WARC-Refers-To-Date": date,
            "X-Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "X-Page-ID": page_id, "X-Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, date: str = DATE) -> None:
    """Write resolved pages to gzipped archive files in a new folder."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = []
            for row in zip(*(batch[name] for name in ("page_id", "url", "payload", "payload_digest", "original"))):
                member = gzip.compress(record_bytes(*(x.as_py() for x in row), date), 6, mtime=0)
                # The writer ends each row with a zero byte, which is the last byte of every
                # member of less than 16 MiB; an empty member gives longer ones that ending.
                members.append((member if member[-1] == 0 else member + EMPTY_MEMBER)[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], names=["member"])

    mean = pages.agg(F.avg(F.length("payload"))).first()[0] or 0
    (pages.select("page_id", "url", "payload", "payload_digest", "original").mapInArrow(run, "member binary")
     .select(F.col("member").cast("string").alias("value"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", max(1, int(ARCHIVE_BYTES // (mean + 1024)))).text(path))


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of an unpacked archive."""
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"not the start of a record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline()) != b"\r\n":
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        block = stream.read(int(fields["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('WARC-Record-ID')} is cut short")
        yield fields, block


def read_archives(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """One row per record of the archives; with_payload adds the payload (null for revisits)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {name: pa.int64() for name in ("page_id", "payload_bytes", "refers_to")}
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for fields, block in parse_records(gzip.open(io.BytesIO(content.as_py()))):
                    whole = lambda name: int(fields[name]) if name in fields else None
                    row = {"page_id": whole("X-Page-ID"), "url": fields.get("WARC-Target-URI"),
                           "payload_bytes": whole("X-Payload-Length"),
                           "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                           "record_type": fields["WARC-Type"], "refers_to": whole("X-Refers-To-Page-ID")}
                    if with_payload:
                        row["payload"] = block[len(HTTP_HEAD):] if row["record_type"] == "response" else None
                    rows.append(row)
                for first in range(0, len(rows), 1000):
                    part = rows[first:first + 1000]
                    kinds = {n: number.get(n, pa.binary() if n == "payload" else pa.string()) for n in part[0]}
                    yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in part], k) for n, k in kinds.items()],
                                                     names=list(kinds))

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(run, RECORDS + (", payload binary" if with_payload else ""))


def archive_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write pages (page_id, url, html) as archives to a new folder and return what the archives hold."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    write_archives(resolve_revisits(pages.select("page_id", "url", payload.alias("payload"))), path)
    return read_archives(pages.sparkSession, path)


def run_archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages of a folder, written as archives and read back."""
    records = archive_pages(read_table(spark, folder, "pages"), shared_folder(spark, "archives"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
