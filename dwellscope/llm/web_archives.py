"""Converting legacy ARC archives to WARC.

Both formats are read as a stream of lines, so an archive of any length is parsed in the memory of its
largest record.  Archives have to be gzip files: Spark reads these whole and in order.  Records are written
with Spark's text writer, and every path may be on any file system that Spark knows.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD = ("record_id string, type string, target_uri string, date string, ip string, mime string, "
          "refers_to string, refers_to_uri string, payload_digest string, payload_bytes long, head binary, payload binary")
#: Bytes of records handed on at a time.
CHUNK = 8_000_000


class ArchiveStream:
    """Reads lines and counted bytes from the lines of archive files."""

    def __init__(self, batches: Iterator[pd.DataFrame]):
        self.lines = (line for batch in batches for line in batch.value)
        self.rest = b""

    def line(self) -> bytes | None:
        """The next line without its end; None after the last one."""
        if self.rest:
            line, _, self.rest = self.rest.partition(b"\n")
            return line
        return next(self.lines, None)

    def take(self, size: int) -> bytes:
        """The next ``size`` bytes, or what is left of them."""
        parts, found = [self.rest], len(self.rest)
        while found < size and (line := next(self.lines, None)) is not None:
            parts += [line, b"\n"]
            found += len(line) + 1
        whole = b"".join(parts)
        self.rest = whole[size:]
        return whole[:size]


def payload_digest(payload: bytes) -> str:
    """The bare upper-case base32 SHA-1 of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def split_http(body: bytes) -> tuple[bytes, bytes]:
    """(header, payload) of an HTTP response; all is payload if there is no HTTP header."""
    if body.startswith(b"HTTP/"):
        ends = [(at + len(mark), at) for mark in (b"\r\n\r\n", b"\n\n") if (at := body.find(mark)) >= 0]
        if ends:
            return body[:min(ends)[0]], body[min(ends)[0]:]
    return b"", body


def arc_records(stream: ArchiveStream) -> Iterator[tuple]:
    """The records of ARC files of version 1 or 2 as rows of ``RECORD``.

    An archive starts with a block about itself, whose first line gives the version and whose second line
    names the fields of all following header lines.  The last field is always the length.
    """
    fields = ["url", "ip-address", "archive-date", "content-type", "archive-length"]
    while (line := stream.line()) is not None:
        if not line.strip():
            continue
        values = line.decode("utf-8", "replace").strip().split(" ")
        about = values[0].startswith("filedesc://")
        # The block about the archive itself keeps to the first version's fields in either version.
        header = dict(zip(fields[:4] if about else fields, values))
        if not values[-1].isdigit():
            raise ValueError(f"not an ARC header line: {line[:200]!r}")
        body = stream.take(int(values[-1]))
        if about:
            names = body.split(b"\n")[1].decode().lower().split()
            fields = names or fields
        day = header.get("archive-date", "").ljust(14, "0")
        date = f"{day[:4]}-{day[4:6]}-{day[6:8]}T{day[8:10]}:{day[10:12]}:{day[12:14]}Z"
        head, payload = (b"", body) if about else split_http(body)
        digest = payload_digest(payload)
        own = uuid.uuid5(uuid.NAMESPACE_URL, f"{header['url']} {date} {digest}")
        yield (f"<urn:uuid:{own}>", "warcinfo" if about else "response" if head else "resource", header["url"], date,
               header.get("ip-address"), header.get("content-type"), None, None, digest, len(payload), head, payload)


def warc_records(stream: ArchiveStream) -> Iterator[tuple]:
    """The records of WARC files as rows of ``RECORD``; digests of whole payloads are worked out anew."""
    while (line := stream.line()) is not None:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:200]!r}")
        header = {}
        while (line := (stream.line() or b"").strip()):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            header[name.lower()] = value.strip()
        head, payload = split_http(stream.take(int(header["content-length"])))
        kind, digest = header["warc-type"], header.get("warc-payload-digest", "").removeprefix("sha1:")
        size = int(header.get("x-payload-length", len(payload)))
        if kind != "revisit":
            digest, size = payload_digest(payload), len(payload)
        yield (header["warc-record-id"], kind, header.get("warc-target-uri"), header["warc-date"],
               header.get("warc-ip-address"), header.get("content-type"), header.get("warc-refers-to"),
               header.get("warc-refers-to-target-uri"), digest, size, head, payload)


def read_archive(spark: SparkSession, path: str, records) -> DataFrame:
    """The records in the gzip files at ``path``, parsed by ``arc_records`` or ``warc_records``."""
    names = [part.split()[0] for part in RECORD.split(", ")]

    def parsed(batches):
        rows, size = [], 0
        for row in records(ArchiveStream(batches)):
            rows.append(row)
            size += len(row[-1]) + 500
            if size > CHUNK:
                yield pd.DataFrame(rows, columns=names)
                rows, size = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=names)

    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").cast("binary").alias("value"))
    return lines.mapInPandas(parsed, RECORD)


def with_revisits(records: DataFrame, prefer: Column, least_bytes: int = 0) -> DataFrame:
    """Of responses with equal payloads, the one with the largest ``prefer`` stays; the others revisit it.

    Payloads shorter than ``least_bytes`` are kept every time.  Equal values of ``prefer`` are decided by
    record id.
    """
    able = (F.col("type") == "response") & (F.col("payload_bytes") >= least_bytes)
    first = (records.where(able).groupBy("payload_digest").agg(
        F.count("*").alias("n"), F.max(F.struct(prefer.alias("p"), "record_id", "target_uri", "date")).alias("first"))
        .where("n > 1").select(F.col("payload_digest").alias("digest"), "first"))
    again = F.expr("first is not null and first.record_id <> record_id")
    joined = records.join(first, able & (F.col("payload_digest") == F.col("digest")), "left")
    return joined.select(
        "record_id", F.when(again, "revisit").otherwise(F.col("type")).alias("type"), "target_uri", "date", "ip", "mime",
        F.when(again, F.col("first.record_id")).alias("refers_to"),
        F.when(again, F.col("first.target_uri")).alias("refers_to_uri"),
        F.when(again, F.col("first.date")).alias("refers_to_date"), "payload_digest", "payload_bytes", "head",
        F.when(~again, F.col("payload")).otherwise(F.lit(b"")).alias("payload"))


def write_warc(records: DataFrame, path: str) -> None:
    """Writes records as gzip WARC/1.1 files into the new folder ``path``."""
    def field(name: str, value) -> Column:
        return F.concat(F.lit(f"\r\n{name}: "), value)  # null, and so left out, for a null value

    http = F.length("head") > 0
    mime = (F.when(http, F.lit("application/http; msgtype=response"))
            .otherwise(F.coalesce("mime", F.lit("application/octet-stream"))))
    header = F.concat_ws(
        "", F.lit("WARC/1.1"), field("WARC-Type", F.col("type")), field("WARC-Record-ID", F.col("record_id")),
        field("WARC-Date", F.col("date")), field("WARC-Target-URI", F.col("target_uri")),
        field("WARC-IP-Address", F.col("ip")), field("WARC-Refers-To", F.col("refers_to")),
        field("WARC-Refers-To-Target-URI", F.col("refers_to_uri")), field("WARC-Refers-To-Date", F.col("refers_to_date")),
        F.when(F.col("type") == "revisit", F.lit(
            "\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        field("X-Payload-Length", F.col("payload_bytes").cast("string")), field("Content-Type", mime),
        field("Content-Length", (F.length("head") + F.length("payload")).cast("string")), F.lit("\r\n\r\n"))
    # The writer's line end completes the two that close a record.
    record = F.concat(header.cast("binary"), F.col("head"), F.col("payload"), F.lit(b"\r\n")).cast("string")
    records.select(record.alias("value")).write.option("lineSep", "\r\n").option("compression", "gzip").text(path)


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, prefer: Column | None = None,
                least_bytes: int = 0) -> DataFrame:
    """Converts the ARC files at ``arc_path`` and returns the records read back from ``warc_path``.

    Identifiers follow from address, time and payload, so converting again gives the same records.  By
    default the latest of several equal payloads stays whole.  An archive without records gives none.
    """
    records = read_archive(spark, arc_path, arc_records)
    write_warc(with_revisits(records, F.col("date") if prefer is None else prefer, least_bytes), warc_path)
    return read_archive(spark, warc_path, warc_records)
