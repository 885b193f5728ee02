"""WARC archives as a chunked record table.

A page becomes one logical record.  A payload longer than a chunk is written
as several segments (the standard's continuation records), so neither the
writer nor the reader ever holds more than one chunk of it.  Archives are
written and read through Spark, on whatever file system the path names, one
gzip file per task.

Of pages with equal payloads only one carries the payload; the others are
revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examstat.session import materialize, work_dir

CHUNK_CHARS = 1 << 20
WRITTEN_AT = "2000-01-01T00:00:00Z"
IDENTIFIER = "urn:page:"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
CHUNKS = "page_id long, url string, record_type string, refers_to long, chunk int, data string, payload_bytes long, payload_digest string"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1 of a binary column.

    Five hexadecimal digits are four base32 digits.
    """
    hexadecimal = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(hexadecimal, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def with_record_types(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``payload`` and the record each page becomes.

    Among equal payloads of at least ``min_bytes`` the largest ``page_id`` is
    the response and the others revisit it.  A null page is an empty payload.
    Rows without an id are left out: nothing could refer to them.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.where(F.col("page_id").isNotNull())
    digests = materialize(pages.select(F.col("page_id").cast("long").alias("_id"),
                                       F.octet_length(payload).cast("long").alias("payload_bytes"),
                                       base32_sha1(payload.cast("binary")).alias("payload_digest")), "payloads")
    shared = (digests.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest")
              .agg(F.max("_id").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1"))
    revisit = F.col("_first") > F.col("_id")
    records = digests.join(shared, "payload_digest", "left").select(
        "_id", "payload_bytes", "payload_digest",
        F.when(revisit & (F.col("payload_bytes") >= min_bytes), F.col("_first")).alias("refers_to"))
    records = records.dropDuplicates(["_id"])
    return (pages.join(records, pages["page_id"] == records["_id"])
            .select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"), "payload_bytes",
                    "payload_digest", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")
                    .alias("record_type"), "refers_to"))


def _field(name: str, value: Column) -> Column:
    """One header line, or nothing for a null value."""
    return F.coalesce(F.concat(F.lit(name + ": "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def write_archives(records: DataFrame, path: str, chunk_chars: int = CHUNK_CHARS) -> None:
    """Write the rows of :func:`with_record_types` as gzip WARC files under ``path``.

    Tabs and line ends in a URL, which would break the header, are
    percent-encoded.  The chunks of a record stay together and in order.
    """
    last = F.when(F.col("record_type") == "revisit", 0).otherwise(
        F.greatest(F.lit(0), F.floor((F.length("payload") - 1) / chunk_chars)))
    chunks = records.withColumn("chunk", F.explode(F.sequence(F.lit(0), last.cast("int"))))
    data = F.when(F.col("record_type") == "revisit", F.lit("")).otherwise(
        F.substring(F.col("payload"), F.col("chunk") * chunk_chars + 1, F.lit(chunk_chars)))
    url = F.col("url")
    for code in (9, 10, 13):
        url = F.replace(url, F.lit(chr(code)), F.lit(f"%{code:02X}"))
    first = F.col("chunk") == 0
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        _field("WARC-Type", F.when(first, F.col("record_type")).otherwise("continuation")),
        _field("WARC-Record-ID", F.concat(F.lit(f"<{IDENTIFIER}"), "page_id",
                                          F.when(first, "").otherwise(F.concat(F.lit("#"), F.col("chunk") + 1)), F.lit(">"))),
        _field("WARC-Date", F.lit(WRITTEN_AT)),
        _field("WARC-Target-URI", url),
        _field("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha1:"), "payload_digest"))),
        _field("WARC-Refers-To", F.concat(F.lit(f"<{IDENTIFIER}"), "refers_to", F.lit(">"))),
        _field("WARC-Profile", F.when(F.col("record_type") == "revisit", F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        _field("WARC-Segment-Number", F.when(last > 0, F.col("chunk") + 1)),
        _field("WARC-Segment-Origin-ID", F.when(~first, F.concat(F.lit(f"<{IDENTIFIER}"), "page_id", F.lit(">")))),
        _field("WARC-Payload-Length", F.when(first, F.col("payload_bytes"))),
        _field("Content-Length", F.octet_length("data")), F.lit("\r\n"))
    # The writer ends each row with the first line end after a record; the row brings the second.
    (chunks.withColumn("data", data).select(F.concat(head, "data", F.lit("\r\n")).alias("value"))
     .write.option("lineSep", "\r\n").option("compression", "gzip").text(path))


def _number(identifier: str | None) -> int | None:
    return int(identifier.strip("<>").removeprefix(IDENTIFIER).partition("#")[0]) if identifier else None


def parse_records(lines: Iterable[str]) -> Iterator[tuple]:
    """Chunks of the WARC records in ``lines`` (without their ``\\n``), in order.

    The payload is read by its declared length.  The digest runs along over
    the chunks of a record; its last chunk carries the length and digest that
    were found, the others null.
    """
    stream = iter(lines)
    found = None  # the record whose chunks are being read: digest, bytes so far, bytes declared
    for line in stream:
        if not line.startswith("WARC/"):
            continue
        head = {}
        for field in stream:
            name, colon, value = field.rstrip("\r").partition(": ")
            if not colon:
                break
            head[name] = value
        length, size, parts = int(head["Content-Length"]), 0, []
        while size < length:
            part = next(stream) + "\n"
            size += len(part.encode())
            parts.append(part)
        # What follows the payload on its last line is the record's end.
        data = "".join(parts)
        data = data[:len(data) - (size - length)] if size > length else data
        kind, revisit = head["WARC-Type"], head["WARC-Type"] == "revisit"
        if kind != "continuation":
            found = [hashlib.sha1(), 0, int(head["WARC-Payload-Length"]), kind, int(head.get("WARC-Segment-Number", 1)),
                     head["WARC-Payload-Digest"].removeprefix("sha1:"), _number(head.get("WARC-Refers-To"))]
        encoded = data.encode()
        found[0].update(encoded)
        found[1] += len(encoded)
        done = revisit or found[1] == found[2]
        digest = None
        if done:
            digest = found[5] if revisit else base64.b32encode(found[0].digest()).decode()
            if digest != found[5]:
                raise ValueError(f"payload of {head['WARC-Record-ID']} does not match its digest")
        yield (_number(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), found[3], found[6],
               int(head.get("WARC-Segment-Number", 1)) - 1, data, found[2] if done else None, digest)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The chunk rows of all archives under ``path``: record, chunk number, data.

    A gzip file is read by one task from start to end, line by line.  The last
    chunk of a record carries ``payload_bytes`` and ``payload_digest``, checked
    against the payload (for a revisit: as declared).
    """
    columns = [c.split()[0] for c in CHUNKS.split(", ")]

    def parse(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, held = [], 0
        for row in parse_records(line for batch in batches for line in batch["value"]):
            rows.append(row)
            held += len(row[5]) + 200
            if held > 1 << 24:
                yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "Int64"})
                rows, held = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "Int64"})

    return spark.read.option("lineSep", "\n").text(path).mapInPandas(parse, CHUNKS)


def archive_pages(pages: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``pages`` as archives (default: a fresh work folder) and index what is read back."""
    path = path or work_dir(pages.sparkSession, "warc")
    write_archives(with_record_types(pages), path)
    chunks = read_archives(pages.sparkSession, path)
    return (chunks.where(F.col("payload_digest").isNotNull())
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"))
