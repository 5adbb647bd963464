"""Web archives (WARC 1.1): writing captures, reading records, assembling them.

A capture is what one visit to an address left: the request, the response (or,
if the same payload is archived already, a revisit record that refers to it)
and metadata.  Archives hold these as separate records which name each other by
``WARC-Concurrent-To``; ``assemble_captures`` puts them together again.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Record types that stand for a capture; others are concurrent to one.
CAPTURED = ("response", "revisit", "resource")
RECORD = ("record_id string, record_type string, target_uri string, date string, concurrent_to array<string>, refers_to string, "
          "content_type string, payload_digest string, payload_bytes long, truncated boolean, head string, payload binary")
BATCH_BYTES = 8 << 20


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base32: four digits for every 20 bits."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(data), i, 5), 16, 32), 4, "0") for i in range(1, 40, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(kind: str, key: Column) -> Column:
    digest = F.md5(F.concat(F.lit(kind), key.cast("string")))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _record(headers: dict[str, Column | str], block: Column) -> Column:
    """A record as text.  A header whose value is NULL is left out; line breaks
    in a value are escaped."""
    lines = [F.concat(F.lit(f"{name}: "), F.regexp_replace(F.regexp_replace(F.lit(value) if isinstance(value, str) else value, "\r", "%0D"), "\n", "%0A"))
             for name, value in headers.items()]
    size = F.concat(F.lit("Content-Length: "), F.octet_length(block))
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, size), F.lit("\r\n\r\n"), block)


def write_archives(captures: DataFrame, path: str) -> None:
    """Write one request, response or revisit, and metadata record per row.

    Columns: ``capture_id`` (unique, of any type that sorts), ``url``,
    ``captured_at`` (timestamp), ``request`` and ``response_head`` (HTTP heads),
    ``payload`` (text; NULL is empty) and ``metadata`` (fields as lines).  A NULL
    request or metadata gives no such record.  Of equal payloads, empty ones
    included, that with the smallest capture_id is a response and the others
    are revisits.  Payloads count as equal by SHA-256, since SHA-1, which the
    headers state, has known collisions.
    """
    payload = F.coalesce("payload", F.lit(""))
    captures = captures.withColumns({"payload": payload, "content": F.sha2(payload, 256)})
    first = captures.groupBy("content").agg(F.min("capture_id").alias("first_id"))
    own, original = _record_id("response", F.col("capture_id")), _record_id("response", F.col("first_id"))
    common = {"WARC-Target-URI": F.col("url"), "WARC-Date": F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")}
    digest = {"WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32_sha1(F.col("payload")))}
    head = F.concat("response_head", F.lit("\r\n\r\n"))
    http = "application/http;msgtype="
    response = _record({"WARC-Type": "response", "WARC-Record-ID": own, **common, **digest, "Content-Type": http + "response"}, F.concat(head, "payload"))
    revisit = _record({"WARC-Type": "revisit", "WARC-Record-ID": own, **common, **digest, "WARC-Profile": IDENTICAL_PAYLOAD,
                       "WARC-Refers-To": original, "Content-Type": http + "response"}, head)
    request = _record({"WARC-Type": "request", "WARC-Record-ID": _record_id("request", F.col("capture_id")), **common, "WARC-Concurrent-To": own,
                       "Content-Type": http + "request"}, F.concat("request", F.lit("\r\n\r\n")))
    metadata = _record({"WARC-Type": "metadata", "WARC-Record-ID": _record_id("metadata", F.col("capture_id")), **common, "WARC-Concurrent-To": own,
                        "Content-Type": "application/warc-fields"}, F.col("metadata"))
    visited = F.when(F.col("capture_id") == F.col("first_id"), response).otherwise(revisit)
    (captures.join(first, "content").select(F.explode(F.array_compact(F.array(request, visited, metadata))).alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))


def records(data: bytes, payloads: bool = True) -> Iterator[tuple]:
    """The records of one archive, plain or compressed, in the order of RECORD."""
    stream = gzip.GzipFile(fileobj=io.BytesIO(data)) if data[:2] == b"\x1f\x8b" else io.BytesIO(data)
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:80]!r}")
        headers: dict[str, list[str]] = {}
        while line := stream.readline().strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers.setdefault(name.lower(), []).append(value.strip())
        one = lambda name: headers.get(name, [None])[0]
        size, kind = int(one("content-length") or 0), one("warc-type")
        head, payload = b"", stream.read(size)
        truncated = len(payload) < size
        if (one("content-type") or "").startswith("application/http"):
            head, _, payload = payload.partition(b"\r\n\r\n")
        digest = one("warc-payload-digest") if kind == "revisit" else "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield (one("warc-record-id"), kind, one("warc-target-uri"), one("warc-date"), headers.get("warc-concurrent-to", []), one("warc-refers-to"),
               one("content-type"), digest and digest.removeprefix("sha1:"), None if kind == "revisit" else len(payload), truncated,
               head.decode("utf-8", "replace"), payload if payloads or kind not in CAPTURED else None)


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the archives under ``path``.

    ``payload_digest`` and ``payload_bytes`` are taken from the payload that was
    read; a revisit has the digest its header states and no size.  A record that
    ends early is marked ``truncated``.  Without ``payloads`` those of captures
    are read and measured but not returned.  A task holds one archive file.
    """
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("date", pa.string()),
                        ("concurrent_to", pa.list_(pa.string())), ("refers_to", pa.string()), ("content_type", pa.string()), ("payload_digest", pa.string()),
                        ("payload_bytes", pa.int64()), ("truncated", pa.bool_()), ("head", pa.string()), ("payload", pa.binary())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        as_batch = lambda rows: pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for row in records(content.as_py(), payloads):
                    rows.append(row)
                    size += 500 + len(row[-1] or b"")
                    if size >= BATCH_BYTES:
                        yield as_batch(rows)
                        rows, size = [], 0
                if rows:
                    yield as_batch(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD)


def assemble_captures(found: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture_id`` (the record id of its
    response, revisit or resource), ``captured`` (that record), and arrays
    ``requests`` and ``metadata`` in the order of their ids.

    Records belong together if one names the other as concurrent, or if both
    name a third; records that lead to no capture are left out.  A record
    repeated in the archives counts once.  For a revisit ``original`` is the
    record it refers to, NULL if that is missing.
    """
    whole = F.struct(*found.columns)
    captured = found.filter(F.col("record_type").isin(*CAPTURED)).dropDuplicates(["record_id"])
    others = found.filter(~F.col("record_type").isin(*CAPTURED)).dropDuplicates(["record_id"])
    named = others.select("record_id", F.explode("concurrent_to").alias("capture_id"))
    naming = captured.select(F.explode("concurrent_to").alias("record_id"), F.col("record_id").alias("capture_id"))
    direct = named.join(captured.select(F.col("record_id").alias("capture_id")), "capture_id", "left_semi").select("record_id", "capture_id").union(naming)
    over_third = named.withColumnRenamed("capture_id", "third").join(direct.withColumnRenamed("record_id", "third"), "third").select("record_id", "capture_id")
    parts = (others.withColumn("record", whole).select("record_id", "record_type", "record")
             .join(direct.union(over_third).distinct(), "record_id").groupBy("capture_id")
             .agg(*(F.array_sort(F.collect_list(F.when(F.col("record_type") == kind, F.col("record")))).alias(name)
                    for kind, name in (("request", "requests"), ("metadata", "metadata")))))
    originals = captured.filter("record_type <> 'revisit'").select(F.col("record_id").alias("sought"), whole.alias("original"))
    # Captures that refer to none seek a name of their own, as NULLs would all meet in one task.
    sought = F.coalesce("refers_to", F.concat(F.lit("none "), F.col("record_id")))
    return (captured.select(F.col("record_id").alias("capture_id"), sought.alias("sought"), whole.alias("captured"))
            .join(parts, "capture_id", "left").join(originals, "sought", "left")
            .select("capture_id", "captured", F.coalesce("requests", F.array()).alias("requests"), F.coalesce("metadata", F.array()).alias("metadata"), "original"))
