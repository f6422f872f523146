"""Write web captures as WARC records and assemble them again.

A capture is a response (or a revisit of an equal one), the request that led to
it and a metadata record. The latter two name the response they belong to, and
reading joins the three into one nested row.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.session import scratch_path
from shelfwatch.sources.tables import table_path

END = "\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, "
          "payload_digest string, payload_bytes long, digest_fits boolean, payload binary")


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a string's UTF-8 bytes in upper-case base 32, as archives write it."""
    digits = F.concat(*[F.lpad(F.conv(F.substring(F.sha1(payload), i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(fields: list[tuple[str, Column]], block: Column) -> Column:
    """A record without its last line feed; a field whose value is null is left out."""
    lines = [F.lit("WARC/1.1" + END)]
    lines += [F.coalesce(F.concat(F.lit(name + ": "), value, F.lit(END)), F.lit("")) for name, value in fields]
    return F.concat(*lines, F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(END + END),
                    block, F.lit("\r\n\r"))


def write_captures(pages: DataFrame, path: str, least_bytes: int = 0, captured_at: datetime | None = None) -> None:
    """Write a response or revisit, a request and a metadata record per row of ``pages``.

    The payload is ``html`` (null: empty). Of equal payloads of at least
    ``least_bytes`` bytes, the one with the largest ``page_id`` is the response
    and the others revisit it. Line breaks in a URL are written as ``%0A`` and
    ``%0D``; a null URL as none. Rows without ``page_id`` can't be named and are
    left out; repeated ones are written again. All records bear the date
    ``captured_at``, by default the time of writing. Extra columns are ignored. Spark's writer commits the compressed
    files, each a sequence of whole records.
    """
    html = F.coalesce("html", F.lit(""))
    pages = (pages.where("page_id IS NOT NULL").select("page_id", "url", html.alias("html"))
             .withColumn("digest", base32_sha1(F.col("html"))))
    holders = (pages.where(F.octet_length("html") >= least_bytes).groupBy("digest")
               .agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n"))
    name = lambda kind, of: F.concat(F.lit(f"<urn:capture:{kind}:"), of.cast("string"), F.lit(">"))
    pages = (pages.join(holders, "digest", "left")
             .withColumn("refers_to", F.when(F.col("holder") != F.col("page_id"), name("response", F.col("holder"))))
             .withColumn("url", F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")))
    seen = F.col("refers_to").isNotNull()
    own = name("response", F.col("page_id"))
    host = F.regexp_extract(F.coalesce("url", F.lit("")), r"://([^/?#]*)", 1)
    answer = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=UTF-8{END}Content-Length: "),
                      F.octet_length("html").cast("string"), F.lit(END + END), F.when(seen, "").otherwise(F.col("html")))
    date = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    named = [("WARC-Date", F.lit(date)), ("WARC-Target-URI", F.col("url"))]
    records = F.array(
        _record([("WARC-Type", F.when(seen, "revisit").otherwise("response")), ("WARC-Record-ID", own), *named,
                 ("WARC-Profile", F.when(seen, REVISIT)), ("WARC-Refers-To", F.col("refers_to")),
                 ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
                 ("Content-Type", F.lit("application/http; msgtype=response"))], answer),
        _record([("WARC-Type", F.lit("request")), ("WARC-Record-ID", name("request", F.col("page_id"))), *named,
                 ("WARC-Concurrent-To", own), ("Content-Type", F.lit("application/http; msgtype=request"))],
                F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(f" HTTP/1.1{END}Host: "), host, F.lit(END + END))),
        _record([("WARC-Type", F.lit("metadata")), ("WARC-Record-ID", name("metadata", F.col("page_id"))), *named,
                 ("WARC-Concurrent-To", own), ("Content-Type", F.lit("application/warc-fields"))],
                F.concat(F.lit("page: "), F.col("page_id").cast("string"), F.lit(END))))
    pages.select(F.explode(records)).write.option("lineSep", "\n").option("compression", "gzip").text(path)


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The named fields (in lower case) and the block of each record of an archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record starts with {line[:40]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives below ``path``, compressed or not.

    ``payload_bytes`` is the length of the full payload, which a revisit states
    in its HTTP header. ``digest_fits`` tells whether a response's payload has
    the digest written for it. ``payloads=False`` leaves the payloads out.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(c.split()[0], {"long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
                             .get(c.split()[1], pa.string())) for c in RECORD.split(", ")])
        for batch in batches:
            for content in batch.column("content"):
                data, held, size = content.as_buffer(), [], 0
                file = io.BytesIO(data)
                for fields, block in parse_records(gzip.GzipFile(fileobj=file) if data[:2] == b"\x1f\x8b" else file):
                    head, _, payload = block.partition(b"\r\n\r\n") if "http" in fields.get("content-type", "") else (b"", b"", block)
                    kind, digest = fields["warc-type"], fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
                    stated = [x[15:] for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:")]
                    held.append({"record_id": fields["warc-record-id"], "record_type": kind,
                                 "concurrent_to": fields.get("warc-concurrent-to"), "refers_to": fields.get("warc-refers-to"),
                                 "target_uri": fields.get("warc-target-uri"), "payload_digest": digest,
                                 "payload_bytes": int(stated[0]) if kind == "revisit" and stated else len(payload),
                                 "digest_fits": base64.b32encode(hashlib.sha1(payload).digest()).decode() == digest
                                 if kind == "response" else None, "payload": payload if payloads else None})
                    size += len(payload) if payloads else 0
                    if len(held) == 5000 or size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(rows, RECORD)


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: ``response`` (or revisit) with its ``request`` and ``metadata``, as structs.

    A response without one of them has null there. Of several that name the same
    response, the one with the smallest record id is taken. Records that name
    no response in the archives belong to no capture.
    """
    answers = records.where("record_type IN ('response', 'revisit')")
    answers = answers.select("record_id", F.struct(*answers.columns).alias("response"))
    for kind in ("request", "metadata"):
        part = records.where(F.col("record_type") == kind).where("concurrent_to IS NOT NULL")
        part = (part.groupBy(F.col("concurrent_to").alias("record_id"))
                .agg(F.min_by(F.struct("record_id", "target_uri", "payload"), "record_id").alias(kind)))
        answers = answers.join(part, "record_id", "left")
    return answers.drop("record_id")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive ``pages``, read the archives back and return what each capture says of its page."""
    path = scratch_path(spark, "archives")
    write_captures(spark.read.parquet(table_path(tables_dir, "pages")), path)
    number = lambda c: F.regexp_extract(c, r"(-?\d+)>$", 1).cast("long")
    return assemble(read_records(spark, path, payloads=False)).select(
        number(F.col("response.record_id")).alias("page_id"), "response.payload_bytes", "response.payload_digest",
        "response.record_type", F.when(F.col("response.refers_to").isNotNull(),
                                       number(F.coalesce("response.refers_to", F.lit("0>")))).alias("refers_to"),
        "response.digest_fits", F.col("request.target_uri").alias("requested_url"))
