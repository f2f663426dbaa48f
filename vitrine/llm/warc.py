"""Web archives without repeated payloads.

Only headers (id, length, digest) are shuffled to find payloads stored more than once. The record with
the smallest id keeps the payload, the others become revisit records that refer to it. Archives are
gzip-compressed WARC 1.1 files written by Spark, so they can lie in any store it writes to.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Shorter payloads are not worth a revisit record.
LEAST_BYTES = 100
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = "\r\n"
RECORDS = "record_id string, refers_to_record string, source_id long, target_uri string, record_type string, payload_digest string, payload_bytes long, payload binary"


def _record_id(run: str, source_id: Column) -> Column:
    """A URN made from the run and the source id, the same however often a task is repeated."""
    h = F.md5(F.concat_ws(":", F.lit(run), source_id.cast("string")))
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def write_archives(records: DataFrame, location: str, id_col: str, uri_col: str, payload_col: str, least_bytes: int = LEAST_BYTES) -> None:
    """Write one WARC record per row of ``records`` to the new folder ``location``.

    Null payloads are stored as empty ones. Rows with equal payloads of ``least_bytes`` or more refer
    to the row with the smallest id; rows that repeat this id keep their payload, too. Rows with a
    null id are stored as responses. Other columns are ignored.
    """
    run = uuid.uuid4().hex
    payload = F.coalesce(F.col(f"`{payload_col}`").cast("binary"), F.lit(b""))
    rows = records.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.regexp_replace(F.col(f"`{uri_col}`"), r"\s", "%20").alias("uri"), payload.alias("payload"))
    headers = rows.select("id", F.octet_length("payload").alias("n"), F.sha2("payload", 256).alias("digest"))
    headers = headers.filter((F.col("n") >= least_bytes) & F.col("id").isNotNull())
    originals = headers.groupBy("digest").agg(F.min("id").alias("original"), F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    revisits = headers.join(originals, "digest").filter("id != original").select("id", "original").distinct()
    found = rows.join(revisits, "id", "left")
    again = F.col("original").isNotNull()
    stored = F.when(again, F.lit(b"")).otherwise(F.col("payload"))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), F.when(F.col("id").isNull(), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))).otherwise(_record_id(run, F.col("id")))),
        F.concat(F.lit("WARC-Date: "), now),
        F.concat(F.lit("WARC-Target-URI: "), F.col("uri")),
        F.concat(F.lit("WARC-Source-ID: "), F.col("id").cast("string")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.sha2("payload", 256)),
        F.when(again, F.concat(F.lit("WARC-Refers-To: "), _record_id(run, F.col("original")))),
        F.when(again, F.lit(f"WARC-Profile: {SAME_PAYLOAD}")),
        F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), F.octet_length(stored).cast("string")),
    ]
    # A record ends with two line ends; the writer adds the last one.
    record = F.concat(F.concat_ws(END, *lines).cast("binary"), F.lit((END * 2).encode()), stored, F.lit(END.encode()))
    found.select(record.cast("string")).write.option("lineSep", END).option("compression", "gzip").text(location)


def parse(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and content of every record of an uncompressed WARC stream."""
    while line := archive.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, archive.read(int(headers.get("content-length", 0)))


def read_archives(spark: SparkSession, location: str, payloads: bool = True) -> DataFrame:
    """One row per record of the gzip-compressed archives in ``location``.

    Digest and length are taken from the stored bytes; for revisit records the digest is the one they
    name, and length and payload are null. With ``payloads`` false no payload is returned.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in RECORDS.split(", ")]
        types = [pa.int64() if " long" in f else pa.binary() if " binary" in f else pa.string() for f in RECORDS.split(", ")]
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for h, body in parse(io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer())))):
                    again = h.get("warc-type") == "revisit"
                    digest = h.get("warc-payload-digest", "").removeprefix("sha256:") if again else hashlib.sha256(body).hexdigest()
                    source = h.get("warc-source-id")
                    rows.append((h.get("warc-record-id"), h.get("warc-refers-to"), int(source) if source else None, h.get("warc-target-uri"), h.get("warc-type"), digest, None if again else len(body), body if payloads and not again else None))
                    held += len(body) if payloads else 100
                    if held > 1 << 24:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    return spark.read.format("binaryFile").load(location).select("content").mapInArrow(scan, RECORDS)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``records`` with length and payload of revisits taken from the responses they refer to, and
    ``refers_to``, the source id of that response (null for responses)."""
    own = ["payload_bytes", "payload"]
    originals = records.filter("record_type = 'response'").select(
        F.col("record_id").alias("refers_to_record"), F.col("source_id").alias("refers_to"), *[F.col(c).alias(f"original_{c}") for c in own]
    )
    needed = originals.join(records.select("refers_to_record").distinct(), "refers_to_record", "left_semi")
    return records.join(needed.dropDuplicates(["refers_to_record"]), "refers_to_record", "left").select(
        *[F.coalesce(c, f"original_{c}").alias(c) if c in own else F.col(c) for c in records.columns], "refers_to"
    )
