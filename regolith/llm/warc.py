"""Writes pages as WARC archives and reads archives back.

Long records are cut into a first segment and continuation records, which the
reader joins again by the first record's identifier.  Pages are stored as HTTP
responses with chunked transfer framing.  A payload that an earlier page
already has is stored as a revisit record without the payload.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regolith.llm.tables import numbered, smallest, stored
from regolith.session import fresh_dir

#: Payloads below this are always stored, since a revisit record would be as long.
LEAST_REVISITED = 100
SEGMENT_BYTES = 1 << 14
CHUNK_BYTES = 1 << 12
#: Keeps an archive small enough for one task to read as a whole.
RECORDS_PER_FILE = 5_000
END = "\r\n"
HTTP_HEAD = END.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Transfer-Encoding: chunked", "", ""])

RECORD = ("record_id string, type string, url string, refers_to string, digest string, segment long, origin string, "
          "total_length long, block binary")


def _pieces(data: Column, size: int, wrap) -> Column:
    """``data`` in pieces of ``size`` bytes (none for no bytes), each passed to ``wrap`` as (bytes, number)."""
    last = F.ceil(F.octet_length(data) / size).cast("int") - 1
    numbers = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(numbers, lambda i: wrap(F.substring(data, i * size + 1, F.lit(size)), i))


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for a NULL value; control characters would break the record and are dropped."""
    clean = F.regexp_replace(value.cast("string"), r"[\x00-\x1F\x7F]", "")
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit(END)), F.lit(""))


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Writes a record per row of the stored table ``pages(page_id, url, html)`` to gzipped archives in ``path``.

    The payload is ``html`` in UTF-8, empty for NULL.  Of records with equal
    payloads of at least LEAST_REVISITED bytes, that with the smallest page_id
    is the response; the others revisit it.  A record's identifier holds the
    page_id, which may be missing or repeated, and the row's number.
    """
    rows = numbered(pages.select("page_id", "url", "html"), "row") \
        .withColumn("payload", F.coalesce("html", F.lit("")).cast("binary")).drop("html") \
        .withColumn("digest", F.sha2("payload", 256))
    identifier = lambda page, row: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(":"),
                                            row.cast("string"), F.lit(">"))
    first = rows.where(F.octet_length("payload") >= LEAST_REVISITED).groupBy("digest") \
        .agg(smallest(F.col("page_id"), F.col("row")).alias("first"), F.count("*").alias("n")) \
        .where("n > 1").select("digest", "first")
    revisits = F.coalesce((F.octet_length("payload") >= LEAST_REVISITED) & (F.col("row") != F.col("first.row")), F.lit(False))
    chunk = lambda data, i: F.concat(F.lower(F.hex(F.octet_length(data))), F.lit(END), data.cast("string"), F.lit(END))
    body = F.concat(F.lit(HTTP_HEAD), F.array_join(_pieces(F.col("payload"), CHUNK_BYTES, chunk), ""), F.lit(f"0{END}{END}"))
    blocks = rows.join(first, "digest", "left").select(
        "url", "digest", identifier(F.col("page_id"), F.col("row")).alias("id"), revisits.alias("revisit"),
        F.when(revisits, identifier(F.col("first.key"), F.col("first.row"))).alias("refers_to"),
        F.when(revisits, F.lit("")).otherwise(body).cast("binary").alias("block"))
    cut = _pieces(F.col("block"), segment_bytes, lambda data, i: F.struct((i + 1).alias("number"), data.alias("data")))
    segments = blocks.withColumn("total", F.octet_length("block")) \
        .withColumn("last", F.greatest(F.lit(1), F.ceil(F.col("total") / segment_bytes))) \
        .withColumn("s", F.explode_outer(cut)) \
        .withColumn("number", F.coalesce("s.number", F.lit(1))).withColumn("data", F.coalesce("s.data", F.lit(b"")))
    several, later = F.col("last") > 1, F.col("number") > 1
    kind = F.when(later, "continuation").when(F.col("revisit"), "revisit").otherwise("response")
    record = F.concat(
        F.lit(f"WARC/1.1{END}"), _header("WARC-Type", kind),
        _header("WARC-Record-ID", F.when(later, F.concat(F.expr("left(id, length(id) - 1)"), F.lit(":"), "number", F.lit(">")))
                .otherwise(F.col("id"))),
        _header("WARC-Target-URI", F.when(~later, F.col("url"))),
        _header("WARC-Payload-Digest", F.when(~later, F.concat(F.lit("sha256:"), "digest"))),
        _header("WARC-Refers-To", F.when(~later, F.col("refers_to"))),
        _header("WARC-Segment-Number", F.when(several, F.col("number"))),
        _header("WARC-Segment-Origin-ID", F.when(later, F.col("id"))),
        _header("WARC-Segment-Total-Length", F.when(several & (F.col("number") == F.col("last")), F.col("total"))),
        _header("Content-Length", F.octet_length("data")), F.lit(END), F.col("data").cast("string"))
    segments.select(record.alias("value")).write.option("lineSep", END * 2).option("compression", "gzip") \
        .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of an uncompressed archive."""
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(":", 1) for line in data[at:end].decode("utf-8", "replace").split(END)[1:] if ":" in line)
        fields = {k.strip().lower(): v.strip() for k, v in fields.items()}
        at = end + 4 + int(fields.get("content-length", 0))
        yield fields, data[end + 4:at]


def payload_of(block: bytes) -> bytes | None:
    """The body of an HTTP response, without chunked framing; None if the framing is broken."""
    head, _, body = block.partition(b"\r\n\r\n")
    if not head.startswith(b"HTTP/"):
        return block
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            size = -1
        if size < 0 or end + 2 + size > len(body):
            return None
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path`` (plain or gzipped), segments still apart."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split(" ")[0] for c in RECORD.split(", ")]
        for batch in batches:
            for content in batch["content"]:
                data = content.as_py()
                data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
                rows, size = [], 0
                for f, block in parse_records(data):
                    number = f.get("warc-segment-number")
                    total = f.get("warc-segment-total-length")
                    rows.append((f.get("warc-record-id"), f.get("warc-type"), f.get("warc-target-uri"), f.get("warc-refers-to"),
                                 f.get("warc-payload-digest", "").removeprefix("sha256:") or None, number and int(number),
                                 f.get("warc-segment-origin-id"), total and int(total), block))
                    size += len(block)
                    if size > 1 << 23:
                        yield _records(rows, names)
                        rows, size = [], 0
                yield _records(rows, names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORD)


def _records(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = {"segment": pa.int64(), "total_length": pa.int64(), "block": pa.binary()}
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, types.get(n, pa.string())) for n, c in zip(names, columns)], names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Whole records: ``record_id``, ``type``, ``url``, ``refers_to``, ``digest``, ``payload`` and ``complete``.

    Continuation records are grouped by the identifier of their first segment
    and joined in the order of their numbers.  ``complete`` is false, and the
    payload NULL, where segments are missing, their length differs from the
    stated total, or the chunked framing is broken.  Only records that were
    cut are shuffled.
    """
    parts = read_segments(spark, path)
    ordered = F.array_sort(F.collect_list(F.struct("segment", "block")))
    first = lambda c: F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c)
    joined = parts.where("segment is not null").groupBy(F.coalesce("origin", "record_id").alias("record_id")).agg(
        first("type"), first("url"), first("refers_to"), first("digest"), F.max("total_length").alias("total"), ordered.alias("parts")) \
        .select("record_id", "type", "url", "refers_to", "digest", "total",
                F.unhex(F.array_join(F.transform("parts", lambda p: F.hex(p["block"])), "")).alias("block"))
    whole = parts.where("segment is null").select("record_id", "type", "url", "refers_to", "digest",
                                                  F.octet_length("block").cast("long").alias("total"), "block")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = [payload_of(b.as_py()) if len(b.as_py()) == t else None
                        for b, t in zip(batch["block"], batch["total"].to_pylist())]
            yield pa.RecordBatch.from_arrays([*[batch[i] for i in range(5)], pa.array(payloads, pa.binary()),
                                              pa.array([p is not None for p in payloads])],
                                             [*batch.schema.names[:5], "payload", "complete"])

    return whole.unionByName(joined).mapInArrow(
        decode, "record_id string, type string, url string, refers_to string, digest string, payload binary, complete boolean")


def archived_pages(pages: DataFrame, path: str | None = None) -> DataFrame:
    """Archives ``pages`` in a new folder and describes each page as the archives give it back.

    ``page_id``, ``payload_bytes`` and ``payload_digest`` (of the full payload,
    which a revisit takes from the response it names), ``record_type``,
    ``refers_to`` (that response's page_id) and ``complete``.
    """
    spark = pages.sparkSession
    path = path or fresh_dir(spark, "archives")
    write_archives(pages, path)
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d*):\d+>$", 1)
    number = lambda c: F.when(page(c) != "", page(c).cast("long"))
    records = stored(read_archives(spark, path).select(
        "record_id", "type", "refers_to", "complete", F.octet_length("payload").cast("long").alias("bytes"),
        F.sha2("payload", 256).alias("read_digest")), "archive_records")
    responses = records.where("type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("bytes").alias("full_bytes"),
                                                          F.col("read_digest").alias("full_digest"), F.col("complete").alias("found"))
    revisit = F.col("type") == "revisit"
    # only revisits look for a response; the others name none
    known = records.where(revisit).join(responses, "refers_to", "left").unionByName(records.where(~revisit), allowMissingColumns=True)
    return known.select(
        number("record_id").alias("page_id"), F.when(revisit, F.col("full_bytes")).otherwise(F.col("bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("full_digest")).otherwise(F.col("read_digest")).alias("payload_digest"),
        F.col("type").alias("record_type"), number("refers_to").alias("refers_to"),
        F.when(revisit, F.coalesce("found", F.lit(False))).otherwise(F.col("complete")).alias("complete"))
