"""Web archives: write captured pages as WARC records, read them back, assemble each capture.

A capture is three records: the response with the page, the request that led to it and a metadata
record. The last two name the response in ``WARC-Concurrent-To``. A page whose payload another one
already holds is a ``revisit`` record without a body. Spark's text files hold one record per line,
with the record end ``\\r\\n\\r\\n`` as line end, so archives of any size stream in and out.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlake.session import read_table, work_dir

LINE, GAP = "\r\n", "\r\n\r\n"
RECORD = "record_id string, record_type string, concurrent_to string, target_uri string, payload_digest string, headers string, payload binary"
BATCH_BYTES = 4 << 20


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of a payload in upper-case base32, as archives write it."""
    digest = F.sha1(payload.cast("binary"))
    # 20 bits are five hexadecimal and four base-32 digits.
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str, record_id: Column, uri: Column, content_type: str, block: Column, *more: tuple[str, Column]) -> Column:
    """One WARC record as text, without its end; header lines with a null value are left out."""
    headers = [
        ("WARC-Type", F.lit(kind)),
        ("WARC-Record-ID", record_id),
        ("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", uri),
        *more,
        ("Content-Type", F.lit(content_type)),
        ("Content-Length", F.octet_length(block).cast("string")),
    ]
    return F.concat(F.concat_ws(LINE, F.lit("WARC/1.1"), *[F.concat(F.lit(f"{k}: "), v) for k, v in headers]), F.lit(GAP), block)


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write rows of (page_id, url, html) to gzipped archives in the new folder ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the largest page_id
    is a response and the others revisit it; rows that repeat its page_id and payload are responses
    too. A null html is an empty payload. Spaces and control characters in a URL are written as %20.
    """
    digested = pages.select(
        "page_id",
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20").alias("uri"),
        F.coalesce("html", F.lit("")).alias("html"),
    ).withColumns({"digest": payload_digest(F.col("html")), "bytes": F.octet_length("html")})
    originals = digested.groupBy("digest").agg(F.max(F.struct("page_id", "uri")).alias("original"))
    new_id = lambda: F.concat(F.lit("<urn:uuid:"), F.expr("uuid()"), F.lit(">"))
    captures = digested.join(originals, "digest").withColumns({"response": new_id(), "request": new_id(), "metadata": new_id()})

    uri, concurrent = F.col("uri"), ("WARC-Concurrent-To", F.col("response"))
    digest = ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")))
    revisits = (F.col("bytes") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), F.col("bytes").cast("string"), F.lit(GAP))
    response = _record("response", F.col("response"), uri, "application/http; msgtype=response", F.concat(http, F.col("html")), digest)
    revisit = _record(
        "revisit", F.col("response"), uri, "application/http; msgtype=response", http, digest,
        ("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("WARC-Refers-To-Target-URI", F.col("original.uri")),
    )
    place = F.regexp_extract("uri", r"^(?:[a-zA-Z]+://)?([^/]*)(.*)$", 1), F.regexp_extract("uri", r"^(?:[a-zA-Z]+://)?([^/]*)(.*)$", 2)
    get = F.concat(F.lit("GET "), F.when(place[1] == "", "/").otherwise(place[1]), F.lit(f" HTTP/1.1{LINE}Host: "), place[0], F.lit(GAP))
    request = _record("request", F.col("request"), uri, "application/http; msgtype=request", get, concurrent)
    fields = F.concat_ws(
        LINE,
        F.concat(F.lit("page_id: "), F.col("page_id").cast("string")),
        F.concat(F.lit("payload_bytes: "), F.col("bytes").cast("string")),
        F.when(revisits, F.concat(F.lit("revisit_of: "), F.col("original.page_id").cast("string"))),
    )
    metadata = _record("metadata", F.col("metadata"), uri, "application/warc-fields", fields, concurrent)
    records = captures.select(F.explode(F.array(request, F.when(revisits, revisit).otherwise(response), metadata)).alias("value"))
    # Hypertext compresses well at any level; the fastest one spares most of the time spent on writing.
    records.write.option("lineSep", GAP).option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(path)


def _parse(pieces: Iterator[bytes]) -> Iterator[tuple]:
    """Records from archive text that was cut at every ``\\r\\n\\r\\n``, put together by their lengths.

    A block that ends in a line end makes the cut fall early: what was read beyond the block's length and
    the record end then begins the next record.
    """
    gap = GAP.encode()
    following = next(pieces, None)
    while following is not None:
        fields = {}
        for line in following.decode("utf-8", "replace").split(LINE)[1:]:
            name, _, value = line.partition(":")
            fields[name.strip().lower()] = value.strip()
        length = int(fields["content-length"])
        parts = [next(pieces, b"")]
        size = len(parts[0])
        while size < length:
            parts.append(next(pieces))
            size += len(gap) + len(parts[-1])
        block = gap.join(parts)
        # Nothing is left over at the end of an archive, where the next piece begins another one.
        following = block[length + len(gap) :] or next(pieces, None)
        block = block[:length]
        http = fields.get("content-type", "").startswith("application/http")
        headers, payload = block.split(gap, 1) if http else (b"", block)
        yield (
            fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-concurrent-to"), fields.get("warc-target-uri"),
            fields.get("warc-payload-digest"), headers.decode("utf-8", "replace"), payload,
        )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of gzipped archives: identifiers, HTTP headers and payload, one row each."""
    names = [field.split()[0] for field in RECORD.split(", ")]
    types = [pa.binary() if name == "payload" else pa.string() for name in names]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
        for row in _parse(piece.as_py() for batch in batches for piece in batch.column(0)):
            rows.append(row)
            size += len(row[-1])
            if size > BATCH_BYTES:
                yield pack(rows)
                rows, size = [], 0
        if rows:
            yield pack(rows)

    lines = spark.read.option("lineSep", GAP).option("pathGlobFilter", "*.gz").text(path)
    return lines.select(F.col("value").cast("binary")).mapInArrow(parse, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit with its ``request`` and ``metadata`` records nested.

    Records belong to the capture that they name in ``concurrent_to``. A capture without a request or
    metadata record has null there; of several, one is kept. Records that name no capture found
    in the archives are left out. Every column of ``records`` is kept.
    """
    nested = F.struct(*[F.col(f"`{c}`") for c in records.columns])
    of = lambda *kinds: F.first(F.when(F.col("record_type").isin(*kinds), nested), ignorenulls=True)
    return (
        records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id"))
        .agg(of("response", "revisit").alias("capture"), of("request").alias("request"), of("metadata").alias("metadata"))
        .where(F.col("capture").isNotNull())
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each page's record."""
    path = work_dir(spark, data_dir, "archives", uuid.uuid4().hex)
    write_archives(read_table(spark, data_dir, "pages"), path)
    records = read_records(spark, path)
    fields = F.when(F.col("record_type") == "metadata", F.col("payload").cast("string"))
    digest = F.when(F.col("record_type") == "response", payload_digest(F.col("payload"))).otherwise(F.expr("substring(payload_digest, 6)"))
    slim = records.select("record_id", "record_type", "concurrent_to", digest.alias("digest"), fields.alias("fields"))
    field = lambda name: F.regexp_extract("metadata.fields", rf"(?m)^{name}: (-?\d+)", 1).try_cast("long")
    return assemble_captures(slim).select(
        field("page_id").alias("page_id"),
        field("payload_bytes").alias("payload_bytes"),
        F.col("capture.digest").alias("payload_digest"),
        F.col("capture.record_type").alias("record_type"),
        field("revisit_of").alias("refers_to"),
    )
