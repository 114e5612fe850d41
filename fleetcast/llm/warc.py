"""WARC archives of web pages, written and read with Spark.

Long payloads are split over several records: the first is a response, the rest
are continuations that name it as their origin.  Reading groups continuations by
origin, orders them by segment number, checks the total length, and undoes the
chunked transfer framing.  A page whose payload another page already carries is
stored as a revisit of that page.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.storage import new_folder, saved

#: Bytes of a record's block before it is split, and of a transfer chunk.
SEGMENT_BYTES = 1 << 15
CHUNK_BYTES = 1 << 13

#: Payloads shorter than this are always stored in full.
REVISIT_BYTES = 1000

#: Records per archive file; files are read whole, so this bounds a task's memory.
RECORDS_PER_FILE = 2000

_FIELD = re.compile(rb"([^:\r\n]+):[ \t]*([^\r\n]*)\r\n")
PREFIX = "urn:page:"


def _record(fields: list[str], block: bytes) -> bytes:
    head = ["WARC/1.1", *fields, f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode("utf-8") + b"\r\n\r\n" + block


def chunked(payload: bytes) -> bytes:
    """``payload`` in chunked transfer framing."""
    parts = (payload[k : k + CHUNK_BYTES] for k in range(0, len(payload), CHUNK_BYTES))
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload inside chunked transfer framing; extensions and trailers are skipped."""
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        at = end + 2
        if body[at + size : at + size + 2] != b"\r\n":
            raise ValueError("a transfer chunk doesn't end where its size says")
        out.append(body[at : at + size])
        at += size + 2


def page_records(page: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> Iterator[bytes]:
    """The WARC records of one page: a revisit, or a response and its continuations."""
    own = f"WARC-Record-ID: <{PREFIX}{page}>"
    address = (url or "").replace("\r", "").replace("\n", "")
    about = [f"WARC-Target-URI: {address}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response"]
    if refers_to is not None:
        head = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
        yield _record(["WARC-Type: revisit", own, f"WARC-Refers-To: <{PREFIX}{refers_to}>", *about], head)
        return
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    if len(block) <= SEGMENT_BYTES:
        yield _record(["WARC-Type: response", own, *about], block)
        return
    for n, at in enumerate(range(0, len(block), SEGMENT_BYTES), 1):
        fields = ["WARC-Type: response", own, *about] if n == 1 else ["WARC-Type: continuation", f"WARC-Record-ID: <{PREFIX}{page}:{n}>", f"WARC-Segment-Origin-ID: <{PREFIX}{page}>"]
        total = [f"WARC-Segment-Total-Length: {len(block)}"] if at + SEGMENT_BYTES >= len(block) else []
        yield _record([*fields, f"WARC-Segment-Number: {n}", *total], block[at : at + SEGMENT_BYTES])


def write_pages(pages: DataFrame, path: str) -> None:
    """Write ``pages(page_id, url, html)`` as WARC files under ``path``.

    Of pages with equal payloads of ``REVISIT_BYTES`` or more, the one with the
    largest ``page_id`` is stored and the others revisit it.  A null ``html`` is an
    empty payload.  Page ids must be there and differ.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    known = pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("n"))
    known = known.where(F.col("n") >= REVISIT_BYTES).groupBy("digest", "n").agg(F.max("page_id").alias("stored"), F.count("*").alias("copies"))
    known = saved(known.where("copies > 1").select("digest", "stored"), "repeated-payloads")
    whole = pages.select("page_id", F.col("url").cast("string").alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    refers = F.when(F.col("stored") != F.col("page_id"), F.col("stored"))
    whole = whole.join(known, "digest", "left").select("page_id", "url", "payload", "digest", refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = zip(*(c.to_pylist() for c in batch.slice(at, 200).columns), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array([r for row in rows for r in page_records(*row)], pa.binary())], ["record"])

    records = whole.mapInArrow(write, "record binary").select(F.col("record").cast("string"))
    # The text writer puts the bytes as they are; records end with two line breaks.
    records.write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path, compression="gzip")


def parse(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of each record of an archive."""
    at = 0
    while at < len(data):
        if not data.startswith(b"WARC/", at):
            raise ValueError(f"no record starts at byte {at}")
        end = data.index(b"\r\n\r\n", at)
        fields = {k.decode().lower(): v.decode("utf-8") for k, v in _FIELD.findall(data[data.index(b"\r\n", at) + 2 : end + 2])}
        begin = end + 4
        at = begin + int(fields["content-length"])
        yield fields, data[begin:at]
        at += 4


FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "origin": "warc-segment-origin-id",
    "segment": "warc-segment-number",
    "total": "warc-segment-total-length",
}


def read_records(spark, path: str) -> DataFrame:
    """Every record of the archives under ``path``: its main fields and its block."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                columns: list[list] = [[] for _ in range(len(FIELDS) + 1)]
                data = content.as_py()
                for fields, block in parse(gzip.decompress(data) if data.startswith(b"\x1f\x8b") else data):
                    for column, name in zip(columns, FIELDS.values(), strict=False):
                        column.append(fields.get(name))
                    columns[-1].append(block)
                kinds = [pa.string()] * len(FIELDS) + [pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [*FIELDS, "block"])

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("content")
    return files.mapInArrow(read, ", ".join(f"{c} string" for c in FIELDS) + ", block binary")


def reassembled(records: DataFrame) -> DataFrame:
    """Join segmented records: one row per whole record, with its full block.

    A record whose segments don't add up to its total length, or which lacks its
    first or last segment, has a null block.
    """
    whole = records.where("segment is null").select("record_id", "record_type", "url", "digest", "refers_to", "block")
    parts = records.where("segment is not null").withColumn("record_id", F.coalesce("origin", "record_id"))
    first = F.col("segment") == "1"
    named = [F.max(F.when(first, F.col(c))).alias(c) for c in ("record_type", "url", "digest", "refers_to")]
    found = F.sort_array(F.collect_list(F.struct(F.col("segment").cast("int").alias("n"), "block")))
    joined = parts.groupBy("record_id").agg(*named, found.alias("parts"), F.max(F.col("total").cast("long")).alias("total"))
    block = F.aggregate("parts", F.lit(b""), lambda a, x: F.concat(a, x["block"]))
    right = (F.element_at("parts", -1)["n"] == F.size("parts")) & (F.element_at("parts", 1)["n"] == 1)
    joined = joined.withColumn("block", block).withColumn("block", F.when(right & (F.octet_length("block") == F.col("total")), F.col("block")))
    return whole.unionByName(joined.drop("parts", "total"))


def http_payload(block: Column) -> Column:
    """Payload of an HTTP response as it was sent, transfer framing undone."""

    @F.pandas_udf("binary")
    def body(blocks: pd.Series) -> pd.Series:
        def one(block: bytes | None) -> bytes | None:
            if block is None:
                return None
            head, _, rest = block.partition(b"\r\n\r\n")
            return unchunked(rest) if re.search(rb"(?im)^transfer-encoding:[^\r\n]*chunked", head) else rest

        return pd.Series([one(b) for b in blocks], dtype=object)

    return body(block)


def read_pages(spark, path: str) -> DataFrame:
    """Pages stored under ``path`` by :func:`write_pages`, one row each.

    Returns ``page_id, url, record_type, refers_to, payload, payload_bytes,
    payload_digest``.  A response's length and digest are those of the payload
    read; a revisit has no payload and keeps the length and digest it records.
    """

    def number(name: str) -> Column:
        return F.regexp_extract(name, f"{PREFIX}(-?[0-9]+)", 1).try_cast("long")

    rows = reassembled(read_records(spark, path)).withColumn("revisit", F.col("record_type") == "revisit")
    rows = rows.withColumn("payload", http_payload(F.when(~F.col("revisit"), F.col("block"))))
    stated = F.regexp_extract(F.when(F.col("revisit"), F.col("block")).cast("string"), r"Content-Length: ([0-9]+)", 1).try_cast("long")
    return rows.select(
        number("record_id").alias("page_id"),
        "url",
        "record_type",
        F.when(F.col("revisit"), number("refers_to")).alias("refers_to"),
        "payload",
        F.when(F.col("revisit"), stated).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(F.col("revisit"), F.regexp_replace("digest", "^sha1:", "")).otherwise(F.sha1("payload")).alias("payload_digest"),
    )


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to new archives and read them back."""
    path = new_folder(pages.sparkSession, "warc")
    write_pages(pages, path)
    return read_pages(pages.sparkSession, path)
