"""Exact duplicates by recipes of content-defined chunks.

A text is cut where its own bytes say so, and becomes the ordered list of its
chunks' identifiers.  Chunks, not documents, travel to be compared: each task
sends a chunk once, and the bytes behind every identifier are checked to be one
and the same.  Documents are equal when their identifier lists are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcast.llm.storage import saved

#: Chunks average 2 KiB and stay within these sizes, unless a text ends sooner.
MASK = np.uint32(((1 << 11) - 1) << 16)
SMALLEST, LARGEST = 512, 1 << 14

#: A fixed random weight for each byte value.
_WEIGHTS = np.random.default_rng(7).integers(0, 1 << 32, 256, np.uint32)


def cuts(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end; a cut depends on the 16 bytes before it."""
    if len(data) <= SMALLEST:
        return [len(data)]
    h = _WEIGHTS[np.frombuffer(data, np.uint8)]
    for step in (1, 2, 4, 8):
        h[step:] = h[step:] + (h[:-step] << np.uint32(step))
    places = np.flatnonzero(h & MASK == 0) + 1
    ends, begin = [], 0
    while len(data) - begin > SMALLEST:
        at = np.searchsorted(places, begin + SMALLEST)
        end = min(int(places[at]) if at < len(places) else len(data), begin + LARGEST, len(data))
        ends.append(end)
        begin = end
    return ends if begin == len(data) else [*ends, len(data)]


def normalised(text: str | None) -> bytes:
    """UTF-8 of ``text`` with A-Z in lower case; a null text is empty."""
    return (text or "").encode("utf-8").lower()


def _chunks(data: bytes, seed: int, width: int) -> Iterator[tuple[bytes, bytes]]:
    begin = 0
    for end in cuts(data):
        chunk = data[begin:end]
        yield xxhash.xxh3_128_digest(chunk, seed)[:width], chunk
        begin = end


def _recipes(docs: DataFrame, seed: int, width: int) -> DataFrame:
    names = ["doc_id", "text_sha256", "recipe"]
    schema = T.StructType([docs.schema["doc_id"], T.StructField("text_sha256", T.StringType()), T.StructField("recipe", T.BinaryType())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, recipes = [], []
            for text in batch.column(1):
                data = normalised(text.as_py())
                hashes.append(hashlib.sha256(data).hexdigest())
                recipes.append(b"".join(name for name, _ in _chunks(data, seed, width)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(hashes, pa.string()), pa.array(recipes, pa.binary())], names)

    return docs.mapInArrow(write, schema)


def _distinct_chunks(docs: DataFrame, seed: int, width: int) -> DataFrame:
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                found = {pair for text in batch.column(1).slice(at, 1000) for pair in _chunks(normalised(text.as_py()), seed, width)}
                names, chunks = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(chunks, pa.binary())], ["name", "chunk"])

    return docs.mapInArrow(send, "name binary, chunk binary").groupBy("name", "chunk").agg(F.count("*").alias("n"))


def exact_duplicates(docs: DataFrame, width: int = 16) -> DataFrame:
    """Group ``docs(doc_id, text)`` whose texts are equal but for the case of A-Z.

    Returns a row per row of ``docs``: ``doc_id``, ``keep_id`` (the largest
    ``doc_id`` of its group), ``group_size``, ``kept`` (whether this row is that
    one) and ``text_sha256`` of the normalised text.  Null and empty texts are
    equal.  Rows repeated with one ``doc_id`` count and stay together.

    ``width`` is the number of bytes in an identifier.  Should one identifier
    turn out to stand for two different chunks, all are drawn anew with another
    seed, so short ones only cost time.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    seed = 0
    while _distinct_chunks(texts, seed, width).groupBy("name").count().where("count > 1").take(1):
        seed += 1
    rows = saved(_recipes(texts, seed, width), "recipes")
    groups = saved(rows.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "recipe-groups")
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return rows.join(groups, "recipe").select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")
