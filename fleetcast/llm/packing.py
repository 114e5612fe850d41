"""Best-fit packing of tokenised documents into fixed-length sequences.

The plan is made over a histogram of piece lengths, never over the documents:
lengths go from longest to shortest, and each takes the fullest open sequences
that still have room.  Open sequences that look alike are handled as one run,
so a plan has a few thousand runs however many documents there are.  Documents
then take the planned slots by their rank within their length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcast.llm.byte_bpe import load
from fleetcast.llm.storage import saved

#: Pieces ranked together; longer lists of equal lengths are ranked in parts.
RANKED_TOGETHER = 1000


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Every document as pieces of at most ``capacity`` tokens.

    A document is its ids and ``end_id``; a null text counts as empty, so it is
    the end alone.  Only longer ones are cut, and then only the first piece may
    be shorter than ``capacity``.  Returns ``doc_id, piece, start, length, ids``
    (little-endian 32-bit integers) for every row, repeated ones included.
    """
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()),
        ]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                row, piece, start, length, ids = [], [], [], [], []
                for k, text in enumerate(part.column(1)):
                    tokens = np.append(coder.encode_all(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                    first = len(tokens) % capacity or capacity
                    ends = range(first, len(tokens) + 1, capacity)
                    for n, end in enumerate(ends):
                        begin = 0 if n == 0 else end - capacity
                        row.append(k)
                        piece.append(n)
                        start.append(begin)
                        length.append(end - begin)
                        ids.append(tokens[begin:end].tobytes())
                columns = [part.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(length, pa.int64()), pa.array(ids, pa.binary())], schema.names)

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(cut, schema)


def plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit slots for ``counts[length]`` pieces of each length.

    Returns runs ``(length, first rank, first sequence, offset)``: from that rank
    on, pieces of that length go to consecutive sequences at that offset.
    """
    runs: list[tuple[int, int, int, int]] = []
    free: list[tuple[int, int, int]] = []  # room left, first sequence, number of sequences
    opened = 0
    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            at = bisect_left(free, (length,))
            if at < len(free):
                room, first, n = free.pop(at)
                taken = min(n, total - rank)
                if taken < n:
                    insort(free, (room, first + taken, n - taken))
                runs.append((length, rank, first, capacity - room))
                rank += taken
                layers = 1
            else:
                most = capacity // length
                taken, layers = ((total - rank) // most, most) if total - rank >= most else (1, total - rank)
                room, first = capacity, opened
                runs += [(length, rank + k * taken, first, k * length) for k in range(layers)]
                opened += taken
                rank += layers * taken
            if room > layers * length:
                insort(free, (room - layers * length, first, taken))
    return np.array(sorted(runs), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give every piece its ``sequence_id`` and its ``offset`` in that sequence.

    ``pieces`` needs ``doc_id, piece, length`` with lengths from 1 to
    ``capacity``; it is read twice, so it should be a stored table.  Other
    columns stay.  Equal pieces take different slots; an empty table stays empty.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # a row for each length at most
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    runs = plan(counts, capacity)
    parts = [-(-counts.get(n, 0) // RANKED_TOGETHER) or 1 for n in range(capacity + 1)]
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.get(F.lit(parts), F.col("length").cast("int")))
    dealt = pieces.select(F.struct("*").alias("row"), "doc_id", "piece", "length", part.alias("part"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "part").count()
    sizes = sizes.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = dealt.select("row", "length", "part", (F.row_number().over(within) - 1).alias("rank")).join(sizes, ["length", "part"])

    @F.pandas_udf("sequence_id long, offset long")
    def slot(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        firsts = runs[:, 0] << 44 | runs[:, 1]
        run = runs[np.searchsorted(firsts, lengths.to_numpy() << 44 | ranks.to_numpy(), side="right") - 1]
        return pd.DataFrame({"sequence_id": run[:, 2] + ranks.to_numpy() - run[:, 1], "offset": run[:, 3]})

    placed = ranked.select("row", slot("length", F.col("rank") + F.col("before")).alias("slot"))
    kept = [F.col(f"row.`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset")]
    return placed.select(*kept, "slot.sequence_id", "slot.offset")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2, with_ids: bool = True) -> DataFrame:
    """Tokenise, cut and pack ``docs``; see :func:`token_pieces` and :func:`pack`.

    Adds ``ids_crc32`` of each piece; ``with_ids=False`` leaves the ids out.
    """
    pieces = token_pieces(docs, vocabulary, capacity, end_id).withColumn("ids_crc32", F.crc32("ids"))
    return pack(saved(pieces if with_ids else pieces.drop("ids"), "pieces"), capacity)
