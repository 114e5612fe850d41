"""Lines that recur across documents but for their variable fields.

Lines go down a tree of fixed depth: by their number of tokens, then by their
first tokens; tokens with digits count as variable from the start.  Where several
lines reach one leaf, those that agree in most further places share a template in which
the other places are variable, and so do lines that a chain of such lines
connects, however full the leaf is.  Templates found in enough documents are page
furniture, and their lines are dropped.  Long lines are passages that were copied:
two documents are enough for them, and one occurrence stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcast.llm.components import components
from fleetcast.llm.storage import saved

VARIABLE = "<*>"

#: Leading tokens that lead to a leaf, and the share of equal places after them in a template.
DEPTH = 3
ALIKE = 0.7

#: Lines of a leaf that meet in one group. In fuller leaves, lines meet wherever they share a run of tokens;
#: lines with more tokens than ``RUN_TOKENS`` have too many runs for that, and always meet in one group.
LEAF_LINES = 500
RUN_TOKENS = 200

#: Tokens from which on a line is a passage.
PASSAGE_TOKENS = 50

#: Bits of the filter that spares lines of other leaves the shuffle (8 MiB).
FILTER_BITS = 1 << 26

_DIGIT = re.compile(r"\d")


def may_differ(tokens: int) -> int:
    """Places in which two lines of so many tokens may differ and still share a template."""
    return int(max(tokens - DEPTH, 0) * (1 - ALIKE) + 1e-6)


def lines_of(text: str, min_tokens: int) -> Iterator[tuple[int, int | None, bytes, bool, str]]:
    """Number, leaf, name, whether it is a passage, and masked text of each line with enough tokens.

    Lines of fewer than ``DEPTH`` tokens have no variable ones: they recur only as they are.
    Lines too short to differ anywhere are their own templates and need no leaf.
    """
    for at, line in enumerate(text.split("\n")):
        tokens = line.split()
        if len(tokens) < min_tokens:
            continue
        if len(tokens) >= DEPTH and _DIGIT.search(line):
            tokens = [VARIABLE if _DIGIT.search(t) else t for t in tokens]
        masked = " ".join(tokens)
        leaf = xxhash.xxh3_64_intdigest(f"{len(tokens)} {' '.join(tokens[:DEPTH])}".encode()) >> 1 if may_differ(len(tokens)) else None
        yield at, leaf, xxhash.xxh3_128_digest(masked.encode("utf-8")), len(tokens) >= PASSAGE_TOKENS, masked


def _places(docs: DataFrame, min_tokens: int) -> DataFrame:
    """Where every line stands, without its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                part = batch.slice(k, 1000)
                rows = [(row, *found[:4]) for row, text in enumerate(part.column(1)) for found in lines_of(text.as_py() or "", min_tokens)]
                row, at, leaf, line, passage = zip(*rows, strict=True) if rows else ((), (), (), (), ())
                kinds = [pa.array(at, pa.int32()), pa.array(leaf, pa.int64()), pa.array(line, pa.binary()), pa.array(passage, pa.bool_())]
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(row, pa.int64())), *kinds], ["doc_id", "at", "leaf", "line", "passage"])

    schema = T.StructType([docs.schema["doc_id"]]).add("at", T.IntegerType()).add("leaf", T.LongType()).add("line", T.BinaryType()).add("passage", T.BooleanType())
    return docs.mapInArrow(run, schema)


def _leaf_filter(leaves: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with a bit for each leaf, to pass over other leaves' lines early."""
    bit = F.col("leaf") % FILTER_BITS + 1
    parts = leaves.select(F.bitmap_bucket_number(bit).alias("k"), F.bitmap_bit_position(bit).alias("bit"))
    size = 8 * 4096  # bits in one of Spark's bitmaps
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts.groupBy("k").agg(F.bitmap_construct_agg("bit").alias("bits")).collect():
        at = (row["k"] - 1) * size // 8
        bits[at : at + size // 8] = np.frombuffer(row["bits"], np.uint8)
    return bits


def _shared_lines(docs: DataFrame, leaves: DataFrame, min_tokens: int) -> DataFrame:
    """Distinct masked lines of the given leaves."""
    bits = docs.sparkSession.sparkContext.broadcast(_leaf_filter(leaves))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = bits.value
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                found = set()
                for text in batch.column(1).slice(k, 1000):
                    for _, leaf, line, _, masked in lines_of(text.as_py() or "", min_tokens):
                        bit = (leaf or 0) % FILTER_BITS
                        if leaf is not None and known[bit >> 3] >> (bit & 7) & 1:
                            found.add((leaf, line, masked))
                leaf, line, masked = zip(*found, strict=True) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(leaf, pa.int64()), pa.array(line, pa.binary()), pa.array(masked, pa.string())], ["leaf", "line", "text"])

    lines = docs.mapInArrow(run, "leaf long, line binary, text string")
    return lines.groupBy("leaf", "line", "text").agg(F.count("*").alias("times")).join(leaves, "leaf")


def runs_of(tokens: list[str]) -> list[int]:
    """Names of the runs that a line's tokens after the first ``DEPTH`` are cut into.

    There is one run more than places in which alike lines may differ, so two alike
    lines of a leaf have at least one run in common.
    """
    rest = tokens[DEPTH:]
    runs = may_differ(len(tokens)) + 1
    cuts = [k * len(rest) // runs for k in range(runs + 1)]
    return [xxhash.xxh3_64_intdigest(f"{k} {' '.join(rest[a:b])}".encode()) >> 1 for k, (a, b) in enumerate(pairwise(cuts))]


def first_alike(lines: list[list[str]]) -> list[int]:
    """For each line, the first one that a chain of alike lines connects it to; all have the same number of tokens."""
    codes: dict[str, int] = {}
    left = np.array([[codes.setdefault(t, len(codes)) for t in tokens] for tokens in lines], np.int32)
    at, first = np.arange(len(lines)), np.arange(len(lines))
    while len(at):
        start, reached = at[0], [left[0]]
        at, left = at[1:], left[1:]
        while reached and len(at):
            near = (left != reached.pop()).sum(axis=1) <= may_differ(left.shape[1])
            if near.any():
                first[at[near]] = start
                reached.extend(left[near])
                at, left = at[~near], left[~near]
    return first.tolist()


def _templates(lines: DataFrame) -> DataFrame:
    """``line, template`` for lines that share their template, which is named after one of its lines."""

    @F.pandas_udf("array<long>")
    def runs(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: runs_of(text.split(" ")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        for _, group in groupby(rows, key=lambda r: r[:2]):
            group = list(group)
            first = first_alike([r[3].split(" ") for r in group]) if len(group) > 1 else [0]
            links = [(group[a][2], group[b][2]) for b, a in enumerate(first) if a != b]
            if links:
                yield pd.DataFrame(links, columns=["a", "b"])

    full = (F.col("n") > LEAF_LINES) & (F.size(F.split("text", " ")) <= RUN_TOKENS)
    whole = lines.where(~full).select("leaf", F.lit(-1).cast("long").alias("run"), "line", "text")
    met = whole.union(lines.where(full).select("leaf", F.explode(runs("text")).alias("run"), "line", "text"))
    links = met.repartition("leaf", "run").sortWithinPartitions("leaf", "run", "text").mapInPandas(run, "a binary, b binary")
    return components(links).select(F.col("node").alias("line"), F.col("root").alias("template"))


def drop_recurring_lines(docs: DataFrame, min_docs: int = 5, min_tokens: int = 3) -> DataFrame:
    """``docs(doc_id, text)`` without the lines whose template at least ``min_docs`` documents hold.

    Of a passage that two documents or more hold, the first occurrence in the
    document with the smallest id stays, so copied documents don't all lose their text.
    Returns ``doc_id, text`` (what is left), ``n_lines`` and ``dropped`` (numbers of
    the dropped lines, from 0).  Lines of fewer than ``min_tokens`` tokens stay.  A
    null text stays null and has no lines; documents repeated under one id count
    once and lose the same lines.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    places = saved(_places(texts, min_tokens), "lines")
    leaves = places.where("leaf is not null").select("leaf", "line").distinct().groupBy("leaf").agg(F.count("*").alias("n")).where("n > 1")
    templates = _templates(saved(_shared_lines(texts, saved(leaves, "leaves"), min_tokens), "shared-lines"))

    known = places.join(templates, "line", "left").select("doc_id", "at", "passage", F.coalesce("template", "line").alias("template"))
    known = saved(known, "line-templates")
    held = known.groupBy("template", "passage", "doc_id").agg(F.min("at").alias("at"))
    common = held.groupBy("template", "passage").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "at")).alias("first"))
    common = common.where(F.col("n") >= F.when(F.col("passage"), 2).otherwise(min_docs))
    stays = F.when(F.col("passage"), F.col("first"))
    dropped = known.join(saved(common.select("template", stays.alias("stays")), "recurring"), "template")
    dropped = dropped.where(~F.struct("doc_id", "at").eqNullSafe(F.col("stays")))
    dropped = dropped.groupBy("doc_id").agg(F.array_sort(F.collect_set("at")).alias("dropped"))

    @F.pandas_udf("string")
    def left(texts: pd.Series, numbers: pd.Series) -> pd.Series:
        out = []
        for text, gone in zip(texts, numbers, strict=True):
            if text is not None and gone is not None:
                gone = set(gone.tolist())
                text = "\n".join(line for k, line in enumerate(text.split("\n")) if k not in gone)
            out.append(text)
        return pd.Series(out, dtype=object)

    n_lines = F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines")
    numbers = F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped")
    return texts.join(dropped, "doc_id", "left").select("doc_id", left("text", "dropped").alias("text"), n_lines, numbers)
