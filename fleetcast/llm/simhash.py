"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints meet in the middle: each distinct one emits every value within half
the distance, and two fingerprints within the full distance share at least one of
these.  As exact copies are one fingerprint, a shared value never gathers more
fingerprints than there are values around it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.llm.components import components
from fleetcast.llm.storage import saved

SEED = 42


def fingerprint(text: str, words: int) -> int:
    """64-bit SimHash of the shingles of ``words`` words; zero without any word."""
    tokens = text.encode("utf-8").lower().split()
    if not tokens:
        return 0
    whole = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(words, len(tokens)) - 1
    spans = zip(starts[: len(starts) - last].tolist(), ends[last:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(whole[a:b], SEED) for a, b in spans], ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[at : at + (1 << 14)].view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def simhash(text: Column, words: int) -> Column:
    """Fingerprint of a text column as a signed 64-bit integer; null counts as empty."""

    @F.pandas_udf("long")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(x or "", words) for x in texts], np.uint64).view(np.int64))

    return prints(F.coalesce(text, F.lit("")))


def ball(value: Column, radius: int) -> Column:
    """All 64-bit values within ``radius`` bits of ``value``."""
    masks = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(64), n)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*[value.bitwiseXOR(F.lit(m).cast("long")) for m in signed])


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints ``fp`` within ``max_bits``.

    Of the fingerprints that share an emitted value, all are linked to the
    smallest one; by the triangle inequality those pairs are close enough, and
    each is checked.  For odd distances, one side reaches a bit further.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2
    met = prints.select("fp", F.explode(ball(F.col("fp"), far)).alias("met"))
    anchor = F.min(F.when(F.bit_count(F.col("fp").bitwiseXOR(F.col("met"))) <= near, F.col("fp")))
    pairs = met.select(anchor.over(Window.partitionBy("met")).alias("a"), F.col("fp").alias("b")).where("a <> b")
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).distinct()


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group ``docs(doc_id, text)`` whose fingerprints link up.

    Returns ``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the
    smallest ``doc_id`` reachable over links, for every row.  Texts without words
    (null, empty, blank) have fingerprint zero and are grouped like any other;
    repeated rows each get their row; a null ``doc_id`` is never chosen as the
    group's id unless the group has no other.
    """
    rows = saved(docs.select("doc_id", simhash(F.col("text").cast("string"), words).alias("fp")), "fingerprints")
    classes = saved(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    roots = components(close_pairs(classes.select("fp"), max_bits))
    linked = classes.join(roots, classes.fp == roots.node)
    smallest = saved(linked.groupBy("root").agg(F.min("first_id").alias("smallest")), "components")
    named = roots.join(smallest, "root").select("node", "smallest")
    groups = classes.join(named, classes.fp == named.node, "left").select("fp", F.coalesce("smallest", "first_id").alias("component_id"))
    groups = saved(groups, "fingerprint-groups")
    return rows.join(groups, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
