"""Which tokens of two tokenizers cover the same text.

Both tokenizers split a text's bytes, so their tokens are told apart by where they
end.  Merging the two lists of ends cuts the text into stretches that lie in one
token of either side: each stretch links two tokens, and where both sides end at once
a group of tokens closes.

The merge is divided among pieces of equal work: for each diagonal of the merge, a
binary search finds how many ends of either side lie before it.  Every piece then
emits its links without looking at the others, however long or short the documents
are, and groups that span pieces are stitched from them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.byte_bpe import load
from fleetcast.llm.storage import saved

#: Token ends that a piece of the merge handles.
PIECE = 1 << 16

#: Characters of text whose documents are aligned together; a longer document is alone.
BUNDLE = 1 << 22


def cut_points(a: np.ndarray, b: np.ndarray, piece: int) -> tuple[np.ndarray, np.ndarray]:
    """How many of the ascending ``a`` and ``b`` lie before each piece of their merge, and at its end.

    Of equal values, that of ``a`` comes first.
    """
    diagonal = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (left := np.flatnonzero(low < high)).size:
        middle = (low[left] + high[left]) // 2
        before = a[middle] <= b[diagonal[left] - middle - 1]
        low[left[before]] = middle[before] + 1
        high[left[~before]] = middle[~before]
    return low, diagonal - low


def _piece_links(a: np.ndarray, b: np.ndarray, a_from: int, a_to: int, b_from: int, b_to: int) -> tuple[np.ndarray, np.ndarray]:
    own_a, own_b = a[a_from:a_to], b[b_from:b_to]
    ends = np.sort(np.concatenate((own_a, own_b)), kind="stable")
    new = np.ones(len(ends), bool)
    new[1:] = ends[1:] != ends[:-1]
    if a_from:  # the piece before may have ended between two equal ends
        new[0] = ends[0] != a[a_from - 1]
    ends = ends[new]
    return a_from + np.searchsorted(own_a, ends), b_from + np.searchsorted(own_b, ends)


def links(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Places of all overlapping tokens, in text order, given where the tokens of both sides end."""
    if not len(a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at_a, at_b = cut_points(a, b, piece)
    found = [_piece_links(a, b, *cut) for cut in zip(at_a[:-1], at_a[1:], at_b[:-1], at_b[1:], strict=True)]
    return np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])


class Pieces:
    """Encodes text with a sentencepiece model; a token's bytes have spaces for its marks."""

    def __init__(self, model: bytes):
        self.coder = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.coder.get_piece_size())
        names = [self.coder.id_to_piece(i) for i in ids]
        self.tokens = [bytes([int(n[3:-1], 16)]) if self.coder.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(ids, names, strict=True)]
        self.width = np.fromiter(map(len, self.tokens), np.int64, len(self.tokens))

    def encode(self, text: str) -> list[int] | None:
        """Ids of a text; None if the tokens don't add up to a space and the text."""
        ids = self.coder.encode(text)
        return ids if b"".join(map(self.tokens.__getitem__, ids)) == b" " + text.encode() else None


@lru_cache(maxsize=2)
def load_pieces(model: bytes) -> Pieces:
    """One coder per Python worker and model."""
    return Pieces(model)


@lru_cache(maxsize=1)
def _spelled(size: int) -> list[str]:
    """Each id followed by a comma, a bar and a semicolon."""
    return [f"{i}{sign}" for i in range(size) for sign in ",|;"]


def _group_texts(a_ids: np.ndarray, b_ids: np.ndarray, a_last: np.ndarray, b_last: np.ndarray, tokens: np.ndarray) -> Iterator[str]:
    """Groups of each document as ``a1,a2|b1;a3|b2``, given each group's last tokens and each document's number of tokens."""
    a_sizes, b_sizes = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
    spelled = np.empty(len(a_ids) + len(b_ids), np.int64)
    a_sign, b_sign = np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
    a_sign[a_last], b_sign[b_last] = 1, 2
    spelled[np.arange(len(a_ids)) + np.repeat(b_last + 1 - b_sizes, a_sizes)] = a_ids * 3 + a_sign
    spelled[np.arange(len(b_ids)) + np.repeat(a_last + 1, b_sizes)] = b_ids * 3 + b_sign
    words = _spelled(int(max(a_ids.max(), b_ids.max())) // 4096 * 4096 + 4096) if len(a_ids) else []
    begin = 0
    for size in tokens.tolist():
        yield "".join(map(words.__getitem__, spelled[begin : begin + size].tolist()))[:-1]
        begin += size


def _align(texts: list[str | None], vocabulary: str, model: bytes) -> tuple[dict[str, list], dict[str, np.ndarray]]:
    """What is found in each text, and the different pairs of linked ids with how often they occur."""
    bytewise, pieces = load(vocabulary), load_pieces(model)
    b_found = [(pieces.encode(x) if x else None) or [] for x in texts]
    a_found = [bytewise.coder.encode_ordinary(" " + x) if ids else [] for x, ids in zip(texts, b_found, strict=True)]
    a_sizes, b_sizes = (np.fromiter(map(len, found), np.int64, len(texts)) for found in (a_found, b_found))
    a_ids, b_ids = np.fromiter(chain(*a_found), np.int64, a_sizes.sum()), np.fromiter(chain(*b_found), np.int64, b_sizes.sum())
    a_ends, b_ends = np.cumsum(bytewise.width[a_ids]), np.cumsum(pieces.width[b_ids])
    a_at, b_at = links(a_ends, b_ends)
    closes = a_ends[a_at] == b_ends[b_at]
    bounds = np.searchsorted(a_at, np.append(0, np.cumsum(a_sizes)))
    groups = np.append(0, np.cumsum(closes))[bounds]
    pair, pairs = pd.factorize(a_ids[a_at] << 32 | b_ids[b_at])
    pair = pair.astype("<u4")
    found = {
        "n_a": a_sizes,
        "n_b": b_sizes,
        "n_groups": np.diff(groups),
        "n_links": np.diff(bounds),
        "groups": _group_texts(a_ids, b_ids, a_at[closes], b_at[closes], a_sizes + b_sizes),
        "links": [pair[x:y].tobytes() for x, y in zip(bounds[:-1], bounds[1:], strict=True)],
    }
    return found, {"a": pairs >> 32, "b": pairs & 0xFFFFFFFF, "n": np.bincount(pair, minlength=len(pairs))}


def _bundles(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sizes = np.cumsum([0, *(len(x.as_py() or "") for x in batch.column(1))])
    begin = 0
    while begin < batch.num_rows:
        end = max(begin + 1, int(np.searchsorted(sizes, sizes[begin] + BUNDLE, side="right")) - 1)
        yield batch.slice(begin, end - begin)
        begin = end


def _ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in columns.items())


def align_documents(docs: DataFrame, vocabulary: str, model: bytes, with_groups: bool = True) -> DataFrame:
    """Align the tokens of ``docs(doc_id, text)`` under two tokenizers.

    ``vocabulary`` is the text of a byte-level BPE file (side a) and ``model`` the
    content of a sentencepiece file (side b).  Both encode a space and the text;
    special strings in a text are plain text.  Returns a row per row of ``docs``:
    ``doc_id``, the number of tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links``,
    ``groups`` (ids as ``a1,a2|b1;a3|b2``; only if wanted) and ``groups_sha256``.

    Each link also counts towards its pair of ids over all documents: ``count_sum``
    adds up the counts of a document's links, and ``n_best`` says how many of them have
    the highest count that their b id has with any a id, ties included.

    Null and empty texts, and those that side b does not keep byte for byte, have no
    tokens: their numbers are 0 and their texts empty.  Repeated rows count each.

    Links refer to the different pairs of some documents encoded together, and only
    those pairs travel to be counted and bring their counts back.
    """
    numbers = ["n_a", "n_b", "n_groups", "n_links"]
    texts = ["groups", "groups_sha256"] if with_groups else ["groups_sha256"]
    result = {"doc_id": docs.schema["doc_id"].dataType.simpleString(), **dict.fromkeys(numbers, "long"), **dict.fromkeys(texts, "string")}
    first = {"bundle": "long", **result, "links": "binary", "pairs": "array<struct<a: int, b: int, n: bigint>>"}
    result |= {"n_best": "long", "count_sum": "long"}
    pair_type = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())]))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = TaskContext.get().partitionId() << 32
        for part in chain.from_iterable(map(_bundles, batches)):
            found, pairs = _align(part.column(1).to_pylist(), vocabulary, model)
            groups = list(found["groups"]) if with_groups else found["groups"]
            found["groups_sha256"] = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
            found["groups"] = groups
            # The bundle's first row carries its pairs.
            rows = pa.StructArray.from_arrays([pa.array(pairs[c], t) for c, t in (("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64()))], ["a", "b", "n"])
            offsets = pa.array([0] + [len(rows)] * part.num_rows, pa.int32())
            columns = [pa.array([bundle] * part.num_rows, pa.int64()), part.column(0)]
            columns += [pa.array(found[c], pa.int64()) for c in numbers] + [pa.array(found[c], pa.string()) for c in texts]
            columns += [pa.array(found["links"], pa.binary()), pa.ListArray.from_arrays(offsets, rows).cast(pair_type)]
            yield pa.RecordBatch.from_arrays(columns, list(first))
            bundle += 1

    aligned = saved(docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(align, _ddl(first)), "aligned")
    pairs = aligned.where(F.size("pairs") > 0).select(F.col("bundle").alias("home"), F.posexplode("pairs").alias("place", "pair")).select("home", "place", "pair.*")
    counts = saved(pairs.groupBy("a", "b").agg(F.sum("n").alias("count")), "pair-counts")
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    counts = counts.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))
    known = pairs.join(counts, ["a", "b"]).select("home", "place", "count", "best")

    def add_counts(rows: pa.Table, known: pa.Table) -> pa.Table:
        count, best = np.zeros(len(known), np.int64), np.zeros(len(known), np.int64)
        place = known["place"].to_numpy()
        count[place], best[place] = known["count"].to_numpy(), known["best"].to_numpy()
        own = [np.frombuffer(x.as_py(), "<u4") for x in rows["links"]]
        sums = {"n_best": [int(best[x].sum()) for x in own], "count_sum": [int(count[x].sum()) for x in own]}
        return pa.table({c: rows[c] if c in rows.column_names else pa.array(sums[c], pa.int64()) for c in result})

    return aligned.drop("pairs").groupBy("bundle").cogroup(known.groupBy("home")).applyInArrow(add_counts, _ddl(result))
