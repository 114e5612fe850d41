"""Token counts of whole documents, however long.

Short texts are encoded in one go.  A huge text is encoded in overlapping
chunks, so that memory stays bounded.  The counts of two neighbouring chunks
are spliced at a token boundary that both encodings show inside their overlap
and that no longer context can move: a space right after a character that is
none, which the vocabulary's split rule never joins.  If an overlap holds no such
boundary it is widened until one turns up.  Text without any is encoded from its last
boundary on, in chunks that double, so that its time stays in proportion.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.byte_bpe import ByteBpe, load

#: Bytes of text per chunk, and the first overlap tried.
CHUNK_BYTES = 1 << 15
OVERLAP_BYTES = 128


def _starts(coder: ByteBpe, data: bytes, lo: int, hi: int) -> np.ndarray:
    """Where the tokens of ``data[lo:hi]`` start, as offsets into ``data``."""
    ids = np.array(coder.encode(data[lo:hi].decode("utf-8")), np.int64)
    return lo + np.cumsum(coder.width[ids]) - coder.width[ids]


def _character(data: bytes, at: int) -> int:
    """The start of the character that holds byte ``at``."""
    while 0 < at < len(data) and data[at] & 0xC0 == 0x80:
        at -= 1
    return at


def _after_text(data: bytes, at: int) -> bool:
    """Whether the character before byte ``at`` is no white space."""
    return not data[_character(data, at - 1) : at].decode("utf-8").isspace()


def _last_break(data: bytes, lo: int, hi: int) -> int:
    """The last space in ``data[lo + 1:hi]`` that follows text, or -1."""
    at = data.rfind(b" ", lo + 1, hi)
    while at > 0 and not _after_text(data, at):
        at = data.rfind(b" ", lo + 1, at)
    return at


def _stable(data: bytes, left: np.ndarray, right: np.ndarray) -> int | None:
    """The last boundary common to both encodings that more context cannot move."""
    for at in np.intersect1d(left, right, assume_unique=False)[::-1].tolist():
        if at > right[0] and data[at] == 0x20 and _after_text(data, at):
            return at
    return None


def count_tokens(coder: ByteBpe, text: str, chunk: int = CHUNK_BYTES, overlap: int = OVERLAP_BYTES) -> int:
    """Number of tokens of ``text``, encoding at most a chunk at a time where possible."""
    if len(text) <= chunk:
        return len(coder.encode(text))
    data = text.encode("utf-8")
    total, lo, hi = 0, 0, _character(data, chunk)
    left = _starts(coder, data, lo, hi)
    while hi < len(data):
        spot, at = _last_break(data, lo, hi), None
        width = max(overlap, hi - spot + 1) if spot > lo else hi - lo
        while at is None:
            begin = max(lo, _character(data, hi - width))
            end = _character(data, min(len(data), hi + max(chunk, hi - lo)))
            right = _starts(coder, data, begin, end)
            at = lo if begin == lo else _stable(data, left, right)
            width *= 2
        total += int(np.searchsorted(left, at))
        left, lo, hi = right[np.searchsorted(right, at) :], at, end
    return total + len(left)


def token_count(text: Column, vocabulary: str) -> Column:
    """Tokens of a text column; null and empty texts have none."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = load(vocabulary)
        for texts in batches:
            yield pd.Series([count_tokens(coder, x) if x else 0 for x in texts], dtype="int64")

    return count(text)


def with_token_counts(docs: DataFrame, vocabulary: str, limit: int = 512, text: str = "text") -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` to every row.

    Rows are taken one by one: repeated rows and ties need no rule, an empty
    table gives an empty result, and columns with these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    counted = docs.withColumns({"n_bytes": F.octet_length(whole).cast("long"), "n_tokens": token_count(whole, vocabulary)})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
