"""BPE encoding and decoding of whole texts by contiguous rank arrays.

A word starts as its characters.  Its parts and the merge ranks of neighbouring
parts lie in two rows of an array; the smallest rank is looked up, the boundary
there is deleted, and the ranks beside it are refreshed, until no neighbours
merge.  All new words of a batch go through these steps together.  A very long word
takes its merges from a heap instead, with the same result.
"""

from __future__ import annotations

import hashlib
import json
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from unicodedata import normalize

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.byte_bpe import byte_of_character

#: Words remembered per Python worker, and characters of text handled together.
MAX_REMEMBERED = 500_000
TOGETHER = 1 << 20

#: Bytes from which a word counts as very long.
LONG = 512

#: Characters that Python takes for white space and the vocabulary doesn't.
NOT_SPACE = "\x1c\x1d\x1e\x1f"

_NONE = np.int32(2**31 - 1)


def lowered(text: str) -> str:
    """NFC in lower case, letter by letter: a sigma that ends a word is no other."""
    return normalize("NFC", text).replace("Σ", "σ").lower()


class WordBpe:
    """Encodes and decodes with a word-end BPE vocabulary of the tokenizers library.

    The vocabulary's own rules apply: NFC, one space for white space, lower case,
    then the words its split pattern finds; special strings keep their ids.
    """

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model, steps = spec["model"], spec["normalizer"]["normalizers"]
        if [s["type"] for s in steps] != ["NFC", "Replace", "Lowercase"] or spec["decoder"] or not model["end_of_word_suffix"]:
            raise ValueError("a lower-casing vocabulary with word ends is needed")
        self.word = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        vocab, self.end = model["vocab"], model["end_of_word_suffix"]
        self.tokens = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        letters = {b: c for c, b in byte_of_character().items()}
        self.inner = np.array([vocab[letters[b]] for b in range(256)], np.int32)
        self.final = np.array([vocab[letters[b] + self.end] for b in range(256)], np.int32)
        pairs = [x.split(" ") if isinstance(x, str) else x for x in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pairs, self.rank = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        self.merges: dict[int, tuple[int, int]] | None = None
        self.known: dict[str, tuple[bytes, str]] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of neighbouring parts; parts below zero are none."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64) & 0xFFFFFFFF
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where((self.pairs[at] == keys) & (left >= 0) & (right >= 0), self.rank[at], _NONE)

    def merge(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of words of similar length, each given as bytes and not empty.

        Yields places and ids of the words that are done, a row each, padded with -1.
        """
        longest = max(map(len, words))
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        raw = np.frombuffer(b"".join(w.ljust(longest, b"\0") for w in words), np.uint8).reshape(-1, longest)
        parts = np.full((len(words), longest + 1), -1, np.int32)
        parts[:, :-1] = np.where(np.arange(longest) < sizes[:, None], self.inner[raw], -1)
        every = np.arange(len(words))
        parts[every, sizes - 1] = self.final[raw[every, sizes - 1]]
        ranks = np.full_like(parts, _NONE)
        ranks[:, :-1] = self._ranks(parts[:, :-1], parts[:, 1:])
        while len(every):
            at = ranks.argmin(axis=1)
            row = np.arange(len(every))
            best = ranks[row, at]
            over = best == _NONE
            if over.any():
                yield every[over], parts[over]
                every, parts, ranks, at, best = (x[~over] for x in (every, parts, ranks, at, best))
                row = np.arange(len(every))
                if not len(every):
                    break
            parts[row, at] = self.merged[best]
            shifted = np.arange(parts.shape[1] - 1)
            later = shifted > at[:, None]
            parts[:, :-1] = np.where(later, parts[:, 1:], parts[:, :-1])
            ranks[:, :-1] = np.where(later, ranks[:, 1:], ranks[:, :-1])
            ranks[row, at] = self._ranks(parts[row, at], parts[row, at + 1])
            before = at > 0
            ranks[row[before], at[before] - 1] = self._ranks(parts[row[before], at[before] - 1], parts[row[before], at[before]])

    def merge_long(self, word: bytes) -> np.ndarray:
        """Ids of one long word, in time that grows little faster than the word.

        The parts are linked to their neighbours, and a heap holds the merges that are
        possible; those whose parts have changed since are skipped.
        """
        if self.merges is None:
            self.merges = {key: (rank, int(self.merged[rank])) for key, rank in zip(self.pairs.tolist(), self.rank.tolist(), strict=True)}
        parts = [*self.inner[np.frombuffer(word[:-1], np.uint8)].tolist(), int(self.final[word[-1]])]
        before, after = list(range(-1, len(parts) - 1)), [*range(1, len(parts)), -1]
        found = (self.merges.get(a << 32 | b) for a, b in zip(parts, parts[1:], strict=False))
        heap = [(merge[0], at) for at, merge in enumerate(found) if merge]
        heapify(heap)
        while heap:
            rank, at = heappop(heap)
            other = after[at]
            merge = self.merges.get(parts[at] << 32 | parts[other]) if parts[at] >= 0 and other >= 0 else None
            if merge is None or merge[0] != rank:
                continue
            parts[at], parts[other] = merge[1], -1
            after[at] = after[other]
            if after[at] >= 0:
                before[after[at]] = at
            for left, right in ((before[at], at), (at, after[at])):
                merge = self.merges.get(parts[left] << 32 | parts[right]) if left >= 0 and right >= 0 else None
                if merge:
                    heappush(heap, (merge[0], left))
        return np.array([part for part in parts if part >= 0], np.int32)

    def _remember(self, word: bytes, ids: np.ndarray) -> None:
        self.known[word.decode("utf-8")] = (ids.astype("<u4").tobytes(), " ".join(map(self.tokens.__getitem__, ids.tolist())))

    def _learn_words(self, words: set[str]) -> None:
        """Make these words known, in runs of similar length."""
        new = sorted((w.encode("utf-8") for w in words.difference(self.known)), key=len)
        while new and len(new[-1]) > LONG:
            word = new.pop()
            self._remember(word, self.merge_long(word))
        at, token = 0, self.tokens.__getitem__
        while at < len(new):
            end = bisect_right(new, len(new[at]) + 1, at, min(len(new), at + (1 << 19) // (len(new[at]) + 2) + 1), key=len)
            for places, found in self.merge(new[at:end]):
                data, stride = found.astype("<u4").tobytes(), 4 * found.shape[1]
                for k, (place, n) in enumerate(zip(places.tolist(), (found >= 0).sum(axis=1).tolist(), strict=True)):
                    ids = data[k * stride : k * stride + 4 * n]
                    self.known[new[at + place].decode("utf-8")] = (ids, " ".join(map(token, found[k, :n].tolist())))
            at = end

    def _split(self, part: str) -> list[str]:
        """Words and special strings of text without plain spaces."""
        if part.isalpha() and part.islower():
            return [part]
        out = []
        for k, piece in enumerate(self.at_special.split(part)):
            out += [piece] if k % 2 else self.word.findall(lowered(piece))
        return out

    def learn(self, parts: set[str]) -> None:
        """Make ids and decoded text of these parts known."""
        new = parts.difference(self.known)
        if len(self.known) + len(new) > MAX_REMEMBERED:
            self.known = {}
            new = parts
        split = {x: [x[:-1], x[-1]] if x[-1] in ",." and x[:-1].isalpha() and x.islower() else self._split(x) for x in new}
        self._learn_words({w for words in split.values() for w in words if w not in self.special})
        for part, words in split.items():
            if words != [part]:
                found = [(self.special[w].to_bytes(4, "little"), w) if w in self.special else self.known[w] for w in words]
                self.known[part] = (b"".join([x for x, _ in found]), " ".join([x for _, x in found if x]))
            elif part in self.special:
                self.known[part] = (self.special[part].to_bytes(4, "little"), part)

    def parts(self, text: str) -> list[str]:
        """``text`` cut at white space, all in lower case but what may hold a special string."""
        marked = "<" in text
        text = text if marked else lowered(text)
        odd = any(c in text for c in NOT_SPACE)
        found = [x for x in text.replace("\n", " ").split(" ") if x] if odd else text.split()
        return [x if "<" in x else lowered(x) for x in found] if marked else found

    def encode_decode(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        """Ids (little-endian 32-bit integers) and decoded text of each text."""
        split = list(map(self.parts, texts))
        self.learn({part for parts in split for part in parts})
        for parts in split:
            found = list(map(self.known.__getitem__, parts))
            yield b"".join([x for x, _ in found]), " ".join([x for _, x in found if x])


@lru_cache(maxsize=2)
def load(vocabulary: str) -> WordBpe:
    """One coder per Python worker and vocabulary."""
    return WordBpe(vocabulary)


def together(texts: list[str]) -> Iterator[list[str]]:
    """Runs of texts of about ``TOGETHER`` characters."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= TOGETHER:
            yield run
            run, size = [], 0
    if run:
        yield run


def round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every text of ``docs(doc_id, text)`` and decode its ids again.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256`` for every row; ids
    are hashed as little-endian 32-bit integers, decoded text as UTF-8.  A null
    text counts as empty and has no tokens.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder, digest = load(vocabulary), hashlib.sha256
        for texts in batches:
            rows = []
            for run in together([x or "" for x in texts]):
                rows += [(len(ids) // 4, digest(ids).hexdigest(), digest(text.encode("utf-8")).hexdigest()) for ids, text in coder.encode_decode(run)]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select("doc_id", both(text).alias("_found")).select("doc_id", "_found.*")
