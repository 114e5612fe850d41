"""Token ids of a byte-level BPE vocabulary.

The vocabulary file is the tokenizers library's.  Its merge ranks are handed to
tiktoken, which gives the same ids several times faster.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken

#: How byte-level vocabularies split text into pieces before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A place where no piece goes on: a space after a printable ASCII character.
_BREAK = re.compile(r"(?<=[!-~]) ")

#: Characters encoded at a time.
CHUNK = 1 << 20


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """The text of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``.

    Jobs read it once and send it along with their functions, so that the
    executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def read_model(name: str, folder: str | None = None) -> bytes:
    """The content of a tokenizer's binary model file, from the same folder."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def byte_of_character() -> dict[str, int]:
    """The byte each character of a vocabulary file stands for.

    Printable Latin-1 characters stand for themselves; the other bytes follow,
    in order, from code point 256.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    rest = sorted(set(range(256)).difference(plain))
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class ByteBpe:
    """Encodes text as the vocabulary file's own library does by default.

    Special strings in a text become their special ids; nothing is added.
    """

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        kind, model = spec["pre_tokenizer"] or {}, spec["model"]
        if spec["normalizer"] or kind.get("type") != "ByteLevel" or not kind.get("use_regex") or kind.get("add_prefix_space"):
            raise ValueError("a byte-level BPE vocabulary without normalizer or prefix space is needed")
        merged = [model["vocab"]["".join(x.split(" ") if isinstance(x, str) else x)] for x in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("ids must follow the order of the merges")
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte = byte_of_character()
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in model["vocab"].items() if t not in special}
        self.coder = tiktoken.Encoding("from-file", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)
        #: Bytes of text behind each id.
        self.width = np.zeros(self.coder.max_token_value + 1, np.int64)
        for token, i in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
            self.width[i] = len(token)

    def encode(self, text: str) -> list[int]:
        return self.coder.encode(text, allowed_special="all") if "<" in text else self.coder.encode_ordinary(text)

    def encode_all(self, text: str) -> np.ndarray:
        """Ids of a whole text as 32-bit integers, in bounded memory."""
        out, lo = [], 0
        while lo < len(text) or not out:
            found = _BREAK.search(text, lo + CHUNK) if len(text) - lo > CHUNK else None
            hi = found.start() if found else len(text)
            out.append(np.array(self.encode(text[lo:hi]), "<u4"))
            lo = hi
        return np.concatenate(out)


@lru_cache(maxsize=2)
def load(vocabulary: str) -> ByteBpe:
    """One coder per Python worker and vocabulary."""
    return ByteBpe(vocabulary)
