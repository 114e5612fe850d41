"""Token alignment against comparing all pairs of tokens, on made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from fleetcast.llm import alignment
from fleetcast.llm.byte_bpe import byte_of_character, read_model, read_vocabulary


def _texts() -> list[str | None]:
    choose = random.Random(9)
    parts = ["the", " cat", " naïve", "漢字", "🙂", "  ", "\n", "<|endoftext|>", "</s>", "it's", "x" * 30, "1234", ".", "</"]
    made = ["".join(choose.choices(parts, k=choose.randint(1, 40))) for _ in range(60)]
    return [None, "", " ", "a mark ▁ inside", "plain", "plain", "long words and more " * 300, *made]


def _expected(texts):
    """Every pair of overlapping tokens, found by comparing byte ranges."""
    folder = os.environ["TOKENIZER_DIR"]
    a_side, b_side = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a_side.encode_special_tokens = True
    byte, found, counts = byte_of_character(), [], Counter()
    for text in texts:
        a = [(i, bytes(byte[c] for c in a_side.id_to_token(i))) for i in a_side.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = []
        for i in b_side.encode(text or ""):
            name = b_side.id_to_piece(i)
            b.append((i, bytes.fromhex(name[3:5]) if b_side.is_byte(i) else name.replace("▁", " ").encode()))
        if not text or any(b"".join(t for _, t in side) != f" {text}".encode() for side in (a, b)):
            a = b = []
        spans = [np.cumsum([0, *(len(t) for _, t in side)]) for side in (a, b)]
        linked, first = [], 0
        for i in range(len(a)):
            while first < len(b) and spans[1][first + 1] <= spans[0][i]:
                first += 1
            for j in range(first, len(b)):
                if spans[1][j] >= spans[0][i + 1]:
                    break
                linked.append((a[i][0], b[j][0]))
        counts.update(linked)
        common = sorted(set(spans[0][1:].tolist()) & set(spans[1][1:].tolist()))
        groups, low = [], 0
        for high in common:
            groups.append("|".join(",".join(str(t[0]) for t, end in zip(side, ends[1:], strict=True) if low < end <= high) for side, ends in zip((a, b), spans, strict=True)))
            low = high
        found.append((len(a), len(b), len(common), linked, ";".join(groups)))
    return found, counts


@pytest.mark.parametrize("sizes", [(1 << 16, 1 << 22), (7, 300)])
def test_links_equal_comparing_all_tokens(spark, monkeypatch, sizes):
    monkeypatch.setattr(alignment, "BUNDLE", sizes[1])
    texts = [t for t in _texts() if sizes[1] > 300 or len(t or "") < 5000]
    frame = spark.createDataFrame([(k, t, "more") for k, t in enumerate(texts)], "doc_id long, text string, groups string").repartition(3)
    model = read_model("piece_bpe_32k.model")
    rows = {r["doc_id"]: r for r in alignment.align_documents(frame, read_vocabulary("byte_bpe_50k.json"), model).collect()}
    expected, counts = _expected(texts)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    for k, (n_a, n_b, n_groups, linked, groups) in enumerate(expected):
        row = rows[k]
        assert (row["n_a"], row["n_b"], row["n_groups"], row["n_links"]) == (n_a, n_b, n_groups, len(linked))
        assert (row["count_sum"], row["n_best"]) == (sum(counts[p] for p in linked), sum(counts[p] == best[p[1]] for p in linked))
        assert row["groups"] == groups and row["groups_sha256"] == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
    assert rows[3]["n_a"] == 0 and rows[3]["groups_sha256"] == ""
    assert alignment.align_documents(frame.limit(0), read_vocabulary("byte_bpe_50k.json"), model).count() == 0


def test_any_piece_size_gives_the_same_links():
    choose = np.random.default_rng(4)
    for _ in range(200):
        total = int(choose.integers(1, 60))
        a, b = (np.append(np.flatnonzero(choose.random(total - 1) < 0.5) + 1, total) for _ in range(2))
        whole = alignment.links(a, b, 1 << 20)
        assert len(whole[0]) == len(np.union1d(a, b))
        for piece in (1, 2, 3, 7):
            assert all((x == y).all() for x, y in zip(whole, alignment.links(a, b, piece), strict=True))
