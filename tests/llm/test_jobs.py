"""The corpus jobs and the whole pipeline over small made-up tables with odd rows."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

import corpus_pipeline
from fleetcast.llm import jobs
from fleetcast.llm.byte_bpe import load, read_vocabulary

INSULTS = ["grobnik", "fudwit", "zekkard"]


@pytest.fixture(scope="module")
def made():
    """Documents made up for the test, by id: clean ones, some with an invented insult, and copies."""
    choose = random.Random(16)
    words = ["".join(choose.choices(["ba", "lo", "mi", "ren", "tas", "ou"], k=choose.randint(1, 4))) for _ in range(400)]
    texts: dict[int, str | None] = {k: " ".join(choose.choices(words, k=60)) for k in range(400)}
    for k in range(0, 400, 4):
        texts[k] = f"{texts[k]} {choose.choice(INSULTS)} {' '.join(choose.choices(words, k=9))}"
    long = " ".join(choose.choices(words, k=4000))
    return texts | {500: texts[1].upper(), 501: texts[1], 502: long, 503: f"{long} end", 504: None, 505: "", 506: "漢字 é"}


@pytest.fixture(scope="module")
def tables(spark, made, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    rows = [(k, text, None if k % 9 == 0 else "en", f"s{k % 5}", None if text is None else len(text)) for k, text in made.items()]
    pages = [(k, f"http://example.org/{k}", text) for k, text in made.items()]
    vectors = [(k, np.random.default_rng(k).normal(size=8).astype(np.float32).tolist()) for k in range(120)]
    for name, data, schema in (
        ("documents", rows, "doc_id long, text string, lang string, source string, n_chars long"),
        ("labels", [(k, int(k % 3 > 0), int(k % 4 == 0)) for k in range(400)], "doc_id long, quality int, toxic int"),
        ("pages", pages, "page_id long, url string, html string"),
        ("embeddings", [*vectors, (150, None)], "vec_id long, embedding array<float>"),
    ):
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (jobs.archive_pages, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"),
        (jobs.count_tokens, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean"),
        (jobs.score_toxicity, "doc_id bigint, held_out boolean, score double, predicted int"),
        (jobs.score_quality, "doc_id bigint, held_out boolean, score double, predicted int"),
        (jobs.group_exact_copies, "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string"),
        (jobs.even_out_shards, "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int"),
        (jobs.encode_and_decode, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"),
        (jobs.group_near_copies, "doc_id bigint, fingerprint string, component_id bigint"),
    ],
)
def test_a_row_for_every_row(spark, tables, made, job, columns):
    found = job(spark, tables)
    types = dict(found.dtypes)
    assert {name: types.get(name) for name, _ in map(str.split, columns.split(", "))} == dict(map(str.split, columns.split(", ")))
    rows = found.collect()
    assert sorted(r[0] for r in rows) == sorted(made)
    if "held_out" in types:
        parts, own = (3, 1) if job is jobs.score_toxicity else (4, 2)
        assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % parts == own) for r in rows)
        assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in rows)


def test_neighbours_of_every_fiftieth_vector(spark, tables):
    found = jobs.nearest_vectors(spark, tables)
    assert {"query_id": "bigint", "rank": "int", "vec_id": "bigint", "score": "double"}.items() <= dict(found.dtypes).items()
    assert sorted((r["query_id"], r["rank"]) for r in found.collect()) == [(q, k) for q in (0, 50, 100) for k in range(1, 6)]


def test_pipeline_packs_what_its_filters_leave(spark, tables, made):
    pieces: dict[int, list] = {}
    for r in corpus_pipeline.run(spark, tables).collect():
        pieces.setdefault(r["doc_id"], []).append(r)
    clean = {k for k, text in made.items() if not any(word in (text or "") for word in INSULTS)}
    # Of exact copies, those without text too, the last stays; of near copies (502, 503) the first.
    assert set(pieces) == clean - {1, 500, 503, 504}
    coder = load(read_vocabulary(jobs.BYTE_VOCABULARY))
    for k, own in pieces.items():
        ids = b"".join(r["ids"] for r in sorted(own, key=lambda r: r["piece"]))
        assert np.frombuffer(ids, "<u4").tolist() == [*coder.encode(made[k] or ""), 2]
