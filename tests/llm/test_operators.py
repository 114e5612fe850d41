"""The corpus operators against brute force, on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetcast.llm import bpe, byte_bpe, exact_dedup, graph_search, jobs, line_templates, packing, resharding, simhash, token_counts, toxicity, warc

DOCS = "doc_id long, text string, source string"
LONG = " ".join(f"word{k % 97} and{k % 13}" for k in range(9000))


def _texts() -> list[str | None]:
    choose = random.Random(3)
    words = ["the", "cat", "sat", "Mat", "naïve", "漢字", "12", "x" * 50, "it's", "<|endoftext|>", "\t", "ΑΣ"]
    made = [" ".join(choose.choices(words, k=choose.randint(1, 60))) for _ in range(40)]
    return [None, "", "   ", "Same Text", "same text", "same text", LONG, LONG + " end", "a" * 70_000, *made, *made[:5]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, f"s{k % 3}" if k % 7 else None) for k, text in enumerate(_texts())]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def _by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def _library(name):
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    found.no_truncation()
    found.no_padding()
    return found


def test_token_counts_equal_the_library(docs, no_docs):
    vocabulary, library = byte_bpe.read_vocabulary("byte_bpe_50k.json"), _library("byte_bpe_50k.json")
    found = _by_id(token_counts.with_token_counts(docs, vocabulary))
    for k, text in enumerate(_texts()):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (found[k]["n_tokens"], found[k]["n_bytes"], found[k]["over_limit"]) == (n, len((text or "").encode()), n > 512)
    assert token_counts.with_token_counts(no_docs, vocabulary).count() == 0


def test_spliced_chunks_count_like_the_whole():
    coder, choose = byte_bpe.load(byte_bpe.read_vocabulary("byte_bpe_50k.json")), random.Random(8)
    parts = ["a ", "b", "  ", "\n", "x" * 9, " the", "é", "<|endoftext|>", "1", "漢字", "　", "'s"]
    for _ in range(300):
        text = "".join(choose.choices(parts, k=choose.randint(30, 200)))
        assert token_counts.count_tokens(coder, text, chunk=32, overlap=8) == len(coder.encode(text))


def test_bpe_round_trip_equals_the_library(docs, no_docs):
    vocabulary, library = byte_bpe.read_vocabulary("word_bpe_49k.json"), _library("word_bpe_49k.json")
    found = _by_id(bpe.round_trip(docs, vocabulary))
    for k, text in enumerate(_texts()):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert found[k]["n_tokens"] == len(ids)
        assert found[k]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert found[k]["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()
    assert bpe.round_trip(no_docs, vocabulary).count() == 0


@pytest.mark.parametrize("width", [16, 2])
def test_exact_duplicates(docs, no_docs, width):
    found, texts = _by_id(exact_dedup.exact_duplicates(docs, width)), [exact_dedup.normalised(t) for t in _texts()]
    for k, text in enumerate(texts):
        same = [j for j, other in enumerate(texts) if other == text]
        assert (found[k]["keep_id"], found[k]["group_size"], found[k]["kept"]) == (max(same), len(same), k == max(same))
        assert found[k]["text_sha256"] == hashlib.sha256(text).hexdigest()
    assert exact_dedup.exact_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("bits", [2, 3])
def test_near_duplicates_equal_all_pairs(docs, no_docs, bits):
    prints = [simhash.fingerprint(t or "", 3) for t in _texts()]
    root = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            root[i] = min(root[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= bits)
    found = _by_id(simhash.near_duplicates(docs, 3, bits))
    assert {k: r["component_id"] for k, r in found.items()} == dict(enumerate(root))
    assert {k: r["fingerprint"] for k, r in found.items()} == {k: f"{p:016x}" for k, p in enumerate(prints)}
    assert simhash.near_duplicates(no_docs).count() == 0


def test_chains_of_fingerprints_are_one_component(spark):
    chain = [(1 << k) - 1 for k in range(0, 60, 2)]
    links = simhash.close_pairs(spark.createDataFrame([(p,) for p in chain], "fp long"), 2)
    from fleetcast.llm.components import components

    assert {r["root"] for r in components(links).collect()} == {0}


def test_packing_holds_every_token_once(docs, no_docs):
    vocabulary, library = byte_bpe.read_vocabulary("byte_bpe_50k.json"), _library("byte_bpe_50k.json")
    pieces = packing.pack_documents(docs, vocabulary, capacity=64).collect()
    joined: dict[int, bytes] = {}
    for r in sorted(pieces, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] * 4 == len(joined.get(r["doc_id"], b"")) and r["ids_crc32"] == zlib.crc32(r["ids"])
        joined[r["doc_id"]] = joined.get(r["doc_id"], b"") + r["ids"]
    for k, text in enumerate(_texts()):
        assert joined[k] == np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
    filled: dict[int, int] = {}
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 64 and len(filled) <= 1.02 * sum(filled.values()) / 64 + 1
    assert packing.pack_documents(no_docs, vocabulary).count() == 0


def test_resharding_keeps_rows_and_evens_out_bytes(docs, no_docs):
    many = docs.where(F.length("text") < 5000).crossJoin(docs.sparkSession.range(20).withColumnRenamed("id", "n")).withColumn("doc_id", F.col("doc_id") * 20 + F.col("n"))
    old = F.when(F.col("source").isNull(), 0).otherwise(F.substring("source", 2, 1).cast("int"))
    found = resharding.reshard(many, old, 3, new_count=4).collect()
    assert len(found) == many.count()
    shards: dict[int, list] = {}
    for r in found:
        assert r["size"] == len((r["text"] or "").encode()) + 8
        shards.setdefault(r["shard"], []).append(r)
    assert all(sorted(r["slot"] for r in s) == list(range(len(s))) for s in shards.values())
    sizes = [sum(r["size"] for r in s) for s in shards.values()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 0.02 * max(sizes)
    assert resharding.reshard(no_docs, F.lit(0), 3).count() == 0


def test_flow_moves_only_what_does_not_fit():
    flow = resharding.cheapest_flow([10, 50, 0], [20, 20, 20])
    assert sum(n for (i, j), n in flow.items() if i != j) == 30 and sum(flow.values()) == 60


@pytest.mark.parametrize("rows_a_block", [1, 40])
@pytest.mark.parametrize("spread", [0.02, 0.5])
def test_little_more_moves_than_must(rows_a_block, spread):
    choose = random.Random(9)
    blocks = {}
    for i in range(24):
        for k in range(int(1024 * choose.uniform(1 - spread, 1))):
            blocks[i, k] = sum(int(choose.lognormvariate(7, 1)) for _ in range(rows_a_block))
    sizes = [sum(n for (i, _), n in blocks.items() if i == k) for k in range(24)]
    total = sum(sizes)
    for room, tolerance in ((1.0, total // 24_000), (1.01, 0)):
        capacities = [int(total * room) // 24 + 1] * 24
        flow = resharding.cheapest_flow(sizes, capacities)
        target = resharding.place_blocks(blocks, flow, capacities, tolerance)
        filled = [sum(blocks[b] for b, j in target.items() if j == k) for k in range(24)]
        assert max(filled) <= capacities[0] + tolerance
        least = sum(max(n - capacities[0], 0) for n in sizes)
        assert sum(n for b, n in blocks.items() if b[0] != target[b]) <= 1.05 * least + total / 2000


def test_capacities_are_limits(spark):
    rows = [(k, "x" * (k % 90), "kept", k) for k in range(900)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, before string, old int")
    capacities = [9000, 30_000, 11_000]
    found = resharding.reshard(frame, F.when(F.col("doc_id") % 9 > 0, F.col("doc_id") % 2), 2, capacities).collect()
    assert sorted((r["doc_id"], r["text"], r["before"], r["old"]) for r in found) == rows
    assert all(sum(r["size"] for r in found if r["shard"] == k) <= most for k, most in enumerate(capacities))
    with pytest.raises(ValueError, match="don't fit"):
        resharding.place_blocks({(0, 0): 10, (0, 1): 10}, {(0, 0): 15, (0, 1): 5}, [15, 5])


def test_packing_keeps_columns_of_any_name(spark):
    pieces = spark.createDataFrame([(k, 0, k % 5 + 1, k, "r", k) for k in range(50)], "doc_id long, piece int, length long, part int, row string, before int")
    found = packing.pack(pieces, 8).collect()
    assert sorted(tuple(r)[:6] for r in found) == sorted(tuple(r) for r in pieces.collect())


def test_archives_give_back_every_page(spark):
    # Pages made up for the test.
    long = "<p>ä" * 30_000
    pages = [(1, "http://arn.example", None), (2, "http://b\r\n", "x\r\n\r\nWARC/1.1\r\n"), (3, None, long), (4, "", long), (5, "u", "y" * 999), (6, "u", "y" * 999)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r["page_id"]: r for r in warc.archive_round_trip(frame).collect()}
    for page, _, html in pages:
        data, row = (html or "").encode(), found[page]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("revisit", 4) if page == 3 else ("response", None))
        assert page == 3 or bytes(row["payload"]) == data
    assert (found[1]["url"], found[2]["url"], found[3]["url"]) == ("http://arn.example", "http://b", "")
    assert warc.archive_round_trip(frame.limit(0)).count() == 0


def test_nearest_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    made = rng.normal(size=(700, 16)).astype(np.float32)
    made[100:160] = made[100]
    rows = [(k, v.tolist()) for k, v in enumerate(made)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = graph_search.nearest(frame, frame.where("vec_id % 50 = 0"), shard_vectors=300).collect()
    wide, hits = made.astype(float), 0
    norms = np.linalg.norm(wide, axis=1)
    for query in range(0, 700, 50):
        scores = (wide @ wide[query] / norms / norms[query]).round(12)
        best = [k for k in np.lexsort((np.arange(700), -scores)).tolist() if k != query][:5]
        own = [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query]
        assert len(own) == 5
        hits += len(set(best) & set(own))
        if query in (100, 150):
            assert own == best
    assert hits >= 0.9 * 5 * 14
    assert graph_search.nearest(frame.limit(0), frame.limit(0)).count() == 0


def test_lines_recurring_but_for_fields_go(spark, no_docs):
    # Documents made up for the test.
    own = ["rivers run deep under old stone bridges", "small birds sing before the early rain", "nobody knew where the last train went"]
    rows = [(k, f"{own[k % 3]} {'abcdefghij'[k]}{k}\nPage {k} of 10 printed for user name{k} today\nok", None) for k in range(9)]
    found = _by_id(line_templates.drop_recurring_lines(spark.createDataFrame([*rows, (50, None, None), (51, "", None)], DOCS), min_docs=5))
    assert all(found[k]["dropped"] == [1] and found[k]["text"].endswith("\nok") for k in range(9))
    assert found[50]["text"] is None and found[51]["text"] == "" and found[50]["dropped"] == []
    assert line_templates.drop_recurring_lines(no_docs).count() == 0


def test_templates_are_found_in_full_leaves(spark):
    # Documents made up for the test.
    choose = random.Random(4)
    words = ["".join(choose.choices("abcdefgh", k=4)) for _ in range(300)]
    others = "\n".join(f"sent to you {' '.join(choose.choices(words, k=7))}" for _ in range(8000))
    names = ["anna", "bela", "carl", "dora", "emil", "fritz"]
    rows = [(k, f"sent to you by {name} from our new front desk", None) for k, name in enumerate(names)]
    found = _by_id(line_templates.drop_recurring_lines(spark.createDataFrame([*rows, (9, others, None)], DOCS), min_docs=5))
    assert all(found[k]["dropped"] == [0] for k in range(6)) and found[9]["text"] == others


def test_one_occurrence_of_a_shared_passage_stays(spark):
    # Documents made up for the test.
    passage = " ".join(f"w{'abcdefghij'[k % 10]}{'klmnop'[k // 10]}" for k in range(60))
    rows = [(3, f"{passage}\nthe third one ends here"), (1, f"an own line first\n{passage}\n{passage}"), (2, passage), (4, "nothing shared in here")]
    found = _by_id(line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {k: r["dropped"] for k, r in found.items()} == {1: [2], 2: [0], 3: [0], 4: []}
    assert found[1]["text"] == f"an own line first\n{passage}"


def test_short_lines_recur_as_they_are(spark, tmp_path):
    # Documents made up for the test.
    rows = [(k, f"Main menu\n{k}\n\nItem {k}\nHome", None) for k in range(6)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    found = _by_id(jobs.drop_template_lines(spark, str(tmp_path)))
    assert all(found[k]["text"] == f"{k}\n\nItem {k}" for k in range(6))


def test_lines_connected_by_runs_as_by_comparing_all(spark, monkeypatch):
    choose = random.Random(5)
    texts = {" ".join(["a", "b", "c", *choose.choices("defg", k=size - 3)]) for size in (4, 5, 7, 10, 13) for _ in range(60)}
    lines = spark.createDataFrame([(len(t), t.encode(), t, 1000) for t in texts], "leaf long, line binary, text string, n long")
    by_runs = {tuple(r) for r in line_templates._templates(lines).collect()}
    monkeypatch.setattr(line_templates, "LEAF_LINES", 1000)
    assert by_runs and by_runs == {tuple(r) for r in line_templates._templates(lines).collect()}


def test_recurring_lines_as_by_comparing_all(spark):
    # Documents made up for the test.
    choose = random.Random(7)
    starts = ["was it here", "sent to you", "page 3 of"]
    texts = ["\n".join(" ".join([choose.choice(starts), *choose.choices("abcd", k=choose.choice([0, 1, 2, 4, 7]))]) for _ in range(4)) for _ in range(60)]
    masked = [[["<*>" if any(map(str.isdigit, t)) else t for t in line.split()] for line in text.split("\n")] for text in texts]
    lines = sorted({tuple(line) for doc in masked for line in doc})
    root = list(range(len(lines)))
    for _ in lines:
        for i, a in enumerate(lines):
            alike = [j for j, b in enumerate(lines) if len(a) == len(b) and a[:3] == b[:3] and 10 * sum(x == y for x, y in zip(a[3:], b[3:], strict=True)) >= 7 * len(a[3:])]
            root[i] = min(root[j] for j in alike)
    template = dict(zip(lines, root, strict=True))
    held = [{template[tuple(line)] for line in doc} for doc in masked]
    common = {t for t in root if sum(t in h for h in held) >= 5}
    found = _by_id(line_templates.drop_recurring_lines(spark.createDataFrame([*enumerate(texts), (0, None)], "doc_id long, text string").where("text is not null")))
    expected = {k: [at for at, line in enumerate(doc) if template[tuple(line)] in common] for k, doc in enumerate(masked)}
    assert {k: r["dropped"] for k, r in found.items()} == expected
    assert any(expected.values()) and any(len(e) < 4 for e in expected.values())


def test_four_word_lines_that_only_begin_alike_stay(spark):
    # Documents made up for the test.
    rows = [(k, f"was erlytion that {word}\nthe end") for k, word in enumerate(["one", "two", "red", "blue", "dog", "cat"])]
    found = _by_id(line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_docs=5))
    assert all(found[k]["text"] == text for k, text in rows)


def test_toxicity_on_held_out_texts(spark, no_docs):
    # Texts and insults made up for the test.
    choose = random.Random(6)
    clean_words = ["".join(choose.choices(["ba", "lo", "mi", "ren", "tas", "ou"], k=choose.randint(1, 4))) for _ in range(400)]

    def text(bad: bool) -> str:
        words = choose.choices(clean_words, k=60)
        return " ".join([*words[:30], *([choose.choice(["grobnik", "fudwit", "zekkard"])] if bad else []), *words[30:]])

    model = toxicity.fit([text(True) for _ in range(120)], [text(False) for _ in range(200)])
    assert (model.score([text(True) for _ in range(50)]) >= toxicity.TOXIC).mean() > 0.95
    assert (model.score([text(False) for _ in range(50)]) < toxicity.TOXIC).mean() > 0.95
    assert (model.score(["ba gr-ob.nik lo", "f u d w i t", "ou zekxkard mi"]) >= toxicity.TOXIC).all()
    frame = spark.createDataFrame([(1, None, None), (2, "", None), (3, "fudwit", None)], DOCS)
    scores = {r[0]: r[1] for r in frame.select("doc_id", toxicity.toxicity(F.col("text"), model)).collect()}
    assert scores[1] == scores[2] < toxicity.TOXIC <= scores[3]
    # The insults stand at the end of long texts.
    texts = [f"{' '.join(choose.choices(clean_words, k=2500))} {text(k < 120)}" for k in range(300)]
    assert min(map(len, texts)) > 9000
    labels = spark.createDataFrame([(k, int(k < 120)) for k in range(300)], "doc_id long, toxic int")
    late = toxicity.fit_sample(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), labels, F.lit(True))
    assert (late.score(texts[:120]) >= toxicity.TOXIC).mean() > 0.95 and (late.score(texts[120:]) < toxicity.TOXIC).all()
    nothing = toxicity.fit_sample(no_docs, spark.createDataFrame([], "doc_id long, toxic int"), F.lit(True))
    assert nothing.score(["fudwit"])[0] < toxicity.TOXIC


@pytest.mark.parametrize("kind", ["near copies", "equal directions"])
def test_close_vectors_are_ranked_exactly(spark, kind):
    rng = np.random.default_rng(3)
    centres = np.repeat(rng.normal(size=(40, 32)), 50, axis=0)
    made = centres + rng.normal(size=centres.shape) * 1e-4 if kind == "near copies" else centres * rng.uniform(0.1, 9, (len(centres), 1))
    made = made[rng.permutation(len(made))].astype(np.float32)
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(made)], "vec_id long, embedding array<float>")
    own: dict[int, list] = {}
    for r in sorted(graph_search.nearest(frame, frame.where("vec_id % 50 = 0"), shard_vectors=1100).collect(), key=lambda r: r["rank"]):
        own.setdefault(r["query_id"], []).append(r["vec_id"])
    unit = made.astype(float) / np.linalg.norm(made.astype(float), axis=1, keepdims=True)
    hits = 0
    for query, found in own.items():
        scores = (unit @ unit[query]).round(12)
        hits += len(set(found) & set([k for k in np.lexsort((np.arange(len(made)), -scores)).tolist() if k != query][:5]))
    assert len(own) == 40 and hits >= 0.95 * 5 * 40


def test_long_words_have_the_ids_of_the_library():
    coder, library, choose = bpe.load(byte_bpe.read_vocabulary("word_bpe_49k.json")), _library("word_bpe_49k.json"), random.Random(12)
    for letters in ("ab", "etaoinshrd", "漢字仮名", "aé🙂z"):
        for size in (600, 5000):
            word = "".join(choose.choices(letters, k=size))
            (ids, _), = coder.encode_decode([word])
            assert np.frombuffer(ids, "<u4").tolist() == library.encode(word, add_special_tokens=False).ids


@pytest.mark.parametrize("letters", ["漢字仮名交文", "a", "é 漢", "　 x"])
def test_ten_times_the_text_takes_about_ten_times_as_long(letters):
    tokens, words, choose = byte_bpe.load(byte_bpe.read_vocabulary("byte_bpe_50k.json")), bpe.load(byte_bpe.read_vocabulary("word_bpe_49k.json")), random.Random(5)
    text = "".join(choose.choices(letters, k=200_000))
    assert token_counts.count_tokens(tokens, text) == len(tokens.encode(text))
    for work in (lambda t: token_counts.count_tokens(tokens, t), lambda t: list(words.encode_decode([t]))):
        times = []
        for size in (20_000, 200_000):
            begin = time.process_time()
            work(text[-size:])
            times.append(time.process_time() - begin)
        assert times[1] < 30 * max(times[0], 0.02)
