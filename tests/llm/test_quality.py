"""The quality classifier on held-out texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from fleetcast.llm import quality

WORDS = ["rain", "river", "stone", "The", "old", "bridge", "über", "sang", "early", "birds", "in", "of"]


def _text(choose: random.Random, bad: int) -> str:
    words = choose.choices(WORDS, k=choose.randint(8, 80))
    if bad == 1:
        return " ".join(w.upper() + "!!" for w in words)
    return " ".join(w for w in words for _ in range(9 if bad == 2 else 1))


def test_held_out_texts_are_told_apart(spark):
    choose = random.Random(2)
    rows = [(k, _text(choose, (k % 4 == 0) + (k % 8 == 0)), int(k % 4 > 0)) for k in range(800)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_sample(table.select("doc_id", "text"), table.select("doc_id", "quality"), F.col("doc_id") < 500)
    scored = table.where("doc_id >= 500").select("quality", quality.quality(F.col("text"), model).alias("score")).collect()
    assert np.mean([(r["score"] >= quality.GOOD) == r["quality"] for r in scored]) > 0.97


def test_odd_rows(spark):
    texts = [None, "", " ", "\n\t", "x", "🙂" * 3, "a" * 5000, "a b " * 3000]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    twice = table.union(table)
    labels = spark.createDataFrame([(k, k % 2) for k in range(8)] + [(3, None), (4, 0)], "doc_id long, quality int")
    model = quality.fit_sample(twice, labels, F.lit(True))
    scores = {r[0]: r[1] for r in table.select("doc_id", quality.quality(F.col("text"), model)).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and scores[0] == scores[1]
    untaught = quality.fit_sample(table.limit(0), labels.limit(0), F.lit(True))
    assert untaught.score("text") == 0.5
    assert quality.fit_sample(table, labels.where("quality = 1"), F.lit(True)).score("any") > quality.GOOD


def test_parts_of_a_long_text_add_up(monkeypatch):
    text = " ".join(f"word{k}" for k in range(500))
    whole = quality.features(text)
    monkeypatch.setattr(quality, "PART", 100)
    assert "".join(quality._parts(text)) == text
    cut = quality.features(text)
    assert whole[1].sum() == sum(len(w) + 2 - size + 1 for w in text.split() for size in quality.GRAMS) + 500
    assert np.isin(whole[0], cut[0]).all()
