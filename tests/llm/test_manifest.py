"""The Merkle tree against one built by hand, on small made-up tables."""

from __future__ import annotations

import hashlib
from itertools import groupby

from pyspark.sql import functions as F

from fleetcast.llm import manifest

COLUMNS = ["doc_id", "lang", "text"]


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row) -> str:
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each node the siblings on its way there."""
    paths, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, at in enumerate(own):
            run = at - at % 8
            paths[k].append(("".join(nodes[run:at]), "".join(nodes[at + 1 : run + 8])))
            own[k] = at // 8
        nodes = [_hash(*nodes[k : k + 8]) for k in range(0, len(nodes), 8)]
    return nodes[0], paths


def _expected(rows):
    rows = sorted(rows, key=lambda r: ((r[1] is not None, (r[1] or "").encode()), (r[0] is not None, r[0] or 0), _leaf(r)))
    groups = [list(g) for _, g in groupby(rows, key=lambda r: r[1])]
    trees = [_tree([_leaf(r) for r in g]) for g in groups]
    root, above = _tree([t[0] for t in trees])
    return sorted((_leaf(r), tree[0], root, tuple(path + up)) for g, tree, up in zip(groups, trees, above, strict=True) for r, path in zip(g, tree[1], strict=True))


def _proven(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("leaf", manifest.leaf_digest(*map(F.col, COLUMNS)))
    return manifest.with_proofs(table)


def test_tree_equals_one_built_by_hand(spark):
    sizes = {"en": 600, "de": 9, "fr": 8, None: 1, "é": 2, "": 65, "zz": 1, "a": 3, "b": 1}
    rows = [(k * 7 % 1009, lang, f"Text {k} ä" if k % 5 else None) for lang, n in sizes.items() for k in range(n)]
    rows += [(None, "en", "no id"), (5, "fr", "twice"), (5, "fr", "twice"), (5, "fr", "other")]
    found = _proven(spark, rows).withColumn("again", manifest.folded(F.col("leaf"), F.col("path"))).collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], tuple(tuple(s) for s in r["path"])) for r in found) == _expected(rows)
    assert all(r["again"] == r["root"] for r in found)


def test_blocks_of_a_large_group_meet(spark, monkeypatch):
    monkeypatch.setattr(manifest, "BLOCK", 64)
    rows = [(k, "en", "x") for k in range(1000)]
    found = _proven(spark, rows).collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], tuple(tuple(s) for s in r["path"])) for r in found) == _expected(rows)


def test_single_leaves_and_empty_tables(spark):
    only = _proven(spark, [(1, None, None)]).withColumn("proof", manifest.proof_digest(F.col("path"))).collect()[0]
    assert only["leaf"] == only["subroot"] == only["root"] == _leaf((1, None, None)) and only["path"] == [] and only["proof"] == _hash("")
    assert _proven(spark, []).collect() == []


def test_altered_rows_miss_the_root(spark):
    rows = [(k, "en", f"Row {k}") for k in range(20)]
    proven = _proven(spark, rows).withColumn("now", manifest.leaf_digest(F.col("doc_id"), F.col("lang"), F.when(F.col("doc_id") == 7, "row 7").otherwise(F.col("text"))))
    missed = proven.where(manifest.folded(F.col("now"), F.col("path")) != F.col("root"))
    assert [r["doc_id"] for r in missed.collect()] == [7]
