"""Approximate nearest neighbours by a robust-pruned directed graph per shard.

Greedy searches over the growing graph propose neighbours for each vector.  Of
these it keeps the nearest, and drops those that a kept one is clearly closer to,
so that edges also lead far away.  A query walks every shard's graph with a beam
of the nearest vectors seen so far.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.llm.storage import saved

#: Distinct vectors per shard; edges per vector; beam width; how much closer a kept edge must be to drop another.
SHARD_VECTORS = 16384
DEGREE = 32
BEAM = 64
SLACK = 1.2

#: Queries that walk a shard's graph in one task.
QUERY_BLOCK = 4096

#: Cosines closer than this are equal: double precision can't rank them.
SAME = 1e-12

_STEP = 4  # vectors of each beam that are opened at a time


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance of each pair; taken from differences, it stays exact for close vectors."""
    between = a - b
    return np.einsum("...d,...d->...", between, between)


def beam_search(graph: np.ndarray, vectors: np.ndarray, queries: np.ndarray, start: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest vectors met on the way, nearest first, and their distances.

    ``vectors`` and ``queries`` have length one; places left over are -1.
    """
    n, row = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((n, len(vectors)), bool)
    stamp = np.zeros((n, len(vectors) + 1), np.int16)  # the last place takes what isn't there
    ids = np.full((n, beam), -1, np.int32)
    far = np.full((n, beam), np.inf, np.float32)
    opened = np.ones((n, beam), bool)
    ids[:, 0], far[:, 0], opened[:, 0] = start, _apart(queries, vectors[start]), False
    seen[:, start] = True
    while not opened.all():
        at = np.argsort(opened, axis=1, kind="stable")[:, :_STEP]
        fresh = ~opened[row, at]
        opened[row, at] = True
        found = np.where(fresh[:, :, None], graph[ids[row, at]], -1).reshape(n, -1)
        order = np.arange(found.shape[1], dtype=np.int16)[None]
        stamp[row, found] = order
        new = (found >= 0) & ~seen[row, found] & (stamp[row, found] == order)
        seen[np.broadcast_to(row, found.shape)[new], found[new]] = True
        away = np.full(found.shape, np.inf, np.float32)
        which = np.nonzero(new)
        away[which] = _apart(queries[which[0]], vectors[found[which]])
        all_far = np.concatenate((far, away), axis=1)
        best = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        far = all_far[row, best]
        ids = np.where(np.isinf(far), -1, np.concatenate((ids, found), axis=1)[row, best])
        opened = np.concatenate((opened, np.zeros(found.shape, bool)), axis=1)[row, best] | np.isinf(far)
    return ids, far


def robust_prune(own: np.ndarray, candidates: np.ndarray, vectors: np.ndarray, degree: int, slack: float) -> np.ndarray:
    """For each vector ``own``, a diverse choice of at most ``degree`` of its candidates (-1: none)."""
    row = np.arange(len(own))[:, None]
    candidates = np.sort(candidates, axis=1)
    usable = (candidates >= 0) & (candidates != own[:, None])
    usable[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
    way = vectors[candidates] - vectors[own][:, None]
    size = np.einsum("icd,icd->ic", way, way)
    far = np.where(usable, size, np.inf)
    order = np.argsort(far, axis=1, kind="stable")
    candidates, far, way, size = candidates[row, order], far[row, order], way[row, order], size[row, order]
    between = size[:, :, None] + size[:, None] - 2 * np.matmul(way, way.transpose(0, 2, 1))
    alive = np.isfinite(far)
    kept = np.full((len(own), degree), -1, np.int32)
    for k in range(degree):
        pick = alive.argmax(axis=1)
        some = alive[row[:, 0], pick]
        if not some.any():
            break
        kept[some, k] = candidates[some, pick[some]]
        alive &= slack * between[row[:, 0], pick] > far
        alive[row[:, 0], pick] = False
    return kept


def build_graph(vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM, slack: float = SLACK, batch: int = 256) -> tuple[np.ndarray, int]:
    """Edges of each vector (of length one) and the vector where searches start."""
    n, random = len(vectors), np.random.default_rng(11)
    start = int(np.argmax(vectors @ vectors.mean(axis=0)))
    graph = random.integers(0, n, (n, degree), np.int32)
    for relaxed in (1.0, slack):
        order = random.permutation(n)
        for at in range(0, n, batch):
            own = order[at : at + batch]
            met, _ = beam_search(graph, vectors, vectors[own], start, beam)
            graph[own] = robust_prune(own, np.concatenate((met, graph[own]), axis=1), vectors, degree, relaxed)
            # Each new edge also leads back, if it survives the other end's own choice.
            ends, froms = graph[own].ravel(), np.repeat(own, degree)
            ends, froms = ends[ends >= 0], froms[ends >= 0]
            by_end = np.argsort(ends, kind="stable")
            ends, froms = ends[by_end], froms[by_end]
            other, first, count = np.unique(ends, return_index=True, return_counts=True)
            place = np.arange(len(ends)) - np.repeat(first, count)
            back = np.full((len(other), min(int(count.max(initial=0)), degree)), -1, np.int32)
            fits = place < back.shape[1]
            back[np.repeat(np.arange(len(other)), count)[fits], place[fits]] = froms[fits]
            for k in range(0, len(other), 512):
                part = other[k : k + 512]
                graph[part] = robust_prune(part, np.concatenate((graph[part], back[k : k + 512]), axis=1), vectors, degree, relaxed)
    return graph, start


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _index(classes: DataFrame) -> DataFrame:
    """The graph of every shard, as its vectors with their edges; edge -1 is none.

    Vectors of one direction are one node, whose edges stand with each of them.
    """

    def build(shard: pa.Table) -> pa.Table:
        directions, node = np.unique(_unit(_matrix(shard["embedding"])), axis=0, return_inverse=True)
        graph, start = build_graph(directions)
        edges = pa.array(graph[node].tolist(), pa.list_(pa.int32()))
        begins = pa.array([start] * len(node), pa.int32())
        return pa.table({**{c: shard[c] for c in shard.column_names}, "node": pa.array(node.astype(np.int32)), "start": begins, "edges": edges})

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in classes.schema)
    return classes.groupBy("size", "shard").applyInArrow(build, f"{kinds}, node int, start int, edges array<int>")


def _near(graph: np.ndarray, directions: np.ndarray, queries: np.ndarray, start: int, k: int) -> list[np.ndarray]:
    """The directions met around each query.

    The beam widens for queries whose last vector is as near as the ``k``-th: there
    may be more of them.
    """
    found: list = [None] * len(queries)
    left, beam = np.arange(len(queries)), max(BEAM, 2 * k)
    while len(left):
        met, far = beam_search(graph, directions, queries[left], start, beam)
        # Half a squared distance is what the cosine lacks to one.
        open_end = np.isfinite(far[:, -1]) & (far[:, -1] - far[:, k] <= 2 * SAME)
        for at, nodes in zip(left[~open_end].tolist(), met[~open_end], strict=True):
            found[at] = nodes[nodes >= 0]
        left, beam = left[open_end], beam * 4
    return found


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows of ``vectors(vec_id, embedding)`` that have a direction."""
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "embedding").where(F.coalesce(finite & F.exists(values, lambda x: x != 0), F.lit(False)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each of ``queries``, by cosine.

    Both have ``vec_id`` and ``embedding``.  Returns ``query_id, rank`` (from 1),
    ``vec_id, score``; equal scores go to the smaller ``vec_id``, and a query's own
    ``vec_id`` is left out.  Vectors that are null, zero or hold a null or
    non-finite value take no part; only vectors of one length are compared.

    Equal vectors are one entry of the index, which keeps its ``k + 1`` smallest
    ids: no query can need more, so nothing is lost however many copies there are.
    All vectors that a query meets are ranked in double precision.
    """
    rows = usable_vectors(vectors).dropDuplicates(["vec_id", "embedding"])
    # Copies are thinned in parts before they meet.
    salted = rows.withColumn("_part", F.pmod(F.xxhash64("vec_id"), F.lit(32)))
    for keys in (["embedding", "_part"], ["embedding"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("vec_id"))
        salted = salted.withColumn("_place", place).where(F.col("_place") <= k + 1).drop("_place")
    classes = saved(salted.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "distinct-vectors")
    shards = max(1, -(-classes.count() // shard_vectors))
    shard = F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int")
    index = saved(_index(classes.withColumns({"size": F.size("embedding"), "shard": shard})), "vector-graph")

    asked = usable_vectors(queries).select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"), F.size("embedding").alias("size"))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    walked = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        out: tuple[list, list, list] = ([], [], [])
        if len(shard) and len(block):
            shard = shard.sort_by("node")
            own, wanted = _matrix(shard["embedding"]), _matrix(block["query"])
            own /= np.linalg.norm(own, axis=1, keepdims=True)
            nodes, first = np.unique(shard["node"].to_numpy(), return_index=True)
            ends = np.append(first[1:], len(own))
            edges, start = np.array(shard["edges"].take(pa.array(first)).to_pylist(), np.int32), shard["start"][0].as_py()
            ids, askers = shard["ids"].to_pylist(), block["query_id"].to_pylist()
            for at in range(0, len(wanted), 256):
                part = wanted[at : at + 256] / np.linalg.norm(wanted[at : at + 256], axis=1, keepdims=True)
                for asker, query, met in zip(askers[at : at + 256], part, _near(edges, own[first].astype(np.float32), part.astype(np.float32), start, k), strict=True):
                    rows = np.concatenate([np.arange(first[n], ends[n]) for n in met])
                    scores = own[rows] @ query
                    order = np.argsort(-scores)
                    floor = scores[order[min(k, len(order) - 1)]] - SAME
                    best = sorted((-round(s, 12), i, s) for row, s in zip(rows[order].tolist(), scores[order].tolist(), strict=True) if s >= floor for i in ids[row] if i != asker)[:k]
                    out[0].extend([asker] * len(best))
                    out[1].extend(i for _, i, _ in best)
                    out[2].extend(s for _, _, s in best)
        return pa.table([pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.float64())], ["query_id", "vec_id", "score"])

    keys = ["size", "shard", "block"]
    found = walked.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc(F.round("score", 12)), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
