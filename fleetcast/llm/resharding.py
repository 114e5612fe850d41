"""Resharding that moves as few bytes as it can.

Every shard is made of blocks of rows.  From the old shards' sizes and the new
capacities, a minimum-cost flow says how many bytes go from each old shard to
each new one, where staying costs nothing; whole blocks then fill these amounts,
and only shards that lose or gain a block are written anew.  Only block sizes
reach the planner, about one for each gigabyte.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.llm.storage import new_folder, saved

#: Blocks that each old shard is cut into; shards that would exceed ``BLOCK_BYTES`` a block get more.
BLOCKS = 1024
BLOCK_BYTES = 1 << 30

#: How far from equal shares the new shards may be, as a share of their size.
EVEN = 0.001


def cheapest_flow(sizes: list[int], capacities: list[int]) -> dict[tuple[int, int], int]:
    """Bytes to send from each old to each new shard so that the fewest move.

    Successive shortest paths over the network of old shards, new shards and the
    unit cost of every move; shard ``k`` is the same place before and after.
    The capacities must hold all sizes.
    """
    if sum(sizes) > sum(capacities):
        raise ValueError("the new shards can't hold all rows")
    old, new = len(sizes), len(capacities)
    flow: dict[tuple[int, int], int] = defaultdict(int)
    left, room = list(sizes), list(capacities)
    while any(left):
        # Cheapest way from a shard with bytes left to one with room, possibly by sending earlier flow elsewhere.
        cost = {("old", i): 0 for i in range(old) if left[i]}
        came: dict[tuple[str, int], tuple[str, int]] = {}
        changed = True
        while changed:
            changed = False
            for i in range(old):
                for j in range(new):
                    for a, b, price in ((("old", i), ("new", j), int(i != j)), (("new", j), ("old", i), -int(i != j))):
                        usable = a in cost and (a[0] == "old" or flow[i, j] > 0)
                        if usable and cost[a] + price < cost.get(b, 1 << 60):
                            cost[b], came[b], changed = cost[a] + price, a, True
        end = min((("new", j) for j in range(new) if room[j]), key=lambda v: (cost[v], v))
        path, at = [], end
        while at in came:
            path.append((came[at], at))
            at = came[at]
        amount = min(left[at[1]], room[end[1]], *(flow[b[1], a[1]] for a, b in path if a[0] == "new"), 1 << 62)
        for a, b in path:
            flow[(a[1], b[1]) if a[0] == "old" else (b[1], a[1])] += amount if a[0] == "old" else -amount
        left[at[1]] -= amount
        room[end[1]] -= amount
    return {k: v for k, v in flow.items() if v}


def place_blocks(
    blocks: dict[tuple[int, int], int], flow: dict[tuple[int, int], int], capacities: list[int], tolerance: int = 0
) -> dict[tuple[int, int], int]:
    """New shard of every block ``(old shard, block)``, close to the planned flow.

    From large to small, a block takes the way that misses most bytes of its shard's
    flow, so small blocks fill the small flows; staying is one of the ways.  What
    whole blocks can't match moves on from the fullest shard to the emptiest one.
    With a ``tolerance`` this ends once no two shards are further apart than that,
    seen from their capacities; without one, the capacities are limits.
    """
    ways: dict[int, list[int]] = defaultdict(list)
    for i, j in flow:
        ways[i].append(j)
    missing, target, room = dict(flow), {}, list(capacities)
    inside: list[list[tuple[int, tuple[int, int]]]] = [[] for _ in capacities]
    for block, size in sorted(blocks.items(), key=lambda x: (-x[1], x[0])):
        i = block[0]
        j = max(ways[i], key=lambda j: (missing[i, j], i == j, -j))
        missing[i, j] -= size
        room[j] -= size
        target[block] = j
        inside[j].append((size, block))
    for held in inside:
        held.sort()
    while True:
        over, under = (pick(range(len(room)), key=room.__getitem__) for pick in (min, max))
        gap = room[under] - room[over]
        if gap <= tolerance or (not tolerance and room[over] >= 0):
            return target
        held = inside[over]
        at = bisect_left(held, (-room[over],))
        if tolerance or at == len(held) or held[at][0] > room[under]:
            at = max(bisect_left(held, (gap // 2 + 1,)) - 1, 0)
        if not held or held[at][0] >= gap:
            if tolerance:
                return target
            raise ValueError(f"the rows don't fit the new shards: {-room[over]} bytes are left over, and no shard has room for them")
        size, block = held.pop(at)
        insort(inside[under], (size, block))
        target[block] = under
        room[over] += size
        room[under] -= size


def reshard(docs: DataFrame, old_shard: Column, old_count: int, capacities: list[int] | None = None, new_count: int = 24) -> DataFrame:
    """Move ``docs(doc_id, text, ...)`` from ``old_count`` shards into new ones.

    A row's size is its text's UTF-8 bytes plus 8; a null text has none.  No shard
    exceeds its capacity; if whole rows can't be placed so, this fails.  Without
    ``capacities`` the new shards get equal shares of all bytes, as far as whole
    rows allow.  Returns the rows with ``size``, ``shard``, ``slot`` (from 0 without
    gaps in each shard) and ``moved``, read back from the shards' new files; rows of
    shards that nothing enters or leaves come from where they were.  Columns of
    these names are replaced.  Rows without an old shard count as lying in shard 0.
    Repeated rows each take a slot, and an empty table stays empty.
    """
    spark, own = docs.sparkSession, ("size", "shard", "slot", "moved")
    size = F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("long") + 8
    kept = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in own])  # apart from the columns that are added here
    rows = docs.select(kept.alias("row"), size.alias("size"), F.coalesce(old_shard.cast("int"), F.lit(0)).alias("old"))
    rows = rows.withColumn("hash", F.xxhash64("row.doc_id", "size"))
    measured = saved(rows.select("old", "hash", "size"), "sizes")
    held = {r["old"]: r["bytes"] for r in measured.groupBy("old").agg(F.sum("size").alias("bytes")).collect()}
    sizes = [held.get(k, 0) for k in range(old_count)]
    cuts = F.array(*[F.lit(max(BLOCKS, n // BLOCK_BYTES)) for n in sizes])
    block = F.pmod(F.col("hash"), cuts[F.col("old")]).cast("int").alias("block")
    found = measured.groupBy("old", block).agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()
    blocks, counts = {(r[0], r[1]): r[2] for r in found}, {(r[0], r[1]): r[3] for r in found}
    total = sum(sizes)
    shares = [total * (k + 1) // new_count - total * k // new_count for k in range(new_count)]
    tolerance = 0 if capacities else max(1, int(EVEN * total / new_count))
    target = place_blocks(blocks, cheapest_flow(sizes, capacities or shares), capacities or shares, tolerance)

    filled: dict[int, int] = defaultdict(int)
    placed = []
    for (i, k), shard in sorted(target.items()):
        placed.append((i, k, shard, filled[shard]))
        filled[shard] += counts[i, k]
    touched = sorted({k for (i, _), shard in target.items() if i != shard for k in (i, shard)})
    places = spark.createDataFrame(placed, "old int, block int, shard int, before long")
    dealt = rows.select("row", "size", "old", block).join(F.broadcast(places), ["old", "block"])
    keys = ["shard", "old", "block"]
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("row.doc_id")) - 1
    dealt = dealt.repartitionByRange(*keys).withColumn("slot", F.col("before") + rank)
    dealt = dealt.select("row.*", "size", "shard", "slot", (F.col("old") != F.col("shard")).alias("moved"))

    changed = dealt.where(F.col("shard").isin(touched))
    path = new_folder(spark, "shards")
    changed.write.partitionBy("shard").parquet(path)
    columns = [F.col(f"`{c}`") for c in dealt.columns]
    return spark.read.schema(changed.schema).parquet(path).select(*columns).union(dealt.where(~F.col("shard").isin(touched)).select(*columns))
