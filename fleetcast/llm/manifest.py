"""A Merkle tree over a table: one digest that vouches for every row.

Each row is a leaf.  The leaves of a group, in order, hash in runs of eight into
parents until one subroot is left, and the groups' subroots hash in the same way
into the root.  Whoever holds the root can check a single row with the siblings on
its way up, without reading the others.

Nodes are numbered within their group, so a level needs no hashing by groups: windows
over blocks of consecutive nodes look a fixed number of places back and ahead.  The
node's slot in its run, and the run's length, say which of them are siblings.  A
group of any size spreads over as many blocks as it needs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.llm.storage import saved

#: Children of a node.
RUN = 8

#: Consecutive nodes that share a window: whole runs, and few enough for any task.
BLOCK = RUN**3

#: Siblings to the left and right of each node on the way from a leaf to the root.
PATH = "array<struct<left: string, right: string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined parts, in lower-case hex."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value with its length in bytes, so that no two rows read alike."""
    texts = [v.cast("string") for v in values]
    return digest(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to, given the siblings on its way."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def proof_digest(path: Column) -> Column:
    """Digest of all siblings on the way, from the leaf up and from left to right."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""))


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add each node's place ``at`` in its tree, from 0, and the tree's ``size``.

    Rows are sorted across all tasks by ranges; only the number of rows per task and
    tree is then summed up.
    """
    dealt = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    dealt = saved(dealt.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "tree-order")
    parts = dealt.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("_rows").over(tree.orderBy("_part")) - F.col("_rows")
    parts = parts.select("tree", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(tree).alias("size"))
    return dealt.join(parts, ["tree", "_part"]).withColumn("at", F.col("_row") + F.col("_shift")).drop("_part", "_row", "_shift")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add what stands ``left`` and ``right`` of each node in its run, and the run's ``parent`` to its first node."""
    row = Window.partitionBy("tree", F.expr(f"at div {BLOCK}")).orderBy("at")
    slot = F.col("at") % RUN
    length = F.least(F.lit(RUN), F.col("size") - F.col("at") + slot)
    left = [F.when(slot >= k, F.lag("node", k).over(row)).otherwise("") for k in range(RUN - 1, 0, -1)]
    right = [F.when(slot + k < length, F.lead("node", k).over(row)).otherwise("") for k in range(1, RUN)]
    found = nodes.withColumns({"left": F.concat(*left), "right": F.concat(*right)})
    return found.withColumn("parent", F.when(slot == 0, digest(F.col("node"), F.col("right"))))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """All levels of all trees, from the leaves up; a tree ends where its ``size`` is 1."""
    levels = [saved(_with_siblings(leaves), "tree-level")]
    widest = levels[0].agg(F.max("size")).first()[0] or 0
    while widest > 1:
        widest = -(-widest // RUN)
        parents = levels[-1].where(f"size > 1 AND at % {RUN} = 0").select(
            "tree", F.expr(f"at div {RUN}").alias("at"), F.expr(f"(size + {RUN - 1}) div {RUN}").alias("size"), F.col("parent").alias("node")
        )
        levels.append(saved(_with_siblings(parents), "tree-level"))
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The last node of each tree."""
    return reduce(DataFrame.union, [level.where("size = 1").select("tree", F.col("node").alias("subroot")) for level in levels])


def _with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with their ``path``; ``tops`` holds the path of each tree's last node.

    Paths grow from the top down: each node joins its parent, which at most eight
    nodes share.
    """
    known = None
    for level in reversed(levels):
        rows = level.drop("parent")
        here = rows.where("size = 1").join(tops, "tree")
        if known is not None:
            above = known.select("tree", F.col("at").alias("_up"), *(c for c in tops.columns if c != "tree"))
            below = rows.where("size > 1").withColumn("_up", F.expr(f"at div {RUN}")).join(above, ["tree", "_up"]).drop("_up")
            step = F.array(F.struct("left", "right"))
            here = here.unionByName(below.withColumn("path", F.concat(step, "path")))
        known = here
    return known.drop("at", "size", "left", "right")


def with_proofs(rows: DataFrame, leaf: str = "leaf", group: str = "lang", order: str = "doc_id") -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to every row of a table with row digests.

    Leaves ascend by ``order`` within a ``group``, and groups by the bytes of their
    name; nulls come first in both.  Rows that tie in ``order`` go by their digest.
    Repeated rows are leaves of their own, an only leaf is its own subroot, and an
    empty table gives an empty result.  ``path`` holds the siblings that
    ``folded`` needs.  The table is sorted once and its other columns travel along, so
    leave long texts out; columns with the added names are replaced.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    # A group's key is text that never is null and keeps the order of the names.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    packed = rows.select(tree.alias("tree"), F.col(order).alias("key"), F.col(leaf).alias("node"), F.struct(*kept).alias("row"))
    groups = _levels(_numbered(saved(packed, "leaves"), ["key", "node"]))
    subroots = saved(_tops(groups), "subroots")
    over = _levels(_numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("subroot").alias("node")), ["key"]))
    end = _tops(over).select("tree", F.col("subroot").alias("root"), F.array().cast(PATH).alias("path"))
    above = _with_paths(over, end).select(F.col("key").alias("tree"), F.col("node").alias("subroot"), "root", "path")
    found = _with_paths(groups, saved(above, "subroot-paths"))
    return found.select("row.*", "subroot", "root", "path")
