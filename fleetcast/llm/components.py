"""Connected components of a large graph, by spreading and jumping labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """Label each node of ``links(a, b)`` with the smallest node it can reach.

    Each round takes the smallest label among a node's neighbours, then jumps to
    that label's own label, which halves the way that is left.  Returns
    ``node, root`` for every node that has a link; both are stored tables, so a
    lost executor costs one round at most.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b")
    both = saved(both.distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("root")), "labels")
    while True:
        heard = both.join(labels, both.a == labels.node).groupBy(F.col("b").alias("node")).agg(F.min("root").alias("heard"))
        spread = labels.join(heard, "node").select("node", F.least("root", "heard").alias("root"), (F.col("heard") < F.col("root")).alias("moved"))
        spread = saved(spread, "labels")
        if not spread.where("moved").take(1):
            return labels
        further = spread.select(F.col("node").alias("at"), F.col("root").alias("next"))
        labels = saved(spread.join(further, spread.root == further.at).select("node", F.col("next").alias("root")), "labels")
