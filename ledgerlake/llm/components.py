"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Columns `node` and `root` (the smallest node reachable) for every node that has a link.

    `links` has two columns of the same type, in either order and with repeats; links of a node to
    itself and links with a null are ignored. Each round hangs every node's neighbours onto the
    smallest one, first the larger neighbours, then the smaller, which takes about as many rounds
    as the logarithm of the longest path. A round's table is written to `folder`, a new shared
    folder, so that lost executors cost no more than that round.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    before = None
    for n in range(1000):
        path = f"{folder}/round-{n:03d}"
        edges.write.parquet(path)
        edges = links.sparkSession.read.parquet(path)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("node", "least"))
        hung = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = hung.groupBy("node").agg(F.min("root").alias("least"))
        lower = hung.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = lower.union(least).distinct()
    raise RuntimeError("components did not settle in 1000 rounds")
