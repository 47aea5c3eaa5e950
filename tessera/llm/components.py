"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.columns import stored


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (a, b): ``root`` is the component's least node.

    Each round takes the least root among a node's neighbours, then that root's own root, so
    long chains halve. Minima are combined before they are shuffled, and every round is
    materialised: a lost executor repeats one round at most."""
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).filter("a <> b").distinct())
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select(
        "node", F.least("node", "least").alias("root")))
    while True:
        near = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("least"))
        stepped = roots.join(near, F.col("node") == F.col("a")).select("node", F.col("root").alias("old"), F.least("root", "least").alias("root"))
        above = stepped.select(F.col("node").alias("up"), F.col("root").alias("top"))
        jumped = stored(stepped.join(above, F.col("root") == F.col("up")).select("node", "old", F.least("root", "top").alias("root")))
        if jumped.filter("root <> old").isEmpty():
            return jumped.select("node", "root")
        roots = jumped.select("node", "root")
