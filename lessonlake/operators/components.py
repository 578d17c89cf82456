"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlake.operators.workspace import Workspace


def components(links: DataFrame, workspace: Workspace, name: str) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the smallest node it reaches.

    Nodes are of any type that has an order, structs included.

    Every round each node takes the smallest root among its neighbours and then that root's
    own root, so the number of rounds grows with the logarithm of the longest chain in
    practice. Each round is a written table; nothing but "has anything changed" reaches the
    driver.
    """
    both = workspace.store(links.select("a", "b").union(links.select("b", "a")).distinct(), f"{name}-links")
    labels = workspace.store(both.groupBy(F.col("a").alias("node")).agg(
        F.least("node", F.min("b")).alias("root"), F.lit(True).alias("changed")), f"{name}-0")
    number = 0
    while not labels.where("changed").isEmpty():
        number += 1
        near = both.join(labels.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("root").alias("near"))
        best = labels.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("next"))
        roots = labels.select(F.col("node").alias("next"), F.col("root").alias("beyond"))
        jumped = best.join(roots, "next").select("node", F.least("next", "beyond").alias("root"),
                                                 (F.col("old") != F.least("next", "beyond")).alias("changed"))
        labels = workspace.store(jumped, f"{name}-{number}")
        workspace.drop(f"{name}-{number - 1}")
    return labels.select("node", "root")
