"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.workspace import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """Smallest member of each node's component: columns node and root.

    ``links`` has bigint columns a and b.  In each pass a node takes the smallest
    root among its neighbours, then its root's own root, so long chains halve.
    Nothing but one count for each pass reaches the driver.
    """
    ensure_checkpoint_dir(links.sparkSession)
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    roots = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("root")).checkpoint()
    while True:
        near = (
            both.join(roots.select(F.col("node").alias("b"), "root"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("root").alias("near"))
        )
        step = roots.join(near, "node").select("node", F.col("root").alias("was"), F.least("root", "near").alias("mid"))
        jump = roots.select(F.col("node").alias("mid"), F.col("root").alias("far"))
        after = step.join(jump, "mid").select("node", "was", F.least("mid", "far").alias("root")).checkpoint()
        if after.where("was <> root").isEmpty():
            return after.select("node", "root")
        roots = after.select("node", "root")
