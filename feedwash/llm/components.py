"""Connected components of a link table, as iterated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwash.session import ensure_checkpoint_dir


def linked_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` (the smallest node of its component) for every node of ``links``.

    ``links`` holds columns ``a`` and ``b``; repeated links and links to oneself do
    no harm. Each round a node takes the smallest root among its neighbours' and
    then that root's own root, until nothing changes. Rounds are written to the
    session's shared checkpoint folder, so a lost executor costs one round at most.
    """
    ensure_checkpoint_dir(links.sparkSession)
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = both.where(F.col("a") != F.col("b")).distinct().checkpoint()
    roots = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
    roots = roots.select("node", F.least("node", "root").alias("root")).checkpoint()
    while True:
        near = edges.join(roots, edges["b"] == roots["node"]).groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        best = roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("above"))
        new = best.join(above, "root", "left").select("node", "old", F.least("root", "above").alias("root")).checkpoint()
        roots = new.select("node", "root")
        if new.where(F.col("root") != F.col("old")).isEmpty():
            return roots
