"""Connected components of the store-location graph, as iterated DataFrame joins.

Stores and cleaned locations are nodes; a clean row joins its store and its
location. The graph is first reduced to stores alone: every location links its
stores to the smallest of them, which keeps each component intact. Components
of the store graph are then found by min-label propagation with pointer
jumping: each round every store takes the smallest label among itself and its
neighbours, then the label of its label. Rounds repeat until nothing changes;
there is no round cap, and each round's labels are checkpointed to the
session's reliable checkpoint folder so lineage stays short and a lost executor
recomputes one round, not all of them.

All steps are grouped aggregates (partial aggregation absorbs hot nodes) and
equi-joins on node ids (AQE splits skewed partitions); nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwash.session import ensure_checkpoint_dir


def _propagate(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """One round: smallest label over self and neighbours, then pointer jumping."""
    via_edges = edges.join(labels.withColumnRenamed("node", "dst"), "dst").select(
        F.col("src").alias("node"), "label"
    )
    candidates = labels.unionByName(via_edges)
    best = candidates.groupBy("node").agg(F.min("label").alias("label"))
    parent = best.select(F.col("node").alias("label"), F.col("label").alias("grand"))
    jumped = best.join(parent, "label", "left").select("node", F.least("label", F.coalesce("grand", "label")).alias("label"))
    return jumped


def store_components(pairs: DataFrame, store_col: str = "store_id", location_col: str = "store_location") -> DataFrame:
    """Per store: the smallest store id of its component, and the component's sizes.

    ``pairs`` holds (store, location) co-occurrences, locations possibly NULL. A
    store seen with no location is a component of its own. Returns store_id,
    cluster, n_stores and n_locations.
    """
    spark = pairs.sparkSession
    ensure_checkpoint_dir(spark)
    links = pairs.select(F.col(store_col).alias("s"), F.col(location_col).alias("l")).where(F.col("s").isNotNull()).distinct()
    links = links.checkpoint()
    stores = links.select(F.col("s").alias("node")).distinct()
    located = links.where(F.col("l").isNotNull())
    hub = located.groupBy("l").agg(F.min("s").alias("hub"))
    star = located.join(hub, "l").where(F.col("s") != F.col("hub")).select("s", "hub")
    edges = star.select(F.col("s").alias("src"), F.col("hub").alias("dst")).unionByName(
        star.select(F.col("hub").alias("src"), F.col("s").alias("dst"))
    ).distinct().checkpoint()

    labels = stores.withColumn("label", F.col("node")).checkpoint()
    while True:
        nxt = _propagate(edges, labels).checkpoint()
        changed = nxt.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old"))
        if changed.isEmpty():
            labels = nxt
            break
        labels = nxt

    store_cluster = labels.select(F.col("node").alias("store_id"), F.col("label").alias("cluster"))
    n_stores = store_cluster.groupBy("cluster").agg(F.count(F.lit(1)).cast("bigint").alias("n_stores"))
    loc_cluster = located.join(store_cluster.withColumnRenamed("store_id", "s"), "s").select("l", "cluster").distinct()
    n_locs = loc_cluster.groupBy("cluster").agg(F.count(F.lit(1)).cast("bigint").alias("n_locations"))
    out = store_cluster.join(n_stores, "cluster").join(n_locs, "cluster", "left")
    return out.select(
        "store_id", "cluster", "n_stores", F.coalesce(F.col("n_locations"), F.lit(0)).cast("bigint").alias("n_locations")
    )
