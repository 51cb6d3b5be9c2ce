"""Graph operators over the edge table: hop distances and connected components.

Both are iterative.  Every round's result is written to the shared work area
and read back, which cuts the lineage, survives executor loss and gives the
planner true sizes; the driver only counts rows to decide when to stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexflow.session import new_work_dir


def hop_distances(sources: DataFrame, edges: DataFrame, max_hops: int | None = None,
                  work_dir: str | None = None) -> DataFrame:
    """``(dggid, hops)``: least number of directed edges from any source.

    Breadth-first search by layers: layer ``k + 1`` is the targets of layer
    ``k``'s out-edges that no earlier layer holds.  Only the newest layer is
    joined with the edges, so each round's work is proportional to the
    frontier, and each layer is written once to ``<work>/hops=<k>``.
    Cells farther than ``max_hops`` (or unreachable) are absent.
    """
    spark: SparkSession = sources.sparkSession
    work = work_dir or new_work_dir(spark, "hops")
    # Stored once: every layer would otherwise derive the edge table again.
    edges.select("cid", "nb").write.parquet(f"{work}-links")
    links = spark.read.parquet(f"{work}-links")
    frontier = sources.select("dggid").distinct()
    frontier.write.mode("overwrite").parquet(f"{work}/hops=0")
    k = 0
    while max_hops is None or k < max_hops:
        layer = spark.read.parquet(f"{work}/hops={k}")
        visited = spark.read.parquet(work).select("dggid")
        nxt = (
            layer.join(links, F.col("dggid") == F.col("cid"))
            .select(F.col("nb").alias("dggid"))
            .distinct()
            .join(visited, "dggid", "left_anti")
        )
        nxt.write.mode("overwrite").parquet(f"{work}/hops={k + 1}")
        k += 1
        if spark.read.parquet(f"{work}/hops={k}").isEmpty():
            break
    return spark.read.parquet(work).select("dggid", F.col("hops").cast("int"))


def _undirected(pairs: DataFrame) -> DataFrame:
    """``(u, v)`` with ``u < v``, once for every two linked nodes."""
    return pairs.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).where(F.col("u") < F.col("v")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, work_dir: str | None = None) -> DataFrame:
    """``(dggid, component)``: each node labelled by the smallest id of its component.

    Edges are taken as undirected and only those between listed nodes
    count.  In each round every node merges into the one of its neighbours and
    itself that comes first in a random order, and links within a merged node go
    (local contractions, Lacki et al., "Connected components at scale via local
    contractions", 2018).  The links left shrink by a factor each round, so
    all rounds together move little more than the first.  Isolated nodes are
    their own component.
    """
    spark: SparkSession = nodes.sparkSession
    work = work_dir or new_work_dir(spark, "components")
    nodes.select("dggid").distinct().write.mode("overwrite").parquet(f"{work}/nodes")
    ids = spark.read.parquet(f"{work}/nodes")
    e = edges.select("cid", "nb")
    inside = e.join(ids.withColumnRenamed("dggid", "cid"), "cid", "left_semi").join(
        ids.withColumnRenamed("dggid", "nb"), "nb", "left_semi"
    )
    _undirected(inside.select(F.col("cid").alias("u"), F.col("nb").alias("v"))).write.mode("overwrite").parquet(f"{work}/links-0")
    r = 0
    while not (links := spark.read.parquet(f"{work}/links-{r}")).isEmpty():
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        order_u, order_v = F.xxhash64(F.lit(r), "u"), F.xxhash64(F.lit(r), "v")
        nearest = both.groupBy("u").agg(F.min_by("v", order_v).alias("v"))
        nearest.select("u", F.when(order_v < order_u, F.col("v")).otherwise(F.col("u")).alias("label")).write.mode("overwrite").parquet(
            f"{work}/labels-{r}")
        labels = spark.read.parquet(f"{work}/labels-{r}")
        merged = links.join(labels.withColumnRenamed("label", "new_u"), "u").join(labels.toDF("v", "new_v"), "v")
        _undirected(merged.select(F.col("new_u").alias("u"), F.col("new_v").alias("v"))).write.mode("overwrite").parquet(
            f"{work}/links-{r + 1}")
        r += 1
    # From the last round back: what a node merged into may have merged further.
    roots = spark.createDataFrame([], "u BIGINT, root BIGINT")
    for k in reversed(range(r)):
        labels = spark.read.parquet(f"{work}/labels-{k}")
        roots = labels.join(roots.withColumnRenamed("u", "label"), "label", "left").select("u", F.coalesce("root", "label").alias("root"))
    roots.write.mode("overwrite").parquet(f"{work}/roots")
    roots = spark.read.parquet(f"{work}/roots")
    smallest = roots.groupBy("root").agg(F.min("u").alias("component"))
    found = roots.join(smallest, "root").select(F.col("u").alias("dggid"), "component")
    return ids.join(found, "dggid", "left").select("dggid", F.coalesce(F.col("component"), F.col("dggid")).alias("component"))
