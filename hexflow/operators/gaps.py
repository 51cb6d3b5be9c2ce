"""Closing gaps of a cell table: cells that it lost, and cells without elevation or land cover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexflow.operators.layers import DIRECTION_OFFSETS
from hexflow.session import new_work_dir


def lost_cells(cells: DataFrame, edges: DataFrame, sampled: DataFrame) -> DataFrame:
    """Ids with samples that a cell names as neighbour but that are no cells: ``(dggid, i, j, reason)``.

    A lost cell lies one step from the cell that names it, in the edge's direction; edges
    without a direction of 1 to 6 tell nothing.  ``reason`` is null if the position is
    certain.  Otherwise it says why not: edges disagree on it, or another id is there too.
    """
    step = F.create_map(*[F.lit(x) for d, (di, dj) in DIRECTION_OFFSETS.items() for x in (d, f"{di} {dj}")])
    offset = F.split(F.try_element_at(step, F.col("direction").cast("int")), " ")
    claims = (
        edges.select("cid", F.col("nb").alias("dggid"), offset.alias("o")).where("o IS NOT NULL")
        .join(cells.select("dggid"), "dggid", "left_anti")
        .join(sampled.select("dggid"), "dggid", "left_semi")
        .join(cells.select(F.col("dggid").alias("cid"), "i", "j"), "cid")
        .select("dggid", (F.col("i") + F.col("o")[0].cast("long")).alias("i"), (F.col("j") + F.col("o")[1].cast("long")).alias("j"))
        .distinct()
    )
    held = claims.unionByName(cells.select("dggid", "i", "j")).groupBy("i", "j").agg(F.count(F.lit(1)).alias("n_ids"))
    reason = F.when(F.count(F.lit(1)) > 1, "several positions").when(F.max("n_ids") > 1, "position of another cell")
    return claims.join(held, ["i", "j"]).groupBy("dggid").agg(F.min("i").alias("i"), F.min("j").alias("j"), reason.alias("reason"))


def fill_from_nearest(cells: DataFrame, name: str, summary: Column) -> DataFrame:
    """``(dggid, <name>)`` for cells without a value of ``name``: ``summary`` over the nearest cells that have one.

    All equally near cells count.  The distance is the number of steps on the lattice, also
    across positions without a cell.  The search reaches 1, 2, 4, ... steps; each time,
    cells still without a value meet those in the nine tiles around them, which are as wide as
    the search reaches.  So wide gaps take few rounds, and no cell meets the whole table.
    ``cells`` is read in every round and should be a stored table.
    """
    spark = cells.sparkSession
    known = cells.where(F.col(name).isNotNull()).select("i", "j", name)
    unknown = cells.where(F.col(name).isNull()).select("dggid", F.col("i").alias("i0"), F.col("j").alias("j0"))
    empty = spark.createDataFrame([], cells.select("dggid", name).schema)
    low_i, high_i, low_j, high_j = cells.agg(F.min("i"), F.max("i"), F.min("j"), F.max("j")).first()
    if low_i is None or known.isEmpty():
        return empty
    widest = (high_i - low_i) + (high_j - low_j)
    around = F.explode(F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in (-1, 0, 1) for b in (-1, 0, 1)]))
    di, dj = F.col("i") - F.col("i0"), F.col("j") - F.col("j0")
    out, stored, reach = new_work_dir(spark, f"nearest-{name}"), [], 1
    while not unknown.isEmpty():
        tiles = known.withColumns({"ti": F.floor(F.col("i") / reach), "tj": F.floor(F.col("j") / reach)})
        asking = unknown.select("*", around.alias("t")).select(
            "dggid", "i0", "j0", (F.floor(F.col("i0") / reach) + F.col("t.a")).alias("ti"), (F.floor(F.col("j0") / reach) + F.col("t.b")).alias("tj"))
        near = asking.join(tiles, ["ti", "tj"]).withColumn("steps", F.greatest(F.abs(di), F.abs(dj), F.abs(di + dj))).where(F.col("steps") <= reach)
        found = near.groupBy("dggid", "steps").agg(summary.alias(name)).groupBy("dggid").agg(F.min_by(name, "steps").alias(name))
        stored.append(f"{out}/{reach}")
        found.write.parquet(stored[-1])
        unknown = unknown.join(spark.read.schema(empty.schema).parquet(stored[-1]), "dggid", "left_anti")
        if reach > widest:
            break
        reach *= 2
    return spark.read.schema(empty.schema).parquet(*stored) if stored else empty
