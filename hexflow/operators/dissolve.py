"""Dissolving hexagonal cells into polygons with holes.

A cell's side lies on the outline if no cell of the set lies across it.  In a
hexagonal lattice exactly two outline sides meet at any corner of the outline, so
each side has one successor, and following them closes rings.  Rings are found by
pointer doubling, in as many rounds as the logarithm of the longest ring.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexflow.operators.graph import connected_components
from hexflow.operators.layers import DIRECTION_OFFSETS
from hexflow.operators.spatial import cell_vertices, polygon_boxes
from hexflow.session import new_work_dir

# Directions 1 to 6 go clockwise from east, so side d runs from corner d to corner d + 1:
# corner 1 lies between north-east and east, corner 2 between east and south-east, and so on.
_TURN = 6


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def neighbour_ids(cells: DataFrame) -> DataFrame:
    """``(dggid, around)``: the ids of a cell's neighbours within ``cells`` by direction, null where none is."""
    places = F.array(*[F.struct(F.lit(d).alias("direction"), F.lit(di).alias("di"), F.lit(dj).alias("dj"))
                       for d, (di, dj) in sorted(DIRECTION_OFFSETS.items())])
    # Each cell tells the position that sees it in a direction who it is.
    told = cells.select(F.col("dggid").alias("nb"), "i", "j", F.explode(places).alias("o")).select(
        "nb", (F.col("i") - F.col("o.di")).alias("i"), (F.col("j") - F.col("o.dj")).alias("j"), F.col("o.direction").alias("direction"))
    own = cells.select("dggid", "i", "j", F.lit(None).cast("long").alias("nb"), F.lit(0).alias("direction"))
    around = own.unionByName(told, allowMissingColumns=True).groupBy("i", "j").agg(
        F.min("dggid").alias("dggid"),
        F.array(*[F.min(F.when(F.col("direction") == d, F.col("nb"))) for d in sorted(DIRECTION_OFFSETS)]).alias("around"))
    return around.where("dggid IS NOT NULL").select("dggid", "around")


def outline_sides(neighbours: DataFrame) -> DataFrame:
    """``(side, next, turn, dggid, direction)`` of every side without a neighbour.

    A side is numbered ``6 * dggid + direction - 1``.  ``turn`` is 1 where the outline turns
    right after it and -1 where it turns left.
    """
    sides = neighbours.select("dggid", "around", F.explode(F.sequence(F.lit(1), F.lit(_TURN))).alias("direction"))
    sides = sides.where(F.get("around", F.col("direction") - 1).isNull())
    clockwise = F.col("direction") % _TURN + 1
    beside = F.get("around", clockwise - 1)
    # With a neighbour beside it, the outline goes on along that one, facing one direction back.
    following = F.when(beside.isNull(), F.col("dggid") * _TURN + clockwise - 1).otherwise(
        beside * _TURN + F.pmod(F.col("direction") - 2, F.lit(_TURN)))
    return sides.select((F.col("dggid") * _TURN + F.col("direction") - 1).alias("side"), following.alias("next"),
                        F.when(beside.isNull(), 1).otherwise(-1).alias("turn"), "dggid", "direction")


def rings(sides: DataFrame, work: str) -> DataFrame:
    """``(side, ring, place)``: the smallest side of each side's ring, and how many sides ahead it lies.

    Each round doubles the stretch of ring that a side knows the smallest side of;
    once no side learns a smaller one, all know their whole ring.
    """
    known = _stored(sides.select("side", "next", F.col("side").alias("ring"), F.lit(0).cast("long").alias("place")), f"{work}/ring-0")
    reach = 1
    while True:
        ahead = known.select(F.col("side").alias("next"), F.col("next").alias("beyond"), F.col("ring").alias("r"), F.col("place").alias("p"))
        smaller = F.col("r") < F.col("ring")
        after = _stored(known.join(ahead, "next").select(
            "side", F.col("beyond").alias("next"), F.least("ring", "r").alias("ring"),
            F.when(smaller, F.col("p") + reach).otherwise(F.col("place")).alias("place"), smaller.alias("learnt")), f"{work}/ring-{reach}")
        known, reach = after.drop("learnt"), 2 * reach
        if after.where("learnt").isEmpty():
            return known.drop("next")


def corner(direction: Column) -> Column:
    """The corner of a pointy-top cell where the side facing ``direction`` begins, from its ``vertices`` and their box."""
    x, y = (F.col("minx") + F.col("maxx")) / 2, (F.col("miny") + F.col("maxy")) / 2
    quarter = (F.col("maxx") - F.col("minx")) / 4

    def number(v: Column) -> Column:
        north = v["y"] > y
        return (F.when(v["x"] > x + quarter, F.when(north, 1).otherwise(2))
                .when(v["x"] < x - quarter, F.when(north, 5).otherwise(4))
                .otherwise(F.when(north, 6).otherwise(3)))

    return F.get(F.filter("vertices", lambda v: number(v) == direction), F.lit(0))


def dissolve_cells(cells: DataFrame) -> DataFrame:
    """``(patch_id, n_cells, n_sides, n_rings, wkt)``: one polygon for each connected patch of ``(dggid, i, j, wkt)``.

    ``patch_id`` is the patch's smallest cell.  The outer ring comes first, then the holes.
    Of several cells at one position the smallest id counts.  A ring is one value of
    the result, so its corners meet in one task; everything before that is spread out.
    """
    spark = cells.sparkSession
    work = new_work_dir(spark, "dissolve")
    neighbours = _stored(neighbour_ids(cells), f"{work}/neighbours")
    links = neighbours.select(F.col("dggid").alias("cid"), F.explode(F.slice("around", 1, _TURN // 2)).alias("nb")).where("nb IS NOT NULL")
    patches = _stored(connected_components(neighbours, links).withColumnRenamed("component", "patch_id"), f"{work}/patches")

    sides = _stored(outline_sides(neighbours), f"{work}/sides")
    shapes = _stored(polygon_boxes(cell_vertices(cells.join(sides.select("dggid"), "dggid", "left_semi"))), f"{work}/shapes")
    corners = sides.join(shapes, "dggid").select("side", "turn", "dggid", corner(F.col("direction")).alias("at"))
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "at"))),
                                    lambda c: F.concat_ws(" ", c["at"]["x"].cast("string"), c["at"]["y"].cast("string"))), ", ")
    # A right turn more than left ones for each of a full circle's six: an outer ring; the opposite: a hole.
    outlines = corners.join(rings(sides, work), "side").groupBy("ring").agg(
        F.min("dggid").alias("dggid"), F.count(F.lit(1)).alias("n_sides"), (F.sum("turn") > 0).alias("outer"), text.alias("text"))
    closed = F.concat(F.lit("("), "text", F.lit(", "), F.substring_index("text", ", ", 1), F.lit(")"))
    polygons = outlines.join(patches, "dggid").groupBy("patch_id").agg(
        F.sum("n_sides").alias("n_sides"), F.count(F.lit(1)).alias("n_rings"),
        F.array_sort(F.collect_list(F.struct((~F.col("outer")).alias("hole"), "ring", closed.alias("text")))).alias("rings"))
    sizes = patches.groupBy("patch_id").agg(F.count(F.lit(1)).alias("n_cells"))
    return polygons.join(sizes, "patch_id").select(
        "patch_id", "n_cells", "n_sides", "n_rings",
        F.concat(F.lit("POLYGON ("), F.array_join(F.transform("rings", lambda r: r["text"]), ", "), F.lit(")")).alias("wkt"))
