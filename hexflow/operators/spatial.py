"""Spatial operators on cell polygons given as WKT text.

Placing points in cells is an equi-join on a coarse bucket grid followed by
an exact point-in-polygon test, so no pair of point and cell is compared
unless they share a bucket.  Buckets are sized from the data (twice the median
cell extent); a cell larger than a bucket is indexed on a coarser level
where it spans at most two buckets per axis, so every cell is found exactly,
whatever its size, with at most four index rows per cell.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexflow.functions.parse import wkt_vertices
from hexflow.session import new_work_dir

# Coarsest level of the bucket hierarchy: 2**40 buckets wide covers any
# extent measured in degrees.
MAX_LEVEL = 40

# Width of a bucket in median cells: in wider ones fewer cells stand twice, but
# a point meets more of them.
BUCKET_CELLS = 2


def cell_vertices(cells: DataFrame) -> DataFrame:
    """``(dggid, vertices, n_vertices)`` with the outer ring as ``(x, y)`` structs."""
    v = wkt_vertices(F.col("wkt"))
    return cells.select("dggid", v.alias("vertices")).withColumn(
        "n_vertices", F.when(F.col("vertices").isNotNull(), F.size("vertices")).cast("int")
    )


def contains_point(vertices: Column, x: Column, y: Column) -> Column:
    """Ray-casting test: the ray from the point towards +x crosses the ring an odd number of times.

    The ring is closed (first vertex repeated last).  Runs on the JVM as
    built-in array functions.
    """
    n = F.size(vertices)
    starts = F.slice(vertices, 1, n - 1)
    ends = F.slice(vertices, 2, n - 1)
    crossings = F.zip_with(
        starts,
        ends,
        lambda a, b: ((a.y > y) != (b.y > y)) & (x < (b.x - a.x) * (y - a.y) / (b.y - a.y) + a.x),
    )
    return (F.size(F.filter(crossings, lambda c: c)) % 2) == 1


def polygon_boxes(rings: DataFrame) -> DataFrame:
    """``dggid, vertices, minx, maxx, miny, maxy`` of ``(dggid, vertices)``; without a parsable ring the box is null."""
    xs = F.transform("vertices", lambda p: p.x)
    ys = F.transform("vertices", lambda p: p.y)
    return rings.select(
        "dggid",
        "vertices",
        F.array_min(xs).alias("minx"),
        F.array_max(xs).alias("maxx"),
        F.array_min(ys).alias("miny"),
        F.array_max(ys).alias("maxy"),
    )


def bucket_size(boxes: DataFrame) -> tuple[float, float]:
    """Bucket width and height: the median cell extent (1.0 when empty or degenerate).

    One aggregation pass; only the two numbers reach the driver.
    """
    row = boxes.agg(
        F.percentile_approx(F.col("maxx") - F.col("minx"), 0.5).alias("w"),
        F.percentile_approx(F.col("maxy") - F.col("miny"), 0.5).alias("h"),
    ).first()
    w = row["w"] if row is not None and row["w"] else 0.0
    h = row["h"] if row is not None and row["h"] else 0.0
    return (w if w > 0 else 1.0), (h if h > 0 else 1.0)


def polygon_index(boxes: DataFrame, bw: float, bh: float) -> DataFrame:
    """Boxes with their index level: the coarsest level at which a cell spans at most two buckets per axis.

    Columns: ``dggid, vertices, minx, maxx, miny, maxy, level``.
    """
    span = F.greatest((F.col("maxx") - F.col("minx")) / F.lit(bw), (F.col("maxy") - F.col("miny")) / F.lit(bh))
    level = F.least(F.greatest(F.ceil(F.log2(span)), F.lit(0)), F.lit(MAX_LEVEL)).cast("int")
    return boxes.withColumn("level", F.coalesce(level, F.lit(0)))


def _bucket(value: Column, size: Column, level: Column) -> Column:
    return F.floor(value / (size * F.pow(F.lit(2.0), level))).cast("long")


class CellBuckets(NamedTuple):
    """Cell polygons by bucket, to place points in; see :func:`cell_buckets`."""

    rows: DataFrame
    levels: list[int]
    width: float
    height: float


def cell_buckets(cells: DataFrame) -> CellBuckets:
    """Store the polygons of ``cells`` and lay them out by bucket.

    A job that places many batches of points in the same cells does this once.
    """
    spark = cells.sparkSession
    # Vertices and boxes are written once: the bucket size and the levels read
    # only the stored boxes, and each join the stored table, instead of parsing the text again.
    path = f"{new_work_dir(spark, 'polygons')}/boxes"
    polygon_boxes(cell_vertices(cells)).write.mode("overwrite").parquet(path)
    boxes = spark.read.parquet(path).where(F.col("minx").isNotNull())
    bw, bh = (BUCKET_CELLS * size for size in bucket_size(boxes))
    index = polygon_index(boxes, bw, bh)
    levels = sorted(r[0] for r in index.select("level").distinct().collect()) or [0]
    width, height = F.lit(bw), F.lit(bh)
    rows = index.select(
        "dggid", "vertices", "minx", "maxx", "miny", "maxy", "level",
        F.explode(F.sequence(_bucket(F.col("minx"), width, F.col("level")),
                             _bucket(F.col("maxx"), width, F.col("level")))).alias("bx"),
        F.sequence(_bucket(F.col("miny"), height, F.col("level")),
                   _bucket(F.col("maxy"), height, F.col("level"))).alias("bys"),
    ).select("*", F.explode("bys").alias("by")).drop("bys")
    return CellBuckets(rows, levels, bw, bh)


def place_points(points: DataFrame, cells: DataFrame | CellBuckets, key: list[str], x: str = "longitude",
                 y: str = "latitude") -> DataFrame:
    """``points`` with ``dggid`` added: the cell containing each point, null if none.

    ``key`` must identify a point.  Points join the bucket index on
    ``(level, bx, by)`` in a left outer equi-join, carrying their columns
    along, so the result needs no join back to ``points``.  Adaptive
    execution can split the point side of a bucket that holds a hot spot,
    since the cell side of one bucket is a handful of polygons.  A point that
    rounding puts on two cells' shared border goes to the smaller id; that is
    the one aggregation by ``key``, which hashes uniformly whatever the
    spatial skew.
    """
    cell_rows, levels, bw, bh = cells if isinstance(cells, CellBuckets) else cell_buckets(cells)
    width, height = F.lit(bw), F.lit(bh)

    columns = points.columns
    px, py = F.col(x), F.col(y)
    pts = points.select("*", F.explode(F.array(*[F.lit(lv) for lv in levels])).alias("_level")).select(
        "*", _bucket(px, width, F.col("_level")).alias("_bx"), _bucket(py, height, F.col("_level")).alias("_by"),
    )
    c = cell_rows.select(*[F.col(name).alias(f"_cell_{name}") for name in cell_rows.columns])
    cond = (
        (F.col("_level") == F.col("_cell_level"))
        & (F.col("_bx") == F.col("_cell_bx"))
        & (F.col("_by") == F.col("_cell_by"))
        & px.between(F.col("_cell_minx"), F.col("_cell_maxx"))
        & py.between(F.col("_cell_miny"), F.col("_cell_maxy"))
        & contains_point(F.col("_cell_vertices"), px, py)
    )
    # The key columns stay columns through the join: points that come grouped by
    # their key and meet copied cells are not shuffled again.
    found = pts.join(c, cond, "left").groupBy(*key)
    if set(columns) <= set(key):
        return found.agg(F.min("_cell_dggid").alias("dggid")).select(*columns, "dggid")
    placed = found.agg(F.any_value(F.struct(*columns)).alias("_pt"), F.min("_cell_dggid").alias("dggid"))
    return placed.select(*[F.col(f"_pt.{c}").alias(c) for c in columns], "dggid")


def locate_points(points: DataFrame, cells: DataFrame | CellBuckets, key: list[str], x: str = "longitude",
                  y: str = "latitude") -> DataFrame:
    """Each point's key columns with ``dggid``, the cell containing it (null if none)."""
    columns = list(dict.fromkeys([*key, x, y]))
    return place_points(points.select(*columns), cells, key, x, y).select(*key, "dggid")
