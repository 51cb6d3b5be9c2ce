"""Preparing the model's input tables from raster samples, lattice and wind."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexflow.functions.weights import LAND_COVER_CODES
from hexflow.sources.cells import DEM_NODATA_BELOW

# Lattice offsets (di, dj) of the six neighbour directions; d and d + 3 are opposite.
DIRECTION_OFFSETS = {1: (1, 0), 2: (1, -1), 3: (0, -1), 4: (-1, 0), 5: (-1, 1), 6: (0, 1)}


def samples_to_cells(samples: DataFrame) -> DataFrame:
    """Per cell: mean valid elevation, most frequent valid land-cover code, counts.

    Layer names are compared trimmed and lower-cased; exact repeated rows
    count once.  Elevations must be above the nodata floor, land-cover codes
    must be known codes.  Ties in the mode go to the smaller code.  Every
    cell with any sample row gets a row.
    """
    rows = samples.dropDuplicates().withColumn("layer", F.lower(F.trim(F.col("layer"))))
    value = F.col("value")
    dem_ok = (F.col("layer") == "dem") & value.isNotNull() & (value > F.lit(DEM_NODATA_BELOW))
    lc_ok = (F.col("layer") == "landcover") & value.isin([float(c) for c in LAND_COVER_CODES])
    return rows.groupBy("dggid").agg(
        F.avg(F.when(dem_ok, value)).alias("dem_mean"),
        F.mode(F.when(lc_ok, value.cast("int")), deterministic=True).alias("luse_mode"),
        F.count(F.when(dem_ok, 1)).alias("n_dem"),
        F.count(F.when(lc_ok, 1)).alias("n_landcover"),
    )


def combine_layers(cells: DataFrame, sampled: DataFrame, wind: DataFrame, hour: int = 1) -> DataFrame:
    """Clean cells with sampled elevation and land cover and one hour's wind.

    Layer rows of ids that are not cells are ignored; missing layers are null.
    """
    hourly = wind.where(F.col("hour") == hour).select("dggid", "speed", "toward_deg")
    return (
        cells.select("dggid", "dem", "luse")
        .join(sampled.select("dggid", "dem_mean", "luse_mode"), "dggid", "left")
        .join(hourly, "dggid", "left")
        .select("dggid", "dem", "luse", "dem_mean", "luse_mode", "speed", "toward_deg")
    )


def build_edges(cells: DataFrame) -> DataFrame:
    """Six-neighbour edges ``(cid, nb, direction)`` from lattice coordinates.

    Each cell proposes its six neighbour positions; an equi-join on ``(i, j)``
    keeps those where a cell exists, so every edge has its reverse.
    """
    offsets = F.array(
        *[F.struct(F.lit(d).alias("direction"), F.lit(di).alias("di"), F.lit(dj).alias("dj"))
          for d, (di, dj) in sorted(DIRECTION_OFFSETS.items())]
    )
    proposals = cells.select(F.col("dggid").alias("cid"), "i", "j", F.explode(offsets).alias("o")).select(
        "cid",
        (F.col("i") + F.col("o.di")).alias("i"),
        (F.col("j") + F.col("o.dj")).alias("j"),
        F.col("o.direction").alias("direction"),
    )
    targets = cells.select(F.col("dggid").alias("nb"), "i", "j")
    return proposals.join(targets, ["i", "j"]).select("cid", "nb", F.col("direction").cast("int"))


def edge_bearing(direction) -> F.Column:
    """Bearing of a neighbour direction, degrees clockwise from north (1 points east)."""
    return F.pmod(F.lit(90) + F.lit(60) * (direction - 1), F.lit(360)).cast("double")


def wind_to_edges(edges: DataFrame, wind: DataFrame) -> DataFrame:
    """Wind along each edge: ``speed * cos(toward_deg - bearing)``; positive blows toward ``nb``."""
    w = wind.select(F.col("dggid").alias("cid"), "hour", "speed", "toward_deg")
    angle = F.radians(F.col("toward_deg") - edge_bearing(F.col("direction")))
    return edges.join(w, ["cid", "hour"], "left").select(
        "cid", "nb", "hour", "direction", (F.col("speed") * F.cos(angle)).alias("wind_along")
    )


# Cells along each axis between the centres of two neighbouring coarse cells.
COARSE_STEP = 3


def coarsen_cells(cells: DataFrame) -> DataFrame:
    """Cells merged nine into one: ``(i, j, n_cells, dem, luse)`` on a lattice three times as wide.

    Coarse cell ``(a, b)`` is centred on position ``(3a, 3b)`` and takes the cells that are
    nearest to it; of equally near centres the smallest ``a``, then ``b`` counts.  A
    position's nearest centre is a corner of the rhombus of centres around it.
    Elevations are averaged, the most frequent land cover wins (ties: smaller code);
    unknown values don't count.
    """
    def below(position: str) -> F.Column:
        return ((F.col(position) - F.pmod(position, F.lit(COARSE_STEP))) / COARSE_STEP).cast("long")

    def centre(a: int, b: int) -> F.Column:
        di = F.pmod("i", F.lit(COARSE_STEP)) - COARSE_STEP * a
        dj = F.pmod("j", F.lit(COARSE_STEP)) - COARSE_STEP * b
        return F.struct((di * di + di * dj + dj * dj).alias("distance"), (below("i") + a).alias("a"), (below("j") + b).alias("b"))

    nearest = F.array_min(F.array(*[centre(a, b) for a in (0, 1) for b in (0, 1)]))
    return cells.select(nearest.alias("c"), "dem", "luse").groupBy(F.col("c.a").alias("i"), F.col("c.b").alias("j")).agg(
        F.count(F.lit(1)).alias("n_cells"), F.avg("dem").alias("dem"), F.mode("luse", deterministic=True).alias("luse"))
