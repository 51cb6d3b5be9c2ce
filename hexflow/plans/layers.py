"""Input-preparation jobs: per-cell layers, derived edges, wind along edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexflow.operators import layers as ops
from hexflow.operators.gaps import fill_from_nearest, lost_cells
from hexflow.plans.inputs import CLEAN_CELLS_CTE, CLEAN_EDGES_CTE, CLEAN_WIND_CTE, Inputs
from hexflow.session import new_work_dir


def samples_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean elevation and majority land cover per cell from raster samples."""
    return ops.samples_to_cells(Inputs(spark, data_dir).raw("layer_samples"))


def combine_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean cells with sampled layers and hour-1 wind, written as a cell table."""
    inputs = Inputs(spark, data_dir)
    combined = ops.combine_layers(inputs.cells, ops.samples_to_cells(inputs.raw("layer_samples")), inputs.wind)
    path = f"{new_work_dir(spark, 'layers')}/cells"
    combined.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-neighbour edges of the clean cells, written as an edge table."""
    edges = ops.build_edges(Inputs(spark, data_dir).cells)
    path = f"{new_work_dir(spark, 'built-edges')}/edges"
    edges.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def wind_to_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly wind projected on every clean edge, written partitioned by hour."""
    inputs = Inputs(spark, data_dir)
    along = ops.wind_to_edges(inputs.edges, inputs.wind)
    path = f"{new_work_dir(spark, 'edge-wind')}/edges"
    along.write.mode("overwrite").partitionBy("hour").parquet(path)
    # With its schema given, a table without any edge reads as empty.
    return spark.read.schema(along.schema).parquet(path).select("cid", "nb", "hour", "wind_along")


def coarsen_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grid two resolutions coarser, for test runs: a cell table and its edge table.

    Coarse cells are known by their position, so ``cid`` and ``nb`` of the edges are structs ``(i, j)``.
    """
    out = new_work_dir(spark, "coarse-grid")
    ops.coarsen_cells(Inputs(spark, data_dir).cells).write.parquet(f"{out}/cells")
    coarse = spark.read.parquet(f"{out}/cells")
    ops.build_edges(coarse.select(F.struct("i", "j").alias("dggid"), "i", "j")).write.parquet(f"{out}/edges")
    return coarse


def gap_free_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cell table without gaps, where a fire would otherwise stop: lost cells and unknown values are restored.

    Values of the table stay.  Unknown ones come from the cell's raster samples, else from
    the nearest cells.  Lost cells without a certain position are stored beside the table.
    """
    inputs = Inputs(spark, data_dir)
    out = new_work_dir(spark, "gap-free")
    ops.samples_to_cells(inputs.raw("layer_samples")).write.parquet(f"{out}/sampled")
    sampled = spark.read.parquet(f"{out}/sampled")
    lost_cells(inputs.cells, inputs.edges, sampled).write.parquet(f"{out}/lost")
    lost = spark.read.parquet(f"{out}/lost")
    lost.where("reason IS NOT NULL").select("dggid", "reason").write.parquet(f"{out}/quarantine")

    known = inputs.cells.select("dggid", "i", "j", "dem", "luse", F.lit(False).alias("restored"))
    restored = lost.where("reason IS NULL").selectExpr("dggid", "i", "j", "CAST(NULL AS DOUBLE) AS dem", "CAST(NULL AS INT) AS luse", "true AS restored")
    known.unionByName(restored).join(sampled, "dggid", "left").select(
        "dggid", "i", "j", F.coalesce("dem", "dem_mean").alias("dem"), F.coalesce("luse", "luse_mode").alias("luse"), "restored",
    ).write.parquet(f"{out}/sampled-cells")
    cells = spark.read.parquet(f"{out}/sampled-cells")
    dem = fill_from_nearest(cells, "dem", F.avg("dem")).withColumnRenamed("dem", "near_dem")
    luse = fill_from_nearest(cells, "luse", F.mode("luse", deterministic=True)).withColumnRenamed("luse", "near_luse")
    cells.join(dem, "dggid", "left").join(luse, "dggid", "left").select(
        "dggid", "i", "j", F.coalesce("dem", "near_dem").alias("dem"), F.coalesce("luse", "near_luse").alias("luse"), "restored",
    ).write.parquet(f"{out}/cells")
    return spark.read.parquet(f"{out}/cells")


# Reference SQL (DuckDB over the raw tables) of the preparation jobs.

SAMPLED_LAYERS_CTE = """
sample_rows AS (SELECT DISTINCT * FROM layer_samples),
samples AS (SELECT lower(trim(layer)) AS layer, dggid, value FROM sample_rows),
dem_layer AS (
    SELECT dggid, avg(value) AS dem_mean, count(*) AS n_dem FROM samples
    WHERE layer = 'dem' AND value IS NOT NULL AND value > -1000 GROUP BY dggid
),
landcover_counts AS (
    SELECT dggid, CAST(value AS INTEGER) AS code, count(*) AS n FROM samples
    WHERE layer = 'landcover' AND value IN (1, 2, 3, 4, 5, 6, 8, 10, 14, 17, 18)
    GROUP BY dggid, value
),
landcover_layer AS (
    SELECT dggid, first(code ORDER BY n DESC, code) AS luse_mode, sum(n) AS n_landcover
    FROM landcover_counts GROUP BY dggid
),
sampled AS (
    SELECT ids.dggid, d.dem_mean, l.luse_mode,
           coalesce(d.n_dem, 0) AS n_dem, coalesce(l.n_landcover, 0) AS n_landcover
    FROM (SELECT DISTINCT dggid FROM layer_samples) ids
    LEFT JOIN dem_layer d USING (dggid) LEFT JOIN landcover_layer l USING (dggid)
)"""

SAMPLED_LAYERS_SQL = f"WITH {SAMPLED_LAYERS_CTE} SELECT * FROM sampled"

COMBINED_CELLS_SQL = f"""WITH {CLEAN_CELLS_CTE}, {CLEAN_WIND_CTE}, {SAMPLED_LAYERS_CTE}
SELECT c.dggid, c.dem, c.luse, s.dem_mean, s.luse_mode, w.speed, w.toward_deg
FROM clean_cells c LEFT JOIN sampled s USING (dggid)
LEFT JOIN (SELECT * FROM clean_wind WHERE hour = 1) w USING (dggid)"""

LATTICE_EDGES_SQL = f"""WITH {CLEAN_CELLS_CTE},
offsets(direction, di, dj) AS (VALUES (1, 1, 0), (2, 1, -1), (3, 0, -1), (4, -1, 0), (5, -1, 1), (6, 0, 1))
SELECT a.dggid AS cid, b.dggid AS nb, o.direction
FROM clean_cells a, offsets o, clean_cells b
WHERE b.i = a.i + o.di AND b.j = a.j + o.dj"""

EDGE_WIND_SQL = f"""WITH {CLEAN_EDGES_CTE}, {CLEAN_WIND_CTE}
SELECT e.cid, e.nb, e.hour,
       w.speed * cos(radians(w.toward_deg - ((90 + 60 * (e.direction - 1)) % 360))) AS wind_along
FROM clean_edges e LEFT JOIN clean_wind w ON w.dggid = e.cid AND w.hour = e.hour"""

# Every centre within reach of a position is tried.
COARSE_CELLS_SQL = f"""WITH {CLEAN_CELLS_CTE},
centres AS (
    SELECT c.dggid, c.dem, c.luse, CAST(floor(c.i / 3.0) AS BIGINT) + x.d AS a, CAST(floor(c.j / 3.0) AS BIGINT) + y.d AS b, c.i, c.j
    FROM clean_cells c, (SELECT unnest([-2, -1, 0, 1, 2]) AS d) x, (SELECT unnest([-2, -1, 0, 1, 2]) AS d) y
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY dggid ORDER BY
        (i - 3 * a) * (i - 3 * a) + (i - 3 * a) * (j - 3 * b) + (j - 3 * b) * (j - 3 * b), a, b) AS place FROM centres
),
members AS (SELECT a AS i, b AS j, dem, luse FROM ranked WHERE place = 1),
cover AS (SELECT i, j, luse, row_number() OVER (PARTITION BY i, j ORDER BY count(*) DESC, luse) AS place
          FROM members WHERE luse IS NOT NULL GROUP BY i, j, luse)
SELECT m.i, m.j, count(*) AS n_cells, avg(m.dem) AS dem, any_value(c.luse) AS luse
FROM members m LEFT JOIN (SELECT * FROM cover WHERE place = 1) c ON c.i = m.i AND c.j = m.j GROUP BY m.i, m.j"""

# Every cell without a value meets every cell with one.
GAP_FREE_CELLS_SQL = f"""WITH {CLEAN_CELLS_CTE}, {CLEAN_EDGES_CTE}, {SAMPLED_LAYERS_CTE},
offsets(direction, di, dj) AS (VALUES (1, 1, 0), (2, 1, -1), (3, 0, -1), (4, -1, 0), (5, -1, 1), (6, 0, 1)),
claims AS (
    SELECT DISTINCT e.nb AS dggid, c.i + o.di AS i, c.j + o.dj AS j
    FROM clean_edges e JOIN clean_cells c ON c.dggid = e.cid JOIN offsets o ON o.direction = e.direction
    WHERE e.nb IN (SELECT dggid FROM sampled) AND e.nb NOT IN (SELECT dggid FROM clean_cells)
),
holders AS (SELECT * FROM claims UNION ALL SELECT dggid, i, j FROM clean_cells),
lost AS (
    SELECT * FROM claims WHERE dggid IN (SELECT dggid FROM claims GROUP BY dggid HAVING count(*) = 1)
      AND (i, j) IN (SELECT (i, j) FROM holders GROUP BY i, j HAVING count(*) = 1)
),
own AS (
    SELECT c.dggid, i, j, coalesce(dem, dem_mean) AS dem, coalesce(luse, luse_mode) AS luse, false AS restored
    FROM clean_cells c LEFT JOIN sampled s USING (dggid)
    UNION ALL SELECT l.dggid, i, j, dem_mean, luse_mode, true FROM lost l JOIN sampled s USING (dggid)
),
dems AS (
    SELECT o.dggid, greatest(abs(o.i - s.i), abs(o.j - s.j), abs(o.i - s.i + o.j - s.j)) AS steps, avg(s.dem) AS dem
    FROM own o, own s WHERE o.dem IS NULL AND s.dem IS NOT NULL GROUP BY 1, 2
),
covers AS (
    SELECT o.dggid, greatest(abs(o.i - s.i), abs(o.j - s.j), abs(o.i - s.i + o.j - s.j)) AS steps, s.luse, count(*) AS n
    FROM own o, own s WHERE o.luse IS NULL AND s.luse IS NOT NULL GROUP BY 1, 2, 3
)
SELECT o.dggid, o.i, o.j, coalesce(o.dem, d.dem) AS dem, coalesce(o.luse, l.luse) AS luse, o.restored
FROM own o LEFT JOIN (SELECT dggid, arg_min(dem, steps) AS dem FROM dems GROUP BY dggid) d USING (dggid)
LEFT JOIN (SELECT dggid, first(luse ORDER BY steps, n DESC, luse) AS luse FROM covers GROUP BY dggid) l USING (dggid)"""
