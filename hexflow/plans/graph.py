"""Graph jobs on the clean cells and hour-1 edges: reach, components, audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexflow.operators.graph import connected_components, hop_distances
from hexflow.plans.inputs import CLEAN_CELLS_CTE, CLEAN_EDGES_CTE, LOCATED_DETECTIONS_CTE, VALID_DETECTIONS_CTE, Inputs
from hexflow.plans.steps import LISTED_RUN, PEAK_DAY

# Neighbourhood radius, in edge hops, of the k-ring job.
K_RING_HOPS = 3

# Vegetation fires (detection type 0) of this year form the fire events.
EVENT_YEAR = 2019


def k_ring_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells within three directed hops of scenario 7's listed cells."""
    inputs = Inputs(spark, data_dir)
    sources = inputs.ignitions(LISTED_RUN).select("dggid").join(inputs.cells.select("dggid"), "dggid", "left_semi")
    return hop_distances(sources, inputs.cell_edges_at(1), max_hops=K_RING_HOPS)


def hop_distance_from_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hops from every reachable cell to the nearest cell burning on the peak day."""
    inputs = Inputs(spark, data_dir)
    day = F.lit(PEAK_DAY).cast("date")
    sources = inputs.detection_cells(day, day)
    sources = sources.join(inputs.cells.select("dggid"), "dggid", "left_semi")
    return hop_distances(sources, inputs.cell_edges_at(1))


def fire_event_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent cells with vegetation-fire detections grouped into events."""
    inputs = Inputs(spark, data_dir)
    fire_cells = inputs.detection_cells(dt.date(EVENT_YEAR, 1, 1), dt.date(EVENT_YEAR, 12, 31), types=[0])
    labels = connected_components(fire_cells, inputs.cell_edges_at(1))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("event_cells"))
    return labels.join(sizes, "component").select(
        "dggid", F.col("component").alias("event_id"), "event_cells"
    )


def edge_reciprocity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean edges between known cells whose reverse edge is missing at that hour."""
    inputs = Inputs(spark, data_dir)
    ids = inputs.cells.select("dggid")
    known = inputs.edges.join(ids.withColumnRenamed("dggid", "cid"), "cid", "left_semi").join(
        ids.withColumnRenamed("dggid", "nb"), "nb", "left_semi"
    )
    reverse = inputs.edges.select(F.col("nb").alias("cid"), F.col("cid").alias("nb"), "hour")
    return known.join(reverse, ["cid", "nb", "hour"], "left_anti").select("cid", "nb", "hour", "direction")


def cell_degree_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell: hour-1 out-edges and in-edges to known cells, and dangling out-edges."""
    inputs = Inputs(spark, data_dir)
    ids = inputs.cells.select("dggid")
    edges = inputs.edges_at(1).select("cid", "nb")
    flagged = edges.join(ids.select(F.col("dggid").alias("nb"), F.lit(True).alias("nb_known")), "nb", "left").join(
        ids.select(F.col("dggid").alias("cid"), F.lit(True).alias("cid_known")), "cid", "left"
    )
    out_deg = flagged.groupBy(F.col("cid").alias("dggid")).agg(
        F.count(F.when(F.col("nb_known"), 1)).alias("out_degree"),
        F.count(F.when(F.col("nb_known").isNull(), 1)).alias("dangling"),
    )
    in_deg = flagged.where(F.col("cid_known")).groupBy(F.col("nb").alias("dggid")).agg(
        F.count(F.lit(1)).alias("in_degree")
    )
    zero = F.lit(0).cast("long")
    return (
        ids.join(out_deg, "dggid", "left")
        .join(in_deg, "dggid", "left")
        .select(
            "dggid",
            F.coalesce("out_degree", zero).alias("out_degree"),
            F.coalesce("in_degree", zero).alias("in_degree"),
            F.coalesce("dangling", zero).alias("dangling"),
        )
    )


def neighbour_terrain_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell: out-edges to cells, mean neighbour elevation, steepest rise."""
    inputs = Inputs(spark, data_dir)
    cells = inputs.cells
    src = cells.select(F.col("dggid").alias("cid"), F.col("dem").alias("src_dem"))
    dst = cells.select(F.col("dggid").alias("nb"), F.col("dem").alias("dst_dem"))
    triples = inputs.edges_at(1).select("cid", "nb").join(src, "cid").join(dst, "nb")
    return triples.groupBy(F.col("cid").alias("dggid")).agg(
        F.count(F.lit(1)).alias("n_nb"),
        F.avg("dst_dem").alias("mean_nb_dem"),
        F.max(F.col("dst_dem") - F.col("src_dem")).alias("max_rise"),
    )


# Reference SQL (DuckDB over the raw tables) of the graph jobs.

K_RING_SQL = f"""WITH RECURSIVE {CLEAN_CELLS_CTE}, {CLEAN_EDGES_CTE},
links AS (
    SELECT cid, nb FROM clean_edges
    WHERE hour = 1 AND cid IN (SELECT dggid FROM clean_cells) AND nb IN (SELECT dggid FROM clean_cells)
),
sources AS (
    SELECT DISTINCT dggid FROM run_ignitions
    WHERE run_id = {LISTED_RUN} AND dggid IN (SELECT dggid FROM clean_cells)
),
walk(dggid, hops) AS (
    SELECT dggid, 0 FROM sources
    UNION
    SELECT l.nb, w.hops + 1 FROM walk w JOIN links l ON l.cid = w.dggid WHERE w.hops < {K_RING_HOPS}
)
SELECT dggid, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY dggid"""

MISSING_REVERSE_SQL = f"""WITH {CLEAN_CELLS_CTE}, {CLEAN_EDGES_CTE}
SELECT e.cid, e.nb, e.hour, e.direction FROM clean_edges e
WHERE e.cid IN (SELECT dggid FROM clean_cells) AND e.nb IN (SELECT dggid FROM clean_cells)
  AND NOT EXISTS (SELECT 1 FROM clean_edges r WHERE r.cid = e.nb AND r.nb = e.cid AND r.hour = e.hour)"""

DEGREE_PROFILE_SQL = f"""WITH {CLEAN_CELLS_CTE}, {CLEAN_EDGES_CTE},
h1 AS (SELECT cid, nb FROM clean_edges WHERE hour = 1)
SELECT c.dggid,
       (SELECT count(*) FROM h1 WHERE h1.cid = c.dggid AND h1.nb IN (SELECT dggid FROM clean_cells)) AS out_degree,
       (SELECT count(*) FROM h1 WHERE h1.nb = c.dggid AND h1.cid IN (SELECT dggid FROM clean_cells)) AS in_degree,
       (SELECT count(*) FROM h1 WHERE h1.cid = c.dggid AND h1.nb NOT IN (SELECT dggid FROM clean_cells)) AS dangling
FROM clean_cells c"""

NEIGHBOUR_TERRAIN_SQL = f"""WITH {CLEAN_CELLS_CTE}, {CLEAN_EDGES_CTE}
SELECT e.cid AS dggid, count(*) AS n_nb, avg(d.dem) AS mean_nb_dem, max(d.dem - s.dem) AS max_rise
FROM clean_edges e JOIN clean_cells s ON s.dggid = e.cid JOIN clean_cells d ON d.dggid = e.nb
WHERE e.hour = 1
GROUP BY e.cid"""

# Breadth-first search keyed by cell: each round adds the unvisited targets of
# the last round's cells, so every cell enters once, at its least distance.
HOPS_FROM_DETECTIONS_SQL = f"""WITH RECURSIVE {CLEAN_CELLS_CTE}, {CLEAN_EDGES_CTE}, {VALID_DETECTIONS_CTE},
{LOCATED_DETECTIONS_CTE},
links AS (
    SELECT cid, nb FROM clean_edges
    WHERE hour = 1 AND cid IN (SELECT dggid FROM clean_cells) AND nb IN (SELECT dggid FROM clean_cells)
),
walk(dggid, hops) USING KEY (dggid) AS (
    SELECT DISTINCT dggid, 0 FROM located WHERE dggid IS NOT NULL AND acq_date = DATE '{PEAK_DAY}'
    UNION
    SELECT l.nb, any_value(w.hops) + 1 FROM walk w JOIN links l ON l.cid = w.dggid
    WHERE l.nb NOT IN (SELECT dggid FROM recurring.walk)
    GROUP BY l.nb
)
SELECT dggid, CAST(hops AS INTEGER) AS hops FROM walk"""

# Components by transitive closure over the undirected links between fire cells.
FIRE_EVENTS_SQL = f"""WITH RECURSIVE {CLEAN_CELLS_CTE}, {CLEAN_EDGES_CTE}, {VALID_DETECTIONS_CTE},
{LOCATED_DETECTIONS_CTE},
fire_cells AS (
    SELECT DISTINCT dggid FROM located
    WHERE dggid IS NOT NULL AND type = 0 AND year(acq_date) = {EVENT_YEAR}
),
directed AS (
    SELECT cid AS a, nb AS b FROM clean_edges
    WHERE hour = 1 AND cid IN (SELECT dggid FROM fire_cells) AND nb IN (SELECT dggid FROM fire_cells)
),
links AS (SELECT a, b FROM directed UNION SELECT b, a FROM directed),
reach(a, b) AS (
    SELECT dggid, dggid FROM fire_cells
    UNION
    SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b
),
components AS (SELECT a AS dggid, min(b) AS event_id FROM reach GROUP BY a)
SELECT dggid, event_id, count(*) OVER (PARTITION BY event_id) AS event_cells FROM components"""
