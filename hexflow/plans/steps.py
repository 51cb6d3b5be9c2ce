"""Jobs that apply single operators to the clean tables and to spread results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexflow.functions.weights import fuel_weight, slope_weight as slope_weight_expr, wind_weight as wind_weight_expr
from hexflow.operators import neighbours as nbr
from hexflow.operators.spatial import cell_vertices as cell_vertices_op
from hexflow.plans import runs
from hexflow.plans.inputs import CLEAN_CELLS_CTE, CLEAN_EDGES_CTE, LOCATED_DETECTIONS_CTE, VALID_DETECTIONS_CTE, Inputs
from hexflow.sources.detections import DETECTION_KEY
from hexflow.sources.edges import edges_at_hour as edges_at_hour_op, edges_of_cell as edges_of_cell_op

# The day of the large fire whose detections seed the point-seeding job.
PEAK_DAY = "2019-07-23"

# Scenario whose listed ignitions feed the id-based jobs.
LISTED_RUN = 7
LOOKUP_RUN = 2


def edges_at_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hour-2 slice of the clean edges."""
    return edges_at_hour_op(Inputs(spark, data_dir).edges, 2).select("cid", "nb", "direction", "wind")


def edges_of_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-1 outgoing edges of the smallest cell listed for scenario 2."""
    inputs = Inputs(spark, data_dir)
    cell = inputs.ignitions(LOOKUP_RUN).select(F.min("dggid")).scalar()
    return edges_of_cell_op(inputs.edges, cell, 1).select("nb", "direction", "wind")


def active_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reached or exposed cells of the three-transition run."""
    return nbr.active_cells(runs.propagate(spark, data_dir))


def reclassify_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cell's fuel weight under the terrain, wind and land-cover presets."""
    cells = Inputs(spark, data_dir).cells
    luse = F.col("luse")
    return cells.select(
        "dggid",
        "luse",
        fuel_weight(luse, "terrain").alias("r0_terrain"),
        fuel_weight(luse, "wind").alias("r0_wind"),
        fuel_weight(luse, "land_cover").alias("r0_land_cover"),
    )


def override_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact-layout edges with the directional test wind field."""
    return runs.override_by_direction(Inputs(spark, data_dir).test_edges).select("cid", "nb", "direction", "hour", "wind")


def seed_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh state over all cells, with scenario 7's listed cells reached."""
    inputs = Inputs(spark, data_dir)
    return nbr.seed_by_ids(inputs.cells, inputs.ignitions(LISTED_RUN))


def seed_by_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells holding a detection of the peak day are reached; with point counts."""
    inputs = Inputs(spark, data_dir)
    day = F.lit(PEAK_DAY).cast("date")
    return nbr.seed_by_points(inputs.cells, inputs.located_between(day, day))


def neighbours_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-1 targets of every listed ignition row, repeats kept."""
    inputs = Inputs(spark, data_dir)
    return nbr.neighbours_of(inputs.ignitions().select("dggid"), inputs.edges_at(1))


def restrict_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean cells among the neighbour targets of the listed ignitions."""
    inputs = Inputs(spark, data_dir)
    targets = nbr.neighbours_of(inputs.ignitions().select("dggid"), inputs.edges_at(1)).select(
        F.col("nb").alias("dggid")
    )
    return nbr.restrict_cells(inputs.cells, targets).select("dggid", "wkt", "dem", "luse")


def unseen_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell neighbours of the three-transition run's active cells not yet in it."""
    inputs = Inputs(spark, data_dir)
    state = runs.propagate(spark, data_dir)
    candidates = nbr.neighbours_of(nbr.active_cells(state), inputs.edges_at(1)).select(F.col("nb").alias("dggid"))
    return nbr.unseen_cells(nbr.restrict_cells(inputs.cells.select("dggid"), candidates), state)


def closed_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenario 7's listed cells and all their hour-1 targets."""
    inputs = Inputs(spark, data_dir)
    ids = inputs.ignitions(LISTED_RUN).select("dggid").distinct()
    return nbr.closed_neighbourhood(ids, inputs.edges_at(1))


def grow_working_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three-transition run's working set grown by its unseen neighbours."""
    inputs = Inputs(spark, data_dir)
    return nbr.grow_working_set(runs.propagate(spark, data_dir), inputs.cells, inputs.edges_at(1))


def attach_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three-transition run's state with each cell's lattice position and polygon."""
    inputs = Inputs(spark, data_dir)
    state = runs.propagate(spark, data_dir)
    return state.join(inputs.cells.select("dggid", "i", "j", "wkt"), "dggid", "left").select(
        "dggid", "state", "i", "j", "wkt"
    )


def wind_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """``exp(0.3 * wind)`` for each hour-1 edge."""
    edges = Inputs(spark, data_dir).edges_at(1)
    return edges.select("cid", "nb", wind_weight_expr(F.col("wind"), 0.3).alias("weight"))


def slope_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uphill-favouring weight of each hour-1 edge between clean cells."""
    inputs = Inputs(spark, data_dir)
    cells = inputs.cells
    src = cells.select(F.col("dggid").alias("cid"), F.col("dem").alias("src_dem"))
    dst = cells.select(F.col("dggid").alias("nb"), F.col("dem").alias("dst_dem"))
    return (
        inputs.edges_at(1)
        .join(src, "cid")
        .join(dst, "nb")
        .select("cid", "nb", slope_weight_expr(F.col("src_dem"), F.col("dst_dem")).alias("elev"))
    )


def cell_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex ring of every clean cell's polygon."""
    return cell_vertices_op(Inputs(spark, data_dir).cells)


def locate_points_in_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each detection's key with the cell containing it (null outside every cell)."""
    return Inputs(spark, data_dir).located.select(*DETECTION_KEY, "dggid")


# Reference SQL (DuckDB over the raw tables) of the single-operator jobs.

HOUR_TWO_EDGES_SQL = f"WITH {CLEAN_EDGES_CTE} SELECT cid, nb, direction, wind FROM clean_edges WHERE hour = 2"

EDGES_OF_LISTED_CELL_SQL = f"""WITH {CLEAN_EDGES_CTE}
SELECT nb, direction, wind FROM clean_edges
WHERE hour = 1 AND cid = (SELECT min(dggid) FROM run_ignitions WHERE run_id = {LOOKUP_RUN})"""

FUEL_WEIGHTS_SQL = f"""WITH {CLEAN_CELLS_CTE}
SELECT dggid, luse,
       CASE WHEN luse = 17 THEN 0.0 ELSE 1.0 END AS r0_terrain,
       CASE WHEN luse IN (17, 18) THEN 0.0 WHEN luse IN (3, 4, 5, 6) THEN 0.75
            WHEN luse IN (1, 10, 14) THEN 0.5 ELSE 1.0 END AS r0_wind,
       CASE WHEN luse IN (5, 6) THEN 0.2 ELSE 1.0 END AS r0_land_cover
FROM clean_cells"""

DIRECTIONAL_WIND_SQL = """
SELECT cid, nb, direction, hour,
       CASE WHEN direction = 1 THEN 0.2 WHEN direction = 4 THEN 5.0 ELSE 0.0 END AS wind
FROM test_edges"""

LISTED_SEEDS_SQL = f"""WITH {CLEAN_CELLS_CTE}
SELECT dggid,
       CASE WHEN dggid IN (SELECT dggid FROM run_ignitions WHERE run_id = {LISTED_RUN}) THEN 1 ELSE 0 END AS state,
       0.0 AS sumr, 0 AS nburn
FROM clean_cells"""

IGNITION_NEIGHBOURS_SQL = f"""WITH {CLEAN_EDGES_CTE}
SELECT r.dggid, e.nb FROM run_ignitions r JOIN clean_edges e ON e.cid = r.dggid AND e.hour = 1"""

NEIGHBOUR_CELLS_SQL = f"""WITH {CLEAN_CELLS_CTE}, {CLEAN_EDGES_CTE}
SELECT dggid, wkt, dem, luse FROM clean_cells
WHERE dggid IN (SELECT e.nb FROM run_ignitions r JOIN clean_edges e ON e.cid = r.dggid AND e.hour = 1)"""

ONE_RING_SQL = f"""WITH {CLEAN_EDGES_CTE},
ids AS (SELECT DISTINCT dggid FROM run_ignitions WHERE run_id = {LISTED_RUN})
SELECT dggid FROM ids
UNION
SELECT e.nb FROM ids JOIN clean_edges e ON e.cid = ids.dggid AND e.hour = 1"""

WIND_WEIGHT_SQL = f"WITH {CLEAN_EDGES_CTE} SELECT cid, nb, exp(0.3 * wind) AS weight FROM clean_edges WHERE hour = 1"

SLOPE_WEIGHT_SQL = f"""WITH {CLEAN_CELLS_CTE}, {CLEAN_EDGES_CTE}
SELECT e.cid, e.nb, exp(atan(d.dem - s.dem)) AS elev
FROM clean_edges e JOIN clean_cells s ON s.dggid = e.cid JOIN clean_cells d ON d.dggid = e.nb
WHERE e.hour = 1"""

ACTIVE_CELLS_SQL = runs.THREE_TRANSITION_CTES + f"""
SELECT dggid FROM w{runs.PROPAGATE_STEPS} WHERE state > 0 OR sumr > 0"""

UNSEEN_NEIGHBOURS_SQL = runs.THREE_TRANSITION_CTES + f"""
SELECT DISTINCT e.nb AS dggid
FROM w{runs.PROPAGATE_STEPS} w JOIN clean_edges e ON e.cid = w.dggid AND e.hour = 1
WHERE (w.state > 0 OR w.sumr > 0)
  AND e.nb IN (SELECT dggid FROM clean_cells)
  AND e.nb NOT IN (SELECT dggid FROM w{runs.PROPAGATE_STEPS})"""

GROWN_WORKING_SET_SQL = runs.THREE_TRANSITION_CTES + f"""
SELECT dggid, state, sumr, nburn FROM w{runs.PROPAGATE_STEPS}
UNION ALL
SELECT DISTINCT e.nb, 0, 0.0, 0
FROM w{runs.PROPAGATE_STEPS} w JOIN clean_edges e ON e.cid = w.dggid AND e.hour = 1
WHERE (w.state > 0 OR w.sumr > 0)
  AND e.nb IN (SELECT dggid FROM clean_cells)
  AND e.nb NOT IN (SELECT dggid FROM w{runs.PROPAGATE_STEPS})"""

STATE_WITH_GEOMETRY_SQL = runs.THREE_TRANSITION_CTES + f"""
SELECT w.dggid, w.state, c.i, c.j, c.wkt
FROM w{runs.PROPAGATE_STEPS} w LEFT JOIN clean_cells c USING (dggid)"""

CELL_RINGS_SQL = f"""WITH {CLEAN_CELLS_CTE},
rings AS (
    SELECT dggid, regexp_extract(wkt, '^\\s*POLYGON\\s*\\(\\(([^()]*)\\)\\)\\s*$', 1) AS body FROM clean_cells
),
parsed AS (
    SELECT dggid,
           CASE WHEN body <> '' THEN list_transform(string_split(body, ','), lambda p: {{
               'x': CAST(string_split(trim(p), ' ')[1] AS DOUBLE),
               'y': CAST(string_split(trim(p), ' ')[2] AS DOUBLE)}}) END AS vertices
    FROM rings
)
SELECT dggid, vertices, CAST(len(vertices) AS INTEGER) AS n_vertices FROM parsed"""

LOCATED_DETECTIONS_SQL = f"""WITH {CLEAN_CELLS_CTE}, {VALID_DETECTIONS_CTE}, {LOCATED_DETECTIONS_CTE}
SELECT latitude, longitude, acq_ts, satellite, dggid FROM located"""

PEAK_DAY_SEEDS_SQL = f"""WITH {CLEAN_CELLS_CTE}, {VALID_DETECTIONS_CTE}, {LOCATED_DETECTIONS_CTE},
day_counts AS (
    SELECT dggid, count(*) AS n_points FROM located
    WHERE acq_date = DATE '{PEAK_DAY}' AND dggid IS NOT NULL GROUP BY dggid
)
SELECT c.dggid, CASE WHEN n.n_points > 0 THEN 1 ELSE 0 END AS state, coalesce(n.n_points, 0) AS n_points
FROM clean_cells c LEFT JOIN day_counts n USING (dggid)"""
