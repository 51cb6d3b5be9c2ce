"""Clean inputs of the jobs, built lazily from a folder of raw tables.

Every job starts from the raw tables of one folder and derives the clean
tables it needs through the same operators, so all jobs agree on what a
clean cell, edge, wind row or detection is.

Cleaning costs a shuffle of each large table (edges and detections are
deduplicated, detections are placed in cells).  When many jobs run over the
same data, ``prepare_inputs`` does that work once and stores the clean
tables; a job given the folder it wrote reads them instead.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexflow.operators.spatial import CellBuckets, cell_buckets, locate_points, place_points
from hexflow.session import new_work_dir, path_exists
from hexflow.sources.cells import clean_cells
from hexflow.sources.detections import DETECTION_KEY, detection_table, split_detections, summarize_detections
from hexflow.sources.edges import clean_edges, compact_to_common
from hexflow.sources.tables import load_table
from hexflow.sources.wind import clean_wind


# File in a folder of stored clean tables that holds the raw folder's path.
RAW_SOURCE_FILE = "_raw_source"


class Inputs:
    """Raw and clean tables of one data folder.

    ``data_dir`` is either a folder of raw tables or a folder written by
    ``prepare_inputs``; in the second case the clean tables are read as
    stored and the raw tables come from the folder they were cleaned from.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cells_kept = False
        marker = f"{data_dir.rstrip('/')}/{RAW_SOURCE_FILE}"
        if path_exists(spark, marker):
            self.stored_dir = data_dir.rstrip("/")
            self.raw_dir = spark.read.text(marker).first()[0]
        else:
            self.stored_dir = None
            self.raw_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return load_table(self.spark, self.raw_dir, name)

    def _stored(self, name: str, fields) -> DataFrame:
        """A stored clean table with the names, order and types of ``fields``."""
        table = self.spark.read.parquet(f"{self.stored_dir}/{name}")
        return table.select(*[F.col(f.name).cast(f.dataType) for f in fields])

    @cached_property
    def cells(self) -> DataFrame:
        """One row per cell id: ``dggid, wkt, i, j, dem, luse``."""
        cleaned = clean_cells(self.raw("grid_cells")).table
        return self._stored("cells", cleaned.schema.fields) if self.stored_dir else cleaned

    def keep_cells(self) -> None:
        """Clean the cells now and store them, for jobs that read them several times."""
        if not self.stored_dir and not self._cells_kept:
            path = f"{new_work_dir(self.spark, 'cells')}/cells"
            self.cells.write.parquet(path)
            self.cells = self.spark.read.schema(self.cells.schema).parquet(path)
            self._cells_kept = True

    @cached_property
    def cell_index(self) -> CellBuckets:
        """The polygons of the cells, laid out once for all detections that are placed in them."""
        return cell_buckets(self.cells)

    @cached_property
    def edges(self) -> DataFrame:
        """One edge per ``(cid, nb, hour)``: ``id, cid, nb, direction, hour, wind``."""
        cleaned = clean_edges(self.raw("cell_edges"))
        return self._stored("edges", cleaned.schema.fields) if self.stored_dir else cleaned

    def edges_at(self, hour: int) -> DataFrame:
        return self.edges.where(F.col("hour") == hour)

    def cell_edges_at(self, hour: int) -> DataFrame:
        """Edges of one hour whose two ends are both clean cells."""
        ids = self.cells.select("dggid")
        return (
            self.edges_at(hour)
            .join(ids.withColumnRenamed("dggid", "cid"), "cid", "left_semi")
            .join(ids.withColumnRenamed("dggid", "nb"), "nb", "left_semi")
        )

    @cached_property
    def test_edges(self) -> DataFrame:
        """Compact-layout edges in the common column order."""
        return compact_to_common(self.raw("test_edges"))

    @cached_property
    def detection_summaries(self) -> DataFrame:
        return summarize_detections(split_detections(self.raw("fire_detections")).valid)

    @cached_property
    def detections(self) -> DataFrame:
        """One row per detection, standard rows superseding near-real-time ones."""
        cleaned = detection_table(self.detection_summaries)
        return self._stored("located", cleaned.schema.fields) if self.stored_dir else cleaned

    @cached_property
    def located(self) -> DataFrame:
        """Detections with the ``dggid`` of the cell containing them (null if none)."""
        if self.stored_dir:
            fields = [*self.detections.schema.fields, self.cells.schema["dggid"]]
            return self._stored("located", fields)
        return place_points(self.detections, self.cell_index, DETECTION_KEY)

    def located_between(self, start, end) -> DataFrame:
        """``located`` for acquisition dates in ``[start, end]`` only.

        The date is part of a detection's identity, so the filter goes before
        everything else and down to the scan.
        """
        if self.stored_dir:
            return self.located.where(F.col("acq_date").between(F.lit(start), F.lit(end)))
        return place_points(self._detections_between(start, end), self.cell_index, DETECTION_KEY)

    def _valid_between(self, start, end) -> DataFrame:
        raw = self.raw("fire_detections").where(F.col("acq_date").between(F.lit(start), F.lit(end)))
        return split_detections(raw).valid

    def _detections_between(self, start, end) -> DataFrame:
        return detection_table(summarize_detections(self._valid_between(start, end)))

    def detection_days(self, start, end) -> DataFrame:
        """``(dggid, acq_date)`` of cells and the days in ``[start, end]`` with a detection there; pairs may repeat.

        All rows of a detection have its place and day, so none has to be chosen first.
        """
        if self.stored_dir:
            located = self.located_between(start, end)
        else:
            place = ["latitude", "longitude", "acq_date"]
            located = locate_points(self._valid_between(start, end).select(*place).distinct(), self.cell_index, place)
        return located.where(F.col("dggid").isNotNull()).select("dggid", "acq_date")

    @cached_property
    def wind(self) -> DataFrame:
        cleaned = clean_wind(self.raw("wind_hourly")).table
        return self._stored("wind", cleaned.schema.fields) if self.stored_dir else cleaned

    def scenario(self, run_id: int) -> dict:
        """Parameters of one scenario row (the scenario table is a few rows)."""
        row = self.raw("scenario_runs").where(F.col("run_id") == run_id).first()
        if row is None:
            raise KeyError(f"no scenario with run_id {run_id}")
        return row.asDict()

    def scenarios(self, run_ids: list[int] | None = None) -> DataFrame:
        runs = self.raw("scenario_runs")
        if run_ids is not None:
            runs = runs.where(F.col("run_id").isin(run_ids))
        return runs

    def ignitions(self, run_id: int | None = None) -> DataFrame:
        rows = self.raw("run_ignitions")
        if run_id is not None:
            rows = rows.where(F.col("run_id") == run_id)
        return rows

    def detection_cells(self, start, end, types: list[int] | None = None) -> DataFrame:
        """Distinct cells holding a detection with ``acq_date`` in ``[start, end]``."""
        if types is None:
            return self.detection_days(start, end).select("dggid").distinct()
        wanted = F.col("type").isin(types)
        if self.stored_dir:
            located = self.located_between(start, end).where(wanted)
        else:  # only the key of a detection goes along to its cell
            located = locate_points(self._detections_between(start, end).where(wanted), self.cell_index, DETECTION_KEY)
        return located.where(F.col("dggid").isNotNull()).select("dggid").distinct()


def prepare_inputs(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Clean the raw tables of ``data_dir`` once and store them under ``out_dir``.

    Returns ``out_dir``, which every job then accepts in place of the raw
    folder.  The stored layouts serve the jobs' filters: cells sorted by id,
    edges in one folder per hour with ``cid`` ranges per file, detections and
    wind sorted within files by date and cell so that row-group statistics
    skip what a window does not cover.  The marker naming the raw folder is
    written last, so a folder without it is never read as complete.  The
    folder must not exist yet: nothing already stored is overwritten.
    """
    out = out_dir.rstrip("/")
    if path_exists(spark, out):
        raise ValueError(f"{out} exists; prepare the inputs into a new folder")
    source = Inputs(spark, data_dir)
    (
        source.cells.repartitionByRange("dggid")
        .sortWithinPartitions("dggid")
        .write.mode("overwrite")
        .parquet(f"{out}/cells")
    )
    (
        source.edges.repartitionByRange("hour", "cid")
        .sortWithinPartitions("hour", "cid")
        .write.mode("overwrite")
        .partitionBy("hour")
        .parquet(f"{out}/edges")
    )
    source.located.sortWithinPartitions("acq_date", "dggid").write.mode("overwrite").parquet(f"{out}/located")
    source.wind.sortWithinPartitions("hour", "dggid").write.mode("overwrite").parquet(f"{out}/wind")
    spark.createDataFrame([(source.raw_dir,)], "path string").coalesce(1).write.mode("overwrite").text(
        f"{out}/{RAW_SOURCE_FILE}"
    )
    return out


# Reference SQL (DuckDB) of the clean tables, as common table expressions over
# the raw tables.  Query SQL elsewhere builds on these names.

CLEAN_CELLS_CTE = """
cell_rows AS (SELECT DISTINCT * FROM grid_cells),
single_ids AS (SELECT dggid FROM cell_rows GROUP BY dggid HAVING count(*) = 1),
clean_cells AS (
    SELECT r.dggid, r.wkt, r.i, r.j,
           CASE WHEN r.dem >= -1000 THEN r.dem END AS dem,
           CASE WHEN r.luse IN (1, 2, 3, 4, 5, 6, 8, 10, 14, 17, 18) THEN r.luse END AS luse
    FROM cell_rows r JOIN single_ids USING (dggid)
)"""

CLEAN_EDGES_CTE = r"""
edge_rows AS (SELECT DISTINCT * FROM cell_edges),
first_edges AS (
    SELECT *, row_number() OVER (PARTITION BY cid, nb, hour ORDER BY id) AS rn FROM edge_rows
),
clean_edges AS (
    SELECT id, cid, nb, direction, hour,
           CASE WHEN regexp_full_match(trim(wind), '[+-]?[0-9]+(\.[0-9]+)?')
                THEN CAST(trim(wind) AS DOUBLE) END AS wind
    FROM first_edges WHERE rn = 1
)"""

CLEAN_WIND_CTE = """
wind_rows AS (SELECT DISTINCT * FROM wind_hourly),
latest_issue AS (
    SELECT *, max(issued_at) OVER (PARTITION BY dggid, hour) AS latest FROM wind_rows
),
latest_rows AS (SELECT DISTINCT dggid, hour, valid_time, speed, toward_deg, issued_at
                FROM latest_issue WHERE issued_at = latest),
single_pairs AS (SELECT dggid, hour FROM latest_rows GROUP BY dggid, hour HAVING count(*) = 1),
clean_wind AS (
    SELECT dggid, hour, valid_time,
           CASE WHEN speed >= 0 THEN speed END AS speed,
           toward_deg - 360 * floor(toward_deg / 360) AS toward_deg,
           issued_at
    FROM latest_rows JOIN single_pairs USING (dggid, hour)
)"""

VALID_DETECTIONS_CTE = """
valid_rows AS (
    SELECT *, lpad(acq_time, 4, '0') AS hhmm FROM fire_detections
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
      AND NOT (latitude = 0 AND longitude = 0)
      AND regexp_full_match(acq_time, '[0-9]{1,4}')
      AND CAST(substr(lpad(acq_time, 4, '0'), 1, 2) AS INTEGER) <= 23
      AND CAST(substr(lpad(acq_time, 4, '0'), 3, 2) AS INTEGER) <= 59
),
valid_detections AS (
    SELECT *, CAST(acq_date AS TIMESTAMP)
              + to_hours(CAST(substr(hhmm, 1, 2) AS INTEGER))
              + to_minutes(CAST(substr(hhmm, 3, 2) AS INTEGER)) AS acq_ts
    FROM valid_rows
),
ranked_detections AS (
    SELECT *,
           row_number() OVER (PARTITION BY latitude, longitude, acq_ts, satellite
                              ORDER BY CASE WHEN version = '6.1' THEN 0 ELSE 1 END,
                                       ingested_at DESC, source_file, frp IS NULL, confidence IS NULL,
                                       acq_date, brightness, confidence, frp, version, daynight, type) AS rn,
           min(ingested_at) OVER (PARTITION BY latitude, longitude, acq_ts, satellite) AS first_ingested_at
    FROM valid_detections
),
clean_detections AS (
    SELECT latitude, longitude, acq_ts, satellite, acq_date, brightness, confidence, frp,
           version, daynight, type, ingested_at, first_ingested_at
    FROM ranked_detections WHERE rn = 1
)"""

# Clean detections placed in clean cells: the outer ring of each cell's WKT as
# a list of [x, y], a bounding-box range join, then the crossing-number test
# (a horizontal ray from the point crosses the ring an odd number of times);
# a point on a shared border goes to the smaller id.  Needs the clean cell and
# clean detection expressions.
LOCATED_DETECTIONS_CTE = r"""
cell_rings AS (
    SELECT dggid,
           list_transform(
               string_split(regexp_extract(wkt, '^\s*POLYGON\s*\(\(([^()]*)\)\)\s*$', 1), ','),
               lambda p: [CAST(string_split(trim(p), ' ')[1] AS DOUBLE), CAST(string_split(trim(p), ' ')[2] AS DOUBLE)]
           ) AS pts
    FROM clean_cells
    WHERE regexp_extract(wkt, '^\s*POLYGON\s*\(\(([^()]*)\)\)\s*$', 1) <> ''
),
cell_boxes AS (
    SELECT dggid, pts,
           list_min(list_transform(pts, lambda p: p[1])) AS minx, list_max(list_transform(pts, lambda p: p[1])) AS maxx,
           list_min(list_transform(pts, lambda p: p[2])) AS miny, list_max(list_transform(pts, lambda p: p[2])) AS maxy
    FROM cell_rings
),
located AS (
    SELECT d.*, (
        SELECT min(b.dggid) FROM cell_boxes b
        WHERE d.longitude BETWEEN b.minx AND b.maxx AND d.latitude BETWEEN b.miny AND b.maxy
          AND len(list_filter(range(1, len(b.pts)), lambda k:
                ((b.pts[k][2] > d.latitude) <> (b.pts[k + 1][2] > d.latitude))
                AND d.longitude < (b.pts[k + 1][1] - b.pts[k][1]) * (d.latitude - b.pts[k][2])
                                  / (b.pts[k + 1][2] - b.pts[k][2]) + b.pts[k][1])) % 2 = 1
    ) AS dggid
    FROM clean_detections d
)"""

# Outer ring of each clean cell's WKT as a list of {x, y} structs (null when the
# text is not a single-ring polygon).
CELL_VERTICES_CTE = r"""
ring_text AS (
    SELECT dggid, regexp_extract(wkt, '^\s*POLYGON\s*\(\(([^()]*)\)\)\s*$', 1) AS body FROM clean_cells
),
cell_vertices AS (
    SELECT dggid,
           CASE WHEN body <> '' THEN list_transform(string_split(body, ','), lambda p: {
               'x': CAST(string_split(trim(p), ' ')[1] AS DOUBLE),
               'y': CAST(string_split(trim(p), ' ')[2] AS DOUBLE)}) END AS vertices
    FROM ring_text
)"""
