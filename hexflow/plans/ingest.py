"""Ingestion jobs: validate raw exports and write the clean tables.

Each job takes the session and the folder of raw tables, writes its outputs
(clean table, quarantine, report) under a fresh folder in the shared work
area, and returns the clean table as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexflow.plans.inputs import (
    CLEAN_CELLS_CTE,
    CLEAN_EDGES_CTE,
    CLEAN_WIND_CTE,
    LOCATED_DETECTIONS_CTE,
    VALID_DETECTIONS_CTE,
    Inputs,
)
from hexflow.session import new_work_dir
from hexflow.sources.cells import CLEAN_CELL_COLUMNS, clean_cells, distinct_rows, write_clean_cells
from hexflow.sources.detections import DetectionStore
from hexflow.sources.edges import coerce_wind as coerce_wind_op, compact_to_common, counted_edges, wind_parse_report, write_edges
from hexflow.sources.points import read_downloads
from hexflow.sources.text import read_pipe_text, write_pipe_text
from hexflow.sources.wind import clean_wind


def ingest_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean cell table, one row per id; conflicting ids go to quarantine."""
    out = new_work_dir(spark, "cells")
    table = write_clean_cells(clean_cells(Inputs(spark, data_dir).raw("grid_cells")), out)
    return table.select(*CLEAN_CELL_COLUMNS)


def ingest_cell_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean edges written partitioned by hour, plus a wind-parsing report."""
    raw = Inputs(spark, data_dir).raw("cell_edges")
    out = new_work_dir(spark, "edges")
    edges = counted_edges(raw)
    write_edges(edges, f"{out}/edges")
    # With its schema given, a table without any edge reads as empty.
    stored = spark.read.schema(edges.schema).parquet(f"{out}/edges")
    wind_parse_report(stored).write.mode("overwrite").parquet(f"{out}/report")
    return stored.select("id", "cid", "nb", "direction", "hour", "wind")


def ingest_test_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact-layout edges in the common column order, rows unchanged."""
    return compact_to_common(Inputs(spark, data_dir).raw("test_edges"))


def ingest_fire_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections upserted into a detection table; invalid rows quarantined."""
    store = DetectionStore(spark, new_work_dir(spark, "detections"))
    store.upsert(Inputs(spark, data_dir).raw("fire_detections"), batch_id=0)
    return store.table()


def read_point_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections of all point shapefiles; damaged downloads are quarantined with a reason."""
    downloads = read_downloads(Inputs(spark, data_dir).raw("point_files"))
    out = new_work_dir(spark, "point-files")
    downloads.table.write.parquet(f"{out}/detections")
    downloads.quarantine.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/detections")


def ingest_wind_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest forecast issue per cell and hour; conflicting pairs quarantined."""
    result = clean_wind(Inputs(spark, data_dir).raw("wind_hourly"))
    out = new_work_dir(spark, "wind")
    result.table.write.mode("overwrite").parquet(f"{out}/wind")
    result.quarantine.write.mode("overwrite").parquet(f"{out}/wind_quarantine")
    return spark.read.parquet(f"{out}/wind")


def export_cells_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean cells as pipe-delimited text and return the lines read back."""
    cells = Inputs(spark, data_dir).cells
    columns = ["dggid", "wkt", "i", "j", "dem", "luse"]
    path = f"{new_work_dir(spark, 'cells-text')}/cells"
    write_pipe_text(cells, path, columns)
    return read_pipe_text(spark, path, columns)


def distinct_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw cell rows with exact repeats collapsed."""
    return distinct_rows(Inputs(spark, data_dir).raw("grid_cells"))


def coerce_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw edge row's wind text with its parsed value."""
    return coerce_wind_op(Inputs(spark, data_dir).raw("cell_edges"))


def edge_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: raw rows, repeated rows, unparsable wind, and edges with unknown ends."""
    inputs = Inputs(spark, data_dir)
    raw = inputs.raw("cell_edges")
    raw_counts = raw.groupBy("hour").agg(F.count(F.lit(1)).alias("raw_rows"))
    distinct_counts = raw.dropDuplicates().groupBy("hour").agg(F.count(F.lit(1)).alias("distinct_rows"))
    ids = inputs.cells.select("dggid", F.lit(True).alias("known"))
    clean = (
        inputs.edges.join(ids.withColumnRenamed("dggid", "cid").withColumnRenamed("known", "src_known"), "cid", "left")
        .join(ids.withColumnRenamed("dggid", "nb").withColumnRenamed("known", "dst_known"), "nb", "left")
    )
    clean_counts = clean.groupBy("hour").agg(
        F.count(F.when(F.col("wind").isNull(), 1)).alias("bad_wind"),
        F.count(F.when(F.col("src_known").isNull(), 1)).alias("missing_source"),
        F.count(F.when(F.col("dst_known").isNull(), 1)).alias("missing_target"),
    )
    return (
        raw_counts.join(distinct_counts, "hour", "left")
        .join(clean_counts, "hour", "left")
        .select(
            "hour",
            "raw_rows",
            (F.col("raw_rows") - F.coalesce(F.col("distinct_rows"), F.lit(0))).alias("repeated_rows"),
            F.coalesce("bad_wind", F.lit(0)).cast("long").alias("bad_wind"),
            F.coalesce("missing_source", F.lit(0)).cast("long").alias("missing_source"),
            F.coalesce("missing_target", F.lit(0)).cast("long").alias("missing_target"),
        )
    )


# Reference SQL (DuckDB over the raw tables) of the ingestion jobs.

CLEAN_CELLS_SQL = f"WITH {CLEAN_CELLS_CTE} SELECT dggid, wkt, i, j, dem, luse FROM clean_cells"

CLEAN_EDGES_SQL = f"WITH {CLEAN_EDGES_CTE} SELECT id, cid, nb, direction, hour, wind FROM clean_edges"

COMMON_ORDER_TEST_EDGES_SQL = "SELECT cid, nb, direction, hour, wind FROM test_edges"

CLEAN_DETECTIONS_SQL = f"""WITH {VALID_DETECTIONS_CTE}
SELECT latitude, longitude, acq_ts, satellite, acq_date, brightness, confidence, frp,
       version, daynight, type, ingested_at
FROM clean_detections"""

CLEAN_WIND_SQL = f"WITH {CLEAN_WIND_CTE} SELECT * FROM clean_wind"

DISTINCT_CELL_ROWS_SQL = "SELECT DISTINCT * FROM grid_cells"

PARSED_WIND_SQL = r"""
SELECT id, wind AS wind_text,
       CASE WHEN regexp_full_match(trim(wind), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN CAST(trim(wind) AS DOUBLE) END AS wind_value
FROM cell_edges"""

EDGE_AUDIT_SQL = f"""WITH {CLEAN_CELLS_CTE}, {CLEAN_EDGES_CTE},
raw_counts AS (SELECT hour, count(*) AS raw_rows FROM cell_edges GROUP BY hour),
distinct_counts AS (SELECT hour, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM cell_edges) GROUP BY hour),
clean_counts AS (
    SELECT hour,
           count(*) FILTER (WHERE wind IS NULL) AS bad_wind,
           count(*) FILTER (WHERE cid NOT IN (SELECT dggid FROM clean_cells)) AS missing_source,
           count(*) FILTER (WHERE nb NOT IN (SELECT dggid FROM clean_cells)) AS missing_target
    FROM clean_edges GROUP BY hour
)
SELECT r.hour, r.raw_rows, r.raw_rows - d.distinct_rows AS repeated_rows,
       coalesce(c.bad_wind, 0) AS bad_wind, coalesce(c.missing_source, 0) AS missing_source,
       coalesce(c.missing_target, 0) AS missing_target
FROM raw_counts r JOIN distinct_counts d USING (hour) LEFT JOIN clean_counts c USING (hour)"""

DAILY_PER_CELL_SQL = f"""WITH {CLEAN_CELLS_CTE}, {VALID_DETECTIONS_CTE}, {LOCATED_DETECTIONS_CTE}
SELECT dggid, acq_date, count(*) AS n_detections, max(frp) AS max_frp FROM located
WHERE dggid IS NOT NULL GROUP BY dggid, acq_date"""

FIRST_DETECTION_PER_CELL_SQL = f"""WITH {CLEAN_CELLS_CTE}, {VALID_DETECTIONS_CTE}, {LOCATED_DETECTIONS_CTE}
SELECT dggid, min(acq_ts) AS first_acq_ts, min(first_ingested_at) AS first_seen_at, count(*) AS n_detections
FROM located WHERE dggid IS NOT NULL AND type = 0 GROUP BY dggid"""

CELLS_TEXT_SQL = f"""WITH {CLEAN_CELLS_CTE}
SELECT CAST(dggid AS VARCHAR) AS dggid, wkt, CAST(i AS VARCHAR) AS i, CAST(j AS VARCHAR) AS j,
       coalesce(regexp_replace(CAST(dem AS VARCHAR), '\\.0$', ''), 'NA') AS dem,
       coalesce(CAST(luse AS VARCHAR), 'NA') AS luse
FROM clean_cells"""
