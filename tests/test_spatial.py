"""Placing points in cell polygons, against a brute-force point-in-polygon test."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from hexflow.functions.parse import wkt_vertices
from hexflow.operators.spatial import cell_buckets, cell_vertices, locate_points, place_points
from hexflow.plans.inputs import Inputs
from hexflow.sources.detections import DETECTION_KEY


def _inside(px, py, ring):
    """Crossing-number test of many points against one closed ring (NumPy)."""
    xs, ys = ring[:, 0], ring[:, 1]
    inside = np.zeros(len(px), dtype=bool)
    for k in range(len(ring) - 1):
        ax, ay, bx, by = xs[k], ys[k], xs[k + 1], ys[k + 1]
        crosses = (ay > py) != (by > py)
        with np.errstate(divide="ignore", invalid="ignore"):
            x_at = (bx - ax) * (py - ay) / (by - ay) + ax
        inside ^= crosses & (px < x_at)
    return inside


def _brute_force(points, rings):
    best = np.full(len(points), -1, dtype=np.int64)
    px, py = points[:, 0], points[:, 1]
    for dggid, ring in sorted(rings.items()):
        hit = _inside(px, py, ring) & (best < 0)
        best[hit] = dggid
    return best


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_detection_lands_in_the_brute_force_cell(spark, data_root, folder):
    inputs = Inputs(spark, os.path.join(data_root, folder))
    cells = inputs.cells
    rings = {
        r["dggid"]: np.array([(v["x"], v["y"]) for v in r["vertices"]])
        for r in cell_vertices(cells).where(F.col("vertices").isNotNull()).collect()
    }
    detections = inputs.detections.select(*DETECTION_KEY).collect()
    located = {tuple(r[k] for k in DETECTION_KEY): r["dggid"]
               for r in locate_points(inputs.detections, cells, DETECTION_KEY).collect()}
    assert len(located) == len(detections)
    pts = np.array([(r["longitude"], r["latitude"]) for r in detections])
    expected = _brute_force(pts, rings)
    got = np.array([located[tuple(r[k] for k in DETECTION_KEY)] or -1 for r in detections])
    assert (got == expected).all(), int((got != expected).sum())
    assert (got >= 0).any() and (got < 0).any()


def test_place_points_keeps_every_column_and_row(spark):
    # Made-up unit squares and points: one inside each, one outside, one on the shared edge.
    cells = spark.createDataFrame(
        [(1, "POLYGON ((0 0, 1 0, 1 1, 0 1, 0 0))"), (2, "POLYGON ((1 0, 2 0, 2 1, 1 1, 1 0))")],
        "dggid BIGINT, wkt STRING",
    )
    points = spark.createDataFrame(
        [(10, 0.5, 0.5, "a"), (11, 1.5, 0.5, "b"), (12, 5.0, 5.0, "c"), (13, 1.0, 0.5, "d"), (14, None, 0.5, "e")],
        "pid INT, longitude DOUBLE, latitude DOUBLE, tag STRING",
    )
    got = {r["pid"]: (r["tag"], r["dggid"]) for r in place_points(points, cells, ["pid"]).collect()}
    assert got[10] == ("a", 1)
    assert got[11] == ("b", 2)
    assert got[12] == ("c", None)
    assert got[13][1] in (1, 2)
    assert got[14] == ("e", None)
    assert place_points(points, cells, ["pid"]).columns == points.columns + ["dggid"]


def test_polygon_text_is_parsed_once(spark):
    wkt = "POLYGON ((0 0, 1 0, 1 1, 0 0))"
    cells = spark.createDataFrame([(1, wkt), (2, "POLYGON ((0 0, x 0, 0 0))"), (3, "POLYGON (())"), (4, None)], "dggid BIGINT, wkt STRING")
    parsed = cells.select("dggid", wkt_vertices(F.col("wkt")).alias("v"))
    assert [r["v"] and [tuple(p) for p in r["v"]] for r in parsed.orderBy("dggid").collect()] == [[(0, 0), (1, 0), (1, 1), (0, 0)], None, None, None]
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract") == 1
    assert "regexp_extract" not in cell_buckets(cells).rows._jdf.queryExecution().optimizedPlan().toString()


def test_summarised_detections_are_placed_without_another_shuffle(spark, data_root):
    inputs = Inputs(spark, os.path.join(data_root, "sf0.01"))
    buckets = cell_buckets(inputs.cells)
    placed = place_points(inputs.detection_summaries, buckets, DETECTION_KEY)
    assert placed._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
