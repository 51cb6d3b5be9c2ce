"""Grid-indexing jobs: detections to ISEA aperture-3 cells at resolution 22.

The grid is the one the spread model was defined on: icosahedron pole at
37 N, 178 W, azimuth 0, aperture 3, resolution 22 (313,810,596,092 cells of
about 1,625 square metres).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hexflow.functions.isea import GridSpec
from hexflow.operators.grid_index import index_points as index_points_op
from hexflow.operators.grid_index import index_points_quad as index_points_quad_op
from hexflow.plans.inputs import Inputs
from hexflow.sources.detections import DETECTION_KEY

MODEL_GRID = GridSpec(resolution=22, pole_lat_deg=37.0, pole_lon_deg=-178.0, azimuth_deg=0.0)


def index_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every detection's key with the sequence number of its grid cell."""
    detections = Inputs(spark, data_dir).detections.select(*DETECTION_KEY)
    return index_points_op(detections, MODEL_GRID, out="seqnum")


def index_points_quad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every detection's key with the quad and in-quad ``(i, j)`` of its grid cell."""
    detections = Inputs(spark, data_dir).detections.select(*DETECTION_KEY)
    return index_points_quad_op(detections, MODEL_GRID)
