"""Index points to ISEA aperture-3 grid cells as Spark columns.

The projection is NumPy code run on Arrow batches by a pandas UDF: each
task indexes its own rows, so indexing is a narrow map with no shuffle and
scales with the number of executors.  Rows with a missing or out-of-range
coordinate get nulls.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hexflow.functions.isea import GridSpec

QUAD_TYPE = T.StructType(
    [
        T.StructField("quad", T.IntegerType()),
        T.StructField("i", T.LongType()),
        T.StructField("j", T.LongType()),
    ]
)


def _valid(lon: pd.Series, lat: pd.Series) -> np.ndarray:
    return (lon.notna() & lat.notna() & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)).to_numpy()


def seqnum_column(lon: Column, lat: Column, grid: GridSpec = GridSpec()) -> Column:
    """Cell sequence number of ``(lon, lat)`` in degrees, null for invalid points."""

    @F.pandas_udf(T.LongType())
    def seqnum(lon_s: pd.Series, lat_s: pd.Series) -> pd.Series:
        ok = _valid(lon_s, lat_s)
        out = pd.Series(pd.array([None] * len(lon_s), dtype="Int64"), index=lon_s.index)
        if ok.any():
            out[ok] = grid.seqnum(lon_s.to_numpy(float)[ok], lat_s.to_numpy(float)[ok])
        return out

    return seqnum(lon.cast("double"), lat.cast("double"))


def quad_column(lon: Column, lat: Column, grid: GridSpec = GridSpec()) -> Column:
    """Struct ``(quad, i, j)`` of ``(lon, lat)`` in degrees, null for invalid points."""

    @F.pandas_udf(QUAD_TYPE)
    def quad_ij(lon_s: pd.Series, lat_s: pd.Series) -> pd.DataFrame:
        ok = _valid(lon_s, lat_s)
        size = len(lon_s)
        quad = pd.array([None] * size, dtype="Int32")
        i = pd.array([None] * size, dtype="Int64")
        j = pd.array([None] * size, dtype="Int64")
        if ok.any():
            q, ii, jj = grid.quad_ij(lon_s.to_numpy(float)[ok], lat_s.to_numpy(float)[ok])
            quad[ok] = q.astype(np.int32)
            i[ok] = ii
            j[ok] = jj
        return pd.DataFrame({"quad": quad, "i": i, "j": j})

    return quad_ij(lon.cast("double"), lat.cast("double"))


def index_points(points: DataFrame, grid: GridSpec = GridSpec(), lon: str = "longitude",
                 lat: str = "latitude", out: str = "seqnum") -> DataFrame:
    """``points`` with the cell sequence number of each point added as ``out``."""
    return points.withColumn(out, seqnum_column(F.col(lon), F.col(lat), grid))


def index_points_quad(points: DataFrame, grid: GridSpec = GridSpec(), lon: str = "longitude",
                      lat: str = "latitude") -> DataFrame:
    """``points`` with ``quad``, ``i`` and ``j`` of each point's cell added."""
    q = quad_column(F.col(lon), F.col(lat), grid)
    return points.withColumn("_q", q).select(
        *points.columns, F.col("_q.quad").alias("quad"), F.col("_q.i").alias("i"), F.col("_q.j").alias("j")
    )
