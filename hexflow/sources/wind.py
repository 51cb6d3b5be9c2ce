"""Hourly modelled wind per cell: latest forecast issue, cleaned values."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WIND_COLUMNS = ["dggid", "hour", "valid_time", "speed", "toward_deg", "issued_at"]


class CleanWind(NamedTuple):
    table: DataFrame
    quarantine: DataFrame


def clean_wind(raw: DataFrame) -> CleanWind:
    """One row per ``(dggid, hour)`` from the latest ``issued_at``.

    If rows of the latest issue still differ, the pair is quarantined.  One
    aggregation finds both the smallest and the largest row of the latest
    issue: the structs lead with the issue time (negated for the minimum),
    so both extremes come from the latest issue.  Negative speeds (the -999
    nodata marker) become null and directions are wrapped into [0, 360).
    """
    rest = [F.col("valid_time"), F.col("speed"), F.col("toward_deg")]
    latest_lo = F.struct((-F.unix_micros("issued_at")).alias("k"), *rest)
    latest_hi = F.struct(F.unix_micros("issued_at").alias("k"), *rest)
    per_pair = raw.groupBy("dggid", "hour").agg(
        F.min(latest_lo).alias("lo"), F.max(latest_hi).alias("hi")
    )
    same = F.struct("lo.valid_time", "lo.speed", "lo.toward_deg").eqNullSafe(
        F.struct("hi.valid_time", "hi.speed", "hi.toward_deg")
    )
    speed = F.col("lo.speed")
    table = per_pair.where(same).select(
        "dggid",
        "hour",
        F.col("lo.valid_time").alias("valid_time"),
        F.when(speed >= 0, speed).alias("speed"),
        F.pmod(F.col("lo.toward_deg"), F.lit(360.0)).alias("toward_deg"),
        F.timestamp_micros(F.col("hi.k")).alias("issued_at"),
    )
    quarantine = raw.join(per_pair.where(~same).select("dggid", "hour"), ["dggid", "hour"], "left_semi").withColumn(
        "reason", F.lit("latest issue has differing rows")
    )
    return CleanWind(table, quarantine)
