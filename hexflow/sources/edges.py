"""Edge tables: the main layout with text wind, the compact layout, cleaning.

An edge row ``(cid, nb, direction, hour, wind)`` links a source cell to one
of its six neighbours for one hourly time slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hexflow.functions.parse import parse_decimal_text
from hexflow.sources.text import LoadedText, read_delimited

# Main layout: id;cid;wind;nb;direction;hour, wind as exported text.
MAIN_EDGE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("cid", T.LongType()),
        T.StructField("wind", T.StringType()),
        T.StructField("nb", T.LongType()),
        T.StructField("direction", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
    ]
)

# Compact layout: cid;direction;wind;hour;nb with numeric wind.
COMPACT_EDGE_SCHEMA = T.StructType(
    [
        T.StructField("cid", T.LongType()),
        T.StructField("direction", T.IntegerType()),
        T.StructField("wind", T.DoubleType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("nb", T.LongType()),
    ]
)

COMMON_EDGE_COLUMNS = ["cid", "nb", "direction", "hour", "wind"]


def read_edges_text(spark: SparkSession, path: str) -> LoadedText:
    """Main-layout edge files (``id;cid;wind;nb;direction;hour``) and the lines that are none."""
    return read_delimited(spark, path, MAIN_EDGE_SCHEMA, ";")


def read_edges_compact_text(spark: SparkSession, path: str) -> LoadedText:
    """Compact-layout edge files in the common column order, and the lines that are none."""
    loaded = read_delimited(spark, path, COMPACT_EDGE_SCHEMA, ";")
    return LoadedText(compact_to_common(loaded.table), loaded.quarantine)


def compact_to_common(edges: DataFrame) -> DataFrame:
    """Reorder compact-layout columns to ``cid, nb, direction, hour, wind``."""
    return edges.select(*COMMON_EDGE_COLUMNS)


def coerce_wind(raw: DataFrame) -> DataFrame:
    """Every raw row with its wind text and the parsed value (null if unparsable)."""
    return raw.select("id", F.col("wind").alias("wind_text"), parse_decimal_text(F.col("wind")).alias("wind_value"))


def counted_edges(raw: DataFrame) -> DataFrame:
    """:func:`clean_edges` with ``raw_rows`` and ``unparsed_wind``: each edge's raw rows, and those whose wind text is no number."""
    unparsed = F.col("wind").isNotNull() & parse_decimal_text(F.col("wind")).isNull()
    return _first_edges(raw, F.count(F.lit(1)).alias("raw_rows"), F.count(F.when(unparsed, 1)).alias("unparsed_wind"))


def clean_edges(raw: DataFrame) -> DataFrame:
    """One edge per ``(cid, nb, hour)``: the row with the smallest ``id``.

    Exact repeats collapse on the way.  Wind text is parsed; unparsable text
    becomes null and the edge stays.  Edges keep ends that are not cells.
    One partial aggregation, so repeated keys are combined map-side.
    """
    return _first_edges(raw)


def _first_edges(raw: DataFrame, *counts: Column) -> DataFrame:
    grouped = raw.groupBy("cid", "nb", "hour")
    first = grouped.agg(F.min(F.struct("id", "direction", "wind")).alias("r"), *counts)
    return first.select(
        F.col("r.id").alias("id"),
        "cid",
        "nb",
        F.col("r.direction").alias("direction"),
        "hour",
        parse_decimal_text(F.col("r.wind")).alias("wind"),
        *first.columns[4:],
    )


def wind_parse_report(counted: DataFrame) -> DataFrame:
    """Per hour of :func:`counted_edges`: raw rows, and wind values present but not parsable."""
    return counted.groupBy("hour").agg(F.sum("raw_rows").alias("raw_rows"), F.sum("unparsed_wind").alias("unparsed_wind"))


def write_edges(edges: DataFrame, path: str) -> None:
    """Write edges partitioned by ``hour``, files range-partitioned by ``cid``.

    Readers of one slice prune the other hours' folders, and the sorted
    ``cid`` ranges let lookups by source cell skip files.
    """
    (
        edges.repartitionByRange("hour", "cid")
        .sortWithinPartitions("hour", "cid")
        .write.mode("overwrite")
        .partitionBy("hour")
        .parquet(path)
    )


def edges_at_hour(edges: DataFrame, hour: int) -> DataFrame:
    """Keep one hourly slice (pruned to one folder when the table is partitioned)."""
    return edges.where(F.col("hour") == F.lit(hour))


def edges_of_cell(edges: DataFrame, dggid, hour: int) -> DataFrame:
    """Outgoing edges of one cell at one hour.  ``dggid`` may be a scalar Column."""
    key = dggid if hasattr(dggid, "alias") else F.lit(dggid)
    return edges.where((F.col("hour") == F.lit(hour)) & (F.col("cid") == key))
