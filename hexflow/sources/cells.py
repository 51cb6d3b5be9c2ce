"""The cell table: reading the lookup export, validating and cleaning it.

A raw export has one row per cell, ``wkt, dggid, i, j, bearing, alpha, dem,
luse``, but may repeat rows, export one id twice with different values, and
carry nodata or unknown codes.  The clean table has one row per id.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hexflow.functions.weights import LAND_COVER_CODES
from hexflow.sources.text import LoadedText, read_delimited

RAW_CELL_SCHEMA = T.StructType(
    [
        T.StructField("wkt", T.StringType()),
        T.StructField("dggid", T.LongType()),
        T.StructField("i", T.LongType()),
        T.StructField("j", T.LongType()),
        T.StructField("bearing", T.DoubleType()),
        T.StructField("alpha", T.DoubleType()),
        T.StructField("dem", T.DoubleType()),
        T.StructField("luse", T.IntegerType()),
    ]
)

CLEAN_CELL_COLUMNS = ["dggid", "wkt", "i", "j", "dem", "luse"]

# Elevations below this are nodata markers (-9999, -32768).
DEM_NODATA_BELOW = -1000.0


class CleanCells(NamedTuple):
    table: DataFrame
    quarantine: DataFrame


def read_cells_text(spark: SparkSession, path: str) -> LoadedText:
    """Cell lookup files (``wkt|dggid|i|j|bearing|alpha|dem|luse``) and the lines that are none."""
    return read_delimited(spark, path, RAW_CELL_SCHEMA, "|")


def distinct_rows(raw: DataFrame) -> DataFrame:
    """Collapse exactly repeated rows; rows differing in any column all stay."""
    return raw.dropDuplicates()


def clean_dem(dem):
    return F.when(dem >= F.lit(DEM_NODATA_BELOW), dem)


def clean_luse(luse):
    return F.when(luse.isin(list(LAND_COVER_CODES)), luse).cast("int")


def clean_cells(raw: DataFrame) -> CleanCells:
    """One row per ``dggid``; ids exported with differing rows are quarantined.

    A single aggregation per id takes the smallest and largest full row: when
    they are equal every copy was an exact repeat, otherwise the id conflicts.
    Both are partial aggregates, so a hot id never gathers its rows in one
    task.  Nodata elevations and unknown land-cover codes become null.
    """
    others = [c for c in RAW_CELL_SCHEMA.fieldNames() if c != "dggid"]
    row = F.struct(*[F.col(c) for c in others])
    per_id = raw.groupBy("dggid").agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
    consistent = F.col("lo").eqNullSafe(F.col("hi"))
    table = per_id.where(consistent).select(
        "dggid",
        F.col("lo.wkt").alias("wkt"),
        F.col("lo.i").alias("i"),
        F.col("lo.j").alias("j"),
        clean_dem(F.col("lo.dem")).alias("dem"),
        clean_luse(F.col("lo.luse")).alias("luse"),
    )
    conflicting = per_id.where(~consistent).select("dggid")
    quarantine = raw.join(conflicting, "dggid", "left_semi").withColumn(
        "reason", F.lit("dggid exported with differing rows")
    )
    return CleanCells(table, quarantine)


def write_clean_cells(result: CleanCells, out_dir: str) -> DataFrame:
    """Write the clean table and the quarantine; return the clean table as stored.

    Files are range-partitioned by ``dggid`` so that their min/max statistics
    let id lookups skip most files.
    """
    spark = result.table.sparkSession
    (
        result.table.repartitionByRange("dggid")
        .sortWithinPartitions("dggid")
        .write.mode("overwrite")
        .parquet(f"{out_dir}/cells")
    )
    result.quarantine.write.mode("overwrite").parquet(f"{out_dir}/cells_quarantine")
    return spark.read.parquet(f"{out_dir}/cells")
