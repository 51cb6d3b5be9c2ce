"""Satellite fire detections: validation, quarantine and upserts.

A detection is identified by ``(latitude, longitude, acq_ts, satellite)``.
Providers deliver it first as a near-real-time row (version ``6.1NRT``) and
often again months later as a standard row (``6.1``) that supersedes it;
downloads overlap, so the same row can arrive several times.

The detection table is kept as a *summary* per detection: the winning row
plus the earliest arrival.  Summaries merge associatively, commutatively and
idempotently, so a batch may be loaded twice, late, or split anywhere and the
table comes out the same.
"""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hexflow.functions.parse import acq_time_hhmm, acquisition_timestamp
from hexflow.operators.spatial import CellBuckets, cell_buckets, place_points

DETECTION_KEY = ["latitude", "longitude", "acq_ts", "satellite"]

DETECTION_COLUMNS = [
    "latitude",
    "longitude",
    "acq_ts",
    "satellite",
    "acq_date",
    "brightness",
    "confidence",
    "frp",
    "version",
    "daynight",
    "type",
    "ingested_at",
]

# Columns of a stored summary row: the winner, the fields that order winners,
# and the earliest arrival over every valid row of the detection.
SUMMARY_COLUMNS = DETECTION_COLUMNS + ["source_file", "first_ingested_at", "n_rows"]

# Schema of the stored log; files are read with it, so a log without any valid row reads as empty.
LOG_SCHEMA = (
    "latitude DOUBLE, longitude DOUBLE, acq_ts TIMESTAMP, satellite STRING, acq_date DATE, brightness DOUBLE, "
    "confidence INT, frp DOUBLE, version STRING, daynight STRING, type INT, ingested_at TIMESTAMP, "
    "source_file STRING, first_ingested_at TIMESTAMP, n_rows BIGINT"
)

STANDARD_VERSION = "6.1"


class SplitDetections(NamedTuple):
    valid: DataFrame
    quarantine: DataFrame


def invalid_reason() -> Column:
    """Why a raw row is invalid, or null when it is valid."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return (
        F.when(~lat.between(-90.0, 90.0) | lat.isNull(), F.lit("latitude outside [-90, 90]"))
        .when(~lon.between(-180.0, 180.0) | lon.isNull(), F.lit("longitude outside [-180, 180]"))
        .when((lat == 0.0) & (lon == 0.0), F.lit("point at 0, 0"))
        .when(acq_time_hhmm(F.col("acq_time")).isNull(), F.lit("acq_time is not HHMM"))
    )


def split_detections(raw: DataFrame) -> SplitDetections:
    """Valid rows with ``acq_ts`` added, and invalid rows with a ``reason``."""
    tagged = raw.withColumn("reason", invalid_reason())
    valid = (
        tagged.where(F.col("reason").isNull())
        .drop("reason")
        .withColumn("acq_ts", acquisition_timestamp(F.col("acq_date"), acq_time_hhmm(F.col("acq_time"))))
    )
    quarantine = tagged.where(F.col("reason").isNotNull())
    return SplitDetections(valid, quarantine)


def _winner_order() -> Column:
    """Struct whose minimum is the winning row.

    Standard rows first, then the latest arrival, then the smallest source
    file; rows still tied prefer a known ``frp`` and ``confidence`` and then
    the smallest remaining values, so the choice never depends on order.
    """
    rank = F.when(F.col("version") == F.lit(STANDARD_VERSION), 0).otherwise(1)
    newest_first = -F.unix_micros(F.col("ingested_at"))
    rest = [c for c in DETECTION_COLUMNS if c not in DETECTION_KEY]
    return F.struct(
        rank.alias("rank"),
        newest_first.alias("newest_first"),
        F.col("source_file"),
        F.col("frp").isNull().alias("frp_unknown"),
        F.col("confidence").isNull().alias("confidence_unknown"),
        *[F.col(c) for c in rest],
    )


def summarize_detections(rows: DataFrame) -> DataFrame:
    """One summary row per detection from valid rows or earlier summaries.

    Plain valid rows count as summaries of themselves.  A single partial
    aggregation per key, so one detection's many copies combine map-side.
    """
    if "first_ingested_at" not in rows.columns:
        rows = rows.withColumn("first_ingested_at", F.col("ingested_at")).withColumn("n_rows", F.lit(1).cast("long"))
    rest = [c for c in DETECTION_COLUMNS if c not in DETECTION_KEY]
    # A cell id placed from the key's coordinates rides along when present.
    placed = ["dggid"] if "dggid" in rows.columns else []
    merged = rows.groupBy(*DETECTION_KEY).agg(
        F.min(_winner_order()).alias("w"),
        F.min("first_ingested_at").alias("first_ingested_at"),
        F.sum("n_rows").alias("n_rows"),
        *[F.min(c).alias(c) for c in placed],
    )
    return merged.select(
        *DETECTION_KEY,
        *[F.col(f"w.{c}").alias(c) for c in rest],
        F.col("w.source_file").alias("source_file"),
        "first_ingested_at",
        "n_rows",
        *placed,
    ).select(*SUMMARY_COLUMNS, *placed)


def detection_table(summary: DataFrame) -> DataFrame:
    """The detection table's public columns from summary rows."""
    return summary.select(*DETECTION_COLUMNS)


class DetectionStore:
    """A detection table stored as per-batch summaries under one folder.

    ``upsert`` writes a batch's summaries to ``log/batch_id=<n>``, partitioned
    by acquisition month so that readers of a period prune the rest, and its
    invalid rows to ``quarantine/batch_id=<n>``, overwriting only that
    batch's folder, so replaying a batch after a failure adds nothing twice.
    ``summaries`` merges every batch on read; because the merge is
    order-free, the table does not depend on batch boundaries or arrival
    order.
    """

    def __init__(self, spark: SparkSession, path: str, cells: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.cells = cells

    @cached_property
    def buckets(self) -> CellBuckets:
        """The cells' polygons, stored when the first batch needs them and kept for the rest."""
        return cell_buckets(self.cells)

    @property
    def log_path(self) -> str:
        return f"{self.path}/log"

    @property
    def quarantine_path(self) -> str:
        return f"{self.path}/quarantine"

    def upsert(self, raw_batch: DataFrame, batch_id: int) -> None:
        """Write one batch; with ``cells`` given, each detection is placed in its cell."""
        split = split_detections(raw_batch)
        (
            split.quarantine.write.mode("overwrite")
            .parquet(f"{self.quarantine_path}/batch_id={batch_id}")
        )
        summaries = summarize_detections(split.valid)
        if self.cells is not None:
            summaries = place_points(summaries, self.buckets, DETECTION_KEY)
        (
            summaries
            .withColumn("acq_month", F.trunc("acq_date", "month"))
            .hint("rebalance", "acq_month")  # few files a month
            .write.mode("overwrite")
            .partitionBy("acq_month")
            .parquet(f"{self.log_path}/batch_id={batch_id}")
        )

    def logged(self) -> DataFrame:
        """Every batch's summary rows, with ``batch_id`` and ``acq_month`` partition columns."""
        from hexflow.session import path_exists

        if not path_exists(self.spark, self.log_path):
            raise FileNotFoundError(f"no detections stored under {self.path}")
        placed = ", dggid BIGINT" if self.cells is not None else ""
        schema = f"{LOG_SCHEMA}{placed}, batch_id BIGINT, acq_month DATE"
        return self.spark.read.schema(schema).option("basePath", self.log_path).parquet(self.log_path)

    def summaries(self, months: list | None = None) -> DataFrame:
        """Merged summaries, optionally of some acquisition months only (partition-pruned)."""
        logged = self.logged()
        if months is not None:
            logged = logged.where(F.col("acq_month").isin(months))
        return summarize_detections(logged.drop("batch_id", "acq_month"))

    def table(self) -> DataFrame:
        return detection_table(self.summaries())

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(self.quarantine_path)
