"""Incremental ingestion of satellite detection downloads with Structured Streaming.

Downloads land as files in a folder.  A streaming query reads them and hands
each micro-batch to :class:`DetectionSink`, which

1. validates the batch, quarantines bad rows and upserts the batch's
   per-detection summaries into a :class:`~hexflow.sources.detections.DetectionStore`
   (one folder per batch id, so a replayed batch overwrites itself);
2. recomputes the daily per-cell reports only for the acquisition months the
   batch touched, replacing those month partitions.

The first detection per cell is read off the daily reports: all rows of a
detection lie in one month, so a cell's days need no other look at the store.

Every step is idempotent and derived from the store, so a restart from the
streaming checkpoint -- which may replay the last batch -- neither loses nor
double-counts anything, and late or superseding rows (a standard row
replacing a near-real-time one months later) are applied exactly.  No
watermark drops late data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hexflow.session import path_exists
from hexflow.sources.detections import DetectionStore, summarize_detections

# Per cell and day: all detections, and apart from them the vegetation fires (type 0).
CELL_DAYS_SCHEMA = (
    "dggid BIGINT, acq_date DATE, n_detections BIGINT, max_frp DOUBLE, first_acq_ts TIMESTAMP, first_seen_at TIMESTAMP, "
    "n_fires BIGINT, acq_month DATE"
)


def read_detection_stream(spark: SparkSession, downloads_dir: str, schema: T.StructType,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over Parquet download files, oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(downloads_dir)


class DetectionSink:
    """``foreachBatch`` handler maintaining the detection table and its cell reports."""

    def __init__(self, spark: SparkSession, out_dir: str, cells: DataFrame):
        self.spark = spark
        self.out_dir = out_dir.rstrip("/")
        self.store = DetectionStore(spark, f"{self.out_dir}/detections", cells=cells)

    @property
    def cell_days_path(self) -> str:
        return f"{self.out_dir}/cell_days"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.store.upsert(batch, batch_id)
        logged = self._stored_in_months_of(batch_id)
        placed = summarize_detections(logged.drop("batch_id", "acq_month", "month")).where(F.col("dggid").isNotNull())
        fire = F.col("type") == 0
        days = placed.groupBy("dggid", "acq_date").agg(
            F.count(F.lit(1)).alias("n_detections"),
            F.max("frp").alias("max_frp"),
            F.min(F.when(fire, F.col("acq_ts"))).alias("first_acq_ts"),
            F.min(F.when(fire, F.col("first_ingested_at"))).alias("first_seen_at"),
            F.count_if(fire).alias("n_fires"),
        )
        (
            days.withColumn("acq_month", F.trunc("acq_date", "month"))
            .hint("rebalance", "acq_month")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("acq_month")
            .parquet(self.cell_days_path)
        )

    def _stored_in_months_of(self, batch_id: int) -> DataFrame:
        """Every batch's stored rows of the months the batch touched; of all months before the first report."""
        changed = self.store.logged()
        if path_exists(self.spark, self.cell_days_path):  # otherwise every stored month is new
            changed = changed.where(F.col("batch_id") == batch_id)
        # However many detections a batch has, its months are few: broadcast, they
        # pick the rows where the store is read, which is neither shuffled nor read in full.
        month = F.coalesce("acq_month", F.lit("0001-01-01").cast("date")).alias("month")
        months = F.broadcast(changed.select(month).distinct())
        return self.store.logged().select("*", month).join(months, "month", "left_semi")

    def detections(self) -> DataFrame:
        return self.store.table()

    def _cell_days(self) -> DataFrame:
        if not path_exists(self.spark, self.cell_days_path):
            return self.spark.createDataFrame([], CELL_DAYS_SCHEMA)
        return self.spark.read.schema(CELL_DAYS_SCHEMA).parquet(self.cell_days_path)

    def daily_per_cell(self) -> DataFrame:
        dated = self._cell_days().where(F.col("acq_date").isNotNull())
        return dated.select("dggid", "acq_date", "n_detections", "max_frp")

    def first_per_cell(self) -> DataFrame:
        return self._cell_days().where(F.col("n_fires") > 0).groupBy("dggid").agg(
            F.min("first_acq_ts").alias("first_acq_ts"),
            F.min("first_seen_at").alias("first_seen_at"),
            F.sum("n_fires").alias("n_detections"),
        )


def start_detection_stream(stream: DataFrame, sink: DetectionSink, checkpoint_dir: str,
                           available_now: bool = True) -> StreamingQuery:
    """Start the query; with ``available_now`` it processes what has arrived and stops."""
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
