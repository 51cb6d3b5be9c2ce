"""Inputs that the usual tables don't hold: final newlines, blanks around text, batches without a valid row."""

import datetime as dt
import os

from pyspark.sql import functions as F

from hexflow.functions.parse import acq_time_hhmm, parse_decimal_text
from hexflow.functions.state import advance_state
from hexflow.operators.graph import connected_components
from hexflow.plans.inputs import Inputs
from hexflow.session import new_work_dir
from hexflow.sources.detections import DETECTION_COLUMNS, DetectionStore
from hexflow.sources.text import read_pipe_text, write_pipe_text
from hexflow.streaming.detections import DetectionSink


def test_text_ending_in_a_newline_is_no_number(spark):
    df = spark.createDataFrame([("1.5", "0905"), ("1.5\n", "0905\n")], "a string, b string")
    got = df.select(parse_decimal_text(F.col("a")), acq_time_hhmm(F.col("b"))).collect()
    assert [tuple(r) for r in got] == [(1.5, "0905"), (None, None)]


def test_states_from_terminal_on_stay(spark):
    df = spark.createDataFrame([(s,) for s in range(6)], "state int")
    got = df.select(advance_state(F.col("state"), F.lit(0), F.lit(0.0), 0.4)).collect()
    assert [r[0] for r in got] == [0, 2, 3, 4, 4, 5]


def test_written_text_keeps_blanks(spark):
    path = new_work_dir(spark, "blanks")
    write_pipe_text(spark.createDataFrame([(" x ",)], "a string"), path, ["a"])
    assert read_pipe_text(spark, path, ["a"]).first()[0] == " x "


def test_one_large_star_is_one_component(spark):
    nodes = spark.range(3000).toDF("dggid")
    edges = spark.range(1, 2900).select(F.col("id").alias("cid"), F.lit(0).cast("long").alias("nb"))
    labels = connected_components(nodes, edges)
    assert labels.where("component = 0").count() == 2900 and labels.count() == 3000


def test_detections_of_a_window_are_filtered_in_the_scan(spark, data_root):
    inputs = Inputs(spark, os.path.join(data_root, "sf0.001"))
    day = dt.date(2019, 7, 23)
    got = inputs.located_between(day, day)
    assert "GreaterThanOrEqual(acq_date" in got._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, got.collect())) == sorted(map(str, inputs.located.where(F.col("acq_date") == day).select(got.columns).collect()))


def test_store_without_valid_rows_and_reclassified_fires(spark, data_root):
    inputs = Inputs(spark, os.path.join(data_root, "sf0.001"))
    raw = inputs.raw("fire_detections")
    bad = raw.limit(3).withColumn("latitude", F.lit(95.0))
    store = DetectionStore(spark, new_work_dir(spark, "store"))
    store.upsert(bad, 0)
    assert store.table().columns == DETECTION_COLUMNS and store.table().isEmpty()
    assert store.quarantine().select("reason").distinct().collect()[0][0] == "latitude outside [-90, 90]"

    sink = DetectionSink(spark, new_work_dir(spark, "sink"), inputs.cells)
    sink(bad, 0)
    placed = inputs.located.where("dggid IS NOT NULL AND type = 0").select("latitude", "longitude").limit(1).collect()[0]
    one = raw.where((F.col("latitude") == placed.latitude) & (F.col("longitude") == placed.longitude)).limit(1).withColumn("type", F.lit(0))
    sink(one.withColumn("version", F.lit("6.1NRT")), 1)
    assert sink.first_per_cell().count() == 1
    sink(one.withColumn("version", F.lit("6.1")).withColumn("type", F.lit(2)), 2)
    assert sink.first_per_cell().count() == 0
