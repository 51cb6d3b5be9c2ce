"""Histories of spread runs kept as changes: a row only where a cell's state is another than before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hexflow.functions.state import TERMINAL_STATE


def history_changes(history: DataFrame) -> DataFrame:
    """``(run_id, dggid, step, state)`` of the snapshots at which a cell appears or has a new state."""
    before = F.lag("state").over(Window.partitionBy("run_id", "dggid").orderBy("step"))
    rows = history.select("run_id", "dggid", "step", "state", before.alias("before"))
    return rows.where(~F.col("state").eqNullSafe(F.col("before"))).drop("before")


def history_from_changes(changes: DataFrame, labels: DataFrame) -> DataFrame:
    """The snapshots ``(run_id, step, dggid, state)`` again, for labels ``(run_id, step)``.

    A cell's changes are few, so each is repeated for the labels until the next one.
    """
    until = F.lead("step").over(Window.partitionBy("run_id", "dggid").orderBy("step"))
    spans = changes.select("run_id", "dggid", "state", F.col("step").alias("since"), until.alias("until"))
    held = (F.col("step") >= F.col("since")) & (F.col("until").isNull() | (F.col("step") < F.col("until")))
    return spans.join(F.broadcast(labels), "run_id").where(held).select("run_id", "step", "dggid", "state")


def first_labels(changes: DataFrame) -> DataFrame:
    """Per run and cell the first snapshot with the cell, with it reached, and with it terminal."""

    def first(condition) -> F.Column:
        return F.min(F.when(condition, F.col("step"))).cast("int")

    return changes.groupBy("run_id", "dggid").agg(
        F.min("step").cast("int").alias("first_label"), first(F.col("state") > 0).alias("reached_label"),
        first(F.col("state") == TERMINAL_STATE).alias("terminal_label"))
