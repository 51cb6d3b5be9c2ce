"""One transition of many spread runs, touching only the cells where something happens.

A cell's neighbours need its news five times at most: when it is first exposed, and
at each of the states 1 to 4.  With state 1 it sends every edge's weight, which
counts in all later transitions too, and with each state it adds 1 to the sum of
states around its neighbours.  So a working set keeps for each cell what it has
received, and a transition reads only the edges of *fresh* cells, those with news.

A terminal cell whose neighbours are all terminal can't change any more.  It is
*settled*, and later transitions leave it out.  The largest edge weight of a run is
carried along, since its edge may lie between settled cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexflow.functions.state import TERMINAL_STATE, accumulate_exposure, advance_state

FRONT_SCHEMA = (
    "run_id BIGINT, dggid BIGINT, state INT, sumr DOUBLE, nburn BIGINT, "
    "received DOUBLE, n_in BIGINT, largest DOUBLE, fresh BOOLEAN, settled BOOLEAN"
)


def starting_front(seeds: DataFrame) -> DataFrame:
    """The working sets of rows ``(run_id, dggid)``: reached cells that nobody has heard of."""
    start = {"state": "1", "sumr": "0", "nburn": "0", "received": "0", "n_in": "null", "largest": "null",
             "fresh": "true", "settled": "false"}
    fields = [f.split() for f in FRONT_SCHEMA.split(", ")]
    return seeds.select(*[F.expr(f"CAST({start.get(name, name)} AS {kind})").alias(name) for name, kind in fields])


def front_totals(front: DataFrame, edges: DataFrame, kernel: Column, run_columns: dict[str, Column],
                 resend: bool = False, many_fresh: bool = False) -> DataFrame:
    """Per working-set cell and new target: its old values and what it has received by now.

    ``edges`` carry ``hour, cid, nb, n_in`` and what the kernel reads; ``n_in`` is
    the number of edges into ``nb``.  ``run_columns`` gives each run's ``hour`` and
    parameters as expressions of ``run_id``.  With ``resend`` all weights
    received so far are replaced: the kernel has changed, and every burning
    cell must be fresh.  With ``many_fresh`` the fresh cells go to the buckets of
    the edges and never as a whole through the driver.
    """
    news = front.where("fresh").select("run_id", F.col("dggid").alias("cid"), F.col("state").alias("src_state"))
    news = news.select("*", *[expr.alias(name) for name, expr in run_columns.items()])
    if many_fresh:
        news = news.hint("shuffle_hash")
    sends = (F.col("src_state") > 0) if resend else (F.col("src_state") == 1)
    weight = F.when(sends, F.coalesce(kernel, F.lit(0.0)))
    # The hour is a range and no key of the join, which then needs edges in buckets by cid only.
    sent = news.join(edges.withColumnRenamed("hour", "edge_hour"), "cid").where(F.col("edge_hour").between(F.col("hour"), F.col("hour"))).select(
        "run_id", F.col("nb").alias("dggid"), F.lit(None).cast("int").alias("state"), F.lit(None).cast("double").alias("sumr"),
        (F.col("src_state") > 0).cast("long").alias("nburn"), weight.alias("received"), "n_in", weight.alias("weight"),
    )
    held = front.select(
        "run_id", "dggid", "state", "sumr", "nburn", (F.lit(0.0) if resend else F.col("received")).alias("received"), "n_in",
        F.lit(None).cast("double").alias("weight"),
    )
    return held.unionByName(sent).groupBy("run_id", "dggid").agg(
        F.max("state").alias("state"), F.max("sumr").alias("sumr"), F.sum("nburn").alias("nburn"),
        F.coalesce(F.sum("received"), F.lit(0.0)).alias("received"), F.max("n_in").alias("n_in"), F.max("weight").alias("weight"),
    )


def front_summaries(totals: DataFrame) -> dict[int, tuple]:
    """``run_id -> (largest new edge weight, lo, hi, n, n_rows)``, one aggregated row per run.

    ``lo`` and ``hi`` bound the ids of the cells that can be fresh after the
    transition, so the next one needs only the edges of that range; ``n`` is their number,
    and ``n_rows`` that of all rows.
    """
    changing = F.coalesce("state", F.lit(0)).between(1, TERMINAL_STATE - 1) | (
        (F.coalesce("state", F.lit(0)) == 0) & ((F.col("nburn") > 0) | (F.col("received") > 0)))
    rows = totals.groupBy("run_id").agg(
        F.max("weight"), F.min(F.when(changing, F.col("dggid"))), F.max(F.when(changing, F.col("dggid"))),
        F.count_if(changing), F.count(F.lit(1)))
    return {r[0]: tuple(r[1:]) for r in rows.collect()}


def stored_summaries(front: DataFrame) -> dict[int, tuple]:
    """``run_id -> (largest edge weight so far, lo, hi, n, n_rows)`` of stored working sets, to go on from them."""
    own = F.when(F.col("fresh"), F.col("dggid"))
    rows = front.groupBy("run_id").agg(F.max("largest"), F.min(own), F.max(own), F.count(own), F.count(F.lit(1)))
    return {r[0]: tuple(r[1:]) for r in rows.collect()}


def advance_front(totals: DataFrame, largest: Column, threshold: Column, m: float = 1.0) -> DataFrame:
    """The next working sets (:data:`FRONT_SCHEMA`) from :func:`front_totals` and each run's largest weight."""
    old_state, old_sumr = F.coalesce("state", F.lit(0)), F.coalesce("sumr", F.lit(0.0))
    exposure = F.when((old_state == 0) & (largest > 0), F.col("received") / largest)
    after = totals.select(
        "run_id", "dggid", old_state.alias("old_state"), old_sumr.alias("old_sumr"), accumulate_exposure(old_sumr, exposure, m).alias("sumr"),
        F.col("nburn").cast("long").alias("nburn"), "received", "n_in",
    ).withColumn("state", advance_state(F.col("old_state"), F.col("nburn"), F.col("sumr"), threshold))
    first_exposed = (F.col("old_state") == 0) & (F.col("old_sumr") == 0) & (F.col("sumr") > 0)
    fresh = (F.col("state") != F.col("old_state")) | first_exposed
    surrounded = F.coalesce(F.col("nburn") == TERMINAL_STATE * F.col("n_in"), F.lit(False))
    return after.select(
        "run_id", "dggid", "state", "sumr", "nburn", "received", "n_in", largest.cast("double").alias("largest"), fresh.alias("fresh"),
        ((F.col("old_state") == TERMINAL_STATE) & surrounded).alias("settled"),
    )
