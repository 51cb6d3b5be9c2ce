"""One synchronous transition of the threshold spread process.

Given a working set ``W`` of ``(dggid, state, sumr, nburn)`` and edges whose
two ends are cells (with the static attributes a kernel reads), one
transition:

1. grows ``W`` by every cell that is the target of an edge from an active
   cell (state > 0 or sumr > 0), with zeros;
2. gives every edge from a burning source (state 1 to 4) its kernel value
   ``w`` (null counts 0);
3. per target sums the sources' states into ``nburn`` (inactive sources have
   state 0 and add nothing) and, when the target is
   unreached, adds ``m * sum(w) / M`` to ``sumr``, where ``M`` is the largest
   ``w`` of the whole transition (nothing when ``M`` is 0);
4. advances the state machine.

All values read are those from before the transition.  The plan is a join
of the active cells with the edges, then a single aggregation of the
working-set rows and the edge contributions keyed by target -- one shuffle
with map-side partial aggregation -- and a per-run maximum that is one row
per run (a few rows), broadcast back.  Edges from inactive sources contribute nothing and
are never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexflow.functions.state import accumulate_exposure, advance_state, is_burning

STATE_COLUMNS = ["dggid", "state", "sumr", "nburn"]

def per_run(values: dict, key: str = "run_id") -> Column:
    """A literal per-run value chosen by the run id (null for unknown runs).

    Run tables are parameter tables of a few rows, so their values are
    inlined into the plan instead of being joined to every row.
    """
    expr = None
    for run_id, value in sorted(values.items()):
        cond = F.col(key) == F.lit(run_id)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr if expr is not None else F.lit(None)


def target_totals(
    state: DataFrame,
    edges: DataFrame,
    kernel: Column,
    *,
    grow: bool = True,
    run_params: dict[str, Column] | None = None,
) -> DataFrame:
    """Per working-set cell and new target: old state and sums of one transition.

    Columns: the run key (with ``run_params``), ``dggid, member, state,
    sumr, nburn, wsum, wmax``.  See :func:`transition` for the arguments.
    """
    keys = ["run_id"] if run_params is not None else []
    active = state.where((F.col("state") > 0) | (F.col("sumr") > 0))
    src = active.select(*keys, F.col("dggid").alias("cid"), F.col("state").alias("src_state"))
    join_keys = ["cid"]
    if run_params is not None:
        src = src.select("*", *[expr.alias(name) for name, expr in run_params.items()])
        join_keys = ["hour", "cid"]
    rows = src.join(edges, join_keys)

    burning = is_burning(F.col("src_state"))
    contrib = rows.select(
        *keys,
        F.col("nb").alias("dggid"),
        F.lit(False).alias("member"),
        F.lit(None).cast("int").alias("state"),
        F.lit(None).cast("double").alias("sumr"),
        F.col("src_state").cast("long").alias("in_state"),
        F.when(burning, F.coalesce(kernel, F.lit(0.0))).otherwise(F.lit(0.0)).alias("w"),
    )
    members = state.select(
        *keys,
        "dggid",
        F.lit(True).alias("member"),
        "state",
        "sumr",
        F.lit(0).cast("long").alias("in_state"),
        F.lit(None).cast("double").alias("w"),
    )
    per_cell = members.unionByName(contrib).groupBy(*keys, "dggid").agg(
        F.max("member").alias("member"),
        F.max("state").alias("state"),
        F.max("sumr").alias("sumr"),
        F.sum("in_state").alias("nburn"),
        F.sum("w").alias("wsum"),
        F.max("w").alias("wmax"),
    )
    if not grow:
        per_cell = per_cell.where(F.col("member"))
    return per_cell


def apply_totals(per_cell: DataFrame, largest: Column, threshold: Column | float, *, m: float = 1.0,
                 keyed: bool = False) -> DataFrame:
    """The new working set from :func:`target_totals` and the largest weight ``M``.

    ``largest`` is a column (a literal, a per-run expression or a joined
    column); a missing or zero ``M`` adds no exposure.
    """
    keys = ["run_id"] if keyed else []
    old_state = F.coalesce(F.col("state"), F.lit(0))
    old_sumr = F.coalesce(F.col("sumr"), F.lit(0.0))
    big_m = F.coalesce(largest, F.lit(0.0))
    exposure = F.when((old_state == 0) & (big_m > 0), F.coalesce(F.col("wsum"), F.lit(0.0)) / big_m)
    new_sumr = accumulate_exposure(old_sumr, exposure, m)
    nburn = F.coalesce(F.col("nburn"), F.lit(0)).cast("long")
    return per_cell.select(
        *keys,
        "dggid",
        old_state.alias("old_state"),
        new_sumr.alias("sumr"),
        nburn.alias("nburn"),
    ).select(
        *keys,
        "dggid",
        advance_state(F.col("old_state"), F.col("nburn"), F.col("sumr"), threshold).alias("state"),
        "sumr",
        "nburn",
    )


def transition(
    state: DataFrame,
    edges: DataFrame,
    kernel: Column,
    threshold: Column | float,
    *,
    m: float = 1.0,
    grow: bool = True,
    run_params: dict[str, Column] | None = None,
) -> DataFrame:
    """Apply one transition to ``state`` and return the new working set.

    Without ``run_params``, ``state`` holds one working set and ``edges`` one
    time slice.  With ``run_params`` -- columns ``hour`` and any parameters
    the kernel reads (such as ``preset`` and ``wind_coef``), each an
    expression of ``run_id`` -- ``state`` holds several runs, edges carry
    ``hour``, each run reads the edges of its own hour, and ``M`` is taken
    per run.  ``threshold`` may then be an expression of ``run_id``.

    With ``grow=False`` the working set is not extended: contributions to
    targets outside it are dropped and do not count towards ``M``.

    The result is lazy, and ``M`` is a subquery (or a broadcast per-run
    table) over the same totals.  Runs of many transitions go through
    :mod:`hexflow.operators.front`, which reads only the edges at the front.
    """
    per_cell = target_totals(state, edges, kernel, grow=grow, run_params=run_params)
    if run_params is not None:
        largest = per_cell.groupBy("run_id").agg(F.max("wmax").alias("M"))
        joined = per_cell.join(F.broadcast(largest), "run_id", "left")
        return apply_totals(joined, F.col("M"), threshold, m=m, keyed=True)
    return apply_totals(per_cell, per_cell.select(F.max("wmax")).scalar(), threshold, m=m)
