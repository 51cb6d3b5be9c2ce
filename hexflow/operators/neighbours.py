"""Set operators on cell ids through the edge table.

A working set is a state table ``(dggid, state, sumr, nburn)``; id sets are
one-column DataFrames of ``dggid``.  All operators stay distributed: id sets
are joined, never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATE_COLUMNS = ["dggid", "state", "sumr", "nburn"]


def init_state(ids: DataFrame, state: int = 0) -> DataFrame:
    """A fresh state table for ``ids``: given state, zero exposure and sum."""
    return ids.select(
        "dggid",
        F.lit(state).cast("int").alias("state"),
        F.lit(0.0).alias("sumr"),
        F.lit(0).cast("long").alias("nburn"),
    )


def active_cells(state: DataFrame) -> DataFrame:
    """Ids that are reached (state > 0) or already exposed (sumr > 0)."""
    return state.where((F.col("state") > 0) | (F.col("sumr") > 0)).select("dggid")


def neighbours_of(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """``(dggid, nb)`` for each id row and each of its outgoing edges; repeats kept."""
    return ids.join(edges.select("cid", "nb"), F.col("dggid") == F.col("cid")).select("dggid", "nb")


def restrict_cells(cells: DataFrame, ids: DataFrame) -> DataFrame:
    """Cell rows whose id is in ``ids`` (a semi join: once however often listed)."""
    return cells.join(ids.select("dggid"), "dggid", "left_semi")


def unseen_cells(ids: DataFrame, state: DataFrame) -> DataFrame:
    """Ids not yet in the working set (an anti join)."""
    return ids.select("dggid").join(state.select("dggid"), "dggid", "left_anti")


def closed_neighbourhood(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Ids together with all targets of their outgoing edges, each once."""
    targets = neighbours_of(ids, edges).select(F.col("nb").alias("dggid"))
    return ids.select("dggid").unionByName(targets).distinct()


def grow_working_set(state: DataFrame, cells: DataFrame, edges: DataFrame) -> DataFrame:
    """Add unseen cell neighbours of active cells to the working set, with zeros."""
    candidates = neighbours_of(active_cells(state), edges).select(F.col("nb").alias("dggid"))
    new_ids = unseen_cells(restrict_cells(cells.select("dggid"), candidates), state)
    return state.select(*STATE_COLUMNS).unionByName(init_state(new_ids))


def seed_by_ids(cells: DataFrame, ids: DataFrame) -> DataFrame:
    """A fresh state table over all cells with the listed ids reached (state 1).

    Ids that are not cells have no effect; an id listed twice counts once.
    """
    listed = ids.select("dggid").distinct().withColumn("listed", F.lit(True))
    return cells.select("dggid").join(listed, "dggid", "left").select(
        "dggid",
        F.when(F.col("listed"), 1).otherwise(0).cast("int").alias("state"),
        F.lit(0.0).alias("sumr"),
        F.lit(0).cast("long").alias("nburn"),
    )


def seed_by_points(cells: DataFrame, located_points: DataFrame) -> DataFrame:
    """State 1 for every cell holding at least one located point, with the count.

    ``located_points`` has a ``dggid`` per point (null when outside every
    cell).  Points are counted per cell first, so the join carries one row
    per cell rather than one per point.
    """
    counts = located_points.where(F.col("dggid").isNotNull()).groupBy("dggid").agg(F.count(F.lit(1)).alias("n_points"))
    return cells.select("dggid").join(counts, "dggid", "left").select(
        "dggid",
        F.when(F.col("n_points") > 0, 1).otherwise(0).cast("int").alias("state"),
        F.coalesce(F.col("n_points"), F.lit(0)).cast("long").alias("n_points"),
    )


def project_cells(cells: DataFrame, columns: dict[str, str] | list[str]) -> DataFrame:
    """Select cell columns, renaming with a ``{new: old}`` mapping (``{"dggid": "nb"}``)."""
    if isinstance(columns, dict):
        return cells.select(*[F.col(old).alias(new) for new, old in columns.items()])
    return cells.select(*columns)


def attach_geometry(state: DataFrame, cells: DataFrame, columns=("i", "j", "wkt")) -> DataFrame:
    """Every state row with the lattice position and polygon of its cell (null if unknown).

    Geometry is joined last, after all aggregation, so the wide text column
    never travels through a shuffle of the spread process.
    """
    return state.join(cells.select("dggid", *columns), "dggid", "left")


def append_snapshot(history: DataFrame | None, state: DataFrame, step: int) -> DataFrame:
    """Label a working set with ``step`` and stack it under ``history`` (matched by name)."""
    labelled = state.select(F.lit(step).cast("int").alias("step"), *state.columns)
    return labelled if history is None else history.unionByName(labelled)


def rescale_step(history: DataFrame, every: int = 10) -> DataFrame:
    """History with ``ordinal = step / every``, the snapshot number used for plotting."""
    return history.withColumn("ordinal", (F.col("step") / F.lit(every)).cast("int"))
