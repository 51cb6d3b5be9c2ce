"""Edge triplets and the per-target aggregations of one spread transition.

A triplet is an edge with the state and static attributes of its source
(``src_*``) and target (``dst_*``) attached.  The aggregations group by the
target ``nb``; Spark computes them with partial (map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexflow.functions.state import is_burning


def edge_attributes(cells: DataFrame, edges: DataFrame, edge_columns=("cid", "nb", "direction", "hour", "wind")) -> DataFrame:
    """Edges whose two ends are cells, with ``src_dem/luse`` and ``dst_dem/luse``.

    This is the static part of a triplet; it does not change while a spread
    process runs, so it is computed once and reused by every transition.
    """
    cols = [c for c in edge_columns if c in edges.columns]
    src = cells.select(F.col("dggid").alias("cid"), F.col("dem").alias("src_dem"), F.col("luse").alias("src_luse"))
    dst = cells.select(F.col("dggid").alias("nb"), F.col("dem").alias("dst_dem"), F.col("luse").alias("dst_luse"))
    return edges.select(*cols).join(src, "cid").join(dst, "nb").select(*cols, "src_dem", "src_luse", "dst_dem", "dst_luse")


def edge_triplets(state: DataFrame, cells: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges with both ends in the working set, with both ends' state and attributes.

    Edges missing either end drop out.
    """
    attrs = cells.join(state.select("dggid", "state"), "dggid")
    src = attrs.select(
        F.col("dggid").alias("cid"), F.col("state").alias("src_state"),
        F.col("dem").alias("src_dem"), F.col("luse").alias("src_luse"),
    )
    dst = attrs.select(
        F.col("dggid").alias("nb"), F.col("state").alias("dst_state"),
        F.col("dem").alias("dst_dem"), F.col("luse").alias("dst_luse"),
    )
    return edges.select("cid", "nb", "direction", "wind").join(src, "cid").join(dst, "nb").select(
        "cid", "nb", "direction", "wind",
        "src_state", "src_dem", "src_luse", "dst_state", "dst_dem", "dst_luse",
    )


def edge_contribution(kernel: Column) -> Column:
    """``stw``: the kernel value when the source is burning, else 0; null counts 0."""
    return F.when(is_burning(F.col("src_state")), F.coalesce(kernel, F.lit(0.0))).otherwise(F.lit(0.0))


def neighbour_exposure(triplets: DataFrame, kernel: Column) -> DataFrame:
    """Per target: ``sumr1``, the summed contributions if the target is unreached."""
    w = edge_contribution(kernel)
    return triplets.groupBy(F.col("nb").alias("dggid")).agg(
        F.sum(F.when(F.col("dst_state") == 0, w).otherwise(F.lit(0.0))).alias("sumr1")
    )


def neighbour_state_sum(triplets: DataFrame) -> DataFrame:
    """Per target: ``nburn``, the sum of its sources' state codes (not a count)."""
    return triplets.groupBy(F.col("nb").alias("dggid")).agg(F.sum("src_state").cast("long").alias("nburn"))


def max_contribution(triplets: DataFrame, kernel: Column) -> Column:
    """``M``, the largest contribution over every triplet, as a scalar subquery."""
    return triplets.select(F.max(edge_contribution(kernel))).scalar()


def normalise_by_max(exposure: DataFrame, largest: Column) -> DataFrame:
    """``exposure = sumr1 / M`` (0 when ``M`` is 0 or missing).

    ``largest`` is a scalar (a subquery evaluated once), so no join is needed.
    """
    m = F.coalesce(largest, F.lit(0.0))
    return exposure.select(
        "dggid",
        F.when(m > 0, F.col("sumr1") / m).otherwise(F.lit(0.0)).alias("exposure"),
    )


def edges_with_target_totals(triplets: DataFrame, kernel: Column) -> DataFrame:
    """Every triplet with its ``w`` and its target's ``sumr1`` and ``nburn`` totals.

    The totals are a partial aggregation by target joined back on the
    target, rather than a window, so a target with a very large in-degree is
    summed map-side and its join partition can be split by adaptive
    execution instead of being buffered whole in one task.
    """
    with_w = triplets.withColumn("w", edge_contribution(kernel))
    totals = with_w.groupBy("nb").agg(
        F.sum(F.when(F.col("dst_state") == 0, F.col("w")).otherwise(F.lit(0.0))).alias("sumr1"),
        F.sum("src_state").cast("long").alias("nburn"),
    )
    return with_w.select("cid", "nb", "w").join(totals, "nb").select("cid", "nb", "w", "sumr1", "nburn")
