"""Edge kernels: the weight a burning source passes along an edge.

Kernels are column expressions over the columns of an edge triplet --
``src_dem``, ``dst_dem``, ``src_luse``, ``dst_luse`` and ``wind`` -- so
Catalyst evaluates them inside generated code.  A kernel is only applied on
edges whose source is burning; a null value counts as 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hexflow.functions.weights import fuel_weight, slope_weight, wind_weight

PRESETS = ("terrain", "wind", "land_cover", "combined")


def terrain_kernel() -> Column:
    """Slope weight times the source's fuel (urban cells pass nothing on)."""
    return slope_weight(F.col("src_dem"), F.col("dst_dem")) * fuel_weight(F.col("src_luse"), "terrain")


def wind_kernel(coef: Column | float) -> Column:
    """``exp(coef * wind)`` along the edge."""
    return wind_weight(F.col("wind"), coef)


def land_cover_kernel(first_step: bool | Column) -> Column:
    """Fuel of the target on the first transition, of the source afterwards."""
    target = fuel_weight(F.col("dst_luse"), "land_cover")
    source = fuel_weight(F.col("src_luse"), "land_cover")
    if isinstance(first_step, Column):
        return F.when(first_step, target).otherwise(source)
    return target if first_step else source


def combined_kernel(coef: Column | float) -> Column:
    """Product of the terrain and wind kernels."""
    return terrain_kernel() * wind_kernel(coef)


def preset_kernel(preset: Column, coef: Column, first_step: bool | Column) -> Column:
    """Kernel chosen per row by a preset name column, for batches of runs."""
    return (
        F.when(preset == "terrain", terrain_kernel())
        .when(preset == "wind", wind_kernel(coef))
        .when(preset == "land_cover", land_cover_kernel(first_step))
        .when(preset == "combined", combined_kernel(coef))
    )
