"""Fuel classes and edge weights of the spread process."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Land-cover codes of the cell export: 1 needleleaf forest, 2 taiga needleleaf,
# 3 broadleaf evergreen, 4 and 5 deciduous, 6 mixed forest, 8 shrubland,
# 10 grassland, 14 wetland, 17 urban, 18 water.
LAND_COVER_CODES = (1, 2, 3, 4, 5, 6, 8, 10, 14, 17, 18)

# Fuel weight presets: ordered (codes, weight) rules, first match wins, then a
# default for every other code, null included.
FUEL_PRESETS: dict[str, tuple[tuple[tuple[tuple[int, ...], float], ...], float]] = {
    # Urban land does not burn.
    "terrain": ((((17,), 0.0),), 1.0),
    # Urban and water do not burn; broadleaf, deciduous and mixed forest burn
    # at 0.75; needleleaf, grassland and wetland at 0.5.
    "wind": (
        (((17, 18), 0.0), ((3, 4, 5, 6), 0.75), ((1, 10, 14), 0.5)),
        1.0,
    ),
    # Deciduous and mixed forest carry little fuel.
    "land_cover": ((((5, 6), 0.2),), 1.0),
}


def reclassify(code: Column, rules: Sequence[tuple[Sequence[int], float]], default: float) -> Column:
    """Map a code column to a weight: the first rule whose codes match wins."""
    expr = None
    for codes, weight in rules:
        cond = code.isin(list(codes))
        expr = F.when(cond, F.lit(float(weight))) if expr is None else expr.when(cond, F.lit(float(weight)))
    if expr is None:
        return F.lit(float(default))
    return expr.otherwise(F.lit(float(default)))


def fuel_weight(luse: Column, preset: str) -> Column:
    """Fuel weight ``r0`` of a land-cover code under a named preset."""
    rules, default = FUEL_PRESETS[preset]
    return reclassify(luse, rules, default)


def slope_weight(src_dem: Column, dst_dem: Column, coef: float = 1.0) -> Column:
    """``coef * exp(atan(dst_dem - src_dem))``: favours uphill spread.

    The arctangent is in radians and there is no division by distance, so the
    weight lies strictly between ``exp(-pi/2)`` and ``exp(pi/2)``; an edge's
    weight times its reverse's is 1.  Null when either elevation is null.
    """
    return F.lit(float(coef)) * F.exp(F.atan(dst_dem - src_dem))


def wind_weight(wind: Column, coef: Column | float) -> Column:
    """``exp(coef * wind)``: a multiplicative weight; null wind gives null."""
    coef_col = coef if isinstance(coef, Column) else F.lit(float(coef))
    return F.exp(coef_col * wind)
