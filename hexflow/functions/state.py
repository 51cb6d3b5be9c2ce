"""The cell state machine of the spread process.

States: 0 not reached, 1 just reached, 2 and 3 burning and ageing, 4
terminal.  A terminal cell keeps transmitting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TERMINAL_STATE = 4

# Exposure is compared at 9 decimals so that sums taken in any order, such as
# 0.2 + 0.2 + 0.2 against a threshold of 0.6, ignite the same cells.
THRESHOLD_DECIMALS = 9


def is_burning(state: Column) -> Column:
    """States 1 to 4 transmit to neighbours."""
    return state.between(1, TERMINAL_STATE)


def advance_state(state: Column, nburn: Column, sumr: Column, threshold: Column | float) -> Column:
    """Next state: 0 ignites when ``nburn > 0`` and exposure reaches the threshold.

    States 1 to 3 age by one; 4 and any code above it stay.  ``sumr`` equal to the threshold
    ignites.
    """
    thr = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    ignites = (nburn > 0) & (F.round(sumr, THRESHOLD_DECIMALS) >= thr)
    return (
        F.when(state == 0, F.when(ignites, F.lit(1)).otherwise(F.lit(0)))
        .when(state < TERMINAL_STATE, state + 1)
        .otherwise(state)
        .cast("int")
    )


def accumulate_exposure(sumr: Column, exposure: Column, m: float = 1.0) -> Column:
    """``sumr + m * exposure``; a missing exposure adds nothing.  No decay."""
    return sumr + F.lit(float(m)) * F.coalesce(exposure, F.lit(0.0))
