"""What the detection archive tells about how fire spreads, to replace guessed weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexflow.operators.layers import build_edges
from hexflow.plans.inputs import CLEAN_CELLS_CTE, LOCATED_DETECTIONS_CTE, VALID_DETECTIONS_CTE, Inputs

# Days after a cell's first burn in which a neighbour's first burn counts as spread from it.
SPREAD_DAYS = 7


def spread_shares(edges: DataFrame, burns: DataFrame, cells: DataFrame, days: int = SPREAD_DAYS) -> DataFrame:
    """Per land cover of the source and slope: edges exposed to fire, edges it spread along, and their weight.

    ``burns`` has each burnt cell's ``first_burn``.  An edge is exposed if its source has burnt
    and its target not yet.  ``slope`` is 1 uphill, -1 downhill and 0 on the level.  A weight of
    2 means that fire spread twice as often as on all exposed edges together.
    """
    source = cells.join(burns, "dggid").select(F.col("dggid").alias("cid"), "luse", F.col("dem").alias("src_dem"), F.col("first_burn").alias("burnt"))
    target = cells.join(burns, "dggid", "left").select(F.col("dggid").alias("nb"), F.col("dem").alias("dst_dem"), F.col("first_burn").alias("reached"))
    after = F.datediff("reached", "burnt")
    exposed = edges.join(source, "cid").join(target, "nb").where(after.isNull() | (after > 0))
    groups = exposed.groupBy("luse", F.signum(F.col("dst_dem") - F.col("src_dem")).cast("int").alias("slope")).agg(
        F.count(F.lit(1)).alias("n_exposed"), F.count(F.when(after <= days, 1)).alias("n_spread"))
    share = F.col("n_spread") / F.col("n_exposed")
    overall = groups.select(F.try_divide(F.sum("n_spread"), F.sum("n_exposed"))).scalar()
    return groups.select("luse", "slope", "n_exposed", "n_spread", share.alias("share"), F.try_divide(share, overall).alias("weight"))


def observed_spread_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """How readily vegetation fires spread from each land cover, uphill and downhill."""
    inputs = Inputs(spark, data_dir)
    burns = inputs.located.where("type = 0 AND dggid IS NOT NULL").groupBy("dggid").agg(F.min("acq_date").alias("first_burn"))
    return spread_shares(build_edges(inputs.cells), burns, inputs.cells)


SPREAD_SHARES_SQL = f"""WITH {CLEAN_CELLS_CTE}, {VALID_DETECTIONS_CTE}, {LOCATED_DETECTIONS_CTE},
burns AS (SELECT dggid, min(acq_date) AS day FROM located WHERE type = 0 AND dggid IS NOT NULL GROUP BY dggid),
offsets(di, dj) AS (VALUES (1, 0), (1, -1), (0, -1), (-1, 0), (-1, 1), (0, 1)),
exposed AS (
    SELECT s.luse, CAST(sign(d.dem - s.dem) AS INTEGER) AS slope, coalesce(date_diff('day', b.day, r.day) BETWEEN 1 AND 7, false) AS spread
    FROM clean_cells s JOIN burns b USING (dggid) CROSS JOIN offsets o JOIN clean_cells d ON d.i = s.i + o.di AND d.j = s.j + o.dj
    LEFT JOIN burns r ON r.dggid = d.dggid WHERE r.day IS NULL OR r.day > b.day
)
SELECT luse, slope, count(*) AS n_exposed, count(*) FILTER (spread) AS n_spread, count(*) FILTER (spread) / count(*) AS share,
       count(*) FILTER (spread) / count(*) / (SELECT nullif(count(*) FILTER (spread), 0) / count(*) FROM exposed) AS weight
FROM exposed GROUP BY luse, slope"""
