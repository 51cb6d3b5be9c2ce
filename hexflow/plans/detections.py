"""Reports over satellite detections placed in cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hexflow.plans.inputs import CLEAN_CELLS_CTE, LOCATED_DETECTIONS_CTE, VALID_DETECTIONS_CTE, Inputs
from hexflow.sources.detections import DETECTION_KEY, STANDARD_VERSION, split_detections

# Size of the hot-spot list.
TOP_CELLS = 20

# A static land source (detection type 2) seen on at least this many days.
STATIC_MIN_DAYS = 10

# A detection is late when it first arrived more than this after acquisition.
LATE_AFTER_MICROS = 24 * 3600 * 1_000_000

# Confidence (0..100) from which a detection counts as high confidence.
HIGH_CONFIDENCE = 80

# Width of the elevation bands of the terrain report, metres.
ELEVATION_BAND_M = 250

# Relative standard deviation of the distinct-cell sketch.
DISTINCT_RSD = 0.01

# Accuracy of the quantile sketch: rank error at most 1 / accuracy of n.
QUANTILE_ACCURACY = 10_000


def _placed(inputs: Inputs) -> DataFrame:
    return inputs.located.where(F.col("dggid").isNotNull())


def top_detected_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty cells with the most detections, ties to the smaller id.

    Counting is a partial aggregation; ordering keeps only a top-k per
    partition before the final twenty are ranked.
    """
    counts = _placed(Inputs(spark, data_dir)).groupBy("dggid").agg(F.count(F.lit(1)).alias("n_detections"))
    top = counts.orderBy(F.col("n_detections").desc(), F.col("dggid").asc()).limit(TOP_CELLS)
    rank = F.row_number().over(Window.orderBy(F.col("n_detections").desc(), F.col("dggid").asc()))
    return top.select(rank.cast("int").alias("rank"), "dggid", "n_detections")


def static_source_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells with static-land-source detections on at least ten distinct days."""
    static = _placed(Inputs(spark, data_dir)).where(F.col("type") == 2)
    per_cell = static.groupBy("dggid").agg(
        F.count_distinct("acq_date").alias("n_days"), F.count(F.lit(1)).alias("n_detections")
    )
    return per_cell.where(F.col("n_days") >= STATIC_MIN_DAYS)


def late_detection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per acquisition month: detections, those first arriving over a day late, share."""
    summaries = Inputs(spark, data_dir).detection_summaries
    delay = F.unix_micros("first_ingested_at") - F.unix_micros("acq_ts")
    per_month = summaries.groupBy(F.trunc("acq_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_detections"),
        F.count(F.when(delay > LATE_AFTER_MICROS, 1)).alias("n_late"),
    )
    return per_month.withColumn("late_share", F.col("n_late") / F.col("n_detections"))


def fire_cells_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per acquisition day: cells with vegetation-fire detections, those seen for the first time, running total.

    ``n_cells`` counts the distinct cells detected that day, ``n_new_cells``
    those whose first vegetation-fire detection falls on that day, and
    ``n_cells_to_date`` every cell detected on or before it -- the growth
    of the detected fire footprint.  Repeated detections of a cell collapse
    in a partial aggregation on ``(dggid, acq_date)`` before any shuffle, so
    a cell or a day holding most detections is combined map-side; a cell's
    first day is then a window over its own days.  Only the running total
    runs in one partition, over one row per calendar day.
    """
    fires = _placed(Inputs(spark, data_dir)).where((F.col("type") == 0) & F.col("acq_date").isNotNull())
    cell_days = fires.select("dggid", "acq_date").distinct()
    first_day = F.min("acq_date").over(Window.partitionBy("dggid"))
    per_day = cell_days.withColumn("is_new", F.col("acq_date") == first_day).groupBy("acq_date").agg(
        F.count(F.lit(1)).alias("n_cells"), F.count(F.when(F.col("is_new"), 1)).alias("n_new_cells")
    )
    to_date = Window.orderBy("acq_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("n_cells_to_date", F.sum("n_new_cells").over(to_date))


def fire_power_by_land_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per land-cover class: vegetation-fire detections, cells detected, total, mean and largest fire power.

    Detections are first aggregated per cell (a partial aggregation, so a
    cell holding most detections is combined map-side); only those per-cell
    rows meet the cell table, one row per cell on each side.  Cells without a
    valid land-cover class form the null group.  ``mean_frp`` is taken over
    detections with a power value and is null when there are none.
    """
    inputs = Inputs(spark, data_dir)
    fires = _placed(inputs).where(F.col("type") == 0)
    per_cell = fires.groupBy("dggid").agg(
        F.count(F.lit(1)).alias("n"), F.count("frp").alias("n_frp"),
        F.sum("frp").alias("frp_sum"), F.max("frp").alias("frp_max"),
    )
    with_luse = per_cell.join(inputs.cells.select("dggid", "luse"), "dggid")
    return with_luse.groupBy("luse").agg(
        F.sum("n").alias("n_detections"),
        F.count(F.lit(1)).alias("n_cells"),
        F.sum("frp_sum").alias("total_frp"),
        F.try_divide(F.sum("frp_sum"), F.sum("n_frp")).alias("mean_frp"),
        F.max("frp_max").alias("max_frp"),
    )


def day_runs(cell_days: DataFrame) -> DataFrame:
    """Per cell, its detection days folded into runs of consecutive days.

    ``cell_days`` holds ``(dggid, acq_date)``; repeated pairs and null dates
    are dropped first.  Consecutive days of a cell share ``acq_date`` minus
    its rank among the cell's days (gaps and islands), so each run becomes
    one group.  The window is partitioned by cell over distinct days, so a
    cell holding most detections still brings at most one row per calendar
    day into its task.
    """
    days = cell_days.where(F.col("acq_date").isNotNull()).select("dggid", "acq_date").distinct()
    rank = F.row_number().over(Window.partitionBy("dggid").orderBy("acq_date"))
    islands = days.withColumn("island", F.date_sub("acq_date", rank))
    runs = islands.groupBy("dggid", "island").agg(
        F.min("acq_date").alias("run_start"), F.count(F.lit(1)).alias("run_days")
    )
    return runs.groupBy("dggid").agg(
        F.min("run_start").alias("first_day"),
        F.max(F.date_add("run_start", (F.col("run_days") - 1).cast("int"))).alias("last_day"),
        F.sum("run_days").alias("n_days"),
        F.count(F.lit(1)).alias("n_episodes"),
        F.max("run_days").alias("longest_run"),
    )


def fire_persistence_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell with vegetation-fire detections: first and last day, days detected, episodes, longest run.

    An episode is a run of consecutive detection days; ``longest_run`` is the
    length of the longest one in days.  Cells that burn for a long stretch
    (persistent fires) stand apart from cells flaring up on scattered days.
    Detections collapse to distinct ``(dggid, acq_date)`` pairs map-side
    before the cell shuffle.
    """
    fires = _placed(Inputs(spark, data_dir)).where(F.col("type") == 0)
    return day_runs(fires)


def fire_cells_by_elevation_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 250 m elevation band of the cell table: cells, cells with vegetation fires, their share, detections, power.

    ``band_m`` is the lower edge of the band; cells of unknown elevation
    form the null band.  Every clean cell counts, burnt or not, so the
    share compares how often terrain of each height burns -- the observed
    side of the spread model's uphill weighting.  Detections are first
    aggregated per cell (map-side), so the join meets one row per cell on
    each side; detections outside every clean cell do not count.
    """
    inputs = Inputs(spark, data_dir)
    fires = _placed(inputs).where(F.col("type") == 0)
    per_cell = fires.groupBy("dggid").agg(F.count(F.lit(1)).alias("n"), F.sum("frp").alias("frp_sum"))
    band = (F.floor(F.col("dem") / ELEVATION_BAND_M) * ELEVATION_BAND_M).alias("band_m")
    cells = inputs.cells.select("dggid", band)
    per_band = cells.join(per_cell, "dggid", "left").groupBy("band_m").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count("n").alias("n_fire_cells"),
        F.coalesce(F.sum("n"), F.lit(0).cast("long")).alias("n_detections"),
        F.sum("frp_sum").alias("total_frp"),
    )
    return per_band.withColumn("fire_cell_share", F.col("n_fire_cells") / F.col("n_cells"))


def detections_by_overpass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per satellite and day or night pass: vegetation-fire detections, mean power and confidence.

    The two satellites cross at different local times and night passes see
    cooler, smaller fires, so counts and fire power differ by overpass; the
    report shows by how much before detections of all passes are pooled.
    Means skip unknown values; ``high_confidence_share`` is over detections
    with a known confidence.  Counts over the clean detection table (standard
    rows superseding near-real-time ones); one partial aggregation, whose
    exchange carries a handful of rows.
    """
    fires = Inputs(spark, data_dir).detections.where(F.col("type") == 0)
    return fires.groupBy("satellite", "daynight").agg(
        F.count(F.lit(1)).alias("n_detections"),
        F.avg("frp").alias("mean_frp"),
        F.avg("confidence").alias("mean_confidence"),
        F.try_divide(
            F.count(F.when(F.col("confidence") >= HIGH_CONFIDENCE, 1)), F.count("confidence")
        ).alias("high_confidence_share"),
    )


def detection_revisions_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per acquisition month: how the standard product revised near-real-time detections.

    Every valid delivered row counts, not only the winning one: a detection
    is ``revised`` when it arrived both as a near-real-time row and as a
    standard row, ``nrt_only`` when the standard product has not (yet)
    delivered it, ``standard_only`` when it never came near real time.
    ``confirmed_share`` is the share of near-real-time detections that a
    standard row later confirmed.  The changes are means over revised
    detections of the standard value minus the near-real-time value, each
    side averaged over its copies (repeated downloads carry equal values);
    a detection without the value on either side does not count.

    One partial aggregation per detection key combines the repeated copies
    map-side; the second aggregation meets one row per detection and emits
    one row per month.
    """
    rows = split_detections(Inputs(spark, data_dir).raw("fire_detections")).valid
    standard = F.coalesce(F.col("version") == F.lit(STANDARD_VERSION), F.lit(False))

    def side(is_standard: bool, name: str) -> Column:
        picked = standard if is_standard else ~standard
        return F.avg(F.when(picked, F.col(name)))

    per_detection = rows.groupBy(*DETECTION_KEY).agg(
        F.min("acq_date").alias("acq_date"),
        F.max(~standard).alias("has_nrt"),
        F.max(standard).alias("has_standard"),
        side(False, "frp").alias("nrt_frp"),
        side(True, "frp").alias("standard_frp"),
        side(False, "confidence").alias("nrt_confidence"),
        side(True, "confidence").alias("standard_confidence"),
    )
    revised = F.col("has_nrt") & F.col("has_standard")
    per_month = per_detection.groupBy(F.trunc("acq_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_detections"),
        F.count(F.when(revised, 1)).alias("n_revised"),
        F.count(F.when(F.col("has_nrt") & ~F.col("has_standard"), 1)).alias("n_nrt_only"),
        F.count(F.when(~F.col("has_nrt") & F.col("has_standard"), 1)).alias("n_standard_only"),
        F.avg(F.when(revised, F.col("standard_frp") - F.col("nrt_frp"))).alias("mean_frp_change"),
        F.avg(F.when(revised, F.col("standard_confidence") - F.col("nrt_confidence"))).alias(
            "mean_confidence_change"
        ),
    )
    return per_month.withColumn(
        "confirmed_share",
        F.try_divide(F.col("n_revised"), F.col("n_revised") + F.col("n_nrt_only")),
    )


def approx_distinct_cells_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct cells with placed detections per day (HyperLogLog++)."""
    placed = _placed(Inputs(spark, data_dir))
    return placed.groupBy("acq_date").agg(
        F.approx_count_distinct("dggid", rsd=DISTINCT_RSD).cast("double").alias("n_cells_est")
    )


def approx_frp_quantiles_by_land_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of vegetation-fire power per land cover."""
    inputs = Inputs(spark, data_dir)
    fires = _placed(inputs).where((F.col("type") == 0) & F.col("frp").isNotNull())
    with_luse = fires.join(inputs.cells.select("dggid", "luse"), "dggid")
    return with_luse.groupBy("luse").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("frp", 0.5, QUANTILE_ACCURACY).alias("p50"),
        F.percentile_approx("frp", 0.9, QUANTILE_ACCURACY).alias("p90"),
    )


# Reference SQL (DuckDB over the raw tables) of the arrival report.

LATE_ARRIVALS_SQL = f"""WITH {VALID_DETECTIONS_CTE}
SELECT date_trunc('month', acq_date)::DATE AS month, count(*) AS n_detections,
       count(*) FILTER (WHERE epoch_us(first_ingested_at) - epoch_us(acq_ts) > 86400000000) AS n_late,
       count(*) FILTER (WHERE epoch_us(first_ingested_at) - epoch_us(acq_ts) > 86400000000) / count(*) AS late_share
FROM clean_detections GROUP BY 1"""

TOP_CELLS_SQL = f"""WITH {CLEAN_CELLS_CTE}, {VALID_DETECTIONS_CTE}, {LOCATED_DETECTIONS_CTE},
counts AS (SELECT dggid, count(*) AS n_detections FROM located WHERE dggid IS NOT NULL GROUP BY dggid),
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY n_detections DESC, dggid) AS INTEGER) AS rank, dggid, n_detections
    FROM counts
)
SELECT rank, dggid, n_detections FROM ranked WHERE rank <= {TOP_CELLS}"""

STATIC_SOURCES_SQL = f"""WITH {CLEAN_CELLS_CTE}, {VALID_DETECTIONS_CTE}, {LOCATED_DETECTIONS_CTE}
SELECT dggid, count(DISTINCT acq_date) AS n_days, count(*) AS n_detections FROM located
WHERE dggid IS NOT NULL AND type = 2
GROUP BY dggid HAVING count(DISTINCT acq_date) >= {STATIC_MIN_DAYS}"""

FIRE_CELLS_BY_DAY_SQL = f"""WITH {CLEAN_CELLS_CTE}, {VALID_DETECTIONS_CTE}, {LOCATED_DETECTIONS_CTE},
fires AS (SELECT DISTINCT dggid, acq_date FROM located WHERE dggid IS NOT NULL AND type = 0 AND acq_date IS NOT NULL),
daily AS (SELECT acq_date, count(*) AS n_cells FROM fires GROUP BY acq_date),
first_days AS (SELECT dggid, min(acq_date) AS acq_date FROM fires GROUP BY dggid),
new AS (SELECT acq_date, count(*) AS n_new_cells FROM first_days GROUP BY acq_date)
SELECT d.acq_date, d.n_cells, coalesce(n.n_new_cells, 0) AS n_new_cells,
       CAST(sum(coalesce(n.n_new_cells, 0)) OVER (ORDER BY d.acq_date ROWS UNBOUNDED PRECEDING) AS BIGINT)
           AS n_cells_to_date
FROM daily d LEFT JOIN new n USING (acq_date)"""

FIRE_POWER_BY_LAND_COVER_SQL = f"""WITH {CLEAN_CELLS_CTE}, {VALID_DETECTIONS_CTE}, {LOCATED_DETECTIONS_CTE}
SELECT c.luse, count(*) AS n_detections, count(DISTINCT l.dggid) AS n_cells, sum(l.frp) AS total_frp,
       sum(l.frp) / count(l.frp) AS mean_frp, max(l.frp) AS max_frp
FROM located l JOIN clean_cells c ON l.dggid = c.dggid
WHERE l.type = 0
GROUP BY c.luse"""

FIRE_PERSISTENCE_BY_CELL_SQL = f"""WITH {CLEAN_CELLS_CTE}, {VALID_DETECTIONS_CTE}, {LOCATED_DETECTIONS_CTE},
days AS (SELECT DISTINCT dggid, acq_date FROM located WHERE dggid IS NOT NULL AND type = 0 AND acq_date IS NOT NULL),
islands AS (
    SELECT dggid, acq_date,
           acq_date - CAST(row_number() OVER (PARTITION BY dggid ORDER BY acq_date) AS INTEGER) AS island
    FROM days),
runs AS (SELECT dggid, island, min(acq_date) AS run_start, max(acq_date) AS run_end, count(*) AS run_days
         FROM islands GROUP BY dggid, island)
SELECT dggid, min(run_start) AS first_day, max(run_end) AS last_day, sum(run_days)::BIGINT AS n_days,
       count(*) AS n_episodes, max(run_days) AS longest_run
FROM runs GROUP BY dggid"""

# Valid delivered rows, not only the winners: each detection's near-real-time
# and standard sides averaged over their copies, then counted per month.
DETECTION_REVISIONS_SQL = f"""WITH {VALID_DETECTIONS_CTE},
per_detection AS (
    SELECT min(acq_date) AS acq_date,
           bool_or(version IS DISTINCT FROM '6.1') AS has_nrt,
           bool_or(version IS NOT DISTINCT FROM '6.1') AS has_standard,
           avg(frp) FILTER (WHERE version IS DISTINCT FROM '6.1') AS nrt_frp,
           avg(frp) FILTER (WHERE version IS NOT DISTINCT FROM '6.1') AS standard_frp,
           avg(confidence) FILTER (WHERE version IS DISTINCT FROM '6.1') AS nrt_confidence,
           avg(confidence) FILTER (WHERE version IS NOT DISTINCT FROM '6.1') AS standard_confidence
    FROM valid_detections GROUP BY latitude, longitude, acq_ts, satellite
)
SELECT date_trunc('month', acq_date)::DATE AS month, count(*) AS n_detections,
       count(*) FILTER (WHERE has_nrt AND has_standard) AS n_revised,
       count(*) FILTER (WHERE has_nrt AND NOT has_standard) AS n_nrt_only,
       count(*) FILTER (WHERE NOT has_nrt AND has_standard) AS n_standard_only,
       avg(standard_frp - nrt_frp) FILTER (WHERE has_nrt AND has_standard) AS mean_frp_change,
       avg(standard_confidence - nrt_confidence) FILTER (WHERE has_nrt AND has_standard) AS mean_confidence_change,
       CASE WHEN count(*) FILTER (WHERE has_nrt) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE has_nrt AND has_standard) / count(*) FILTER (WHERE has_nrt) END
           AS confirmed_share
FROM per_detection GROUP BY 1"""

FIRE_CELLS_BY_ELEVATION_BAND_SQL = f"""WITH {CLEAN_CELLS_CTE}, {VALID_DETECTIONS_CTE}, {LOCATED_DETECTIONS_CTE},
per_cell AS (
    SELECT dggid, count(*) AS n, sum(frp) AS frp_sum FROM located
    WHERE dggid IS NOT NULL AND type = 0 GROUP BY dggid
)
SELECT CAST(floor(c.dem / {ELEVATION_BAND_M}) * {ELEVATION_BAND_M} AS BIGINT) AS band_m, count(*) AS n_cells,
       count(p.dggid) AS n_fire_cells, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS n_detections,
       sum(p.frp_sum) AS total_frp, count(p.dggid) / count(*) AS fire_cell_share
FROM clean_cells c LEFT JOIN per_cell p USING (dggid)
GROUP BY 1"""

DETECTIONS_BY_OVERPASS_SQL = f"""WITH {VALID_DETECTIONS_CTE}
SELECT satellite, daynight, count(*) AS n_detections, avg(frp) AS mean_frp, avg(confidence) AS mean_confidence,
       CASE WHEN count(confidence) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE confidence >= {HIGH_CONFIDENCE}) / count(confidence) END
           AS high_confidence_share
FROM clean_detections WHERE type = 0
GROUP BY satellite, daynight"""
