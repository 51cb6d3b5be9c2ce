"""Maps and reports from saved runs: each run is computed once, whatever is asked of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexflow.functions.kernels import combined_kernel
from hexflow.operators.dissolve import dissolve_cells
from hexflow.operators.history import first_labels, history_changes
from hexflow.operators.layers import build_edges, samples_to_cells, wind_to_edges
from hexflow.plans.inputs import CLEAN_CELLS_CTE, CLEAN_WIND_CTE, Inputs
from hexflow.plans.layers import SAMPLED_LAYERS_CTE
from hexflow.plans.runs import (
    CALM_RUN,
    DETECTION_CTES,
    LAND_COVER_RUNS,
    LAND_COVER_STUDY_SQL,
    MAIN_RUN,
    MAIN_RUN_CTES,
    MAIN_STEPS,
    OBSERVED_CELLS_CTE,
    WIND_RUNS,
    WIND_STUDY_SQL,
    arrivals,
    chain_ctes,
    detection_seeds,
    detection_seeds_sql,
    front_cells,
    observed_cells,
    saved_land_cover_study,
    saved_main_run,
    saved_wind_study,
    scenario_value,
)
from hexflow.plans.spread import RUN_COLUMNS, SpreadResult, run_spread
from hexflow.session import new_work_dir, path_exists
from hexflow.sources.text import write_pipe_text


def main_run_products(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """One row per cell of the main run's final working set: all that its maps and reports show.

    ``arrival`` is the transition that reached the cell, ``on_front`` whether an
    unreached cell lies next to it, ``observed`` whether satellites saw fire there during
    the seeding window or the week after.  The run comes from the ``store`` of saved
    runs and is computed only if it isn't there.  Written as a table and as text for GIS tools.
    """
    inputs = Inputs(spark, data_dir)
    inputs.keep_cells()
    result = saved_main_run(spark, inputs, store)
    final = result.final().select("dggid", "state", "sumr")

    def marked(cells: DataFrame, name: str) -> DataFrame:
        return cells.select("dggid", F.lit(True).alias(name))

    products = (
        final.join(arrivals(result), "dggid", "left")
        .join(marked(front_cells(inputs, result, final), "on_front"), "dggid", "left")
        .join(marked(observed_cells(inputs), "observed"), "dggid", "left")
        .join(inputs.cells.select("dggid", "luse", "i", "j", "wkt"), "dggid", "left")
        .select("dggid", "state", "sumr", "arrival", F.coalesce("on_front", F.lit(False)).alias("on_front"),
                F.coalesce("observed", F.lit(False)).alias("observed"), "luse", "i", "j", "wkt")
    )
    out = new_work_dir(spark, "main-products")
    products.write.parquet(f"{out}/cells")
    stored = spark.read.parquet(f"{out}/cells")
    write_pipe_text(stored, f"{out}/cells_text", stored.columns)
    return stored


def fire_perimeters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The burnt patches of the main run as polygons with holes, also written as text for GIS tools."""
    inputs = Inputs(spark, data_dir)
    reached = saved_main_run(spark, inputs).final().where("state > 0").select("dggid")
    out = new_work_dir(spark, "perimeters")
    inputs.cells.join(reached, "dggid", "left_semi").select("dggid", "i", "j", "wkt").write.parquet(f"{out}/burnt_cells")
    dissolve_cells(spark.read.parquet(f"{out}/burnt_cells")).write.parquet(f"{out}/perimeters")
    stored = spark.read.parquet(f"{out}/perimeters")
    write_pipe_text(stored, f"{out}/perimeters_text", stored.columns)
    return stored


def saved_changes(result: SpreadResult) -> DataFrame:
    """The history of a study as changes, written beside its working sets the first time."""
    path = f"{result.work_dir}/changes"
    if not path_exists(result.spark, f"{path}/_SUCCESS"):
        history_changes(result.history()).write.mode("overwrite").parquet(path)
    return result.spark.read.schema("run_id BIGINT, dggid BIGINT, step INT, state INT").parquet(path)


def compare_spread(firsts: DataFrame, labels: DataFrame, calm_run: int, compared: list[int]) -> DataFrame:
    """Per run and snapshot the cells present, reached, terminal and newly reached.

    ``firsts`` has the labels of :func:`~hexflow.operators.history.first_labels`; since no
    cell ever leaves or falls back, they tell every snapshot.  For the ``compared`` runs also
    the cells reached only there and only in the calm run at the same label.
    """
    calm = firsts.where(F.col("run_id") == calm_run).select("dggid", F.col("reached_label").alias("calm_label"))
    rows = firsts.join(calm, "dggid", "left").join(F.broadcast(labels), "run_id")

    def by_label(*columns: str) -> F.Column:
        condition = F.lit(True)
        for c in columns:
            condition = condition & (F.col(c) <= F.col("step"))
        return F.count(F.when(condition, 1))

    counts = rows.groupBy("run_id", "step").agg(
        by_label("first_label").alias("n_cells"), by_label("reached_label").alias("n_reached"), by_label("terminal_label").alias("n_terminal"),
        F.count(F.when(F.col("reached_label") == F.col("step"), 1)).alias("n_new"), by_label("reached_label", "calm_label").alias("both"))
    beside = counts.where(F.col("run_id") == calm_run).select("step", F.col("n_reached").alias("n_calm"))
    # Where the calm run has no such snapshot, it has reached nothing.
    both = F.when(F.col("n_calm").isNotNull(), F.col("both")).otherwise(0)
    is_compared = F.col("run_id").isin(compared)
    return counts.join(beside, "step", "left").select(
        "run_id", "step", "n_cells", "n_reached", "n_terminal", "n_new",
        F.when(is_compared, F.col("n_reached") - both).alias("only_run"),
        F.when(is_compared, F.coalesce("n_calm", F.lit(0)) - both).alias("only_calm"))


def sensitivity_study(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """How far each wind and land-cover run had spread at every snapshot.

    Both studies come from the ``store`` of saved runs.  Their histories are kept as
    changes, and everything here is derived from those: the comparison, and for each run a
    map layer with the first snapshot that has the cell and that has it reached.
    """
    inputs = Inputs(spark, data_dir)
    studies = [saved_wind_study(spark, inputs, store), saved_land_cover_study(spark, inputs, store)]
    out = new_work_dir(spark, "sensitivity")
    firsts = first_labels(saved_changes(studies[0]).unionByName(saved_changes(studies[1])))
    layers = firsts.join(inputs.cells.select("dggid", "wkt"), "dggid", "left")
    layers.write.option("partitionOverwriteMode", "static").partitionBy("run_id").parquet(f"{out}/layers")
    firsts = spark.read.schema(layers.schema).parquet(f"{out}/layers")
    labels = spark.createDataFrame([(r, step) for s in studies for r, step, _ in s.labels()], "run_id BIGINT, step INT")
    counts = compare_spread(firsts, labels, CALM_RUN, WIND_RUNS)
    names = inputs.scenarios(WIND_RUNS + LAND_COVER_RUNS).select("run_id", "name")
    return counts.join(F.broadcast(names), "run_id").select(
        "run_id", "step", "name", "n_cells", "n_reached", "n_terminal", "n_new", "only_run", "only_calm")


# How strongly wind along an edge speeds the fire in a run from raw layers.
WIND_COEFFICIENT = 0.8


def raw_layers_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main run on layers put on the grid here: sampled elevation and land cover, and hourly wind.

    The cell table gives only ids, positions and polygons.  Seeds, threshold and length
    are the main run's.  The prepared cells and edges and the final state are written.
    """
    inputs = Inputs(spark, data_dir)
    runs = inputs.scenarios([MAIN_RUN]).withColumn("wind_coef", F.lit(WIND_COEFFICIENT))
    out = new_work_dir(spark, "raw-layers")
    sampled = samples_to_cells(inputs.raw("layer_samples")).select("dggid", F.col("dem_mean").alias("dem"), F.col("luse_mode").alias("luse"))
    inputs.cells.drop("dem", "luse").join(sampled, "dggid", "left").write.parquet(f"{out}/cells")
    cells = spark.read.parquet(f"{out}/cells")
    hourly = build_edges(cells).withColumn("hour", F.lit(inputs.scenario(MAIN_RUN)["hour"]))
    wind_to_edges(hourly, inputs.wind).withColumnRenamed("wind_along", "wind").write.parquet(f"{out}/edges")
    edges = spark.read.parquet(f"{out}/edges")
    result = run_spread(spark, cells, edges, detection_seeds(inputs, runs), runs.select(*RUN_COLUMNS),
                        kernel=lambda first: combined_kernel(F.col("wind_coef")))
    final = result.final().drop("run_id").join(cells.select("dggid", "dem", "luse"), "dggid", "left")
    final.write.parquet(f"{out}/final_state")
    return spark.read.parquet(f"{out}/final_state")


MAIN_RUN_PRODUCTS_SQL = MAIN_RUN_CTES + f""",{OBSERVED_CELLS_CTE},
every_step AS (
""" + "\nUNION ALL\n".join(f"    SELECT {t} AS t, dggid FROM m{t} WHERE state > 0" for t in range(MAIN_STEPS + 1)) + f"""
),
arrivals AS (SELECT dggid, CAST(min(t) AS INTEGER) AS arrival FROM every_step GROUP BY dggid),
front AS (
    SELECT DISTINCT cid AS dggid FROM clean_edges
    WHERE hour = 1 AND nb IN (SELECT dggid FROM clean_cells) AND nb NOT IN (SELECT dggid FROM m{MAIN_STEPS} WHERE state > 0)
)
SELECT m.dggid, m.state, m.sumr, a.arrival, m.state > 0 AND m.dggid IN (SELECT dggid FROM front) AS on_front,
       m.dggid IN (SELECT dggid FROM observed) AS observed, c.luse, c.i, c.j, c.wkt
FROM m{MAIN_STEPS} m LEFT JOIN arrivals a USING (dggid) LEFT JOIN clean_cells c USING (dggid)"""

SENSITIVITY_STUDY_SQL = f"""WITH history AS MATERIALIZED (
    SELECT * FROM ({WIND_STUDY_SQL}) UNION ALL SELECT * FROM ({LAND_COVER_STUDY_SQL})
),
labelled AS (SELECT *, lag(state) OVER (PARTITION BY run_id, dggid ORDER BY step) AS before FROM history),
calm AS (SELECT step, dggid FROM history WHERE run_id = 4 AND state > 0),
counts AS (
    SELECT h.run_id, h.step, count(*) AS n_cells, count(*) FILTER (h.state > 0) AS n_reached, count(*) FILTER (h.state = 4) AS n_terminal,
           count(*) FILTER (h.state > 0 AND coalesce(h.before, 0) = 0) AS n_new,
           count(*) FILTER (h.state > 0 AND c.dggid IS NULL) AS only_run, count(*) FILTER (h.state > 0 AND c.dggid IS NOT NULL) AS both
    FROM labelled h LEFT JOIN calm c USING (step, dggid) GROUP BY h.run_id, h.step
)
SELECT n.run_id, n.step, s.name, n.n_cells, n.n_reached, n.n_terminal, n.n_new,
       CASE WHEN n.run_id <= 4 THEN n.only_run END AS only_run,
       CASE WHEN n.run_id <= 4 THEN (SELECT count(*) FROM calm WHERE calm.step = n.step) - n.both END AS only_calm
FROM counts n JOIN scenario_runs s USING (run_id)"""

BURNT_CELLS_SQL = f"""WITH {CLEAN_CELLS_CTE}, final AS ({MAIN_RUN_CTES} SELECT dggid, state FROM m{MAIN_STEPS})
SELECT c.dggid, c.i, c.j, c.wkt FROM clean_cells c JOIN final f USING (dggid) WHERE f.state > 0"""

# The wind of a neighbour direction d along its bearing, 90 + 60 (d - 1) degrees.
RAW_LAYERS_RUN_SQL = "WITH " + ",".join([*DETECTION_CTES, CLEAN_WIND_CTE, SAMPLED_LAYERS_CTE, f"""
layer_cells AS (SELECT c.dggid, c.i, c.j, s.dem_mean AS dem, s.luse_mode AS luse FROM clean_cells c LEFT JOIN sampled s USING (dggid)),
offsets(direction, di, dj) AS (VALUES (1, 1, 0), (2, 1, -1), (3, 0, -1), (4, -1, 0), (5, -1, 1), (6, 0, 1)),
layer_edges AS MATERIALIZED (
    SELECT s.dggid AS cid, d.dggid AS nb, exp(atan(d.dem - s.dem)) * CASE WHEN s.luse = 17 THEN 0.0 ELSE 1.0 END
           * exp(0.8 * w.speed * cos(radians(w.toward_deg - ((90 + 60 * (o.direction - 1)) % 360)))) AS w
    FROM layer_cells s CROSS JOIN offsets o JOIN layer_cells d ON d.i = s.i + o.di AND d.j = s.j + o.dj
    LEFT JOIN clean_wind w ON w.dggid = s.dggid AND w.hour = {scenario_value(MAIN_RUN, "hour")}
)"""] + chain_ctes("m", detection_seeds_sql(MAIN_RUN), MAIN_STEPS, scenario_value(MAIN_RUN, "threshold"), "layer_edges")) + f"""
SELECT m.*, c.dem, c.luse FROM m{MAIN_STEPS} m LEFT JOIN layer_cells c USING (dggid)"""
