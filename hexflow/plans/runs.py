"""Spread jobs: the main model, the sensitivity studies and scenario batches.

All runs go through :func:`hexflow.plans.spread.run_spread`, which keeps each
transition's working set in the shared work area.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexflow.functions.kernels import land_cover_kernel, preset_kernel
from hexflow.operators.neighbours import STATE_COLUMNS
from hexflow.operators.spatial import cell_vertices
from hexflow.plans.inputs import (
    CELL_VERTICES_CTE,
    CLEAN_CELLS_CTE,
    CLEAN_EDGES_CTE,
    LOCATED_DETECTIONS_CTE,
    VALID_DETECTIONS_CTE,
    Inputs,
)
from hexflow.plans.saved_runs import default_store, run_key, save_run, saved_run
from hexflow.plans.spread import RUN_COLUMNS, SpreadResult, make_runs, run_spread
from hexflow.session import new_work_dir
from hexflow.sources.text import write_pipe_text

# Scenario ids of the study table.
MAIN_RUN = 1
WIND_RUNS = [2, 3, 4]
CALM_RUN = 4  # the wind run without wind
LAND_COVER_RUNS = [5, 6]
HISTORY_RUN = 8

# Demonstration seeds of the three-transition terrain run.
PROPAGATE_STEPS = 3
PROPAGATE_THRESHOLD = 0.4

MAIN_OUTPUT_COLUMNS = ["dggid", "state", "sumr", "nburn", "wkt", "dem", "luse"]


def override_by_direction(edges: DataFrame, values: dict[int, float] | None = None, default: float = 0.0) -> DataFrame:
    """Replace ``wind`` by a fixed field per direction, whatever the old value.

    The default test field blows 0.2 along direction 1, 5 along direction 4
    and 0 elsewhere.
    """
    values = values if values is not None else {1: 0.2, 4: 5.0}
    expr = F.lit(float(default))
    for direction, value in sorted(values.items(), reverse=True):
        expr = F.when(F.col("direction") == direction, F.lit(float(value))).otherwise(expr)
    return edges.withColumn("wind", expr)


def _ids_seeds(inputs: Inputs, run_ids: list[int]) -> DataFrame:
    return inputs.ignitions().where(F.col("run_id").isin(run_ids)).select("run_id", "dggid")


def detection_seeds(inputs: Inputs, runs: DataFrame) -> DataFrame:
    """Seeds of detection-ignited runs: cells with a detection in the run's window.

    Each run's window is expanded to its days, so detections meet runs in an
    equi-join on ``acq_date`` against a table of a few rows per run.
    """
    days = runs.where(F.col("ignition_source") == "detections").select(
        "run_id", F.explode(F.sequence("window_start", "window_end")).alias("acq_date")
    )
    first, last = days.agg(F.min("acq_date"), F.max("acq_date")).first()
    return inputs.detection_days(first, last).join(F.broadcast(days), "acq_date").select("run_id", "dggid").distinct()


def scenario_seeds(inputs: Inputs, runs: DataFrame) -> DataFrame:
    """Seeds of every scenario row, by its ignition source."""
    listed = inputs.ignitions().join(
        F.broadcast(runs.where(F.col("ignition_source") == "ids").select("run_id")), "run_id", "left_semi"
    )
    listed = listed.select("run_id", "dggid")
    if runs.where(F.col("ignition_source") == "detections").isEmpty():
        return listed  # no need to place any detection
    return listed.unionByName(detection_seeds(inputs, runs))


def run_scenarios(spark: SparkSession, inputs: Inputs, runs: DataFrame, edges: DataFrame, *, kernel=None,
                  work_dir: str | None = None, stop_after: int | None = None) -> SpreadResult:
    """Run scenario rows over ``edges`` (main or test layout) from their seeds."""
    inputs.keep_cells()
    seeds = scenario_seeds(inputs, runs)
    kwargs = {} if kernel is None else {"kernel": kernel}
    return run_spread(spark, inputs.cells, edges, seeds, runs.select(*RUN_COLUMNS), work_dir=work_dir,
                      stop_after=stop_after, **kwargs)


def with_cell_attributes(state: DataFrame, cells: DataFrame) -> DataFrame:
    """A final state with ``wkt``, ``dem`` and ``luse`` of each cell."""
    return state.join(cells.select("dggid", "wkt", "dem", "luse"), "dggid", "left").select(*MAIN_OUTPUT_COLUMNS)


def main_run(spark: SparkSession, inputs: Inputs, *, threshold: float | None = None,
             work_dir: str | None = None, stop_after: int | None = None) -> SpreadResult:
    """The main terrain run, optionally with another threshold."""
    runs = inputs.scenarios([MAIN_RUN])
    if threshold is not None:
        runs = runs.withColumn("threshold", F.lit(float(threshold)))
    return run_scenarios(spark, inputs, runs, inputs.edges, work_dir=work_dir, stop_after=stop_after)


# Raw tables that a study's runs depend on.
MAIN_TABLES = ["grid_cells", "cell_edges", "fire_detections", "scenario_runs"]
STUDY_TABLES = ["grid_cells", "test_edges", "scenario_runs", "run_ignitions"]


def saved_main_run(spark: SparkSession, inputs: Inputs, store: str | None = None) -> SpreadResult:
    """The main run from the store of saved runs; computed and saved if it isn't there."""
    return saved_run(inputs, "main", [MAIN_RUN], MAIN_TABLES, lambda: main_run(spark, inputs), store)


def finish_main_run(spark: SparkSession, inputs: Inputs, result: SpreadResult) -> DataFrame:
    """Write the final state and its pipe-delimited GIS export; return the state."""
    final = with_cell_attributes(result.final().drop("run_id"), inputs.cells)
    out = f"{result.work_dir}/output"
    final.write.mode("overwrite").parquet(f"{out}/final_state")
    stored = spark.read.parquet(f"{out}/final_state")
    write_pipe_text(stored, f"{out}/final_state_text", MAIN_OUTPUT_COLUMNS)
    return stored


def main_terrain_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main model: detection seeds, terrain kernel, 26 transitions, with geometry."""
    inputs = Inputs(spark, data_dir)
    validate_keys(inputs)
    result = main_run(spark, inputs)
    save_run(default_store(spark), run_key(inputs, "main", [MAIN_RUN], MAIN_TABLES), result)
    return finish_main_run(spark, inputs, result)


def resume_main_run(spark: SparkSession, data_dir: str, work_dir: str) -> DataFrame:
    """Continue an interrupted main run stored in ``work_dir`` and finish it.

    Completed transitions are found by their commit markers and not redone;
    a transition that was being written when the job stopped is redone.
    """
    inputs = Inputs(spark, data_dir)
    return finish_main_run(spark, inputs, main_run(spark, inputs, work_dir=work_dir))


def validate_keys(inputs: Inputs) -> None:
    """Fail before iterating if cell ids or edge keys repeat in stored clean tables.

    Tables cleaned on the way can't repeat them: cleaning groups by these keys.
    """
    if not inputs.stored_dir:
        return
    dup_cells = inputs.cells.groupBy("dggid").count().where(F.col("count") > 1).limit(1).count()
    dup_edges = inputs.edges.groupBy("cid", "nb", "hour").count().where(F.col("count") > 1).limit(1).count()
    if dup_cells or dup_edges:
        raise ValueError("cell ids or edge keys are not unique; clean the inputs first")


def propagate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three terrain transitions at hour 1 from every listed ignition cell."""
    return _propagate_result(spark, Inputs(spark, data_dir)).final().drop("run_id")


def _propagate_result(spark: SparkSession, inputs: Inputs) -> SpreadResult:
    runs = make_runs(spark, [{"run_id": 0, "preset": "terrain", "threshold": PROPAGATE_THRESHOLD,
                              "steps": PROPAGATE_STEPS, "hour": 1}])
    seeds = inputs.ignitions().select(F.lit(0).cast("long").alias("run_id"), "dggid")
    return run_spread(spark, inputs.cells, inputs.edges_at(1), seeds, runs)


def append_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three-transition run's working set after each transition, labelled by step."""
    result = _propagate_result(spark, Inputs(spark, data_dir))
    return result.at([(0, t, t) for t in range(1, PROPAGATE_STEPS + 1)]).select("step", *STATE_COLUMNS)


def propagate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots of the detection-seeded terrain scenario at hour 2."""
    inputs = Inputs(spark, data_dir)
    result = run_scenarios(spark, inputs, inputs.scenarios([HISTORY_RUN]), inputs.edges)
    return result.history().drop("run_id")


def _test_edges(inputs: Inputs) -> DataFrame:
    return override_by_direction(inputs.test_edges.where(F.col("hour") == 1))


def wind_study(spark: SparkSession, inputs: Inputs) -> SpreadResult:
    return run_scenarios(spark, inputs, inputs.scenarios(WIND_RUNS), _test_edges(inputs))


def saved_wind_study(spark: SparkSession, inputs: Inputs, store: str | None = None) -> SpreadResult:
    """The three wind runs from the store of saved runs; computed and saved if they aren't there."""
    return saved_run(inputs, "wind", WIND_RUNS, STUDY_TABLES, lambda: wind_study(spark, inputs), store)


def saved_wind_history(spark: SparkSession, inputs: Inputs, run_ids: list[int] = WIND_RUNS) -> DataFrame:
    """Snapshots of some of the wind runs, from the saved study."""
    study = saved_wind_study(spark, inputs)
    return study.at([m for m in study.labels() if m[0] in run_ids])


def wind_sensitivity_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three wind runs over the test edges with snapshots, written by run and label."""
    inputs = Inputs(spark, data_dir)
    result = wind_study(spark, inputs)
    save_run(default_store(spark), run_key(inputs, "wind", WIND_RUNS, STUDY_TABLES), result)
    path = f"{result.work_dir}/output/history"
    history = result.history()
    history.write.mode("overwrite").partitionBy("run_id", "step").parquet(path)
    return spark.read.schema(history.schema).parquet(path).select("run_id", F.col("step").cast("int"), *STATE_COLUMNS)


def land_cover_study(spark: SparkSession, inputs: Inputs) -> SpreadResult:
    edges = inputs.test_edges.where(F.col("hour") == 1)
    return run_scenarios(spark, inputs, inputs.scenarios(LAND_COVER_RUNS), edges, kernel=land_cover_kernel)


def saved_land_cover_study(spark: SparkSession, inputs: Inputs, store: str | None = None) -> SpreadResult:
    """The two land-cover runs from the store of saved runs; computed and saved if they aren't there."""
    return saved_run(inputs, "land-cover", LAND_COVER_RUNS, STUDY_TABLES, lambda: land_cover_study(spark, inputs), store)


def land_cover_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two land-cover runs (51 and 71 transitions) with snapshots every ten."""
    inputs = Inputs(spark, data_dir)
    result = land_cover_study(spark, inputs)
    return save_run(default_store(spark), run_key(inputs, "land-cover", LAND_COVER_RUNS, STUDY_TABLES), result).history()


def scenario_batch_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scenario of the scenario table in one job; final states written by run."""
    inputs = Inputs(spark, data_dir)
    runs = inputs.scenarios()
    result = run_scenarios(spark, inputs, runs, inputs.edges,
                           kernel=lambda first: preset_kernel(F.col("preset"), F.col("wind_coef"), first))
    path = f"{result.work_dir}/output/final"
    final = result.final()
    final.write.mode("overwrite").partitionBy("run_id").parquet(path)
    return spark.read.schema(final.schema).parquet(path).select("run_id", *STATE_COLUMNS)


def rescale_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind-study history with labels turned into snapshot ordinals (label / 10)."""
    history = saved_wind_history(spark, Inputs(spark, data_dir))
    return history.select("run_id", "dggid", "state", (F.col("step") / 10).cast("int").alias("ordinal"))


def first_seen_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell of wind run 2: first label present, first label reached, polygon."""
    inputs = Inputs(spark, data_dir)
    history = saved_wind_history(spark, inputs, [2])
    firsts = history.groupBy("dggid").agg(
        F.min("step").alias("first_label"),
        F.min(F.when(F.col("state") > 0, F.col("step"))).alias("reached_label"),
    )
    return firsts.join(inputs.cells.select("dggid", "wkt"), "dggid", "left").select(
        "dggid", F.col("first_label").cast("int"), F.col("reached_label").cast("int"), "wkt"
    )


def state_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final state of the main run with each cell's vertex ring and lattice position."""
    inputs = Inputs(spark, data_dir)
    final = saved_main_run(spark, inputs).final().drop("run_id")
    shapes = cell_vertices(inputs.cells).select("dggid", "vertices").join(
        inputs.cells.select("dggid", "i", "j"), "dggid"
    )
    return final.join(shapes, "dggid", "left").select("dggid", "state", "i", "j", "vertices")


def write_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind-study snapshots written as CSV, one folder per run and label, read back."""
    from hexflow.sources.text import read_snapshots

    inputs = Inputs(spark, data_dir)
    history = saved_wind_history(spark, inputs).join(inputs.cells.select("dggid", "i", "j", "wkt"), "dggid", "left")
    path = f"{new_work_dir(spark, 'snapshots')}/text"
    from hexflow.sources.text import write_snapshots as write_snapshot_text

    write_snapshot_text(history, path, ["dggid", "i", "j", "wkt", "state"])
    schema = "dggid BIGINT, i BIGINT, j BIGINT, wkt STRING, state INT, run_id BIGINT, step INT"
    back = read_snapshots(spark, path, schema)
    return back.select("run_id", "step", "dggid", "i", "j", "wkt", "state")


def arrivals(result: SpreadResult) -> DataFrame:
    """``(dggid, arrival)``: the transition after which a cell of a single run was first reached, null if never."""
    reached = F.min(F.when(F.col("state") > 0, F.col("t"))).cast("int")
    return result.states().groupBy("dggid").agg(reached.alias("arrival"))


def arrival_transition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transition at which each cell of the main run was first reached (0 for seeds)."""
    return arrivals(saved_main_run(spark, Inputs(spark, data_dir)))


def front_cells(inputs: Inputs, result: SpreadResult, final: DataFrame) -> DataFrame:
    """Reached cells of ``(dggid, state)`` with an hour-1 edge to an unreached or outside cell."""
    edges = result.edges(1)
    if edges is None:  # the run took place at another hour
        edges = inputs.cell_edges_at(1)
    reached = final.where(F.col("state") > 0)
    # An edge leads to the front if its target is not a reached working-set cell.
    open_edges = edges.join(reached.select(F.col("dggid").alias("nb")), "nb", "left_anti")
    return reached.join(open_edges.select(F.col("cid").alias("dggid")), "dggid", "left_semi")


def fire_front_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reached cells of the main run with an hour-1 edge to an unreached or outside cell."""
    inputs = Inputs(spark, data_dir)
    result = saved_main_run(spark, inputs)
    return front_cells(inputs, result, result.final().select("dggid", "state"))


def reached_by_land_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the main run's working set per land-cover class: all, reached, terminal."""
    inputs = Inputs(spark, data_dir)
    final = saved_main_run(spark, inputs).final()
    return (
        final.join(inputs.cells.select("dggid", "luse"), "dggid", "left")
        .groupBy("luse")
        .agg(
            F.count(F.lit(1)).alias("n_cells"),
            F.count(F.when(F.col("state") > 0, 1)).alias("n_reached"),
            F.count(F.when(F.col("state") == 4, 1)).alias("n_terminal"),
        )
    )


def spread_curve_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells per state at each snapshot of the history scenario."""
    history = propagate_history(spark, data_dir)
    return history.groupBy("step", "state").agg(F.count(F.lit(1)).alias("n_cells"))


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells reached at label 50 in exactly one of wind run 2 and calm run 4."""
    history = saved_wind_history(spark, Inputs(spark, data_dir), [2, CALM_RUN]).where(F.col("step") == 50)
    reached = history.where(F.col("state") > 0)
    per_cell = reached.groupBy("dggid").agg(
        F.max(F.col("run_id") == 2).alias("in_wind"), F.max(F.col("run_id") == CALM_RUN).alias("in_calm")
    )
    wind = F.coalesce(F.col("in_wind"), F.lit(False))
    calm = F.coalesce(F.col("in_calm"), F.lit(False))
    return per_cell.where(wind != calm).select("dggid", wind.alias("in_wind"), calm.alias("in_calm"))


def observed_cells(inputs: Inputs) -> DataFrame:
    """Cells with a detection in the main run's seeding window or the week after it."""
    window = inputs.scenario(MAIN_RUN)
    end = window["window_end"] + dt.timedelta(days=7)
    return inputs.detection_cells(window["window_start"], end)


def _match_scores(simulated: DataFrame, observed: DataFrame, keys: DataFrame) -> DataFrame:
    """Per ``run_id`` of ``keys``: true and false positives and negatives, and F1.

    ``simulated`` holds ``(run_id, dggid)``; ``observed`` one set of ``dggid``
    shared by all runs.  Matches are a join on ``dggid``; the observed count is
    a scalar, so the observed set is never copied per run.
    """
    obs = observed.select("dggid", F.lit(True).alias("obs"))
    n_obs = observed.select(F.count(F.lit(1))).scalar()
    per_run = simulated.join(obs, "dggid", "left").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_sim"), F.count("obs").alias("true_pos")
    )
    scores = keys.select("run_id").join(per_run, "run_id", "left").select(
        "run_id",
        F.coalesce("true_pos", F.lit(0)).cast("long").alias("true_pos"),
        (F.coalesce("n_sim", F.lit(0)) - F.coalesce("true_pos", F.lit(0))).cast("long").alias("false_pos"),
        (n_obs - F.coalesce("true_pos", F.lit(0))).cast("long").alias("false_neg"),
    )
    denom = 2 * F.col("true_pos") + F.col("false_pos") + F.col("false_neg")
    return scores.withColumn("f1", F.when(denom > 0, 2 * F.col("true_pos") / denom))


def simulated_vs_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reached cells of the main run against cells with detections in the following week."""
    inputs = Inputs(spark, data_dir)
    result = saved_main_run(spark, inputs)
    simulated = result.final().where(F.col("state") > 0).select("run_id", "dggid")
    scores = _match_scores(simulated, observed_cells(inputs), result.runs())
    return scores.select("true_pos", "false_pos", "false_neg", "f1")


# Candidate thresholds of the calibration grid search.
CALIBRATION_THRESHOLDS = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def main_run_variants(spark: SparkSession, inputs: Inputs, thresholds: list[float]) -> SpreadResult:
    """The main run once per threshold, all variants advancing in one job."""
    base = inputs.scenarios([MAIN_RUN])
    scenario = inputs.scenario(MAIN_RUN)
    rows = [tuple({**scenario, "run_id": i + 1, "threshold": float(t)}[c] for c in base.columns)
            for i, t in enumerate(thresholds)]
    runs = spark.createDataFrame(rows, base.schema)
    return run_scenarios(spark, inputs, runs, inputs.edges)


def calibrate_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 of the main run per candidate threshold; the best is flagged (ties to smaller)."""
    inputs = Inputs(spark, data_dir)
    result = main_run_variants(spark, inputs, CALIBRATION_THRESHOLDS)
    runs = result.runs().select("run_id", "threshold")
    simulated = result.final().where(F.col("state") > 0).select("run_id", "dggid")
    scores = _match_scores(simulated, observed_cells(inputs), runs)
    scored = runs.join(scores, "run_id").select("threshold", F.coalesce(F.col("f1"), F.lit(0.0)).alias("f1"))
    best = scored.orderBy(F.col("f1").desc(), F.col("threshold").asc()).select("threshold").limit(1)
    best_threshold = best.select(F.max("threshold")).scalar()
    return scored.select("threshold", "f1", (F.col("threshold") == best_threshold).alias("best"))


# Monte Carlo ensemble of the main run: members and the threshold range drawn from.
ENSEMBLE_MEMBERS = 16
ENSEMBLE_THRESHOLD_RANGE = (0.2, 0.6)
ENSEMBLE_SEED = 20190723


def reach_probability_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of ensemble members (random thresholds) in which each cell is reached, 0 for cells far from any fire.

    Thresholds are drawn from a seeded generator so the ensemble is
    reproducible; all members run together as one batch.
    """
    import random

    rng = random.Random(ENSEMBLE_SEED)
    lo, hi = ENSEMBLE_THRESHOLD_RANGE
    thresholds = [round(rng.uniform(lo, hi), 6) for _ in range(ENSEMBLE_MEMBERS)]
    inputs = Inputs(spark, data_dir)
    result = main_run_variants(spark, inputs, thresholds)
    reached = result.final().where("state > 0").groupBy("dggid").agg(F.count(F.lit(1)).alias("n_reached"))
    counted = inputs.cells.select("dggid").join(reached, "dggid", "left")
    return counted.select("dggid", F.coalesce("n_reached", F.lit(0)).alias("n_reached")).withColumn(
        "reach_probability", F.col("n_reached") / F.lit(float(len(thresholds))))


# Reference SQL (DuckDB over the raw tables) of the three-transition run, one
# group of common table expressions per transition.

def _transition_sql(prev: str, cur: str, threshold, edges: str = "spread_edges", materialized: bool = False) -> str:
    """SQL of one transition from working set ``prev`` to ``cur`` over ``edges`` (``cid, nb, w``).

    ``threshold`` is a number or a scalar SQL expression.  Long chains are
    materialised step by step, since each step reads the previous one
    several times.
    """
    m = "MATERIALIZED " if materialized else ""
    return f"""
{cur}_grown AS {m}(
    SELECT dggid, state, sumr FROM {prev}
    UNION ALL
    SELECT DISTINCT e.nb, 0, 0.0 FROM {prev} p JOIN {edges} e ON e.cid = p.dggid
    WHERE (p.state > 0 OR p.sumr > 0) AND e.nb NOT IN (SELECT dggid FROM {prev})
),
{cur}_in AS {m}(
    SELECT e.nb AS dggid, sum(s.state) AS nburn,
           sum(CASE WHEN s.state BETWEEN 1 AND 4 THEN coalesce(e.w, 0.0) ELSE 0.0 END) AS wsum,
           max(CASE WHEN s.state BETWEEN 1 AND 4 THEN coalesce(e.w, 0.0) ELSE 0.0 END) AS wmax
    FROM {edges} e JOIN {cur}_grown s ON s.dggid = e.cid JOIN {cur}_grown t ON t.dggid = e.nb
    GROUP BY e.nb
),
{cur}_sum AS {m}(
    SELECT g.dggid, g.state, coalesce(i.nburn, 0) AS nburn,
           CASE WHEN g.state = 0 AND m.m > 0 THEN g.sumr + coalesce(i.wsum, 0.0) / m.m ELSE g.sumr END AS sumr
    FROM {cur}_grown g LEFT JOIN {cur}_in i USING (dggid)
    CROSS JOIN (SELECT coalesce(max(wmax), 0.0) AS m FROM {cur}_in) m
),
{cur} AS {m}(
    SELECT dggid,
           CASE WHEN state = 0 THEN CASE WHEN nburn > 0 AND round(sumr, 9) >= {threshold} THEN 1 ELSE 0 END
                WHEN state < 4 THEN state + 1 ELSE state END AS state,
           sumr, nburn
    FROM {cur}_sum
)"""


def _study_sql(edge_ctes: str, runs: list[tuple[int, int, str, str]], every: int = 10) -> str:
    """Unrolled SQL of several runs with snapshots, one chain of steps per run.

    ``runs`` holds ``(run_id, steps, first_edges, later_edges)``; thresholds
    are read from ``scenario_runs``.  Labels: 0 after one transition, then
    every positive multiple of ``every`` up to ``steps - 1``.
    """
    ctes = [CLEAN_CELLS_CTE, edge_ctes]
    selects = []
    for run_id, steps, first_edges, later_edges in runs:
        p = f"r{run_id}_w"
        threshold = f"(SELECT threshold FROM scenario_runs WHERE run_id = {run_id})"
        ctes.append(f"""
{p}0 AS MATERIALIZED (
    SELECT DISTINCT dggid, 1 AS state, 0.0 AS sumr, 0 AS nburn FROM run_ignitions
    WHERE run_id = {run_id} AND dggid IN (SELECT dggid FROM clean_cells)
)""")
        for t in range(1, steps + 1):
            edges = first_edges if t == 1 else later_edges
            ctes.append(_transition_sql(f"{p}{t - 1}", f"{p}{t}", threshold, edges=edges, materialized=True))
        for label in [0] + list(range(every, steps, every)):
            source = 1 if label == 0 else label
            selects.append(f"SELECT {run_id} AS run_id, {label} AS step, dggid, state, sumr, nburn FROM {p}{source}")
    return "WITH " + ",".join(ctes) + "\n" + "\nUNION ALL\n".join(selects)


TERRAIN_EDGES_CTE = """
spread_edges AS (
    SELECT e.cid, e.nb, exp(atan(d.dem - s.dem)) * CASE WHEN s.luse = 17 THEN 0.0 ELSE 1.0 END AS w
    FROM clean_edges e JOIN clean_cells s ON s.dggid = e.cid JOIN clean_cells d ON d.dggid = e.nb
    WHERE e.hour = 1
)"""

# Common table expressions of the three-transition run; ``w3`` is its result.
THREE_TRANSITION_CTES = (
    "WITH "
    + ",".join(
        [CLEAN_CELLS_CTE, CLEAN_EDGES_CTE, TERRAIN_EDGES_CTE]
        + [
            """
w0 AS (
    SELECT DISTINCT dggid, 1 AS state, 0.0 AS sumr, 0 AS nburn FROM run_ignitions
    WHERE dggid IN (SELECT dggid FROM clean_cells)
)"""
        ]
        + [_transition_sql(f"w{t - 1}", f"w{t}", PROPAGATE_THRESHOLD) for t in range(1, PROPAGATE_STEPS + 1)]
    )
)

THREE_TRANSITION_TERRAIN_RUN_SQL = THREE_TRANSITION_CTES + f"\nSELECT dggid, state, sumr, nburn FROM w{PROPAGATE_STEPS}"

# Test edges of hour 1 between clean cells, with the directional test wind and
# each wind run's weight, and with target and source fuel for the land-cover runs.
TEST_EDGE_WEIGHTS_CTE = """
test_links AS (
    SELECT e.cid, e.nb, CASE WHEN e.direction = 1 THEN 0.2 WHEN e.direction = 4 THEN 5.0 ELSE 0.0 END AS wind,
           CASE WHEN s.luse IN (5, 6) THEN 0.2 ELSE 1.0 END AS src_r0,
           CASE WHEN d.luse IN (5, 6) THEN 0.2 ELSE 1.0 END AS dst_r0
    FROM test_edges e JOIN clean_cells s ON s.dggid = e.cid JOIN clean_cells d ON d.dggid = e.nb
    WHERE e.hour = 1
),
wind2_edges AS (SELECT cid, nb, exp((SELECT wind_coef FROM scenario_runs WHERE run_id = 2) * wind) AS w FROM test_links),
wind3_edges AS (SELECT cid, nb, exp((SELECT wind_coef FROM scenario_runs WHERE run_id = 3) * wind) AS w FROM test_links),
wind4_edges AS (SELECT cid, nb, exp((SELECT wind_coef FROM scenario_runs WHERE run_id = 4) * wind) AS w FROM test_links),
fuel_target_edges AS (SELECT cid, nb, dst_r0 AS w FROM test_links),
fuel_source_edges AS (SELECT cid, nb, src_r0 AS w FROM test_links)"""

WIND_STUDY_SQL = _study_sql(TEST_EDGE_WEIGHTS_CTE, [
    (2, 51, "wind2_edges", "wind2_edges"),
    (3, 51, "wind3_edges", "wind3_edges"),
    (4, 51, "wind4_edges", "wind4_edges"),
])

LAND_COVER_STUDY_SQL = _study_sql(TEST_EDGE_WEIGHTS_CTE, [
    (5, 51, "fuel_target_edges", "fuel_source_edges"),
    (6, 71, "fuel_target_edges", "fuel_source_edges"),
])

RESCALED_HISTORY_SQL = f"""WITH history AS ({WIND_STUDY_SQL})
SELECT run_id, dggid, state, CAST(step / 10 AS INTEGER) AS ordinal FROM history"""

FIRST_SEEN_SQL = f"""WITH {CLEAN_CELLS_CTE}, history AS ({WIND_STUDY_SQL})
SELECT h.dggid, CAST(min(h.step) AS INTEGER) AS first_label,
       CAST(min(h.step) FILTER (WHERE h.state > 0) AS INTEGER) AS reached_label, any_value(c.wkt) AS wkt
FROM history h LEFT JOIN clean_cells c USING (dggid)
WHERE h.run_id = 2
GROUP BY h.dggid"""

RUN_COMPARISON_SQL = f"""WITH history AS ({WIND_STUDY_SQL}),
wind AS (SELECT dggid FROM history WHERE run_id = 2 AND step = 50 AND state > 0),
calm AS (SELECT dggid FROM history WHERE run_id = 4 AND step = 50 AND state > 0)
SELECT coalesce(w.dggid, c.dggid) AS dggid, w.dggid IS NOT NULL AS in_wind, c.dggid IS NOT NULL AS in_calm
FROM wind w FULL OUTER JOIN calm c USING (dggid)
WHERE w.dggid IS NULL OR c.dggid IS NULL"""

SNAPSHOT_TEXT_SQL = f"""WITH {CLEAN_CELLS_CTE}, history AS ({WIND_STUDY_SQL})
SELECT h.run_id, h.step, h.dggid, c.i, c.j, c.wkt, h.state
FROM history h LEFT JOIN clean_cells c USING (dggid)"""


# Reference SQL of the detection-seeded runs.  Detections are placed in cells
# in SQL (LOCATED_DETECTIONS_CTE); the main run is unrolled into 26 steps.

def scenario_value(run_id: int, column: str) -> str:
    return f"(SELECT {column} FROM scenario_runs WHERE run_id = {run_id})"


def _terrain_edges_cte(name: str, run_id: int) -> str:
    return f"""
{name} AS (
    SELECT e.cid, e.nb, exp(atan(d.dem - s.dem)) * CASE WHEN s.luse = 17 THEN 0.0 ELSE 1.0 END AS w
    FROM clean_edges e JOIN clean_cells s ON s.dggid = e.cid JOIN clean_cells d ON d.dggid = e.nb
    WHERE e.hour = {scenario_value(run_id, "hour")}
)"""


def detection_seeds_sql(run_id: int) -> str:
    return f"""SELECT DISTINCT dggid, 1 AS state, 0.0 AS sumr, 0 AS nburn FROM located
    WHERE dggid IS NOT NULL
      AND acq_date BETWEEN {scenario_value(run_id, "window_start")} AND {scenario_value(run_id, "window_end")}"""


def chain_ctes(prefix: str, seeds_sql: str, steps: int, threshold: str, edges: str,
           first_edges: str | None = None) -> list[str]:
    ctes = [f"\n{prefix}0 AS MATERIALIZED (\n    {seeds_sql}\n)"]
    for t in range(1, steps + 1):
        step_edges = first_edges if (t == 1 and first_edges) else edges
        ctes.append(_transition_sql(f"{prefix}{t - 1}", f"{prefix}{t}", threshold, edges=step_edges, materialized=True))
    return ctes


MAIN_STEPS = 26

DETECTION_CTES = [CLEAN_CELLS_CTE, CLEAN_EDGES_CTE, VALID_DETECTIONS_CTE, LOCATED_DETECTIONS_CTE]

OBSERVED_CELLS_CTE = f"""
observed AS (
    SELECT DISTINCT dggid FROM located
    WHERE dggid IS NOT NULL AND acq_date BETWEEN {scenario_value(MAIN_RUN, "window_start")}
          AND CAST({scenario_value(MAIN_RUN, "window_end")} + INTERVAL 7 DAY AS DATE)
)"""

MAIN_RUN_CTES = "WITH " + ",".join(
    DETECTION_CTES + [_terrain_edges_cte("main_edges", MAIN_RUN)]
    + chain_ctes("m", detection_seeds_sql(MAIN_RUN), MAIN_STEPS, scenario_value(MAIN_RUN, "threshold"), "main_edges")
)

_FINAL = f"m{MAIN_STEPS}"

MAIN_RUN_SQL = MAIN_RUN_CTES + f"""
SELECT m.dggid, m.state, m.sumr, m.nburn, c.wkt, c.dem, c.luse FROM {_FINAL} m LEFT JOIN clean_cells c USING (dggid)"""

ARRIVAL_SQL = MAIN_RUN_CTES + ",\nevery_step AS (\n" + "\nUNION ALL\n".join(
    f"    SELECT {t} AS t, dggid, state FROM m{t}" for t in range(MAIN_STEPS + 1)
) + f"""
)
SELECT f.dggid, CAST(min(a.t) FILTER (WHERE a.state > 0) AS INTEGER) AS arrival
FROM {_FINAL} f LEFT JOIN every_step a USING (dggid) GROUP BY f.dggid"""

FIRE_FRONT_SQL = MAIN_RUN_CTES + f""",
front_links AS (
    SELECT cid, nb FROM clean_edges
    WHERE hour = 1 AND cid IN (SELECT dggid FROM clean_cells) AND nb IN (SELECT dggid FROM clean_cells)
)
SELECT f.dggid, f.state FROM {_FINAL} f
WHERE f.state > 0 AND EXISTS (
    SELECT 1 FROM front_links l
    WHERE l.cid = f.dggid AND l.nb NOT IN (SELECT dggid FROM {_FINAL} WHERE state > 0)
)"""

REACHED_BY_LAND_COVER_SQL = MAIN_RUN_CTES + f"""
SELECT c.luse, count(*) AS n_cells, count(*) FILTER (WHERE m.state > 0) AS n_reached,
       count(*) FILTER (WHERE m.state = 4) AS n_terminal
FROM {_FINAL} m LEFT JOIN clean_cells c USING (dggid) GROUP BY c.luse"""

SIMULATED_VS_OBSERVED_SQL = MAIN_RUN_CTES + f""",{OBSERVED_CELLS_CTE},
counts AS (
    SELECT (SELECT count(*) FROM {_FINAL} WHERE state > 0 AND dggid IN (SELECT dggid FROM observed)) AS tp,
           (SELECT count(*) FROM {_FINAL} WHERE state > 0) AS ns,
           (SELECT count(*) FROM observed) AS n_obs
)
SELECT tp AS true_pos, ns - tp AS false_pos, n_obs - tp AS false_neg,
       CASE WHEN ns + n_obs > 0 THEN 2.0 * tp / (ns + n_obs) END AS f1
FROM counts"""

STATE_LAYER_SQL = MAIN_RUN_CTES + f""",{CELL_VERTICES_CTE}
SELECT m.dggid, m.state, c.i, c.j, v.vertices
FROM {_FINAL} m LEFT JOIN clean_cells c USING (dggid) LEFT JOIN cell_vertices v USING (dggid)"""

# Run 8: terrain at its own hour, 12 transitions, snapshots every 4.
HISTORY_STEPS, HISTORY_EVERY = 12, 4

HISTORY_CTES = "WITH " + ",".join(
    DETECTION_CTES + [_terrain_edges_cte("history_edges", HISTORY_RUN)]
    + chain_ctes("h", detection_seeds_sql(HISTORY_RUN), HISTORY_STEPS, scenario_value(HISTORY_RUN, "threshold"),
             "history_edges")
)

HISTORY_SQL = HISTORY_CTES + "\n" + "\nUNION ALL\n".join(
    f"SELECT {label} AS step, dggid, state, sumr, nburn FROM h{1 if label == 0 else label}"
    for label in [0] + list(range(HISTORY_EVERY, HISTORY_STEPS, HISTORY_EVERY))
)

SPREAD_CURVE_SQL = f"""WITH history AS ({HISTORY_SQL})
SELECT step, state, count(*) AS n_cells FROM history GROUP BY step, state"""

CALIBRATION_SQL = "WITH " + ",".join(
    DETECTION_CTES + [_terrain_edges_cte("main_edges", MAIN_RUN)]
    + [cte for k, thr in enumerate(CALIBRATION_THRESHOLDS)
       for cte in chain_ctes(f"c{k}_", detection_seeds_sql(MAIN_RUN), MAIN_STEPS, str(thr), "main_edges")]
    + [OBSERVED_CELLS_CTE]
) + """,
scores AS (
""" + "\nUNION ALL\n".join(
    f"""    SELECT CAST({thr} AS DOUBLE) AS threshold,
           (SELECT count(*) FROM c{k}_{MAIN_STEPS} WHERE state > 0 AND dggid IN (SELECT dggid FROM observed)) AS tp,
           (SELECT count(*) FROM c{k}_{MAIN_STEPS} WHERE state > 0) AS ns"""
    for k, thr in enumerate(CALIBRATION_THRESHOLDS)
) + """
),
scored AS (
    SELECT threshold, coalesce(CASE WHEN ns + (SELECT count(*) FROM observed) > 0
                               THEN 2.0 * tp / (ns + (SELECT count(*) FROM observed)) END, 0.0) AS f1
    FROM scores
)
SELECT threshold, f1, threshold = (SELECT threshold FROM scored ORDER BY f1 DESC, threshold LIMIT 1) AS best
FROM scored"""

APPEND_SNAPSHOT_SQL = THREE_TRANSITION_CTES + "\n" + "\nUNION ALL\n".join(
    f"SELECT {t} AS step, dggid, state, sumr, nburn FROM w{t}" for t in range(1, PROPAGATE_STEPS + 1)
)

# The scenario table's rows (a fixed parameter table): run id, preset, steps
# and ignition source.  Hours, thresholds, coefficients and windows are read
# from the table itself.
BATCH_SCENARIOS = [
    (1, "terrain", 26, "detections"), (2, "wind", 51, "ids"), (3, "wind", 51, "ids"), (4, "wind", 51, "ids"),
    (5, "land_cover", 51, "ids"), (6, "land_cover", 71, "ids"), (7, "combined", 30, "ids"),
    (8, "terrain", 12, "detections"), (9, "terrain", 0, "ids"),
]


def _batch_edges_cte(run_id: int, preset: str) -> list[str]:
    terrain = "exp(atan(d.dem - s.dem)) * CASE WHEN s.luse = 17 THEN 0.0 ELSE 1.0 END"
    wind = f"exp({scenario_value(run_id, 'wind_coef')} * e.wind)"
    weights = {
        "terrain": [("", terrain)],
        "wind": [("", wind)],
        "combined": [("", f"{terrain} * {wind}")],
        "land_cover": [("", "CASE WHEN s.luse IN (5, 6) THEN 0.2 ELSE 1.0 END"),
                       ("_first", "CASE WHEN d.luse IN (5, 6) THEN 0.2 ELSE 1.0 END")],
    }[preset]
    return [f"""
b{run_id}_edges{suffix} AS (
    SELECT e.cid, e.nb, {w} AS w
    FROM clean_edges e JOIN clean_cells s ON s.dggid = e.cid JOIN clean_cells d ON d.dggid = e.nb
    WHERE e.hour = {scenario_value(run_id, "hour")}
)""" for suffix, w in weights]


def _listed_seeds_sql(run_id: int) -> str:
    return f"""SELECT DISTINCT dggid, 1 AS state, 0.0 AS sumr, 0 AS nburn FROM run_ignitions
    WHERE run_id = {run_id} AND dggid IN (SELECT dggid FROM clean_cells)"""


def _batch_sql() -> str:
    """One self-contained query per scenario, unioned, so no single WITH list grows with the batch."""
    parts = []
    for run_id, preset, steps, source in BATCH_SCENARIOS:
        ctes = list(DETECTION_CTES) + _batch_edges_cte(run_id, preset)
        seeds = detection_seeds_sql(run_id) if source == "detections" else _listed_seeds_sql(run_id)
        first = f"b{run_id}_edges_first" if preset == "land_cover" else None
        ctes += chain_ctes(f"b{run_id}_w", seeds, steps, scenario_value(run_id, "threshold"), f"b{run_id}_edges", first)
        parts.append(
            "SELECT * FROM (WITH " + ",".join(ctes)
            + f"\nSELECT {run_id} AS run_id, dggid, state, sumr, nburn FROM b{run_id}_w{steps})"
        )
    return "\nUNION ALL\n".join(parts)


SCENARIO_BATCH_SQL = _batch_sql()
