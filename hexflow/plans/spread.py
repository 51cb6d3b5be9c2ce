"""The spread engine: many runs of the threshold process in one job.

A *run* is one row of a small parameter table::

    run_id BIGINT, preset STRING, threshold DOUBLE, steps INT,
    wind_coef DOUBLE, hour INT, snapshot_every INT

and its seeds are rows ``(run_id, dggid)``.  All runs advance together: the
run id is part of every join and grouping key, including the per-run maximum
``M``, so runs never influence each other and a batch equals running each
scenario alone.  A run stops after its own ``steps`` transitions.

Every transition's working set is written to ``<work_dir>/state/t=<n>``,
without cells that settled earlier (:mod:`hexflow.operators.front`); these are
found where they settled.  That cuts the lineage (an uncut plan would grow with
every transition), gives the planner true sizes, survives executor loss, and
makes the run resumable: on start the engine finds the last completed
transition and continues from it, redoing only a transition that was under way.

Edges are stored in buckets by ``cid``, so a transition whose fresh cells
are too many to broadcast moves those cells to the edges, never the edges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hexflow.functions.kernels import preset_kernel
from hexflow.operators.front import (
    FRONT_SCHEMA,
    advance_front,
    front_summaries,
    front_totals,
    starting_front,
    stored_summaries,
)
from hexflow.operators.step import per_run
from hexflow.operators.triplets import edge_attributes
from hexflow.session import list_dir, new_work_dir, path_exists

RUN_COLUMNS = ["run_id", "preset", "threshold", "steps", "wind_coef", "hour", "snapshot_every"]

# Edges that one bucket of the edge table holds, counted once for each run: a task
# sends the news of all runs along the edges of its bucket.
EDGES_PER_BUCKET = 500_000

# Up to so many fresh cells are copied to every executor; more are sent to the buckets.
MOST_COPIED_CELLS = 50_000

# Rows that one task of a transition takes, cells and news together: a small front
# is not spread over as many tasks and files as a large one.
ROWS_PER_TASK = 100_000

# Edges out of a cell of the hexagonal grid.
EDGES_PER_CELL = 6

KernelFactory = Callable[[bool], Column]


def default_kernel(first_step: bool) -> Column:
    """The preset kernel of each run, read from the run's parameter columns."""
    return preset_kernel(F.col("preset"), F.col("wind_coef"), first_step)


def make_runs(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A run table from parameter dicts (missing keys take neutral defaults)."""
    defaults = {"preset": "terrain", "threshold": 0.4, "steps": 1, "wind_coef": 0.0, "hour": 1, "snapshot_every": None}
    full = [{**defaults, **r} for r in rows]
    schema = (
        "run_id BIGINT, preset STRING, threshold DOUBLE, steps INT, wind_coef DOUBLE, hour INT, snapshot_every INT"
    )
    return spark.createDataFrame([tuple(r[c] for c in RUN_COLUMNS) for r in full], schema)


def completed_transitions(spark: SparkSession, state_root: str) -> list[int]:
    """Transitions whose working set was fully written (has a ``_SUCCESS`` marker)."""
    done = []
    for name in list_dir(spark, state_root):
        if name.startswith("t=") and path_exists(spark, f"{state_root}/{name}/_SUCCESS"):
            done.append(int(name[2:]))
    return sorted(done)


@dataclass
class SpreadResult:
    spark: SparkSession
    work_dir: str

    @property
    def state_root(self) -> str:
        return f"{self.work_dir}/state"

    def runs(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.work_dir}/runs")

    def edges(self, hour: int) -> DataFrame | None:
        """``(cid, nb)``: the edges between cells at an hour that a run used, as stored for it; None for other hours."""
        stored = [n for n in list_dir(self.spark, self.work_dir) if n.startswith("edges-") and path_exists(self.spark, f"{self.work_dir}/{n}/_SUCCESS")]
        if not stored or self.runs().where(F.col("hour") == hour).isEmpty():
            return None
        return self.spark.read.parquet(f"{self.work_dir}/{stored[0]}").where(F.col("hour") == hour).select("cid", "nb")

    def states(self) -> DataFrame:
        """All stored rows with the transition ``t`` that wrote them; a ``settled`` row holds from then on."""
        return self.spark.read.schema(f"{FRONT_SCHEMA}, t INT").parquet(self.state_root)

    def at(self, moments: list[tuple[int, int, int]]) -> DataFrame:
        """``(run_id, step, dggid, state, sumr, nburn)`` for moments ``(run_id, step, t)``: the run after ``t`` transitions."""
        if not moments:
            moments = [(None, None, None)]  # matches no run
        wanted = self.spark.createDataFrame(moments, "run_id BIGINT, step INT, at INT")
        rows = self.states().where(F.col("settled") | F.col("t").isin([at for _, _, at in moments]))
        valid = (F.col("t") == F.col("at")) | (F.col("settled") & (F.col("t") < F.col("at")))
        return rows.join(F.broadcast(wanted), "run_id").where(valid).select("run_id", "step", "dggid", "state", "sumr", "nburn")

    def after(self, t: int) -> DataFrame:
        """``(run_id, dggid, state, sumr, nburn)`` after transition ``t``, of runs that have as many."""
        return self.at([(r.run_id, t, t) for r in self.runs().collect() if r.steps >= t]).drop("step")

    def final(self) -> DataFrame:
        """``(run_id, dggid, state, sumr, nburn)`` after each run's last transition."""
        return self.at([(r.run_id, r.steps, r.steps) for r in self.runs().collect()]).drop("step")

    def labels(self) -> list[tuple[int, int, int]]:
        """Snapshots as ``(run_id, step, t)``.

        Label 0 holds the working set after one transition; label ``k``, for
        each positive multiple of the run's ``snapshot_every`` up to
        ``steps - 1``, holds it after ``k`` transitions.
        """
        found = []
        for r in self.runs().collect():
            if r.steps >= 1:
                found.append((r.run_id, 0, 1))
            if r.snapshot_every and r.snapshot_every > 0:
                found.extend((r.run_id, k, k) for k in range(r.snapshot_every, r.steps, r.snapshot_every))
        return found

    def history(self) -> DataFrame:
        """Snapshots ``(run_id, step, dggid, state, sumr, nburn)`` at the :meth:`labels`."""
        return self.at(self.labels())


def widened_spans(spans: dict[int, tuple[int, int]], before: dict[int, tuple[int, int]]) -> dict[int, tuple[int, int]]:
    """A wider range of ids for each run's span, the one of ``before`` as long as the span lies in it.

    A growing fire leaves its range only a few times, so most transitions have the same
    filter and run code that Spark has compiled already.
    """
    return {run: before[run] if run in before and before[run][0] <= lo and hi <= before[run][1] else (2 * lo - hi - 1, 2 * hi - lo + 1)
            for run, (lo, hi) in spans.items()}


def within(column: Column, ranges: list[tuple[int, int]]) -> Column:
    """Whether a value lies in one of the ``ranges``; those that overlap count as one."""
    merged: list[tuple[int, int]] = []
    for lo, hi in sorted(ranges):
        if merged and lo <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(hi, merged[-1][1]))
        else:
            merged.append((lo, hi))
    found = F.lit(False)
    for lo, hi in merged:
        found = found | column.between(lo, hi)
    return found


def stored_edges(spark: SparkSession, edges: DataFrame, path: str, n_runs: int = 1) -> str:
    """Write ``edges`` to ``path`` in buckets by ``cid``, unless they are there; the name of a table over them.

    ``n_runs`` runs will use them at the same time.
    The number of buckets stands in the path, so that a resumed run finds it.
    """
    parent, name = path.rsplit("/", 1)
    done = [n for n in list_dir(spark, parent) if n.startswith(f"{name}-") and path_exists(spark, f"{parent}/{n}/_SUCCESS")]
    if not done:
        edges = edges.persist(StorageLevel.MEMORY_AND_DISK)  # derived once, to count and to write them
    buckets = int(done[0].rsplit("-", 1)[1]) if done else max(1, -(-edges.count() * n_runs // EDGES_PER_BUCKET))
    location = f"{path}-{buckets}"
    table = f"hexflow_edges_{hashlib.sha256(location.encode()).hexdigest()[:20]}"
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in edges.schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
              f"CLUSTERED BY (cid) SORTED BY (hour, cid) INTO {buckets} BUCKETS LOCATION '{location}'")
    if not done:
        edges.repartition(buckets, "cid").write.insertInto(table, overwrite=True)
        edges.unpersist()
    return table


def run_spread(
    spark: SparkSession,
    cells: DataFrame,
    edges: DataFrame,
    seeds: DataFrame,
    runs: DataFrame,
    *,
    kernel: KernelFactory = default_kernel,
    m: float = 1.0,
    work_dir: str | None = None,
    stop_after: int | None = None,
) -> SpreadResult:
    """Run every run of ``runs`` from its seeds and return the stored result.

    ``cells``: clean cells ``(dggid, dem, luse)``; ``edges``: ``(cid, nb,
    hour, wind)`` for every hour the runs use; ``seeds``: ``(run_id,
    dggid)``, where ids that are not cells are ignored and repeats count
    once.  ``kernel(first_step)`` returns the edge-weight column; the
    default reads each run's preset.  When ``work_dir`` already holds
    completed transitions of the same job, the run resumes after the last
    one.  ``stop_after`` ends the job after that many transitions (a run can
    be continued later with the same ``work_dir``).
    """
    work = work_dir or new_work_dir(spark, "spread")
    result = SpreadResult(spark, work)
    runs_path = f"{work}/runs"
    if not path_exists(spark, f"{runs_path}/_SUCCESS"):
        runs.select(*RUN_COLUMNS).write.mode("overwrite").parquet(runs_path)
    run_table = result.runs()
    # The run table is a parameter table (a few rows); its values are inlined.
    params = {r["run_id"]: r.asDict() for r in run_table.collect()}
    max_steps = max((p["steps"] for p in params.values()), default=0)
    run_columns = {
        name: per_run({rid: p[name] for rid, p in params.items()})
        for name in ("hour", "preset", "wind_coef")
    }
    threshold = per_run({rid: float(p["threshold"]) for rid, p in params.items()})

    used = edges.where(F.col("hour").isin(sorted({p["hour"] for p in params.values()})))
    weighted = edge_attributes(cells, used, ("cid", "nb", "hour", "wind")).withColumn(
        "n_in", F.count(F.lit(1)).over(Window.partitionBy("hour", "nb")))
    edge_table = stored_edges(spark, weighted, f"{work}/edges", len(params))

    state_root = result.state_root
    done = completed_transitions(spark, state_root)
    if 0 not in done:
        start = seeds.select("run_id", "dggid").distinct().join(cells.select("dggid"), "dggid", "left_semi")
        starting_front(start.where(F.col("run_id").isin(list(params)))).write.mode("overwrite").parquet(f"{state_root}/t=0")
        done = [0]

    last = max(done)
    target = max_steps if stop_after is None else min(max_steps, stop_after)
    summaries, spans = None, {}
    for t in range(last + 1, target + 1):
        live = [rid for rid, p in params.items() if p["steps"] >= t]
        front = spark.read.schema(FRONT_SCHEMA).parquet(f"{state_root}/t={t - 1}").where(F.col("run_id").isin(live) & ~F.col("settled"))
        if summaries is None:
            summaries = stored_summaries(front)
        # Only edges of cells around each run's fresh ids are read: each bucket
        # is sorted by hour and source, so the pushed-down hours and ranges skip all
        # others: once a batch's short runs have ended, those of their hours too.
        spans = widened_spans({rid: s[1:3] for rid, s in summaries.items() if rid in live and s[1] is not None}, spans)
        many_fresh = sum(s[3] for rid, s in summaries.items() if rid in live) > MOST_COPIED_CELLS
        in_range = F.col("hour").isin(sorted({params[rid]["hour"] for rid in live})) & within(F.col("cid"), list(spans.values()))
        # After the first transition a kernel may change once; weights are then sent again.
        resend = t <= 2
        rows = sum(s[4] + EDGES_PER_CELL * s[3] for rid, s in summaries.items() if rid in live)
        # The totals are cached so that the per-run summary and the new
        # state read the edges once; a lost cached block is recomputed from
        # the stored previous state.
        totals = front_totals(front, spark.table(edge_table).where(in_range), kernel(t == 1), run_columns, resend,
                              many_fresh).coalesce(max(1, -(-rows // ROWS_PER_TASK))).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            before = {} if resend else {rid: s[0] for rid, s in summaries.items()}
            summaries = {rid: (max((w for w in (s[0], before.get(rid)) if w is not None), default=None), *s[1:])
                         for rid, s in front_summaries(totals).items()}
            largest = per_run({rid: s[0] for rid, s in summaries.items()}).cast("double")
            advance_front(totals, largest, threshold, m).write.mode("overwrite").parquet(f"{state_root}/t={t}")
        finally:
            totals.unpersist()
    spark.sql(f"DROP TABLE {edge_table}")  # the files stay
    return result


def single_run(cells: DataFrame, edges: DataFrame, seeds: DataFrame, *, preset: str = "terrain",
               threshold: float = 0.4, steps: int = 1, wind_coef: float = 0.0,
               kernel: KernelFactory = default_kernel, m: float = 1.0,
               work_dir: str | None = None) -> SpreadResult:
    """One run over one edge slice: ``edges`` need no ``hour`` column."""
    spark = cells.sparkSession
    runs = make_runs(spark, [{"run_id": 0, "preset": preset, "threshold": threshold, "steps": steps,
                              "wind_coef": wind_coef, "hour": 0}])
    hourly = edges.withColumn("hour", F.lit(0))
    seeded = seeds.select(F.lit(0).cast("long").alias("run_id"), "dggid")
    return run_spread(spark, cells, hourly, seeded, runs, kernel=kernel, m=m, work_dir=work_dir)


def propagate(cells: DataFrame, edges: DataFrame, seeds: DataFrame, kernel: KernelFactory | str = "terrain",
              threshold: float = 0.4, steps: int = 1, m: float = 1.0, wind_coef: float = 0.0) -> DataFrame:
    """Final working set ``(dggid, state, sumr, nburn)`` of one run.

    ``kernel`` is a preset name or a factory ``first_step -> Column``.
    """
    if isinstance(kernel, str):
        result = single_run(cells, edges, seeds, preset=kernel, threshold=threshold, steps=steps,
                            wind_coef=wind_coef, m=m)
    else:
        result = single_run(cells, edges, seeds, threshold=threshold, steps=steps, kernel=kernel, m=m)
    return result.final().drop("run_id")
