"""The spread engine against plain iteration, and its structural properties."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from hexflow.functions.kernels import terrain_kernel
from hexflow.operators.layers import build_edges
from hexflow.operators.step import transition
from hexflow.operators.triplets import edge_attributes
from hexflow.plans.inputs import Inputs
from hexflow.plans.runs import override_by_direction
from hexflow.plans.spread import make_runs, propagate, run_spread

STATE = ["dggid", "state", "sumr", "nburn"]


def _rows(df, digits=9):
    return sorted((r["dggid"], r["state"], round(r["sumr"], digits), r["nburn"]) for r in df.select(*STATE).collect())


def _plain_iteration(spark, cells, edges, seeds, kernel, threshold, steps):
    """Reference: the lazy single-run transition, every step written and read back."""
    folder = tempfile.mkdtemp(prefix="hexflow-plain-")
    attrs = edge_attributes(cells, edges, ("cid", "nb", "wind"))
    state = seeds.select("dggid").distinct().join(cells.select("dggid"), "dggid", "left_semi").select(
        "dggid", F.lit(1).alias("state"), F.lit(0.0).alias("sumr"), F.lit(0).cast("long").alias("nburn")
    )
    for t in range(1, steps + 1):
        path = f"{folder}/t={t}"
        transition(state, attrs, kernel, threshold).write.parquet(path)
        state = spark.read.parquet(path)
    return state


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    return Inputs(spark, os.path.join(data_root, "sf0.01"))


def test_engine_equals_plain_iteration_terrain(spark, inputs):
    edges = inputs.edges_at(1)
    seeds = inputs.ignitions(7).select("dggid")
    expected = _plain_iteration(spark, inputs.cells, edges, seeds, terrain_kernel(), 0.4, 8)
    got = propagate(inputs.cells, edges, seeds, kernel="terrain", threshold=0.4, steps=8)
    assert _rows(got) == _rows(expected)
    assert got.where(F.col("state") > 0).count() > 7


def test_engine_equals_plain_iteration_wind(spark, inputs):
    edges = override_by_direction(inputs.test_edges.where(F.col("hour") == 1))
    seeds = inputs.ignitions(2).select("dggid")
    kernel = F.exp(F.lit(0.3) * F.col("wind"))
    expected = _plain_iteration(spark, inputs.cells, edges, seeds, kernel, 0.6, 12)
    got = propagate(inputs.cells, edges, seeds, kernel=lambda first: kernel, threshold=0.6, steps=12)
    assert _rows(got) == _rows(expected)


def test_batch_equals_separate_runs(spark, inputs):
    edges = inputs.edges
    seeds = inputs.ignitions().where(F.col("run_id").isin(7, 9)).select("run_id", "dggid")
    params = [
        {"run_id": 7, "preset": "terrain", "threshold": 0.4, "steps": 6, "hour": 1},
        {"run_id": 9, "preset": "combined", "threshold": 0.5, "steps": 4, "hour": 3, "wind_coef": 0.3},
    ]
    batch = run_spread(spark, inputs.cells, edges, seeds, make_runs(spark, params)).final()
    for p in params:
        alone = run_spread(spark, inputs.cells, edges, seeds.where(F.col("run_id") == p["run_id"]),
                           make_runs(spark, [p])).final()
        assert _rows(batch.where(F.col("run_id") == p["run_id"])) == _rows(alone)


def test_resume_equals_uninterrupted_and_state_never_decreases(spark, inputs):
    edges = inputs.edges_at(1)
    seeds = inputs.ignitions(7).select(F.lit(0).cast("long").alias("run_id"), "dggid")
    runs = make_runs(spark, [{"run_id": 0, "threshold": 0.4, "steps": 9}])
    whole = run_spread(spark, inputs.cells, edges, seeds, runs)
    work = tempfile.mkdtemp(prefix="hexflow-resume-")
    run_spread(spark, inputs.cells, edges, seeds, runs, work_dir=work, stop_after=4)
    resumed = run_spread(spark, inputs.cells, edges, seeds, runs, work_dir=work)
    assert _rows(resumed.final()) == _rows(whole.final())
    before = whole.after(5).select("dggid", F.col("state").alias("s0"), F.col("sumr").alias("r0"))
    after = whole.after(6).select("dggid", F.col("state").alias("s1"), F.col("sumr").alias("r1"))
    joined = before.join(after, "dggid", "left")
    assert joined.where(F.col("s1").isNull()).count() == 0
    assert joined.where((F.col("s1") < F.col("s0")) | (F.col("r1") < F.col("r0") - 1e-12)).count() == 0


@pytest.mark.parametrize("steps", [1, 2, 5])
def test_uniform_kernel_reaches_hexagonal_rings(spark, steps):
    # Made-up full hexagonal lattice of radius 9 around the origin cell.
    radius = 9
    cells = spark.createDataFrame(
        [(1000 * (i + 50) + (j + 50), i, j, 0.0, 1)
         for i in range(-radius, radius + 1) for j in range(-radius, radius + 1) if abs(i + j) <= radius],
        "dggid BIGINT, i BIGINT, j BIGINT, dem DOUBLE, luse INT",
    )
    edges = build_edges(cells).withColumn("wind", F.lit(0.0))
    seeds = cells.where((F.col("i") == 0) & (F.col("j") == 0)).select("dggid")
    final = propagate(cells, edges, seeds, kernel=lambda first: F.lit(1.0), threshold=0.5, steps=steps)
    assert final.where(F.col("state") > 0).count() == 3 * steps * (steps + 1) + 1


def test_small_operators_on_made_up_rows(spark):
    from hexflow.operators.neighbours import append_snapshot, attach_geometry, project_cells, rescale_step

    # Made-up state and cell rows; cell 3 is missing from the cell table.
    state = spark.createDataFrame([(1, 1, 0.0, 0), (3, 0, 0.5, 2)], "dggid BIGINT, state INT, sumr DOUBLE, nburn BIGINT")
    cells = spark.createDataFrame([(1, 4, 5, "POLYGON ((0 0, 1 0, 0 1, 0 0))")], "dggid BIGINT, i BIGINT, j BIGINT, wkt STRING")
    geo = {r["dggid"]: (r["i"], r["wkt"]) for r in attach_geometry(state, cells).collect()}
    assert geo[1][0] == 4 and geo[3] == (None, None)
    history = append_snapshot(append_snapshot(None, state, 0), state, 10)
    assert sorted(r["step"] for r in history.collect()) == [0, 0, 10, 10]
    assert sorted(r["ordinal"] for r in rescale_step(history).collect()) == [0, 0, 1, 1]
    assert project_cells(cells, {"nb": "dggid", "row": "j"}).columns == ["nb", "row"]


def test_edges_stay_in_their_buckets(spark, inputs):
    from hexflow.operators.front import front_totals, starting_front
    from hexflow.plans.spread import stored_edges

    edges = edge_attributes(inputs.cells, inputs.edges, ("cid", "nb", "hour", "wind")).withColumn("n_in", F.lit(6).cast("long"))
    table = stored_edges(spark, edges, tempfile.mkdtemp(prefix="hexflow-buckets-") + "/edges")
    front = starting_front(inputs.ignitions().select("run_id", "dggid"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the fresh cells were too many to broadcast
    try:
        for hour in (F.lit(1), F.when(F.col("run_id") == 7, 1).otherwise(2)):
            totals = front_totals(front, spark.table(table), terrain_kernel(), {"hour": hour})
            plan = totals._jdf.queryExecution().executedPlan().toString()
            assert "SortMergeJoin" in plan
            edge_side = plan[plan.index("SortMergeJoin"):].rsplit("Sort [", 1)[1]
            assert "FileScan" in edge_side and "Exchange" not in edge_side
            assert totals.count() > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.sql(f"DROP TABLE {table}")


def test_buckets_grow_with_runs_and_many_fresh_cells_are_not_broadcast(spark, inputs, monkeypatch):
    from hexflow.operators.front import front_totals, starting_front
    from hexflow.plans import spread
    from hexflow.session import list_dir

    edges = edge_attributes(inputs.cells, inputs.edges_at(1), ("cid", "nb", "hour", "wind")).withColumn("n_in", F.lit(6).cast("long"))
    monkeypatch.setattr(spread, "EDGES_PER_BUCKET", edges.count())
    root = tempfile.mkdtemp(prefix="hexflow-buckets-")
    table = spread.stored_edges(spark, edges, f"{root}/edges", n_runs=5)
    try:
        assert list_dir(spark, root) == ["edges-5"]
        front = starting_front(inputs.ignitions().select("run_id", "dggid"))
        few, many = (front_totals(front, spark.table(table), terrain_kernel(), {"hour": F.lit(1)}, many_fresh=m) for m in (False, True))
        plan = many._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin" in plan and "Broadcast" not in plan
        assert sorted(map(str, few.collect())) == sorted(map(str, many.collect()))
    finally:
        spark.sql(f"DROP TABLE {table}")


def test_a_small_front_is_written_by_one_task(spark, inputs):
    runs = make_runs(spark, [{"run_id": 1, "steps": 3}])
    seeds = inputs.ignitions(7).select(F.lit(1).cast("long").alias("run_id"), "dggid")
    result = run_spread(spark, inputs.cells, inputs.edges_at(1), seeds, runs)
    written = result.states().where(F.col("t") > 0).select("t", F.input_file_name().alias("file")).distinct()
    assert [r["count"] for r in written.groupBy("t").count().orderBy("t").collect()] == [1, 1, 1]


def test_edges_are_read_around_each_fire_and_ranges_rarely_change(spark):
    from hexflow.plans.spread import widened_spans, within

    # Two made-up fires far apart; the first grows by 100 ids at either end with each transition.
    ranges, seen = {}, []
    for t in range(1, 60):
        spans = {1: (50_000 - 100 * t, 50_000 + 100 * t), 2: (900_000, 900_010)}
        ranges = widened_spans(spans, ranges)
        assert all(ranges[r][0] <= lo and hi <= ranges[r][1] for r, (lo, hi) in spans.items())
        seen.append(dict(ranges))
    assert sum(a != b for a, b in zip(seen, seen[1:])) <= 5
    assert list(widened_spans({2: (900_000, 900_010)}, ranges)) == [2]
    ids = spark.range(0, 1_000_000, 1000).toDF("cid")
    assert ids.where(within(F.col("cid"), list(ranges.values())) & F.col("cid").between(100_000, 890_000)).count() == 0
    assert ids.where(within(F.col("cid"), [(5000, 7000), (0, 2000), (6000, 9000)])).count() == 8
    assert ids.where(within(F.col("cid"), [])).count() == 0


def test_edges_of_one_hour_lie_together(spark, inputs):
    from hexflow.plans.spread import stored_edges

    root = tempfile.mkdtemp(prefix="hexflow-hours-")
    table = stored_edges(spark, inputs.edges.select("cid", "nb", "hour"), f"{root}/edges")
    stored = [(r.hour, r.cid) for r in spark.table(table).coalesce(1).collect()]
    spark.sql(f"DROP TABLE {table}")
    assert len({hour for hour, _ in stored}) > 1 and stored == sorted(stored)
