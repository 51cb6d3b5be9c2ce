"""Lost cells and unknown values of a cell table."""

from pyspark.sql import functions as F

from hexflow.operators.gaps import fill_from_nearest, lost_cells


def test_lost_cells_need_one_free_position(spark):
    cells = spark.createDataFrame([(1, 0, 0), (2, 2, 0), (3, 0, 1)], "dggid long, i long, j long")
    edges = spark.createDataFrame([
        (1, 10, 1), (2, 10, 4),  # both name (1, 0)
        (1, 11, 3), (2, 11, 1),  # two positions
        (1, 12, 6),  # where cell 3 is
        (1, 13, 5), (1, 14, 5),  # both at (-1, 1)
        (1, 15, 7), (1, 16, 2), (99, 17, 1), (1, 3, 6),  # no direction, no samples, from no cell, a cell
    ], "cid long, nb long, direction int")
    sampled = spark.createDataFrame([(n,) for n in (3, 10, 11, 12, 13, 14, 15, 17, 18)], "dggid long")
    got = {r.dggid: (r.i, r.j, r.reason) for r in lost_cells(cells, edges, sampled).collect()}
    assert got.pop(10) == (1, 0, None)
    assert {n: r[2] for n, r in got.items()} == {
        11: "several positions", 12: "position of another cell", 13: "position of another cell", 14: "position of another cell"}


def test_nearest_values_across_wide_gaps(spark):
    known = {(0, 0): 4, (-3, 3): 2, (40, -7): 8, (40, 9): 8, (41, -60): 2}
    unknown = [(1, 0), (-1, 1), (-2, 1), (17, 0), (23, -2), (40, 1), (300, 300), (-90, -5)]
    rows = [(n, i, j, known.get((i, j))) for n, (i, j) in enumerate([*known, *unknown])]
    cells = spark.createDataFrame(rows, "dggid long, i long, j long, v int")
    mean = {r.dggid: r.v for r in fill_from_nearest(cells.withColumn("v", F.col("v").cast("double")), "v", F.avg("v")).collect()}
    mode = {r.dggid: r.v for r in fill_from_nearest(cells, "v", F.mode("v", deterministic=True)).collect()}
    assert set(mean) == set(mode) == set(range(len(known), len(rows)))
    for n, i, j, _ in rows[len(known):]:
        steps = {(a, b): max(abs(a - i), abs(b - j), abs(a - i + b - j)) for a, b in known}
        near = [known[p] for p, s in steps.items() if s == min(steps.values())]
        assert mean[n] == sum(near) / len(near)
        assert mode[n] == min(near, key=lambda v: (-near.count(v), v))


def test_nothing_to_fill_from(spark):
    cells = spark.createDataFrame([(1, 0, 0, None)], "dggid long, i long, j long, v double")
    assert fill_from_nearest(cells, "v", F.avg("v")).isEmpty()
    assert fill_from_nearest(cells.limit(0), "v", F.avg("v")).isEmpty()
