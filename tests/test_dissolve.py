"""Dissolving cells into polygons: made-up lattices, and the main run's perimeters against a plain search."""

import os
import random
import re

import pytest
from helpers import duckdb_rows

from hexflow.operators.dissolve import dissolve_cells
from hexflow.operators.layers import DIRECTION_OFFSETS
from hexflow.plans import products


def area(ring):
    return abs(sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in zip(ring, ring[1:]))) / 2


def rings_of(wkt):
    return [[tuple(map(float, p.split())) for p in ring.split(", ")] for ring in re.findall(r"\(([^()]+)\)", wkt)]


def expected_patches(cells):
    """{smallest id: (cells, sides)} of rows (dggid, i, j, wkt), by a search over positions."""
    at = {(i, j): c for c, i, j, _ in cells}
    found, seen = {}, set()
    for start in at:
        patch, todo, sides = [], [start], 0
        while todo:
            p = todo.pop()
            if p in seen:
                continue
            seen.add(p)
            patch.append(at[p])
            around = [(p[0] + di, p[1] + dj) for di, dj in DIRECTION_OFFSETS.values()]
            sides += sum(q not in at for q in around)
            todo += [q for q in around if q in at]
        if patch:
            found[min(patch)] = (len(patch), sides)
    return found


def check(rows, cells):
    assert {r.patch_id: (r.n_cells, r.n_sides) for r in rows} == expected_patches(cells)
    total = sum(area(rings_of(wkt)[0]) for _, _, _, wkt in cells)
    covered = 0
    for r in rows:
        rings = rings_of(r.wkt)
        assert len(rings) == r.n_rings and sum(len(ring) - 1 for ring in rings) == r.n_sides
        assert all(ring[0] == ring[-1] for ring in rings)
        covered += area(rings[0]) - sum(map(area, rings[1:]))
    assert covered == pytest.approx(total, rel=1e-4)


def lattice_cell(dggid, i, j):
    x, y = 2 * i + j, 3 * j
    corners = [(x + 1, y + 1), (x, y + 2), (x - 1, y + 1), (x - 1, y - 1), (x, y - 2), (x + 1, y - 1), (x + 1, y + 1)]
    return dggid, i, j, "POLYGON ((" + ", ".join(f"{a} {b}" for a, b in corners) + "))"


COLUMNS = "dggid BIGINT, i BIGINT, j BIGINT, wkt STRING"


def test_lone_cell_hole_and_patch_within_it(spark):
    # Made-up cells: one alone, and two rings around an empty one, the inner ring missing.
    def distance(i, j):
        return max(abs(i), abs(j), abs(i + j))

    wide = [(i, j) for i in range(-3, 4) for j in range(-3, 4) if distance(i, j) in (0, 2, 3)]
    cells = [lattice_cell(100 + k, i, j) for k, (i, j) in enumerate(wide)] + [lattice_cell(7, 10, -3)]
    rows = dissolve_cells(spark.createDataFrame(cells, COLUMNS)).collect()
    check(rows, cells)
    assert sorted((r.n_cells, r.n_sides, r.n_rings) for r in rows) == [(1, 6, 1), (1, 6, 1), (30, 42 + 18, 2)]


def test_random_cells_and_none(spark):
    rng = random.Random(4)
    cells = [lattice_cell(5000 + 40 * i + j, i, j) for i in range(-12, 12) for j in range(-12, 12) if rng.random() < 0.6]
    check(dissolve_cells(spark.createDataFrame(cells, COLUMNS)).collect(), cells)
    assert dissolve_cells(spark.createDataFrame([], COLUMNS)).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_perimeters_of_the_main_run(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    check(products.fire_perimeters(spark, data_dir).collect(), duckdb_rows(data_dir, products.BURNT_CELLS_SQL)[1])


def test_corners_come_from_a_box_found_once_for_each_cell(spark):
    from hexflow.operators.dissolve import corner

    # A made-up pointy-top cell around (0, 0); side 1 begins at its north-eastern corner, side 4 at the south-western one.
    ring = [(2.0, 1.0), (0.0, 2.0), (-2.0, 1.0), (-2.0, -1.0), (0.0, -2.0), (2.0, -1.0), (2.0, 1.0)]
    rows = spark.createDataFrame([(d, ring, -2.0, 2.0, -2.0, 2.0) for d in range(1, 7)],
                                 "direction INT, vertices ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>, minx DOUBLE, maxx DOUBLE, miny DOUBLE, maxy DOUBLE")
    found = {r.direction: tuple(r["at"]) for r in rows.select("direction", corner(rows.direction).alias("at")).collect()}
    assert found == {1: (2.0, 1.0), 2: (2.0, -1.0), 3: (0.0, -2.0), 4: (-2.0, -1.0), 5: (-2.0, 1.0), 6: (0.0, 2.0)}
