"""Graph operators against plain Python search on the same edges."""

import math
import os
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from hexflow.operators.graph import connected_components, hop_distances
from hexflow.plans.inputs import Inputs
from hexflow.plans.risk import ignition_risk_model


def _edges(inputs):
    return [(r["cid"], r["nb"]) for r in inputs.cell_edges_at(1).select("cid", "nb").collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hop_distances_equal_breadth_first_search(spark, data_root, folder):
    inputs = Inputs(spark, os.path.join(data_root, folder))
    edges = _edges(inputs)
    out = defaultdict(list)
    for a, b in edges:
        out[a].append(b)
    sources = sorted({r["dggid"] for r in inputs.ignitions().join(inputs.cells, "dggid", "left_semi").collect()})
    expected = {s: 0 for s in sources}
    queue = deque(sources)
    while queue:
        u = queue.popleft()
        for v in out[u]:
            if v not in expected:
                expected[v] = expected[u] + 1
                queue.append(v)
    ids = spark.createDataFrame([(s,) for s in sources], "dggid BIGINT")
    got = {r["dggid"]: r["hops"] for r in hop_distances(ids, inputs.cell_edges_at(1)).collect()}
    assert got == expected
    limited = {r["dggid"]: r["hops"] for r in hop_distances(ids, inputs.cell_edges_at(1), max_hops=2).collect()}
    assert limited == {k: v for k, v in expected.items() if v <= 2}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_components_equal_union_find(spark, data_root, folder):
    inputs = Inputs(spark, os.path.join(data_root, folder))
    peak_day = inputs.located.where(F.col("dggid").isNotNull() & (F.col("acq_date") == F.lit("2019-07-23").cast("date")))
    nodes = sorted({r["dggid"] for r in peak_day.select("dggid").collect()})
    node_set = set(nodes)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in _edges(inputs):
        if a in node_set and b in node_set:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    expected = {n: min(members) for members in groups.values() for n in members}
    ids = spark.createDataFrame([(n,) for n in nodes], "dggid BIGINT")
    got = {r["dggid"]: r["component"] for r in connected_components(ids, inputs.cell_edges_at(1)).collect()}
    assert got == expected


def test_components_of_a_made_up_graph(spark):
    # Made-up graph: a chain 1-2-3 given one way, a pair 10-11 given both ways, isolated 20, and
    # an edge to 99, which is not a listed node.
    nodes = spark.createDataFrame([(n,) for n in (1, 2, 3, 10, 11, 20)], "dggid BIGINT")
    edges = spark.createDataFrame([(3, 2), (2, 1), (10, 11), (11, 10), (20, 99)], "cid BIGINT, nb BIGINT")
    got = {r["dggid"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 10: 10, 11: 10, 20: 20}


def test_risk_model_beats_the_base_rate_on_held_out_cells(spark, data_root):
    scored = ignition_risk_model(spark, os.path.join(data_root, "sf0.01"))
    rows = scored.collect()
    assert len(rows) == Inputs(spark, os.path.join(data_root, "sf0.01")).cells.count()
    assert all(0.0 <= r["probability"] <= 1.0 and 0.0 <= r["next_year_probability"] <= 1.0 for r in rows)
    train = [r for r in rows if r["split"] == "train"]
    test = [r for r in rows if r["split"] == "test"]
    assert test and train
    base = sum(r["fired_next_year"] for r in train) / len(train)

    def log_loss(probs):
        eps = 1e-9
        return -sum(math.log(max(p, eps)) if r["fired_next_year"] else math.log(max(1 - p, eps))
                    for r, p in zip(test, probs)) / len(test)

    assert log_loss([r["probability"] for r in test]) <= log_loss([base] * len(test)) + 0.02


def test_links_left_shrink_from_round_to_round(spark):
    """A 30 x 30 lattice and a chain: later rounds together move less than twice the first one's links."""
    from hexflow.session import list_dir, new_work_dir

    lattice = [(30 * i + j, 30 * k + m) for i in range(30) for j in range(30) for k, m in ((i + 1, j), (i, j + 1), (i + 1, j - 1))
               if k < 30 and 0 <= m < 30]
    chain = [(k + 1, k) for k in range(2000, 2020)]
    edges = spark.createDataFrame(lattice + chain, "cid BIGINT, nb BIGINT")
    nodes = spark.createDataFrame([(k,) for k in [*range(900), *range(2000, 2021), 5000]], "dggid BIGINT")
    work = new_work_dir(spark, "components")
    got = {r["dggid"]: r["component"] for r in connected_components(nodes, edges, work).collect()}
    assert got == {k: 0 for k in range(900)} | {k: 2000 for k in range(2000, 2021)} | {5000: 5000}
    counts = [spark.read.parquet(f"{work}/{n}").count() for n in list_dir(spark, work) if n.startswith("links-")]
    assert max(counts) == len(lattice) + len(chain) and sum(counts) < 3 * max(counts)
