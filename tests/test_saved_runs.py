"""Saved runs are found again, and histories kept as changes lose nothing."""

import os
import shutil
import tempfile

import pytest

from hexflow.operators.history import first_labels, history_changes, history_from_changes
from hexflow.plans import products, runs
from hexflow.plans.inputs import Inputs


def test_second_call_repeats_no_transition(spark, data_root, monkeypatch):
    data_dir, store = tempfile.mkdtemp(prefix="hexflow-tables-"), tempfile.mkdtemp(prefix="hexflow-store-")
    for name in os.listdir(os.path.join(data_root, "sf0.001")):
        source = os.path.join(data_root, "sf0.001", name)
        shutil.copytree(source, f"{data_dir}/{name}") if os.path.isdir(source) else shutil.copy(source, data_dir)
    first = {q: sorted(map(tuple, q(spark, data_dir, store).collect()), key=str) for q in (products.main_run_products, products.sensitivity_study)}
    assert all(first.values())

    def no_run(*args, **kwargs):
        raise AssertionError("computed again")

    monkeypatch.setattr(runs, "run_spread", no_run)
    for query, rows in first.items():
        assert sorted(map(tuple, query(spark, data_dir, store).collect()), key=str) == rows
    # Other data, here a table written again, is another run.
    cells = f"{data_dir}/grid_cells.parquet"
    spark.read.parquet(cells).limit(50).write.parquet(f"{data_dir}/some")
    spark.read.parquet(f"{data_dir}/some").write.mode("overwrite").parquet(cells)
    with pytest.raises(AssertionError, match="computed again"):
        products.main_run_products(spark, data_dir, store)


def test_changes_hold_the_whole_history(spark, data_root):
    study = runs.saved_wind_study(spark, Inputs(spark, os.path.join(data_root, "sf0.01")))
    history = study.history().select("run_id", "step", "dggid", "state")
    changes = history_changes(history)
    labels = spark.createDataFrame([m[:2] for m in study.labels()], "run_id BIGINT, step INT")
    assert changes.count() < history.count()
    assert sorted(map(tuple, history_from_changes(changes, labels).collect())) == sorted(map(tuple, history.collect()))


def test_first_labels_on_made_up_rows(spark):
    history = spark.createDataFrame([(1, 0, 5, 0), (1, 10, 5, 1), (1, 20, 5, 4), (1, 30, 5, 4), (1, 10, 6, 0), (2, 0, 5, 4)],
                                    "run_id BIGINT, step INT, dggid BIGINT, state INT")
    got = {tuple(r) for r in first_labels(history_changes(history)).collect()}
    assert got == {(1, 5, 0, 10, 20), (1, 6, 10, None, None), (2, 5, 0, 0, 0)}


def test_ensemble_covers_every_cell(spark, data_root, monkeypatch):
    monkeypatch.setattr(runs, "ENSEMBLE_MEMBERS", 3)
    data_dir = os.path.join(data_root, "sf0.001")
    rows = runs.reach_probability_ensemble(spark, data_dir).collect()
    assert {r.dggid for r in rows} == {r.dggid for r in Inputs(spark, data_dir).cells.select("dggid").collect()}
    assert all(r.reach_probability == r.n_reached / 3 for r in rows) and any(r.n_reached for r in rows)


def test_products_take_the_edges_and_cells_of_their_run(spark, data_root, monkeypatch):
    inputs = Inputs(spark, os.path.join(data_root, "sf0.001"))
    result = runs.main_run(spark, inputs)
    final = result.final().select("dggid", "state").where("dggid % 2 = 0")  # the whole of this small grid has burnt
    edges = result.edges(1)
    assert sorted(map(tuple, edges.collect())) == sorted(map(tuple, inputs.cell_edges_at(1).select("cid", "nb").collect()))
    assert result.edges(2) is None
    monkeypatch.setattr(Inputs, "cell_edges_at", lambda *args: pytest.fail("edges derived again"))
    assert runs.front_cells(inputs, result, final).count() > 0
    assert "grid_cells" not in inputs.cells.inputFiles()[0]


def test_days_with_detections_need_no_chosen_rows(spark, data_root):
    for folder in ("sf0.01", "odd"):
        inputs = Inputs(spark, os.path.join(data_root, folder))
        window = inputs.scenario(runs.MAIN_RUN)
        days = window["window_start"], window["window_end"]
        placed = inputs.located_between(*days).where("dggid IS NOT NULL").select("dggid", "acq_date").distinct()
        assert {tuple(r) for r in inputs.detection_days(*days).collect()} == {tuple(r) for r in placed.collect()}
