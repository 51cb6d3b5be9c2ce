"""Jobs read stored clean tables exactly as they would have cleaned them."""

import os

import pytest

from hexflow.plans import detections, graph, runs
from hexflow.plans.inputs import Inputs, prepare_inputs

from helpers import normalise


def _rows(df):
    return normalise([tuple(r) for r in df.collect()])


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folders(request, spark, data_root, tmp_path_factory):
    raw = os.path.join(data_root, request.param)
    stored = prepare_inputs(spark, raw, str(tmp_path_factory.mktemp("prepared") / "inputs"))
    return raw, stored


def test_stored_tables_equal_cleaned(spark, folders):
    raw, stored = folders
    fresh, kept = Inputs(spark, raw), Inputs(spark, stored)
    assert kept.stored_dir is not None and kept.raw_dir == raw
    assert fresh.stored_dir is None
    for name in ["cells", "edges", "detections", "located", "wind"]:
        left, right = getattr(fresh, name), getattr(kept, name)
        assert left.schema == right.schema, name
        assert _rows(left) == _rows(right), name


@pytest.mark.parametrize("job", [
    detections.top_detected_cells,
    graph.fire_event_components,
    runs.main_terrain_run,
])
def test_jobs_agree_on_stored_inputs(spark, folders, job):
    raw, stored = folders
    assert _rows(job(spark, stored)) == _rows(job(spark, raw))


def test_existing_folder_is_refused(spark, folders):
    raw, stored = folders
    with pytest.raises(ValueError):
        prepare_inputs(spark, raw, stored)
