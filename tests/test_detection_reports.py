"""Approximate detection reports against exact aggregates of the same placed detections."""

import os

import pytest
from pyspark.sql import functions as F

from hexflow.plans import detections
from hexflow.plans.inputs import Inputs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_cells_per_day_within_allowed_error(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    placed = Inputs(spark, data_dir).located.where(F.col("dggid").isNotNull())
    exact = {r["acq_date"]: r["n"] for r in placed.groupBy("acq_date").agg(F.count_distinct("dggid").alias("n")).collect()}
    approx = {r["acq_date"]: r["n_cells_est"] for r in detections.approx_distinct_cells_per_day(spark, data_dir).collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        allowed = 0.05 * n if n >= 100 else 5
        assert abs(approx[day] - n) <= allowed, (day, n, approx[day])


def test_frp_quantiles_are_close_in_rank(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    inputs = Inputs(spark, data_dir)
    fires = inputs.located.where(F.col("dggid").isNotNull() & (F.col("type") == 0) & F.col("frp").isNotNull())
    values = {}
    for r in fires.join(inputs.cells.select("dggid", "luse"), "dggid").select("luse", "frp").collect():
        values.setdefault(r["luse"], []).append(r["frp"])
    got = {r["luse"]: r for r in detections.approx_frp_quantiles_by_land_cover(spark, data_dir).collect()}
    assert set(got) == set(values)
    for luse, frp in values.items():
        frp.sort()
        n = len(frp)
        assert got[luse]["n"] == n
        for q, column in ((0.5, "p50"), (0.9, "p90")):
            rank = sum(1 for v in frp if v <= got[luse][column])
            assert abs(rank - q * n) <= max(1, 0.01 * n) + 1, (luse, column, rank, q * n)


def _runs_by_brute_force(pairs):
    """Per cell: (first, last, days, episodes, longest run) by walking its sorted distinct days."""
    days_of = {}
    for cell, day in pairs:
        if day is not None:
            days_of.setdefault(cell, set()).add(day)
    out = {}
    for cell, days in days_of.items():
        ordered = sorted(days)
        lengths, length = [], 1
        for prev, cur in zip(ordered, ordered[1:]):
            if (cur - prev).days == 1:
                length += 1
            else:
                lengths.append(length)
                length = 1
        lengths.append(length)
        out[cell] = (ordered[0], ordered[-1], len(ordered), len(lengths), max(lengths))
    return out


def test_day_runs_on_built_rows(spark):
    import datetime as dt

    d = dt.date
    pairs = [
        (1, d(2024, 1, 31)), (1, d(2024, 2, 1)), (1, d(2024, 2, 1)), (1, d(2024, 2, 2)),  # repeated day, month end
        (1, d(2024, 2, 4)), (1, None),
        (2, d(2024, 3, 1)),  # one day only
        (3, None),  # no dated detection at all
        (4, d(2024, 2, 28)), (4, d(2024, 2, 29)), (4, d(2024, 3, 1)), (4, d(2024, 3, 3)), (4, d(2024, 3, 4)),
    ]
    cell_days = spark.createDataFrame(pairs, "dggid long, acq_date date")
    got = {
        r["dggid"]: (r["first_day"], r["last_day"], r["n_days"], r["n_episodes"], r["longest_run"])
        for r in detections.day_runs(cell_days).collect()
    }
    assert got == _runs_by_brute_force(pairs)
    assert got[1] == (d(2024, 1, 31), d(2024, 2, 4), 4, 2, 3)
    assert got[4][3:] == (2, 3)


def test_fire_persistence_matches_brute_force(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    fires = Inputs(spark, data_dir).located.where(F.col("dggid").isNotNull() & (F.col("type") == 0))
    pairs = [(r["dggid"], r["acq_date"]) for r in fires.select("dggid", "acq_date").collect()]
    got = {
        r["dggid"]: (r["first_day"], r["last_day"], r["n_days"], r["n_episodes"], r["longest_run"])
        for r in detections.fire_persistence_by_cell(spark, data_dir).collect()
    }
    assert got == _runs_by_brute_force(pairs)


def test_detection_revisions_on_built_rows(spark, tmp_path):
    # Made-up detections: copies under two files, a null version, a time
    # without its leading zero, missing values on either side, an invalid row.
    rows = [
        # key A, January: two equal near-real-time copies, then the standard row
        (10.0, 20.0, "2019-01-05", "0905", "Aqua", 50, "6.1NRT", 10.0, "a.csv"),
        (10.0, 20.0, "2019-01-05", "905", "Aqua", 50, "6.1NRT", 10.0, "b.csv"),
        (10.0, 20.0, "2019-01-05", "0905", "Aqua", 60, "6.1", 12.0, "c.csv"),
        # key B, January: near real time only, power unknown
        (11.0, 21.0, "2019-01-06", "1200", "Terra", 40, "6.1NRT", None, "a.csv"),
        # key C, January: standard only
        (12.0, 22.0, "2019-01-07", "1300", "Terra", 70, "6.1", 3.0, "c.csv"),
        # key D, January: revised, but each side lacks one value
        (13.0, 23.0, "2019-01-08", "0100", "Aqua", None, "6.1NRT", 5.0, "a.csv"),
        (13.0, 23.0, "2019-01-08", "0100", "Aqua", 70, "6.1", None, "c.csv"),
        # key E, February: null version counts as near real time, then revised
        (14.0, 24.0, "2019-02-01", "0000", "Aqua", 30, None, 1.0, "a.csv"),
        (14.0, 24.0, "2019-02-01", "0000", "Aqua", 20, "6.1", 4.0, "c.csv"),
        # invalid latitude: quarantined, never counted
        (91.0, 24.0, "2019-02-01", "0000", "Aqua", 30, "6.1NRT", 1.0, "a.csv"),
    ]
    schema = (
        "latitude double, longitude double, acq_date string, acq_time string, satellite string, "
        "confidence int, version string, frp double, source_file string"
    )
    raw = spark.createDataFrame(rows, schema).withColumn("acq_date", F.to_date("acq_date"))
    raw = raw.withColumn("ingested_at", F.to_timestamp(F.lit("2021-01-01 00:00:00")))
    raw.write.parquet(str(tmp_path / "fire_detections.parquet"))

    got = {str(r["month"]): r.asDict() for r in detections.detection_revisions_by_month(spark, str(tmp_path)).collect()}
    assert set(got) == {"2019-01-01", "2019-02-01"}
    jan, feb = got["2019-01-01"], got["2019-02-01"]
    assert (jan["n_detections"], jan["n_revised"], jan["n_nrt_only"], jan["n_standard_only"]) == (4, 2, 1, 1)
    assert jan["mean_frp_change"] == pytest.approx(2.0)
    assert jan["mean_confidence_change"] == pytest.approx(10.0)
    assert jan["confirmed_share"] == pytest.approx(2 / 3)
    assert (feb["n_detections"], feb["n_revised"], feb["n_nrt_only"], feb["n_standard_only"]) == (1, 1, 0, 0)
    assert feb["mean_frp_change"] == pytest.approx(3.0)
    assert feb["mean_confidence_change"] == pytest.approx(-10.0)
    assert feb["confirmed_share"] == pytest.approx(1.0)
