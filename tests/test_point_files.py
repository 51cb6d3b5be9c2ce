"""Reading point shapefiles: exact round trip of made-up files."""

import os
import struct
import tempfile

from hexflow.plans.ingest import read_point_files
from hexflow.sources.points import decode_shp_points, read_downloads, read_point_geometry, read_points


def _write_shp(path, records):
    """records: list of (x, y) or None for a null shape."""
    body = b""
    for k, rec in enumerate(records, start=1):
        content = struct.pack("<i", 0) if rec is None else struct.pack("<idd", 1, *rec)
        body += struct.pack(">ii", k, len(content) // 2) + content
    header = struct.pack(">i", 9994) + b"\x00" * 20 + struct.pack(">i", (100 + len(body)) // 2)
    header += struct.pack("<ii", 1000, 1) + b"\x00" * 64
    with open(path, "wb") as f:
        f.write(header + body)


def _write_dbf(path, fields, rows, deleted=()):
    """fields: list of (name, width); rows: list of value lists (all text)."""
    record_len = 1 + sum(w for _, w in fields)
    header_len = 32 + 32 * len(fields) + 1
    out = struct.pack("<BBBBIHH", 3, 124, 1, 1, len(rows), header_len, record_len) + b"\x00" * 20
    for name, width in fields:
        out += name.encode().ljust(11, b"\x00") + b"C" + b"\x00" * 4 + bytes([width, 0]) + b"\x00" * 14
    out += b"\x0d"
    for k, row in enumerate(rows):
        out += b"*" if k in deleted else b" "
        out += b"".join(str(v).encode().ljust(w) for v, (_, w) in zip(row, fields))
    with open(path, "wb") as f:
        f.write(out + b"\x1a")


def test_points_and_attributes_round_trip(spark):
    # Made-up detection archive: two files, one with a null shape and a deleted attribute row.
    folder = tempfile.mkdtemp(prefix="hexflow-shp-")
    _write_shp(f"{folder}/a.shp", [(-118.25, 36.4), (-118.2, 36.41)])
    _write_dbf(f"{folder}/a.dbf", [("ACQ_DATE", 10), ("FRP", 6)], [["2019-07-23", "12.5"], ["2019-07-24", "3"]])
    _write_shp(f"{folder}/b.shp", [(10.123456789, -5.5), None, (179.999, 89.9)])
    _write_dbf(f"{folder}/b.dbf", [("ACQ_DATE", 10), ("FRP", 6)],
               [["2020-01-01", "1"], ["2020-01-02", "2"], ["2020-01-03", "3"]], deleted={2})
    rows = {(r["path"].rsplit("/", 1)[1], r["record"]): r for r in read_points(spark, folder).collect()}
    assert len(rows) == 5
    a1 = rows[("a.shp", 1)]
    assert (a1["lon"], a1["lat"]) == (-118.25, 36.4)
    assert a1["attributes"] == {"ACQ_DATE": "2019-07-23", "FRP": "12.5"}
    b1 = rows[("b.shp", 1)]
    assert (b1["lon"], b1["lat"]) == (10.123456789, -5.5)
    b2 = rows[("b.shp", 2)]
    assert b2["lon"] is None and b2["lat"] is None and b2["attributes"]["FRP"] == "2"
    assert rows[("b.shp", 3)]["attributes"] is None
    assert read_point_geometry(spark, folder).count() == 5


def _files(spark, files):
    return spark.createDataFrame([(p, bytearray(c)) for p, c in files.items()], "path string, content binary")


def _bytes(write, *args, **kwargs):
    path = tempfile.mktemp(prefix="hexflow-file-")
    write(path, *args, **kwargs)
    with open(path, "rb") as f:
        return f.read()


def test_damaged_downloads_are_set_aside_whole(spark):
    # Made-up downloads: a sound one with upper-case names, an empty one, and one for each kind of damage.
    fields = [("ACQ_DATE", 10), ("Frp", 6), ("CONFIDENCE", 4), ("TYPE", 3)]
    shp = _bytes(_write_shp, [(1.5, 2.5), None, (3.25, -4.0), (3.25, -4.0)])
    dbf = _bytes(_write_dbf, fields, [["20190723", "12.5", "x", "0"], ["20190724", "1", "1", "1"], ["2019-07-25", "", "85", "2.5"], ["", "1", "1", "1"]], deleted={3})
    none = _bytes(_write_shp, []), _bytes(_write_dbf, fields, [])
    loaded = read_downloads(_files(spark, {
        "d/A.x.SHP": shp, "d/A.x.DBF": dbf, "d/A.x.cpg": b"UTF-8", "d/none.shp": none[0], "d/none.dbf": none[1],
        "d/cut.shp": shp[:-5], "d/cut.dbf": dbf, "d/short.shp": shp, "d/short.dbf": dbf[:-30], "d/alone.shp": shp, "d/table.dbf": dbf,
        "d/fewer.shp": shp, "d/fewer.dbf": none[1], "d/other.shp": b"text" * 50, "d/other.dbf": dbf, "d/zero.shp": b"", "d/zero.dbf": b""}))
    rows = sorted(loaded.table.collect(), key=lambda r: r.record)
    assert [(r.path, r.record, r.longitude, r.latitude) for r in rows] == [("d/A.x.SHP", 1, 1.5, 2.5), ("d/A.x.SHP", 3, 3.25, -4.0), ("d/A.x.SHP", 4, 3.25, -4.0)]
    assert [(str(r.acq_date), r.frp, r.confidence, r.type, r.satellite) for r in rows] == [
        ("2019-07-23", 12.5, None, 0, None), ("2019-07-25", None, 85, None, None), ("None", None, None, None, None)]
    reasons = {r.path: r.reason for r in loaded.quarantine.collect()}
    assert set(reasons) == {"d/cut.shp", "d/short.shp", "d/alone.shp", "d/table.dbf", "d/fewer.shp", "d/other.shp", "d/zero.shp"}
    assert reasons["d/cut.shp"] == "geometry file is cut short" and reasons["d/fewer.shp"] == "4 shapes but 0 attribute rows"


def test_downloads_of_the_tables(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    rows = read_point_files(spark, data_dir).collect()
    files = {r.path: bytes(r.content) for r in spark.read.parquet(f"{data_dir}/point_files.parquet").collect()}
    sound = {p for p in {r.path for r in rows}}
    assert 3 <= len(sound) < sum(p.lower().endswith(".shp") for p in files)
    for path in sound:
        _, xs, _ = decode_shp_points(files[path])
        own = [r for r in rows if r.path == path]
        assert [r.longitude for r in sorted(own, key=lambda r: r.record)] == [x for x in xs.tolist() if x == x]
    assert all(r.acq_date is not None and r.satellite in ("Terra", "Aqua") for r in rows)
