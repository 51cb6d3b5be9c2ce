"""Loading delimited exports: bad lines are set aside, and splitting a file changes nothing."""

import tempfile

from hexflow.plans.exports import load_text_exports

# Made-up exports with every kind of line that can't be read.
CELLS = ["POLYGON ((0 0, 1 0, 0 1, 0 0))|1|0|0|1.5|0.1|10.25|3", "NA|2|1|0|NA|NA|-9999|99", "NA|2|1|0|NA|NA|-9999|99", "NA|three|1|0|1|1|1|1", "NA|3|1"]
EDGES = ["a;b;c;d;e;f", "1;1; 2.5 ;2;1;1", "2;2;1,75;1;4;1", "3;2;NA;9;1;2", "4;2;\"x;y\";1;4;3", "x;2;1;1;4;3", "nonsense"]
TESTS = ["cid;direction;wind;hour;nb", "1;1;0.5;1;2", "1;1;fast;1;2"]


def _write(name, lines, header, files=1):
    folder = tempfile.mkdtemp(prefix=f"hexflow-{name}-")
    for k in range(files):
        part = lines[header:][k::files]
        with open(f"{folder}/{k}.csv", "w") as f:
            f.write("\n".join((lines[:header] if k == 0 else []) + part) + "\n")
    return folder


def test_bad_lines_and_split_files(spark):
    out, results = None, []
    for files in (1, 3):
        out = tempfile.mkdtemp(prefix="hexflow-out-") + "/tables"
        loaded = load_text_exports(spark, _write("cells", CELLS, 0, files), _write("edges", EDGES, 1, files), _write("tests", TESTS, 1, files), out)
        results.append(sorted(map(tuple, loaded.collect()), key=str))
    assert results[0] == results[1] == sorted([
        ("main", 1, 2, 1, 1, 2.5, 10.25, 3, None, None), ("main", 2, 1, 4, 1, None, None, None, 10.25, 3), ("main", 2, 9, 1, 2, None, None, None, None, None),
        ("main", 2, 1, 4, 3, None, None, None, 10.25, 3), ("test", 1, 2, 1, 1, 0.5, 10.25, 3, None, None)], key=str)
    rejected = {(r.export, r.line): r.reason for r in spark.read.parquet(f"{out}/rejected_lines").collect()}
    assert rejected == {
        ("cells", CELLS[3]): "a value is not of its column's type", ("cells", CELLS[4]): "3 fields instead of 8",
        ("edges", EDGES[5]): "a value is not of its column's type", ("edges", EDGES[6]): "1 fields instead of 6",
        ("test_edges", TESTS[2]): "a value is not of its column's type"}
