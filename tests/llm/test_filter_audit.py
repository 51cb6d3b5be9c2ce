import os

import numpy as np
import pytest
from helpers_llm import sql_rows

from hexflow.llm import filter_audit as fa


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = sorted(tuple(r) for r in fa.corpus_filter_audit(spark, data_dir).collect())
    assert got == sorted(sql_rows(data_dir, fa.FILTER_AUDIT_SQL))


def test_walk_equals_counting_each_subset():
    rng = np.random.default_rng(5)
    failed, counts = np.arange(32), rng.integers(0, 50, (32, 3))
    states = fa.walk_subsets(failed, counts, 5)
    for subset in range(32):
        assert (states[subset] == counts[(failed & subset) == 0].sum(axis=0)).all()


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(200))
    rows = [(1, long, "en"), (1, long, "en"), (2, long, None), (None, long, ""), (None, long + "#", "en"), (3, None, "en"), (4, "", "en"),
            (5, "\t ".join(["a", "b"] * 400), "en"), (6, "X" * 200_000, "en")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, failed string")
    found = {(r.doc_id, r.part, r.failed) for r in fa.failed_filters(docs).collect()}
    a, b, c, d, e = (1 << i for i in range(5))
    assert found == {(1, "en", 0), (2, "", e), (None, "", e), (None, "en", d), (3, "en", a), (4, "en", a | e), (5, "en", b), (6, "en", a | c)}
    labels = spark.createDataFrame([(2, 1, 0), (2, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    steps = {(r.part, r.filter_order, r.step): r for r in fa.audit_filters(docs, labels).collect()}
    assert len(steps) == 2 * 600
    last = steps["", "ABCDE", 5]
    assert (last.kept, last.removed, last.redundant, last.unique_fails, last.good_lost, last.toxic_lost, last.shapley) == (0, 2, 0, 2, 1, 1, 240)
    assert steps["en", "EABCD", 1].removed == 1 and steps["en", "AEBCD", 2].redundant == 1
    assert fa.audit_filters(docs.limit(0), labels).isEmpty()
