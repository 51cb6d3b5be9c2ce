import os

from pyspark.sql import functions as F

from hexflow.llm.common import prefix_cutoffs, read_table
from hexflow.llm.quality import corpus_quality, select_quality


def test_held_out_labels(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    got = corpus_quality(spark, data_dir)
    rows = got.join(read_table(spark, data_dir, "labels"), "doc_id").collect()
    assert got.count() == read_table(spark, data_dir, "documents").count()
    good, bad = ([r.kept for r in rows if r.quality == q and not (q and r.toxic)] for q in (1, 0))
    assert sum(good) > 0.99 * len(good)
    assert sum(bad) < 0.05 * len(bad)


def test_toxic_texts_without_a_label_of_their_own(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    labels, docs = read_table(spark, data_dir, "labels"), read_table(spark, data_dir, "documents")
    held_out = F.xxhash64(F.lit(5), "doc_id") % 3 == 0
    decisions = select_quality(docs, labels.where(~held_out))[1]
    rows = decisions.join(labels.where(held_out), "doc_id").where("quality = 1").join(docs.select("doc_id", "lang"), "doc_id").collect()
    toxic, english, clean = ([r.kept for r in rows if test(r)] for test in (
        lambda r: r.toxic == 1, lambda r: r.toxic == 1 and r.lang == "en", lambda r: r.toxic == 0))
    assert sum(toxic) < 0.5 * len(toxic)
    assert sum(english) < 0.2 * len(english)
    assert sum(clean) > 0.98 * len(clean)


def test_odd_rows(spark):
    # Made-up texts.
    docs = spark.createDataFrame(
        [(i, "this is good text about things" if i % 3 else "$$$ ### !!!", i) for i in range(60)] + [(None, None, 1), (90, "", 1), (1, None, 2)],
        "doc_id long, text string, key int")
    labels = spark.createDataFrame([(i, min(1, i % 3)) for i in range(60)] + [(None, 1), (5, None), (5, 1)], "doc_id long, quality int")
    kept, decisions = select_quality(docs, labels)
    assert kept.columns == docs.columns
    assert decisions.count() == 63
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in decisions.where("kept").collect()} == {i for i in range(60) if i % 3} | {None, 90}
    assert select_quality(docs, labels.limit(0))[0].count() == 63
    assert select_quality(docs.limit(0), labels)[0].count() == 0


def test_prefix_cutoffs(spark):
    rows = [("a", k * 7 ** 15 % 2**60, k % 5) for k in range(500)] + [("b", 9, 4), ("b", 9, 4), ("b", 2**60 - 1, 1), ("c", 3, 2)]
    df = spark.createDataFrame(rows, "grp string, key long, weight long")
    for a, b in ((0, 0), (333, 7), (10**6, 8), (700, 9)):
        got = prefix_cutoffs(df, {"a": a, "b": b})
        for group, amount in (("a", a), ("b", b)):
            own = sorted((k, w) for g, k, w in rows if g == group)
            taken = sum(w for k, w in own if k < got[group])
            left = [k for k, w in own if k >= got[group]]
            assert taken <= amount and (not left or taken + sum(w for k, w in own if k == left[0]) > amount)


def test_only_texts_go_to_python(spark):
    # Intervals can't be passed to Python, so this fails when whole rows are. Made-up texts.
    docs = spark.createDataFrame([(i, f"a text about things {i}") for i in range(9)], "doc_id long, text string").selectExpr("*", "make_interval(1, 2) AS age")
    kept = select_quality(docs, spark.createDataFrame([(1, 1)], "doc_id long, quality int"))[0]
    assert {(r.doc_id, r.age) for r in kept.selectExpr("doc_id", "string(age) AS age").collect()} == {(i, "1 years 2 months") for i in range(9)}
