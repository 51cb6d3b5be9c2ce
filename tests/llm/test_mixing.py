import os

import pytest
from pyspark.sql import functions as F

from hexflow.llm.common import read_table
from hexflow.llm.mixing import CORPUS_SHARE, Node, corpus_mixture, leaf_budgets, mix


def test_shortages_go_to_siblings_before_ancestors():
    tree = Node(1, {"a": Node(1, {"x": Node(1), "y": Node(1)}), "b": Node(1, {"x": Node(1)})})
    full = {("a", "x"): 100, ("a", "y"): 100, ("b", "x"): 100}
    assert leaf_budgets(tree, 100, full) == {("a", "x"): 25, ("a", "y"): 25, ("b", "x"): 50}
    assert leaf_budgets(tree, 100, full | {("a", "x"): 10}) == {("a", "x"): 10, ("a", "y"): 40, ("b", "x"): 50}
    assert leaf_budgets(tree, 100, full | {("a", "x"): 10, ("a", "y"): 20}) == {("a", "x"): 10, ("a", "y"): 20, ("b", "x"): 70}
    assert sum(leaf_budgets(tree, 1000, full).values()) == 300
    # What lies in leaves without weight can't be spent, so the sibling gets it.
    idle = Node(1, {"a": Node(1, {"x": Node(1), "y": Node(0)}), "b": Node(1, {"x": Node(1)})})
    assert leaf_budgets(idle, 100, full | {("a", "x"): 10}) == {("a", "x"): 10, ("a", "y"): 0, ("b", "x"): 90}


def test_corpus_reaches_weights(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    total = read_table(spark, data_dir, "documents").agg(F.sum(F.regexp_count("text", F.lit(r"\S+")))).first()[0]
    got = corpus_mixture(spark, data_dir).groupBy("lang").agg(F.sum("n_tokens").alias("n")).collect()
    tokens = {r.lang: r.n for r in got}
    assert sum(tokens.values()) == pytest.approx(CORPUS_SHARE * total, rel=0.02)
    assert tokens["en"] / sum(tokens.values()) == pytest.approx(0.5, abs=0.08)


def test_corpus_has_a_place_for_every_language(spark, tmp_path):
    rows = [(i, "w " * 10, {0: None, 1: "it", 2: ""}.get(i, "en"), "src0" if i % 2 else None) for i in range(200)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    got = corpus_mixture(spark, str(tmp_path)).collect()
    assert {r.lang for r in got} == {None, "it", "", "en"}
    assert {0, 1, 2} < {r.doc_id for r in got}


def test_odd_rows(spark):
    rows = [(i, "w " * (i % 4), "a" if i % 2 else None, 7) for i in range(100)] + [(None, None, "a", 1), (5, "w", "a", 2), (5, "w", "a", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, epoch int")
    tree = Node(1, {"a": Node(1), "*": Node(1)})
    got = mix(docs, tree, [F.col("lang")], 0.5).collect()
    assert got == mix(docs, tree, [F.col("lang")], 0.5).collect()
    assert sum(r.n_tokens for r in got if r.doc.lang == "a") in range(33, 39)
    assert sum(r.n_tokens for r in got if r.doc.lang is None) in range(35, 39)
    assert all(r.epoch == 0 for r in got)
    twice = mix(docs, Node(1, {"a": Node(1)}), [F.col("lang")], 2, epochs=2).collect()  # only the odd ids have a place
    assert len(twice) == 2 * 53 and {r.epoch for r in twice} == {0, 1}
    assert mix(docs.limit(0), tree, [F.col("lang")], 0.5).count() == 0
