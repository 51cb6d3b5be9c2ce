import os
import random
import re
from collections import defaultdict

from hexflow.llm.common import read_table
from hexflow.llm.similar_sets import corpus_similar_texts, similar_texts

WORD = re.compile("[^\x20\x09-\x0d]+")


def brute_force(rows, size, percent):
    """rows: (doc_id, text) with distinct ids."""
    sets, parent, holders = {}, {}, defaultdict(list)
    for doc_id, text in rows:
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
        parent[doc_id] = doc_id
        for gram in sets[doc_id]:
            holders[gram].append(doc_id)

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, own in sets.items():
        both = defaultdict(int)
        for gram in own:
            for b in holders[gram]:
                both[b] += 1
        for b, n in both.items():
            if 100 * n >= percent * (len(own) + len(sets[b]) - n):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: (len(s), root(i)) for i, s in sets.items()}


def test_equals_brute_force(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root, folder)
        rows = [tuple(r) for r in read_table(spark, data_dir, "documents").select("doc_id", "text").collect()]
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in corpus_similar_texts(spark, data_dir).collect()}
        assert got == brute_force(rows, 3, 90)
        assert any(i != c for i, (_, c) in got.items())


def test_families_and_odd_rows(spark, tmp_path):
    rng = random.Random(7)
    rows = []
    # Made-up families of texts that drift away from their first one, sharing a passage.
    passage = [f"p{i}" for i in range(12)]
    for family in range(6):
        words = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([8, 30, 90, 300]))] + passage
        for _ in range(40):
            words = list(words)
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
            rows.append((len(rows) + 10, " ".join(words)))
    rows += [(1, None), (2, ""), (3, " \t"), (4, "one"), (5, "ONE"), (6, "one two"), (7, "é"), (8, "É")]
    rng.shuffle(rows)
    spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as row", "2 as key").repartition(3).write.parquet(f"{tmp_path}/d")
    docs = spark.read.parquet(f"{tmp_path}/d")
    for size, percent in ((5, 80), (3, 90), (2, 60)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts(docs, size, percent).collect()}
        assert got == brute_force(rows, size, percent)
    docs.selectExpr("cast(null as long) as doc_id", "text").where("text = 'one'").write.parquet(f"{tmp_path}/n")
    assert [tuple(r)[1:3] for r in similar_texts(spark.read.parquet(f"{tmp_path}/n")).collect()] == [(None, 1)]
    docs.limit(0).write.parquet(f"{tmp_path}/none")
    assert similar_texts(spark.read.parquet(f"{tmp_path}/none")).count() == 0


def test_scans_that_pack_files_differently(spark, tmp_path, shifting_scans):
    # Made-up pairs of texts that differ in their last word.
    rows = [(i, " ".join(f"w{i % 15}x{k}" for k in range(40)) + f" end{i}") for i in range(30)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(12).write.parquet(f"{tmp_path}/d")
    got = similar_texts(spark.read.parquet(f"{tmp_path}/d")).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == [(i, 37, i % 15) for i in range(30)]
