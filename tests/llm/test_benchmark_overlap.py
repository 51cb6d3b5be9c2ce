import hashlib
import os
import re
from collections import defaultdict

from hexflow.llm import benchmark_overlap as bo
from hexflow.llm.common import read_table

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, size=10):
    windows = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - size + 1) if words else 0):
            windows[tuple(words[i:i + size])].add(item_id)
    out = {}
    for doc_id, text in docs:
        words, found = words_of(text), set()
        hit = [False] * len(words)
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if (w := tuple(words[i:i + n])) in windows:
                    hit[i:i + n] = [True] * n
                    found |= windows[w]
        ids = ",".join(sorted(map(str, found)))
        out[doc_id] = (len(words), sum(hit), len(found), hashlib.sha256(ids.encode()).hexdigest(), any(hit))
    return out


def test_equals_brute_force(spark, data_root, monkeypatch):
    for folder, block in (("sf0.01", 10**9), ("odd", 2000)):
        monkeypatch.setattr(bo, "BLOCK_BYTES", block)
        data_dir = os.path.join(data_root, folder)
        docs = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
        items = read_table(spark, data_dir, "benchmark").select("item_id", "text").collect()
        expected = brute_force(docs, items)
        got = {r.doc_id: tuple(r)[1:] for r in bo.corpus_benchmark_overlap(spark, data_dir).collect()}
        assert got == expected
        assert any(x[4] for x in got.values())


def test_odd_rows_and_cut(spark):
    docs = spark.createDataFrame(
        [(1, "One, TWO three! four", 7), (1, "one two three", 8), (None, "é x two three", 9), (2, None, 1), (3, "", 1), (4, "two one", 1),
         (5, "aa one. two three, one-two three bb", 2)], "doc_id long, text string, spans int")
    items = spark.createDataFrame([(9, "one two three"), (9, "two three four"), (10, "É"), (10, "é"), (None, "bb"), (11, ""), (12, None)],
                                  "item_id long, text string")
    got = bo.benchmark_overlap(docs, items, size=3, cut=True).collect()
    found = sorted(((r.doc.doc_id, r.doc.spans, r.text, r.n_words, [(s.start, s.stop) for s in r.spans], r["items"]) for r in got), key=str)
    assert found == sorted([
        (1, 7, "", 4, [(0, 4)], ["9"]), (1, 8, "", 3, [(0, 3)], ["9"]), (None, 9, " x two three", 4, [(0, 1)], ["10"]),
        (2, 1, None, 0, [], []), (3, 1, "", 0, [], []), (4, 1, "two one", 2, [], []),
        (5, 2, "aa ", 8, [(1, 8)], ["9"])], key=str)
    assert bo.benchmark_overlap(docs, items.limit(0)).where("size(spans) > 0").count() == 0
    assert bo.benchmark_overlap(docs.limit(0), items).count() == 0


def test_only_texts_go_to_python(spark):
    # Intervals can't be passed to Python, so this fails when whole rows are.
    docs = spark.createDataFrame([(1, "one two three four"), (2, "five")], "doc_id long, text string").selectExpr("*", "make_interval(1, 2) AS age")
    items = spark.createDataFrame([(9, "two three")], "item_id long, text string")
    found = bo.benchmark_overlap(docs, items, size=2, cut=True).selectExpr("doc.doc_id", "text", "string(doc.age) AS age")
    assert sorted(map(tuple, found.collect())) == [(1, "one  four", "1 years 2 months"), (2, "five", "1 years 2 months")]
