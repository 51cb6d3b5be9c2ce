import hashlib
import os
import re

from hexflow.llm.common import read_table
from hexflow.llm.repeated_spans import corpus_without_repeats, remove_repeated_spans

WORD = re.compile("[^\x20\x09-\x0d]+")


def brute_force(rows, size=20):
    """rows: (doc_id, text) with distinct ids."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - size + 1):
            window = tuple(words[i:i + size])
            if window in seen:
                gone[i:i + size] = [True] * size
            seen.add(window)
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        out[doc_id] = (len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def test_equals_brute_force_on_documents(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root, folder)
        rows = [tuple(r) for r in read_table(spark, data_dir, "documents").select("doc_id", "text").collect()]
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in corpus_without_repeats(spark, data_dir).collect()}
        assert got == brute_force(rows)


def test_odd_rows(spark):
    loop = " ".join(["a b c"] * 20)
    rows = [(3, loop, 1), (1, "x y", 1), (2, "x y", 1), (None, "a b c " * 8, 1), (5, None, 1), (6, "", 1),
            (7, "1 2 3 4 é 5\x0b6", 1), (4, "1 2 3 4 é 5 6 7", 1), (8, "p q r s", 1), (8, "p q r s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int").repartition(4)
    got = sorted(((r.doc_id, r.n_words, r.n_removed, r.kept) for r in remove_repeated_spans(docs, size=4).collect()), key=str)
    assert got == sorted([
        (3, 60, 57, "a b c"), (1, 2, 0, "x y"), (2, 2, 0, "x y"), (None, 24, 24, ""), (5, 0, 0, ""), (6, 0, 0, ""),
        (7, 6, 6, ""), (4, 7, 0, "1 2 3 4 é 5 6 7"), (8, 4, 0, "p q r s"), (8, 4, 0, "p q r s")], key=str)
    assert remove_repeated_spans(docs.limit(0)).count() == 0
