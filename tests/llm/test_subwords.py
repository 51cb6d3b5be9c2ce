import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from hexflow.llm import subwords as sw
from hexflow.llm.common import read_table

PATH = os.path.join(os.environ["TOKENIZER_DIR"], sw.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_equal_library(spark, data_root, library, folder):
    data_dir = os.path.join(data_root, folder)
    got = sorted((tuple(r) for r in sw.corpus_subwords(spark, data_dir).collect()), key=str)
    want = []
    for doc_id, text in read_table(spark, data_dir, "documents").select("doc_id", "text").collect():
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        want.append((doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
    assert got == sorted(want, key=str)


def odd_texts():
    """Made-up texts with special tokens, control characters, long words and mixed scripts."""
    rng = random.Random(3)
    letters = "abcdefgh'ABC  \n\t.,!-0123ÀéßΣσçñаБ日本한😀\x1c\x85 "
    return ["", " ", "ΑΣ ΣΑΣ. İI", "a\x1cb\x1d", "<|endoftext|>x<|ENDOFTEXT|> <|startoftext|><|endoftext|>", "don't I'LL it's''s", "\x00 \x00a a\x00",
            "x" * 300 + " " + "ab" * 5000, "-" * 2000, "é ́e", *["".join(rng.choices(letters, k=100)) for _ in range(500)]]


def test_odd_texts_equal_library(spark, library, monkeypatch):
    texts = odd_texts()
    want = [library.encode(t, add_special_tokens=False).ids for t in texts]
    merges = sw.Merges(PATH)
    plain = sw.Encoder(merges)
    assert plain(texts).to_pylist() == want
    frequent = [w.encode() for t in texts[::2] for w in plain.words(t) if w[0] != "\n" and len(w.encode()) <= sw.LEXICON_BYTES]
    known = sw.Encoder(merges, sw.Lexicon(spark, frequent, merges, plain.pattern))
    assert known(texts).to_pylist() == want
    monkeypatch.setattr(sw, "PIECE", 40)
    assert [len(t or "") for part in sw._slices(sw.pa.array(["a" * 30, None, "b" * 30, "c"])) for t in part] == [30, 0, 30, 1]
    assert known(texts).to_pylist() == want and known([]).to_pylist() == []


def test_automaton_finds_exactly_its_words(spark):
    rng = random.Random(2)
    words = sorted({"".join(rng.choices("abc", k=rng.randint(1, 8))).encode() for _ in range(600)})
    merges = sw.Merges(PATH)
    lexicon = sw.Lexicon(spark, words[::2], merges, sw.Encoder(merges).pattern)
    assert lexicon.sizes[0] < sum(map(len, words[::2])) / 2
    starts, counts, ids = lexicon.find([*words, b"a" * 99, b"a\x00"])
    for i, word in enumerate(words):
        assert counts[i] == -1 if i % 2 else ids[starts[i]:starts[i] + counts[i]].tolist() == merges.merge_long(word).tolist()
    assert (counts[-2:] == -1).all()


def test_columns_with_nulls_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None, "k"), (None, "", "k"), (2, "Hello  world", "k")], "doc_id long, text string, ids string")
    tokenizer = sw.Subwords(spark, PATH, docs)
    rows = docs.select("*", tokenizer.encode("text").alias("found")).select("*", tokenizer.decode("found").alias("back")).collect()
    assert [(r.doc_id, r.ids, len(r.found), r.back) for r in rows] == [(1, "k", 0, ""), (None, "k", 0, ""), (2, "k", 2, "hello</w> world</w>")]
    none = sw.Subwords(spark, PATH, docs.limit(0))
    assert docs.limit(0).select(none.encode("text")).isEmpty()
    assert docs.select(none.encode("text").alias("i")).collect()[2].i == rows[2].found
    unknown = spark.createDataFrame([([49406, 10**6, -1, 0],), (None,)], "i array<int>")
    assert [r[0] for r in unknown.select(none.decode("i")).collect()] == ["<|startoftext|> !", ""]


def test_frequent_words(spark):
    docs = spark.createDataFrame([("a b  a\nC a",), ("c b a " + "d" * 40,), (None,), ("d" * 40 + " e",)], "text string")
    assert sorted(sw.frequent_words(docs, 3)) == ["a", "b", "c"] and sw.frequent_words(docs, 2) == ["a"]
    assert sw.frequent_words(docs, 0) == [] and sw.frequent_words(docs.limit(0), 5) == []
