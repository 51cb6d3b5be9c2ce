import os

from hexflow.llm.common import read_table
from hexflow.llm.language import corpus_languages, identify_language, learn_languages


def test_held_out_accuracy(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    truth = read_table(spark, data_dir, "documents").where("lang IS NOT NULL").select("doc_id", "lang")
    got = corpus_languages(spark, data_dir)
    assert got.count() == read_table(spark, data_dir, "documents").count()
    rows = got.where("held_out").join(truth, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.98 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    # Made-up sentences.
    docs = spark.createDataFrame([("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "fr"), ("sin lengua", None)] * 3,
                                 "text string, lang string")
    model = learn_languages(docs)
    rows = spark.createDataFrame([(1, "The dog, the cat", 1), (2, "die Katze", 1), (3, None, 1), (4, "", 1), (5, "12 *** 3", 1), (None, "und der", 1)],
                                 "doc_id long, text string, lang int")
    got = {r.doc_id: (r.lang_pred, r.score > 0) for r in identify_language(rows, model).collect()}
    assert got == {1: ("en", True), 2: ("de", True), 3: ("und", False), 4: ("und", False), 5: ("und", False), None: ("de", True)}
    nothing = learn_languages(docs.limit(0))
    assert {r.lang_pred for r in identify_language(rows, nothing).collect()} == {"und"}
