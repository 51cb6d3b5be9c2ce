import os

from helpers_llm import sql_rows

from hexflow.llm import site_lines as sl


def test_equals_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root, folder)
        got = sorted(tuple(r) for r in sl.corpus_without_boilerplate(spark, data_dir).collect())
        assert got == sorted(sql_rows(data_dir, sl.WIDESPREAD_LINES_SQL))
        assert any(r[2] for r in got)


def test_odd_rows_and_many_sites(spark, tmp_path):
    rows = [(i, f"only {i}\n footer \n\nnear", f"s{i}") for i in range(29)] + [(i, "footer\nfar", f"s{i}") for i in range(29, 300)]
    rows += [(400, "near\nnear", "s0"), (401, "near", None), (401, "near", None), (None, None, None), (402, "", "x"), (403, "a\nb", None)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 as row", "2 as site").write.parquet(f"{tmp_path}/d")
    docs = spark.read.parquet(f"{tmp_path}/d")
    expected = {(i, 4, 2, f"only {i}\n") for i in range(29)} | {(i, 2, 2, "") for i in range(29, 300)} | {
        (400, 2, 2, ""), (401, 1, 1, ""), (None, 0, 0, None), (402, 1, 0, ""), (403, 2, 0, "a\nb")}
    for sent_lines in (sl.SENT_LINES, 0):
        got = {(r.doc_id, r.n_lines, r.n_removed, r.text) for r in sl.remove_widespread_lines(docs, 30, sent_lines).collect()}
        assert got == expected
    assert sl.remove_widespread_lines(docs, sites=301).where("n_removed > 0").count() == 0
    docs.limit(0).write.parquet(f"{tmp_path}/none")
    assert sl.remove_widespread_lines(spark.read.parquet(f"{tmp_path}/none")).count() == 0


def test_white_space_around_lines(spark, tmp_path):
    rows = [(i, f"{a}Share this page{b}\nown {i}\n\t", f"s{i}") for i, (a, b) in enumerate([("", ""), ("\t", ""), ("", "\r"), (" \f", "\v"), ("", " ")])]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/d")
    got = sl.remove_widespread_lines(spark.read.parquet(f"{tmp_path}/d")).collect()
    assert sorted(tuple(r) for r in got) == [(i, 3, 1, f"own {i}\n\t") for i in range(5)]


def test_many_lines_with_scans_that_pack_files_differently(spark, tmp_path):
    rows = [(i, f"own {i}\nshared {i % 3}\nend {i}", f"s{i}") for i in range(60)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(12).write.parquet(f"{tmp_path}/d")
    key = "spark.sql.files.minPartitionNum"
    try:
        spark.conf.set(key, "1")
        result = sl.remove_widespread_lines(spark.read.parquet(f"{tmp_path}/d"), sent_lines=0)
        spark.conf.set(key, "7")  # between building the result and reading it
        assert sorted(tuple(r) for r in result.collect()) == [(i, 3, 1, f"own {i}\nend {i}") for i in range(60)]
    finally:
        spark.conf.unset(key)
