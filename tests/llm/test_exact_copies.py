import os

from helpers_llm import sql_rows

from hexflow.llm import exact_copies as ec


def test_equals_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root, folder)
        got = sorted(tuple(r) for r in ec.corpus_copies(spark, data_dir).collect())
        assert got == sorted(sql_rows(data_dir, ec.COPIES_SQL))


def test_odd_rows_and_long_texts(spark, tmp_path):
    long = "word " * 9000
    rows = [(5, long), (2, long + "x"), (9, long), (4, long[:4096]), (3, None), (1, ""), (1, ""), (None, "a  b"), (7, "a\tb"),
            (8, "y" + long), (None, "only"), (None, "only"), (6, long[:8191]), (10, long[:8191] + " ")]
    spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as row", "2 as name", "3 as place").write.parquet(f"{tmp_path}/d")
    docs = spark.read.parquet(f"{tmp_path}/d")
    got = ec.exact_copies(docs).collect()
    found = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got), key=str)
    assert found == sorted([
        (5, 5, 2, True), (9, 5, 2, False), (2, 2, 1, True), (4, 4, 1, True), (3, 1, 3, False), (1, 1, 3, True), (1, 1, 3, False),
        (None, 7, 2, False), (7, 7, 2, True), (8, 8, 1, True), (None, None, 2, True), (None, None, 2, False),
        (6, 6, 1, True), (10, 10, 1, True)], key=str)
    docs.limit(0).write.parquet(f"{tmp_path}/none")
    assert ec.exact_copies(spark.read.parquet(f"{tmp_path}/none")).count() == 0


def test_scans_that_pack_files_differently(spark, tmp_path, shifting_scans):
    rows = [(i, f"text {i % 30}") for i in range(60)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(12).write.parquet(f"{tmp_path}/d")
    got = ec.exact_copies(spark.read.parquet(f"{tmp_path}/d")).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got) == [(i, i % 30, 2, i < 30) for i in range(60)]
