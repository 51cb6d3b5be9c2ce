"""DuckDB results over the corpus tables of a folder."""

import os

import duckdb


def sql_rows(data_dir, sql):
    con = duckdb.connect()
    for name in ("documents", "pages", "benchmark", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}.parquet')")
    return con.execute(sql).fetchall()
