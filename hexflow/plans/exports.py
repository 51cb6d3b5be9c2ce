"""Loading the three delimited text exports that a model is fed with: cells, edges, test edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexflow.session import new_work_dir
from hexflow.sources.cells import clean_cells, read_cells_text, write_clean_cells
from hexflow.sources.edges import COMMON_EDGE_COLUMNS, clean_edges, read_edges_compact_text, read_edges_text, write_edges


def with_terrain(edges: DataFrame, cells: DataFrame) -> DataFrame:
    """Edges with elevation and land cover of both ends, null for an end that is no cell."""
    for end, prefix in (("cid", "src"), ("nb", "dst")):
        terrain = cells.select(F.col("dggid").alias(end), F.col("dem").alias(f"{prefix}_dem"), F.col("luse").alias(f"{prefix}_luse"))
        edges = edges.join(terrain, end, "left")
    return edges


def load_text_exports(spark: SparkSession, cells_path: str, edges_path: str, test_edges_path: str, out_dir: str | None = None) -> DataFrame:
    """Load the exports into clean tables under ``out_dir`` and return all edges with the terrain of both ends.

    Each path is a file or a folder of files.  ``out_dir`` gets ``cells``, ``edges`` and ``test_edges``,
    and under ``rejected_lines`` the lines that could not be read, with the reason; they don't stop the rest.
    """
    out = out_dir or new_work_dir(spark, "exports")
    raw_cells, raw_edges, raw_tests = read_cells_text(spark, cells_path), read_edges_text(spark, edges_path), read_edges_compact_text(spark, test_edges_path)
    cells = write_clean_cells(clean_cells(raw_cells.table), out)
    edges = {"main": clean_edges(raw_edges.table), "test": raw_tests.table}
    for layout, name in (("main", "edges"), ("test", "test_edges")):
        write_edges(edges[layout], f"{out}/{name}")
        edges[layout] = spark.read.schema(edges[layout].schema).parquet(f"{out}/{name}").select(F.lit(layout).alias("layout"), *COMMON_EDGE_COLUMNS)
    rejected = [t.quarantine.select(F.lit(name).alias("export"), "line", "reason")
                for name, t in (("cells", raw_cells), ("edges", raw_edges), ("test_edges", raw_tests))]
    rejected[0].unionByName(rejected[1]).unionByName(rejected[2]).write.parquet(f"{out}/rejected_lines")
    return with_terrain(edges["main"].unionByName(edges["test"]), cells).select(
        "layout", *COMMON_EDGE_COLUMNS, "src_dem", "src_luse", "dst_dem", "dst_luse")
