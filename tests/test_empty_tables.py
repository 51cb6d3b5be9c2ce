"""Jobs on an edge table without any edge."""

import os
import tempfile

from hexflow.plans import ingest, layers


def test_no_edges(spark, data_root):
    source, folder = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="hexflow-empty-")
    spark.read.parquet(f"{source}/cell_edges.parquet").limit(0).write.parquet(f"{folder}/cell_edges.parquet")
    os.symlink(f"{source}/wind_hourly.parquet", f"{folder}/wind_hourly.parquet")
    assert ingest.ingest_cell_edges(spark, folder).columns == ["id", "cid", "nb", "direction", "hour", "wind"]
    assert ingest.ingest_cell_edges(spark, folder).isEmpty() and layers.wind_to_edges(spark, folder).isEmpty()
