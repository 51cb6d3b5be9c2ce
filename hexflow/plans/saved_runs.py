"""A store of finished spread runs: the same run over the same data is computed once.

A run is known by its parameters, the folder of its tables and the versions of
their files, so changed data or parameters give another run.  The store holds a
small note for each run that names the folder with its working sets.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from hexflow.plans.inputs import Inputs
from hexflow.plans.spread import SpreadResult
from hexflow.session import file_versions, path_exists, shared_dir
from hexflow.sources.tables import table_path

#: Part of every key; a change of the spread rule or of the stored columns needs another one.
FORMAT = 1


def run_key(inputs: Inputs, study: str, run_ids: list[int], tables: list[str]) -> str:
    """The name of a study's runs in the store; ``tables`` are the raw tables that they read."""
    paths = [table_path(inputs.raw_dir, name) for name in tables] + ([inputs.stored_dir] if inputs.stored_dir else [])
    parameters = sorted(str(r) for r in inputs.scenarios(run_ids).collect())
    known = [FORMAT, study, parameters, [(p, file_versions(inputs.spark, p)) for p in paths]]
    return f"{study}-{hashlib.sha256(json.dumps(known).encode()).hexdigest()[:24]}"


def default_store(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/hexflow-saved-runs"


def find_run(spark: SparkSession, store: str, key: str) -> SpreadResult | None:
    """The saved run of that key, if its folder is still there."""
    note = f"{store}/{key}"
    if not path_exists(spark, f"{note}/_SUCCESS"):
        return None
    work_dir = spark.read.text(note).first()[0]
    return SpreadResult(spark, work_dir) if path_exists(spark, f"{work_dir}/runs/_SUCCESS") else None


def save_run(store: str, key: str, result: SpreadResult) -> SpreadResult:
    """Note a finished run; of two jobs that finish the same run at once, the first one's stays."""
    spark = result.spark
    if find_run(spark, store, key) is None:
        note = spark.createDataFrame([(result.work_dir,)], "work_dir string").coalesce(1)
        try:
            note.write.text(f"{store}/{key}")
        except AnalysisException:
            # Another job has just written it, or its run was removed since.
            if find_run(spark, store, key) is None:
                note.write.mode("overwrite").text(f"{store}/{key}")
    return result


def saved_run(inputs: Inputs, study: str, run_ids: list[int], tables: list[str], compute: Callable[[], SpreadResult],
              store: str | None = None) -> SpreadResult:
    """The saved run, or the one that ``compute`` finishes, which is saved."""
    store = store or default_store(inputs.spark)
    key = run_key(inputs, study, run_ids, tables)
    return find_run(inputs.spark, store, key) or save_run(store, key, compute())
