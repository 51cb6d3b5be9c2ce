import sys
from itertools import cycle
from pathlib import Path

import pytest

from hexflow.llm import common

sys.path.insert(0, str(Path(__file__).parent))


@pytest.fixture
def shifting_scans(spark, monkeypatch):
    """With every table that is stored, later scans pack files into partitions differently, as when executors come and go."""
    key, numbers, new_work_dir = "spark.sql.files.minPartitionNum", cycle("2 3 4 6 12 1".split()), common.new_work_dir

    def shift(*args):
        spark.conf.set(key, next(numbers))
        return new_work_dir(*args)

    monkeypatch.setattr(common, "new_work_dir", shift)
    spark.conf.set(key, "1")
    yield
    spark.conf.unset(key)
