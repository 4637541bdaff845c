"""The command-line runner lists every job and runs one."""

from __future__ import annotations

import os

from tessera.__main__ import main
from tests.conftest import data_root


def test_run_writes_parquet(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    assert main(["run", "clicks_by_category", os.path.join(data_root(), "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
