"""The command-line runner finds every job and writes a job's result."""

import os

from zonecast.__main__ import main


def test_runs_a_job_into_a_new_folder(spark, sf0001, tmp_path):
    out = str(tmp_path / "top")
    main(["trip_top_demand_cells", sf0001, "--output", out])
    rows = spark.read.parquet(out).collect()
    assert [r.rank for r in sorted(rows, key=lambda r: r.rank)] == list(range(1, len(rows) + 1))
    assert os.path.isdir(out)
