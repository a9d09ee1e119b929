"""The command-line entry point runs a job and stores its result."""

from __future__ import annotations

from ledgerlake.__main__ import job_names, main
from tests.conftest import tables_dir


def test_every_registered_style_job_is_offered():
    names = job_names()
    assert "monthly_growth" in names and "elt_pipeline" in names and "report_date" not in names


def test_runs_a_job_into_parquet(spark, data_dir, scratch):
    main(["fraud_count", tables_dir(data_dir, "sf0.001"), scratch + "/out"])
    assert spark.read.parquet(scratch + "/out").first()["fraud_count"] >= 0
