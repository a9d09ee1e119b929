"""Write locations come from the session's shared checkpoint folder."""

from __future__ import annotations

from ledgerlake.session import run_folder, shared_folder


def test_run_folders_live_under_the_shared_folder_and_are_unique(spark):
    root = shared_folder(spark)
    assert root == (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()).rstrip("/")
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root + "/") and b.startswith(root + "/")


def test_a_new_snapshot_replaces_the_earlier_one(spark, data_dir, scratch):
    from ledgerlake import jobs
    from ledgerlake.session import latest_run
    from ledgerlake.sources.tables import read_typed, write_table

    tables = read_typed(spark, str(data_dir / "sf0.001"))
    for name, table in tables.items():
        write_table(table, scratch, name)
    assert latest_run(spark, "dashboard", scratch) is None
    jobs.dashboard_snapshot(spark, scratch).collect()
    first = latest_run(spark, "dashboard", scratch + "/")
    write_table(tables["fact_transactions"].limit(5), scratch, "fact_transactions")
    jobs.dashboard_snapshot(spark, scratch).collect()
    second = latest_run(spark, "dashboard", scratch)
    assert first != second
    assert spark.read.parquet(f"{second}/headline.parquet").first()["row_count"] == 5
    assert spark.read.parquet(f"{first}/headline.parquet").first()["row_count"] == tables["fact_transactions"].count()
