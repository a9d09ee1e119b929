"""The daily load as one Spark application.

publish landing files -> read them back from the landing area -> create missing tables ->
stage as text -> validate -> refresh the typed tables -> store dashboard and report
snapshots. Every step is a Spark job over distributed data; nothing but small status
rows reaches the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans.refresh import refresh_typed_tables
from ledgerlake.plans.snapshots import dashboard_snapshot, kpi_report_snapshot
from ledgerlake.schemas import STAGING, TYPED
from ledgerlake.session import path_exists
from ledgerlake.sources.csv_io import read_landing_csv
from ledgerlake.sources.landing import publish_landing
from ledgerlake.sources.tables import read_table, read_typed, table_path, write_table


def create_warehouse(spark: SparkSession, folder: str) -> list[str]:
    """Create each missing staging and typed table under `folder` as an empty Parquet table
    with its declared columns; existing tables are left as they are. Returns the names
    created."""
    created = []
    for name, schema in {**STAGING, **TYPED}.items():
        if not path_exists(spark, table_path(folder, name)):
            spark.createDataFrame([], schema).write.parquet(table_path(folder, name))
            created.append(name)
    return created


def elt_pipeline(files: DataFrame, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Run the daily load for a landing listing under `root`.

    Landing files are published to `root`/landing and read back from there, so the load
    works from the stored copies. Staging and typed tables live in `root`/warehouse; when
    the refresh passes its checks, dashboard and report snapshots are stored under
    `root`/snapshots; the report's `as_of` defaults to the day after the latest loaded
    transaction. Returns the refresh's per-table status rows.
    """
    spark = files.sparkSession
    publish_landing(files, f"{root}/landing").count()
    warehouse = f"{root}/warehouse"
    create_warehouse(spark, warehouse)
    for name in STAGING:
        write_table(read_landing_csv(spark, f"{root}/landing", name), warehouse, name)
    status = refresh_typed_tables(spark, {name: read_table(spark, warehouse, name) for name in STAGING}, warehouse)
    rows = status.collect()
    if all(r["written_rows"] == r["staged_rows"] for r in rows):
        typed = read_typed(spark, warehouse)
        tables = (typed["dim_customers"], typed["dim_accounts"], typed["fact_transactions"])
        if as_of is None:
            latest = tables[2].agg(F.max(F.to_date("transaction_date"))).first()[0]
            as_of = (latest or dt.date.today()) + dt.timedelta(days=1)
        dashboard_snapshot(*tables, f"{root}/snapshots/dashboard")
        kpi_report_snapshot(*tables, f"{root}/snapshots/report", as_of=as_of)
    return spark.createDataFrame(rows, status.schema)
