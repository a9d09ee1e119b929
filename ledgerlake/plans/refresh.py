"""Validated refresh of the typed warehouse tables from text staging.

Every staging table is converted and checked (keys, references, types) before anything is
written. When any staged row of any table violates a check, no typed table changes. When
all pass, the typed tables are replaced parents first: customers, then accounts, then
transactions. Parquet folders have no multi-table transaction, so a crash between the
three writes leaves a mix of old and new tables until the (idempotent) job is rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.conform import CONFORMERS
from ledgerlake.operators.quality import violation_counts
from ledgerlake.schemas import STAGING, STAGING_TARGET
from ledgerlake.sources.landing import stage_all
from ledgerlake.sources.tables import read_table, write_table

RESULT_SCHEMA = "table_name string, staged_rows bigint, violation_rows bigint, written_rows bigint"


def refresh_typed_tables(spark: SparkSession, staged: dict[str, DataFrame], warehouse: str) -> DataFrame:
    """Validate all staged tables, then replace the typed tables under `warehouse`.

    Returns one row per typed table: staged_rows, violation_rows and written_rows (equal to
    staged_rows when nothing failed, else 0).
    """
    counts = {r["table_name"]: r for r in violation_counts(staged).collect()}
    clean = all(r["violation_rows"] == 0 for r in counts.values())
    if clean:
        for name in STAGING:
            write_table(CONFORMERS[name](staged[name]), warehouse, STAGING_TARGET[name])
    rows = [(STAGING_TARGET[name], counts[name]["staged_rows"], counts[name]["violation_rows"],
             counts[name]["staged_rows"] if clean else 0) for name in STAGING]
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def stage_landing(files: DataFrame, staging: str, mode: str = "overwrite") -> dict[str, DataFrame]:
    """Parse the listing's CSV files into the three text staging tables under `staging`.

    `mode="overwrite"` replaces the staging contents (a rerun loads the same rows);
    `mode="append"` adds to them, as a bulk copy into a staging table would, and the key
    checks then report the repeated rows of a repeated load. Returns the staging tables as
    read back from storage, which cuts the parse lineage.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    spark = files.sparkSession
    for name, rows in stage_all(files).items():
        write_table(rows, staging, name, mode=mode)
    return {name: read_table(spark, staging, name) for name in STAGING}


def daily_landing_load(files: DataFrame, staging: str, warehouse: str) -> DataFrame:
    """The daily batch: land CSV files into staging, validate, and refresh the typed tables."""
    staged = stage_landing(files, staging)
    return refresh_typed_tables(files.sparkSession, staged, warehouse)


def load_status(result: DataFrame) -> DataFrame:
    """Whether a refresh wrote its tables, for alerting on failed loads."""
    return result.agg(F.bool_and(F.col("written_rows") == F.col("staged_rows")).alias("loaded"))


def _violation_rows_sql(table: str) -> str:
    from ledgerlake.operators.quality import type_check_sql
    from ledgerlake.schemas import FOREIGN_KEYS, PRIMARY_KEY

    key = PRIMARY_KEY[table]
    checks = [f"{key} IS NULL",
              f"{key} IN (SELECT {key} FROM {table} GROUP BY 1 HAVING COUNT(*) > 1)"]
    if table in FOREIGN_KEYS:
        fk, parent, pk = FOREIGN_KEYS[table]
        checks.append(f"({fk} IS NOT NULL AND {fk} NOT IN (SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL))")
    checks += [f"COALESCE({c}, false)" for c in
               (type_check_sql(table, col) for col in STAGING[table].fieldNames()) if c]
    return (f"SELECT '{STAGING_TARGET[table]}' AS table_name, COUNT(*) AS staged_rows, "
            f"COUNT(*) FILTER (WHERE {' OR '.join(checks)}) AS violation_rows FROM {table}")


STAGING_FULL_REFRESH_SQL = (
    "WITH counts AS (" + " UNION ALL ".join(_violation_rows_sql(t) for t in STAGING) + ") "
    "SELECT table_name, staged_rows, violation_rows, "
    "CASE WHEN (SELECT SUM(violation_rows) FROM counts) = 0 THEN staged_rows ELSE 0 END AS written_rows "
    "FROM counts")
