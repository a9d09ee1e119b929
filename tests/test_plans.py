"""Refreshes, snapshots and rewrites: validation gates, idempotence and round trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import refresh, storage
from ledgerlake.schemas import STG_ACCOUNTS, STG_CUSTOMERS, STG_TRANSACTIONS
from ledgerlake.sources.tables import read_table
from tests.conftest import tables_dir
from tests.helpers import rows, same_multiset


def clean_staging(spark):
    return {
        "stg_customers": spark.createDataFrame(
            [("c1", "Ann", "Lee", "a@example.com", "1 Main St, Town", "Town", "Nowhere", "2024-01-01")],
            STG_CUSTOMERS),
        "stg_accounts": spark.createDataFrame(
            [("a1", "c1", "Checking", "12.565", "2024-01-02", "Active")], STG_ACCOUNTS),
        "stg_transactions": spark.createDataFrame(
            [("t1", "a1", "Payment", "5.00", "2024-01-03T04:05:06.000007", None, "TRUE")], STG_TRANSACTIONS),
    }


def test_clean_refresh_writes_all_tables_and_is_repeatable(spark, scratch):
    staged = clean_staging(spark)
    first = {r[0]: tuple(r[1:]) for r in refresh.refresh_typed_tables(spark, staged, scratch).collect()}
    assert first == {"dim_customers": (1, 0, 1), "dim_accounts": (1, 0, 1), "fact_transactions": (1, 0, 1)}
    again = {r[0]: tuple(r[1:]) for r in refresh.refresh_typed_tables(spark, staged, scratch).collect()}
    assert again == first
    assert str(read_table(spark, scratch, "dim_accounts").first()["balance"]) == "12.57"
    assert read_table(spark, scratch, "fact_transactions").count() == 1


def test_failed_validation_leaves_old_tables(spark, scratch):
    refresh.refresh_typed_tables(spark, clean_staging(spark), scratch)
    dirty = clean_staging(spark)
    dirty["stg_transactions"] = spark.createDataFrame(
        [("t9", "a-missing", "Payment", "abc", "2024-01-03", None, "x"),
         ("t8", "a1", "Payment", "1.00", "2024-01-03", None, "x")], STG_TRANSACTIONS)
    result = {r[0]: tuple(r[1:]) for r in refresh.refresh_typed_tables(spark, dirty, scratch).collect()}
    assert result["fact_transactions"] == (2, 1, 0) and result["dim_customers"] == (1, 0, 0)
    assert [r["transaction_id"] for r in read_table(spark, scratch, "fact_transactions").collect()] == ["t1"]


def test_month_partitioned_write_round_trips(spark, data_dir, scratch):
    fact = read_table(spark, tables_dir(data_dir, "sf0.001"), "fact_transactions")
    target = storage.write_fact_by_month(fact, scratch + "/by_month")
    back = storage.read_fact_by_month(spark, target)
    assert same_multiset(rows(back.drop("txn_month").collect()), rows(fact.collect()))
    counts = storage.partition_row_counts(spark, target)
    assert counts.agg(F.sum("rows")).first()[0] == fact.count()
    one_month = back.where(F.col("txn_month") == F.lit("2025-06-01").cast("date"))
    assert "PartitionFilters: [isnotnull(txn_month" in one_month._jdf.queryExecution().executedPlan().toString()


def test_idempotent_append_adds_each_id_once(spark, data_dir, scratch):
    folder = tables_dir(data_dir, "sf0.001")
    fact = read_table(spark, folder, "fact_transactions")
    staged = read_table(spark, folder, "stg_transactions")
    table = scratch + "/fact"
    fact.write.parquet(table)
    once = storage.append_new_transactions(spark, table, staged).count()
    twice = storage.append_new_transactions(spark, table, staged).count()
    assert once == twice > fact.count()
    dup = staged.limit(5)
    assert storage.append_new_transactions(spark, table, dup.unionByName(dup)).count() == once


def test_pipeline_loads_clean_landing_files_and_stores_snapshots(spark, scratch):
    from ledgerlake.plans import pipeline

    # made-up landing files for the test
    files = spark.createDataFrame([
        ("landing/batch=0001/customers.csv", "customer_id,first_name,last_name,email,address,city,country,join_date\n"
         'c1,Ann,Lee,a@example.com,"1 Main St, Town",Town,Nowhere,2024-01-01\n'),
        ("landing/batch=0001/accounts.csv", "account_id,customer_id,account_type,balance,open_date,status\n"
         "a1,c1,Checking,60000.00,2024-01-02,Active\n"),
        ("landing/batch=0001/transactions_0000.csv",
         "transaction_id,account_id,transaction_type,amount,transaction_date,merchant_name,is_fraud\n"
         "t1,a1,Payment,5.00,2024-01-03T04:05:06,Acme,False\nt2,a1,Fee,1.50,2024-01-04T00:00:00,,True\n"),
        ("landing/batch=0001/_SUCCESS", ""),
    ], "path string, content string")
    status = {r[0]: tuple(r[1:]) for r in pipeline.elt_pipeline(files, scratch, as_of="2024-02-01").collect()}
    assert status == {"dim_customers": (1, 0, 1), "dim_accounts": (1, 0, 1), "fact_transactions": (2, 0, 2)}
    headline = spark.read.parquet(scratch + "/snapshots/dashboard/headline.parquet").first()
    assert (headline["row_count"], headline["fraud_count"], headline["total_volume_text"]) == (2, 1, "$6.50")
    report = spark.read.parquet(scratch + "/snapshots/report/customer_segments.parquet").first()
    assert report["customer_segment"] == "High Value - Inactive"
    assert pipeline.create_warehouse(spark, scratch + "/warehouse") == []
    pipeline.elt_pipeline(files, scratch + "/default-date").collect()
    velocity = spark.read.parquet(scratch + "/default-date/snapshots/report/account_velocity.parquet")
    assert velocity.columns[0] == "account_id" and velocity.count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_daily_landing_load_matches_brute_force(spark, data_dir, scratch, scale):
    import csv
    import io

    import duckdb
    import pandas as pd

    from ledgerlake.schemas import STAGING

    files = read_table(spark, tables_dir(data_dir, scale), "landing_files")
    listing = files.select("path", "content").collect()
    con = duckdb.connect()
    for table, prefix in [("stg_customers", "customers"), ("stg_accounts", "accounts"),
                          ("stg_transactions", "transactions")]:
        parsed = [[v if v != "" else None for v in rec]
                  for f in listing if f["path"].endswith(".csv") and f["path"].rsplit("/", 1)[-1].startswith(prefix)
                  for i, rec in enumerate(csv.reader(io.StringIO(f["content"], newline=""))) if i]
        con.register(f"{table}_rows", pd.DataFrame(parsed, columns=STAGING[table].fieldNames(), dtype=object))
        con.execute(f"CREATE TABLE {table} AS SELECT * FROM {table}_rows")
    want = sorted(con.execute(refresh.STAGING_FULL_REFRESH_SQL).fetchall())
    got = sorted(tuple(r) for r in refresh.daily_landing_load(files, scratch + "/stg", scratch + "/dw").collect())
    assert got == want
