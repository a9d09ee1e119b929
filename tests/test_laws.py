"""Laws that tie queries together, checked on the dirty copy and the smallest scale."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.operators import quality
from ledgerlake.sources import synthetic
from tests.conftest import tables_dir


@pytest.fixture(params=["odd", "sf0.001"])
def folder(request, data_dir):
    if not (data_dir / request.param).is_dir():
        pytest.skip(f"no {request.param} tables")
    return tables_dir(data_dir, request.param)


def total(df, column):
    return df.agg(F.sum(column)).first()[0]


def test_volumes_sum_to_the_total(spark, folder):
    grand = jobs.total_volume(spark, folder).first()[0]
    assert total(jobs.monthly_growth(spark, folder), "total_volume") == grand
    assert total(jobs.daily_volume_all_dates(spark, folder), "daily_volume") == grand
    assert total(jobs.monthly_volume_by_type(spark, folder), "total_volume") == grand


def test_daily_volume_is_the_head_of_the_full_series(spark, folder):
    series = jobs.daily_volume_all_dates(spark, folder).orderBy(F.desc_nulls_first("date")).limit(30)
    assert [tuple(r) for r in series.select("date", "daily_volume").collect()] == \
        [tuple(r) for r in jobs.daily_volume(spark, folder).collect()]


def test_segment_counts_agree(spark, folder):
    segments = jobs.customer_segments(spark, folder)
    dist = {r[0]: r[1] for r in jobs.segment_distribution(spark, folder).collect()}
    assert sum(dist.values()) == segments.count()
    by_country = {r[0]: r[1] for r in jobs.customer_segments_by_country(spark, folder)
                  .groupBy("customer_segment").agg(F.sum("count")).collect()}
    assert by_country == dist


def test_top_fraud_merchants_head_merchant_fraud(spark, folder):
    top = [tuple(r) for r in jobs.top_fraud_merchants(spark, folder).collect()]
    head = [tuple(r) for r in jobs.merchant_fraud(spark, folder).select(
        "merchant_name", "total_transactions", "fraud_transactions", "fraud_rate_percentage").limit(10).collect()]
    assert top == head


def test_matrix_and_activity_cover_every_account(spark, folder):
    accounts = spark.read.parquet(f"{folder}/dim_accounts.parquet").count()
    assert total(jobs.account_type_status_matrix(spark, folder), "accounts") == accounts
    assert jobs.account_activity_summary(spark, folder).count() == accounts


def test_wide_table_keeps_every_transaction(spark, folder):
    assert jobs.transactions_enriched(spark, folder).count() == jobs.fact_row_count(spark, folder).first()[0]


def test_stand_in_tables_pass_the_key_and_reference_checks(spark):
    customers = synthetic.synth_customers(spark, 3000, seed=8)
    accounts = synthetic.synth_accounts(customers, seed=8)
    txns = synthetic.synth_transactions(accounts, 20000, seed=8)
    tables = {"dim_customers": customers, "dim_accounts": accounts, "fact_transactions": txns}
    assert quality.primary_key_violations(tables).count() == 0
    assert quality.foreign_key_violations(tables).count() == 0
