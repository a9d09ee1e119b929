"""Physical plans: filters and columns reach the scan, no Python UDFs or cartesian products."""

from __future__ import annotations

import pytest

from ledgerlake import jobs
from tests.conftest import tables_dir

PLAN_JOBS = ["monthly_growth", "customer_segments", "merchant_fraud", "account_velocity",
             "daily_volume", "segment_distribution", "account_activity_summary",
             "monthly_growth_by_account_type", "join_cohort_activity", "merchant_customer_reach",
             "account_velocity_rolling", "amount_percentiles_by_type", "check_column_types",
             "check_primary_key", "staging_duplicate_rows", "transactions_on_inactive_accounts",
             "conform_transactions", "transactions_enriched", "check_foreign_key",
             "merchant_spelling_variants", "account_status_variants"]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_python_udf_or_cartesian(spark, data_dir, name):
    plan = physical(getattr(jobs, name)(spark, tables_dir(data_dir, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} uses {bad}"


def test_velocity_cutoff_and_columns_reach_the_scan(spark, data_dir):
    plan = physical(jobs.account_velocity(spark, tables_dir(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(transaction_date), GreaterThanOrEqual(transaction_date," in plan
    fact_scan = [line for line in plan.splitlines() if "fact_transactions" in line and "ReadSchema" in line]
    assert fact_scan and "merchant_name" not in fact_scan[0] and "is_fraud" not in fact_scan[0]


def test_headline_filters_reach_the_scan(spark, data_dir):
    folder = tables_dir(data_dir, "sf0.001")
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,Active)]" in physical(jobs.active_accounts(spark, folder))
    assert "EqualTo(is_fraud,true)" in physical(jobs.fraud_count(spark, folder))


def test_wide_table_reads_the_fact_table_once(spark, data_dir):
    plan = physical(jobs.transactions_enriched(spark, tables_dir(data_dir, "sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "fact_transactions" in line]
    assert len(scans) == 1
