"""Reports and checks over small made-up tables, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerlake.operators import analytics, quality
from ledgerlake.schemas import DIM_ACCOUNTS, DIM_CUSTOMERS, FACT_TRANSACTIONS, STG_CUSTOMERS

JAN, FEB = dt.datetime(2025, 1, 31, 23, 59), dt.datetime(2025, 2, 1)


@pytest.fixture(scope="module")
def txns(spark):
    rows = [("1", "a", "Fee", D("10.00"), JAN, "Shop", True), ("2", "a", "Fee", D("5.00"), JAN, "Shop", False), ("3", "b", "Deposit", None, FEB, "shop ", True),
            ("4", "b", None, D("7.50"), FEB, None, False), ("5", "c", "Fee", D("2.00"), None, "Shop", True), ("6", None, "Fee", D("1.00"), FEB, "Other", False)]
    return spark.createDataFrame(rows, FACT_TRANSACTIONS)


@pytest.fixture(scope="module")
def accounts(spark):
    day = dt.date(2025, 1, 2)
    rows = [("a", "x", "Savings", None, day, "active"), ("b", "y", "Savings", None, day, None), ("c", "x", "Savings", None, None, "Active"),
            ("d", "y", "Savings", None, day, " FROZEN"), ("e", None, "Savings", None, day, "lost"), ("f", "y", "Savings", None, day, "active")]
    return spark.createDataFrame(rows, DIM_ACCOUNTS)


def _rows(df) -> set[tuple]:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_fraud_reports(txns):
    month = lambda m: dt.datetime(2025, m, 1)
    assert _rows(analytics.merchant_fraud_monthly(txns)) == {
        ("Shop", month(1), 2, 1, D("15.00"), D("10.00"), 50.0), ("shop ", month(2), 1, 1, None, None, 100.0), (None, month(2), 1, 0, D("7.50"), D("0.00"), 0.0),
        ("Shop", None, 1, 1, D("2.00"), D("2.00"), 100.0), ("Other", month(2), 1, 0, D("1.00"), D("0.00"), 0.0)}
    assert _rows(analytics.fraud_by_transaction_type(txns)) == {
        ("Fee", 4, 2, D("18.00"), D("12.00"), 50.0), ("Deposit", 1, 1, None, None, 100.0), (None, 1, 0, D("7.50"), D("0.00"), 0.0)}
    assert _rows(analytics.fraud_daily_trend(txns)) == {
        (dt.date(2025, 1, 31), 2, 1, D("10.00"), 50.0), (dt.date(2025, 2, 1), 3, 1, D("0.00"), 100 / 3)}


def test_account_checks(spark, txns, accounts):
    customers = spark.createDataFrame([(k, *[None] * 6, day) for k, day in (("x", dt.date(2025, 1, 3)), ("y", dt.date(2025, 1, 2)))], DIM_CUSTOMERS)
    assert _rows(quality.accounts_opened_before_join(customers, accounts)) == {("a", "x", dt.date(2025, 1, 2), dt.date(2025, 1, 3))}
    assert _rows(quality.transactions_on_inactive_accounts(accounts, txns)) == {("a", "active", 2, D("15.00")), ("b", None, 2, D("7.50"))}
    assert _rows(quality.account_status_variants(accounts)) == {("active", "Active", 2), (" FROZEN", "Frozen", 1), ("lost", None, 1)}


def test_repeats_and_spellings(spark, txns):
    assert _rows(quality.merchant_spelling_variants(txns)) == {("shop", "Shop", 3), ("shop", "shop ", 1)}
    row = lambda key, email: (key, "Ann", None, email, None, None, None, "2025-01-01")
    staged = spark.createDataFrame([row("k", "a"), row("k", "a"), row("k", "b"), row(None, None), row(None, None), row(None, None)], STG_CUSTOMERS)
    assert _rows(quality.duplicate_rows({"stg_customers": staged})) == {("stg_customers", "k", 2), ("stg_customers", None, 3)}
