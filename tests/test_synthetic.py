"""Seeded stand-in tables: spreads within tolerance, unique ids, layout independence."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from ledgerlake.sources import synthetic

UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


@pytest.fixture(scope="module")
def customers(spark):
    return synthetic.synth_customers(spark, 100000, seed=11, as_of="2026-01-01").cache()


@pytest.fixture(scope="module")
def accounts(customers):
    return synthetic.synth_accounts(customers, seed=11, as_of="2026-01-01").cache()


def test_account_spread(customers, accounts):
    n = customers.count()
    stats = accounts.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("account_id").alias("ids"),
                         F.avg("balance").alias("mean"), F.min("balance"), F.max("balance"),
                         F.min("open_date"), F.max("open_date")).first()
    assert stats["rows"] == stats["ids"]
    assert abs(stats["rows"] / n - 2) <= 0.02
    assert abs(float(stats["mean"]) - 50000) <= 500
    assert float(stats[3]) >= 0 and float(stats[4]) <= 100000
    assert str(stats[5]) >= "2021-01-01" and str(stats[6]) <= "2026-01-01"
    shares = {r[0]: r[1] / stats["rows"] for r in accounts.groupBy("status").count().collect()}
    assert shares.keys() == {"Active", "Closed", "Frozen"}
    for status, p in synthetic.STATUS_SHARES:
        assert abs(shares[status] - p) <= 0.01
    types = {r[0]: r[1] / stats["rows"] for r in accounts.groupBy("account_type").count().collect()}
    assert all(abs(v - 0.25) <= 0.01 for v in types.values()) and len(types) == 4
    assert all(UUID4.match(r[0]) for r in accounts.select("account_id").limit(1000).collect())


def test_accounts_do_not_depend_on_layout(customers):
    a = synthetic.synth_accounts(customers.limit(2000), seed=5)
    b = synthetic.synth_accounts(customers.limit(2000).repartition(7).sortWithinPartitions("email"), seed=5)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_transaction_spread(accounts):
    n = 1_000_000
    txns = synthetic.synth_transactions(accounts, n, seed=11, as_of="2026-01-01")
    active = accounts.where("status = 'Active'").select("account_id")
    stats = txns.agg(F.count(F.lit(1)), F.countDistinct("transaction_id"), F.avg("amount"),
                     F.avg(F.col("is_fraud").cast("double")), F.avg(F.col("merchant_name").isNull().cast("double")),
                     F.min("transaction_date"), F.max("transaction_date"), F.min("amount"), F.max("amount")).first()
    assert stats[0] == stats[1] == n
    assert abs(float(stats[2]) - 2500.50) <= 10
    assert abs(stats[3] - 0.02) <= 0.001 and abs(stats[4] - 0.5) <= 0.005
    assert str(stats[5]) >= "2025-01-01" and str(stats[6]) < "2026-01-01"
    assert float(stats[7]) >= 1 and float(stats[8]) <= 5000
    assert txns.join(active, "account_id", "left_anti").count() == 0
    types = {r[0]: r[1] / n for r in txns.groupBy("transaction_type").count().collect()}
    assert len(types) == 5 and all(abs(v - 0.2) <= 0.005 for v in types.values())


def test_transactions_do_not_depend_on_layout(accounts):
    small = accounts.limit(3000)
    a = synthetic.synth_transactions(small, 5000, seed=2)
    b = synthetic.synth_transactions(small.repartition(5), 5000, seed=2)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_no_active_account_gives_empty_table(spark, accounts):
    none = accounts.where("status = 'Closed'")
    out = synthetic.synth_transactions(none, 100, seed=1)
    assert out.count() == 0 and out.columns[0] == "transaction_id"
