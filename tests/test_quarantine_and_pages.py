"""The load that sets faulty rows aside, and dashboard pages answered from stored snapshots."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs, schemas, session
from ledgerlake.plans import quarantine
from ledgerlake.sources.tables import read_table, read_typed, write_table
from tests.conftest import tables_dir
from tests.helpers import rows


def staged(spark, times=1, part=0):
    """Made-up staged rows with one fault of each kind."""
    customer = lambda key, joined="2024-01-01", name="Ann": (key, name, "Lee", "a@example.com", "1 Main St", "Town", "Land", joined)
    account = lambda key, owner, balance="1.005": (key, owner, "Checking", balance, "2024-01-02", "Active")
    txn = lambda key, on, amount="5": (key, on, "Fee", amount, "2024-01-03T04:05:06", None, "true")
    tables = {
        "stg_customers": [customer("good"), customer("good"), customer("bad date", "2024-02-30"), customer(None), customer("two"), customer("two", name="Eve")],
        "stg_accounts": [account("a", "good"), account("a2", None), account("b", "bad date"), account("c", "two"), account("d", "good", "abc")],
        "stg_transactions": [txn("t", "a"), txn("t", "a"), txn("t", "a"), txn("u", "b"), txn("v", "a2"), txn("w", None), txn("x", "d", "NaN")],
    }
    return {n: spark.createDataFrame(r[part:] + r[:part], schemas.STAGING[n]) for n, r in tables.items()}


WANT = sorted([
    ("stg_customers", "good", "loaded"), ("stg_customers", "good", "repeat"), ("stg_customers", "bad date", "bad_value"),
    ("stg_customers", "", "no_key"), ("stg_customers", "two", "conflict"), ("stg_customers", "two", "conflict"),
    ("stg_accounts", "a", "loaded"), ("stg_accounts", "a2", "loaded"), ("stg_accounts", "b", "orphan"), ("stg_accounts", "c", "orphan"),
    ("stg_accounts", "d", "bad_value"), ("stg_transactions", "t", "loaded"), ("stg_transactions", "t", "repeat"), ("stg_transactions", "t", "repeat"),
    ("stg_transactions", "u", "orphan"), ("stg_transactions", "v", "loaded"), ("stg_transactions", "w", "loaded"), ("stg_transactions", "x", "bad_value")])


@pytest.mark.parametrize("part", [0, 3])
def test_faults_pass_from_parents_to_children(spark, scratch, part):
    for _ in range(2):  # a rerun gives the same tables
        out = quarantine.load_sound_rows(spark, staged(spark, part=part), f"{scratch}/w", f"{scratch}/q")
        assert sorted((t, k or "", o) for t, k, o in out.collect()) == WANT
        loaded = read_typed(spark, f"{scratch}/w")
        assert sorted(r[0] for r in loaded["fact_transactions"].collect()) == ["t", "v", "w"]
        assert [(r[0], str(r["balance"])) for r in loaded["dim_accounts"].orderBy("account_id").collect()] == [("a", "1.01"), ("a2", "1.01")]
        aside = read_table(spark, f"{scratch}/q", "stg_accounts")
        aside = spark.read.parquet(*aside.inputFiles()).orderBy("account_id").collect()
        assert [(r["account_id"], r["balance"], r["outcome"]) for r in aside] == [("b", "1.005", "orphan"), ("c", "1.005", "orphan"), ("d", "abc", "bad_value")]


def test_a_row_sent_very_often_comes_out_each_time(spark):
    counted = spark.createDataFrame([("a", 25_001), ("b", 1), ("c", 10_000)], "k string, n long")
    assert dict(rows(quarantine._repeated(counted, "n").groupBy("k").count().collect())) == {"a": 25_001, "b": 1, "c": 10_000}


def _stored(spark, folder):
    path = session._results(spark, "dashboard", folder)
    return spark.read.parquet(path).count() if session.path_exists(spark, path) else 0


def test_page_loads_reuse_a_fresh_snapshot_only(spark, data_dir, scratch):
    source = read_typed(spark, tables_dir(data_dir, "sf0.001"))
    for name, table in source.items():
        write_table(table, scratch, name)
    first = sorted(map(repr, jobs.dashboard_page_load(spark, scratch).collect()))
    assert _stored(spark, scratch) == 1
    assert sorted(map(repr, jobs.dashboard_page_load(spark, scratch).collect())) == first and _stored(spark, scratch) == 1

    jobs.dashboard_page_load(spark, scratch, max_age=0).collect()
    assert _stored(spark, scratch) == 2

    write_table(source["dim_accounts"].where("status = 'Active'").limit(3), scratch, "dim_accounts")
    changed = {r["label"]: r["value"] for r in jobs.dashboard_page_load(spark, scratch).where("section = 'metric'").collect()}
    assert changed["Active Accounts"] == 3 and _stored(spark, scratch) == 3


def test_half_written_snapshot_is_never_shown(spark, data_dir, scratch, monkeypatch):
    for name, table in read_typed(spark, tables_dir(data_dir, "sf0.001")).items():
        write_table(table, scratch, name)
    with monkeypatch.context() as broken:
        broken.setattr(jobs.snapshots, "dashboard_headline", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.dashboard_page_load(spark, scratch)
    assert _stored(spark, scratch) == 0
    assert jobs.dashboard_page_load(spark, scratch).count() == 46


def test_page_without_transactions_is_empty(spark, data_dir, scratch):
    for name, table in read_typed(spark, tables_dir(data_dir, "sf0.001")).items():
        write_table(table.where(F.lit(name != "fact_transactions")), scratch, name)
    assert jobs.dashboard_page_load(spark, scratch).count() == 0
