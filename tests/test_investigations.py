"""Fund movement and purchase points: boundaries in time, copies, and a hot account over many tasks."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.operators import investigations, timelines
from ledgerlake.schemas import FACT_TRANSACTIONS

START = dt.datetime(2024, 3, 9, 12)
DAY, TICK = dt.timedelta(days=1), dt.timedelta(microseconds=1)


def facts(spark, rows):
    """Made-up transactions: (id, account, type, amount, time, merchant, fraud flag)."""
    return spark.createDataFrame([(i, a, t, x if x is None else Decimal(str(x)), at, m, f) for i, a, t, x, at, m, f in rows], FACT_TRANSACTIONS)


def test_money_must_leave_later_and_within_a_day(spark):
    txn = lambda i, kind, amount, at, account="a": (i, account, kind, amount, at, None, False)
    rows = [txn("d1", "Deposit", 100, START), txn("d1", "Deposit", 100, START), txn("d2", "Deposit", 40, START + TICK),
            txn("same time", "Transfer", 1000, START), txn("w", "Withdrawal", 60, START + TICK), txn("w", "Withdrawal", 60, START + TICK),
            txn("p", "Payment", 40, START + DAY), txn("late", "Payment", 5, START + DAY + TICK), txn("fee", "Fee", 500, START + TICK),
            txn("d3", "Deposit", 10, START, "b"), txn("d4", "Deposit", 0, START), txn("d5", "Deposit", 1, None), txn("d6", "Deposit", 1, START, None)]
    got = {r["transaction_id"]: r["moved_out"] for r in investigations.rapid_fund_movement(facts(spark, rows)).collect()}
    assert got == {"d1": 100, "d2": 45}


def test_more_hours_never_remove_a_row(spark):
    rng = random.Random(8)
    rows = facts(spark, [(str(i), rng.choice("ab"), rng.choice(["Deposit", "Transfer", "Payment"]), rng.randint(1, 50),
                          START + rng.randint(0, 5000) * dt.timedelta(seconds=60), None, False) for i in range(300)])
    found = [{r[0] for r in investigations.rapid_fund_movement(rows, hours).collect()} for hours in (1, 6, 24)]
    assert found[0] and found[0] < found[1] <= found[2]


def test_hot_account_is_spread_over_tasks(spark):
    rows = spark.range(20_000).select(
        F.lit("hot").alias("account"), "id", (F.col("id") * timelines.SLICE).alias("at"))
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = timelines.totals_at(rows, "account", F.col("at"), {"n": F.lit(1)}, {"now": 0, "before": -10 * timelines.SLICE})
        assert out.where(F.col("now_n") != F.col("id") + 1).count() == 0
        assert out.where(F.col("now_n") - F.col("before_n") != F.least(F.col("id") + 1, F.lit(10))).count() == 0
        per_task = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
        assert len(per_task) == int(spark.conf.get("spark.sql.shuffle.partitions")) and max(per_task) < 10_000
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)


def test_purchase_points_count_visits_before_the_first_fraud(spark):
    txn = lambda account, merchant, days, fraud=False: ("t", account, "Payment", 1, None if days is None else START + days * DAY, merchant, fraud)
    rows = [txn("a", "m", 0), txn("a", "m", 0), txn("a", "n", 2), txn("a", None, 1, True), txn("a", "m", 3, True),
            txn("b", "m", 5), txn("b", "n", 5), txn("c", "m", 1, True), txn("c", "o", 2), txn(None, "p", 1), txn("d", "q", None)]
    want = {("m", 2, 1, 50.0), ("n", 1, 0, 0.0)}
    for times in (1, 2):
        assert {tuple(r) for r in investigations.common_purchase_points(facts(spark, rows * times)).collect()} == want


def test_rows_are_shuffled_once_for_all_distances(spark):
    rows = spark.createDataFrame([("a", i, i * timelines.HOUR) for i in range(30)] + [("b", 0, 5), (None, 1, 5), ("b", 2, None)], "key string, id long, at long")
    out = timelines.totals_at(rows, "key", F.col("at"), {"n": F.lit(1), "ids": F.col("id")},
                              {"now": 0, "before": -3 * timelines.HOUR, "later": timelines.HOUR}, hot=[])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index("Exchange")
    got = {(r["key"], r["id"]): (r["now_n"], r["before_n"], r["later_ids"]) for r in out.collect()}
    assert got == {("b", 0): (1, 0, 0)} | {("a", i): (i + 1, max(0, i - 2), sum(range(min(i + 2, 30)))) for i in range(30)}
    spread = timelines.totals_at(rows, "key", F.col("at"), {"n": F.lit(1), "ids": F.col("id")},
                                 {"now": 0, "before": -3 * timelines.HOUR, "later": timelines.HOUR}, hot=["a"])
    assert sorted(spread.collect()) == sorted(out.collect())
