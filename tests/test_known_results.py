"""Report queries against results worked out by hand on small, made-up tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerlake.functions import parse_money, parse_date
from ledgerlake.schemas import DIM_ACCOUNTS, DIM_CUSTOMERS, FACT_TRANSACTIONS


@pytest.fixture(scope="module")
def bank(spark):
    day = dt.date(2024, 1, 1)
    customers = [("c1", "Ann", "A", "", "", "", "Peru", day), ("c2", "Bo", "B", "", "", "", None, None), ("c3", "Cy", "C", "", "", "", "Peru", day)]
    accounts = [("a1", "c1", "Savings", D("30000.00"), day, "Active"), ("a2", "c1", "Checking", D("5.00"), day, "Active"),
                ("a3", "c2", None, None, day, "Closed"), ("a4", None, "Savings", D("9.00"), day, "Active")]
    moment = dt.datetime(2024, 3, 5, 10)
    txns = [(f"t{i}", "a1", "Fee", D("2.50"), moment, "Shop", i < 3) for i in range(12)]
    txns += [("u1", "a3", "Fee", None, moment, None, False), ("u2", None, "Fee", D("1.00"), None, "Bar", True)]
    return (spark.createDataFrame(customers, DIM_CUSTOMERS), spark.createDataFrame(accounts, DIM_ACCOUNTS),
            spark.createDataFrame(txns, FACT_TRANSACTIONS))


def test_staged_text_is_parsed_strictly(spark):
    texts = ["12.5", "12.5\n", "0.0049999999999999999999999999", "0.005", "-0.005", "0e99", "1e2", ".5", "0"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_money("t")).collect()]
    assert got == [D("12.50"), None, D("0.00"), D("0.01"), D("-0.01"), D("0.00"), D("100.00"), D("0.50"), D("0.00")]
    got = [r[0] for r in spark.createDataFrame([("2024-01-01",), ("2024-01-01\n",)], "t string").select(parse_date("t")).collect()]
    assert got == [dt.date(2024, 1, 1), None]
