"""Randomised checks (seeded) of the CSV record parser and the money parser against
independent Python implementations, many cases per Spark job."""

from __future__ import annotations

import csv
import io
import random
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from ledgerlake.operators.conform import conform_transactions
from ledgerlake.schemas import STG_TRANSACTIONS
from ledgerlake.sources import landing

ALPHABET = ['a', 'b', 'Z', '1', ' ', ',', '"', '\n', '\r\n', 'é', 'ß', ';', "'", 'NA']


def random_field(rng: random.Random) -> str:
    return "".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 6)))


def random_file(rng: random.Random) -> tuple[str, list[tuple]]:
    out = io.StringIO(newline="")
    writer = csv.writer(out, lineterminator=rng.choice(["\n", "\r\n"]))
    writer.writerow(STG_TRANSACTIONS.fieldNames())
    rows = []
    for _ in range(rng.randint(0, 8)):
        row = [random_field(rng) for _ in range(7)]
        writer.writerow(row)
        rows.append(tuple(v if v != "" else None for v in row))
    text = out.getvalue()
    if rows and rng.random() < 0.3:
        text = text.rstrip("\r\n")
    return text, rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_csv_records_match_python_csv(spark, seed):
    # made-up files with random quotes, separators and line breaks
    rng = random.Random(seed)
    files, want = [], []
    for i in range(150):
        text, rows = random_file(rng)
        files.append((f"landing/b/transactions_{i:04d}.csv", text))
        want.extend(rows)
    df = spark.createDataFrame(files, "path string, content string")
    got = [tuple(r) for r in landing.stage_files(df, "stg_transactions").collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


MONEY = re.compile(r"[+-]?(\d+(\.\d+)?|\.\d+)([eE][+-]?\d+)?")


def python_money(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not MONEY.fullmatch(t):
        return None
    try:
        value = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal(10) ** 13 else None


def random_money(rng: random.Random) -> str:
    pieces = [rng.choice(["", "", "-", "+", " "]),
              "".join(rng.choice("0123456789") for _ in range(rng.randint(0, 15))),
              rng.choice(["", ".", "." + "".join(rng.choice("0123456789") for _ in range(rng.randint(1, 5)))]),
              rng.choice(["", "", "", f"e{rng.randint(-3, 3)}", "E+2", "e"]),
              rng.choice(["", "", " ", ",", "x"])]
    return "".join(pieces)


@pytest.mark.parametrize("seed", [5, 6])
def test_money_matches_python_decimal(spark, seed):
    rng = random.Random(seed)
    texts = [random_money(rng) for _ in range(3000)] + ["9999999999999.994", "9999999999999.995", "-0.005"]
    df = spark.createDataFrame([(f"t{i}", None, None, t, None, None, None) for i, t in enumerate(texts)],
                               STG_TRANSACTIONS)
    got = {r["transaction_id"]: r["amount"] for r in conform_transactions(df).collect()}
    for i, t in enumerate(texts):
        assert got[f"t{i}"] == python_money(t), t
