"""Fill-in-middle cuts, periodic runs and learned quality against plain Python."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import infill, periods, quality_model

#: Made-up texts with marks, empty lines, letters of several bytes and no words.
TEXTS = [None, "", " ", "a", "héllo wörld\n\n漢字 😀 x\ny", "\n\n", "  two  words ", "has <S> inside", "<", "P>", "é" * 300, "one two\nthree"] * 20


def test_rank_counts_values_before_a_position():
    values = np.random.default_rng(1).integers(0, 8, 500).astype(np.uint8)
    matrix, ends = infill.WaveletMatrix(values, 3), np.arange(501)
    for value in range(8):
        assert (matrix.rank(value, ends) == np.concatenate([[0], np.cumsum(values == value)])).all()


def _starts(text: str, unit: str) -> list[int]:
    white = " \t\n\v\f\r"
    begins = {"character": lambda i: True, "word": lambda i: text[i] not in white and (i == 0 or text[i - 1] in white),
              "line": lambda i: i == 0 or text[i - 1] == "\n"}[unit]
    return [i for i in range(len(text)) if begins(i)]


@pytest.mark.parametrize("unit", list(infill.UNITS))
def test_cuts_fall_between_units(spark, unit):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    made = infill.fill_in_middle(docs, unit).withColumn("back", infill.restored(F.col("output"), F.col("form"))).collect()
    forms = {r["form"] for r in made}
    for r in made:
        text = TEXTS[r["doc_id"]] or ""
        starts = [*_starts(text, unit), len(text)]
        assert r["n"] == len(starts) - 1 and r["back"] == text
        if not text or "<S>" in text:
            assert r["form"] == "plain"
        if r["form"] == "plain":
            assert r["output"] == text and r["prefix_units"] is None
        else:
            a, b = starts[r["prefix_units"]], starts[r["prefix_units"] + r["middle_units"]]
            parts = {"psm": "<P>{0}<S>{2}<M>{1}", "spm": "<S>{2}<P>{0}<M>{1}"}[r["form"]]
            assert r["output"] == parts.format(text[:a], text[a:b], text[b:])
    assert forms == {"plain", "psm", "spm"}


def _runs(words: list[int], least: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i < len(words) - period:
            j = i
            while j < len(words) - period and words[j] == words[j + period]:
                j += 1
            if j > i and j + period - i >= max(least, 3 * period):
                found.setdefault((i, j + period), period)
            i = j + 1
    return sorted((a, b, p) for (a, b), p in found.items())


def test_runs_equal_brute_force():
    rng = random.Random(1)
    total = 0
    for _ in range(500):
        words, size, letters = [], rng.choice([0, 25, 80, 300]), rng.choice([1, 2, 3, 6])
        while len(words) < size:
            base = [rng.randrange(letters) for _ in range(rng.randint(1, 25))]
            base = base[:3] * rng.randint(1, 6) + base[3:]  # periodic parts within a period
            words += (base * 6)[:rng.randint(1, 5 * len(base))]
        want = _runs(words, 24)
        total += len(want)
        assert sorted(map(tuple, periods.find_runs(np.array(words, np.int64)).tolist())) == want
    assert total > 300


def test_runs_stay_within_their_text(spark):
    verse = "one two three four five six seven eight nine ten "
    texts = ["x " * 20, "x " * 30, verse * 3 + "end", None, "", "start " + verse * 5, verse]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r["doc_id"]: ([tuple(x) for x in r["runs"]], r["collapsed"]) for r in periods.periodic_runs(docs).collect()}
    assert got == {0: ([], " ".join("x" * 20)), 1: ([(0, 30, 1)], "x"), 2: ([(0, 30, 10)], verse + "end"), 3: ([], ""), 4: ([], ""),
                   5: ([(1, 50, 10)], "start " + verse.strip()), 6: ([], verse.strip())}
    best = {r["doc_id"]: tuple(r)[1:6] for r in periods.summary(docs).collect()}
    assert best[5] == (1, 1, 50, 10, 5000) and best[0] == (0, None, None, None, None)


def test_isotonic_fit_never_falls_and_keeps_the_mean():
    x, y = isotonic = quality_model.isotonic(np.array([3.0, 1, 2, 4, 2]), np.array([0.0, 0, 1, 1, 1]))
    assert np.allclose(isotonic, ([1, 7 / 3, 4], [0, 2 / 3, 1])) and (np.diff(y) > 0).all() and (np.diff(x) > 0).all()


def test_quality_of_held_out_documents(spark, work):
    rng = random.Random(6)  # made-up prose, and the same with shouting or marks in it
    prose = lambda: [rng.choice(["ta", "lo", "mi", "se"]) + rng.choice(["run", "pa", "kel"]) for _ in range(rng.randint(5, 80))]
    spoil = [lambda w: " ".join(x.upper() + "!!" for x in w), lambda w: " ".join(x + "###" for x in w), lambda w: " ".join(x for x in w for _ in range(9))]
    rows = [(i, rng.choice(spoil)(prose()) if i % 3 == 0 else " ".join(prose()), int(i % 3 > 0)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_model.fit(docs, docs.where("doc_id < 600"), work)
    held = quality_model.score(docs.where("doc_id >= 600"), model).join(docs, "doc_id").collect()
    assert sum(r["predicted"] == r["quality"] for r in held) >= 0.98 * len(held)
    assert all(0 <= r["score"] <= 1 for r in held)


def test_quality_without_labels_of_both_kinds(spark, work):
    docs = spark.createDataFrame([(i, "some text", 1) for i in range(40)], "doc_id long, text string, quality int")
    assert {r["score"] for r in quality_model.score(docs, quality_model.fit(docs, docs.limit(0), f"{work}/none")).collect()} == {0.5}
    assert {r["score"] for r in quality_model.score(docs, quality_model.fit(docs, docs, f"{work}/one")).collect()} == {1.0}
