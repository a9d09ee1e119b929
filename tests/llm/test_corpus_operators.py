"""Operators that compare documents, against brute force on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from ledgerlake.llm import components, digests, lines, mixing, simhash


def _roots(nodes, links):
    root = {n: n for n in nodes}
    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_equal_union_find(spark, work):
    rng = random.Random(1)
    links = [(rng.randint(0, 300), rng.randint(0, 300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 460)] + [(7, 7), (None, 3)]
    got = {r["node"]: r["root"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long"), work).collect()}
    links = [(a, b) for a, b in links if None not in (a, b) and a != b]
    want = _roots({x for pair in links for x in pair}, links)
    assert {**{n: n for n in want}, **got} == want


def test_near_duplicate_groups_equal_brute_force(spark, work):
    rng = random.Random(2)
    texts = [" ".join(f"w{rng.randint(0, 500)}" for _ in range(rng.randint(60, 200))) for _ in range(60)]
    texts += [" ".join("new" if rng.random() < 0.01 else w for w in rng.choice(texts[:20]).split()) for _ in range(120)] + ["", None, "two words"]
    bits = [simhash.fingerprint(t) & (1 << 64) - 1 for t in texts]
    want = _roots(range(len(texts)), [(i, j) for i in range(len(bits)) for j in range(i) if (bits[i] ^ bits[j]).bit_count() <= 3])
    out = simhash.group(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), work).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in out} == {i: (f"{b:016x}", want[i]) for i, b in enumerate(bits)}
    assert len(set(want.values())) < 150


def _without_repeats(texts, min_words):
    """Delete every line that lies in a run of enough words found earlier."""
    docs = [[(i, line.strip()) for i, line in enumerate(t.split("\n")) if line.split()] for t in texts]
    seen, out = {}, []
    runs = [(d, a, b) for d, doc in enumerate(docs) for a in range(len(doc)) for b in range(a, len(doc))
            if sum(len(x.split()) for _, x in doc[a:b + 1]) >= min_words]
    for d, a, b in runs:
        seen.setdefault(tuple(x for _, x in docs[d][a:b + 1]), (d, a))
    gone = {(d, docs[d][k][0]) for d, a, b in runs if seen[tuple(x for _, x in docs[d][a:b + 1])] < (d, a) for k in range(a, b + 1)}
    for d, t in enumerate(texts):
        dropped = [i for i in range(len(t.split("\n"))) if (d, i) in gone]
        out.append("\n".join(x for i, x in enumerate(t.split("\n")) if i not in dropped))
    return out


def test_repeated_passages_equal_brute_force(spark, work):
    rng = random.Random(3)
    pool = [" ".join(f"w{i}x{k}" for k in range(rng.randint(1, 9))) for i in range(12)]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(1, 9))) for _ in range(80)] + ["long " * 12, "long " * 12 + "\nshort"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in lines.drop_repeated(docs, work, min_words=10).collect()}
    assert [got[i] for i in range(len(texts))] == _without_repeats(texts, 10)


def test_passages_inside_lines_are_deleted_to_the_word(spark, work):
    rng = random.Random(6)
    texts = [[f"w{rng.randint(0, 9)}x{rng.randint(0, 9999)}" for _ in range(rng.randint(20, 150))] for _ in range(60)]
    for words in texts[20:]:  # paste a passage into the middle of a line
        source = rng.choice(texts[:20])
        a = rng.randint(0, len(source) - 10)
        words[7:7] = source[a:a + rng.randint(8, 60)]
    seen, want = set(), []
    for words in texts:
        windows = [tuple(words[i:i + 10]) for i in range(len(words) - 9)]
        gone = {k for i, w in enumerate(windows) if w in seen for k in range(i, i + 10)}
        seen.update(windows)
        want.append((" ".join(w for k, w in enumerate(words) if k not in gone), len(gone)))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: (r["text"], r["words_removed"]) for r in lines.drop_repeated(docs, work, min_words=10).collect()}
    assert [got[i] for i in range(len(texts))] == want and sum(n for _, n in want) > 500


def test_texts_without_repeats_are_not_shuffled(spark, work):
    text = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(39)), lambda k: F.concat_ws("x", F.when(F.col("id") % 50 > 0, F.col("id")).otherwise(0), k)), " ")
    docs = spark.range(1000, 0, -1, 8).select(F.col("id").alias("doc_id"), text.alias("text"))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = lines.drop_repeated(docs, work).select("doc_id", "words_removed").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert sorted(r["doc_id"] for r in out if r["words_removed"] == 40) == list(range(100, 1001, 50))
    assert [r["doc_id"] for r in out if not r["words_removed"]] == [i for i in range(1000, 0, -1) if i % 50 or i == 50]  # still in their order


def test_split_loses_no_row(spark, monkeypatch):
    rows = spark.createDataFrame([(i,) for i in [None, *range(-500, 500), 7]], "doc_id long")
    for marks in (lines.MARKS, 256):  # with few marks, many rows share one
        monkeypatch.setattr(lines, "MARKS", marks)
        maybe, others = ([r["doc_id"] for r in part.collect()] for part in lines._split(rows, rows.where("doc_id % 10 = 7")))
        assert {i for i in range(-500, 500) if i > 0 and i % 10 == 7} <= set(maybe) and not set(maybe) & set(others)
        assert len(maybe) + len(others) == 1002 and len(others) > 500


def test_each_window_has_one_anchor_that_follows_from_its_words(spark):
    rng = random.Random(8)
    passage = [rng.randint(0, 999) for _ in range(60)]
    docs = [[rng.randint(0, 999) for _ in range(n)] + passage + [rng.choice([1, 3, 8]) for _ in range(n)] for n in (0, 1, 7, 40)]
    found = spark.createDataFrame([(d,) for d in docs], "hashes array<long>").select("hashes", lines._anchors(F.col("hashes"), 10).alias("found")).collect()
    place = {}
    for row in found:
        served = [(start, a["at"] - start) for a in row["found"] for start in range(a["first"], a["last"] + 1)]
        assert sorted(start for start, _ in served) == list(range(len(row["hashes"]) - 9))
        for start, offset in served:
            assert 0 <= offset <= 7 and place.setdefault(tuple(row["hashes"][start:start + 10]), offset) == offset


def test_exact_duplicates_and_a_second_delivery(spark, work):
    rng = random.Random(4)
    texts = [rng.choice(["a b", "a  b", "a\tb", "c", "", " ", None, f"d{i}"]) for i in range(100)]
    index = digests.open_index(spark, f"{work}/index")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    norm = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    for turn in range(2):  # a repeated call gives the same answer
        for r in digests.deduplicate(docs, index, f"{work}/{turn}").collect():
            same = [i for i, t in enumerate(norm) if t == norm[r["doc_id"]]]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (same[0], len(same), r["doc_id"] == same[0])
            assert r["text_sha256"] == hashlib.sha256(norm[r["doc_id"]].encode()).hexdigest()
    later = spark.createDataFrame([(500, "c"), (501, "new"), (502, "new")], "doc_id long, text string")
    got = {r["doc_id"]: r["keep_id"] for r in digests.deduplicate(later, index, f"{work}/later").collect()}
    assert got == {500: norm.index("c"), 501: 501, 502: 501}
    assert spark.table(index).count() == len(set(norm)) + 1


def test_text_that_most_rows_have_is_spread_over_tasks(spark, work):
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 > 0, "same").otherwise(F.col("id").cast("string")).alias("text"))
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    old = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        out = digests.deduplicate(docs.repartition(16), digests.open_index(spark, f"{work}/index", 70_000_000), work)
        per_task = out.groupBy(F.spark_partition_id(), "keep_id").agg(F.count("*").alias("n"), F.max("doc_id"), F.max("text_sha256")).collect()
        hot = [r["n"] for r in per_task if r["keep_id"] == 1]
        assert sum(hot) == 54_000 and max(hot) < 27_000
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_budgets_go_to_siblings_before_ancestors(spark):
    supply = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "z", 40), ("b", "w", 20)], "top string, leaf string, tokens long")
    got = {r["leaf"]: r["target"] for r in mixing.budgets(supply, ["top", "leaf"], {}, 200, 1).collect()}
    assert got == {"x": 10, "y": 130, "z": 40, "w": 20}  # b can give 60 of its 100, y takes what x and b lack
    got = {r["leaf"]: r["target"] for r in mixing.budgets(supply, ["top", "leaf"], {("a",): 3.0, ("b", "w"): 0.0}, 80, 1).collect()}
    assert got == {"x": 10, "y": 50, "z": 20}


def test_mixture_meets_its_budget(spark, work):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 7 + 1).cast("int")).alias("text"),
                                    F.when(F.col("id") % 10 < 8, "big").otherwise("small").alias("source"))
    chosen = mixing.choose(docs, work, ["source"], share=0.8, max_epochs=2)
    got = {r["source"]: r["t"] for r in chosen.groupBy("source").agg(F.sum(F.col("tokens") * F.col("copies")).alias("t")).collect()}
    size = {r["source"]: r["t"] for r in docs.groupBy("source").agg(F.sum(F.col("doc_id") % 7 + 1).alias("t")).collect()}
    total = 0.8 * sum(size.values())
    small = min(2 * size["small"], total / 2)
    assert 0 <= got["small"] - small < 7 and 0 <= got["big"] - (total - small) < 7
    assert mixing.mix(docs, f"{work}/again", ["source"], share=0.8, max_epochs=2).count() == chosen.agg(F.sum("copies")).first()[0]
