"""Hot-key joins return exactly what plain joins return, with the hot key split out."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.joins import flag_membership, frequent_keys, split_hot_join
from tests.helpers import rows, same_multiset


@pytest.fixture(scope="module")
def skewed(spark):
    # made-up rows: account "hot" holds a third of all rows; some keys are NULL or unknown
    n = 30000
    big = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 97 == 1, F.lit(None))
        .when(F.col("id") % 89 == 2, F.concat(F.lit("ghost"), (F.col("id") % 5).cast("string")))
        .otherwise(F.concat(F.lit("a"), (F.col("id") % 500).cast("string"))).alias("account_id"),
        F.col("id").alias("txn"))
    small = spark.range(500).select(F.concat(F.lit("a"), F.col("id").cast("string")).alias("account_id"),
                                    (F.col("id") * 2).alias("attr")).unionByName(
        spark.createDataFrame([("hot", -1)], "account_id string, attr bigint"))
    return big, small


def test_frequent_keys_find_the_hot_key(skewed):
    big, _ = skewed
    hot = frequent_keys(big, "account_id")
    assert set(hot) == {"hot"} and hot["hot"] >= 2


def test_every_hot_key_is_spread(spark):
    # made-up rows: 200 keys share them evenly, so each is hot for 400 partitions
    big = spark.range(200_000).select((F.col("id") % 200).alias("k"), "id")
    hot = frequent_keys(big, "k", buckets=400, fraction=0.5)
    assert len(hot) == 200 and sum(hot.values()) <= 800


@pytest.mark.parametrize("how", ["left", "inner"])
def test_split_join_equals_plain_join(skewed, how):
    big, small = skewed
    got = split_hot_join(big, small, "account_id", how)
    want = big.join(small, "account_id", how)
    assert got.columns == want.columns
    assert same_multiset(rows(got.collect()), rows(want.collect()))


def test_hot_and_null_keys_are_spread_over_salts(skewed):
    from ledgerlake.operators.joins import _salted_big

    big, _ = skewed
    salted = _salted_big(big, "account_id", {"hot": 8}, 8)
    spread = {r[0]: r[1] for r in salted.groupBy(
        F.coalesce("account_id", F.lit("<null>")).alias("k")).agg(F.countDistinct("_salt")).collect()}
    assert spread["hot"] == 8 and spread["<null>"] == 8
    assert all(n == 1 for k, n in spread.items() if k not in ("hot", "<null>"))
    assert salted.where("account_id = 'hot'").groupBy("_salt").count().agg(F.max("count")).first()[0] < 2000


def test_membership_flags_equal_a_semi_join(skewed):
    big, small = skewed
    flagged = flag_membership(big, "account_id", small.select("account_id"), "known")
    assert flagged.count() == big.count()
    known = {r["txn"] for r in flagged.where("known").collect()}
    want = {r["txn"] for r in big.join(small, "account_id", "left_semi").collect()}
    assert known == want
    assert flagged.where("account_id IS NULL AND known").count() == 0
