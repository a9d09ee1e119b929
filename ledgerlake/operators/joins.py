"""Joins of the skewed fact table to a dimension, and key-membership flags.

A single account (or merchant) may hold a large share of all transactions; a plain shuffle
join would send every row of that key to one task. These helpers salt hot keys:

1. `frequent_keys` samples the big side's key column and finds every key with more rows than
   an even partition would hold. There can't be more such keys than partitions. A key that the
   sample misses still joins correctly, only without being spread.
2. Rows of a hot key get one of as many salts as the key has partitions' worth of rows, from a
   hash of the whole row. Rows with a NULL key, which can never match, are spread over all.
3. The dimension row of a hot key is repeated for each of its salts, at most two rows for each
   partition in all. One shuffle join on (key, salt) then reads the big side once, and each big
   row meets exactly one copy of its dimension row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_FRACTION = 0.02
SAMPLE_SEED = 29


def _buckets(df: DataFrame, buckets: int | None) -> int:
    return buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def frequent_keys(df: DataFrame, key: str, buckets: int | None = None,
                  fraction: float = SAMPLE_FRACTION) -> dict:
    """Keys with over 1/`buckets` of the rows in a seeded sample, each with its number of salts."""
    n = _buckets(df, buckets)
    counts = (df.select(key).where(F.col(key).isNotNull()).sample(fraction=fraction, seed=SAMPLE_SEED)
              .rollup(key).count().orderBy(F.desc("count"), F.asc_nulls_first(key)).limit(n + 1).collect())
    total = next((r["count"] for r in counts if r[0] is None), 0)
    return {r[0]: math.ceil(r["count"] * n / total) for r in counts if r[0] is not None and r["count"] * n > total}


def _salts(key: str, hot: dict) -> Column:
    """How many salts a row's key has: 1 unless it is hot."""
    by_salts: dict[int, list] = {}
    for value, salts in hot.items():
        by_salts.setdefault(salts, []).append(value)
    out = F.lit(1)
    for salts, values in by_salts.items():
        out = F.when(F.col(key).isin(values), F.lit(salts)).otherwise(out)
    return out


def _salted_big(big: DataFrame, key: str, hot: dict, buckets: int) -> DataFrame:
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    salts = F.when(F.col(key).isNull(), F.lit(buckets)).otherwise(_salts(key, hot))
    return big.withColumn("_salt", F.pmod(row_hash, salts).cast("int"))


def _salted_small(small: DataFrame, key: str, hot: dict) -> DataFrame:
    return small.withColumn("_salt", F.explode(F.sequence(F.lit(0), _salts(key, hot) - 1)))


def split_hot_join(big: DataFrame, small: DataFrame, key: str, how: str = "left",
                   hot: dict | None = None, buckets: int | None = None) -> DataFrame:
    """Equi-join `big` to `small` on `key` (unique in `small`), spreading hot keys.

    Supported `how`: 'inner' and 'left' (rows of `big` are kept). `hot` may be given (for
    example, keys found once on a source table); otherwise it is sampled from `big`.
    `buckets` defaults to the session's shuffle partition count. The result has the
    columns of `big.join(small, key, how)`.
    """
    if how not in ("inner", "left"):
        raise ValueError("split_hot_join supports 'inner' and 'left'")
    columns = big.join(small, key, how).columns
    hot = frequent_keys(big, key, buckets) if hot is None else hot
    n = _buckets(big, buckets)
    return (_salted_big(big, key, hot, n).join(_salted_small(small, key, hot), [key, "_salt"], how)
            .select(*columns))


def flag_membership(df: DataFrame, key: str, keys: DataFrame, flag: str,
                    hot: dict | None = None, buckets: int | None = None) -> DataFrame:
    """Add boolean column `flag`: whether the row's non-NULL `key` occurs in `keys`.

    `keys` is a one-column frame of candidate values (repeats allowed); rows with a NULL key
    get False. Hot and NULL keys are spread as in `split_hot_join`.
    """
    marked = (keys.select(F.col(keys.columns[0]).alias(key)).where(F.col(key).isNotNull()).distinct()
              .withColumn(flag, F.lit(True)))
    hot = frequent_keys(df, key, buckets) if hot is None else hot
    n = _buckets(df, buckets)
    return (_salted_big(df, key, hot, n).join(_salted_small(marked, key, hot), [key, "_salt"], "left")
            .select(*df.columns, F.coalesce(F.col(flag), F.lit(False)).alias(flag)))
