"""Distribution and distinct-count figures: exact versions and cheaper approximate ones.

Exact percentiles use a value histogram: transactions are first counted per (type, amount)
with map-side partial aggregation. Totals of amount ranges then tell which range holds the
wanted rank, and only the amounts of that range are put in order.
The approximate versions use Spark's mergeable sketches: Greenwald-Khanna summaries
(`percentile_approx`) and Apache DataSketches HLL sketches (`hll_sketch_agg`), which
aggregate partially on every task and never hold a group's values in one place. An HLL
sketch with lg_k = 14 has a relative standard error of about 0.8 percent and stays in
its exact, compact list form for small groups, so many small groups stay cheap.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import date_of

QUANTILES = {"median": "0.5", "p95": "0.95"}

#: Width of the amount ranges that are totalled before any amount is put in order.
AMOUNT_RANGE = 100


def amount_percentiles_by_type(txns: DataFrame) -> DataFrame:
    """Exact median and 95th percentile of amount per transaction type (NULL type kept).

    The value for fraction p is the smallest amount x with at least p of the group's
    non-NULL amounts at or below x; the comparison is done in exact decimal arithmetic.
    """
    span = F.floor(F.col("amount") / AMOUNT_RANGE).alias("span")
    hist = txns.groupBy("transaction_type", "amount").agg(F.count("amount").alias("c")).select("*", span)
    by_type = Window.partitionBy("transaction_type")
    spans = (hist.groupBy("transaction_type", "span").agg(F.sum("c").alias("held"))
             .withColumn("n", F.sum("held").over(by_type))
             .withColumn("before", F.sum("held").over(by_type.orderBy(F.asc_nulls_last("span"))) - F.col("held")))
    ranks = {name: F.lit(Decimal(p)) * F.col("n") for name, p in QUANTILES.items()}
    holds = [(F.col("before") < rank) & (F.col("before") + F.col("held") >= rank) for rank in ranks.values()]
    wanted = spans.where(reduce(or_, holds) | (F.col("n") == 0)).select(
        F.col("transaction_type").alias("_type"), F.col("span").alias("_span"), "n", "before")
    inside = Window.partitionBy("transaction_type", "span").orderBy("amount")
    cum = (hist.join(wanted, F.col("transaction_type").eqNullSafe(F.col("_type")) & F.col("span").eqNullSafe(F.col("_span")))
           .withColumn("cum", F.col("before") + F.sum("c").over(inside)))
    # The range that holds a rank has its first amount at or above it; a later range would give a larger one.
    return cum.groupBy("transaction_type").agg(F.max("n").alias("amounts"), *[
        F.min(F.when(F.col("cum") >= rank, F.col("amount"))).alias(name) for name, rank in ranks.items()])


AMOUNT_PERCENTILES_BY_TYPE_SQL = """
SELECT transaction_type, COUNT(amount) AS amounts,
       quantile_disc(amount, 0.5) AS median, quantile_disc(amount, 0.95) AS p95
FROM fact_transactions GROUP BY 1
"""


def approx_amount_quantiles_by_type(txns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and p95 of amount per type; rank error about 1 / accuracy."""
    q = F.percentile_approx("amount", [float(p) for p in QUANTILES.values()], accuracy)
    return (txns.groupBy("transaction_type")
            .agg(F.count("amount").alias("amounts"), q.alias("q"))
            .select("transaction_type", "amounts",
                    *[F.col("q")[i].alias(name) for i, name in enumerate(QUANTILES)]))


LG_K = 14


def approx_distinct(col: str, lg_k: int = LG_K) -> Column:
    """Approximate count of distinct non-NULL values through a mergeable HLL sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))


def approx_daily_active_accounts(txns: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Approximate distinct accounts per date (HLL sketch), exact row counts."""
    return (txns.where(F.col("transaction_date").isNotNull())
            .groupBy(date_of("transaction_date").alias("date"))
            .agg(approx_distinct("account_id", lg_k).alias("active_accounts"),
                 F.count(F.lit(1)).alias("txn_count")))


def approx_merchant_customer_reach(accounts: DataFrame, txns: DataFrame,
                                   lg_k: int = LG_K) -> DataFrame:
    """Approximate distinct accounts and owners per non-NULL merchant, exact row counts.

    Rows are reduced to (merchant, account) pairs with counts, pairs pick up their owner,
    and one aggregation merges HLL sketches for both distinct counts.
    """
    pairs = (txns.where(F.col("merchant_name").isNotNull())
             .groupBy("merchant_name", "account_id").agg(F.count(F.lit(1)).alias("n")))
    owners = accounts.select("account_id", "customer_id").where(F.col("account_id").isNotNull())
    return (pairs.join(owners, "account_id", "left")
            .groupBy("merchant_name")
            .agg(F.sum("n").alias("txn_count"),
                 approx_distinct("account_id", lg_k).alias("distinct_accounts"),
                 approx_distinct("customer_id", lg_k).alias("distinct_customers")))
