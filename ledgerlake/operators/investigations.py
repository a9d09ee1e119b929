"""Reports for investigators: money that passes through accounts, and where card data may leak."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import percent_of
from ledgerlake.operators.joins import frequent_keys
from ledgerlake.operators.timelines import HOUR, micros, totals_at

MONEY_OUT = ["Withdrawal", "Transfer", "Payment"]


def rapid_fund_movement(txns: DataFrame, hours: int = 24) -> DataFrame:
    """Deposits whose full amount leaves the account again within `hours`, with what left it.

    `moved_out` sums the outgoing amounts later than the deposit and at most `hours` after it; an
    outgoing amount counts for every deposit it follows in time. Copies of a transaction count
    once. Rows without an account, a time or an amount above zero are ignored.
    """
    deposit = F.col("transaction_type") == "Deposit"
    rows = (txns.where(F.col("transaction_type").isin("Deposit", *MONEY_OUT) & (F.col("amount") > 0)
                       & F.col("account_id").isNotNull() & F.col("transaction_date").isNotNull())
            .select("transaction_id", "account_id", "transaction_type", "transaction_date", "amount").distinct())
    out = totals_at(rows, "account_id", micros("transaction_date"), {"moved": F.when(~deposit, F.col("amount"))},
                    {"before": 0, "after": hours * HOUR}, asks=deposit, hot=frequent_keys(txns, "account_id"))
    moved = (F.col("after_moved") - F.col("before_moved")).cast("decimal(25,2)")
    return (out.select("transaction_id", "account_id", "transaction_date", "amount", moved.alias("moved_out"))
            .where(F.col("moved_out") >= F.col("amount")))


RAPID_FUND_MOVEMENT_SQL = """
WITH once AS (
    SELECT DISTINCT transaction_id, account_id, transaction_type, transaction_date, amount
    FROM fact_transactions WHERE amount > 0
)
SELECT d.transaction_id, d.account_id, d.transaction_date, d.amount, SUM(o.amount) AS moved_out
FROM once d JOIN once o ON d.account_id = o.account_id
     AND o.transaction_date > d.transaction_date AND o.transaction_date <= d.transaction_date + INTERVAL 24 HOUR
WHERE d.transaction_type = 'Deposit' AND o.transaction_type IN ('Withdrawal', 'Transfer', 'Payment')
GROUP BY ALL HAVING SUM(o.amount) >= d.amount
"""


def common_purchase_points(txns: DataFrame) -> DataFrame:
    """Per merchant: accounts that shopped there before their first fraud, and how many were defrauded later.

    An account without fraud counts wherever it shopped. Transactions are first reduced to the earliest
    visit of each account to each merchant, so neither a busy account nor a busy merchant gathers
    its rows in one task, and repeated rows change nothing.
    """
    dated = txns.where(F.col("account_id").isNotNull() & F.col("transaction_date").isNotNull())
    visits = (dated.where(F.col("merchant_name").isNotNull()).groupBy("merchant_name", "account_id")
              .agg(F.min("transaction_date").alias("first_visit")))
    frauds = dated.where("is_fraud").groupBy("account_id").agg(F.min("transaction_date").alias("first_fraud"))
    return (visits.join(frauds, "account_id", "left")
            .where(F.col("first_fraud").isNull() | (F.col("first_visit") < F.col("first_fraud")))
            .groupBy("merchant_name").agg(F.count(F.lit(1)).alias("visitors"), F.count("first_fraud").alias("later_defrauded"))
            .withColumn("later_defrauded_percentage", percent_of("later_defrauded", "visitors")))


COMMON_PURCHASE_POINTS_SQL = """
WITH dated AS (
    SELECT * FROM fact_transactions WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL
), frauds AS (
    SELECT account_id, MIN(transaction_date) AS first_fraud FROM dated WHERE is_fraud GROUP BY 1
)
SELECT merchant_name, COUNT(DISTINCT account_id) AS visitors,
       COUNT(DISTINCT CASE WHEN first_fraud IS NOT NULL THEN account_id END) AS later_defrauded,
       COUNT(DISTINCT CASE WHEN first_fraud IS NOT NULL THEN account_id END) * 100 / COUNT(DISTINCT account_id) AS later_defrauded_percentage
FROM dated LEFT JOIN frauds USING (account_id)
WHERE merchant_name IS NOT NULL AND (first_fraud IS NULL OR transaction_date < first_fraud)
GROUP BY 1
"""
