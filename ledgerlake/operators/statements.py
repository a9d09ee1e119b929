"""Monthly account statements and customer retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import month_start_date

PAID_OUT = ["Withdrawal", "Transfer", "Payment", "Fee"]


def account_statements(accounts: DataFrame, txns: DataFrame) -> DataFrame:
    """Per account and month: opening balance, money in, money out and closing balance.

    The account's balance is the one after its last transaction; earlier ones are worked back from
    it. Every month with a dated transaction of any account has a row for each account. Copies of a
    transaction count once; other types and NULL amounts don't count.
    """
    month = month_start_date("transaction_date").alias("month")
    dated = txns.where(F.col("transaction_date").isNotNull())
    months = dated.select(month).agg(F.collect_set("month")).scalar()  # one row, as long as the calendar
    sums = lambda types: F.coalesce(F.sum(F.when(F.col("transaction_type").isin(types), F.col("amount"))), F.lit(0)).cast("decimal(25,2)")
    flows = (dated.where(F.col("transaction_type").isin("Deposit", *PAID_OUT) & F.col("amount").isNotNull() & F.col("account_id").isNotNull())
             .select("transaction_id", "account_id", "transaction_type", "amount", month).distinct()
             .groupBy("account_id", "month").agg(sums(["Deposit"]).alias("money_in"), sums(PAID_OUT).alias("money_out")))
    rows = (accounts.select("account_id", "balance", F.explode(months).alias("month"))
            .join(flows, ["account_id", "month"], "left").fillna(0, ["money_in", "money_out"]))
    later = Window.partitionBy("account_id").orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    net = F.col("money_in") - F.col("money_out")
    closing = F.col("balance") - F.coalesce(F.sum(net).over(later), F.lit(0))
    return (rows.withColumn("closing_balance", closing.cast("decimal(25,2)"))
            .select("account_id", "month", (F.col("closing_balance") - net).cast("decimal(25,2)").alias("opening_balance"),
                    "money_in", "money_out", "closing_balance"))


ACCOUNT_STATEMENTS_SQL = """
WITH once AS (
    SELECT DISTINCT *, CAST(date_trunc('month', transaction_date) AS DATE) AS month
    FROM fact_transactions WHERE transaction_date IS NOT NULL
), flows AS (
    SELECT account_id, month,
           COALESCE(SUM(amount) FILTER (transaction_type = 'Deposit'), 0) AS money_in,
           COALESCE(SUM(amount) FILTER (transaction_type IN ('Withdrawal', 'Transfer', 'Payment', 'Fee')), 0) AS money_out
    FROM once GROUP BY 1, 2
), closed AS (
    SELECT a.account_id, m.month,
           a.balance - COALESCE((SELECT SUM(f.money_in - f.money_out) FROM flows f
                                 WHERE f.account_id = a.account_id AND f.month > m.month), 0) AS closing_balance
    FROM dim_accounts a, (SELECT DISTINCT month FROM once) m
)
SELECT account_id, month, closing_balance - COALESCE(money_in, 0) + COALESCE(money_out, 0) AS opening_balance,
       COALESCE(money_in, 0) AS money_in, COALESCE(money_out, 0) AS money_out, closing_balance
FROM closed LEFT JOIN flows USING (account_id, month)
"""


def customer_retention(accounts: DataFrame, txns: DataFrame) -> DataFrame:
    """Per month: active customers, and how many of them are new, stayed or came back; and how many left.

    A customer is active in a month with a transaction on one of their accounts. Transactions are
    first reduced to one row per account and month, so a busy account weighs no more than others.
    """
    active = (txns.where(F.col("account_id").isNotNull() & F.col("transaction_date").isNotNull())
              .select("account_id", month_start_date("transaction_date").alias("month")).distinct()
              .join(accounts.where(F.col("customer_id").isNotNull()).select("account_id", "customer_id"), "account_id")
              .select("customer_id", "month").distinct())
    own = Window.partitionBy("customer_id").orderBy("month")
    before, after = F.lag("month").over(own), F.lead("month").over(own)
    months = (active.select("month", before.alias("before"), after.alias("after"))
              .groupBy("month").agg(
                  F.count("*").alias("active_customers"), F.count_if(F.col("before").isNull()).alias("new_customers"),
                  F.count_if(F.col("before") == F.add_months("month", -1)).alias("retained_customers"),
                  F.count_if(F.col("before") < F.add_months("month", -1)).alias("returned_customers"),
                  F.count_if(F.col("after").isNull() | (F.col("after") > F.add_months("month", 1))).alias("leaving")))
    calendar = Window.orderBy("month")  # one row per month
    left = F.when(F.lag("month").over(calendar) == F.add_months("month", -1), F.lag("leaving").over(calendar))
    return months.withColumn("lost_customers", F.coalesce(left, F.lit(0))).drop("leaving")


CUSTOMER_RETENTION_SQL = """
WITH active AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month
    FROM fact_transactions JOIN dim_accounts USING (account_id)
    WHERE transaction_date IS NOT NULL AND customer_id IS NOT NULL
), judged AS (
    SELECT month, (SELECT COUNT(*) FROM active b WHERE b.customer_id = a.customer_id AND b.month < a.month) > 0 AS known,
           EXISTS (FROM active b WHERE b.customer_id = a.customer_id AND b.month = a.month - INTERVAL 1 MONTH) AS stayed
    FROM active a
)
SELECT month, COUNT(*), COUNT(*) FILTER (NOT known), COUNT(*) FILTER (stayed), COUNT(*) FILTER (known AND NOT stayed),
       (SELECT COUNT(*) FROM active b WHERE b.month = judged.month - INTERVAL 1 MONTH) - COUNT(*) FILTER (stayed)
FROM judged GROUP BY month
"""
