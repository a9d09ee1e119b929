"""Analyst-facing tables and breakdowns beyond the fixed report.

All of them follow the same plan shape as the KPIs: aggregate the fact table on the
grouping keys first (partial aggregation absorbs hot accounts and the NULL-merchant group),
then join the small aggregated result to the dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import date_of, month_start, month_start_date, percent_of
from ledgerlake.operators.joins import split_hot_join
from ledgerlake.operators.kpis import (
    SUM_TYPE,
    customer_activity,
    daily_totals,
    merchant_fraud_stats,
    segment_label,
    transactions_per_account,
    with_growth,
)

FACT_COLUMNS = ["transaction_id", "account_id", "transaction_type", "amount",
                "transaction_date", "merchant_name", "is_fraud"]


def transactions_enriched(customers: DataFrame, accounts: DataFrame, txns: DataFrame) -> DataFrame:
    """Each transaction with its account's type and status and its owner's name and country.

    The two dimensions are joined first (one row per account), so the fact table crosses
    one join; that join salts hot accounts (see `split_hot_join`). Rows without a matching
    account or owner keep NULLs in the looked-up columns.
    """
    lookup = (accounts.select("account_id", "customer_id", "account_type", "status")
              .join(customers.select("customer_id", "first_name", "last_name", "country"),
                    "customer_id", "left"))
    joined = split_hot_join(txns.select(*FACT_COLUMNS), lookup, "account_id", "left")
    return joined.select(*FACT_COLUMNS, "customer_id", "account_type", "status",
                         "first_name", "last_name", "country")


TRANSACTIONS_ENRICHED_SQL = """
SELECT t.transaction_id, t.account_id, t.transaction_type, t.amount, t.transaction_date,
       t.merchant_name, t.is_fraud, a.customer_id, a.account_type, a.status,
       c.first_name, c.last_name, c.country
FROM fact_transactions t
LEFT JOIN dim_accounts a ON t.account_id = a.account_id
LEFT JOIN dim_customers c ON a.customer_id = c.customer_id
"""


def account_activity_summary(accounts: DataFrame, txns: DataFrame) -> DataFrame:
    """Per account, including those that never transacted: count, amount, first and last time."""
    per_account = (txns.where(F.col("account_id").isNotNull()).groupBy("account_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total_amount"),
                        F.min("transaction_date").alias("first_txn_at"),
                        F.max("transaction_date").alias("last_txn_at")))
    return (accounts.select("account_id", "customer_id", "status")
            .join(per_account, "account_id", "left")
            .select("account_id", "customer_id", "status",
                    F.coalesce(F.col("n"), F.lit(0)).alias("txn_count"),
                    "total_amount", "first_txn_at", "last_txn_at"))


ACCOUNT_ACTIVITY_SUMMARY_SQL = """
SELECT a.account_id, a.customer_id, a.status, COUNT(t.account_id) AS txn_count,
       SUM(t.amount) AS total_amount, MIN(t.transaction_date) AS first_txn_at,
       MAX(t.transaction_date) AS last_txn_at
FROM dim_accounts a LEFT JOIN fact_transactions t ON a.account_id = t.account_id
GROUP BY a.account_id, a.customer_id, a.status
"""


def monthly_volume_by_type(txns: DataFrame) -> DataFrame:
    """Volume, count and fraud count per calendar month and transaction type."""
    return (txns.groupBy(month_start("transaction_date").alias("txn_month"), "transaction_type")
            .agg(F.sum("amount").alias("total_volume"), F.count(F.lit(1)).alias("txn_count"),
                 F.count_if(F.col("is_fraud")).alias("fraud_count")))


MONTHLY_VOLUME_BY_TYPE_SQL = """
SELECT date_trunc('month', transaction_date) AS txn_month, transaction_type,
       SUM(amount) AS total_volume, COUNT(*) AS txn_count,
       CAST(COUNT(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud_count
FROM fact_transactions GROUP BY 1, 2
"""


def monthly_growth_by_account_type(accounts: DataFrame, txns: DataFrame) -> DataFrame:
    """Month-over-month growth computed separately for each account type.

    Transactions are reduced to one row per account and month before the join, and the
    growth window runs over one row per type and month.
    """
    per_account_month = (txns.where(F.col("account_id").isNotNull())
                         .groupBy("account_id", month_start("transaction_date").alias("txn_month"))
                         .agg(F.sum("amount").alias("volume"), F.count(F.lit(1)).alias("n")))
    monthly = (per_account_month.join(accounts.select("account_id", "account_type"), "account_id")
               .groupBy("account_type", "txn_month")
               .agg(F.sum("volume").cast(SUM_TYPE).alias("total_volume"), F.sum("n").alias("txn_count")))
    return (with_growth(monthly, "account_type")
            .select("account_type", "txn_month", "total_volume", "txn_count",
                    "prev_month_volume", "mom_growth_percentage")
            .orderBy(F.asc_nulls_last("account_type"), F.desc_nulls_first("txn_month")))


MONTHLY_GROWTH_BY_ACCOUNT_TYPE_SQL = """
WITH monthly AS (
    SELECT a.account_type, date_trunc('month', t.transaction_date) AS txn_month,
           SUM(t.amount) AS total_volume, COUNT(*) AS txn_count
    FROM fact_transactions t JOIN dim_accounts a ON t.account_id = a.account_id
    GROUP BY 1, 2
), lagged AS (
    SELECT *, LAG(total_volume) OVER (PARTITION BY account_type ORDER BY txn_month ASC NULLS LAST)
              AS prev_month_volume
    FROM monthly
)
SELECT account_type, txn_month, total_volume, txn_count, prev_month_volume,
       CASE WHEN prev_month_volume > 0
            THEN CAST(total_volume - prev_month_volume AS DOUBLE) / CAST(prev_month_volume AS DOUBLE) * 100
            ELSE 0 END AS mom_growth_percentage
FROM lagged ORDER BY account_type ASC NULLS LAST, txn_month DESC NULLS FIRST
"""


def merchant_fraud_monthly(txns: DataFrame) -> DataFrame:
    """Fraud counts, amounts and rates for every merchant and month, without thresholds."""
    return merchant_fraud_stats(txns, "merchant_name",
                                month_start("transaction_date").alias("txn_month")).select(
        "merchant_name", "txn_month", "total_transactions", "fraud_transactions",
        "total_revenue", "fraud_amount", "fraud_rate_percentage")


MERCHANT_FRAUD_MONTHLY_SQL = """
SELECT merchant_name, date_trunc('month', transaction_date) AS txn_month,
       COUNT(*) AS total_transactions,
       CAST(COUNT(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud_transactions,
       SUM(amount) AS total_revenue,
       SUM(CASE WHEN is_fraud THEN amount ELSE 0 END) AS fraud_amount,
       CAST(COUNT(*) FILTER (WHERE is_fraud) * 100 AS DOUBLE) / COUNT(*) AS fraud_rate_percentage
FROM fact_transactions GROUP BY 1, 2
"""


def customer_segments_by_country(customers: DataFrame, accounts: DataFrame, txns: DataFrame,
                                 balance_threshold: float = 50000, txn_threshold: int = 50) -> DataFrame:
    """Customers per segment within each country (report segments, balances per transaction row)."""
    activity = customer_activity(customers, accounts, txns, "fanout", customer_columns=("country",))
    return (activity.groupBy(
        "country",
        segment_label(F.col("total_balance"), F.col("total_transactions"),
                      balance_threshold, txn_threshold).alias("customer_segment"))
        .agg(F.count(F.lit(1)).alias("count")))


def account_velocity_rolling(txns: DataFrame, days: int = 30) -> DataFrame:
    """Per account and transacting day: count and amount over the trailing `days` days.

    Rows are first reduced to one per account and day, so the window per account holds at
    most one row per calendar day however many transactions a hot account has.
    """
    daily = (txns.where(F.col("account_id").isNotNull() & F.col("transaction_date").isNotNull())
             .groupBy("account_id", date_of("transaction_date").alias("date"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")))
    w = (Window.partitionBy("account_id").orderBy(F.unix_date("date"))
         .rangeBetween(-(days - 1), 0))
    return daily.select("account_id", "date",
                        F.sum("n").over(w).alias("txn_count_30d"),
                        F.sum("amount").over(w).cast(SUM_TYPE).alias("amount_30d"))


ACCOUNT_VELOCITY_ROLLING_SQL = """
WITH daily AS (
    SELECT account_id, CAST(transaction_date AS DATE) AS date, COUNT(*) AS n, SUM(amount) AS amount
    FROM fact_transactions
    WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT account_id, date,
       CAST(SUM(n) OVER w AS BIGINT) AS txn_count_30d, SUM(amount) OVER w AS amount_30d
FROM daily
WINDOW w AS (PARTITION BY account_id ORDER BY date
             RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
"""


def daily_volume_all_dates(txns: DataFrame) -> DataFrame:
    """The full daily series: volume and count for every date with rows (NULL date kept)."""
    return daily_totals(txns)


DAILY_VOLUME_ALL_DATES_SQL = """
SELECT CAST(transaction_date AS DATE) AS date, SUM(amount) AS daily_volume, COUNT(*) AS txn_count
FROM fact_transactions GROUP BY 1
"""


def fraud_by_transaction_type(txns: DataFrame) -> DataFrame:
    """Fraud count, amount and rate for each transaction type (NULL type kept)."""
    return merchant_fraud_stats(txns, "transaction_type").select(
        "transaction_type", "total_transactions", "fraud_transactions",
        F.col("total_revenue").alias("total_amount"), "fraud_amount", "fraud_rate_percentage")


FRAUD_BY_TRANSACTION_TYPE_SQL = """
SELECT transaction_type, COUNT(*) AS total_transactions,
       CAST(COUNT(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud_transactions,
       SUM(amount) AS total_amount,
       SUM(CASE WHEN is_fraud THEN amount ELSE 0 END) AS fraud_amount,
       CAST(COUNT(*) FILTER (WHERE is_fraud) * 100 AS DOUBLE) / COUNT(*) AS fraud_rate_percentage
FROM fact_transactions GROUP BY 1
"""


def account_type_status_matrix(accounts: DataFrame) -> DataFrame:
    """Accounts and total balance per account type and status, compared as exact text."""
    return (accounts.groupBy("account_type", "status")
            .agg(F.count(F.lit(1)).alias("accounts"), F.sum("balance").alias("total_balance")))


ACCOUNT_TYPE_STATUS_MATRIX_SQL = """
SELECT account_type, status, COUNT(*) AS accounts, SUM(balance) AS total_balance
FROM dim_accounts GROUP BY 1, 2
"""


def join_cohort_activity(customers: DataFrame, accounts: DataFrame, txns: DataFrame) -> DataFrame:
    """Customer cohorts by join month: customers, accounts, transactions and volume.

    Cohort-level results are joined null-safely, since NULL join dates form a NULL cohort.
    """
    cohort_of = customers.select("customer_id", month_start_date("join_date").alias("join_month"))
    customer_counts = cohort_of.groupBy("join_month").agg(F.count(F.lit(1)).alias("customers"))
    account_cohort = (accounts.select("account_id", "customer_id")
                      .join(cohort_of, "customer_id").select("account_id", "join_month"))
    account_counts = account_cohort.groupBy("join_month").agg(F.count(F.lit(1)).alias("accounts"))
    txn_counts = (transactions_per_account(txns).join(account_cohort, "account_id")
                  .groupBy("join_month")
                  .agg(F.sum("txn_count").alias("transactions"), F.sum("txn_amount").cast(SUM_TYPE).alias("volume")))
    a = account_counts.withColumnRenamed("join_month", "a_month")
    t = txn_counts.withColumnRenamed("join_month", "t_month")
    return (customer_counts
            .join(a, customer_counts["join_month"].eqNullSafe(a["a_month"]), "left")
            .join(t, customer_counts["join_month"].eqNullSafe(t["t_month"]), "left")
            .select("join_month", "customers",
                    F.coalesce(F.col("accounts"), F.lit(0)).alias("accounts"),
                    F.coalesce(F.col("transactions"), F.lit(0)).alias("transactions"),
                    "volume"))


JOIN_COHORT_ACTIVITY_SQL = """
WITH cohort AS (
    SELECT customer_id, CAST(date_trunc('month', join_date) AS DATE) AS join_month FROM dim_customers
), acc AS (
    SELECT a.account_id, c.join_month FROM dim_accounts a JOIN cohort c ON a.customer_id = c.customer_id
), tx AS (
    SELECT acc.join_month, COUNT(*) AS transactions, SUM(t.amount) AS volume
    FROM fact_transactions t JOIN acc ON t.account_id = acc.account_id GROUP BY 1
)
SELECT c.join_month, c.customers, COALESCE(a.accounts, 0) AS accounts,
       COALESCE(tx.transactions, 0) AS transactions, tx.volume
FROM (SELECT join_month, COUNT(*) AS customers FROM cohort GROUP BY 1) c
LEFT JOIN (SELECT join_month, COUNT(*) AS accounts FROM acc GROUP BY 1) a
       ON c.join_month IS NOT DISTINCT FROM a.join_month
LEFT JOIN tx ON c.join_month IS NOT DISTINCT FROM tx.join_month
"""


def merchant_customer_reach(accounts: DataFrame, txns: DataFrame) -> DataFrame:
    """Per non-NULL merchant: rows, distinct accounts and distinct account owners.

    Rows are first reduced to distinct (merchant, account) pairs with their counts. Only those
    pairs cross the join to the account table, once, and are then counted per merchant and owner.
    """
    pairs = (txns.where(F.col("merchant_name").isNotNull())
             .groupBy("merchant_name", "account_id").agg(F.count(F.lit(1)).alias("n")))
    # An account listed with several owners counts for each, but its rows count once.
    owners = (accounts.where(F.col("account_id").isNotNull())
              .groupBy("account_id").agg(F.collect_set("customer_id").alias("owners")))
    owned = pairs.join(owners, "account_id", "left").select(
        "merchant_name", "account_id", "n", F.posexplode_outer("owners").alias("place", "customer_id"))
    first = F.coalesce(F.col("place"), F.lit(0)) == 0
    per_owner = owned.groupBy("merchant_name", "customer_id").agg(
        F.coalesce(F.sum(F.when(first, F.col("n"))), F.lit(0)).alias("n"),
        F.count(F.when(first, F.col("account_id"))).alias("accounts"))
    return per_owner.groupBy("merchant_name").agg(
        F.sum("n").alias("txn_count"), F.sum("accounts").alias("distinct_accounts"),
        F.count("customer_id").alias("distinct_customers"))


MERCHANT_CUSTOMER_REACH_SQL = """
SELECT t.merchant_name, COUNT(*) AS txn_count, COUNT(DISTINCT t.account_id) AS distinct_accounts,
       COUNT(DISTINCT a.customer_id) AS distinct_customers
FROM fact_transactions t LEFT JOIN dim_accounts a ON t.account_id = a.account_id
WHERE t.merchant_name IS NOT NULL GROUP BY 1
"""


def daily_active_accounts(txns: DataFrame) -> DataFrame:
    """Distinct transacting accounts and rows per calendar date (NULL dates ignored)."""
    per_pair = (txns.where(F.col("transaction_date").isNotNull())
                .groupBy(date_of("transaction_date").alias("date"), "account_id")
                .agg(F.count(F.lit(1)).alias("n")))
    return per_pair.groupBy("date").agg(F.count("account_id").alias("active_accounts"),
                                        F.sum("n").alias("txn_count"))


DAILY_ACTIVE_ACCOUNTS_SQL = """
SELECT CAST(transaction_date AS DATE) AS date, COUNT(DISTINCT account_id) AS active_accounts,
       COUNT(*) AS txn_count
FROM fact_transactions WHERE transaction_date IS NOT NULL GROUP BY 1
"""


def fraud_daily_trend(txns: DataFrame) -> DataFrame:
    """Daily count, fraud count, fraud amount and fraud rate (NULL dates ignored)."""
    fraud = F.col("is_fraud")
    return (txns.where(F.col("transaction_date").isNotNull())
            .groupBy(date_of("transaction_date").alias("date"))
            .agg(F.count(F.lit(1)).alias("txn_count"), F.count_if(fraud).alias("fraud_count"),
                 F.coalesce(F.sum(F.when(fraud, F.col("amount"))), F.lit(0)).cast(SUM_TYPE)
                 .alias("fraud_amount"))
            .withColumn("fraud_rate_percentage", percent_of("fraud_count", "txn_count")))


FRAUD_DAILY_TREND_SQL = """
SELECT CAST(transaction_date AS DATE) AS date, COUNT(*) AS txn_count,
       CAST(COUNT(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud_count,
       COALESCE(SUM(amount) FILTER (WHERE is_fraud), 0) AS fraud_amount,
       CAST(COUNT(*) FILTER (WHERE is_fraud) * 100 AS DOUBLE) / COUNT(*) AS fraud_rate_percentage
FROM fact_transactions WHERE transaction_date IS NOT NULL GROUP BY 1
"""
