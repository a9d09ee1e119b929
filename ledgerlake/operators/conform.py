"""Conformance: staged text rows to typed warehouse rows.

Pure projections (no shuffle). Ids and descriptive text pass through unchanged; dates,
money, timestamps and the fraud flag are parsed by the strict rules in
`ledgerlake.functions`. Values that do not parse become NULL here and are reported, row by
row, by `quality.column_type_violations`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlake.functions import fraud_flag, parse_date, parse_money, parse_timestamp


def conform_customers(stg: DataFrame) -> DataFrame:
    """stg_customers to dim_customers rows: join_date parsed, everything else unchanged."""
    return stg.select("customer_id", "first_name", "last_name", "email", "address", "city",
                      "country", parse_date("join_date").alias("join_date"))


def conform_accounts(stg: DataFrame) -> DataFrame:
    """stg_accounts to dim_accounts rows: balance as two-decimal money, open_date parsed."""
    return stg.select("account_id", "customer_id", "account_type",
                      parse_money("balance").alias("balance"),
                      parse_date("open_date").alias("open_date"), "status")


def conform_transactions(stg: DataFrame) -> DataFrame:
    """stg_transactions to fact_transactions rows: money, zone-less timestamp, strict fraud flag."""
    return stg.select("transaction_id", "account_id", "transaction_type",
                      parse_money("amount").alias("amount"),
                      parse_timestamp("transaction_date").alias("transaction_date"),
                      "merchant_name", fraud_flag("is_fraud").alias("is_fraud"))


CONFORMERS = {
    "stg_customers": conform_customers,
    "stg_accounts": conform_accounts,
    "stg_transactions": conform_transactions,
}

DATE_SQL = "CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(trim({c}) AS DATE) END"
MONEY_SQL = ("CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+([.][0-9]+)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
              "AND abs(round(TRY_CAST(trim({c}) AS DECIMAL(38,24)), 2)) < 10000000000000 "
              "THEN CAST(round(TRY_CAST(trim({c}) AS DECIMAL(38,24)), 2) AS DECIMAL(15,2)) END")
TIMESTAMP_SQL = ("CASE WHEN regexp_full_match(trim({c}), "
           "'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,6}})?)?Z?') "
           "THEN TRY_CAST(replace(regexp_replace(trim({c}), 'Z$', ''), 'T', ' ') AS TIMESTAMP) END")

CONFORM_CUSTOMERS_SQL = (
    "SELECT customer_id, first_name, last_name, email, address, city, country, "
    + DATE_SQL.format(c="join_date") + " AS join_date FROM stg_customers")
CONFORM_ACCOUNTS_SQL = (
    "SELECT account_id, customer_id, account_type, " + MONEY_SQL.format(c="balance") + " AS balance, "
    + DATE_SQL.format(c="open_date") + " AS open_date, status FROM stg_accounts")
CONFORM_TRANSACTIONS_SQL = (
    "SELECT transaction_id, account_id, transaction_type, " + MONEY_SQL.format(c="amount") + " AS amount, "
    + TIMESTAMP_SQL.format(c="transaction_date") + " AS transaction_date, merchant_name, "
    "COALESCE(lower(is_fraud) = 'true', false) AS is_fraud FROM stg_transactions")
