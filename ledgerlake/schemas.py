"""Table schemas: typed warehouse tables, their text staging twins and column limits."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)

DIM_CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("join_date", T.DateType()),
])

DIM_ACCOUNTS = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("account_type", T.StringType()),
    T.StructField("balance", MONEY),
    T.StructField("open_date", T.DateType()),
    T.StructField("status", T.StringType()),
])

FACT_TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("transaction_date", T.TimestampNTZType()),
    T.StructField("merchant_name", T.StringType()),
    T.StructField("is_fraud", T.BooleanType()),
])

TYPED = {
    "dim_customers": DIM_CUSTOMERS,
    "dim_accounts": DIM_ACCOUNTS,
    "fact_transactions": FACT_TRANSACTIONS,
}


def text_schema(schema: T.StructType) -> T.StructType:
    """The staging twin of a typed schema: same names and order, every column text."""
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


STG_CUSTOMERS = text_schema(DIM_CUSTOMERS)
STG_ACCOUNTS = text_schema(DIM_ACCOUNTS)
STG_TRANSACTIONS = text_schema(FACT_TRANSACTIONS)

STAGING = {
    "stg_customers": STG_CUSTOMERS,
    "stg_accounts": STG_ACCOUNTS,
    "stg_transactions": STG_TRANSACTIONS,
}

# Typed table fed by each staging table, and the landing file-name prefix of each.
STAGING_TARGET = {
    "stg_customers": "dim_customers",
    "stg_accounts": "dim_accounts",
    "stg_transactions": "fact_transactions",
}
LANDING_PREFIX = {
    "customers": "stg_customers",
    "accounts": "stg_accounts",
    "transactions": "stg_transactions",
}

# Primary key of each table (the first column) and foreign keys as (child column, parent, parent key).
PRIMARY_KEY = {
    "dim_customers": "customer_id", "stg_customers": "customer_id",
    "dim_accounts": "account_id", "stg_accounts": "account_id",
    "fact_transactions": "transaction_id", "stg_transactions": "transaction_id",
}
FOREIGN_KEYS = {
    "dim_accounts": ("customer_id", "dim_customers", "customer_id"),
    "fact_transactions": ("account_id", "dim_accounts", "account_id"),
    "stg_accounts": ("customer_id", "stg_customers", "customer_id"),
    "stg_transactions": ("account_id", "stg_accounts", "account_id"),
}

# Declared text lengths of the warehouse columns, in characters (address has no limit).
LENGTH_LIMITS = {
    "customer_id": 36, "account_id": 36, "transaction_id": 36,
    "first_name": 100, "last_name": 100, "city": 100, "country": 100,
    "email": 255, "merchant_name": 255,
    "account_type": 50, "transaction_type": 50,
    "status": 20,
}
