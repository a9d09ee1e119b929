"""Seeded stand-in tables of any size, generated as Spark jobs.

Every random draw is a hash of (seed, purpose, row identity), so the same inputs give the
same rows whatever the partitioning, and no data passes through the driver. Value spreads
follow the bank's sample data: one to three accounts per customer, four account types,
balances uniform to 100,000, 85/10/5 percent Active/Closed/Frozen, five transaction types,
amounts uniform from 1 to 5,000, half the merchants missing and 2 percent fraud.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.schemas import DIM_ACCOUNTS, DIM_CUSTOMERS, FACT_TRANSACTIONS, MONEY

# Account types, transaction types and account status shares of the bank's tables.
ACCOUNT_TYPES = ["Checking", "Savings", "Credit Card", "Investment"]
TRANSACTION_TYPES = ["Deposit", "Withdrawal", "Transfer", "Payment", "Fee"]
STATUS_SHARES = [("Active", 0.85), ("Closed", 0.10), ("Frozen", 0.05)]

# Word lists for stand-in names, cities, countries and companies (invented for this library).
GIVEN_NAMES = ["Ada", "Bo", "Cai", "Dara", "Eli", "Fen", "Gus", "Hana", "Ivo", "Jun", "Kit", "Lior",
               "Mae", "Nia", "Oren", "Pia", "Quin", "Rui", "Sol", "Tove", "Uma", "Vic", "Wren", "Yael"]
FAMILY_NAMES = ["Aldana", "Brook", "Castell", "Dorne", "Ekwall", "Fairley", "Gallo", "Holt", "Ibarra",
                "Juhl", "Kemp", "Lund", "Marsh", "Novak", "Okafor", "Pryce", "Quist", "Rowe", "Salo", "Teague"]
CITIES = ["Northbridge", "Lakeview", "Stonehaven", "Millbrook", "Eastport", "Redfield", "Westmere", "Ashford"]
COUNTRIES = ["Arland", "Belmora", "Corvia", "Dastia", "Elvaria", "Fenmark"]
STREETS = ["Main St", "Oak Ave", "River Rd", "Hill Ln", "Park Way", "Mill Ct"]
COMPANY_WORDS = ["Harbor", "Summit", "Willow", "Ember", "Granite", "Meadow", "Copper", "Juniper",
                 "Falcon", "Orchard", "Beacon", "Cedar"]
COMPANY_KINDS = ["Foods", "Motors", "Textiles", "Books", "Dental", "Outfitters", "Garage", "Logistics",
                 "Pharmacy", "Hardware"]
COMPANY_SUFFIXES = ["", " Group", " LLC", " Inc", " & Sons", " Ltd"]

_UNIT = float(1 << 53)


def draw(seed: int, purpose: str, *keys: Column) -> Column:
    """A uniform draw in [0, 1) determined by the seed, a purpose tag and the row's keys."""
    h = F.xxhash64(F.lit(seed), F.lit(purpose), *keys)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_UNIT)


def pick(options: list[str], u: Column) -> Column:
    """One of `options`, uniformly, from a draw `u`."""
    return F.element_at(F.array(*[F.lit(o) for o in options]), (F.floor(u * len(options)) + 1).cast("int"))


def uuid4_text(seed: int, purpose: str, *keys: Column) -> Column:
    """Lower-case version-4 UUID text from 128 hashed bits (version and variant bits set)."""
    hi = F.lpad(F.lower(F.hex(F.xxhash64(F.lit(seed), F.lit(purpose + ":hi"), *keys))), 16, "0")
    lo = F.lpad(F.lower(F.hex(F.xxhash64(F.lit(seed), F.lit(purpose + ":lo"), *keys))), 16, "0")
    v = F.element_at(F.split(F.lit("89ab"), ""), (F.conv(F.substring(lo, 1, 1), 16, 10).cast("int") % 4) + 1)
    return F.concat(F.substring(hi, 1, 8), F.lit("-"), F.substring(hi, 9, 4), F.lit("-4"),
                    F.substring(hi, 14, 3), F.lit("-"), v, F.substring(lo, 2, 3), F.lit("-"),
                    F.substring(lo, 5, 12))


def _as_of(as_of: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of


def synth_customers(spark: SparkSession, n: int = 1000, seed: int = 0,
                    as_of: dt.date | str = "2026-01-01") -> DataFrame:
    """`n` stand-in customers with identity fields and a join date in the five years to as_of."""
    day = _as_of(as_of)
    span = (day - day.replace(year=day.year - 5)).days
    i = F.col("id")
    first = pick(GIVEN_NAMES, draw(seed, "first", i))
    last = pick(FAMILY_NAMES, draw(seed, "last", i))
    return spark.range(n).select(
        uuid4_text(seed, "customer", i).alias("customer_id"), first.alias("first_name"),
        last.alias("last_name"),
        F.lower(F.concat(first, F.lit("."), last, (i % 1000).cast("string"), F.lit("@example.com"))).alias("email"),
        F.concat((F.floor(draw(seed, "house", i) * 9000) + 100).cast("string"), F.lit(" "),
                 pick(STREETS, draw(seed, "street", i)), F.lit(", "),
                 pick(CITIES, draw(seed, "addr-city", i))).alias("address"),
        pick(CITIES, draw(seed, "city", i)).alias("city"),
        pick(COUNTRIES, draw(seed, "country", i)).alias("country"),
        F.date_sub(F.lit(day), F.floor(draw(seed, "join", i) * (span + 1)).cast("int")).alias("join_date"),
    ).select(*DIM_CUSTOMERS.fieldNames())


def synth_accounts(customers: DataFrame, max_accounts: int = 3, seed: int = 0,
                   as_of: dt.date | str = "2026-01-01") -> DataFrame:
    """One to `max_accounts` stand-in accounts per customer (uniform), a pure projection and
    explode of the customer table: no shuffle."""
    day = _as_of(as_of)
    span = (day - day.replace(year=day.year - 5)).days
    c = F.col("customer_id")
    k = (F.floor(draw(seed, "accounts", c) * max_accounts) + 1).cast("int")
    n = F.col("n")
    u_status = draw(seed, "status", c, n)
    status = (F.when(u_status < STATUS_SHARES[0][1], F.lit(STATUS_SHARES[0][0]))
              .when(u_status < STATUS_SHARES[0][1] + STATUS_SHARES[1][1], F.lit(STATUS_SHARES[1][0]))
              .otherwise(F.lit(STATUS_SHARES[2][0])))
    cents = F.floor(draw(seed, "balance", c, n) * 10000001)
    return (customers.select("customer_id", F.explode(F.sequence(F.lit(1), k)).alias("n"))
            .select(uuid4_text(seed, "account", c, n).alias("account_id"), "customer_id",
                    pick(ACCOUNT_TYPES, draw(seed, "type", c, n)).alias("account_type"),
                    (cents.cast("decimal(20,0)") / F.lit(100)).cast(MONEY).alias("balance"),
                    F.date_sub(F.lit(day), F.floor(draw(seed, "open", c, n) * (span + 1)).cast("int"))
                    .alias("open_date"),
                    status.alias("status"))
            .select(*DIM_ACCOUNTS.fieldNames()))


def dense_index(df: DataFrame, key: str, buckets: int = 65536) -> tuple[DataFrame, DataFrame]:
    """Number the rows of `df` 0..m-1 in a layout-independent order, without a global sort.

    Rows are hashed into `buckets` buckets and ranked by `key` inside each bucket; bucket
    sizes (one row per bucket) give each bucket its starting offset. Returns the indexed rows
    (column `idx`) and the per-bucket sizes, whose sum is m.
    """
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))
    with_bucket = df.withColumn("_bucket", bucket)
    sizes = with_bucket.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_bucket", (F.sum("_size").over(
        Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"))
    ranked = with_bucket.withColumn("_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy(key)))
    indexed = (ranked.join(F.broadcast(offsets), "_bucket")
               .withColumn("idx", F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_rank") - 1)
               .drop("_bucket", "_rank", "_offset"))
    return indexed, sizes


def company_name(u1: Column, u2: Column, u3: Column) -> Column:
    return F.concat(pick(COMPANY_WORDS, u1), F.lit(" "), pick(COMPANY_KINDS, u2), pick(COMPANY_SUFFIXES, u3))


def synth_transactions(accounts: DataFrame, n: int = 10000, seed: int = 0,
                       as_of: dt.date | str = "2026-01-01") -> DataFrame:
    """`n` stand-in transactions on accounts drawn uniformly, with replacement, from the
    accounts whose status is exactly 'Active'; empty (with the schema) when none is.

    Each transaction number draws an index into a dense numbering of the eligible accounts
    and picks its account by an equi-join on that index, so no account list is collected.
    """
    spark = accounts.sparkSession
    day = _as_of(as_of)
    eligible = accounts.where(F.col("status") == F.lit("Active")).select("account_id")
    indexed, sizes = dense_index(eligible, "account_id")
    m = sizes.agg(F.sum("_size")).first()[0] or 0
    if m == 0:
        return spark.createDataFrame([], FACT_TRANSACTIONS)
    i = F.col("id")
    year_micros = 365 * 86400 * 1000000
    back = (F.floor(draw(seed, "when", i) * year_micros) + 1).cast("long")
    base = F.lit(day.isoformat()).cast("timestamp_ntz")
    draws = spark.range(n).select(
        "id", F.floor(draw(seed, "account", i) * m).cast("long").alias("idx"),
        uuid4_text(seed, "transaction", i).alias("transaction_id"),
        pick(TRANSACTION_TYPES, draw(seed, "type", i)).alias("transaction_type"),
        ((F.floor(draw(seed, "amount", i) * 499901) + 100).cast("decimal(20,0)") / F.lit(100)).cast(MONEY)
        .alias("amount"),
        F.timestamp_add("MICROSECOND", -back, base).alias("transaction_date"),
        F.when(draw(seed, "merchant", i) >= 0.5,
               company_name(draw(seed, "m1", i), draw(seed, "m2", i), draw(seed, "m3", i)))
        .alias("merchant_name"),
        (draw(seed, "fraud", i) < 0.02).alias("is_fraud"))
    return draws.join(indexed, "idx").select(*FACT_TRANSACTIONS.fieldNames())
