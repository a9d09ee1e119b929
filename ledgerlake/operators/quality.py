"""Data-quality checks that stand in for the warehouse's declared constraints.

Parquet tables enforce no keys or types, so each declared constraint becomes a job that
returns its violations: repeated or NULL primary keys, foreign keys without a parent,
staged text that is too long or does not parse, staged rows loaded twice, and two
business-rule checks (accounts opened before their owner joined, transactions on accounts
that are not active). All compare text exactly: case and spaces matter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import parse_date, parse_money, parse_timestamp
from ledgerlake.operators.joins import flag_membership
from ledgerlake.operators.kpis import transactions_per_account
from ledgerlake.operators.conform import DATE_SQL, MONEY_SQL, TIMESTAMP_SQL
from ledgerlake.schemas import FOREIGN_KEYS, LENGTH_LIMITS, PRIMARY_KEY, STAGING

# Staged columns that must parse to their typed form.
PARSED_COLUMNS = {
    "join_date": parse_date,
    "open_date": parse_date,
    "balance": parse_money,
    "amount": parse_money,
    "transaction_date": parse_timestamp,
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and key value that is NULL or occurs in more than one row."""
    frames = []
    for name, df in tables.items():
        key = PRIMARY_KEY[name]
        frames.append(df.groupBy(F.col(key).alias("key_value"))
                      .agg(F.count(F.lit(1)).alias("row_count"))
                      .where(F.col("key_value").isNull() | (F.col("row_count") > 1))
                      .select(F.lit(name).alias("table_name"), "key_value", "row_count"))
    return _union(frames)


def orphan_flags(child: DataFrame, fk: str, parent: DataFrame, parent_key: str,
                 hot: dict | None = None) -> DataFrame:
    """`child` with boolean `orphan`: a non-NULL `fk` that equals no `parent_key`.

    `hot` optionally gives the frequent values of `fk` (found on a cheaper source)."""
    flagged = flag_membership(child, fk, parent.select(parent_key), "_has_parent", hot=hot)
    return (flagged.withColumn("orphan", F.col(fk).isNotNull() & ~F.col("_has_parent"))
            .drop("_has_parent"))


def foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per child row whose non-NULL foreign key has no parent row.

    Checks every child table present in `tables` whose parent is present too.
    """
    frames = []
    for child_name, (fk, parent_name, parent_key) in FOREIGN_KEYS.items():
        if child_name not in tables or parent_name not in tables:
            continue
        child = tables[child_name]
        first = child.columns[0]
        flagged = orphan_flags(child.select(first, fk) if first != fk else child.select(fk),
                               fk, tables[parent_name], parent_key)
        frames.append(flagged.where("orphan").select(
            F.lit(child_name).alias("table_name"), F.col(first).alias("row_key"),
            F.col(fk).alias("foreign_key")))
    return _union(frames)


def _type_checks(df: DataFrame) -> list[tuple[str, Column]]:
    checks = []
    for c in df.columns:
        if c in LENGTH_LIMITS:
            checks.append((c, F.length(F.col(c)) > F.lit(LENGTH_LIMITS[c])))
        if c in PARSED_COLUMNS:
            checks.append((c, F.col(c).isNotNull() & PARSED_COLUMNS[c](F.col(c)).isNull()))
    return checks


def type_violation_flag(df: DataFrame) -> Column:
    """True when any column of the staged row is too long or does not parse."""
    checks = [F.coalesce(bad, F.lit(False)) for _, bad in _type_checks(df)]
    return reduce(lambda a, b: a | b, checks, F.lit(False))


def column_type_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per staged row and column that is too long or does not parse.

    A single pass per table: the checks build an array of (column, value, bad) entries,
    which is filtered and exploded; there is no shuffle.
    """
    frames = []
    for name, df in tables.items():
        entries = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                     F.coalesce(bad, F.lit(False)).alias("bad"))
            for c, bad in _type_checks(df)])
        frames.append(df.select(F.col(df.columns[0]).alias("row_key"),
                                F.explode(F.filter(entries, lambda e: e["bad"])).alias("v"))
                      .select(F.lit(name).alias("table_name"), "row_key",
                              F.col("v.column_name").alias("column_name"),
                              F.col("v.value").alias("value")))
    return _union(frames)


def duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per distinct staged row that occurs more than once (NULL equals NULL)."""
    frames = []
    for name, df in tables.items():
        frames.append(df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
                      .where(F.col("copies") > 1)
                      .select(F.lit(name).alias("table_name"),
                              F.col(df.columns[0]).alias("row_key"), "copies"))
    return _union(frames)


def accounts_opened_before_join(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts whose open_date is earlier than their owner's join_date."""
    return (accounts.select("account_id", "customer_id", "open_date")
            .join(customers.select("customer_id", "join_date"), "customer_id")
            .where(F.col("open_date") < F.col("join_date"))
            .select("account_id", "customer_id", "open_date", "join_date"))


def transactions_on_inactive_accounts(accounts: DataFrame, txns: DataFrame) -> DataFrame:
    """Accounts not marked exactly 'Active' that carry transactions, with counts and amounts."""
    inactive = accounts.where(~F.coalesce(F.col("status") == F.lit("Active"), F.lit(False)))
    return (transactions_per_account(txns)
            .join(inactive.select("account_id", "status"), "account_id")
            .select("account_id", "status", "txn_count", F.col("txn_amount").alias("total_amount")))


def violation_counts(staged: dict[str, DataFrame]) -> DataFrame:
    """Per staging table: staged rows and rows with at least one key, reference or type violation.

    Key violations: the row's key is NULL or repeated. Reference violations: a non-NULL
    foreign key with no parent in the staged parent table. Type violations: as in
    `column_type_violations`.
    """
    frames = []
    for name, df in staged.items():
        key, bad = PRIMARY_KEY[name], type_violation_flag(df)
        if name in FOREIGN_KEYS and FOREIGN_KEYS[name][1] in staged:
            fk, parent_name, parent_key = FOREIGN_KEYS[name]
            df = orphan_flags(df, fk, staged[parent_name], parent_key)
            bad = bad | F.col("orphan")
        # Counted before the shuffle, so a key repeated in most rows costs no more than others.
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.count_if(bad).alias("bad"))
        violations = F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n")).otherwise(F.col("bad"))
        frames.append(per_key.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("staged_rows"),
                                  F.coalesce(F.sum(violations), F.lit(0)).alias("violation_rows"))
                      .select(F.lit(name).alias("table_name"), "staged_rows", "violation_rows"))
    return _union(frames)


CHECK_PRIMARY_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {k} AS key_value, COUNT(*) AS row_count FROM {t} GROUP BY {k} "
    f"HAVING {k} IS NULL OR COUNT(*) > 1"
    for t, k in PRIMARY_KEY.items())

CHECK_FOREIGN_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS table_name, {first} AS row_key, {fk} AS foreign_key FROM {c} "
    f"WHERE {fk} IS NOT NULL AND {fk} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL)"
    for c, (fk, p, pk), first in [
        (c, v, PRIMARY_KEY[c]) for c, v in FOREIGN_KEYS.items()])

STAGING_DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {s.fieldNames()[0]} AS row_key, COUNT(*) AS copies FROM {t} "
    f"GROUP BY {', '.join(s.fieldNames())} HAVING COUNT(*) > 1"
    for t, s in STAGING.items())


def type_check_sql(table: str, column: str) -> str | None:
    if column in LENGTH_LIMITS:
        return f"length({column}) > {LENGTH_LIMITS[column]}"
    parse = {"join_date": DATE_SQL, "open_date": DATE_SQL, "balance": MONEY_SQL,
             "amount": MONEY_SQL, "transaction_date": TIMESTAMP_SQL}.get(column)
    if parse:
        return f"{column} IS NOT NULL AND ({parse.format(c=column)}) IS NULL"
    return None


CHECK_COLUMN_TYPES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {s.fieldNames()[0]} AS row_key, '{c}' AS column_name, {c} AS value "
    f"FROM {t} WHERE {type_check_sql(t, c)}"
    for t, s in STAGING.items() for c in s.fieldNames() if type_check_sql(t, c))

ACCOUNTS_OPENED_BEFORE_JOIN_SQL = """
SELECT a.account_id, a.customer_id, a.open_date, c.join_date
FROM dim_accounts a JOIN dim_customers c ON a.customer_id = c.customer_id
WHERE a.open_date < c.join_date
"""

TRANSACTIONS_ON_INACTIVE_ACCOUNTS_SQL = """
SELECT a.account_id, a.status, COUNT(*) AS txn_count, SUM(t.amount) AS total_amount
FROM fact_transactions t JOIN dim_accounts a ON t.account_id = a.account_id
WHERE a.status IS DISTINCT FROM 'Active'
GROUP BY a.account_id, a.status
"""


# The account statuses the warehouse expects, spelled exactly.
CANONICAL_STATUSES = ["Active", "Closed", "Frozen"]


def merchant_spelling_variants(txns: DataFrame) -> DataFrame:
    """Merchant names that differ from another spelling only in letter case or surrounding
    spaces: one row per spelling of every such merchant, with its transaction count.

    Rows are first reduced to one per exact spelling; the window then sees only the few
    spellings of each normalised name.
    """
    spellings = (txns.where(F.col("merchant_name").isNotNull()).groupBy("merchant_name")
                 .agg(F.count(F.lit(1)).alias("txn_count"))
                 .withColumn("merchant_key", F.lower(F.trim("merchant_name"))))
    per_key = Window.partitionBy("merchant_key")
    return (spellings.withColumn("spellings", F.count(F.lit(1)).over(per_key))
            .where(F.col("spellings") > 1)
            .select("merchant_key", "merchant_name", "txn_count"))


MERCHANT_SPELLING_VARIANTS_SQL = """
WITH spellings AS (
    SELECT lower(trim(merchant_name)) AS merchant_key, merchant_name, COUNT(*) AS txn_count
    FROM fact_transactions WHERE merchant_name IS NOT NULL GROUP BY merchant_name
)
SELECT merchant_key, merchant_name, txn_count FROM spellings
WHERE merchant_key IN (SELECT merchant_key FROM spellings GROUP BY 1 HAVING COUNT(*) > 1)
"""


def account_status_variants(accounts: DataFrame) -> DataFrame:
    """Non-NULL account statuses that are not exactly a canonical status, with the canonical
    status they match after trimming spaces and ignoring case (NULL when none) and the
    number of accounts carrying each."""
    norm = F.lower(F.trim("status"))
    canonical = F.lit(None).cast("string")
    for value in reversed(CANONICAL_STATUSES):
        canonical = F.when(norm == F.lit(value.lower()), F.lit(value)).otherwise(canonical)
    return (accounts.where(F.col("status").isNotNull() & ~F.col("status").isin(CANONICAL_STATUSES))
            .groupBy("status").agg(F.count(F.lit(1)).alias("accounts"))
            .select("status", canonical.alias("canonical_status"), "accounts"))


ACCOUNT_STATUS_VARIANTS_SQL = """
SELECT status,
       CASE lower(trim(status)) WHEN 'active' THEN 'Active' WHEN 'closed' THEN 'Closed'
                                WHEN 'frozen' THEN 'Frozen' END AS canonical_status,
       COUNT(*) AS accounts
FROM dim_accounts
WHERE status IS NOT NULL AND status NOT IN ('Active', 'Closed', 'Frozen')
GROUP BY status
"""
