"""Table rewrites: month-partitioned fact layout and idempotent appends of new transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import month_start_date
from ledgerlake.operators.conform import CONFORM_TRANSACTIONS_SQL, conform_transactions
from ledgerlake.operators.quality import type_violation_flag
from ledgerlake.schemas import FACT_TRANSACTIONS, STG_TRANSACTIONS

MONTHLY_SCHEMA = T.StructType(FACT_TRANSACTIONS.fields + [T.StructField("txn_month", T.DateType())])


def write_fact_by_month(txns: DataFrame, target: str) -> str:
    """Rewrite the transactions under `target`, partitioned by `txn_month` (first day of the
    month; NULL dates go to one NULL partition), replacing the folder.

    Rows are range-partitioned on (month, time, id) rather than hashed on the month, so a
    busy month is spread over many tasks, rows sharing one month and time (the NULL
    partition included) still split by id, and every file covers a narrow, sorted time
    range, which keeps Parquet min/max statistics selective for date filters.
    """
    spark = txns.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (txns.select(*FACT_TRANSACTIONS.fieldNames(), month_start_date("transaction_date").alias("txn_month"))
     .repartitionByRange(parts, "txn_month", "transaction_date", "transaction_id")
     .sortWithinPartitions("txn_month", "transaction_date")
     .write.mode("overwrite").partitionBy("txn_month").parquet(target))
    return target


def read_fact_by_month(spark: SparkSession, target: str) -> DataFrame:
    """Read a month-partitioned transaction table; filters on txn_month prune partitions."""
    return spark.read.schema(MONTHLY_SCHEMA).parquet(target)


def partition_row_counts(spark: SparkSession, target: str) -> DataFrame:
    """Rows per month partition of a month-partitioned transaction table."""
    return read_fact_by_month(spark, target).groupBy("txn_month").agg(F.count(F.lit(1)).alias("rows"))


def new_transactions(current: DataFrame, staged: DataFrame) -> DataFrame:
    """Converted staged transactions whose ids the current table does not have yet.

    A staged id is eligible when it is not NULL, every staged row with that id is identical
    (identical repeats count once) and the row passes the type checks. One aggregation per
    id compares the smallest and largest full row, which is equal exactly when all rows are.
    """
    cols = staged.columns
    per_id = (staged.where(F.col("transaction_id").isNotNull())
              .groupBy("transaction_id")
              .agg(F.min(F.struct(*cols)).alias("lo"), F.max(F.struct(*cols)).alias("hi"))
              .where(F.col("lo").eqNullSafe(F.col("hi")))
              .select(*[F.col(f"lo.{c}").alias(c) for c in cols]))
    eligible = per_id.where(~type_violation_flag(per_id))
    # The table is large and the staged batch small: look up only the staged ids in the
    # table (a semi-join whose small side the planner can broadcast by its measured size),
    # then drop those ids from the batch, so the table's ids are never shuffled.
    present = current.select("transaction_id").join(eligible.select("transaction_id"), "transaction_id",
                                                    "left_semi")
    return conform_transactions(eligible.join(present, "transaction_id", "left_anti").select(*cols))


def append_new_transactions(spark: SparkSession, table: str, staged: DataFrame) -> DataFrame:
    """Append the staged transactions that `table` lacks, then return the whole table.

    The anti-join against the table's current ids makes the job idempotent: a rerun, a
    re-sent file or a restart after a failure adds no id twice. The append commits through
    Spark's output committer, so a failed run adds no partial files.
    """
    current = spark.read.parquet(table)
    new_transactions(current, staged).write.mode("append").parquet(table)
    return spark.read.parquet(table)


FACT_MONTHLY_PARTITIONED_WRITE_SQL = """
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS txn_month, COUNT(*) AS rows
FROM fact_transactions GROUP BY 1
"""


def _no_type_violation_sql() -> str:
    from ledgerlake.operators.quality import type_check_sql

    checks = [type_check_sql("stg_transactions", c) for c in STG_TRANSACTIONS.fieldNames()]
    return " AND ".join(f"NOT COALESCE({c}, false)" for c in checks if c)


TRANSACTIONS_IDEMPOTENT_APPEND_SQL = """
WITH distinct_rows AS (
    SELECT DISTINCT * FROM stg_transactions WHERE transaction_id IS NOT NULL
), single AS (
    SELECT transaction_id FROM distinct_rows GROUP BY 1 HAVING COUNT(*) = 1
), stg_transactions AS (
    SELECT d.* FROM distinct_rows d JOIN single USING (transaction_id)
    WHERE """ + _no_type_violation_sql() + """
      AND d.transaction_id NOT IN (SELECT transaction_id FROM fact_transactions)
)
SELECT * FROM fact_transactions
UNION ALL
""" + CONFORM_TRANSACTIONS_SQL
