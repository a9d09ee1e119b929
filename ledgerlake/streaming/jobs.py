"""Structured Streaming versions of the daily figures, deduplication, ingest and alerts.

Every job keeps its progress in a checkpoint folder, so a stopped job resumes where it
stopped: file sources remember which files they have taken, aggregation state lives in the
state store, and sinks commit once per micro-batch. Running totals are written with
`foreachBatch`, overwriting the result table with the complete, current totals of the
batch, so rewriting a batch after a failure is harmless; row streams (deduplicated
transactions, ingested landing rows) go to the exactly-once Parquet file sink; velocity
alerts are appended once per account and window.

Sources are ordinary streaming DataFrames: `transaction_stream` reads Parquet files of
transactions as they arrive in a folder, and `landing_file_stream` reads landing CSV files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions import date_of, instant_date, percent_of
from ledgerlake.schemas import FACT_TRANSACTIONS, STG_TRANSACTIONS
from ledgerlake.session import is_file, path_exists
from ledgerlake.sources.csv_io import STORED_CSV_OPTIONS, without_line_end
from ledgerlake.sources.landing import csv_records, parse_records

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed to the shared folder)
    instead of the JVM heap, unless the session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None):
        spark.conf.set(key, ROCKSDB)


def transaction_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Transactions as a stream of Parquet files arriving under `source`.

    `source` is a folder of Parquet files, or a single Parquet file, which is then
    watched by name in its folder.
    """
    reader = spark.readStream.schema(FACT_TRANSACTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", 256 << 30)  # so that a stop never loses the whole backlog's work
    if is_file(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def landing_file_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None,
                        name_glob: str = "transactions*.csv") -> DataFrame:
    """Landing files arriving anywhere under `folder` whose name matches `name_glob`
    (case-sensitive, so '.CSV' and '.csv.tmp' never match), one row per whole file."""
    reader = (spark.readStream.format("text").option("wholetext", True)
              .option("recursiveFileLookup", True).option("pathGlobFilter", name_glob))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder).select(F.col("_metadata.file_path").alias("path"),
                                      F.col("value").alias("content"))


def landing_record_stream(spark: SparkSession, folder: str, name_glob: str = "transactions*.csv") -> DataFrame:
    """Text staging rows of landing files arriving anywhere under `folder`, of any size."""
    return without_line_end(spark.readStream.schema(STG_TRANSACTIONS).options(
        **STORED_CSV_OPTIONS, lineSep="\n", recursiveFileLookup="true", pathGlobFilter=name_glob).csv(folder))


def staged_transaction_stream(files: DataFrame) -> DataFrame:
    """Parse streamed landing files into text staging rows (header skipped, fields by position)."""
    return parse_records(csv_records(files), STG_TRANSACTIONS)


def daily_volume_totals(txns: DataFrame) -> DataFrame:
    """Running volume and row count per calendar date; late rows update their own date."""
    return (txns.groupBy(date_of("transaction_date").alias("date"))
            .agg(F.sum("amount").alias("daily_volume"), F.count(F.lit(1)).alias("txn_count")))


def merchant_fraud_totals(txns: DataFrame) -> DataFrame:
    """Running transaction and fraud counts and fraud rate per merchant (NULL kept)."""
    return (txns.groupBy("merchant_name")
            .agg(F.count(F.lit(1)).alias("total_transactions"),
                 F.count_if(F.col("is_fraud")).alias("fraud_transactions"))
            .withColumn("fraud_rate_percentage", percent_of("fraud_transactions", "total_transactions")))


def first_per_transaction(txns: DataFrame) -> DataFrame:
    """Keep the first row seen for each transaction id, across batches and restarts.

    The state holds every id seen (copies may arrive any time later), so it grows with the
    number of distinct ids; RocksDB keeps it on executor disks. When re-sends are known to
    arrive within a bounded delay, `dropDuplicatesWithinWatermark` bounds the state instead.
    """
    return txns.dropDuplicates(["transaction_id"])


ALERT_SCHEMA = "account_id string, window_start date, window_end date, txn_count bigint"
DAILY_COUNTS_SCHEMA = "account_id string, day int, n bigint"


def trailing_counts(daily: DataFrame, days: int) -> DataFrame:
    """Per account and day with transactions: the count over that day and the `days - 1`
    days before it (a range frame over one row per account and day)."""
    w = Window.partitionBy("account_id").orderBy("day").rangeBetween(-(days - 1), 0)
    return daily.select("account_id", "day", F.sum("n").over(w).alias("txn_count"))


def _overwrite_each_batch(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)
    return write


def run_totals(totals: DataFrame, target: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Run a streaming aggregation in complete mode, storing the current totals at `target`."""
    use_rocksdb_state(totals.sparkSession)
    writer = (totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(_overwrite_each_batch(target)))
    return (writer.trigger(availableNow=True) if once else writer).start()


def run_append(rows: DataFrame, target: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Run a stream in append mode into a Parquet folder (exactly-once file sink)."""
    use_rocksdb_state(rows.sparkSession)
    writer = (rows.writeStream.outputMode("append").format("parquet")
              .option("path", target).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if once else writer).start()


def _alert_on_daily_counts(target: str, counts: str, days: int, min_txns: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        own = f"{counts}/batch_id={batch_id}"
        (batch.where(F.col("account_id").isNotNull() & F.col("transaction_date").isNotNull())
         .groupBy("account_id", F.unix_date(F.to_date("transaction_date")).alias("day")).agg(F.count(F.lit(1)).alias("n"))
         .write.mode("overwrite").parquet(own))
        touched = spark.read.schema(DAILY_COUNTS_SCHEMA).parquet(own).select("account_id").distinct()
        known = spark.read.schema(DAILY_COUNTS_SCHEMA + ", batch_id bigint").parquet(counts).where(F.col("batch_id") <= batch_id)
        daily = known.join(touched, "account_id", "left_semi").groupBy("account_id", "day").agg(F.sum("n").alias("n"))
        (trailing_counts(daily, days).where(F.col("txn_count") > F.lit(min_txns))
         .select("account_id", F.date_from_unix_date(F.col("day") - (days - 1)).alias("window_start"),
                 F.date_from_unix_date(F.col("day") + 1).alias("window_end"), "txn_count")
         .write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}"))
    return write


def run_velocity_alerts(txns: DataFrame, target: str, checkpoint: str, once: bool = True,
                        days: int = 30, min_txns: int = 100, counts: str | None = None) -> StreamingQuery:
    """Alert whenever an account, on a day it transacts, has more than `min_txns`
    transactions within the `days` days ending that day (whole calendar days of event time).

    Each micro-batch writes its own counts per account and day (to `counts`, by default next to
    `target`) and sums those of all batches for the accounts it touched. No state is kept and no
    row is too late, so files may come in any order. A repeated batch replaces what it wrote.
    `read_alerts` returns the alerts with their latest counts.
    """
    counts = counts or f"{target.rstrip('/')}-daily-counts"
    writer = txns.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_alert_on_daily_counts(target, counts, days, min_txns))
    return (writer.trigger(availableNow=True) if once else writer).start()


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    """One row per alert in `target`. Counts only grow, so the largest is the latest."""
    return (spark.read.schema(ALERT_SCHEMA).parquet(target).groupBy("account_id", "window_start", "window_end")
            .agg(F.max("txn_count").alias("txn_count")))


STREAM_MERCHANT_FRAUD_TOTALS_SQL = """
SELECT merchant_name, COUNT(*) AS total_transactions,
       CAST(COUNT(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud_transactions,
       CAST(COUNT(*) FILTER (WHERE is_fraud) * 100 AS DOUBLE) / COUNT(*) AS fraud_rate_percentage
FROM fact_transactions GROUP BY 1
"""

STREAM_TRANSACTIONS_DEDUP_SQL = """
SELECT * FROM fact_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1
"""
