"""Streams over arriving files: batches, a stop and a restart give the batch result."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import analytics
from ledgerlake.sources.tables import read_table
from ledgerlake.streaming import jobs as streams
from tests.conftest import tables_dir
from tests.helpers import rows, same_multiset


@pytest.fixture(scope="module")
def fact(spark, data_dir):
    scale = "odd" if (data_dir / "odd").is_dir() else "sf0.001"
    return read_table(spark, tables_dir(data_dir, scale), "fact_transactions")


def arrive(fact, folder, part, parts):
    """Write one slice of the table, in table order, as newly arrived files."""
    ordered = fact.withColumn("_n", F.monotonically_increasing_id())
    total = ordered.count()
    lo, hi = total * part // parts, total * (part + 1) // parts
    (ordered.orderBy("_n").limit(hi).subtract(ordered.orderBy("_n").limit(lo))
     .drop("_n").coalesce(2).write.mode("append").parquet(folder))


def run_in_two_sessions(spark, fact, scratch, start):
    source, target, checkpoint = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    arrive(fact, source, 0, 2)
    start(streams.transaction_stream(spark, source, files_per_batch=1), target, checkpoint).awaitTermination()
    arrive(fact, source, 1, 2)
    start(streams.transaction_stream(spark, source, files_per_batch=1), target, checkpoint).awaitTermination()
    return target


def test_daily_volume_stream_survives_restart(spark, fact, scratch):
    target = run_in_two_sessions(
        spark, fact, scratch, lambda s, t, c: streams.run_totals(streams.daily_volume_totals(s), t, c))
    got = rows(spark.read.parquet(target).collect())
    assert same_multiset(got, rows(analytics.daily_volume_all_dates(fact).collect()))


def test_merchant_totals_stream_survives_restart(spark, fact, scratch):
    target = run_in_two_sessions(
        spark, fact, scratch, lambda s, t, c: streams.run_totals(streams.merchant_fraud_totals(s), t, c))
    want = (fact.groupBy("merchant_name").agg(F.count(F.lit(1)), F.count_if("is_fraud"))
            .withColumn("r", F.col("count_if(is_fraud)") * 100 / F.col("count(1)")))
    assert same_multiset(rows(spark.read.parquet(target).collect()), rows(want.collect()))


def test_dedup_stream_keeps_one_row_per_id_across_restart(spark, fact, scratch):
    target = run_in_two_sessions(
        spark, fact, scratch, lambda s, t, c: streams.run_append(streams.first_per_transaction(s), t, c))
    got = spark.read.parquet(target)
    assert got.count() == got.select("transaction_id").distinct().count() == \
        fact.select("transaction_id").distinct().count()
    assert same_multiset(rows(got.collect()), rows(fact.distinct().collect()))


def test_velocity_alerts_match_brute_force_across_restart(spark, scratch):
    import datetime as dt

    # made-up stream: one busy account, one quiet account, arriving in two waves, the second
    # with late rows for earlier days (within the allowed lateness)
    base = [("x", f"b{i}", "busy", f"2024-01-{1 + i % 20:02d} 10:00:00") for i in range(60)]
    base += [("y", f"q{i}", "quiet", f"2024-01-{1 + i:02d} 09:00:00") for i in range(5)]
    df = spark.createDataFrame(base, "merchant_name string, transaction_id string, account_id string, "
                                     "t string").select(
        "transaction_id", "account_id", F.lit("Payment").alias("transaction_type"),
        F.lit(1).cast("decimal(15,2)").alias("amount"), F.col("t").cast("timestamp_ntz").alias("transaction_date"),
        "merchant_name", F.lit(False).alias("is_fraud"))
    first = df.where("transaction_id < 'b3'")
    second = df.where("transaction_id >= 'b3'")
    for wave in (first, second):
        wave.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        streams.run_velocity_alerts(streams.transaction_stream(spark, f"{scratch}/in"), f"{scratch}/alerts",
                                    f"{scratch}/ckpt", days=10, min_txns=25).awaitTermination()
    alerts = streams.read_alerts(spark, f"{scratch}/alerts")
    got = {(r["account_id"], r["window_start"], r["window_end"], r["txn_count"]) for r in alerts.collect()}
    assert alerts.count() == len(got)
    days = [r["transaction_date"].date() for r in df.collect() if r["account_id"] == "busy"]
    want = set()
    for end in set(days):
        n = sum(end - dt.timedelta(days=9) <= d <= end for d in days)
        if n > 25:
            want.add(("busy", end - dt.timedelta(days=9), end + dt.timedelta(days=1), n))
    assert got == want


def test_velocity_alerts_equal_rolling_rows_over_threshold(spark, data_dir, scratch):
    fact = read_table(spark, tables_dir(data_dir, "sf0.01"), "fact_transactions")
    streams.run_velocity_alerts(streams.transaction_stream(spark, str(data_dir / "sf0.01" / "fact_transactions.parquet")),
                                f"{scratch}/alerts", f"{scratch}/ckpt").awaitTermination()
    got = {(r[0], r[1], r[2]) for r in streams.read_alerts(spark, f"{scratch}/alerts").select("account_id", "window_end", "txn_count").collect()}
    rolling = analytics.account_velocity_rolling(fact).where("txn_count_30d > 100")
    want = {(r[0], r[1], r[2]) for r in rolling.select("account_id", F.date_add("date", 1), "txn_count_30d").collect()}
    assert got == want and got


def test_landing_ingest_across_restart_equals_batch_staging(spark, data_dir, scratch):
    from ledgerlake.sources import landing

    files = read_table(spark, tables_dir(data_dir, "sf0.01"), "landing_files")
    want = rows(landing.stage_files(files, "stg_transactions").collect())
    # two made-up deliveries of the same landing files, the second after a restart
    first = files.where(~files.path.contains("transactions") | files.path.endswith(".tmp"))
    landing.publish_landing(first, f"{scratch}/landing").collect()
    second = files.where(files.path.contains("transactions"))
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    for wave in (None, second):
        if wave is not None:
            landing.publish_landing(wave, f"{scratch}/landing").collect()
        stream = streams.staged_transaction_stream(
            streams.landing_file_stream(spark, f"{scratch}/landing", files_per_batch=1))
        streams.run_append(stream, out, ckpt).awaitTermination()
    got = rows(spark.read.parquet(out).collect())
    assert same_multiset(got, want)


def test_registered_stream_goes_on_or_starts_anew(spark, fact, scratch):
    from ledgerlake import jobs
    from ledgerlake.session import latest_run

    source = f"{scratch}/fact_transactions.parquet"

    def run():
        found = jobs.stream_daily_volume(spark, scratch).agg(F.sum("txn_count")).first()[0]
        return found, latest_run(spark, "stream-daily-volume", scratch)

    fact.limit(10).coalesce(1).write.parquet(source)
    count, folder = run()
    assert count == 10 and run() == (10, folder)
    fact.limit(5).coalesce(1).write.mode("append").parquet(source)
    assert run() == (15, folder)
    one = next(Path(source).glob("part-*.parquet"))
    table = pq.read_table(one)
    pq.write_table(table.slice(1), one)
    (one.parent / f".{one.name}.crc").unlink(missing_ok=True)
    count, anew = run()
    assert count == 14 and anew != folder
    fact.limit(7).coalesce(1).write.mode("overwrite").parquet(source)  # all files get new names
    count, last = run()
    assert count == 7 and last != anew


def test_registered_ingest_takes_each_landing_file_once(spark, data_dir, scratch):
    from ledgerlake import jobs
    from ledgerlake.sources.tables import write_table

    listing = read_table(spark, tables_dir(data_dir, "sf0.001"), "landing_files")
    write_table(listing, scratch, "landing_files")
    first = jobs.stream_landing_ingest(spark, scratch).count()
    assert first > 0 and jobs.stream_landing_ingest(spark, scratch).count() == first
