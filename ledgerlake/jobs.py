"""Runnable jobs: each takes a session and a warehouse folder and returns a DataFrame.

A warehouse folder holds the typed tables (dim_customers, dim_accounts, fact_transactions),
the text staging tables (stg_*) and the landing file listing (landing_files), one Parquet
dataset each. These functions bind the library's operators to those tables with the
report's default parameters; jobs that write tables place them under the session's shared
checkpoint folder and name them as the current result, which `ledgerlake.session.latest_run`
finds by job and warehouse folder.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.operators import analytics, conform, connected, fraud_model, investigations, kpis, quality, sketches, statements
from ledgerlake.plans import export, pipeline, quarantine, refresh, snapshots, storage
from ledgerlake.session import latest_run, publish_run, resumed_run, run_folder
from ledgerlake.sources import csv_io, landing, synthetic
from ledgerlake.sources.tables import read_staging, read_table, read_typed, table_files, table_version, write_table
from ledgerlake.streaming import jobs as stream_jobs


def _typed(spark: SparkSession, folder: str):
    t = read_typed(spark, folder)
    return t["dim_customers"], t["dim_accounts"], t["fact_transactions"]


def _facts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fact_transactions")


def report_date(txns: DataFrame) -> dt.date:
    """The day after the latest transaction: the date a report over this snapshot is as of.

    Reports over a loaded snapshot use the snapshot's own end rather than the wall clock,
    so reruns of the same snapshot give the same rows.
    """
    latest = txns.agg(F.max(F.to_date("transaction_date")).alias("d")).first()["d"]
    return (latest or dt.date.today()) + dt.timedelta(days=1)


# Report and dashboard KPIs.

def monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly volume and count with the previous month's volume and growth, newest first."""
    return kpis.monthly_growth(_facts(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: balance (repeated per transaction, as in the report), activity and segment."""
    return kpis.customer_segments(*_typed(spark, folder))


def customer_segments_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Customer segments with each account's balance counted once."""
    return kpis.customer_segments(*_typed(spark, folder), balance_mode="actual")


def merchant_fraud(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty merchants with the highest fraud rate among those with more than ten rows."""
    return kpis.merchant_fraud(_facts(spark, folder))


def account_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts with more than 100 transactions in the 30 days before the report date, for review."""
    customers, accounts, txns = _typed(spark, folder)
    return kpis.account_velocity(customers, accounts, txns, as_of=report_date(txns))


def fact_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction row count and whether there is anything to report."""
    return kpis.fact_row_count(_facts(spark, folder))


def total_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of all transaction amounts, for the dashboard headline."""
    return kpis.total_volume(_facts(spark, folder))


def active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose status is exactly 'Active', for the dashboard headline."""
    return kpis.active_accounts(read_table(spark, folder, "dim_accounts"))


def fraud_count(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions flagged as fraud, for the dashboard headline."""
    return kpis.fraud_count(_facts(spark, folder))


def daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Volume for the latest 30 dates with data, for the dashboard trend chart."""
    return kpis.daily_volume(_facts(spark, folder))


def segment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per segment, for the dashboard's segmentation chart."""
    return kpis.segment_distribution(*_typed(spark, folder))


def top_fraud_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's ten highest fraud rates, without money columns."""
    return kpis.top_fraud_merchants(_facts(spark, folder))


# Analyst breakdowns.

def transactions_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction with its account's type and status and its owner's name and country."""
    return analytics.transactions_enriched(*_typed(spark, folder))


def account_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, including idle ones: count, amount, first and last transaction time."""
    _, accounts, txns = _typed(spark, folder)
    return analytics.account_activity_summary(accounts, txns)


def monthly_volume_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly volume, count and fraud count per transaction type."""
    return analytics.monthly_volume_by_type(_facts(spark, folder))


def monthly_growth_by_account_type(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month growth computed separately for each account type."""
    _, accounts, txns = _typed(spark, folder)
    return analytics.monthly_growth_by_account_type(accounts, txns)


def merchant_fraud_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud counts, amounts and rates for every merchant and month."""
    return analytics.merchant_fraud_monthly(_facts(spark, folder))


def customer_segments_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per segment within each country."""
    return analytics.customer_segments_by_country(*_typed(spark, folder))


def account_velocity_rolling(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and transacting day: count and amount over the trailing 30 days."""
    return analytics.account_velocity_rolling(_facts(spark, folder))


def daily_volume_all_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The full daily series of volume and count."""
    return analytics.daily_volume_all_dates(_facts(spark, folder))


def fraud_by_transaction_type(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud count, amount and rate per transaction type."""
    return analytics.fraud_by_transaction_type(_facts(spark, folder))


def account_type_status_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts and total balance per account type and status."""
    return analytics.account_type_status_matrix(read_table(spark, folder, "dim_accounts"))


def join_cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Customer cohorts by join month: customers, accounts, transactions and volume."""
    return analytics.join_cohort_activity(*_typed(spark, folder))


def merchant_customer_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Per merchant: rows, distinct accounts and distinct account owners."""
    _, accounts, txns = _typed(spark, folder)
    return analytics.merchant_customer_reach(accounts, txns)


def daily_active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct transacting accounts and rows per date."""
    return analytics.daily_active_accounts(_facts(spark, folder))


def fraud_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily fraud count, amount and rate, for fraud monitoring."""
    return analytics.fraud_daily_trend(_facts(spark, folder))


def amount_percentiles_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median and 95th percentile of amount per transaction type."""
    return sketches.amount_percentiles_by_type(_facts(spark, folder))


def approx_amount_quantiles_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based median and 95th percentile of amount per type (rank error about 0.01%)."""
    return sketches.approx_amount_quantiles_by_type(_facts(spark, folder))


def approx_daily_active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based distinct transacting accounts per date."""
    return sketches.approx_daily_active_accounts(_facts(spark, folder))


def approx_merchant_customer_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based distinct accounts and owners per merchant."""
    _, accounts, txns = _typed(spark, folder)
    return sketches.approx_merchant_customer_reach(accounts, txns)


def rapid_fund_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Deposits whose full amount leaves the account again within a day, for money-laundering review."""
    return investigations.rapid_fund_movement(_facts(spark, folder))


def common_purchase_points(spark: SparkSession, folder: str) -> DataFrame:
    """Per merchant: accounts that shopped there before their first fraud, to find where card data leaked."""
    return investigations.common_purchase_points(_facts(spark, folder))


def connected_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers grouped by shared emails and addresses, so that duplicates can be reviewed together."""
    return connected.connected_customers(read_table(spark, folder, "dim_customers"), run_folder(spark, "connected-customers"))


def account_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly statement of every account, worked back from its present balance."""
    return statements.account_statements(read_table(spark, folder, "dim_accounts"), _facts(spark, folder))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who are new, stayed, came back or left, month by month."""
    return statements.customer_retention(read_table(spark, folder, "dim_accounts"), _facts(spark, folder))


def pseudonymised_export(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """Write a copy of the warehouse for analysts, with pseudonyms for ids; returns its transactions.

    Give the same `secret` to match ids across exports. Without one, a random secret is used and forgotten.
    """
    return export.pseudonymised_export(read_typed(spark, folder), secret or secrets.token_hex(32), run_folder(spark, "pseudonymised"))


# Conformance and data quality.

def conform_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Staged customer text as typed customer rows."""
    return conform.conform_customers(read_table(spark, folder, "stg_customers"))


def conform_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Staged account text as typed account rows."""
    return conform.conform_accounts(read_table(spark, folder, "stg_accounts"))


def conform_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Staged transaction text as typed transaction rows."""
    return conform.conform_transactions(read_table(spark, folder, "stg_transactions"))


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """NULL or repeated keys in the typed and staging tables."""
    return quality.primary_key_violations({**read_typed(spark, folder), **read_staging(spark, folder)})


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose foreign key has no parent, in the typed and staging tables."""
    return quality.foreign_key_violations({**read_typed(spark, folder), **read_staging(spark, folder)})


def check_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Staged values that are too long or do not parse as their column's type."""
    return quality.column_type_violations(read_staging(spark, folder))


def staging_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows loaded more than once."""
    return quality.duplicate_rows(read_staging(spark, folder))


def accounts_opened_before_join(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts opened before their owner became a customer."""
    customers, accounts, _ = _typed(spark, folder)
    return quality.accounts_opened_before_join(customers, accounts)


def transactions_on_inactive_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts not exactly 'Active' that carry transactions, with counts and amounts."""
    _, accounts, txns = _typed(spark, folder)
    return quality.transactions_on_inactive_accounts(accounts, txns)


# Landing files, staging loads and CSV round trips.

def landing_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV files of the landing listing, with sizes and modification times."""
    return landing.landing_manifest(read_table(spark, folder, "landing_files"))


def landing_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the landing CSV files, byte for byte, to a landing area in the shared folder."""
    return landing.publish_landing(read_table(spark, folder, "landing_files"),
                                   run_folder(spark, "landing-publish"))


def csv_stage_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stage all landing CSV files as text (replacing staging); returns staged transactions."""
    run = run_folder(spark, "staging")
    staged = refresh.stage_landing(read_table(spark, folder, "landing_files"), run)
    publish_run(spark, "staging", folder, run)
    return staged["stg_transactions"]


def csv_infer_load(spark: SparkSession, folder: str) -> DataFrame:
    """Fallback load: stage landing CSV files with inferred column types, replacing staging.

    The files are published to the landing area and read from there by Spark's CSV reader.
    """
    run = run_folder(spark, "staging-inferred")
    landing.publish_landing(read_table(spark, folder, "landing_files"), f"{run}/landing").count()
    for name in schemas.STAGING:
        write_table(csv_io.read_inferred_csv(spark, f"{run}/landing", name), run, name)
    publish_run(spark, "staging-inferred", folder, run)
    return spark.read.parquet(f"{run}/stg_transactions.parquet")


def csv_landing_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the transaction table as landing CSV and read the files back as staging text."""
    target = csv_io.write_landing_csv(_facts(spark, folder), run_folder(spark, "landing-csv"))
    publish_run(spark, "landing-csv", folder, target)
    return csv_io.read_staging_csv(spark, target, schemas.FACT_TRANSACTIONS)


# Warehouse refreshes, snapshots and table rewrites.

def _publish_loaded(spark: SparkSession, folder: str, status: DataFrame, warehouse: str) -> DataFrame:
    """Make `warehouse` the current one if its load passed every check; returns `status`."""
    if refresh.load_status(status).first()["loaded"]:
        publish_run(spark, "warehouse", folder, warehouse)
    return status


def staging_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the staging tables and, when all pass, replace the typed tables."""
    run = run_folder(spark, "warehouse")
    return _publish_loaded(spark, folder, refresh.refresh_typed_tables(spark, read_staging(spark, folder), run), run)


def staging_quarantine_load(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the typed tables with the sound staged rows and set the faulty ones aside.

    Returns the outcome of every staged row. The faulty rows are stored beside the typed tables.
    """
    run = run_folder(spark, "warehouse")
    outcomes = quarantine.load_sound_rows(spark, read_staging(spark, folder), run, f"{run}/quarantine")
    publish_run(spark, "warehouse", folder, run)
    return outcomes


def daily_landing_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the landing CSV files, validate, and replace the typed tables when all pass."""
    run = run_folder(spark, "daily-load")
    status = refresh.daily_landing_load(read_table(spark, folder, "landing_files"), f"{run}/staging", f"{run}/warehouse")
    return _publish_loaded(spark, folder, status, f"{run}/warehouse")


def _store_dashboard(spark: SparkSession, folder: str) -> str:
    # Taken before the tables are read: if they change meanwhile, the snapshot counts as outdated.
    version = table_version(spark, folder, list(schemas.TYPED))
    run = run_folder(spark, "dashboard")
    snapshots.dashboard_snapshot(*_typed(spark, folder), run)
    publish_run(spark, "dashboard", folder, run, version)
    return run


def dashboard_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Store the dashboard's figures as tables once; returns the headline row."""
    return read_table(spark, _store_dashboard(spark, folder), "headline")


def dashboard_page_load(spark: SparkSession, folder: str, max_age: float = 600) -> DataFrame:
    """The dashboard page's figures from the newest stored snapshot, stored anew first when that is outdated.

    A snapshot serves for `max_age` seconds while the tables it was made from stay as they are.
    Snapshots are found only once all their tables are written.
    """
    version = table_version(spark, folder, list(schemas.TYPED))
    run = latest_run(spark, "dashboard", folder, version, max_age)
    return snapshots.dashboard_page(spark, run or _store_dashboard(spark, folder))


def kpi_report_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Store the four report queries as tables; returns rows stored per report."""
    customers, accounts, txns = _typed(spark, folder)
    run = run_folder(spark, "kpi-report")
    stored = snapshots.kpi_report_snapshot(customers, accounts, txns, run, as_of=report_date(txns))
    publish_run(spark, "kpi-report", folder, run)
    return stored


def fact_monthly_partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the transactions partitioned by month; returns rows per partition."""
    target = storage.write_fact_by_month(_facts(spark, folder), run_folder(spark, "fact-by-month"))
    publish_run(spark, "fact-by-month", folder, target)
    return storage.partition_row_counts(spark, target)


def transactions_idempotent_append(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the transaction table to a work folder and merge newly staged transactions into it."""
    table = write_table(_facts(spark, folder), run_folder(spark, "fact-append"), "fact_transactions")
    return storage.append_new_transactions(spark, table, read_table(spark, folder, "stg_transactions"))


# Streams, each run until the available input is processed. A later run over the same folder goes on
# from there, or starts anew if a file it had read was rewritten or removed.

def _fact_source(folder: str) -> str:
    return f"{folder.rstrip('/')}/fact_transactions.parquet"


def _fact_stream_run(spark: SparkSession, folder: str, name: str) -> str:
    return resumed_run(spark, name, folder, table_files(spark, folder, ["fact_transactions"]))


def _run_totals(spark: SparkSession, folder: str, name: str, build) -> DataFrame:
    run = _fact_stream_run(spark, folder, name)
    query = stream_jobs.run_totals(build(stream_jobs.transaction_stream(spark, _fact_source(folder))),
                                   f"{run}/result", f"{run}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{run}/result")


def stream_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Daily volume and count kept current by a stream over the transaction files."""
    return _run_totals(spark, folder, "stream-daily-volume", stream_jobs.daily_volume_totals)


def stream_merchant_fraud_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-merchant transaction and fraud counts kept current by a stream."""
    return _run_totals(spark, folder, "stream-merchant-fraud", stream_jobs.merchant_fraud_totals)


def stream_transactions_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """A stream that keeps one row per transaction id."""
    run = _fact_stream_run(spark, folder, "stream-dedup")
    rows = stream_jobs.first_per_transaction(stream_jobs.transaction_stream(spark, _fact_source(folder)))
    stream_jobs.run_append(rows, f"{run}/result", f"{run}/checkpoint").awaitTermination()
    return spark.read.schema(schemas.FACT_TRANSACTIONS).parquet(f"{run}/result")


def stream_landing_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the landing CSV files to a landing folder, then ingest them as a file stream."""
    listing = read_table(spark, folder, "landing_files")
    run = resumed_run(spark, "stream-landing", folder, landing.landing_manifest(listing))
    landing.publish_landing(listing, f"{run}/landing").count()
    rows = stream_jobs.landing_record_stream(spark, f"{run}/landing")
    stream_jobs.run_append(rows, f"{run}/result", f"{run}/checkpoint").awaitTermination()
    return spark.read.schema(schemas.STG_TRANSACTIONS).parquet(f"{run}/result")


def stream_velocity_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for accounts passing 100 transactions within 30 days of event time, from a stream."""
    run = _fact_stream_run(spark, folder, "stream-velocity")
    txns = stream_jobs.transaction_stream(spark, _fact_source(folder))
    stream_jobs.run_velocity_alerts(txns, f"{run}/alerts", f"{run}/checkpoint").awaitTermination()
    return stream_jobs.read_alerts(spark, f"{run}/alerts")


# Seeded stand-in data and the fraud model.

SYNTH_SEED = 42


def _day_after_latest(df: DataFrame, column: str) -> dt.date:
    latest = df.agg(F.max(column)).first()[0]
    return (latest or dt.date.today()) + dt.timedelta(days=1)


def synth_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in accounts for the customer table, as of the day after its latest join date."""
    customers = read_table(spark, folder, "dim_customers")
    return synthetic.synth_accounts(customers, seed=SYNTH_SEED,
                                    as_of=_day_after_latest(customers, "join_date"))


def synth_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in transactions over the account table's active accounts."""
    accounts = read_table(spark, folder, "dim_accounts")
    return synthetic.synth_transactions(accounts, seed=SYNTH_SEED,
                                        as_of=_day_after_latest(accounts, "open_date"))


def fraud_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud score per transaction, from a model trained on the transactions that analysts reviewed."""
    return fraud_model.fraud_scores(read_table(spark, folder, "dim_accounts"), _facts(spark, folder),
                                    read_table(spark, folder, "reviewed_transactions"))


def elt_pipeline(spark: SparkSession, folder: str) -> DataFrame:
    """The whole daily load from the landing listing, in a fresh work folder."""
    run = run_folder(spark, "elt")
    return _publish_loaded(spark, folder, pipeline.elt_pipeline(read_table(spark, folder, "landing_files"), run), f"{run}/warehouse")


def merchant_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Merchant names differing only in case or surrounding spaces, with counts."""
    return quality.merchant_spelling_variants(_facts(spark, folder))


def account_status_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Non-canonical account statuses with the status they stand for."""
    return quality.account_status_variants(read_table(spark, folder, "dim_accounts"))
