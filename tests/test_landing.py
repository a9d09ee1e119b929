"""Landing CSV files: parsing against a brute-force reader, round trips and failures."""

from __future__ import annotations

import csv
import io
import os

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from ledgerlake.operators.conform import conform_transactions
from ledgerlake.schemas import FACT_TRANSACTIONS, STG_TRANSACTIONS
from ledgerlake.sources import csv_io, landing
from ledgerlake.sources.tables import read_table
from tests.conftest import tables_dir
from tests.helpers import same_multiset

FAILURES = (PySparkException, Py4JJavaError)


def brute_force_records(content: str) -> list[tuple]:
    """Python's csv module as an independent reader: header skipped, empty field NULL."""
    reader = csv.reader(io.StringIO(content, newline=""))
    out = []
    for i, rec in enumerate(reader):
        if i == 0:
            continue
        out.append(tuple(v if v != "" else None for v in rec))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_staging_rows_match_python_csv_reader(spark, data_dir, scale):
    if not (data_dir / scale).is_dir():
        pytest.skip(f"no {scale} tables")
    files = read_table(spark, tables_dir(data_dir, scale), "landing_files")
    listing = files.select("path", "content").collect()
    for table, prefix in [("stg_customers", "customers"), ("stg_accounts", "accounts"),
                          ("stg_transactions", "transactions")]:
        want = [r for f in listing if f["path"].endswith(".csv")
                and f["path"].rsplit("/", 1)[-1].startswith(prefix)
                for r in brute_force_records(f["content"])]
        got = [tuple(r) for r in landing.stage_files(files, table).collect()]
        assert same_multiset(got, want), table


def test_quotes_empty_fields_and_line_breaks(spark):
    # made-up landing file for the test
    content = ('transaction_id,account_id,transaction_type,amount,transaction_date,merchant_name,is_fraud\r\n'
               't1,a1,Payment,1.00,2024-01-01T00:00:00,"a, ""b""",True\r\n'
               't2,,"",NA, 2024-01-02 ,"two\nlines",False\n'
               't3,a3,Fee,3.00,2024-01-03T00:00:00,Zed,False')
    files = spark.createDataFrame([("landing/transactions_0001.csv", content)], "path string, content string")
    got = sorted(tuple(r) for r in landing.stage_files(files, "stg_transactions").collect())
    assert got == [("t1", "a1", "Payment", "1.00", "2024-01-01T00:00:00", 'a, "b"', "True"),
                   ("t2", None, None, "NA", " 2024-01-02 ", "two\nlines", "False"),
                   ("t3", "a3", "Fee", "3.00", "2024-01-03T00:00:00", "Zed", "False")]


def test_short_record_fails_the_load(spark):
    content = "transaction_id,account_id,transaction_type,amount,transaction_date,merchant_name,is_fraud\nt1,a1\n"
    files = spark.createDataFrame([("landing/transactions_0001.csv", content)], "path string, content string")
    with pytest.raises(FAILURES):
        landing.stage_files(files, "stg_transactions").collect()


def test_unterminated_quote_fails_the_load(spark):
    content = 'transaction_id,account_id,transaction_type,amount,transaction_date,merchant_name,is_fraud\nt1,a1,"x\n'
    files = spark.createDataFrame([("landing/transactions_0001.csv", content)], "path string, content string")
    with pytest.raises(FAILURES):
        landing.stage_files(files, "stg_transactions").collect()


def test_only_exact_csv_suffix_is_listed_and_published(spark, data_dir, scratch):
    files = read_table(spark, tables_dir(data_dir, "sf0.001"), "landing_files")
    listed = {r["path"] for r in landing.landing_manifest(files).collect()}
    assert listed and all(p.endswith(".csv") for p in listed)
    published = {r["path"]: r["length"] for r in landing.publish_landing(files, scratch).collect()}
    assert set(published) == listed
    for row in files.where(files.path.isin(list(listed))).collect():
        with open(os.path.join(scratch, row["path"]), "rb") as fh:
            data = fh.read()
        assert data == row["content"].encode("utf-8")
        assert published[row["path"]] == len(data) == row["length"]
    back = {r["path"]: r["content"] for r in landing.read_landing_dir(spark, scratch).collect()}
    assert back == {r["path"]: r["content"] for r in files.where(files.path.isin(list(listed))).collect()}


def test_landing_csv_round_trip_is_lossless(spark, data_dir, scratch):
    fact = read_table(spark, tables_dir(data_dir, "odd"), "fact_transactions") \
        if (data_dir / "odd").is_dir() else read_table(spark, tables_dir(data_dir, "sf0.001"), "fact_transactions")
    target = csv_io.write_landing_csv(fact, scratch + "/csv", records_per_file=500)
    text = csv_io.read_csv_as_text(spark, target, FACT_TRANSACTIONS)
    assert text.schema == STG_TRANSACTIONS
    back = [tuple(r) for r in conform_transactions(text).collect()]
    assert same_multiset(back, [tuple(r) for r in fact.collect()])
    for r in text.where("transaction_date IS NOT NULL").limit(200).collect():
        assert "T" in r["transaction_date"] and r["is_fraud"] in ("True", "False")


def test_inferred_load_types(spark, scratch):
    # made-up landing files: a column without a value, a lone clock-change time, awkward text
    os.makedirs(f"{scratch}/in/2024")
    header = "id,account,kind,money,time,shop,flag\n"
    with open(f"{scratch}/in/2024/transactions_1.csv", "w", newline="") as f:
        f.write(header + '1,,Fee,1.5,2024-03-10T02:30:00,"a, ""b""",True\n2,,Fee,2,2024-01-02 11:00:00.5,"two\nlines",false\n')
    got = csv_io.read_inferred_csv(spark, f"{scratch}/in", "stg_transactions")
    assert got.columns == STG_TRANSACTIONS.fieldNames()
    assert [t for _, t in got.dtypes] == ["int", "string", "string", "double", "timestamp_ntz", "string", "boolean"]
    assert {(str(r[4]), r[5]) for r in got.collect()} == {("2024-03-10 02:30:00", 'a, "b"'), ("2024-01-02 11:00:00.500000", "two\nlines")}
    with open(f"{scratch}/in/2024/transactions_2.csv", "w") as f:
        f.write(header + "3,x\n")
    with pytest.raises(FAILURES):
        csv_io.read_inferred_csv(spark, f"{scratch}/in", "stg_transactions").collect()


def test_lone_carriage_return_is_text(spark):
    # made-up landing file for the test
    content = "id,account,kind,money,time,shop,flag\r\nt1,a1,Fee,1,2024-01-01,x\ry,True\r\nt2,a1,Fee,1,2024-01-01,\rz,False"
    files = spark.createDataFrame([("landing/transactions_0001.csv", content)], "path string, content string")
    assert {(r[0], r[5], r[6]) for r in landing.stage_files(files, "stg_transactions").collect()} == {("t1", "x\ry", "True"), ("t2", "\rz", "False")}


def test_bulk_reader_agrees_with_landing_parser(spark, data_dir, scratch):
    fact = read_table(spark, tables_dir(data_dir, "sf0.001"), "fact_transactions")
    target = csv_io.write_landing_csv(fact, scratch + "/csv", records_per_file=300)
    bulk = [tuple(r) for r in csv_io.read_staging_csv(spark, target, FACT_TRANSACTIONS).collect()]
    parsed = [tuple(r) for r in csv_io.read_csv_as_text(spark, target, FACT_TRANSACTIONS).collect()]
    assert same_multiset(bulk, parsed) and len(bulk) == fact.count()


def test_stored_files_are_read_without_whole_file_rows(spark, data_dir, scratch, monkeypatch):
    from ledgerlake import jobs
    from ledgerlake.plans import pipeline
    from ledgerlake.sources.tables import write_table

    folder = tables_dir(data_dir, "sf0.001")
    listing = read_table(spark, folder, "landing_files")
    write_table(listing, scratch, "landing_files")
    whole = {name: [tuple(r) for r in rows.collect()] for name, rows in landing.stage_all(listing).items()}

    def refuse(*args, **kwargs):
        raise AssertionError("a stored file was read as one row")

    for module in (landing, csv_io, jobs.stream_jobs):
        monkeypatch.setattr(module, "csv_records", refuse)
    assert jobs.csv_landing_write(spark, folder).count() == read_table(spark, folder, "fact_transactions").count()
    assert same_multiset([tuple(r) for r in jobs.stream_landing_ingest(spark, scratch).collect()], whole["stg_transactions"])
    pipeline.elt_pipeline(listing, f"{scratch}/elt").collect()
    for name, rows in whole.items():
        assert same_multiset([tuple(r) for r in read_table(spark, f"{scratch}/elt/warehouse", name).collect()], rows)


def test_manifest_from_storage_lists_published_csv_files(spark, data_dir, scratch):
    files = read_table(spark, tables_dir(data_dir, "sf0.001"), "landing_files")
    landing.publish_landing(files, scratch).collect()
    # made-up files that must not be listed: wrong case and a partial copy
    os.makedirs(os.path.join(scratch, "landing", "extra"), exist_ok=True)
    for name in ("X.CSV", "y.csv.tmp"):
        with open(os.path.join(scratch, "landing", "extra", name), "w") as fh:
            fh.write("a,b\n")
    got = {(r["path"], r["length"]) for r in landing.manifest_from_storage(spark, scratch).collect()}
    want = {(r["path"], r["length"]) for r in landing.landing_manifest(files).collect()}
    assert got == want


def test_appending_a_repeated_load_shows_up_as_repeated_keys(spark, data_dir, scratch):
    from ledgerlake.operators import quality
    from ledgerlake.plans import refresh

    files = read_table(spark, tables_dir(data_dir, "sf0.001"), "landing_files")
    once = refresh.stage_landing(files, scratch)["stg_accounts"].count()
    staged = refresh.stage_landing(files, scratch, mode="append")
    assert staged["stg_accounts"].count() == 2 * once
    repeated = quality.primary_key_violations({"stg_accounts": staged["stg_accounts"]})
    assert repeated.where("key_value IS NOT NULL").agg({"row_count": "min"}).first()[0] >= 2


def test_awkward_text_survives_the_landing_round_trip(spark, scratch):
    import datetime as dt
    from decimal import Decimal

    # made-up transactions with awkward merchant text
    names = ['Quote "Q" & Co', "Comma, Inc", "Two\nLines", "CR\r\nLF", " padded ", "NA", "Łódź Café", None]
    fact = spark.createDataFrame(
        [(f"t{i}", "a1", "Payment", Decimal("1.50"), dt.datetime(2024, 1, 2, 3, 4, 5, i), name, i % 2 == 0)
         for i, name in enumerate(names)], FACT_TRANSACTIONS)
    target = csv_io.write_landing_csv(fact, scratch + "/awkward")
    raw = "".join(open(os.path.join(target, f), encoding="utf-8").read()
                  for f in os.listdir(target) if f.endswith(".csv"))
    assert '"Quote ""Q"" & Co"' in raw and '"Comma, Inc"' in raw
    back = conform_transactions(csv_io.read_csv_as_text(spark, target, FACT_TRANSACTIONS))
    assert same_multiset([tuple(r) for r in back.collect()], [tuple(r) for r in fact.collect()])
