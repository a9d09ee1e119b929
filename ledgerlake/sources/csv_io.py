"""CSV landing files on storage: writing tables for the landing zone and loading them back.

Writes quote fields only when needed, double embedded quotes, keep surrounding spaces and
keep timestamps to the microsecond, so that a written file parses back into staging text
that converts to the same typed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import iso_timestamp_text, python_bool_text
from ledgerlake.schemas import LANDING_PREFIX, STAGING
from ledgerlake.sources.landing import parse_records, csv_records

CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "lineSep": "\n",
}


def landing_text(df: DataFrame) -> DataFrame:
    """The table's columns as landing text: ISO timestamps with 'T', 'True'/'False' flags,
    plain decimal money and ISO dates."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            c = iso_timestamp_text(c)
        elif isinstance(f.dataType, T.BooleanType):
            c = python_bool_text(c)
        else:
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_landing_csv(df: DataFrame, target: str, records_per_file: int = 1_000_000) -> str:
    """Write `df` under `target` as header-first CSV files, replacing the folder's contents.

    Files hold at most `records_per_file` records so that each can later be read back as
    one bounded unit of work.
    """
    (landing_text(df).write.mode("overwrite").options(**CSV_WRITE_OPTIONS)
     .option("maxRecordsPerFile", records_per_file).csv(target))
    return target


def read_csv_as_text(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read header-first CSV files under `folder` into text columns of `schema` by position.

    Uses the same record rules as landing staging (quoted line breaks, doubled quotes,
    empty field NULL, fail on a short record).
    """
    files = (spark.read.text(folder, wholetext=True)
             .where(F.col("_metadata.file_name").endswith(".csv"))
             .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content")))
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    return parse_records(csv_records(files), text_schema)


#: How Spark's CSV source reads landing files: each is streamed, so it never has to fit in one row.
STORED_CSV_OPTIONS = {"header": "true", "sep": ",", "quote": '"', "escape": '"', "multiLine": "true", "mode": "FAILFAST",
                      "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_staging_csv(spark: SparkSession, paths: str | list[str], schema: T.StructType) -> DataFrame:
    """Bulk-read header-first CSV files of any size into text columns of `schema`, by position.

    Spark's CSV source streams each file, so a file never has to fit in one row; quoted
    fields may hold line breaks (which makes each file one split), doubled quotes stand for
    one quote, an empty field is NULL and any other text is kept exactly. A record with the
    wrong number of fields fails the read.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    return (spark.read.schema(text_schema)
            .options(**STORED_CSV_OPTIONS, enforceSchema="false")
            .csv(paths))


def without_line_end(rows: DataFrame) -> DataFrame:
    """Rows read with lines ending in LF, without the CR that CRLF files leave in the last field."""
    last = rows.columns[-1]
    return rows.withColumn(last, F.nullif(F.regexp_replace(last, r"\r\z", ""), F.lit("")))


def read_landing_csv(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Text staging rows of `table` from its landing files anywhere under `folder`, of any size.

    Fields are bound by position, whatever the header says.
    """
    prefix = {v: k for k, v in LANDING_PREFIX.items()}[table]
    return without_line_end(spark.read.schema(STAGING[table]).options(
        **STORED_CSV_OPTIONS, lineSep="\n", recursiveFileLookup="true", pathGlobFilter=f"{prefix}*.csv").csv(folder))


def read_inferred_csv(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The landing files of a staging table under `folder`, with column types that Spark infers.

    Columns are bound to the table's by position. A column without a value is text. Times are
    kept as written, without a time zone. A record with too few or too many fields fails.
    """
    prefix = {v: k for k, v in LANDING_PREFIX.items()}[table]
    reader = (spark.read.options(header="true", quote='"', escape='"', multiLine="true", mode="FAILFAST",
                                 recursiveFileLookup="true", pathGlobFilter=f"{prefix}*.csv"))
    found = reader.option("inferSchema", True).csv(folder).schema
    as_written = T.StructType([
        T.StructField(name, T.TimestampNTZType() if isinstance(f.dataType, T.TimestampType) else f.dataType)
        for name, f in zip(STAGING[table].fieldNames(), found.fields, strict=True)])
    return reader.schema(as_written).csv(folder)


CSV_LANDING_WRITE_SQL = """
SELECT transaction_id, account_id, transaction_type, CAST(amount AS VARCHAR) AS amount,
       strftime(transaction_date, '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN strftime(transaction_date, '%f') = '000000' THEN ''
                 ELSE '.' || strftime(transaction_date, '%f') END AS transaction_date,
       merchant_name, CASE WHEN is_fraud THEN 'True' ELSE 'False' END AS is_fraud
FROM fact_transactions
"""
