"""Landing-zone CSV files: listing, publishing and parsing into text staging rows.

A landing listing is a DataFrame with one row per file: `path`, `length`, `modified` and
`content` (the whole file as text). It is what a directory read with
`spark.read.text(dir, wholetext=True)` gives, or the `landing_files` table.

Parsing stays inside Spark's JVM expressions. A quote-aware pattern splits each file into
records (a line break inside double quotes does not end a record), `posexplode` numbers
them so the header can be dropped, and `from_csv` binds the fields to the staging columns
by position in FAILFAST mode, so a record with too few or too many fields fails the job.
Each file is one task-local unit of work; files are parsed in parallel with no shuffle.
"""

from __future__ import annotations

import os
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.schemas import LANDING_PREFIX, STAGING

# One CSV record: runs of unquoted text and "quoted" sections (which may hold commas,
# doubled quotes and line breaks), ended by LF, CRLF or the end of the file. A CR without an LF
# is text like any other.
RECORD_PATTERN = r'([^"\r\n]*+(?:(?:"[^"]*+"|\r(?!\n))[^"\r\n]*+)*+)(?:\r?\n|\z)'
CSV_READ_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "FAILFAST"}


def file_name(path: Column) -> Column:
    """The last segment of a slash-separated path."""
    return F.element_at(F.split(path, "/"), -1)


def csv_files(files: DataFrame) -> DataFrame:
    """Files whose path ends in '.csv' exactly (so '.CSV' and '.csv.tmp' are skipped)."""
    return files.where(F.col("path").endswith(".csv"))


def landing_manifest(files: DataFrame) -> DataFrame:
    """Path, size and modification time of each CSV file in the listing."""
    return csv_files(files).select("path", "length", "modified")


def csv_records(files: DataFrame) -> DataFrame:
    """One row per data record of each file: `path`, `record_no` (1-based) and `record`.

    The header (record 0) and the empty match at the end of each file are dropped. A file
    with an unterminated quote fails the job instead of yielding partial rows.
    """
    leftover = F.length(F.regexp_replace(F.col("content"), RECORD_PATTERN, ""))
    checked = files.select(
        "path",
        F.when(leftover == 0, F.regexp_extract_all(F.col("content"), F.lit(RECORD_PATTERN), 1))
        .otherwise(F.raise_error(F.concat(F.lit("malformed CSV file (unterminated quote): "),
                                          F.col("path")))).alias("records"))
    return (checked.select("path", F.posexplode("records").alias("record_no", "record"),
                           F.size("records").alias("n"))
            .where((F.col("record_no") > 0) & (F.col("record_no") < F.col("n") - 1))
            .drop("n"))


def parse_records(records: DataFrame, schema: T.StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bind each record's fields to `schema`'s text columns by position.

    Empty fields, quoted or not, are NULL; any other text (including 'NA' and surrounding
    spaces) is kept exactly.
    """
    ddl = ", ".join(f"`{name}` string" for name in schema.fieldNames())
    parsed = F.from_csv(F.col("record"), ddl, CSV_READ_OPTIONS)
    return records.select(*keep, parsed.alias("_r")).select(*keep, *[F.col(f"_r.{c}") for c in schema.fieldNames()])


def stage_files(files: DataFrame, table: str) -> DataFrame:
    """Text staging rows of `table` (stg_customers, stg_accounts or stg_transactions).

    Takes the CSV files whose name starts with the table's landing prefix.
    """
    prefix = {v: k for k, v in LANDING_PREFIX.items()}[table]
    mine = csv_files(files).where(file_name(F.col("path")).startswith(prefix))
    return parse_records(csv_records(mine.select("path", "content")), STAGING[table])


def stage_all(files: DataFrame) -> dict[str, DataFrame]:
    """Text staging rows of all three staging tables from one landing listing."""
    return {table: stage_files(files, table) for table in STAGING}


def read_landing_dir(spark, folder: str) -> DataFrame:
    """A landing listing read from storage: one row per file under `folder`, recursively.

    `path` is relative to `folder`, so files keep the names they were published under.
    """
    root = folder.split(":", 1)[-1].lstrip("/").rstrip("/") + "/"
    root_sql = root.replace("'", "''")
    return (spark.read.option("recursiveFileLookup", True).text(folder, wholetext=True)
            .select(F.col("_metadata.file_path").alias("uri"),
                    F.col("_metadata.file_size").alias("length"),
                    F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified"),
                    F.col("value").alias("content"))
            .select(F.expr(f"substring(uri, instr(uri, '{root_sql}') + {len(root)})").alias("path"),
                    "length", "modified", "content"))


def manifest_from_storage(spark, folder: str) -> DataFrame:
    """Path (relative to `folder`), size and modification time of every '*.csv' file under
    `folder`, recursively, from the filesystem listing alone: only the columns selected are
    produced, so file contents are never read. The suffix test is case-sensitive."""
    root = folder.split(":", 1)[-1].lstrip("/").rstrip("/") + "/"
    root_sql = root.replace("'", "''")
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True)
            .option("pathGlobFilter", "*.csv").load(folder)
            .select(F.expr(f"substring(path, instr(path, '{root_sql}') + {len(root)})").alias("path"),
                    "length", F.col("modificationTime").cast("timestamp_ntz").alias("modified")))


def _filesystem(root: str):
    from pyarrow import fs

    if root.startswith("file:") or "://" not in root:
        local = root[len("file:"):] if root.startswith("file:") else root
        return fs.LocalFileSystem(), "/" + local.lstrip("/") if local.startswith("/") else os.path.abspath(local)
    filesystem, base = fs.FileSystem.from_uri(root)
    return filesystem, base


def _qualified(spark, root: str) -> str:
    """`root` with the scheme of Spark's default filesystem if it has none, as Spark would read it."""
    if "://" in root or root.startswith("file:"):
        return root.replace("s3a://", "s3://", 1)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return path.makeQualified(fs.getUri(), fs.getWorkingDirectory()).toString().replace("s3a://", "s3://", 1)


def _copy_batches(root: str):
    def copy(batches):
        filesystem, base = _filesystem(root)
        for pdf in batches:
            out = []
            for path, content, length in zip(pdf["path"], pdf["content"], pdf["length"]):
                target = f"{base.rstrip('/')}/{path}"
                filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
                data = content.encode("utf-8")
                with filesystem.open_output_stream(target) as stream:
                    stream.write(data)
                written = filesystem.get_file_info(target).size
                if written != length:
                    raise OSError(f"copy of {path} wrote {written} bytes; the source has {length}")
                out.append((path, path, written))
            yield pd.DataFrame(out, columns=["path", "target_path", "length"])
    return copy


# Ship the copy function's code with each task rather than importing it on the workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def publish_landing(files: DataFrame, target_root: str) -> DataFrame:
    """Copy every CSV file of the listing, byte for byte, to `target_root`/<path>.

    Runs as a distributed job: each task writes its own files through Arrow's filesystem
    layer (local, HDFS or object stores), re-reads the written size and fails the job on
    any mismatch or write error. Rewriting a file is idempotent, so a retried task is safe.
    Returns one row per copied file: path, target_path (same relative path) and length.
    """
    schema = "path string, target_path string, length bigint"
    root = _qualified(files.sparkSession, target_root)
    length = F.col("length") if "length" in files.columns else F.octet_length("content")
    return csv_files(files).select("path", "content", length.alias("length")).mapInPandas(_copy_batches(root), schema)


LANDING_MANIFEST_SQL = "SELECT path, length, modified FROM landing_files WHERE path LIKE '%.csv'"

LANDING_PUBLISH_SQL = "SELECT path, path AS target_path, length FROM landing_files WHERE path LIKE '%.csv'"
