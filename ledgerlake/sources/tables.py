"""Reading and writing the warehouse's Parquet tables.

A warehouse folder holds one Parquet dataset per table, named `<table>.parquet`. Reads are
lazy; column pruning and filters reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.schemas import STAGING, TYPED


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


KNOWN_SCHEMAS = {**TYPED, **STAGING}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one warehouse table from `folder`.

    Tables with a declared schema are read with it, which checks the stored columns
    against the warehouse definition and skips inferring a schema from file footers.
    """
    reader = spark.read
    if name in KNOWN_SCHEMAS:
        reader = reader.schema(KNOWN_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def table_files(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """The files of the given tables: path, length, modified. Their contents are not read."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .load([table_path(folder, name) for name in names])
            .select("path", "length", F.col("modificationTime").alias("modified")))


def table_version(spark: SparkSession, folder: str, names: list[str]) -> str:
    """A text that stays the same until a file of the given tables is added, removed or rewritten."""
    listing = table_files(spark, folder, names)
    files, digest = listing.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modified").cast("decimal(38,0)"))).first()
    return f"{files}:{digest}"


def read_typed(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three typed tables: dim_customers, dim_accounts, fact_transactions."""
    return {name: read_table(spark, folder, name) for name in TYPED}


def read_staging(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three text staging tables: stg_customers, stg_accounts, stg_transactions."""
    return {name: read_table(spark, folder, name) for name in STAGING}


def write_table(df: DataFrame, folder: str, name: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> str:
    """Write `df` as table `name` under `folder`; returns the table's path."""
    path = table_path(folder, name)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
