"""Relational databases over JDBC: query results as distributed tables, tables as sinks.

Reads split the work across tasks when given a numeric or date `partition_column` with
bounds, so a large table is read by many parallel range queries instead of one cursor.
Writes replace the target table in one job; `truncate` keeps the table's definition.
The driver for the URL's database must be on the cluster's class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.schemas import DIM_ACCOUNTS


def read_query(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None,
               partition_column: str | None = None, lower: str | int | None = None,
               upper: str | int | None = None, partitions: int = 1) -> DataFrame:
    """The result of a SQL query sent to the database, as a DataFrame.

    With `partition_column`, the query is wrapped as a derived table and read as
    `partitions` range queries over [lower, upper).
    """
    reader = spark.read.format("jdbc").option("url", url).options(**(properties or {}))
    if partition_column:
        return (reader.option("dbtable", f"({query}) q")
                .option("partitionColumn", partition_column).option("lowerBound", str(lower))
                .option("upperBound", str(upper)).option("numPartitions", partitions).load())
    return reader.option("query", query).load()


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
               schema_ddl: str | None = None) -> DataFrame:
    """A whole database table; `schema_ddl` overrides the column types Spark maps to."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**(properties or {}))
    if schema_ddl:
        reader = reader.option("customSchema", schema_ddl)
    return reader.load()


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                mode: str = "overwrite", batch_size: int = 10000, truncate: bool = False) -> None:
    """Write `df` to `table`, replacing it by default; each task inserts its rows in batches."""
    (df.write.format("jdbc").option("url", url).option("dbtable", table)
     .option("batchsize", batch_size).option("truncate", str(truncate).lower())
     .options(**(properties or {})).mode(mode).save())


ACCOUNT_COLUMN_TYPES = ("account_id VARCHAR(36), customer_id VARCHAR(36), account_type VARCHAR(50), "
                        "balance DECIMAL(15,2), open_date DATE, status VARCHAR(20)")


def sink_accounts(accounts: DataFrame, url: str, table: str = "dim_accounts",
                  properties: dict[str, str] | None = None) -> DataFrame:
    """Replace a database table with the account table and read the stored rows back.

    The declared column types keep money at two decimals and dates as dates; text is sent
    and read back unchanged.
    """
    spark = accounts.sparkSession
    (accounts.select(*DIM_ACCOUNTS.fieldNames()).write.format("jdbc").option("url", url)
     .option("dbtable", table).option("createTableColumnTypes", ACCOUNT_COLUMN_TYPES)
     .options(**(properties or {})).mode("overwrite").save())
    return read_table(spark, url, table, properties,
                      schema_ddl="balance DECIMAL(15,2)").select(*DIM_ACCOUNTS.fieldNames())
