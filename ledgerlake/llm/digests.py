"""Exact deduplication against a persistent index of text digests.

The index is a table of digests, bucketed and sorted by digest. New documents are grouped by
digest, a sort-merge anti-join leaves the digests that the index lacks, and these are appended.
The index is joined bucket by bucket, so only the new data is shuffled however large the
index has grown. Every delivery adds a file to each bucket; a task merges those of its bucket by sorting them.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.text import SPACES


def open_index(spark: SparkSession, path: str, texts: int = 0) -> str:
    """Name of the index table stored in `path`, which is created empty if it is new.

    `texts` is how many texts a new index is made for. It gives the number of buckets, one for every
    two million texts and 32 at least, which stays with the index.
    """
    name = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (digest STRING, keep_id BIGINT) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {max(32, -(-texts // 2_000_000))} BUCKETS LOCATION '{path}'")
    return name


def _buckets(spark: SparkSession, index: str) -> int:
    described = spark.sql(f"DESCRIBE EXTENDED {index}").where("col_name = 'Num Buckets'").first()
    return int(described["data_type"])


def digest(text: F.Column) -> F.Column:
    """SHA-256 of a text in which each run of white space counts as one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " "), 256)


def deduplicate(docs: DataFrame, index: str, folder: str) -> DataFrame:
    """Each row's doc_id, `keep_id`, `group_size`, `kept` and `text_sha256`; `docs` joins the index.

    Of equal texts the row with the smallest doc_id stays, unless an earlier call has put another
    document with that text into the index `index` (from `open_index`): then that
    one stays and keep_id names it. group_size counts the equal texts in `docs`. Adding the same documents again changes
    neither the index nor the answer, so a failed call can be repeated. Null and empty texts are
    equal. Repeated rows come out once each and all count. The digests go to `folder`, a new
    shared folder. Columns other than doc_id and text are ignored.
    """
    spark, buckets = docs.sparkSession, _buckets(docs.sparkSession, index)
    docs.select("doc_id", digest(F.col("text")).alias("digest")).write.parquet(f"{folder}/digests")
    rows = spark.read.parquet(f"{folder}/digests")
    groups = rows.groupBy("digest").agg(F.min("doc_id").cast("long").alias("keep_id"), F.count("*").alias("group_size"))
    new = groups.select("digest", "keep_id").join(spark.table(index).hint("merge"), "digest", "left_anti")
    new.write.parquet(f"{folder}/new")
    (spark.read.parquet(f"{folder}/new").repartition(buckets, "digest")
     .write.mode("append").format("parquet").bucketBy(buckets, "digest").sortBy("digest").saveAsTable(index))
    # Written first, so that each side of the last join has a shuffle of its own and Spark can split a text that very many rows have.
    groups.select("digest", "group_size").join(spark.table(index).hint("merge"), "digest").write.parquet(f"{folder}/answer")
    return rows.join(spark.read.parquet(f"{folder}/answer"), "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))
