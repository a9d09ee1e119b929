"""The corpus pipeline: from raw documents to token ids.

Each stage takes a session, the documents left by the stage before, and the folder of tables,
and returns a table. `run` writes every stage's table as Parquet and reads it back for the next
stage, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import jobs, lines, mixing, pieces, repetition, simhash
from ledgerlake.session import run_folder


def reject_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject: too short, or repeating themselves."""
    return repetition.keep_good(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages that an earlier document has; n_chars follows the text."""
    left = lines.drop_repeated(docs, run_folder(spark, "pipeline-lines"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id."""
    return simhash.keep_first(docs, run_folder(spark, "pipeline-near-duplicates"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose documents so that domains, languages and sources meet their target weights."""
    labelled = jobs.with_domain(docs.select("doc_id", "text", "lang", "source", F.struct("*").alias("row")))
    mixed = mixing.mix(labelled, run_folder(spark, "pipeline-mixture"), jobs.MIX_LEVELS, weights=jobs.MIX_WEIGHTS, **jobs.MIX_BUDGET)
    return mixed.select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with digests of the ids and of the text decoded from them."""
    return pieces.round_trip(docs, jobs.tokenizer_file(jobs.PIECE_MODEL), keep_ids=True)


STAGES = [
    ("quality rules", reject_poor),
    ("line dedup", drop_repeated_passages),
    ("near-duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`; returns the last stage's table."""
    work = run_folder(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
