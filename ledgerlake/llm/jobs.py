"""Corpus jobs: each takes a session and a folder of tables and returns a DataFrame.

The folder holds `documents` (doc_id, text, lang, source) and, for the
classifiers, `labels` (doc_id, quality, toxic). Jobs that need intermediate tables put them under the session's shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (
    digests, infill, language, lines, mixing, neural_lm, pieces, quality_model, repetition, simhash, token_files, toxicity,
)
from ledgerlake.llm.text import fold
from ledgerlake.session import run_folder
from ledgerlake.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"

#: The mixture's tree, and the weights of its nodes that don't weigh 1.
MIX_LEVELS = ["domain", "lang", "source"]
MIX_WEIGHTS = {("web",): 2.0, ("web", "en"): 2.0, ("curated", "en"): 2.0}

#: Tokens to take, as a share of the corpus, and how often a document may come at most.
MIX_BUDGET = {"share": 0.8, "max_epochs": 2}


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out from training."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = fold(F.col("doc_id"), 4) == 2
    scored = toxicity.score(docs, toxicity.fit(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document; a third of the ids is held out from training."""
    docs = read_table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    found = language.identify(docs, language.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "n_languages")


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return repetition.assess(read_table(spark, folder, "documents"))


def tokenizer_file(name: str) -> bytes:
    """The content of a file in the folder that the environment variable TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    return pieces.round_trip(read_table(spark, folder, "documents"), tokenizer_file(PIECE_MODEL))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files and read them back: place, size and checksum of each."""
    path = run_folder(spark, "token-files")
    token_files.write(read_table(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER).decode(), path)
    return token_files.read(spark, path)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.group(read_table(spark, folder, "documents"), run_folder(spark, "near-duplicates"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the passages that an earlier one has."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return lines.drop_repeated(docs, run_folder(spark, "repeated-passages"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of all with the same text."""
    work = run_folder(spark, "exact-duplicates")
    docs = read_table(spark, folder, "documents")
    return digests.deduplicate(docs, digests.open_index(spark, f"{work}/index", docs.count()), work)


def with_domain(docs: DataFrame) -> DataFrame:
    """Add the `domain` of each source: sources with a one-digit number are crawled, others curated."""
    return docs.withColumn("domain", F.when(F.col("source").rlike(r"\D\d$"), "web").otherwise("curated"))


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a mixture of four fifths of the corpus, with their labels, tokens and copies."""
    docs = with_domain(read_table(spark, folder, "documents"))
    return mixing.choose(docs, run_folder(spark, "mixture"), MIX_LEVELS, MIX_WEIGHTS, **MIX_BUDGET)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document by word counts and by a neural model; a tenth of the ids is held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", (fold(F.col("doc_id"), 10) == 0).alias("held_out"))
    return neural_lm.score(docs, run_folder(spark, "language-model"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality of every document; a quarter of the ids is held out from training."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = quality_model.fit(docs, labels.where(~held_out), run_folder(spark, "quality-model"))
    return quality_model.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def infill_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-middle example: its form, its cuts, and digests of the example and of the text restored from it."""
    made = infill.fill_in_middle(read_table(spark, folder, "documents"))
    return made.select("doc_id", "n", "form", F.col("prefix_units").alias("prefix_chars"), F.col("middle_units").alias("middle_chars"),
                       F.sha2("output", 256).alias("output_sha256"), F.sha2(infill.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
