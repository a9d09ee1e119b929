"""Near-duplicate detection with SimHash fingerprints.

A fingerprint has 64 bits, each the majority of that bit over the hashes of all shingles of a
text; texts that share most shingles differ in few bits. The bits are split into five blocks.
Three differing bits spoil at most three blocks, so linked fingerprints agree on two whole
blocks. Joining on each pair of blocks therefore finds every link, and a bit count confirms it.
Equal fingerprints count once in the join, however many documents have them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.text import ASCII_LOWER

SEED = 42


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The fingerprint of one text as a signed 64-bit integer; 0 without a word.

    Words are lower-cased from A to Z only. A text of fewer words than a shingle is one shingle.
    """
    found = text.encode().translate(ASCII_LOWER).split() if text else []
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    width = min(shingle, len(found))
    begins = np.concatenate([[0], ends[:len(found) - width] + 1]).tolist()
    pieces = [joined[a:b] for a, b in zip(begins, ends[width - 1:].tolist(), strict=True)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(SEED)), np.uint64, len(pieces))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    full = len(bits) // 255 * 255  # sums of up to 255 bits fit a byte
    total = bits[:full].reshape(-1, 255, 64).sum(1, dtype=np.uint8).sum(0, dtype=np.int64) + bits[full:].sum(0, dtype=np.uint8)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Each row's doc_id and `bits`, its fingerprint."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "bits": [fingerprint(t, shingle) for t in batch["text"]]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, bits long")


def _block_keys(distance: int, agreeing: int) -> F.Column:
    """One key for each choice of `agreeing` blocks out of `distance + agreeing`, tagged with the choice."""
    blocks = distance + agreeing
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    chosen = [sum(c) for c in combinations(masks, agreeing)]
    signed = [m - (1 << 64) if m >> 63 else m for m in chosen]
    return F.array(*[F.struct(F.lit(i).alias("choice"), F.col("bits").bitwiseAND(F.lit(m)).alias("part")) for i, m in enumerate(signed)])


def links(distinct_bits: DataFrame, distance: int = 3, agreeing: int = 2) -> DataFrame:
    """Pairs (a, b) of the given distinct fingerprints that differ in at most `distance` bits.

    More `agreeing` blocks mean longer keys: fewer chance meetings, but more keys for each
    fingerprint. A pair may come once for each choice of blocks it agrees on.
    """
    keyed = distinct_bits.select("bits", F.explode(_block_keys(distance, agreeing)).alias("key"))
    a, b = keyed.select("key", F.col("bits").alias("a")), keyed.select("key", F.col("bits").alias("b"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return a.join(b, "key").where((F.col("a") < F.col("b")) & close).select("a", "b")


def group(docs: DataFrame, folder: str, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Each row's doc_id, `fingerprint` (16 hexadecimal digits) and `component_id`.

    Rows belong together if a chain of links joins them; the component is named after its
    smallest doc_id. Null texts and texts without a word have fingerprint zero and are grouped
    like any other. Repeated rows come out once each. Intermediate tables go to `folder`, a new
    shared folder. Columns other than doc_id and text are ignored.
    """
    spark = docs.sparkSession
    fingerprints(docs, shingle).write.parquet(f"{folder}/fingerprints")
    marked = spark.read.parquet(f"{folder}/fingerprints")
    classes = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(links(classes.select("bits"), distance), f"{folder}/components")
    rooted = (classes.join(roots.withColumnRenamed("node", "bits"), "bits", "left")
              .withColumn("root", F.coalesce("root", "bits")))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(named, "root").select("bits", "component_id")
    return marked.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, folder: str, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One document of each near-duplicate group: the row whose doc_id names it.

    Rows that repeat its doc_id and text are cut to one. Rows with a null doc_id can't be named,
    so all of them stay.
    """
    first = group(docs, folder, shingle, distance).select(F.col("component_id").alias("doc_id")).distinct()
    named = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return named.union(docs.where(F.col("doc_id").isNull()))
