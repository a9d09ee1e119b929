"""Token-id files: ids of all documents in order of doc_id, Huffman-coded in independent blocks.

A file set is a folder of Parquet tables. `codebook` (id, bits) holds the code length of each id,
which fixes a canonical code. `blocks` has a block for each document, in order of doc_id over all
files: the number of its tokens, the coded tokens, and the checkpoints from which they can be
decoded. Any block can be read on its own.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.huffman import Codebook, code_lengths
from ledgerlake.llm.text import ASCII_LOWER, WordTable, segment_sum, slices

SLICE_CHARS = 1_000_000
#: Documents coded or decoded together.
ROWS = 500


#: ASCII marks between letters, digits and the ends of a word, where the tokenizer splits it. Apostrophes have rules of their own.
_MARKS = re.compile(rb"(?<![^a-z0-9\n])[!-&(-/:-@\[-`{-~]+(?![^a-z0-9\n])")
#: The characters by which byte-level tokenizers write the bytes that are no visible character of Latin-1.
_BYTES = {b: chr(256 + i) for i, b in enumerate([*range(33), *range(127, 161), 173])}
#: A text that shows whether a tokenizer splits words as assumed here.
_PROBE = "It's a test, of Words; SOME words:\n over-used (twice!) and  more... costs $5 & 12%. Naïve café, ворона."


def _words(text: str | None) -> list[bytes]:
    """The words of a text in lower case, but as they are if it may hold a special token, which is matched in its own case."""
    raw = text.encode() if text else b""
    return (raw if b"<|" in raw else raw.translate(ASCII_LOWER)).split()


@lru_cache(maxsize=1)
def word_table(tokenizer: str) -> WordTable:
    """Ids of words by a tokenizer (its JSON) of lower-case words, which never joins text across white space.

    The table lives as long as the Python worker, so later tasks find the words of earlier ones.
    Words are looked up without the marks around them.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer)

    merge = library.model.tokenize

    def prepared(word: bytes) -> str | None:
        """The word as the tokenizer's model takes it, None if only the library can prepare it."""
        if word.isalpha() and word.islower():  # true for ASCII bytes only
            return word.decode()
        text = word.decode()
        if text.isalpha() and max(text) < "\u0530" and text == text.lower() and is_normalized("NFC", text):
            return word.decode("latin-1").translate(_BYTES)
        return None

    def encode_each(found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ready = [prepared(w) for w in found]
        other = iter(library.encode_batch_fast([w.decode() for w, p in zip(found, ready, strict=True) if p is None], add_special_tokens=False))
        ids = [next(other).ids if p is None else [t.id for t in merge(p)] for p in ready]
        return np.array(list(chain.from_iterable(ids)), np.int32), np.array([len(x) for x in ids], np.int64)

    parts = WordTable(encode_each, limit=1_000_000)

    def encode_parts(found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # All words are split at once, with a line for each.
        lines = b"\n".join([*found, b""])
        if b"<|" in lines:  # words that may hold a special token stay whole
            lines = b"\n".join([*[w if b"<|" in w else _MARKS.sub(rb" \g<0> ", w) for w in found], b""])
        else:
            lines = _MARKS.sub(rb" \g<0> ", lines)
        marks = np.frombuffer(lines, np.uint8)
        inside = (marks != ord(" ")) & (marks != ord("\n"))
        begun = np.cumsum(inside & ~np.concatenate([[False], inside[:-1]]))
        ids, lengths = parts.each(lines.split())
        return ids, segment_sum(lengths, np.diff(begun[marks == ord("\n")], prepend=0)).astype(np.int64)

    table = WordTable(encode_parts, limit=600_000)
    if table.ids([_words(_PROBE)])[0].tolist() != library.encode(_PROBE, add_special_tokens=False).ids:
        raise ValueError("the tokenizer minds letter case, is not byte-level, or doesn't split words from white space and from the marks around them")
    return table


def tokens(batches: Iterator[pd.DataFrame], tokenizer: str, end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of documents: their doc_ids, all their ids, and the number of ids of each."""
    table = word_table(tokenizer)
    for batch in batches:
        texts = batch["text"].tolist()
        for a, b in slices(texts, SLICE_CHARS):
            ids, lengths = table.ids([_words(t) for t in texts[a:b]])
            yield batch["doc_id"].iloc[a:b].to_numpy(), np.insert(ids, np.cumsum(lengths), end_id), lengths + 1


def write(docs: DataFrame, tokenizer: str, path: str, end_id: int = 1, parts: int | None = None) -> None:
    """Encode `docs` and write them to the new folder `path`, `end_id` after each document.

    A null text counts as empty. Rows that repeat a doc_id are written each. Documents are encoded
    once, to a table of plain ids in `path`/plain. A tokenizer that splits words otherwise is refused. The codes follow from the counts of all ids;
    only these counts, one for each id of the vocabulary, pass through the driver. `parts` is the
    number of files, by default the session's number of shuffle partitions.
    """
    spark = docs.sparkSession
    word_table(tokenizer)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for doc_ids, ids, lengths in tokens(batches, tokenizer, end_id):
            width = np.dtype("<u2") if ids.max(initial=0) < 1 << 16 else np.dtype("<u4")
            raw, stops = ids.astype(width).tobytes(), np.cumsum(lengths) * width.itemsize
            yield pd.DataFrame({"doc_id": doc_ids, "width": width.itemsize,
                                "ids": [raw[a:b] for a, b in zip([0, *stops[:-1].tolist()], stops.tolist(), strict=True)]})

    (docs.select("doc_id", "text").mapInPandas(encode, f"doc_id {kind}, width int, ids binary")
     .write.option("compression", "zstd").parquet(f"{path}/plain"))
    plain = spark.read.parquet(f"{path}/plain")

    def unpack(batch: pd.DataFrame) -> np.ndarray:
        return np.concatenate([np.frombuffer(x, f"<u{w}").astype(np.int64) for x, w in zip(batch["ids"], batch["width"], strict=True)])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for a in range(0, len(batch), ROWS):
                found = np.bincount(unpack(batch[a:a + ROWS]), minlength=len(total))
                found[:len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pd.DataFrame({"id": used, "n": total[used]})

    counts = plain.select("width", "ids").mapInPandas(count, "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, np.int64)
    total[counts["id"]] = counts["n"]
    lengths = code_lengths(total)
    book = pd.DataFrame({"id": np.arange(len(lengths)), "bits": lengths.astype(np.int64)})
    spark.createDataFrame(book, "id int, bits int").coalesce(1).write.parquet(f"{path}/codebook")
    shared = spark.sparkContext.broadcast(lengths)

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = Codebook(shared.value)
        for batch in batches:
            for a in range(0, len(batch), ROWS):
                some = batch[a:a + ROWS]
                n_tokens = np.array([len(x) for x in some["ids"]], np.int64) // some["width"].to_numpy()
                data, used = codes.encode(unpack(some), n_tokens)
                yield pd.DataFrame({"doc_id": some["doc_id"].to_numpy(), "n_tokens": n_tokens, "checkpoints": used, "data": data})

    # The plain ids are put in order, not the coded ones, which would be coded twice: once to find the ranges.
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (plain.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
     .mapInPandas(code, f"doc_id {kind}, n_tokens long, checkpoints array<int>, data binary").withColumn("part", F.spark_partition_id())
     .write.parquet(f"{path}/blocks"))


def read(spark: SparkSession, path: str, keep_ids: bool = False) -> DataFrame:
    """Decode the files in `path`: doc_id, `start`, `n_tokens`, `ids_crc32`, and `ids` with `keep_ids`.

    `start` counts the ids of all documents before; `ids_crc32` is taken over the document's ids as
    little-endian unsigned 32-bit integers.
    """
    book = spark.read.parquet(f"{path}/codebook").toPandas().sort_values("id")
    shared = spark.sparkContext.broadcast(book["bits"].to_numpy())
    blocks = spark.read.parquet(f"{path}/blocks")
    kind = blocks.schema["doc_id"].dataType.simpleString()

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = Codebook(shared.value)
        for batch in batches:
            for a in range(0, len(batch), ROWS):
                some = batch[a:a + ROWS]
                n_tokens = some["n_tokens"].to_numpy()
                ids = codes.decode(some["data"].tolist(), some["checkpoints"].tolist(), n_tokens).astype("<u4")
                each = np.split(ids, np.cumsum(n_tokens)[:-1])
                out = some[["part", "doc_id", "n_tokens"]].assign(ids_crc32=[zlib.crc32(x.tobytes()) for x in each])
                yield out.assign(ids=[x.astype(np.int32) for x in each]) if keep_ids else out

    decoded = blocks.mapInPandas(decode, f"part int, doc_id {kind}, n_tokens long, ids_crc32 long" + ", ids array<int>" * keep_ids)
    # Files hold consecutive ranges of ids: tokens before a file, then those before the document in it.
    held = blocks.groupBy("part").agg(F.sum("n_tokens").alias("held"))
    before = held.select("part", (F.sum("held").over(Window.orderBy("part")) - F.col("held")).alias("before"))
    inside = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, 0))
    return (decoded.withColumn("inside", inside - F.col("n_tokens")).join(before, "part")
            .select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * keep_ids))
