"""Passage deduplication: delete passages that an earlier document already has.

A passage is a run of `min_words` words or more, wherever it begins or ends in its lines. Documents are
winnowed: every window of `min_words` words has the least of its words by rank as its anchor, the first of
equal ones. A word's rank is a class taken from its hash, so it depends on the word alone. A repeated window
therefore has the same anchor each time. The few words from the anchor on are its fingerprint, and the
windows that one anchor serves form a block.

Positions of equal fingerprints are joined. Where the whole block is equal, all its windows are repeated at
once, which settles the inside of passages. Only where blocks differ, at the ends of passages, are single
windows compared. Repeated blocks and windows that touch make up a passage, which so extends both ways
to the very word where the likeness ends, even if several earlier documents share a passage in part.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.text import SPACES

#: A word has the rank of the first of these numbers that divides its hash. Every few words one has the
#: least rank, which makes most windows share their anchor with their neighbours.
RANKS = (16, 8, 4)
#: Documents that have something to join are marked with one bit of so many. Their number bounds a table that every task gets.
MARKS = 1 << 25
_SPACED_WORD = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once even where lambdas refer to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _hashes(text: Column) -> Column:
    return F.transform(F.array_remove(F.split(text, SPACES), ""), lambda word: F.xxhash64(word))


def _length(min_words: int) -> int:
    """The number of words in a fingerprint."""
    return max(1, min_words // 3)


def _anchors(hashes: Column, min_words: int) -> Column:
    """Anchors of all windows: the first and last window start that each serves, and its own place."""
    reach = min_words - _length(min_words) + 1  # places in a window where an anchor fits
    anchor = lambda first, last, at: F.struct(first.alias("first"), last.alias("last"), at.alias("at"))

    def cover(low: Column, high: Column, found: Column, ranks: tuple[int, ...]) -> Column:
        """Anchors of the windows that start from `low` to `high`; `found` has the words of the first of `ranks`, none is of a lesser one."""
        def build(chosen: Column) -> Column:
            after = lambda k: F.coalesce(F.get(chosen, k - 1) + 1, low)
            ranked = lambda a, b: F.filter(F.sequence(a, b + reach - 1), lambda at: F.get(hashes, at) % ranks[1] == 0)
            rest = lambda a, b: cover(a, b, ranked(a, b), ranks[1:]) if ranks[1:] else F.transform(F.sequence(a, b), lambda at: anchor(at, at, at))
            near = lambda at, k: F.array(anchor(F.greatest(after(k), at - reach + 1), F.least(at, high), at))
            return F.flatten(F.transform(F.concat(chosen, F.array(high + reach)), lambda at, k: F.when(
                at - reach < after(k), near(at, k)).otherwise(F.concat(rest(after(k), at - reach), near(at, k)))))

        return _let(found, build)

    # Most words are looked at only here, so this is one plain pass.
    first = F.array_compact(F.transform(hashes, lambda h, at: F.when(h % RANKS[0] == 0, at)))
    high = F.size(hashes) - min_words
    return cover(F.lit(0), high, F.filter(first, lambda at: at < high + reach), RANKS)


def _split(rows: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """`rows` whose doc_id may be among those of `ids`, and all other rows, which are certainly not.

    Neither part is shuffled, so only the texts of the first part need to be for a join with `ids`. Ids are told
    apart by a hash: the more there are, the more rows without a partner get into the first part.
    """
    mark = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (mark % 64).cast("int"))
    marks = F.broadcast(ids.groupBy(F.shiftright(mark, 6).alias("_place")).agg(F.bit_or(bit).alias("_bits")))
    marked = (F.shiftright(mark, 6) == F.col("_place")) & (F.getbit("_bits", (mark % 64).cast("int")) == 1)
    return rows.join(marks, marked, "left_semi"), rows.join(marks, marked, "left_anti")


def repeated_passages(docs: DataFrame, folder: str, min_words: int = 30) -> DataFrame:
    """Per document with any: doc_id and `repeated`, the passages to delete in order.

    Each has the numbers (from 0) of its `first` word and of the word `after` it. Order is by
    doc_id, then by place: the first occurrence stays. Within a document, occurrences less than half
    a window apart are one, so that a short text of one word over and over is no repeat of itself.
    """
    spark, docs = docs.sparkSession, docs.where(F.col("doc_id").isNotNull())

    # Tables are written before a join, so that each side has a shuffle of its own and Spark can split a passage that very many share.
    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def is_later(start: str) -> Column:
        return (F.col("doc_id") > F.col("earliest.doc_id")) | (F.col(start) - F.col("earliest.start") >= (min_words + 1) // 2)

    # Slices are hashed outside of lambdas, in rows of their own, where Spark compiles the work.
    hashed = docs.select("doc_id", _hashes(F.col("text")).alias("hashes"))
    found = F.when(F.size("hashes") >= min_words, _anchors(F.col("hashes"), min_words))
    found = hashed.select("doc_id", "hashes", F.inline(found)).where("first <= last")
    part = lambda start, length: F.xxhash64(F.slice("hashes", F.col(start) + 1, length))
    anchors = stored(found.select("doc_id", "first", "last", part("at", F.lit(_length(min_words))).alias("anchor"),
                                  part("first", F.col("last") - F.col("first") + min_words).alias("block")), "anchors")
    again = stored(anchors.groupBy("anchor").count().where("count > 1").select("anchor"), "again")
    shared = stored(anchors.join(again, "anchor", "left_semi"), "shared")
    blocks = stored(shared.groupBy("anchor", "block").agg(F.min(F.struct("doc_id", F.col("first").alias("start"))).alias("earliest")), "blocks")
    differing = stored(blocks.groupBy("anchor").count().where("count > 1").select("anchor"), "differing")
    judged = stored(shared.join(blocks, ["anchor", "block"]).select("doc_id", "first", "last", "anchor", is_later("first").alias("later")), "judged")

    # A block's earliest place stands for its copies when single windows are compared.
    starts = stored(judged.where("not later").join(differing, "anchor", "left_semi").groupBy(F.col("doc_id").alias("_doc_id"))
                    .agg(F.collect_set(F.struct("first", "last")).alias("starts")), "starts")
    places = F.flatten(F.transform("starts", lambda x: F.sequence(x["first"], x["last"])))
    compared, _ = _split(docs, starts.withColumnRenamed("_doc_id", "doc_id"))
    each = (compared.join(starts, F.col("doc_id") == F.col("_doc_id")).select("doc_id", _hashes(F.col("text")).alias("hashes"), places.alias("places"))
            .select("doc_id", "hashes", F.explode("places").alias("start")))
    windows = stored(each.select("doc_id", "start", part("start", F.lit(min_words)).alias("content")), "windows")
    earliest = stored(windows.groupBy("content").agg(F.min(F.struct("doc_id", "start")).alias("earliest"), F.count("*").alias("n"))
                      .where("n > 1").drop("n"), "earliest")
    single = windows.join(earliest, "content").where(is_later("start")).select("doc_id", F.col("start").alias("first"), F.col("start").alias("last"))

    def merge(s: Column) -> Column:
        firsts = F.filter(s, lambda x, i: (i == 0) | (x["first"] > F.get(s, i - 1)["last"] + min_words))
        lasts = F.filter(s, lambda x, i: (i == F.size(s) - 1) | (x["last"] + min_words < F.get(s, i + 1)["first"]))
        return F.zip_with(firsts, lasts, lambda a, b: F.struct(a["first"].alias("first"), (b["last"] + min_words).alias("after")))

    return stored(judged.where("later").select("doc_id", "first", "last").union(single).groupBy("doc_id")
                  .agg(F.collect_set(F.struct("first", "last")).alias("starts"))
                  .select("doc_id", _let(F.array_sort("starts"), merge).alias("repeated")), "repeated")


def _without(text: Column, gone: Column) -> Column:
    """`text` without the passages in `gone`; what was on different lines stays on different lines."""
    def build(words: Column) -> Column:
        def part(k: Column) -> Column:
            start = F.coalesce(F.get(gone, k - 1)["after"], F.lit(0))
            stop = F.coalesce(F.get(gone, k)["first"], F.size(words))
            kept = F.array_join(F.slice(words, start + 1, stop - start), "")
            breaks = F.get(words, F.get(gone, k - 1)["first"]).contains("\n") | F.get(words, start).contains("\n")
            return F.when((k == 0) | (start == stop), kept).otherwise(
                F.concat(F.when(breaks, "\n").otherwise(" "), F.regexp_replace(kept, f"^{SPACES}", "")))

        left = F.array_join(F.transform(F.sequence(F.lit(0), F.size(gone)), part), "")
        return F.when(F.get(gone, F.lit(0))["first"] == 0, F.regexp_replace(left, f"^{SPACES}", "")).otherwise(left)

    return _let(F.regexp_extract_all(text, F.lit(_SPACED_WORD), F.lit(0)), build)


def drop_repeated(docs: DataFrame, folder: str, min_words: int = 30) -> DataFrame:
    """`docs` without repeated passages, and with `words_removed` (long).

    Every row stays: a text that repeats an earlier one whole becomes empty. Null texts stay null,
    and rows with a null doc_id stay as they are. doc_id tells documents apart; rows that repeat
    one must be equal, and are then deduplicated as one text. Words are compared, not the spaces
    between them. Intermediate tables go to `folder`, a new shared folder. Other columns pass through.
    """
    found = repeated_passages(docs.select("doc_id", "text"), folder, min_words)
    # The row is kept as one column, so that no name of its own can clash.
    changed, others = _split(docs.select(F.struct("*").alias("row"), "doc_id"), found)
    changed = changed.withColumnRenamed("doc_id", "id").join(found, F.col("id") == F.col("doc_id"), "left").select("row", "repeated")
    joined = changed.union(others.select("row", F.lit(None).cast(found.schema["repeated"].dataType)))
    row = F.col("row")
    text = F.when(F.col("repeated").isNull(), row["text"]).otherwise(_without(row["text"], F.col("repeated")))
    removed = F.aggregate("repeated", F.lit(0).cast("long"), lambda n, x: n + x["after"] - x["first"])
    return joined.select(*[(text if c == "text" else row[c]).alias(c) for c in docs.columns],
                         F.coalesce(removed, F.lit(0)).cast("long").alias("words_removed"))
