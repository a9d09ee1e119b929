"""Quality rules: reject short texts and texts that repeat themselves.

Repetition is found with a suffix array over the words of each document. Neighbours in the array
that share a prefix bound the intervals of maximal repeated substrings; the union of the spans
of those long enough tells how much of the text is repetition, and the longest of them whether a
whole passage was pasted twice. Documents are sorted together in flat arrays: no word of one
document equals a word of another, so their suffixes never mix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlake.llm.text import segment_sum, slices

SLICE_CHARS = 1_500_000
SYMBOLS = b"#*$%&|<>"
_WHITE = b" \t\n\v\f\r"


def longest_repeats(ids: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest run from there that also starts elsewhere.

    Only runs of two elements or more count (else 0). Sorts suffixes by doubling: each round
    orders those still tied by the rank of the suffix that starts where the known part ends.
    """
    n = len(ids)
    longest = np.zeros(n, np.int64)
    order = np.argsort(ids, kind="stable")
    starts = np.flatnonzero(np.diff(ids[order], prepend=-1))
    size = np.diff(starts, append=n)
    rank = np.full(n + 1, n, np.int64)
    rank[order] = np.repeat(starts, size)
    suffixes = order.copy()
    tied = order[np.repeat(size > 1, size)]
    levels, step = [rank.astype(np.int32)], 1
    while len(tied):
        old = rank[tied]
        key = old * (n + 1) + rank[np.minimum(tied + step, n)]
        by = np.argsort(key, kind="stable")
        tied, old, key = tied[by], old[by], key[by]
        place = np.arange(len(tied))
        group = np.maximum.accumulate(np.where(np.diff(old, prepend=-1) != 0, place, 0))
        starts = np.flatnonzero(np.diff(key, prepend=-1))
        size = np.diff(starts, append=len(tied))
        suffixes[old + place - group] = tied
        rank[tied] = old + np.repeat(starts, size) - group
        tied = tied[np.repeat(size > 1, size)]
        levels.append(rank.astype(np.int32))
        step *= 2
    if len(levels) > 1:
        same = np.flatnonzero(levels[1][suffixes[1:]] == levels[1][suffixes[:-1]])
        a, b = suffixes[same], suffixes[same + 1]
        common = np.zeros(len(same), np.int64)
        for k in range(len(levels) - 1, -1, -1):
            alike = levels[k][np.minimum(a + common, n)] == levels[k][np.minimum(b + common, n)]
            common += alike.astype(np.int64) << k
        np.maximum.at(longest, a, common)
        np.maximum.at(longest, b, common)
    return longest


def measure(texts: list[str | None], min_repeat: int) -> pd.DataFrame:
    """The counts behind the rules, a row for each text."""
    rows, ids, base = [], [], 0
    for text in texts:
        raw = (text or "").encode()
        found = raw.split()
        # a word's id is the place where the document first has it, counted over all documents
        ids.extend(map({}.setdefault, found, range(base, base + len(found))))
        base += len(found)
        lines = [x for x in raw.split(b"\n") if x.strip()]
        blanks = len(raw) - len(raw.translate(None, _WHITE))
        rows.append((len(found), len(text or "") - blanks, len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines))))
    out = pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines"], dtype=np.int64)
    n_words = out["n_words"].to_numpy()
    longest = longest_repeats(np.array(ids, dtype=np.int64))
    window = np.concatenate([np.zeros(2, bool), longest >= 3])
    out["n_repeat_words"] = segment_sum(window[2:] | window[1:-1] | window[:-2], n_words).astype(np.int64)
    counted = np.flatnonzero(longest >= min_repeat)
    edge = np.bincount(counted, minlength=base + 1) - np.bincount(counted + longest[counted], minlength=base + 1)
    out["repeated_share"] = segment_sum(np.cumsum(edge)[:base] > 0, n_words) / np.maximum(n_words, 1)
    full = n_words > 0
    out["longest_repeat"] = 0
    if full.any():
        out.loc[full, "longest_repeat"] = np.maximum.reduceat(longest, (np.cumsum(n_words) - n_words)[full])
    return out


def judge(counts: pd.DataFrame, min_words: int, max_share: float, max_repeat: int) -> pd.DataFrame:
    """Add `base_failed` and `kept` to the counts."""
    failed = (counts["n_words"] < min_words) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])
    return counts.assign(base_failed=failed, kept=~failed & (counts["repeated_share"] <= max_share) & (counts["longest_repeat"] <= max_repeat))


def assess(docs: DataFrame, min_words: int = 50, min_repeat: int = 8, max_share: float = 0.4, max_repeat: int = 30) -> DataFrame:
    """Each row's doc_id with its counts, `base_failed` and `kept`.

    A row fails the base rules with fewer than `min_words` words, or if over half of them lie in
    three-word windows that the text has twice. It is kept if it passes these, repeats of
    `min_repeat` words or more cover at most `max_share` of it, and none exceeds `max_repeat`
    words. A null or empty text counts zero everywhere and fails. Repeated rows are assessed
    each; columns other than doc_id and text are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in slices(texts, SLICE_CHARS):
                out = judge(measure(texts[a:b], min_repeat), min_words, max_share, max_repeat)
                out.insert(0, "doc_id", batch["doc_id"].iloc[a:b].to_numpy())
                yield out

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, (
        f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "repeated_share double, longest_repeat long, base_failed boolean, kept boolean"))


def keep_good(docs: DataFrame, min_words: int = 50, min_repeat: int = 8, max_share: float = 0.4, max_repeat: int = 30) -> DataFrame:
    """The rows of `docs` that `assess` keeps with the same limits, unchanged and without a shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            kept = [judge(measure(texts[a:b], min_repeat), min_words, max_share, max_repeat)["kept"] for a, b in slices(texts, SLICE_CHARS)]
            if kept:
                yield batch.filter(pa.array(np.concatenate(kept)))

    return docs.mapInArrow(run, docs.schema)
