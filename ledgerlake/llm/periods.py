"""Periodic runs: stretches in which the same words come round again and again.

A run repeats its first `period` words at least three times. Periods are proposed by string
synchronising sets. At each scale of 1, 2, 4, ... words, a position is selected if among the hashes of the
stretches that begin within one scale after it, the smallest is the first or the last. So whether
a position is selected depends on the words around it alone, and a run's selected positions recur
one period apart with equal words after them. Such pairs propose the periods from three to six
times the scale. Highly periodic regions are left out of the choice, as they would select
every position; their small periods are found separately, by comparing each word with those few
places on. Each proposal is then extended both ways as far as the period holds.

All texts of a slice are handled in flat arrays. No word of one text has the number of a word in
another, so runs never cross texts. Stretches are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.text import slices

SLICE_CHARS = 1_500_000
REPEATS = 3
#: Periods up to this one are found by comparing words directly.
SMALL = 8

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hashes(ids: np.ndarray, longest: int) -> list[np.ndarray]:
    """At index k, a hash of the 2**k words from each position on, up to `longest` words."""
    levels = [_mix((ids.astype(np.uint64) + np.uint64(1)) * _ODD)]
    while 1 << len(levels) <= longest:
        last, half = levels[-1], 1 << (len(levels) - 1)
        levels.append(_mix(last[:-half] * _ODD + last[half:]))
    return levels


def _stretches(same: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each stretch of at least `least` true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], same.view(np.int8), [0]])))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= least
    return starts[long], ends[long]


def _covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of `n` positions lie in one of the spans."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(change)[:n] > 0


def _selected(hashes: np.ndarray, scale: int, periodic: np.ndarray) -> np.ndarray:
    """The synchronising set: positions whose own hash, or the one a scale further, is the least from one to the other.

    `periodic` marks positions where a highly periodic stretch begins; these don't take part.
    """
    last = np.uint64(2**64 - 1)
    own = np.where(periodic[:len(hashes)], last, hashes)
    least, width = own, 1
    while width < scale + 1:  # minima over windows of `scale` + 1 positions
        step = min(width, scale + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return np.flatnonzero((least != last) & ((own[:len(least)] == least) | (own[scale:] == least)))


def _proposals(selected: np.ndarray, context: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Selected positions and the distances, from 3 to 6 scales, at which their context comes again."""
    selected = selected[selected < len(context)]
    order = np.lexsort((selected, context[selected]))
    at, same = selected[order], context[selected[order]]
    found, ahead, open_ = [], 1, np.arange(len(at))
    while len(open_):
        open_ = open_[open_ + ahead < len(at)]
        distance = at[open_ + ahead] - at[open_]
        near = (same[open_] == same[open_ + ahead]) & (distance < 6 * scale)
        open_, distance = open_[near], distance[near]
        fits = distance >= 3 * scale
        found.append((at[open_[fits]], distance[fits]))
        ahead += 1
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (at[:0], at[:0])


def _extended(levels: list[np.ndarray], at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The longest stretch around each position in which every word equals the one a period on."""
    after, before = np.zeros_like(at), np.zeros_like(at)
    for k in reversed(range(len(levels))):
        hashes, size = levels[k], 1 << k
        place = at + after
        fits = place + period < len(hashes)
        fits[fits] = hashes[place[fits]] == hashes[(place + period)[fits]]
        after += fits * size
        place = at - before - size
        fits = (place >= 0) & (place + period < len(hashes))
        fits[fits] = hashes[place[fits]] == hashes[(place + period)[fits]]
        before += fits * size
    return at - before, at + after + period


def find_runs(ids: np.ndarray, min_words: int = 24, longest: int | None = None) -> np.ndarray:
    """Rows of start, end and period of all runs of at least `min_words` words in a sequence of numbers.

    A run has at least three periods, its period is its smallest, and the words beside it don't continue it.
    `longest` is the most words that a run can have, where the sequence is made up of shorter texts.
    """
    n, longest = len(ids), len(ids) if longest is None else longest
    runs = np.zeros((0, 3), np.int64)

    def add(starts: np.ndarray, ends: np.ndarray, periods: np.ndarray) -> None:
        nonlocal runs
        new = np.column_stack([starts, ends, periods])[ends - starts >= REPEATS * periods]
        runs = np.concatenate([runs, new])
        runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
        # A multiple of a period spans the same words; the smallest comes first.
        runs = runs[np.any(np.diff(runs[:, :2], axis=0, prepend=-1), axis=1)] if len(runs) else runs

    for period in range(1, min(SMALL, n // REPEATS) + 1):
        starts, ends = _stretches(ids[:-period] == ids[period:], (REPEATS - 1) * period)
        add(starts, ends + period, np.full(len(starts), period))

    levels, scale = _hashes(ids, longest), 2
    while 3 * REPEATS * scale <= longest:
        k = scale.bit_length() - 1
        small = runs[(runs[:, 2] <= scale // 3) & (runs[:, 1] - runs[:, 0] >= scale)]
        periodic = _covered(small[:, 0], small[:, 1] - scale + 1, n)
        at, period = _proposals(_selected(levels[k], scale, periodic), levels[k + 1], scale)
        if len(at):
            add(*_extended(levels, at, period), period)
        scale *= 2
    return runs[runs[:, 1] - runs[:, 0] >= min_words]


def periodic_runs(docs: DataFrame, min_words: int = 24) -> DataFrame:
    """Each row's doc_id with `runs` (start, length, period; in order) and `collapsed`, the text without repetitions.

    Words are numbered from 0. A word is dropped if a run contains it after the run's first period; those that stay
    are joined by one space. A null or empty text has no run and collapses to an empty one. Repeated
    rows come out each; columns other than doc_id and text are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in slices(texts, SLICE_CHARS):
                found, ids, base = [(t or "").encode().split() for t in texts[a:b]], [], 0
                for words in found:
                    # a word's number is the place where the text first has it, counted over all texts
                    ids.extend(map({}.setdefault, words, range(base, base + len(words))))
                    base += len(words)
                runs = find_runs(np.array(ids, np.int64), min_words, max(map(len, found)))
                gone = _covered(runs[:, 0] + runs[:, 2], runs[:, 1], base)
                stops = np.cumsum([len(words) for words in found])
                first = np.searchsorted(runs[:, 0], np.concatenate([[0], stops])).tolist()
                listed, collapsed, start = [], [], 0
                for i, (words, stop) in enumerate(zip(found, stops.tolist(), strict=True)):
                    own = runs[first[i]:first[i + 1]].tolist()
                    listed.append([{"start": s - start, "length": e - s, "period": p} for s, e, p in own])
                    if own:
                        words = [w for w, g in zip(words, gone[start:stop].tolist(), strict=True) if not g]
                    collapsed.append(b" ".join(words).decode())
                    start = stop
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[a:b].to_numpy(), "runs": listed, "collapsed": collapsed})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        run, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def summary(docs: DataFrame, min_words: int = 24) -> DataFrame:
    """Each row's doc_id with its number of runs, its most repetitive one, and digests of all runs and of the collapsed text.

    The most repetitive run has the greatest length for its period; of equal ones the first, then the one with
    the smallest period. Its `start`, `length`, `period` and `exponent_milli` are null without a run.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return periodic_runs(docs, min_words).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"), F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
