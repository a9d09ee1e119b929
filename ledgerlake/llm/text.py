"""Text helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, islice

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lower-cases A to Z only, whatever the locale, and leaves every other byte alone.
ASCII_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

#: White space between words: space and the controls from tab to carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8; bytes.split() parts at exactly the characters of SPACES."""
    return text.encode().split() if text else []


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id, written as text, modulo `folds`."""
    return F.crc32(doc_id.cast("string")) % folds


def slices(texts: Sequence[str | None], chars: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts with about `chars` characters in all, a longer text by itself.

    The numpy operators hold several arrays as long as the text they work on; this bounds them.
    """
    start = held = 0
    for i, text in enumerate(texts):
        size = len(text) if text else 0
        if held and held + size > chars:
            yield start, i
            start, held = i, 0
        held += size
    if start < len(texts):
        yield start, len(texts)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of all elements of the given spans, one span after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def segment_sum(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of consecutive segments (along axis 0); empty segments give zero."""
    out = np.zeros((len(lengths), *values.shape[1:]), dtype=np.float64)
    full = lengths > 0
    if full.any():
        starts = (np.cumsum(lengths) - lengths)[full]
        out[full] = np.add.reduceat(values, starts, axis=0, dtype=np.float64)
    return out


class _Numbering(dict):
    """Numbers keys from zero in the order in which they are first looked up."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


class WordTable:
    """Token ids of words, each distinct word encoded once.

    `encode` takes a list of words and returns their ids in one array and the number of ids of
    each. The table starts anew once it holds `limit` words, which bounds a task's memory.
    """

    def __init__(self, encode: Callable[[list], tuple[np.ndarray, np.ndarray]], limit: int = 400_000):
        self._encode, self._limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self._numbers = _Numbering()
        self._ids, self._starts, self._lengths = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def each(self, words: Iterable) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all `words` in one array, and the number of ids of each word."""
        if len(self._numbers) > self._limit:
            self._clear()
        known = len(self._numbers)
        number = np.fromiter(map(self._numbers.__getitem__, words), np.int64)
        if len(self._numbers) > known:
            ids, lengths = self._encode(list(islice(self._numbers, known, None)))
            self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(lengths) - lengths])
            self._lengths = np.concatenate([self._lengths, lengths])
            self._ids = np.concatenate([self._ids, ids.astype(np.int32)])
        lengths = self._lengths[number]
        return self._ids[spans(self._starts[number], lengths)], lengths

    def ids(self, documents: list[list]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all documents, each a list of words, in one array, and the ids in each document."""
        ids, lengths = self.each(chain.from_iterable(documents))
        return ids, segment_sum(lengths, np.array([len(d) for d in documents], np.int64)).astype(np.int64)
