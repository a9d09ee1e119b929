"""Fill-in-middle examples: texts cut in three, with the middle moved to the end.

Cuts fall between units (characters, words or lines), which are counted on the UTF-8 bytes without
decoding them. Each byte has a class that says whether a character, a word or a line begins there. A
wavelet matrix over these classes answers how often a class occurs before any byte; the ranks of
all classes that begin a unit add up to the number of units, and bisection on that number
finds the byte where a cut falls. All texts of a slice share one matrix and are cut together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.text import slices

SLICE_CHARS = 2_000_000
MARKS = ("<P>", "<S>", "<M>")

#: Byte classes: 0 goes on with a character; the others begin one, 2 and 4 also a word, 3 and 4 also a line.
UNITS = {"character": (1, 2, 3, 4), "word": (2, 4), "line": (3, 4)}
CLASS_BITS = 3


class WaveletMatrix:
    """Rank queries over a sequence of small numbers of `bits` bits."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (values >> bit & 1).astype(bool)
            before = np.concatenate([[0], np.cumsum(ones, dtype=np.int32)])
            self.levels.append((bit, before, len(values) - int(before[-1])))
            values = np.concatenate([values[~ones], values[ones]])

    def rank(self, value: int, ends: np.ndarray) -> np.ndarray:
        """How often `value` occurs before each of the positions `ends`."""
        start = np.zeros_like(ends)
        for bit, before, zeros in self.levels:
            if value >> bit & 1:
                start, ends = zeros + before[start], zeros + before[ends]
            else:
                start, ends = start - before[start], ends - before[ends]
        return ends - start


def byte_classes(raw: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The class of each byte of UTF-8 texts that begin at `begins`."""
    def after(found: np.ndarray) -> np.ndarray:
        out = np.concatenate([[True], found])
        out[begins] = True
        return out[:-1]

    begin, white = (raw & 0xC0) != 0x80, (raw == 32) | ((raw >= 9) & (raw <= 13))
    return (begin * (1 + (~white & after(white)) + 2 * after(raw == 10))).astype(np.uint8)


def locate(matrix: WaveletMatrix, unit: str, starts: np.ndarray, ends: np.ndarray, skip: np.ndarray) -> np.ndarray:
    """The byte of each text where the unit begins that has `skip` units before it; the text's end if there is none."""
    count = lambda at: sum(matrix.rank(c, at) for c in UNITS[unit])
    low, high, before = starts.copy(), ends.copy(), count(starts)
    while (open_ := low < high).any():
        middle = (low + high) // 2
        reached = count(np.minimum(middle + 1, ends)) - before > skip
        high = np.where(open_ & reached, middle, high)
        low = np.where(open_ & ~reached, middle + 1, low)
    return low


def rearrange(texts: list[str | None], draws: np.ndarray, unit: str, rate: int, suffix_first: int) -> pd.DataFrame:
    """Cut and rearrange texts by their `draws`, four unsigned numbers for each."""
    parts = [t.encode() if t else b"" for t in texts]
    sizes = np.array([len(p) for p in parts], np.int64)
    ends, flat = np.cumsum(sizes), b"".join(parts)
    starts = ends - sizes
    matrix = WaveletMatrix(byte_classes(np.frombuffer(flat, np.uint8), starts), CLASS_BITS)
    n = sum(matrix.rank(c, ends) - matrix.rank(c, starts) for c in UNITS[unit])
    first, second = np.sort(draws[:, :2] % (n[:, None] + 1), axis=1).T
    cuts = [locate(matrix, unit, starts, ends, k).tolist() for k in (first, second)]
    plain = [not t or any(m in t for m in MARKS) for t in texts] | (draws[:, 2] % 100 >= rate)
    form = np.where(plain, "plain", np.where(draws[:, 3] % 100 < suffix_first, "spm", "psm"))
    output = []
    for kind, text, a, b, c, d in zip(form, texts, starts.tolist(), *cuts, ends.tolist(), strict=True):
        if kind == "plain":
            output.append(text or "")
        else:
            prefix, middle, suffix = (flat[x:y].decode() for x, y in ((a, b), (b, c), (c, d)))
            output.append(f"<P>{prefix}<S>{suffix}<M>{middle}" if kind == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}")
    cut = lambda values: pd.Series(values, dtype="Int64").mask(plain)
    return pd.DataFrame({"n": n, "form": form, "prefix_units": cut(first), "middle_units": cut(second - first), "output": output})


def fill_in_middle(docs: DataFrame, unit: str = "character", rate: int = 90, suffix_first: int = 20, seed: int = 1) -> DataFrame:
    """Each row's doc_id with `n`, its units, `form`, `prefix_units`, `middle_units` and `output`.

    Of 100 texts about `rate` are rearranged, `suffix_first` of 100 of these as 'spm' (suffix, prefix, middle) and
    the others as 'psm'. The rest, empty and null texts, and texts that hold one of the marks
    stay 'plain', with no units of prefix and middle. White space before the first word or line counts
    to the prefix. The seed and doc_id alone draw form and cuts. Repeated rows come out each; columns
    other than doc_id and text are ignored. Memory grows with the longest text, some 40 bytes for each of its own.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, seeds = batch["text"].tolist(), batch["seed"].tolist()
            for a, b in slices(texts, SLICE_CHARS):
                draws = np.array([np.frombuffer(hashlib.sha256(s.encode()).digest(), ">u4", 4) for s in seeds[a:b]]).astype(np.int64)
                out = rearrange(texts[a:b], draws, unit, rate, suffix_first)
                out.insert(0, "doc_id", batch["doc_id"].iloc[a:b].to_numpy())
                yield out

    kind = docs.schema["doc_id"].dataType.simpleString()
    seeded = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    return docs.select("doc_id", "text", seeded.alias("seed")).mapInPandas(
        run, f"doc_id {kind}, n long, form string, prefix_units long, middle_units long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that `output` was made from."""
    part = F.split(output, "<[PSM]>", -1)
    return (F.when(form == "psm", F.concat(F.get(part, F.lit(1)), F.get(part, F.lit(3)), F.get(part, F.lit(2))))
            .when(form == "spm", F.concat(F.get(part, F.lit(2)), F.get(part, F.lit(3)), F.get(part, F.lit(1)))).otherwise(output))
