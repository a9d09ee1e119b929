"""A learned quality score from statistics of each document.

A ridge regression tells good from poor documents. Its inputs are random Fourier features of the
statistics: products of two of them approximate a Gaussian kernel, so documents score alike when
their statistics are alike in every respect, and no single one decides. The normal equations are sums
over documents; each partition adds up its own and only the totals reach the driver. Isotonic regression
on documents kept from the fit turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.text import ASCII_LOWER

STATISTICS = ["words", "word_length", "longest_word", "capitals", "symbols", "exclamations", "digits", "punctuation",
              "distinct_words", "repeated_words", "repeated_lines", "line_length"]
FEATURES = 256
WIDTH = 4.0

_CAPITALS, _DIGITS, _PUNCTUATION = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:"
_SYMBOLS, _EXCLAMATIONS, _WHITE = b"#*$%&|<>@=_~^{}[]\\/", b"!?", b" \t\n\v\f\r"


def measure(text: str | None) -> list[float]:
    """The STATISTICS of one text; zeros for a text without a word."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, size = len(words), len(raw)
    letters = size - _count(raw, _WHITE)
    lines = [x for x in raw.split(b"\n") if x.strip()]
    lower = raw.translate(ASCII_LOWER).split()
    return [np.log1p(n), letters / n, np.log1p(max(map(len, words))), *(_count(raw, c) / letters for c in (_CAPITALS, _SYMBOLS, _EXCLAMATIONS, _DIGITS)),
            _count(raw, _PUNCTUATION) / n, len(set(lower)) / n, sum(map(eq, lower, lower[1:])) / n,
            1 - len(set(lines)) / len(lines), np.log1p(n / len(lines))]


def _count(raw: bytes, characters: bytes) -> int:
    return len(raw) - len(raw.translate(None, characters))


@dataclass(frozen=True)
class QualityModel:
    """Centre and spread of the statistics, the random directions, the weights, and the calibration's steps."""

    centre: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    share: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features, and a constant."""
        scaled = np.clip((statistics - self.centre) / self.spread, -5, 5)
        waves = np.sqrt(2 / len(self.phases)) * np.cos(scaled @ self.directions + self.phases)
        return np.column_stack([waves, np.ones(len(waves))])

    def predict(self, statistics: np.ndarray) -> np.ndarray:
        """Probability that each document is good."""
        return np.interp(self.features(statistics) @ self.weights, self.raw, self.share)


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean `x` and mean `y` of the blocks of the best never-falling fit of `y` on `x`."""
    blocks: list[list[float]] = []
    for a, b in sorted(zip(x.tolist(), y.tolist(), strict=True)):
        blocks.append([a, b, 1])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [p + q for p, q in zip(blocks[-1], last, strict=True)]
    sums = np.array(blocks)
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def fit(docs: DataFrame, labels: DataFrame, folder: str, max_rows: int = 20_000, ridge: float = 1e-3, seed: int = 23) -> QualityModel:
    """Train on `docs` (doc_id, text) that have a label in `labels` (doc_id, quality 0 or 1).

    At most about `max_rows` rows, picked by a hash of the id, are used, a quarter of them for the calibration.
    Other labels are ignored. With no labelled document every score is one half, with one kind only
    it is the share of good ones. The statistics go to `folder`, a new shared folder.
    """
    spark = docs.sparkSession
    labels = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("double").alias("good"))
    rate = min(1.0, max_rows / max(labels.count(), 1))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) / 1e6
    # `max_rows` bounds the picked labels, so they can go to every task and the texts need no shuffle.
    picked = labels.where(draw < rate).withColumn("calibrates", F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(4)) == 0)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame(np.array([measure(t) for t in batch["text"]]).reshape(-1, len(STATISTICS)), columns=STATISTICS)
            yield found.assign(good=batch["good"].to_numpy(), calibrates=batch["calibrates"].to_numpy())

    kinds = ", ".join(f"{c} double" for c in [*STATISTICS, "good"])
    (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "good", "calibrates")
     .mapInPandas(count, f"{kinds}, calibrates boolean").repartition(8, *STATISTICS).write.parquet(f"{folder}/statistics"))
    rows = spark.read.parquet(f"{folder}/statistics")

    moments = rows.agg(*[F.avg(c) for c in STATISTICS], *[F.stddev_pop(c) for c in STATISTICS]).first()
    centre, spread = np.array([x or 0.0 for x in moments]).reshape(2, -1)
    rng = np.random.default_rng(seed)
    model = QualityModel(centre, np.maximum(spread, 1e-9), rng.normal(0, 1 / WIDTH, (len(STATISTICS), FEATURES)),
                         rng.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 2, FEATURES + 2))
        for batch in batches:
            z = np.column_stack([model.features(batch[STATISTICS].to_numpy()), batch["good"]])
            total += z.T @ z
        yield pd.DataFrame({"place": range(total.size), "value": total.ravel()})

    sums = rows.where("NOT calibrates").mapInPandas(add_up, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros((FEATURES + 2) ** 2)
    total[sums["place"]] = sums["value"]
    total = total.reshape(FEATURES + 2, -1)
    products, documents = total[:-1, :-1], max(total[-2, -2], 1.0)
    weights = np.linalg.solve(products + ridge * documents * np.eye(FEATURES + 1) / FEATURES, total[:-1, -1])

    kept = rows.where("calibrates").toPandas()
    if not len(kept):
        return model
    raw, share = isotonic(model.features(kept[STATISTICS].to_numpy()) @ weights, kept["good"].to_numpy())
    return QualityModel(centre, model.spread, model.directions, model.phases, weights, raw, share)


def score(docs: DataFrame, model: QualityModel, threshold: float = 0.7) -> DataFrame:
    """Each row's doc_id with `score` (0 to 1) and `predicted` (1 from `threshold` up).

    Null and empty texts score like any other text without a word. Repeated rows are scored each; columns
    other than doc_id and text are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            p = shared.value.predict(np.array([measure(t) for t in batch["text"]]).reshape(-1, len(STATISTICS)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": p, "predicted": (p >= threshold).astype(np.int32)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, score double, predicted int")
