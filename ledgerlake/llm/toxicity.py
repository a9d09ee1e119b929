"""Toxicity scores from subword-bag embeddings.

A document is the average of the vectors of its character n-grams (three to five characters,
word boundaries included), and a softmax layer on that average tells toxic from clean. Vectors
and layer are trained together. A misspelt insult was never seen as a word, but most of its
n-grams were, so it still moves the average.

The softmax of an average of vectors equals the average of each vector's own log-odds. The
trained model is therefore one number per n-gram bucket, small enough to send to every task,
and scoring is one pass over whole texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.text import segment_sum, slices

BUCKET_BITS = 17
SIZES = (3, 4, 5)
SLICE_CHARS = 2_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """`log_odds` holds each bucket's share in the score, `bias` the score of an empty text."""

    log_odds: np.ndarray
    bias: float


def ngrams(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each n-gram size: bucket and validity at every position, and positions per text.

    An n-gram may begin or end with the white space around a word but never spans it.
    """
    parts = [f" {t.lower()} ".encode("utf-16-le") if t else b"" for t in texts]
    lengths = np.array([len(p) // 2 for p in parts], dtype=np.int64)
    chars = np.frombuffer(b"".join(parts) + b" \0" * max(SIZES), dtype=np.uint16).astype(np.uint32)
    n = int(lengths.sum())
    space = chars <= 32
    chars[space] = 32
    code = chars[:n] * np.uint32(0x9E3779B1) + chars[1:n + 1]
    inside = ~space[1:n + 1]
    for size in range(3, max(SIZES) + 1):
        code = code * np.uint32(0x9E3779B1) + chars[size - 1:n + size - 1]
        if size in SIZES:
            mixed = (code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            yield mixed >> np.uint32(32 - BUCKET_BITS), inside, lengths
        inside = inside & ~space[size - 1:n + size - 1]


def _features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            found = [b[ok] for b, ok, _ in ngrams([text])]
            bucket, count = np.unique(np.concatenate(found), return_counts=True)
            rows.append((bucket.astype(np.int32).tobytes(), (count / max(1, count.sum())).astype(np.float32).tobytes()))
        yield pd.DataFrame({"toxic": batch["toxic"], "buckets": [r[0] for r in rows], "shares": [r[1] for r in rows]})


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 4000, dim: int = 4, steps: int = 250, seed: int = 17) -> ToxicityModel:
    """Train on `docs` (doc_id, text) that have a label in `labels` (doc_id, toxic 0 or 1).

    At most about `max_rows` rows are used, half of them toxic where there are enough; a hash of
    the id picks them, and the bias is corrected for the uneven picking. Rows with a null label
    are ignored. With no row, or one class only, the score is the (smoothed) share of toxic rows.
    """
    labels = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    bad, good = counts.get(1, 0), counts.get(0, 0)
    if not bad or not good:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), float(np.log((bad + 0.5) / (good + 0.5)) if bad + good else np.log(0.01)))
    share = {y: min(1.0, max_rows / 2 / n) for y, n in ((1, bad), (0, good))}
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) / 1e6
    picked = labels.where(draw < F.when(F.col("toxic") == 1, share[1]).otherwise(share[0]))
    # `max_rows` bounds the picked labels, so they can go to every task and the texts need no shuffle.
    rows = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("toxic", "text")
            .mapInPandas(lambda it: _features(it), "toxic int, buckets binary, shares binary").collect())
    if len({r["toxic"] for r in rows}) < 2:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), float(np.log((bad + 0.5) / (good + 0.5))))
    rows.sort(key=lambda r: (r["toxic"], r["buckets"], r["shares"]))  # the order of collected rows may vary
    model = train([np.frombuffer(r["buckets"], np.int32) for r in rows], [np.frombuffer(r["shares"], np.float32) for r in rows],
                  np.array([r["toxic"] for r in rows]), dim, steps, seed)
    return ToxicityModel(model.log_odds, model.bias + float(np.log(share[0] / share[1])))


def train(buckets: list[np.ndarray], shares: list[np.ndarray], toxic: np.ndarray, dim: int, steps: int,
          seed: int, rate: float = 0.01, batch: int = 128) -> ToxicityModel:
    """Minimise the softmax loss over vectors and layer together, by Adam on small batches.

    Buckets that fewer than one document in 200 has (and at least two) keep a zero vector. Shares
    are weighted by their spread over the documents, as rare n-grams are mostly noise.
    """
    rng = np.random.default_rng(seed)
    all_buckets, all_shares = np.concatenate(buckets), np.concatenate(shares)
    seen = np.bincount(all_buckets, minlength=1 << BUCKET_BITS)
    kept = np.flatnonzero(seen >= max(2, len(toxic) // 200))
    log_odds = np.zeros(1 << BUCKET_BITS, np.float32)
    if not len(kept):
        return ToxicityModel(log_odds, 0.0)
    spread = np.sqrt(np.bincount(all_buckets, all_shares**2, 1 << BUCKET_BITS)[kept] / len(toxic))
    weight = (spread / spread.mean() ** 2 / np.sqrt(len(kept))).astype(np.float32)
    del all_buckets, all_shares
    column = np.full(1 << BUCKET_BITS, -1, np.int32)
    column[kept] = np.arange(len(kept))
    docs = [(c[c >= 0], s[c >= 0] * weight[c[c >= 0]]) for c, s in ((column[b], s) for b, s in zip(buckets, shares, strict=True))]
    params = [rng.normal(0, 0.01, (len(kept), dim)), rng.normal(0, 1, (dim, 2)), np.zeros(2)]
    params = [w.astype(np.float32) for w in params]
    first, second = [np.zeros_like(w) for w in params], [np.zeros_like(w) for w in params]
    order = np.zeros(0, np.int64)
    for step in range(1, steps + 1):
        if len(order) < min(batch, len(docs)):
            order = rng.permutation(len(docs))
        chosen, order = order[:batch], order[batch:]
        x = np.zeros((len(chosen), len(kept)), np.float32)
        for i, d in enumerate(chosen):
            x[i, docs[d][0]] = docs[d][1]
        hidden = x @ params[0]
        logits = hidden @ params[1] + params[2]
        error = np.exp(logits - logits.max(1, keepdims=True))
        error /= error.sum(1, keepdims=True)
        error[np.arange(len(chosen)), toxic[chosen]] -= 1
        error /= len(chosen)
        slower = rate * (1 - step / (steps + 1))
        for w, g, m, v in zip(params, (x.T @ (error @ params[1].T), hidden.T @ error, error.sum(0)), first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= slower * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    log_odds[kept] = weight * (params[0] @ (params[1][:, 1] - params[1][:, 0]))
    return ToxicityModel(log_odds, float(params[2][1] - params[2][0]))


def score_texts(texts: list[str | None], model: ToxicityModel) -> np.ndarray:
    """Probability that each text is toxic."""
    out = np.zeros(len(texts))
    for a, b in slices(texts, SLICE_CHARS):
        total, count = np.zeros(b - a), np.zeros(b - a)
        for bucket, ok, lengths in ngrams(texts[a:b]):
            total += segment_sum(model.log_odds[bucket] * ok, lengths)
            count += segment_sum(ok, lengths)
        out[a:b] = model.bias + total / np.maximum(count, 1)
    return 1 / (1 + np.exp(-out))


def score(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """Each row's doc_id with `score` (0 to 1) and `predicted` (1 from `threshold` up).

    A null or empty text, or one without an n-gram, scores the model's bias. Repeated rows are
    scored each; columns other than doc_id and text are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            p = score_texts(batch["text"].tolist(), shared.value)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": p, "predicted": (p >= threshold).astype(np.int32)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, score double, predicted int")
