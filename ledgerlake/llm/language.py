"""Language identification as inference on a mixture of languages.

A text may hold several languages, so each document gets proportions instead of one guess.
Training counts character n-grams per language. For a document, every word gets a likelihood
under each language from its n-grams; expectation-maximisation then finds the proportions that
explain its words best. Sets of languages of growing size compete by likelihood less a penalty
for each further language, so a few borrowed words don't add one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.text import segment_sum, slices

BITS = 16
SLICE_CHARS = 1_000_000
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """`log_p[bucket, language]`: log-probability of an n-gram bucket in each of `languages`."""

    languages: tuple[str, ...]
    log_p: np.ndarray


def _codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of the trigram at each position, the starts of words, and the words of each text.

    Words part at white space; a trigram belongs to the word that its middle character is in.
    """
    parts = [f"  {t.lower()} ".encode("utf-16-le") for t in texts]
    lengths = np.array([len(p) // 2 for p in parts], dtype=np.int64)
    chars = np.frombuffer(b"".join(parts) + b" \0 \0", dtype=np.uint16).astype(np.uint32)
    space = chars <= 32
    chars[space] = 32
    code = (chars[:-2] * np.uint32(0x9E3779B1) + chars[1:-1]) * np.uint32(0x9E3779B1) + chars[2:]
    bucket = ((code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BITS)
    inside = ~space[1:-1]
    begins = inside & space[:-2]
    document = np.repeat(np.arange(len(texts)), lengths)
    n_words = np.bincount(document[begins], minlength=len(texts))
    return bucket[inside], np.flatnonzero(begins[inside]), n_words


def fit(labelled: DataFrame, max_rows: int = 8000, seed: int = 23) -> LanguageModel:
    """Count trigrams per language in `labelled` (doc_id, text, lang).

    At most about `max_rows` documents are read, shared evenly between the languages and picked
    by a hash of the id. Rows with a null text or language are ignored. Without any row the
    model has no language, and every prediction is `und`.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel((), np.zeros((1 << BITS, 0), np.float32))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, max_rows / len(languages) / sizes[k]))])
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) / 1e6

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = {}
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                bucket = _codes(rows["text"].tolist())[0]
                total[lang] = total.get(lang, 0) + np.bincount(bucket, minlength=1 << BITS)
        for lang, found in total.items():
            bucket = np.flatnonzero(found)
            yield pd.DataFrame({"lang": lang, "bucket": bucket, "n": found[bucket]})

    rows = (labelled.where(draw < F.element_at(share, F.col("lang"))).select("lang", "text")
            .mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
            .toPandas())
    counts = np.full((1 << BITS, len(languages)), 0.1)
    counts[rows["bucket"], [languages.index(x) for x in rows["lang"]]] += rows["n"]
    return LanguageModel(languages, np.log(counts / counts.sum(0)).astype(np.float32))


def _expect(like: np.ndarray, share: np.ndarray, n_words: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Proportions after `rounds` of expectation-maximisation, and the log-likelihood they reach."""
    for _ in range(rounds):
        joint = like * np.repeat(share, n_words, axis=0)
        joint /= joint.sum(1, keepdims=True)
        share = (segment_sum(joint, n_words) / np.maximum(n_words, 1)[:, None]).astype(np.float32)
    joint = np.einsum("ij,ij->i", like, np.repeat(share, n_words, axis=0))
    return share, segment_sum(np.log(np.maximum(joint, 1e-30)), n_words)


def mixtures(texts: list[str], model: LanguageModel, rounds: int = 6, penalty: float = 3.0) -> np.ndarray:
    """Language proportions of each text, a row each; zero for languages outside the chosen set.

    `penalty` is the log-likelihood that each further language must add, beside half the
    logarithm of the number of words.
    """
    bucket, starts, n_words = _codes(texts)
    k = len(model.languages)
    if not len(starts):
        return np.zeros((len(texts), k))
    word = np.add.reduceat(model.log_p[bucket], starts, axis=0)
    word -= word.max(1, keepdims=True)
    like = np.exp(np.maximum(word, -30)).astype(np.float32)  # a floor, so that no word rules a language out alone
    full, _ = _expect(like, np.full((len(texts), k), 1 / k, np.float32), n_words, rounds)
    rank = (-full).argsort(axis=1, kind="stable").argsort(axis=1, kind="stable")
    best, best_score = np.zeros((len(texts), k)), np.full(len(texts), -np.inf)
    for size in range(1, k + 1):
        start = np.where(rank < size, full + 1e-6, 0)
        start = (start / start.sum(1, keepdims=True)).astype(np.float32)
        share, fit_ = _expect(like, start, n_words, 0 if size == 1 else rounds // 2)
        score = fit_ - (size - 1) * (penalty + 0.5 * np.log(np.maximum(n_words, 1)))
        better = score > best_score
        best[better], best_score[better] = share[better], score[better]
    best[n_words == 0] = 0
    return best


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Each row's doc_id with `lang_pred`, `score` (that language's proportion) and `n_languages`.

    A null text, one without a letter, or a model without languages gives `und` with score 0.
    Equal proportions go to the language first in the alphabet. Repeated rows are predicted each;
    columns other than doc_id and text are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = np.array([*shared.value.languages, UNKNOWN], dtype=object)
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in slices(texts, SLICE_CHARS):
                known = np.array([bool(t and _LETTER.search(t)) for t in texts[a:b]]) & (len(names) > 1)
                share = np.zeros((b - a, len(names)))
                share[~known, -1] = 1e-9
                if known.any():
                    share[known, :-1] = mixtures([t for t, k in zip(texts[a:b], known, strict=True) if k], shared.value)
                top = share.argmax(1)
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[a:b].to_numpy(), "lang_pred": names[top],
                                    "score": np.where(known, np.minimum(share.max(1), 1), 0.0), "n_languages": (share[:, :-1] > 0).sum(1)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, lang_pred string, score double, n_languages int")
