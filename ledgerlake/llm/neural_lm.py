"""Scoring texts with a log-bilinear neural language model.

Words map to symbols: the end of a text, each common word, and classes of other words with like
endings. How many words are common follows from the corpus: about twice the square root of its
length. The model predicts the next symbol from a weighted sum of the vectors of the symbols before it.
Symbols are dealt into groups of like frequency, about as many groups as a group has symbols. First the
group is predicted, then the symbol in it, so normalised probabilities need two short sums instead of
one over all symbols. Both steps are trained by noise-contrastive estimation, which tells true next
symbols from drawn ones. A word without a symbol of its own has its smoothed share of its class.

Word counts cover the whole training corpus and stay a distributed table. The commonest words
go to every task; the rest are joined. Training runs on all partitions at once, each over all its
texts, and the resulting weights are averaged by their number of tokens.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count, islice

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.text import ASCII_LOWER, SPACES, segment_sum, slices

ENDINGS = 64  # classes of words without a symbol of their own
CONTEXT = 5
DIM = 16
SLICE_CHARS = 1_000_000
SMOOTH = 0.1
BATCH = 4096
#: Neighbouring places that are learned from together, so that their context vectors are looked up once.
RUN = 32
#: Weights that are averaged together.
PART = 1024


@dataclass(frozen=True)
class Counts:
    """Totals over the training tokens, and the commonest words with their counts, commonest first."""

    tokens: int
    distinct: int
    texts: int
    common: dict[bytes, int]

    @property
    def own(self) -> int:
        """How many words, the commonest, have a symbol of their own: symbols 1, 2, ...; 0 is the end of a text."""
        return sum(n >= self.tokens**0.5 / 20 for n in self.common.values())

    @property
    def symbols(self) -> int:
        return 1 + self.own + ENDINGS


def count_words(texts: DataFrame, path: str, common: int = 200_000) -> Counts:
    """Write the count of each word of `texts` to `path` (word, n) and return the totals.

    Words are lower-cased from A to Z; the end of each text counts as one more token. The common
    words are all those above the least count that at most `common` words reach.
    """
    spark = texts.sparkSession
    raw = texts.select(F.explode(F.split("text", SPACES)).alias("word")).where("word != ''").groupBy("word").count()
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    (raw.groupBy(F.translate("word", upper, upper.lower()).alias("word")).agg(F.sum("count").alias("n"))
     .write.parquet(path))
    table = spark.read.parquet(path)
    n, distinct = table.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = texts.count()
    level = F.floor(F.log2(F.col("n")) * 16).cast("int")  # a few hundred levels at most, whatever the corpus
    held, least = 0, None
    for row in sorted(table.groupBy(level.alias("level")).count().collect(), reverse=True):
        if (held := held + row["count"]) > common:
            break
        least = row["level"]
    top = table.where(level >= least if least is not None else F.lit(False)).toPandas().sort_values(["n", "word"], ascending=[False, True])
    return Counts(n + ends, distinct + (ends > 0), ends, {w.encode(): int(c) for w, c in zip(top["word"], top["n"], strict=True)})


def _ending(word: bytes) -> int:
    """The class of a word without a symbol of its own, from its last letters."""
    return zlib.crc32(word.rstrip(b".,!?")[-2:]) % ENDINGS


def _width(symbols: int) -> np.dtype:
    """The numbers that hold a symbol, and one more that stands for no symbol."""
    return np.dtype("<u2" if symbols < 1 << 16 else "<u4")


class _Numbers(dict):
    def __missing__(self, word):
        self[word] = number = len(self)
        return number


def to_symbols(docs: DataFrame, counts: Counts, limit: int = 300_000) -> DataFrame:
    """Each text as symbols, in bytes, with what its common words contribute to the scores.

    Columns: `row`, a number of its own for each row, doc_id, held_out, symbols, n_common (known tokens), all_log and class_log (sums of log10 of
    smoothed counts over all common tokens and over those in classes), and `rare`, the other words
    with their number in the text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        common = shared.value.common
        numbers = _Numbers(zip(common, range(len(common)), strict=True))
        own, kind, rows = shared.value.own, _width(shared.value.symbols), count(TaskContext.get().partitionId() << 33)
        known = np.array([i + 1 if i < own else own + 1 + _ending(w) for i, w in enumerate(common)], kind)
        logs = np.log10(np.array(list(common.values()), np.float64) + SMOOTH)
        symbol_of, end_log = known, np.log10(shared.value.texts + SMOOTH)
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in slices(texts, SLICE_CHARS):
                if len(numbers) > len(common) + limit:
                    numbers, symbol_of = _Numbers(zip(common, range(len(common)), strict=True)), known
                found = [t.encode().translate(ASCII_LOWER).split() if t else [] for t in texts[a:b]]
                sizes = np.array([len(w) for w in found], np.int64)
                words = list(chain.from_iterable(found))
                number = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
                new = [own + 1 + _ending(w) for w in islice(numbers, len(symbol_of), None)]
                symbol_of = np.concatenate([symbol_of, np.array(new, kind)])
                symbols, is_common = symbol_of[number], number < len(common)
                log = np.zeros(len(number))
                log[is_common] = logs[number[is_common]]
                flat, ends = symbols.tobytes(), (np.cumsum(sizes) * kind.itemsize).tolist()
                rare_at, rare = np.flatnonzero(~is_common), []
                per_text = segment_sum(~is_common, sizes).astype(np.int64)
                stops = np.cumsum(per_text)
                for i, j in zip((stops - per_text).tolist(), stops.tolist(), strict=True):
                    rare.append([words[k].decode() for k in rare_at[i:j].tolist()])
                yield pd.DataFrame({
                    "row": list(islice(rows, b - a)), "doc_id": batch["doc_id"].iloc[a:b].to_numpy(), "held_out": batch["held_out"].iloc[a:b].to_numpy(),
                    "symbols": [flat[i:j] + bytes(kind.itemsize) for i, j in zip([0, *ends], ends, strict=False)],
                    "n_common": segment_sum(is_common, sizes).astype(np.int64) + (shared.value.texts > 0),
                    "all_log": segment_sum(log, sizes) + end_log, "class_log": segment_sum(log * (symbols > own), sizes), "rare": rare})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "held_out", "text").mapInPandas(run, (
        f"row long, doc_id {kind}, held_out boolean, symbols binary, n_common long, all_log double, class_log double, rare array<string>"))


@dataclass
class Weights:
    """Vectors of the symbols as context, a weight for each context place, and vectors of groups and symbols as targets.

    A target's vector ends with its bias. Symbol s is in group s // size. The last group may have room
    left, which has no probability.
    """

    context: np.ndarray
    place: np.ndarray
    group: np.ndarray
    symbol: np.ndarray

    @property
    def size(self) -> int:
        return len(self.symbol) // len(self.group)

    @classmethod
    def start(cls, share: np.ndarray, seed: int) -> Weights:
        rng, symbols = np.random.default_rng(seed), len(share)
        size = int(np.ceil(np.sqrt(symbols)))
        inside = by_group(share, size)
        mass = inside.sum(1, keepdims=True)
        with np.errstate(divide="ignore"):
            bias = np.maximum(np.log(inside / mass), -1e4).reshape(-1, 1)
        normal = lambda scale, *shape: rng.normal(0, scale, shape)
        parts = (normal(0.3, symbols + 1, DIM), np.full((CONTEXT, DIM), CONTEXT**-0.5), np.hstack([normal(0.1, len(mass), DIM), np.log(mass)]),
                 np.hstack([normal(0.1, len(bias), DIM), bias]))
        return cls(*[x.astype(np.float32) for x in parts])

    def parts(self) -> list[np.ndarray]:
        return [self.context, self.place, self.group, self.symbol]

    def flat(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in self.parts()])

    def like(self, values: np.ndarray) -> Weights:
        """Weights of the same shapes from their values in one array."""
        cuts = np.cumsum([x.size for x in self.parts()])[:-1]
        return Weights(*[x.reshape(p.shape).astype(np.float32) for x, p in zip(np.split(values, cuts), self.parts(), strict=True)])

    def wide_place(self) -> np.ndarray:
        """The place weights, repeated for all places of a run."""
        return np.tile(self.place, RUN)

    def predict(self, seen: np.ndarray) -> np.ndarray:
        """The vector expected at each place of the runs, with a 1 for the target's bias.

        `seen` has a row for each run: the context vectors of its places and of the `CONTEXT` places before, one after the other.
        """
        total, term, place = np.zeros((len(seen), RUN * DIM), np.float32), np.empty((len(seen), RUN * DIM), np.float32), self.wide_place()
        for k in range(CONTEXT):
            total += np.multiply(seen[:, before(k)], place[k], out=term)
        out = np.ones((len(seen) * RUN, DIM + 1), np.float32)
        out[:, :DIM] = total.reshape(-1, DIM)
        return out


def before(k: int) -> slice:
    """Where a run's context vectors begin and end that are k + 1 places before each of its places."""
    start = (CONTEXT - 1 - k) * DIM
    return slice(start, start + RUN * DIM)


def by_group(share: np.ndarray, size: int) -> np.ndarray:
    """The symbols' shares with a row of `size` for each group."""
    return np.pad(share, (0, -len(share) % size)).reshape(-1, size)


class Noise:
    """Draws groups, and symbols of a given group, as often as they come in the corpus.

    `share` has a row for each group. A symbol is drawn in two looks, however many there are: each place of a
    group holds a symbol and another one that takes over above the place's `limit`.
    """

    def __init__(self, share: np.ndarray, groups: int, symbols: int):
        self.groups, self.symbols, self.size = groups, symbols, share.shape[1]
        mass = share.sum(1)
        self.ends = np.cumsum(mass)
        self.group_odds = np.log(groups * mass).astype(np.float32)
        self.symbol_odds = np.log(symbols * share / mass[:, None] + 1e-30).astype(np.float32).ravel()
        self.limit, self.other = np.ones(share.size), np.arange(share.size)
        for start, left in zip(range(0, share.size, self.size), share / mass[:, None] * self.size, strict=True):
            left = left.tolist()
            low, high = [i for i, x in enumerate(left) if x < 1], [i for i, x in enumerate(left) if x >= 1]
            while low and high:
                i, j = low.pop(), high[-1]
                self.limit[start + i], self.other[start + i] = left[i], start + j
                left[j] -= 1 - left[i]
                if left[j] < 1:
                    low.append(high.pop())

    def draw_groups(self, rng: np.random.Generator) -> np.ndarray:
        return np.minimum(np.searchsorted(self.ends, rng.random(self.groups)), len(self.ends) - 1)

    def draw_symbols(self, group: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """A row of symbols for each of the groups."""
        at = rng.random((self.symbols, len(group))) * self.size
        place = at.astype(np.int64)
        at -= place
        place += group * self.size
        return np.where(at < self.limit[place], place, self.other[place])


def runs(texts: list[bytes], symbols: int) -> np.ndarray:
    """All texts cut into runs of `RUN` places, a row for each, which begins with the `CONTEXT` places before the run.

    Places before the beginning of a text, and after the last one, hold the number `symbols`.
    """
    gap = np.full(CONTEXT, symbols, _width(symbols)).tobytes()
    flat = np.frombuffer(gap + gap.join(texts), _width(symbols))
    flat = np.pad(flat, (0, (CONTEXT - len(flat)) % RUN), constant_values=symbols)
    return np.lib.stride_tricks.sliding_window_view(flat, CONTEXT + RUN)[::RUN]


def _climb(weights: np.ndarray, squares: np.ndarray, rows: np.ndarray, steps: np.ndarray, rate: float) -> None:
    """Add `steps`, one in each column, to the `rows` of `weights`, summed by row; AdaGrad keeps its sums in `squares`."""
    rows = rows.astype(np.int64, copy=False)
    touched = np.flatnonzero(np.bincount(rows, minlength=len(weights)))
    place = np.empty(len(weights), np.int64)
    place[touched] = np.arange(len(touched))
    place = place[rows]
    # Counting with weights sums a column several times faster than sorting the steps by row.
    total = np.stack([np.bincount(place, column) for column in steps], axis=1).astype(np.float32)
    size = squares.take(touched, axis=0)
    size += total * total
    squares[touched] = size
    np.sqrt(size, out=size)
    size += 1e-7
    total *= rate
    total /= size
    total += weights.take(touched, axis=0)
    weights[touched] = total


def _error(scores: np.ndarray) -> np.ndarray:
    """How much more probable noise with these scores should be."""
    out = np.exp(np.minimum(-scores, 30))
    out += 1
    return np.divide(-1, out, out=out)


def learn(weights: Weights, squares: Weights, run: np.ndarray, noise: Noise, rng: np.random.Generator, rate: float = 0.1) -> None:
    """Learn from one batch of runs.

    True choices are told from drawn ones, first groups, then symbols of the same group.
    """
    seen, target = weights.context.take(run, axis=0).reshape(len(run), -1), run[:, CONTEXT:].ravel()
    real = np.flatnonzero(target < len(weights.context) - 1)
    target, predicted = target[real].astype(np.int64), weights.predict(seen).take(real, axis=0)
    group, columns = target // weights.size, np.ascontiguousarray(predicted.T)

    # All rows are told from the same drawn groups, so their scores are a matrix product.
    drawn = noise.draw_groups(rng)
    own, others = weights.group.take(group, axis=0), weights.group[drawn]
    true = _error(np.einsum("nd,nd->n", predicted, own) - noise.group_odds[group]) + 1
    false = _error(predicted @ others.T - noise.group_odds[drawn])
    back = false @ others
    back += true[:, None] * own
    _climb(weights.group, squares.group, np.concatenate([group, drawn]), np.hstack([columns * true, columns @ false]), rate)

    # Each row has symbols of its own group as noise.
    choices = np.vstack([target, noise.draw_symbols(group, rng)])
    chosen = weights.symbol.take(choices, axis=0)
    error = _error(np.einsum("cnd,nd->cn", chosen, predicted) - noise.symbol_odds[choices])
    error[0] += 1
    back += np.einsum("cn,cnd->nd", error, chosen)
    _climb(weights.symbol, squares.symbol, choices.ravel(), (columns[:, None] * error).reshape(DIM + 1, -1), rate)

    # A place of a run is context to several targets; its steps are summed before they are added to its symbol.
    spread = np.zeros((len(run) * RUN, DIM), np.float32)
    spread[real] = back[:, :DIM]
    spread = spread.reshape(len(run), -1)
    steps, term, place, place_steps = np.zeros_like(seen), np.empty_like(spread), weights.wide_place(), np.empty_like(weights.place)
    for k in range(CONTEXT):
        place_steps[k] = np.einsum("rn,rn->n", spread, seen[:, before(k)]).reshape(RUN, DIM).sum(0)
        steps[:, before(k)] += np.multiply(spread, place[k], out=term)
    _climb(weights.context, squares.context, run.ravel(), np.ascontiguousarray(steps.reshape(-1, DIM).T), rate)
    _climb(weights.place, squares.place, np.arange(CONTEXT), place_steps.T, rate)


def train(coded: DataFrame, symbols: int, rounds: int = 1, seed: int = 31) -> tuple[Weights, np.ndarray]:
    """Weights learned from all texts in `coded` that are not held out, and how often each symbol comes.

    In each round every partition starts from the same weights and learns from all its texts.
    """
    spark, texts = coded.sparkSession, coded.where(~F.col("held_out")).select("symbols")

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(symbols, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["symbols"]), _width(symbols)), minlength=symbols)
        yield pd.DataFrame({"symbol": np.flatnonzero(total), "n": total[total > 0]})

    found = texts.mapInPandas(tally, "symbol int, n long").groupBy("symbol").agg(F.sum("n").alias("n")).toPandas()
    seen = np.full(symbols, 1.0)
    seen[found["symbol"]] += found["n"]
    weights = Weights.start(seen / seen.sum(), seed)
    noise = Noise(by_group(seen / seen.sum(), weights.size), groups=32, symbols=2)
    for turn in range(rounds):
        shared = spark.sparkContext.broadcast((weights, noise))

        def step(batches: Iterator[pd.DataFrame], shared=shared, turn=turn) -> Iterator[pd.DataFrame]:
            start, noise = shared.value
            own = start.like(start.flat())
            squares, rng, n = own.like(np.zeros(own.flat().size)), np.random.default_rng(seed + turn), 0
            for batch in batches:
                for a in range(0, len(batch), 1000):
                    texts = batch["symbols"].iloc[a:a + 1000].tolist()
                    cut = runs(texts, symbols)
                    steps = -(-len(cut) * RUN // BATCH)  # each takes runs at even distances, so from many texts
                    for i in range(steps):
                        learn(own, squares, cut[i::steps], noise, rng)
                    n += sum(map(len, texts)) // _width(symbols).itemsize
            if n:
                values = own.flat().astype(np.float64) * n
                parts = range(0, len(values), PART)
                yield pd.DataFrame({"part": parts, "values": [values[a:a + PART] for a in parts], "n": n})

        def merge(found: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"part": found["part"].iloc[:1], "values": [np.sum(found["values"].tolist(), axis=0) / found["n"].sum()]})

        merged = (texts.mapInPandas(step, "part long, values array<double>, n long").groupBy("part")
                  .applyInPandas(merge, "part long, values array<double>").toPandas().sort_values("part"))
        if len(merged):
            weights = weights.like(np.concatenate(merged["values"].tolist()))
    return weights, seen - 1


def _log_softmax(predicted: np.ndarray, targets: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Natural logarithm of the probability of the `chosen` one of the targets, for each prediction."""
    out, ones = np.empty(len(chosen), np.float32), np.ones(len(targets), np.float32)
    for a in range(0, len(chosen), 1024):  # their scores stay in the processor's cache
        some = slice(a, a + 1024)
        logits = predicted[some] @ targets.T
        own = logits[np.arange(len(logits)), chosen[some]]
        with np.errstate(over="ignore"):
            total = np.exp(logits, out=logits) @ ones
        if not (total.min() > 1e-30 and total.max() < 1e30):  # too small or large for a plain sum
            logits = predicted[some] @ targets.T
            top = logits.max(1)
            own, total = own - top, np.exp(logits - top[:, None]).sum(1)
        out[some] = own - np.log(total)
    return out


def log_probabilities(texts: list[bytes], weights: Weights) -> tuple[np.ndarray, np.ndarray]:
    """log10 probability of every symbol of all texts given those before it, and the texts' lengths."""
    symbols, size, out = len(weights.context) - 1, weights.size, []
    cut = runs(texts, symbols)
    for a in range(0, len(cut), 4096):
        some = cut[a:a + 4096]
        wanted = some[:, CONTEXT:].ravel()
        real = np.flatnonzero(wanted < symbols)
        wanted, predicted = wanted[real].astype(np.int64), weights.predict(weights.context.take(some, axis=0).reshape(len(some), -1)).take(real, axis=0)
        group = wanted // size
        log = _log_softmax(predicted, weights.group, group)
        order = np.argsort(group.astype(_width(len(weights.group))), kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            first = group[rows[0]] * size
            log[rows] += _log_softmax(predicted.take(rows, axis=0), weights.symbol[first:first + size], wanted[rows] - first)
        out.append(log)
    return np.concatenate(out) / np.log(10), np.array([len(t) for t in texts], np.int64) // cut.itemsize


def score(docs: DataFrame, folder: str, common: int = 200_000) -> DataFrame:
    """Score every text of `docs` (doc_id, text, held_out), learning from those not held out.

    Columns: doc_id, held_out, n_tokens (words and the end), n_known (tokens seen in training),
    train_tokens, base_score (log10 probability by smoothed word counts) and score (by the model).
    A null or empty text has one token, its end. A null held_out counts as held out. With no text
    to learn from, all tokens are unknown. Repeated rows are scored each. Intermediate tables go to `folder`, a new shared folder; other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce("held_out", F.lit(True)).alias("held_out"))
    counts = count_words(docs.where(~F.col("held_out")), f"{folder}/words", common)
    to_symbols(docs, counts).write.option("compression", "zstd").parquet(f"{folder}/coded")
    coded, table = spark.read.parquet(f"{folder}/coded"), spark.read.parquet(f"{folder}/words")
    own, symbols = counts.own, counts.symbols
    weights, seen = train(coded, symbols)

    # Each class shares its probability among its words by their smoothed counts.
    in_class = np.zeros(symbols)
    ending = F.regexp_replace("word", r"[.,!?]+$", "").cast("binary")
    ending = F.substring(ending, F.greatest(F.octet_length(ending) - 1, F.lit(1)), F.lit(2))
    for r in table.groupBy((F.crc32(ending) % ENDINGS).cast("int").alias("ending")).count().collect():
        in_class[own + 1 + r["ending"]] = r["count"]
    for word in islice(counts.common, own):
        in_class[own + 1 + _ending(word)] -= 1
    room = np.where(np.arange(symbols) > own, np.log10(seen + SMOOTH * (in_class + 1)), 0)
    shared = spark.sparkContext.broadcast((weights, room))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, room = shared.value
        for batch in batches:
            for a in range(0, len(batch), 500):
                some = batch.iloc[a:a + 500]
                log, sizes = log_probabilities(some["symbols"].tolist(), weights)
                log -= room[np.frombuffer(b"".join(some["symbols"]), _width(len(room)))]
                yield some.drop(columns="symbols").assign(n_tokens=sizes, model_log=segment_sum(log, sizes))

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = coded.drop("rare").mapInPandas(run, (
        f"row long, doc_id {kind}, held_out boolean, n_common long, all_log double, class_log double, n_tokens long, model_log double"))
    rare = coded.select("row", F.explode("rare").alias("word")).groupBy("row", "word").count().join(table, "word", "left")
    rare = rare.groupBy("row").agg(
        F.sum(F.col("count") * F.log10(F.coalesce("n", F.lit(0)) + F.lit(SMOOTH))).alias("rare_log"),
        F.sum(F.when(F.col("n") > 0, F.col("count")).otherwise(0)).alias("n_rare"))
    total = float(np.log10(counts.tokens + SMOOTH * (counts.distinct + 1)))
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(counts.tokens).cast("long").alias("train_tokens"), (F.col("all_log") + rare_log - F.col("n_tokens") * total).alias("base_score"),
        (F.col("model_log") + F.col("class_log") + rare_log).alias("score"))
