"""SentencePiece encoding and decoding with vectorised merge rounds.

A byte-pair model joins the best-ranked pair of neighbouring symbols of a word until no pair is
left. Here all words of a batch lie in one flat array of symbols. A round takes each word's
lowest pair rank as a segmented minimum, merges these pairs at once from the left, and closes the
gaps; words without a pair leave the array. Each distinct word of a task is encoded once.

Only the vocabulary is read through the sentencepiece library. The model must be a byte-pair
model with byte fallback that splits at white space, as the common 32k ones are.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ledgerlake.llm.text import WordTable, slices

SPACE = "▁"
SLICE_CHARS = 2_000_000
_NONE = np.iinfo(np.int32).max
#: A word with the spaces before it, a line break, or spaces with no word after them.
_WORDS = re.compile(r" *[^ \n]+|\n| +")


class PieceTokenizer:
    """Encodes and decodes as the sentencepiece library does for the given serialised model."""

    def __init__(self, model: bytes):
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = size = library.vocab_size()
        self.end = library.eos_id()
        pieces = [library.id_to_piece(i) for i in range(size)]
        normal = [i for i in range(size) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        if any(re.search(f"[^{SPACE}]{SPACE}|\n", pieces[i]) for i in normal) or not library.is_byte(library.piece_to_id("<0x00>")):
            raise ValueError("the model must split at white space and line breaks, and fall back to bytes")
        self.byte_ids = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.surface = [b""] * size
        for i in normal:
            self.surface[i] = pieces[i].replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.surface[i] = bytes([b])
        self.decimals = [str(i) for i in range(size)]
        self.char_ids = np.arange(size, size + 0x110000, dtype=np.int64)  # characters that are no piece follow the vocabulary
        for i in normal:
            if len(pieces[i]) == 1:
                self.char_ids[ord(pieces[i])] = i
        self._index({pieces[i]: i for i in normal}, {i: library.get_score(i) for i in normal})

    def _index(self, ids: dict[str, int], scores: dict[int, float]) -> None:
        """List the pairs of symbols that make a piece, with the piece's rank (equal scores share one)."""
        ordered = sorted({-s for s in scores.values()})
        rank_of = {s: r for r, s in enumerate(ordered)}
        rank = {i: rank_of[-s] for i, s in scores.items()}
        shared = np.bincount(list(rank.values()))
        made = [(ids[a], ids[b], i) for piece, i in ids.items() for k in range(1, len(piece))
                if (a := piece[:k]) in ids and (b := piece[k:]) in ids]
        # A piece that takes part in a better-ranked pair may start that pair before its next copy merges.
        self.single = np.zeros(len(ordered) + 1, bool)
        self.single[:-1] = shared > 1
        for a, b, i in made:
            for part in (a, b):
                if rank[i] <= rank[part]:
                    self.single[rank[part]] = True
        made.sort()
        self.keys = np.array([a * self.size + b for a, b, _ in made] + [np.iinfo(np.int64).max], np.int64)
        self.results = np.array([i for *_, i in made] + [0], np.int64)
        self.ranks = np.array([rank[i] for *_, i in made] + [_NONE], np.int32)

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Index of each pair in the list of pairs, the last entry if the pair makes no piece."""
        key = np.where((left < self.size) & (right < self.size), left * self.size + right, -1)
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, at, len(self.keys) - 1)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and the number of ids of each word."""
        codes = np.frombuffer("".join(words).replace(" ", SPACE).encode("utf-32-le"), np.uint32)
        symbol = self.char_ids[codes]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        none = len(self.keys) - 1
        pair = np.full(len(symbol), none)
        inner = np.flatnonzero(word[1:] == word[:-1])
        pair[inner] = self._pairs(symbol[inner], symbol[inner + 1])
        done = []
        while len(symbol):
            rank = self.ranks[pair]
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.minimum.reduceat(rank, starts)
            lowest = np.repeat(lowest, np.diff(starts, append=len(word)))
            if (ended := lowest == _NONE).any():
                done.append((word[ended], symbol[ended]))
                symbol, word, pair, rank, lowest = (x[~ended] for x in (symbol, word, pair, rank, lowest))
            at = np.flatnonzero(rank == lowest)
            if not len(at):
                continue
            index = np.arange(len(at))
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, index, 0))  # overlapping pairs: every other one
            first = np.diff(word[at], prepend=-1) != 0
            at = at[np.where(self.single[rank[at]], first, (index - run) % 2 == 0)]
            symbol[at] = self.results[pair[at]]
            stays = np.ones(len(symbol), bool)
            stays[at + 1] = False
            merged = (np.cumsum(stays) - 1)[at]
            symbol, word, pair = symbol[stays], word[stays], pair[stays]
            changed = np.unique(np.concatenate([merged, merged[merged > 0] - 1]))
            pair[changed] = none
            changed = changed[changed < len(word) - 1]
            changed = changed[word[changed] == word[changed + 1]]
            pair[changed] = self._pairs(symbol[changed], symbol[changed + 1])
        if not done:
            return np.zeros(0, np.int64), np.zeros(len(words), np.int64)
        word, symbol = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        word, symbol = self._fall_back(word[order], symbol[order])
        return symbol, np.bincount(word, minlength=len(words))

    def _fall_back(self, word: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters outside the vocabulary by the ids of their UTF-8 bytes."""
        odd = np.flatnonzero(symbol >= self.size)
        if not len(odd):
            return word, symbol
        encoded = [chr(c).encode() for c in symbol[odd] - self.size]
        repeat = np.ones(len(symbol), np.int64)
        repeat[odd] = [len(x) for x in encoded]
        is_odd = np.repeat(symbol >= self.size, repeat)
        word, symbol = np.repeat(word, repeat), np.repeat(symbol, repeat)
        symbol[is_odd] = self.byte_ids[np.frombuffer(b"".join(encoded), np.uint8)]
        return word, symbol

    @cached_property
    def table(self) -> WordTable:
        return WordTable(self.encode_words)

    def encode(self, texts: list[str | None]) -> list[list[int]]:
        """Ids of each text, with the end id; a null or empty text has that id only."""
        words = [_WORDS.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        ids, lengths = self.table.ids(words)
        flat, ends = ids.tolist(), np.cumsum(lengths).tolist()
        return [[*flat[a:b], self.end] for a, b in zip([0, *ends], ends, strict=False)]

    def decode(self, ids: list[int]) -> str:
        """The text of `ids`; control ids are silent, and broken byte sequences become U+FFFD."""
        raw = b"".join(map(self.surface.__getitem__, ids))
        return raw.removeprefix(b" ").decode(errors="replace")


@lru_cache(maxsize=1)
def tokenizer_of(model: bytes) -> PieceTokenizer:
    """The tokenizer of a model, kept with the words it has seen for later tasks of the same worker."""
    return PieceTokenizer(model)


def round_trip(docs: DataFrame, model: bytes, keep_ids: bool = False) -> DataFrame:
    """Encode each row's text, decode the ids again, and return digests of both.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by spaces), decoded_sha256
    (of the decoded text in UTF-8), and with `keep_ids` the `ids` themselves. A null text
    counts as empty: one token, the end id. Repeated rows are encoded each; columns other than
    doc_id and text are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = tokenizer_of(shared.value)
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in slices(texts, SLICE_CHARS):
                ids = tokenizer.encode(texts[a:b])
                decoded = [tokenizer.decode(x) for x in ids]
                out = pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[a:b].to_numpy(), "n_tokens": [len(x) for x in ids],
                    "ids_sha256": [hashlib.sha256(" ".join(map(tokenizer.decimals.__getitem__, x)).encode()).hexdigest() for x in ids],
                    "decoded_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in decoded]})
                yield out.assign(ids=[np.array(x, np.int32) for x in ids]) if keep_ids else out

    kind = docs.schema["doc_id"].dataType.simpleString()
    more = ", ids array<int>" if keep_ids else ""
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string{more}")
