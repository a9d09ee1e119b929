"""Canonical length-limited Huffman codes for token ids, in numpy.

A run of ids is coded as one string of bits. The bits used by every `STRIDE` ids are noted, which
gives bit offsets at which decoding can start. Runs are decoded from all these checkpoints at
once: each step looks the next bits of every stretch up in a table that gives the id and the
length of its code.
"""

from __future__ import annotations

import numpy as np

from ledgerlake.llm.text import spans

STRIDE = 64
MAX_BITS = 20


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Code length of each symbol, at most `limit` and 0 for a count of 0, shortest in all (package-merge)."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError("more symbols than codes of that length")
    used = used[np.argsort(counts[used], kind="stable")]
    weight = counts[used].astype(np.float64)
    merged, rows = weight, []
    for _ in range(limit - 1):
        pairs = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([weight, pairs])
        order = np.argsort(both, kind="stable")
        rows.append(np.cumsum(order < len(weight)))  # symbols among the first n entries
        merged = both[order]
    take = 2 * len(used) - 2
    for symbols in reversed(rows):
        n = int(symbols[take - 1]) if take else 0
        lengths[used[:n]] += 1
        take = 2 * (take - n)
    lengths[used[:take]] += 1
    return lengths


class Codebook:
    """Codes that follow from the code lengths alone: shorter codes first, then by id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        order = np.lexsort((np.arange(len(lengths)), self.lengths))
        order = order[self.lengths[order] > 0]
        self.width = int(self.lengths.max(initial=1))
        room = np.int64(1) << (self.width - self.lengths[order])
        starts = np.cumsum(room) - room
        self.codes = np.zeros(len(lengths), np.int64)
        self.codes[order] = starts >> (self.width - self.lengths[order])
        self.symbols = np.zeros(1 << self.width, np.int32)
        self.symbols[:int(room.sum())] = np.repeat(order, room)

    def encode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[list[bytes], list[np.ndarray]]:
        """Code runs of `counts` ids each: their bytes, and the bits used by each `STRIDE` of their ids."""
        size = self.lengths[ids]
        ends = np.concatenate([[0], np.cumsum(size)])
        stops = np.cumsum(counts)
        bits = ends[stops] - ends[stops - counts]
        words = (bits + 31) // 32  # each run starts at a word of its own
        first = np.cumsum(words) - words
        begin = ends[:-1] + np.repeat(first * 32 - ends[stops - counts], counts)
        packed = np.zeros(int(words.sum()) + 1, np.uint64)
        # A code touches one or two words of 32 bits. Codes don't overlap, so sums of their parts are exact.
        shifted = self.codes[ids].astype(np.uint64) << (64 - size - begin % 32).astype(np.uint64)
        at, high, low = begin // 32, shifted >> np.uint64(32), shifted & np.uint64(0xFFFFFFFF)
        if len(ids):
            new = np.flatnonzero(np.diff(at, prepend=-1))
            packed[at[new]] += np.add.reduceat(high, new)
            packed[at[new] + 1] += np.add.reduceat(low, new)
        raw = packed.astype(">u4").tobytes()
        strides = (counts + STRIDE - 1) // STRIDE
        inside = spans(np.zeros(len(counts), np.int64), strides) * STRIDE
        start = np.repeat(stops - counts, strides) + inside
        stop = np.minimum(start + STRIDE, np.repeat(stops, strides))
        used = np.split((ends[stop] - ends[start]).astype(np.int32), np.cumsum(strides)[:-1])
        return [raw[4 * a:4 * a + (b + 7) // 8] for a, b in zip(first.tolist(), bits.tolist(), strict=True)], used

    def decode(self, data: list[bytes], used: list[np.ndarray], counts: np.ndarray) -> np.ndarray:
        """The ids of several runs, one after the other."""
        if not len(data):
            return np.zeros(0, np.int32)
        size = np.array([len(x) for x in data], np.int64)
        raw = b"".join(data)
        padded = np.frombuffer(raw + b"\0" * (12 - len(raw) % 4), ">u4").astype(np.uint64)
        pairs = (padded[:-1] << np.uint64(32)) | padded[1:]
        strides = np.array([len(x) for x in used], np.int64)
        flat = np.concatenate(used).astype(np.int64)
        before = np.concatenate([[0], np.cumsum(flat)])
        firsts = np.cumsum(strides) - strides
        at = before[:-1] + np.repeat((np.cumsum(size) - size) * 8 - before[firsts], strides)
        out = np.zeros((STRIDE, len(at)), np.int32)
        last = len(pairs) - 1
        for step in range(STRIDE):
            window = pairs[np.minimum(at >> 5, last)] << (at & 31).astype(np.uint64)
            out[step] = self.symbols[(window >> np.uint64(64 - self.width)).astype(np.int64)]
            at += self.lengths[out[step]]
        # The last stretch of a run is shorter; what was read beyond its end is dropped.
        return out.T.ravel()[spans(firsts * STRIDE, counts)]
