"""Canonical Huffman codes of limited length, with block-wise NumPy coding.

A symbol's bits are written most significant first. The bit position of every
``STEP``-th symbol is kept with the bits, so that a decoder follows all these
places at once, one table look-up per symbol.
"""

from __future__ import annotations

import numpy as np

STEP = 256


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits (package-merge); 0 for unused symbols."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} symbols do not fit codes of {limit} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    leaves, merged, from_leaf = counts[used].astype(np.int64), np.empty(0, np.int64), []
    for _ in range(limit):
        even = merged[:len(merged) // 2 * 2]
        joined = np.concatenate([leaves, even[0::2] + even[1::2]])
        order = np.argsort(joined, kind="stable")
        merged = joined[order]
        from_leaf.append(order < len(leaves))
    take = 2 * len(leaves) - 2
    for is_leaf in reversed(from_leaf):
        own = int(is_leaf[:take].sum())
        lengths[used[:own]] += 1
        take = 2 * (take - own)
    return lengths


class Code:
    """The canonical code of given lengths: shorter codes first, equal ones by symbol."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.limit = max(1, int(lengths.max(initial=0)))
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        room = np.int64(1) << (self.limit - self.lengths[order])
        start = np.cumsum(room) - room
        self.codes = np.zeros(len(lengths), np.int64)
        self.codes[order] = start >> (self.limit - self.lengths[order])
        self.symbol_at = np.repeat(order, room)
        self.symbol_at = np.append(self.symbol_at, np.zeros((1 << self.limit) - len(self.symbol_at), np.int64))

    def encode(self, symbols: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of a block and the bit position of every STEP-th symbol."""
        if not len(symbols):
            return b"", np.empty(0, np.int64)
        length = self.lengths[symbols]
        at = np.cumsum(length) - length
        word, shift = at >> 5, 64 - length - (at & 31)
        bits = self.codes[symbols].astype(np.uint64) << shift.astype(np.uint64)
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        sums = np.add.reduceat(bits, starts)  # codes that start in one 32-bit word, and run into the next
        out = np.zeros(int(word[-1]) + 2, np.uint64)
        out[word[starts]] = sums >> np.uint64(32)
        out[word[starts] + 1] |= sums & np.uint64(0xFFFFFFFF)
        size = -(-int(at[-1] + length[-1]) // 8)
        return out.astype(">u4").tobytes()[:size], at[::STEP]

    def decode(self, data: bytes, places: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` symbols of a block."""
        raw = np.frombuffer(data + bytes(8), np.uint8).astype(np.int64)
        window = (raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:]
        at, mask = places.astype(np.int64), (1 << self.limit) - 1
        out = np.zeros((STEP, len(at)), np.int64)
        last = 8 * len(data)
        for k in range(STEP):
            found = self.symbol_at[(window[at >> 3] >> (32 - self.limit - (at & 7))) & mask]
            out[k] = found
            at = np.minimum(at + self.lengths[found], last)
        return out.T.reshape(-1)[:count]
