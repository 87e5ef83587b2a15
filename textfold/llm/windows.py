"""Rolling hashes and winnowed anchors over token arrays, for whole Arrow batches at once.

All documents of a batch lie in one flat array of 64-bit token values. The hash of
any run of tokens comes from one running sum, and every window of ``length`` tokens
is given an *anchor*: the smallest hash among its ``gram``-token grams. Equal windows
have equal anchors wherever they stand, so repeats can be looked for among anchors
instead of among all windows.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(30))
    x *= _MIX[0]
    x ^= x >> np.uint64(27)
    x *= _MIX[1]
    x ^= x >> np.uint64(31)
    return x


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the hash base and of its inverse."""
    out = []
    for base in (_BASE, _INVERSE):
        p = np.full(n, base, np.uint64)
        p[:1] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


class Sums:
    """Running sums over token values; gives the hash of any run of tokens."""

    def __init__(self, values: np.ndarray):
        up, self._down = powers(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:-1], out=self._sums[1:])

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._down[starts]

    def every(self, length: int) -> np.ndarray:
        """Hashes of all runs of ``length`` tokens, by their start."""
        n = len(self._sums) - length
        return (self._sums[length:] - self._sums[:n]) * self._down[:n]


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


def words(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in the UTF-8 bytes of texts that follow each other.

    Words are parted by ASCII white space and by the texts' ``edges``.
    """
    inside = ~_WHITE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begin, end = edges[:-1][edges[:-1] < len(data)], edges[1:][edges[1:] > 0] - 1
    first[begin], last[end] = inside[begin], inside[end]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def word_values(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, piece: int = 1 << 21) -> np.ndarray:
    """A 64-bit hash of every word; long inputs are hashed in pieces to bound memory."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + piece, "right")))
        low = starts[i]
        sums = Sums(byte_values(data[low:ends[j - 1]]))
        out[i:j] = mix(sums.runs(starts[i:j] - low, ends[i:j] - low) + (ends[i:j] - starts[i:j]).astype(np.uint64))
        i = j
    return out


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours, by the first one's position."""
    n = len(x) - width + 1
    if n <= 0:
        return x[:0]
    blocks = -(-len(x) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(x)] = x
    grid = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def anchored_blocks(values: np.ndarray, bounds: np.ndarray, length: int, gram: int):
    """Cut each document's windows into blocks of neighbours that share one anchor.

    ``bounds`` holds the documents' edges in ``values``. Returns the first window of each
    block, its number of windows, its anchor, and the hashes' running sums. Two equal
    windows never lie in one block, since each stands at its own distance from the anchor.
    """
    sums = Sums(values)
    none = np.zeros(0, np.int64)
    if len(values) < length:
        return none, none, none.astype(np.uint64), sums
    width = length - gram + 1
    grams = mix(sums.every(gram))
    anchor = sliding_min(grams, width)
    n = len(anchor)
    edge = grams[width - 1:width - 1 + n] == anchor
    edge[1:] |= anchor[1:] != anchor[:-1]
    edge[bounds[:-1][bounds[:-1] < n]] = True
    valid = np.ones(n + 1, np.int8)
    # The last length - 1 positions of each document start no window.
    change = np.zeros(len(values) + 1, np.int32)
    sizes = np.diff(bounds)
    short = np.minimum(sizes, length - 1)
    np.add.at(change, bounds[1:] - short, 1)
    np.add.at(change, bounds[1:], -1)
    valid = np.cumsum(change)[:n] == 0
    edge[1:] |= valid[1:] != valid[:-1]
    edge[0] = True
    starts = np.flatnonzero(edge)
    counts = np.diff(np.append(starts, n))
    keep = valid[starts]
    starts, counts = starts[keep], counts[keep]
    return starts, counts, anchor[starts], sums
