"""Words of whole texts as hashed NumPy arrays.

A word is a maximal run of bytes other than space, tab, newline, vertical
tab, form feed and carriage return, in UTF-8.  All words of a batch are hashed
in a few array passes, so no Python object is made per word.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

WORD_GAP = r"[\x20\x09-\x0D]+"  # what separates two words, as a regular expression

SEGMENT = 2**19

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (splitmix finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(4)
def _byte_codes(seed: int) -> np.ndarray:
    codes = np.random.default_rng(seed).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    codes[_SPACE] = 0
    return codes


@lru_cache(1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    base = 0x5851F42D4C957F2D
    return tuple(np.cumprod(np.full(size, x, np.uint64)) for x in (base, pow(base, -1, 2**64)))


class Words:
    """The words of a batch of byte strings.

    ``first[d]:first[d + 1]`` are the words of text ``d``; ``starts`` and
    ``ends`` are their offsets in ``buffer``, the texts joined by spaces.
    """

    def __init__(self, texts: list[bytes]):
        self.buffer = b" " + b" ".join(texts) + b" "
        self._bytes = np.frombuffer(self.buffer, np.uint8)
        gap = _SPACE[self._bytes]
        edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
        self.starts, self.ends = edges[0::2], edges[1::2]
        offsets = np.cumsum([1] + [len(t) + 1 for t in texts])
        self.first = np.searchsorted(self.starts, offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, seed: int) -> np.ndarray:
        """A 64-bit hash of each word."""
        codes, out, at = _byte_codes(seed), np.empty(len(self), np.uint64), 0
        while at < len(self):  # some 500 kB at a time, which bounds the memory for long texts
            stop = int(np.searchsorted(self.starts, self.starts[at] + SEGMENT))
            left, right = self.starts[at], self.ends[stop - 1]
            up, down = _powers(max(2 * SEGMENT, 1 << int(right - left).bit_length()))
            heads = self.starts[at:stop] - left
            terms = codes[self._bytes[left:right]] * up[: right - left]
            out[at:stop] = np.add.reduceat(terms, heads) * down[heads]
            at = stop
        return mix(out)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words."""
    n = max(0, len(words) - length + 1)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n]
    return mix(total)


def batches(texts: list, size: int = 4_000_000):
    """Slices of a list of byte strings that hold about ``size`` bytes each;
    one longer text makes a slice of its own."""
    start = total = 0
    for i, text in enumerate(texts):
        if total and total + len(text) > size:
            yield slice(start, i)
            start, total = i, 0
        total += len(text)
    if start < len(texts):
        yield slice(start, len(texts))
