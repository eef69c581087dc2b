"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a maximal run of characters other than space, tab, newline,
vertical tab, form feed and carriage return; A-Z count as a-z, unless a caller
asks for words as written.  Texts come as
one Arrow column, so a whole batch is split and hashed by a few array passes
rather than word by word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Texts are handled in blocks of about this many bytes, which bounds the
# working arrays; one longer text makes a block of its own.
BLOCK_BYTES = 2 << 20

_CASED = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE = _CASED.copy()
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C17  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.ones(n, np.uint64)
    done = 1
    while done < n:
        take = min(done, n - done)
        out[done:done + take] = out[:take] * np.uint64(pow(base, done, 1 << 64))
        done += take
    return out


class _Powers:
    """Powers of the hash base and its inverse, grown when a longer block comes."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_BASE, n), _powers(_INVERSE, n)
        return cls.up, cls.down


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit value (the splitmix64 finisher)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each text starts and ends; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def blocks(texts: pa.Array):
    """Cut a column of texts into (first, last, bytes, offsets) of about BLOCK_BYTES."""
    raw, at = utf8(texts)
    first, n = 0, len(at) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(at, at[first] + BLOCK_BYTES, "right")) - 1)
        yield first, last, raw[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


def word_hashes(raw: np.ndarray, at: np.ndarray, cased: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and for each text the index of its first word
    (with the total at the end).  ``at`` are the texts' offsets into ``raw``.
    With ``cased``, A and a are different letters."""
    n = len(raw)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    up, down = _Powers.upto(n + 1)
    letter = ~_SPACE[raw]
    opens = letter.copy()
    opens[1:] &= ~letter[:-1]
    edge = at[:-1][at[:-1] < at[1:]]
    opens[edge] = letter[edge]  # a text's first character never continues the text before
    starts = np.flatnonzero(opens)
    value = (_CASED if cased else _BYTE)[raw]
    value *= up[:n]
    value[~letter] = 0
    sums = np.add.reduceat(value, starts) if len(starts) else np.zeros(0, np.uint64)
    return mix(sums * down[starts]), np.searchsorted(starts, at)


def shingle_sets(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of ``size`` words of each text, as sorted hashes, and
    where each text's set starts.  A shorter text has its whole sequence as its
    only member; a text without words has none."""
    words = np.diff(first)
    n = len(hashes)
    texts = np.repeat(np.arange(len(words)), words)
    left = np.repeat(first[1:], words) - np.arange(n)  # words from here to the text's end
    rolled = np.zeros(n, np.uint64)
    for k in range(size):
        part = np.zeros(n, np.uint64)
        part[:n - k] = hashes[k:]
        part[left <= k] = 0
        rolled = mix(rolled + part + np.uint64(k + 1))
    keep = (left >= size) | ((np.arange(n) == first[:-1][texts]) & (words[texts] < size))
    rolled, texts = rolled[keep], texts[keep]
    order = np.lexsort((rolled, texts))
    rolled, texts = rolled[order], texts[order]
    fresh = np.ones(len(rolled), bool)
    fresh[1:] = (rolled[1:] != rolled[:-1]) | (texts[1:] != texts[:-1])
    rolled, texts = rolled[fresh], texts[fresh]
    return rolled, np.searchsorted(texts, np.arange(len(words) + 1))
