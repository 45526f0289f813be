"""Words of whole texts as numpy arrays: places and 64-bit hashes, one Arrow column at a time.

A word is a longest run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return. Hashes depend on the word's bytes alone, so they
agree between tasks, runs and machines. Two different words share a hash about
once in 2^54 pairs; operators that need certainty compare the words themselves.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLANKS = b"\x20\x09\x0a\x0b\x0c\x0d"
BLOCK_BYTES = 1 << 17

WORD_KINDS = np.ones(256, np.uint8)
WORD_KINDS[list(BLANKS)] = 0
_BYTE_CODES = np.random.default_rng(20240607).integers(1, 2**64, 256, np.uint64) | np.uint64(1)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15 | 2, 0xD1342543DE82EF95 | 2


class _Powers:
    """Powers of an odd base and of its inverse modulo 2^64, grown as needed."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), 1024)
            self.up, self.down = (self._table(b, size) for b in (self.base, self.inverse))
        return self.up[:n], self.down[:n]

    @staticmethod
    def _table(base: int, size: int) -> np.ndarray:
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)


_byte_powers, _word_powers = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0x9FB21C651E98DF25)
    return values ^ (values >> np.uint64(32))


class Words(NamedTuple):
    """The words of one column of texts, in reading order.

    ``data`` holds the texts' UTF-8 bytes end to end; ``start`` and ``end`` are
    places in it. The words of row ``i`` are those from ``first[i]`` up to
    ``first[i + 1]``, and its bytes those from ``row_start[i]`` to ``row_start[i + 1]``.
    """

    data: np.ndarray
    row_start: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    def row(self, i: int) -> slice:
        return slice(self.first[i], self.first[i + 1])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end and each row's start; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, places, data = texts.buffers()
    starts = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def find_words(texts: pa.Array, lower: bool = False, kinds: np.ndarray = WORD_KINDS) -> Words:
    """Find and hash the words of every text; ``lower`` treats A-Z as a-z.

    ``kinds`` gives each byte's kind; a word is a longest run of one kind, and
    bytes of kind 0 belong to none.
    """
    data, row_start = text_bytes(texts)
    kind = np.frombuffer(data.tobytes().translate(kinds.tobytes()), np.uint8)
    changes = np.ones(len(data) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=changes[1:-1])
    changes[row_start] = True
    places = np.flatnonzero(changes)
    in_word = kind[places[:-1]] > 0
    start, end = places[:-1][in_word], places[1:][in_word]
    return Words(data, row_start, start, end, np.searchsorted(start, row_start),
                 _hash_spans(data, start, end, _LOWER_CODES if lower else _BYTE_CODES))


def _hash_spans(data, start, end, codes) -> np.ndarray:
    """Hash data[start:end] for every word, in blocks that keep the working memory small."""
    out, i = np.empty(len(start), np.uint64), 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + BLOCK_BYTES, "right")))
        origin, size = start[i], end[j - 1] - start[i]
        up, down = _byte_powers(int(size) + 1)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(codes[data[origin:end[j - 1]]] * up[:-1], out=sums[1:])
        at, to = start[i:j] - origin, end[i:j] - origin
        out[i:j] = mix((sums[to] - sums[at]) * down[at] + (to - at).astype(np.uint64))
        i = j
    return out


def span_hashes(words: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash the spans ``words[first:last]`` of a sequence of word hashes."""
    up, down = _word_powers(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:-1], out=sums[1:])
    return mix((sums[last] - sums[first]) * down[first] + (last - first).astype(np.uint64))


def run_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hash every run of ``k`` consecutive entries of a sequence of word hashes."""
    starts = np.arange(max(0, len(words) - k + 1))
    return span_hashes(words, starts, starts + k)


def shingle_sets(words: Words, k: int = 5) -> list[np.ndarray]:
    """Sorted distinct hashes of every document's ``k``-word shingles, as parts of one array.

    A shorter document has one shingle, its whole sequence; an empty one has none.
    """
    first, last = words.first[:-1], words.first[1:]
    short = np.flatnonzero((last > first) & (last - first < k))
    # A place for every word, so that even the shortest document has one for its shingle.
    runs = np.zeros(len(words.hash), np.uint64)
    full = run_hashes(words.hash, k)
    runs[:len(full)] = full
    runs[first[short]] = span_hashes(words.hash, first[short], last[short])
    size = np.where(last - first >= k, last - first - k + 1, np.minimum(last - first, 1))
    for a, b in zip(first.tolist(), (first + size).tolist(), strict=True):
        runs[a:b].sort()
    distinct = np.ones(len(runs), bool)
    np.not_equal(runs[1:], runs[:-1], out=distinct[1:])
    distinct[first[size > 0]] = True
    # Runs that reach into the next document are no shingles.
    edges = np.zeros(len(runs) + 1, np.int8)
    edges[first[size > 0]] += 1
    np.subtract.at(edges, (first + size)[size > 0], 1)
    distinct &= np.cumsum(edges[:-1], dtype=np.int8) > 0
    found = runs[distinct]
    ends = np.concatenate([[0], np.cumsum(distinct)])[words.first].tolist()
    return [found[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
