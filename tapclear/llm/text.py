"""Words and word windows of many texts at once, as numpy arrays over their UTF-8 bytes.

Python tasks get texts in Arrow batches. Everything here works on a run of texts of about a
megabyte, so a task's memory doesn't depend on how many texts a batch holds; a single longer
text forms a run of its own.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RUN_BYTES = 1 << 20
#: Bytes hashed at once; the arrays that this needs take eight times as much each.
HASH_BYTES = 1 << 18

#: Bytes that end a word in a text split at ASCII white space.
BLANKS = np.zeros(256, bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes that are no part of a word made of ASCII letters, digits and non-ASCII characters.
PUNCTUATION = np.ones(256, bool)
PUNCTUATION[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

_LOWER = np.arange(256)
_LOWER[0x41:0x5B] += 0x20
_BYTE_VALUES = np.random.default_rng(20240115).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_ODD = np.random.default_rng(7).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class _Powers:
    """Powers of an odd number modulo 2**64 and of its inverse, as far as any run has needed them."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) <= n:
            size = max(n + 1, HASH_BYTES + 1)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls.up, cls.down


@dataclass
class Words:
    """The words of a run of texts, in order.

    ``data`` holds the texts' bytes one after another and ``offsets`` where each begins. Word i
    is ``data[starts[i]:ends[i]]``; the words of text d are those from ``first[d]`` up to
    ``first[d + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, lower: bool = True) -> np.ndarray:
        """A 64-bit hash of each word's bytes, with A-Z as a-z if ``lower``."""
        values = _BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES
        out, k = np.empty(len(self.starts), np.uint64), 0
        while k < len(out):
            begin = self.starts[k]
            end = max(k + 1, int(np.searchsorted(self.ends, begin + HASH_BYTES, "right")))
            part = self.data[begin : self.ends[end - 1]]
            up, down = _Powers.to(len(part))
            total = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(values[part] * up[: len(part)], out=total[1:])
            starts = self.starts[k:end] - begin
            out[k:end] = (total[self.ends[k:end] - begin] - total[starts]) * down[starts]
            k = end
        return mix(out)

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words, and the word that each begins with.

        A text of fewer words, but at least one, has one window: all its words.
        """
        n = len(hashes)
        end = np.repeat(self.first[1:], self.counts)
        at = np.arange(n)
        out = np.zeros(n, np.uint64)
        for k in range(min(size, n)):
            part = hashes[k:] * _ODD[k]
            part[at[: n - k] + k >= end[: n - k]] = 0
            out[: n - k] += part
        keep = at + size <= end
        keep[self.first[:-1][self.counts > 0]] = True
        begin = np.flatnonzero(keep)
        return mix(out[begin]), begin


def find_words(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = BLANKS) -> Words:
    """Words are the longest runs of bytes that aren't in ``gaps``, within one text."""
    inside = ~gaps[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[:-1][np.diff(offsets) > 0]
    opens[edges] = inside[edges]
    closes[edges[1:] - 1] = inside[edges[1:] - 1]
    starts = np.flatnonzero(opens)
    return Words(data, offsets, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in a row and where each begins; a null counts as an empty text."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


@cache
def _trim():
    """The C library's call that gives free memory back to the system; not all libraries have it."""
    return getattr(ctypes.CDLL(None), "malloc_trim", lambda _: 0)


def give_back_memory() -> None:
    """Return what a worker has freed, so that workers waiting for their next task don't hold it."""
    pa.default_memory_pool().release_unused()
    _trim()(0)


def runs(texts: pa.Array, most: int = RUN_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of texts of up to ``most`` bytes together (or one longer text).

    Yields the rows of each run, their bytes and the offsets of the texts in them.
    """
    data, offsets = text_bytes(texts)
    begin = 0
    while begin < len(offsets) - 1:
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + most, "right")) - 1)
        yield slice(begin, end), data[offsets[begin] : offsets[end]], offsets[begin : end + 1] - offsets[begin]
        begin = end
    give_back_memory()


def total_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over each text's part, which begins at ``first[d]``."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]
