"""Words and word windows of text columns, hashed in bulk with numpy.

Spark hands a task its rows as Arrow batches; the functions here look at the
UTF-8 bytes of a batch's text column as one array and hash every word, and
every window of consecutive words, without a Python loop over words. Words
are the runs of bytes that are not separators; ASCII letters are lower-cased.
Bytes of multi-byte characters are never separators.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Bytes of text looked at together, which bounds a task's working memory
#: (a longer text is still taken whole).
SLICE_BYTES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_JOIN = np.uint64(0xD6E8FEB86659FD93)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes so that any subset of them is random."""
    x = (x ^ (x >> np.uint64(32))) * _JOIN
    x = (x ^ (x >> np.uint64(29))) * _STEP
    return x ^ (x >> np.uint64(32))


def _power(kind: str, base: np.uint64, size: int) -> np.ndarray:
    """base**0 ... base**(size - 1) modulo 2**64, kept between calls."""
    if len(_powers[kind]) < size:
        steps = np.full(max(size, SLICE_BYTES), base)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind][:size]


@dataclass
class Words:
    """The words of some rows: hashes, byte spans and first word per row."""

    hashes: np.ndarray  # one per word
    starts: np.ndarray  # first byte of each word, in the slice
    ends: np.ndarray  # byte after each word
    first: np.ndarray  # index of each row's first word; one entry more than rows

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all windows of ``size`` words, and their first index per row.

        A row with fewer words, but not none, has one window: all its words.
        """
        n = np.diff(self.first)
        per_row = np.where(n >= size, n - size + 1, np.minimum(n, 1))
        first = np.concatenate([[0], np.cumsum(per_row)])
        row = np.repeat(np.arange(len(n)), per_row)
        at = self.first[row] + np.arange(first[-1]) - first[row]
        length = np.minimum(n, size)[row]
        out = self.hashes[at] if len(at) else np.zeros(0, np.uint64)
        for k in range(1, size):
            more = length > k
            if more.all():
                out = mix(out * _STEP + self.hashes[at + k])
            else:
                out[more] = mix(out[more] * _STEP + self.hashes[at[more] + k])
        return mix(out + length.astype(np.uint64)), first

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of runs of words, each from word ``starts[i]`` up to, without, ``ends[i]``."""
        total = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(self.hashes * _power("up", _STEP, len(self.hashes)), out=total[1:])
        return mix((total[ends] - total[starts]) * _power("down", _BACK, len(self.hashes))[starts])


def find_words(data: np.ndarray, offsets: np.ndarray, separators: bytes = WHITE_SPACE, alone: bytes = b"") -> Words:
    """The words of rows whose texts are ``data[offsets[i]:offsets[i + 1]]``.

    Each of the bytes ``alone`` is a word by itself.
    """
    size = len(data)
    if not size:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64))
    between = np.zeros(256, bool)
    between[list(separators)] = True
    inside = ~between[data]
    new = np.zeros(size + 1, bool)
    new[offsets] = True
    if alone:
        own = np.zeros(256, bool)
        own[list(alone)] = True
        marks = np.flatnonzero(own[data])
        new[marks] = new[marks + 1] = True
    starts = np.flatnonzero(inside & (new[:-1] | ~np.concatenate([[False], inside[:-1]])))
    ends = np.flatnonzero(inside & (new[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    total = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[_LOWER[data]] * _power("up", _STEP, size), out=total[1:])
    hashes = mix((total[ends] - total[starts]) * _power("down", _BACK, size)[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut an Arrow text column into (first row, end row, bytes, offsets).

    Each slice holds about ``SLICE_BYTES``; a null counts as an empty text.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end
