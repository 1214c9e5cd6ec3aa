"""Words of a whole Arrow text column at once, found and coded with NumPy on the UTF-8 bytes.

A *word* is a longest run of bytes that a table of 256 flags accepts, so every
rule made of ASCII separators works on any language. Nothing here loops over
words or characters in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Text is taken in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 2 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

# Everything but ASCII white space.
NOT_BLANK = np.ones(256, dtype=bool)
NOT_BLANK[[0x20, *range(0x09, 0x0E)]] = False

# ASCII letters and digits, and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split a text column into (bytes, row offsets) slices of about ``size`` bytes; nulls are empty texts."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def find_words(data: np.ndarray, rows: np.ndarray, accepted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges of all words and, per row, the number of its first word.

    Returns ``(starts, ends, bounds)``: row ``i`` has words ``bounds[i]`` to
    ``bounds[i + 1]``. A word never crosses from one row into the next.
    """
    inside = accepted[data]
    edges = rows[(rows > 0) & (rows < len(data))]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[edges] = inside[edges]
    closes[:-1] &= ~inside[1:]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, rows)


def _grow(size: int) -> None:
    global _powers, _inverses
    if len(_powers) < size:
        steps = np.full(size, _BASE, dtype=np.uint64)
        back = np.full(size, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
        steps[0] = back[0] = 1
        _powers, _inverses = np.cumprod(steps), np.cumprod(back)


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit code per word: equal words have equal codes, in every task and run.

    The code is a polynomial in the word's bytes, read off running sums, then mixed.
    """
    codes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(starts, base + SLICE_BYTES)))
        part = data[base : ends[last - 1]]
        _grow(len(part) + 1)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * _powers[: len(part)], out=sums[1:])
        here = starts[first:last] - base
        codes[first:last] = (sums[ends[first:last] - base] - sums[here]) * _inverses[here]
        first = last
    codes ^= codes >> np.uint64(32)
    codes *= np.uint64(0xD6E8FEB86659FD93)
    codes ^= codes >> np.uint64(32)
    return codes


def code_of(word: str) -> int:
    """The code that ``word_codes`` gives to one word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(word_codes(data, np.array([0]), np.array([len(data)]))[0])
