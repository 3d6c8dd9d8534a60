"""Words of many texts at once, as numpy arrays of 64-bit hashes.

A word is a run of bytes that are not separators in UTF-8.  Its hash ignores
the case of A-Z only and does not depend on the machine or on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

#: Bytes of text that are hashed at a time; this bounds the memory of the arrays.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

#: Space and the control characters from tab to carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Every ASCII character but letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass
class Words:
    """``hash``, ``start`` and ``end`` (byte offsets in ``data``) of each word;
    text ``i`` has the words from ``bounds[i]`` to ``bounds[i + 1]``."""

    data: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@cache
def _byte_values() -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    up = np.full(n, _BASE, np.uint64)
    down = np.full(n, pow(_BASE, -1, _MASK + 1), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span; spans are in order and don't overlap."""
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        first = start[i]
        k = max(i + 1, int(np.searchsorted(end, first + BLOCK_BYTES, "right")))
        size = int(end[k - 1] - first)
        up, down = _powers(max(BLOCK_BYTES, 1 << (size - 1).bit_length()))
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(_byte_values()[data[first : end[k - 1]]] * up[:size], out=total[1:])
        a = start[i:k] - first
        out[i:k] = (total[end[i:k] - first] - total[a]) * down[a]
        i = k
    return mixed(out)


def split_words(texts: Sequence[str | None], separators: np.ndarray) -> Words:
    """The words of ``texts``; a null text has none."""
    coded = [(t or "").encode() for t in texts]
    data = np.frombuffer(b"\n" + b"\n".join(coded) + b"\n", np.uint8)
    edges = np.flatnonzero(np.diff(separators[data].view(np.int8))) + 1
    start, end = edges[::2], edges[1::2]
    offsets = np.cumsum([1, *(len(c) + 1 for c in coded)])
    return Words(data, span_hashes(data, start, end), start, end, np.searchsorted(start, offsets))


def blocks(texts: Sequence[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` of about :data:`BLOCK_BYTES` characters, or of one longer text."""
    begin = size = 0
    for i, t in enumerate(texts):
        size += len(t or "") + 1
        if size >= BLOCK_BYTES:
            yield begin, i + 1
            begin, size = i + 1, 0
    if begin < len(texts):
        yield begin, len(texts)


def n_grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive values; empty when there are fewer."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out = out * np.uint64(_BASE) + hashes[k : k + count]
    return mixed(out)
