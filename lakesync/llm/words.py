"""Words of whole texts as arrays: lower-cased, cut and hashed without a Python step per word.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; only A-Z are lower-cased.  Words are told apart
by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes of text that are cut at a time.
GROUP_BYTES = 1 << 19

SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

_FACTOR = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(n: int, factor: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.multiply.accumulate(np.full(n, factor, np.uint64))])


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial hashes of the bytes, from which :func:`hashes` takes those of any stretch."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * _powers(_rounded(len(data)), _FACTOR)[:len(data)])])


def hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the stretches, equal for equal bytes wherever they stand."""
    back = _powers(_rounded(len(sums)), pow(_FACTOR, -1, 1 << 64))[starts]
    return mixed((sums[ends] - sums[starts]) * back + (ends - starts).astype(np.uint64))


def _rounded(n: int) -> int:
    return max(2 * GROUP_BYTES, 1 << n.bit_length())


@dataclass(frozen=True)
class Words:
    """The words of some consecutive texts; those of text ``i`` are ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray


def _cut(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the words of a byte string, a bounded stretch at a time."""
    found, at = [], 0
    while at < len(data):
        stop = min(at + 4 * GROUP_BYTES, len(data))
        part = np.frombuffer(data, np.uint8, stop - at, at)
        if stop < len(data):  # end at a space, or take the rest if there is none
            spaces = np.flatnonzero(SPACES[part[-GROUP_BYTES:]])
            part = part[:len(part) - min(GROUP_BYTES, len(part)) + spaces[-1] + 1] if len(spaces) else np.frombuffer(data, np.uint8, offset=at)
        edges = np.flatnonzero(np.diff(SPACES[part], prepend=True, append=True))
        starts, ends = edges[::2], edges[1::2]
        found.append((starts + at, ends + at, hashes(prefix_sums(part), starts, ends)))
        at += len(part)
    empty = np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (empty, empty, np.zeros(0, np.uint64))


def text_groups(texts: pa.Array) -> Iterator[list[bytes]]:
    """Consecutive texts as UTF-8, null as empty, in groups of about ``GROUP_BYTES``."""
    group, size = [], 0
    for text in texts:
        group.append((text.as_py() or "").encode())
        size += len(group[-1])
        if size >= GROUP_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def cut_words(texts: list[bytes]) -> tuple[Words, bytes, np.ndarray, np.ndarray]:
    """The words of a group, and the joined lower-cased text with the places of the words in it."""
    data = b"\n".join(texts).lower()
    starts, ends, found = _cut(data)
    text_starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return Words(found, np.searchsorted(starts, text_starts)), data, starts, ends


def shingles(words: Words, size: int) -> list[np.ndarray]:
    """Each text's sorted distinct hashes of ``size`` words in a row.

    A text of fewer words has one, of all its words; a text without words has none.
    """
    n = len(words.hashes)
    found = np.zeros(max(0, n - size + 1), np.uint64)
    for k in range(size):
        found = mixed(found * np.uint64(3) + words.hashes[k:k + len(found)])
    sets = []
    for first, stop in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        if stop - first >= size:
            sets.append(np.unique(found[first:stop - size + 1]))
        elif stop > first:
            whole = np.full(1, stop - first, np.uint64)
            for h in words.hashes[first:stop]:
                whole = mixed(whole * np.uint64(5) + h)
            sets.append(whole)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
