"""Finds and hashes the words of a block of texts with array operations.

Words are runs of bytes other than separators, by default ASCII white space, with A-Z read as
lower case.  Long data is worked on in sections that end where a word does, so memory beyond the
words' own hashes and places does not follow the length of a text.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

ODD_MIX = np.uint64(0x9E3779B97F4A7C15)
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
SECTION_BYTES = 1 << 20
_LOWER = np.arange(256, dtype="uint8")
_LOWER[ord("A") : ord("Z") + 1] += 32


def odd_numbers(seed: int, n: int) -> np.ndarray:
    """Random odd 64-bit factors, the same for a seed in every process."""
    return np.random.Generator(np.random.PCG64(seed)).integers(0, 1 << 63, n, "uint64") * np.uint64(2) + np.uint64(1)


_BYTE_VALUES, _BASE = odd_numbers(20, 256), int(odd_numbers(21, 1)[0])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(31))) * ODD_MIX
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) ^ (x >> np.uint64(32))


def _powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor, "uint64")
    out[:1] = 1
    return np.cumprod(out, dtype="uint64")


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after another, and where each text begins and ends."""
    column = column.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(column.buffers()[1], "int64")[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", "uint8")[bounds[0] : bounds[-1]], bounds - bounds[0]


def sections(data: np.ndarray, separators: np.ndarray = WHITE_SPACE) -> list[tuple[int, int]]:
    """Where sections of about ``SECTION_BYTES`` begin and end; no word is in two of them."""
    cuts = [0]
    while cuts[-1] < len(data):
        end = cuts[-1] + SECTION_BYTES
        while end < len(data) and not separators[data[end]]:
            found = np.flatnonzero(separators[data[end : end + SECTION_BYTES]])
            end += int(found[0]) if len(found) else SECTION_BYTES
        cuts.append(min(end, len(data)))
    return list(pairwise(cuts)) or [(0, 0)]


class Words(NamedTuple):
    hashes: np.ndarray
    starts: np.ndarray  # of each word, in bytes
    ends: np.ndarray
    bounds: np.ndarray  # the first word of each text, then the number of words


class WordHasher:
    """Keeps the powers that word hashes need from block to block."""

    def __init__(self, separators: np.ndarray = WHITE_SPACE):
        self.separators = separators
        self.up = self.down = np.zeros(0, "uint64")

    def words(self, data: np.ndarray, bounds: np.ndarray) -> Words:
        found = []
        for start, end in sections(data, self.separators):
            inside = bounds[np.searchsorted(bounds, start) : np.searchsorted(bounds, end, "right")]
            hashes, starts, ends = self._section(data[start:end], inside - start)
            found.append((hashes, starts + start, ends + start))
        hashes, starts, ends = map(np.concatenate, zip(*found))
        return Words(hashes, starts, ends, np.searchsorted(starts, bounds))

    def _section(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if len(self.up) <= len(data):
            self.up, self.down = _powers(_BASE, len(data) + 1), _powers(pow(_BASE, -1, 1 << 64), len(data) + 1)
        inside = ~self.separators[data]
        breaks = np.zeros(len(data) + 1, bool)
        breaks[bounds] = True
        before, after = np.concatenate([[False], inside]), np.concatenate([inside, [False]])
        starts = np.flatnonzero(after & (~before | breaks))
        ends = np.flatnonzero(before & (~after | breaks))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_VALUES[_LOWER[data]] * self.up[: len(data)], dtype="uint64")])
        return mixed((sums[ends] - sums[starts]) * self.down[starts] + (ends - starts).astype("uint64")), starts, ends
