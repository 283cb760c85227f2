"""Stretches of a text that repeat a sequence of words over and over, and the text without them.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are the same), at least
6 words and 4 periods long, that no neighbouring word extends.  Runs are found at dyadic scales.
At scale ``b`` the words are cut into blocks of ``b``; every run with a period from ``b`` to ``2b - 1``
holds a whole block that occurs again one period later.  The sum of squared differences between a
block and each place of the window after it, computed as a convolution by a number-theoretic
transform, is zero where the block occurs.  Each such distance seeds an extension to both sides,
which compares the words themselves, so a sum that is zero by chance does no harm.

Two exact sieves keep this cheap.  A block can only lie behind the first period of a run if each of
its words occurred less than ``2b`` words before.  And a block inside a run of a much smaller period
recurs at many distances, of which only those that carry an end of that run to an end of another
run can be a longer run's period.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from livegate.llm.common import text_blocks
from livegate.llm.word_hashes import WHITE_SPACE, text_bytes

MIN_WORDS, MIN_PERIODS = 6, 4
BLOCK_BYTES = 1 << 20  # of text whose words are searched together
CELLS = 1 << 17  # words that are transformed together
RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType(), False) for name in ("start", "length", "period")]), False)

# A prime below 2^31 with roots of unity of order 2^27, and a number that generates all its residues.
PRIME, GENERATOR = 15 * 2**27 + 1, 31


def _residue(x: np.ndarray) -> np.ndarray:
    return x - x // np.uint64(PRIME) * np.uint64(PRIME)


def _less_prime(x: np.ndarray) -> np.ndarray:
    """Residues of sums below twice the prime: a difference below zero wraps to a huge number."""
    return np.minimum(x, x - np.uint64(PRIME))


@cache
def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // size * (-1 if inverse else 1), PRIME)
    powers = np.ones(1, "uint64")
    while len(powers) < size // 2:
        powers = np.concatenate([powers, _residue(powers * np.uint64(pow(root, len(powers), PRIME)))])
    return powers


def _transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, in bit-reversed order."""
    size = half = rows.shape[1]
    while half > 1:
        half //= 2
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        turned = _residue((a + (np.uint64(PRIME) - b)) * _roots(size, False)[:: size // (2 * half)])
        rows = np.stack([_less_prime(a + b), turned], axis=2).reshape(len(rows), size)
    return rows


def _back(rows: np.ndarray) -> np.ndarray:
    """The rows that ``_transform`` gives these for."""
    size, half = rows.shape[1], 1
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], _residue(pairs[:, :, 1] * _roots(size, True)[:: size // (2 * half)])
        rows = np.stack([_less_prime(a + b), _less_prime(a + (np.uint64(PRIME) - b))], axis=2).reshape(len(rows), size)
        half *= 2
    return _residue(rows * np.uint64(pow(size, -1, PRIME)))


def _recurrences(codes: np.ndarray, squares: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``size`` words from ``starts`` and their distances from ``size`` to ``2 * size - 1`` without mismatch.

    ``codes`` ends with a code that no word has; ``squares`` are sums of squares before each word.
    """
    end = len(codes) - 1
    found_starts, found_distances = [], []
    for first in range(0, len(starts), max(1, CELLS // (2 * size))):
        own = starts[first : first + max(1, CELLS // (2 * size)), None]
        block = np.zeros((len(own), 2 * size), "uint64")
        block[:, :size] = codes[own + np.arange(size - 1, -1, -1)]
        window = codes[np.minimum(own + size + np.arange(2 * size), end)]
        products = _back(_residue(_transform(block) * _transform(window)))[:, size - 1 : 2 * size - 1]
        place = own + size + np.arange(size)
        both = squares[own + size] - squares[own] + squares[np.minimum(place + size, end)] - squares[np.minimum(place, end)]
        row, shift = np.nonzero((_residue(both) == _residue(np.uint64(2) * products)) & (place + size <= end))
        found_starts.append(own[row, 0])
        found_distances.append(shift + size)
    return np.concatenate(found_starts), np.concatenate(found_distances)


def _same(codes: np.ndarray, at: int, distance: int, step: int) -> int:
    """How many words from ``at`` on, in direction ``step``, equal the word ``distance`` later."""
    length, chunk = 0, 32
    limit = len(codes) - distance - at if step > 0 else at + 1
    while length < limit:
        chunk = min(2 * chunk, limit - length)
        low = at + length if step > 0 else at - length - chunk + 1
        differ = codes[low : low + chunk] != codes[low + distance : low + distance + chunk]
        if differ.any():
            return length + int(differ.argmax() if step > 0 else differ[::-1].argmax())
        length += chunk
    return length


class _ShortRuns:
    """Runs whose period is at most a quarter of a block: at most one of them holds a given block."""

    def __init__(self, found: dict[tuple[int, int], int], size: int):
        runs = np.array(sorted((s, e) for (s, e), q in found.items() if 4 * q <= size <= e - s), "int64").reshape(-1, 2)
        self.starts, self.ends = np.concatenate([[-1], runs[:, 0]]), np.concatenate([[-1], runs[:, 1]])

    def holding(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The number of the run that holds the words from ``low`` to ``high``, or 0."""
        run = np.searchsorted(self.starts, low, "right") - 1
        return np.where(self.ends[run] >= high, run, 0)

    def can_seed(self, starts: np.ndarray, distances: np.ndarray, size: int) -> np.ndarray:
        a = self.holding(starts, starts + size)
        b = self.holding(starts + distances, starts + distances + size)
        carried = (self.starts[b] - self.starts[a] == distances) | (self.ends[b] - self.ends[a] == distances)
        return (a == 0) | (b == 0) | ((a != b) & carried)


def find_runs(codes: np.ndarray) -> np.ndarray:
    """``start, length, period`` of every run of a sequence of non-negative codes, by start, then period."""
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    again = codes[order[1:]] == codes[order[:-1]]
    since = np.full(n, n, "int64")  # words since the last occurrence of the same word
    since[order[1:][again]] = np.diff(order)[again]
    values = np.append(codes, codes.max(initial=0) + 1).astype("uint64")
    squares = np.concatenate([np.zeros(1, "uint64"), np.cumsum(_residue(values[:-1] * values[:-1]))])
    found: dict[tuple[int, int], int] = {}
    size = 1
    while MIN_PERIODS * size <= n:
        short = _ShortRuns(found, size)
        recent = np.logical_and.reduceat(since < 2 * size, np.arange(0, n // size * size, size))
        starts = np.flatnonzero(recent[: n // size]) * size
        starts = starts[(starts + 2 * size <= n) & (short.holding(starts, np.minimum(starts + 3 * size, n)) == 0)]
        if len(starts):
            starts, distances = _recurrences(values, squares, starts, size)
            usable = short.can_seed(starts, distances, size)
            starts, distances = starts[usable], distances[usable]
            order = np.lexsort((starts, distances))
            starts, distances = starts[order], distances[order]
            at = 0
            while at < len(starts):
                seed, period = int(starts[at]), int(distances[at])
                last = seed + _same(codes, seed, period, 1)
                if last >= seed + size:
                    first = seed - (_same(codes, seed - 1, period, -1) if seed else 0)
                    if last + period - first >= max(MIN_WORDS, MIN_PERIODS * period):
                        found.setdefault((first, last + period), period)  # a multiple of a period gives the same stretch
                # Further blocks of the same stretch say nothing new.
                until = at + int(np.searchsorted(distances[at:], period, "right"))
                at += max(1, int(np.searchsorted(starts[at:until], last - size, "right")))
        size *= 2
    runs = sorted((first, last - first, period) for (first, last), period in found.items())
    return np.array(runs, "int64").reshape(-1, 3)


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of texts begin and end in their bytes; no word spans two texts."""
    inside = ~WHITE_SPACE[data]
    breaks = np.zeros(len(data) + 1, bool)
    breaks[bounds] = True
    before, after = np.concatenate([[False], inside]), np.concatenate([inside, [False]])
    return np.flatnonzero(after & (~before | breaks)), np.flatnonzero(before & (~after | breaks))


def _codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number for every word, the same for equal words."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype("int64")
    letters = data[~WHITE_SPACE[data]]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return words.dictionary_encode().indices.to_numpy()


def _search(column: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text and the texts without repeated periods."""
    data, bounds = text_bytes(column)
    starts, ends = _words(data, bounds)
    first = np.searchsorted(starts, bounds)  # word of each text
    n, texts = len(starts), len(column)
    # One code that occurs nowhere else stands between texts, so that no run spans two of them.
    place = np.arange(n) + np.repeat(np.arange(texts), np.diff(first))
    codes = np.arange(n + texts, dtype="int64") + n
    codes[place] = _codes(data, starts, ends)
    runs = find_runs(codes)
    owner = np.searchsorted(first[:-1] + np.arange(texts), runs[:, 0], "right") - 1
    dropped = np.zeros(n + texts + 1, "int32")
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(dropped)[place] == 0
    runs[:, 0] -= first[owner] + owner
    values = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in range(3)], fields=list(pa.struct(
        [pa.field(name, pa.int64(), False) for name in ("start", "length", "period")])))
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(texts + 1)), pa.int32()), values)

    # Kept words stay where they are, each but a text's last followed by the white space after it, as a space.
    text = np.repeat(np.arange(texts), np.diff(first))[kept]
    starts, ends = starts[kept], ends[kept]
    marks = np.zeros(len(data) + 1, "int8")
    marks[starts] += 1
    marks[ends] -= 1
    mask = np.cumsum(marks[:-1], dtype="int8").astype(bool)
    followed = np.append(text[1:] == text[:-1], False)[: len(text)]
    mask[ends[followed]] = True
    data = data.copy()
    data[ends[followed]] = 0x20
    sizes = np.concatenate([[0], np.cumsum(ends - starts + followed)])
    offsets = sizes[np.searchsorted(text, np.arange(texts + 1))].astype("int64")
    collapsed = pa.Array.from_buffers(pa.large_string(), texts, [None, pa.py_buffer(offsets), pa.py_buffer(data[mask])])
    return lists, collapsed


def collapse_runs(docs: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """Add the periodic runs of every text and the text without their repetitions.

    ``runs`` is an array of ``start`` (number of the first word, from 0), ``length`` and ``period`` in
    words, by start, then period.  ``collapsed`` holds the words that no run contains after its first
    period, joined by one space.  Words are separated by ASCII white space and compared as written.

    A null or empty text has no runs and an empty ``collapsed``.  Repeated rows stay as they are, and
    columns with these two names are replaced.
    """
    kept = docs.drop(runs, collapsed)
    schema = T.StructType([*kept.schema.fields, T.StructField(runs, RUNS, False), T.StructField(collapsed, T.StringType(), False)])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text, BLOCK_BYTES):
            columns = _search(block.column(text))
            yield pa.RecordBatch.from_arrays([*block.columns, *columns], names=[*block.schema.names, runs, collapsed])

    return kept.mapInArrow(search, schema)
