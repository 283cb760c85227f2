"""Language identification by unigrams of vocabulary pieces, summed over all segmentations.

A fixed public vocabulary gives the pieces.  For each language, every piece has a probability.
The likelihood of a word is the sum, over all ways to cut it into pieces, of the product of
their probabilities.  The forward algorithm finds that sum in one pass over the word:

    total[end] = sum over pieces that end there of total[start of the piece] * probability

A document's likelihood is the product over its words, and its score is the probability of the
best language when all are equally likely beforehand.  Words are scored in bulk, every
distinct word of a block of texts once.

A place in a word that no piece spans cuts the sum into two factors, so the parts on both sides are
summed side by side.  Texts without spaces, which are one long word, gain most from that.

The probabilities are learned from a bounded sample of documents of each language by
expectation and maximisation over all segmentations.  Spark counts the words of the sampled
documents' whole texts; one task for each language learns from its distinct words and their counts.

Text is read in lower case; ASCII characters other than letters separate words.  Defined
results: a null text, or one without a letter, has the language ``und`` and the score 0.
Equally likely languages are decided by the order of their names.  Without any learned
language every text is ``und``.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from livegate.llm.common import text_blocks
from livegate.llm.word_hashes import WordHasher, odd_numbers, text_bytes

UNKNOWN = "und"
SAMPLE_DOCUMENTS = 400  # of each language, about
ROUNDS = 4
RESCALE = 16  # bytes of a word after which its likelihoods are scaled anew, so that they stay within doubles
SMOOTHING = 0.5  # times that a piece counts as seen without being seen
BLOCK_BYTES = 1 << 18
GROUP_BYTES = 1 << 16  # of words that are cut into pieces together; takes some 500 times as much memory
KNOWN_WORDS = 200_000

_ASCII_LETTERS = np.isin(np.arange(256), [*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)])
NOT_LETTERS = ~(_ASCII_LETTERS | (np.arange(256) >= 0x80))
SEPARATORS = r"[\x00-\x60\x7B-\x7F]+"  # the same in lower-case text
_BYTE_KEYS, _BASE = odd_numbers(30, 256), int(odd_numbers(31, 1)[0])


class Vocabulary(NamedTuple):
    keys: np.ndarray  # sorted 64-bit hashes of the pieces
    longest: int  # bytes of the longest piece


def vocabulary(rank_file: str) -> Vocabulary:
    """The pieces of a rank file that can be part of a word, single bytes included.

    A piece that begins with a space stands for the same letters without it.
    """
    with open(rank_file, "rb") as file:
        pieces = {base64.b64decode(line.split()[0]).lower().removeprefix(b" ") for line in file if line.strip()}
    pieces |= {bytes([b]) for b in range(256)}
    kept = [p for p in pieces if p and not NOT_LETTERS[np.frombuffer(p, "uint8")].any()]
    values = _BYTE_KEYS.tolist()
    keys = [sum(values[b] * pow(_BASE, i, 1 << 64) for i, b in enumerate(reversed(p))) % (1 << 64) for p in kept]
    return Vocabulary(np.unique(np.array(keys, "uint64")), max(map(len, kept)))


class Lattice:
    """All pieces that occur in a group of words, by the place where they end.

    Words are cut into parts where no piece spans the cut.  A part of n bytes has n + 1 slots, one
    for each place where it can be cut.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, pieces: Vocabulary):
        sizes, self.longest = ends - starts, pieces.longest
        first = np.cumsum(sizes) - sizes
        place = np.arange(sizes.sum()) - np.repeat(first, sizes)  # of each byte in its word
        letters = _BYTE_KEYS[data[np.repeat(starts, sizes) + place]]
        end, key, power, found = np.arange(len(place)), np.zeros(len(place), "uint64"), 1, []
        spans = np.zeros(len(place) + 1, "int64")  # pieces that begin less those that end to span the place before a byte
        for size in range(1, pieces.longest + 1):
            inside = place[end] >= size - 1
            end, key = end[inside], key[inside]
            if not len(end):
                break
            key = key + letters[end - size + 1] * np.uint64(power)
            power = power * _BASE % (1 << 64)
            at = np.minimum(np.searchsorted(pieces.keys, key), len(pieces.keys) - 1)
            match = np.flatnonzero(pieces.keys[at] == key)
            found.append((end[match], np.full(len(match), size), at[match]))
            spans[end[match] - size + 2] += 1  # each place once, as sizes are equal
            spans[end[match] + 1] -= 1
        heads = np.flatnonzero(np.cumsum(spans[:-1]) == 0)  # includes the beginning of every word
        self.lengths = np.diff(heads, append=len(place))
        self.word_parts = np.searchsorted(heads, first)
        self.by_length = np.argsort(self.lengths, kind="stable")
        self.first = heads + np.arange(len(heads))
        self.last = self.first + self.lengths
        self.slots = int(self.last[-1]) + 1
        part = np.repeat(np.arange(len(heads)), self.lengths)

        byte, size, piece = (np.concatenate(each) for each in zip(*found))
        step = byte - heads[part[byte]]  # bytes of the part before the piece's last one
        order = np.lexsort((byte, step))
        self.ends, self.piece = (byte + part[byte] + 1)[order], piece[order]
        self.starts = self.ends - size[order]
        # The pieces that end at the n-th byte of any part, and among them the first of each part.
        self.steps = np.searchsorted(step[order], np.arange(self.lengths.max() + 1))
        self.heads = np.flatnonzero(np.diff(self.ends, prepend=-1))
        self.head_steps = np.searchsorted(self.heads, self.steps)

    def forward(self, probabilities: np.ndarray, shares: np.ndarray | None = None) -> np.ndarray:
        """Log likelihood of every word under every column of ``probabilities``.

        ``shares`` receives how likely each piece is the last one before its end.
        """
        totals = np.zeros((self.slots, probabilities.shape[1]))
        totals[self.first] = 1
        logs = np.zeros((len(self.first), probabilities.shape[1]))
        lengths = self.lengths[self.by_length]
        for n in range(len(self.steps) - 1):
            if n and n % RESCALE == 0:
                open_ = self.by_length[np.searchsorted(lengths, n, side="right") :]
                now = self.first[open_] + n
                scale = totals[now]
                logs[open_] += np.log(scale)
                for back in range(min(n + 1, self.longest)):
                    totals[now - back] /= scale
            some = slice(self.steps[n], self.steps[n + 1])
            heads = self.heads[self.head_steps[n] : self.head_steps[n + 1]]
            ways = totals[self.starts[some]] * probabilities[self.piece[some]]
            totals[self.ends[heads]] = np.add.reduceat(ways, heads - some.start)
            if shares is not None:
                shares[some] = (ways / totals[self.ends[some]])[:, 0]
        return np.add.reduceat(logs + np.log(totals[self.last]), self.word_parts)

    def expected_counts(self, times: np.ndarray, probabilities: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all segmentations of the words by their likelihood."""
        used = np.zeros(len(self.ends))
        self.forward(probabilities[:, None], used)
        cuts = np.zeros(self.slots)  # how often a part is cut there
        cuts[self.last] = np.repeat(times, np.diff(self.word_parts, append=len(self.last)))
        for n in reversed(range(len(self.steps) - 1)):
            some = slice(self.steps[n], self.steps[n + 1])
            used[some] *= cuts[self.ends[some]]
            cuts[self.starts[some]] += used[some]
        return np.bincount(self.piece, used, len(probabilities))


def lattices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, pieces: Vocabulary) -> Iterator[tuple[np.ndarray, Lattice]]:
    """Words of similar length together, with their places."""
    order = np.argsort(ends - starts, kind="stable")
    group = np.cumsum((ends - starts)[order]) // GROUP_BYTES
    for part in np.split(order, np.flatnonzero(np.diff(group)) + 1) if len(order) else []:
        yield part, Lattice(data, starts[part], ends[part], pieces)


def learn(words: pa.Array, times: np.ndarray, pieces: Vocabulary, rounds: int = ROUNDS) -> np.ndarray:
    """The probability of every piece in a language whose distinct ``words`` occur so many ``times``."""
    data, bounds = text_bytes(words)
    full = np.flatnonzero(np.diff(bounds))
    starts, ends, times = bounds[full], bounds[full + 1], times[full]
    n = len(pieces.keys)
    probabilities = np.full(n, 1 / n)
    for _ in range(rounds):  # lattices are built anew each time, as those of all words may not fit in memory
        groups = lattices(data, starts, ends, pieces)
        counts = sum((lattice.expected_counts(times[place], probabilities) for place, lattice in groups), np.zeros(n))
        probabilities = (counts + SMOOTHING) / (counts.sum() + SMOOTHING * n)
    return probabilities


def lower(text: Column | str) -> Column:
    return F.coalesce(F.lower(text), F.lit(""))


def learn_languages(docs: DataFrame, rank_file: str, text: str = "text", lang: str = "lang", key: str = "doc_id") -> DataFrame:
    """``lang`` and its piece ``probabilities``, from a sample of the rows with a language."""
    pieces = vocabulary(rank_file)
    known = docs.where(F.col(lang).isNotNull())
    shares = [(row[0], SAMPLE_DOCUMENTS / row[1]) for row in known.groupBy(lang).count().collect()]
    shares = docs.sparkSession.createDataFrame(shares, "lang string, share double")  # a row for each language
    place = (F.xxhash64(F.lit(5), key) / 2.0**64) + 0.5  # spreads documents evenly over 0 to 1
    sample = known.select(F.col(lang).alias("lang"), F.col(text).alias("text"), place.alias("place"))
    sample = sample.join(F.broadcast(shares), "lang").where("place < share")
    sample = sample.groupBy("lang", "place").agg(lower(F.min("text")).alias("text"))  # repeated rows count once
    words = sample.select("lang", F.explode(F.split("text", SEPARATORS)).alias("word"))
    words = words.groupBy("lang", "word").agg(F.count("*").alias("times"))  # "" keeps a language without words

    def run(table: pa.Table) -> pa.Table:
        words = table.column("word").cast(pa.large_string()).combine_chunks()
        words = words.chunk(0) if isinstance(words, pa.ChunkedArray) else words
        found = learn(words, table.column("times").to_numpy(), pieces)
        return pa.table({"lang": table.column("lang").slice(0, 1), "probabilities": pa.array([found.tolist()], pa.list_(pa.float64()))})

    return words.groupBy("lang").applyInArrow(run, "lang string, probabilities array<double>")


class Scorer:
    """Log likelihoods of the words seen so far; starts anew when there are many."""

    def __init__(self, pieces: Vocabulary, probabilities: np.ndarray):
        self.pieces, self.probabilities = pieces, probabilities
        self.hasher = WordHasher(NOT_LETTERS)
        self.clear()

    def clear(self) -> None:
        self.known, self.logs = np.zeros(0, "uint64"), np.zeros((0, self.probabilities.shape[1]))

    def score(self, column: pa.Array) -> np.ndarray:
        """Log likelihood of every text under every language."""
        data, bounds = text_bytes(column)
        words = self.hasher.words(data, bounds)
        if len(self.known) > KNOWN_WORDS:
            self.clear()
        hashes, first, place = np.unique(words.hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, hashes)
        old = np.zeros(len(hashes), bool)
        if len(self.known):
            old = self.known[np.minimum(at, len(self.known) - 1)] == hashes
        logs = np.zeros((len(hashes), self.probabilities.shape[1]))
        logs[old] = self.logs[at[old]]
        new = np.flatnonzero(~old)
        for group, lattice in lattices(data, words.starts[first[new]], words.ends[first[new]], self.pieces):
            logs[new[group]] = lattice.forward(self.probabilities)
        self.known = np.insert(self.known, at[new], hashes[new])
        self.logs = np.insert(self.logs, at[new], logs[new], axis=0)
        text = np.repeat(np.arange(len(column)), np.diff(words.bounds))
        return np.stack([np.bincount(text, each[place], len(column)) for each in logs.T], axis=1)


def identify(
    docs: DataFrame, models: DataFrame, rank_file: str, text: str = "text", lang: str = "lang_pred", score: str = "score"
) -> DataFrame:
    """Add ``lang`` and ``score`` to every row of ``docs``; columns of these names are replaced.

    ``models`` comes from :func:`learn_languages`.  It holds one row for each language.
    """
    pieces, found = vocabulary(rank_file), sorted(models.collect())
    names = np.array([UNKNOWN, *(row["lang"] for row in found)], object)
    probabilities = np.array([row["probabilities"] for row in found]).reshape(-1, len(pieces.keys)).T
    shared = docs.sparkSession.sparkContext.broadcast((pieces, probabilities))
    kept = [f for f in docs.schema if f.name not in (lang, score)]
    readable = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)) if len(found) else F.lit(False)
    asked = docs.select(*(f.name for f in kept), F.when(readable, lower(text)).alias("_letters"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(*shared.value)
        for block in text_blocks(batches, "_letters", BLOCK_BYTES):
            column = block.column("_letters")
            best, certain = np.zeros(len(column), "int64"), np.zeros(len(column))
            valid = column.is_valid().to_numpy(zero_copy_only=False)
            if valid.any():
                logs = scorer.score(column)
                chance = np.exp(logs - logs.max(axis=1, keepdims=True))
                best = np.where(valid, logs.argmax(axis=1) + 1, 0)
                certain = np.where(valid, 1 / chance.sum(axis=1), 0.0)
            columns = [block.column(f.name) for f in kept]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(names[best], pa.string()), pa.array(certain)], [*(f.name for f in kept), lang, score]
            )

    added = [T.StructField(lang, T.StringType()), T.StructField(score, T.DoubleType())]
    return asked.mapInArrow(run, T.StructType([*kept, *added]))
