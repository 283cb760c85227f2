"""Text quality by a vote of the nearest labelled documents in a latent-semantic space.

The terms of a text are its words and the shapes of its characters: runs of letters, digits,
spaces and signs, three runs to a term, and whether a word repeats the one before.  Terms
weigh as the square root of their share of the text, so long and short texts compare.  A
truncated singular value decomposition of a bounded sample of labelled documents gives the
latent dimensions.

The sample's vectors and labels are broadcast.  Every document is compared with all of them by
exact cosines, one block of documents at a time, and their labels vote with weights that rise
steeply with similarity.

Defined results: a null text counts as empty; empty texts have a vector of their own and are
scored like any other; without labelled documents every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from livegate.llm.common import text_blocks
from livegate.llm.word_hashes import WordHasher, sections, text_bytes

SAMPLE_DOCUMENTS = 1_500  # with each label, at most
DIMENSIONS = 64
STEEPNESS = 40.0  # of the rise of a vote's weight with the cosine
BLOCK_BYTES = 1 << 18
BLOCK_ROWS = 256

WORD_TERMS = 2_048
WORD_WEIGHT = 0.5


def _character_classes() -> tuple[np.ndarray, int]:
    classes = np.zeros(256, "int64")  # other control characters
    classes[[0x20, 0x09]] = 1
    classes[[0x0A, 0x0D]] = 2
    classes[ord("a") : ord("z") + 1] = classes[0x80:] = 3
    classes[ord("A") : ord("Z") + 1] = 4
    classes[ord("0") : ord("9") + 1] = 5
    kinds = [".", ",;:", "!", "?", "|", "*", "#$%&@", "-_/", "<>()[]{}", "=+\"'`~^\\"]
    for i, signs in enumerate(kinds):
        classes[[ord(c) for c in signs]] = 6 + i
    return classes, 6 + len(kinds)


CLASSES, CLASS_COUNT = _character_classes()
SHAPE_TERMS = CLASS_COUNT**3
TERMS = SHAPE_TERMS + WORD_TERMS + 3  # the last ones: new word, repeated word, no word


class TermCounter:
    """Weighs the terms of a block of texts with array operations, a long text section by section."""

    def __init__(self):
        self.hasher = WordHasher()

    def rows(self, column: pa.Array) -> np.ndarray:
        """One row of term weights for each text."""
        data, bounds = text_bytes(column)
        runs, words = np.zeros(0, "int64"), np.zeros(0, "uint64")
        if len(column) > 1:
            shapes, buckets, repeats, _, _ = self.times(data, bounds, runs, words)
        else:
            shapes = buckets = repeats = 0
            for start, end in sections(data):
                *more, runs, words = self.times(data[start:end], np.array([0, end - start]), runs, words)
                shapes, buckets, repeats = shapes + more[0], buckets + more[1], repeats + more[2]

        def shares(times: np.ndarray) -> np.ndarray:
            return np.sqrt(times / np.maximum(times.sum(axis=1, keepdims=True), 1), dtype="float32")

        no_word = repeats.sum(axis=1, keepdims=True) == 0
        return np.concatenate([shares(shapes), shares(buckets) * WORD_WEIGHT, shares(repeats), no_word], axis=1, dtype="float32")

    def times(self, data: np.ndarray, bounds: np.ndarray, runs: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
        """How often each text has each shape, word bucket, and new or repeated word.

        ``runs`` and ``last`` are the kinds of the two runs and the word before ``data`` where it
        continues a text.  Those that the next section needs are returned after the counts.
        """
        many = len(bounds) - 1
        kinds, text = CLASSES[data], np.repeat(np.arange(many), np.diff(bounds))
        new = np.ones(len(data), bool)
        new[1:] = (kinds[1:] != kinds[:-1]) | (text[1:] != text[:-1])
        if len(runs):
            new[:1] = kinds[:1] != runs[-1]
        kinds, run_text = np.concatenate([runs, kinds[new]]), np.concatenate([np.zeros(len(runs), "int64"), text[new]])
        shapes = (kinds[:-2] * CLASS_COUNT + kinds[1:-1]) * CLASS_COUNT + kinds[2:]
        whole = run_text[:-2] == run_text[2:]

        words = self.hasher.words(data, bounds)
        word_text = np.repeat(np.arange(many), np.diff(words.bounds))
        buckets = (words.hashes % np.uint64(WORD_TERMS)).astype("int64")
        same = np.zeros(len(word_text), "int64")
        same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (word_text[1:] == word_text[:-1])
        if len(last):
            same[:1] = words.hashes[:1] == last

        def count(text: np.ndarray, term: np.ndarray, terms: int) -> np.ndarray:
            return np.bincount(text * terms + term, minlength=many * terms).reshape(many, terms)

        counts = count(run_text[:-2][whole], shapes[whole], SHAPE_TERMS), count(word_text, buckets, WORD_TERMS), count(word_text, same, 2)
        return *counts, kinds[-2:], words.hashes[-1:] if len(words.hashes) else last


def term_blocks(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Blocks of rows with the term weights of their texts."""
    counter = TermCounter()
    for block in text_blocks(batches, text, BLOCK_BYTES):
        for at in range(0, block.num_rows, BLOCK_ROWS):
            part = block.slice(at, BLOCK_ROWS)
            yield part, counter.rows(part.column(text))


class Model(NamedTuple):
    """Labelled vectors in the latent space; ``votes`` holds the label weights of each."""

    latent: np.ndarray  # term by dimension
    vectors: np.ndarray
    votes: np.ndarray  # for label 0, for label 1


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def latent_space(weights: np.ndarray, dimensions: int) -> np.ndarray:
    """The leading right singular vectors, by subspace iteration from a fixed start."""
    basis = np.random.default_rng(1).standard_normal((weights.shape[1], dimensions + 8)).astype("float32")
    for _ in range(4):
        basis = np.linalg.qr(weights.T @ (weights @ basis))[0]
    turned = np.linalg.svd(weights @ basis, full_matrices=False)[2]
    return (basis @ turned.T)[:, :dimensions]


def learn_quality(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id") -> Model:
    """Learn from the documents that ``labels`` (``key`` and a ``label`` of 0 or 1) marks.

    Up to ``SAMPLE_DOCUMENTS`` with each label are drawn, in the order of a hash of their keys.
    A document marked both ways counts for its more frequent label.
    """
    marked = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(F.col(key).alias("key"))
    marked = marked.agg((F.avg(label) >= 0.5).cast("int").alias("label")).join(docs.select(F.col(key).alias("key")).distinct(), "key", "left_semi")
    drawn = [marked.where(F.col("label") == i).orderBy(F.xxhash64("key"), "key").limit(SAMPLE_DOCUMENTS) for i in (0, 1)]
    drawn = [tuple(row) for part in drawn for row in part.collect()]
    drawn = docs.sparkSession.createDataFrame(drawn, marked.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, weights in term_blocks(batches, "text"):
            terms = [np.flatnonzero(row).astype("int32") for row in weights]
            values = [row[at] for row, at in zip(weights, terms)]
            kinds = pa.list_(pa.int32()), pa.list_(pa.float32())
            yield pa.RecordBatch.from_arrays(
                [part.column("label"), pa.array(terms, kinds[0]), pa.array(values, kinds[1])], ["label", "terms", "values"]
            )

    sample = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(drawn), "key")
    sample = sample.groupBy("key", "label").agg(F.min("text").alias("text")).orderBy("key").select("label", "text")
    found = sample.mapInArrow(run, "label int, terms array<int>, values array<float>").toArrow()
    weights = np.zeros((found.num_rows, TERMS), "float32")
    for row, terms, values in zip(weights, found["terms"], found["values"]):
        row[terms.values.to_numpy()] = values.values.to_numpy()
    latent = latent_space(weights, DIMENSIONS) if len(weights) else np.zeros((TERMS, DIMENSIONS), "float32")
    votes = np.stack([found["label"].to_numpy() == i for i in (0, 1)], axis=1).astype("float32")
    return Model(latent, _unit(weights @ latent), votes / np.maximum(votes.sum(axis=0), 1))


def score_quality(docs: DataFrame, model: Model, text: str = "text", score: str = "score") -> DataFrame:
    """Add ``score``, from 0 to 1: the share of the vote for label 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [f for f in docs.schema if f.name != score]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        latent, vectors, votes = shared.value
        for part, weights in term_blocks(batches, text):
            near = _unit(weights @ latent) @ vectors.T
            cast = np.exp(STEEPNESS * (near - near.max(axis=1, keepdims=True, initial=-1))) @ votes
            total = cast.sum(axis=1)
            share = np.where(total > 0, cast[:, 1] / np.maximum(total, 1e-30), 0.5)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(f.name) for f in kept), pa.array(share.astype("float64"))], [*(f.name for f in kept), score]
            )

    return docs.mapInArrow(run, T.StructType([*kept, T.StructField(score, T.DoubleType())]))
