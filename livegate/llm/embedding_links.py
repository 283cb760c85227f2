"""Near-duplicate vectors by binary codes from iterative quantisation.

A rotation is learned on a bounded sample so that rotated unit vectors lie far from the
planes between binary codes (Gong and Lazebnik, "Iterative Quantization").  The code of a
vector holds the signs of its rotated values, cut into chunks of 16 bits, each with a table
of its own.

Retrieval loses no link.  Unit vectors of cosine ``c`` lie at squared distance ``2 - 2c``, and
a rotation keeps that.  One of the ``m`` chunks has an ``m``-th of it at most.  Where two
vectors' signs differ inside that chunk, their values lie on both sides of zero, so the
squares of both vectors' values there add up to no more than that share, and for one of the
two to half of it at most.  Each vector therefore looks up, in every table, its own chunk and
the chunks that flip signs whose squared values add up to that half.  The further the rotation
keeps values from zero, the fewer these are.

Found pairs are reranked by the exact cosine of the original vectors in double precision.
Equal vectors count as one from the start, with the number of their copies.

Defined results: vectors of different labels or lengths are not compared; null and zero
vectors, those with null or non-finite components and those without a label have no link.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from livegate.llm.common import saved
from livegate.llm.components import components

COSINE = 0.98
CHUNK_BITS = 16
SAMPLE_VECTORS = 4_096
ROUNDS = 50


def learn_rotation(sample: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """The rotation that brings unit vectors closest to the corners of a cube."""
    size = sample.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(7).standard_normal((size, size)))[0]
    for _ in range(rounds if len(sample) else 0):
        corners = np.where(sample @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(sample.T @ corners)
        rotation = left @ right
    return rotation


def flips(squares: list[float], most: float) -> list[int]:
    """All sets of bits whose squared values add up to ``most`` at most, as bit masks."""
    found = [(0, 0.0)]
    for bit, square in enumerate(squares):
        if square <= most:
            found += [(mask | 1 << bit, total + square) for mask, total in found if total + square <= most]
    return [mask for mask, _ in found]


def _codes(vectors: DataFrame, rotation: np.ndarray, cosine: float) -> DataFrame:
    """Per vector and table: its chunk ``code`` and the chunks it ``asks`` for."""
    size = len(rotation)
    starts = range(0, size, CHUNK_BITS)
    most = (2 - 2 * cosine) / (2 * len(starts)) * (1 + 1e-9) + 1e-12

    def run(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                values = np.zeros((batch.num_rows, size))
                for row, vector in zip(values, batch.column("vector").to_pylist()):
                    row[: len(vector)] = vector
                values = values / np.abs(values).max(axis=1, keepdims=True)
                values = (values / np.linalg.norm(values, axis=1, keepdims=True)) @ rotation
                out = {"id": [], "part": [], "code": [], "asks": []}
                for i, start in enumerate(starts):
                    chunk = values[:, start : start + CHUNK_BITS]
                    codes = (chunk >= 0) @ (1 << np.arange(chunk.shape[1]))
                    for vector_id, code, squares in zip(batch.column("id").to_pylist(), codes.tolist(), (chunk**2).tolist()):
                        out["id"].append(vector_id)
                        out["part"].append(i)
                        out["code"].append(code)
                        out["asks"].append([code ^ mask for mask in flips(squares, most)])
                yield pa.RecordBatch.from_pydict({
                    "id": pa.array(out["id"], pa.int64()),
                    "part": pa.array(out["part"], pa.int32()),
                    "code": pa.array(out["code"], pa.int32()),
                    "asks": pa.array(out["asks"], pa.list_(pa.int32())),
                })

    return vectors.select("id", "vector").mapInArrow(run, "id bigint, part int, code int, asks array<int>")


def dot(a: str | Column, b: str | Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def embedding_links(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for rows ``vec_id, embedding, label``.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest id
    that links lead to, itself included, and ``kept`` marks that vector.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    nonzero = F.exists("vector", lambda x: x != 0)
    usable = F.coalesce(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite & nonzero, F.lit(False))
    # Dividing by a power of two changes no cosine and keeps squares within the range of doubles.
    power = F.pow(F.lit(2.0), F.floor(F.log2(F.array_max(F.transform("vector", lambda x: F.abs(x))))))
    scaled = F.when(F.col("usable"), F.transform("vector", lambda x: x / power))
    rows = rows.withColumn("usable", usable).select("vec_id", "label", "usable", scaled.alias("vector"))
    classes = rows.where("usable").groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    classes = saved(classes.withColumn("norm", F.sqrt(dot("vector", "vector"))), "vector-classes")

    sample = classes.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).select("vector").collect()
    size = classes.select(F.max(F.size("vector"))).first()[0] or 1
    fitted = np.zeros((len(sample), size))
    for row, (vector,) in zip(fitted, sample):
        row[: len(vector)] = np.array(vector) / np.linalg.norm(vector)
    codes = _codes(classes, learn_rotation(fitted), cosine).join(
        classes.select("id", "label", F.size("vector").alias("size")), "id"
    )
    codes = saved(codes, "vector-codes")

    filed = codes.select("label", "size", "part", "code", F.col("id").alias("b"))
    asked = codes.select("label", "size", "part", F.explode("asks").alias("code"), F.col("id").alias("a"))
    pairs = asked.join(filed, ["label", "size", "part", "code"]).where("a != b")
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    side = lambda name: classes.select(*(F.col(c).alias(f"{c}_{name}") for c in ("id", "vector", "norm", "copies")))
    pairs = pairs.join(side("a"), F.col("a") == F.col("id_a")).join(side("b"), F.col("b") == F.col("id_b"))
    near = dot("vector_a", "vector_b") / (F.col("norm_a") * F.col("norm_b")) >= cosine
    links = saved(pairs.where(near).select("a", "b", "copies_a", "copies_b"), "vector-links")

    ends = links.select(F.col("a").alias("id"), F.col("copies_b").alias("n")).unionByName(
        links.select(F.col("b").alias("id"), F.col("copies_a").alias("n"))
    )
    counts = ends.groupBy("id").agg(F.sum("n").alias("n"))
    classes = classes.join(counts, "id", "left").join(components(links), "id", "left").select(
        "label",
        "vector",
        (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    linked = rows.where("usable").join(classes, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("NOT usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
