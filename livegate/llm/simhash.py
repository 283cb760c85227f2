"""SimHash fingerprints of texts and a search for all fingerprints within a Hamming radius.

The terms of a text are its pairs of neighbouring words (the word itself where there is only
one).  Every occurrence of a term votes with its hash: a bit of the fingerprint is set when
the hashes of more than half the occurrences set it, so a term weighs as much as it occurs.
Counting is a plain aggregation over terms: each of 64 sums adds up two bits at once, one in
either half of a long.  All work is done by DataFrame expressions.

Defined results: a null or empty text has no terms and the fingerprint zero.  Equal texts
have equal fingerprints.  Rows that repeat an id with the same text give one row.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from livegate.llm.common import WORD

BITS = 128
_PAIR = 0x0000000100000001  # the lowest bit of either half of a long
_BETWEEN = "[" + WORD[2:-2] + "]+"


def words_in(text: Column) -> Column:
    """The words of a text; one empty word where there are none."""
    return F.split(F.regexp_replace(text, f"^{_BETWEEN}|{_BETWEEN}$", ""), _BETWEEN)


def pair_hashes(words: str) -> Column:
    """One 64-bit hash for every pair of neighbours in the array column ``words``."""
    places = F.sequence(F.lit(0), F.greatest(F.size(words) - 2, F.lit(0)))
    pairs = F.transform(places, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1)))
    return F.when(F.get(words, F.lit(0)) != "", pairs)


def fingerprints(texts: DataFrame, ids: list[str], text: str = "text") -> DataFrame:
    """The ``fingerprint`` of every text, as 32 hexadecimal digits, beside its ``ids``."""
    terms = texts.select(*ids, F.xxhash64(text).alias("_text"), words_in(F.coalesce(text, F.lit(""))).alias("_words"))
    terms = terms.select(*ids, "_text", F.explode_outer(pair_hashes("_words")).alias("a"))
    terms = terms.withColumn("b", F.when(F.col("a").isNotNull(), F.xxhash64("a")))
    votes = [F.sum(F.shiftright(word, i).bitwiseAND(F.lit(_PAIR))).alias(f"{word}{i}") for word in "ab" for i in range(32)]
    counted = terms.groupBy(*ids, "_text").agg(F.count("a").alias("n"), *votes)

    def bits(word: str) -> Column:
        low = lambda i: (F.col(f"{word}{i}").bitwiseAND(F.lit(0xFFFFFFFF)) * 2 > F.col("n")).cast("long")
        high = lambda i: (F.shiftrightunsigned(f"{word}{i}", 32) * 2 > F.col("n")).cast("long")
        half = lambda of: reduce(add, (F.shiftleft(F.coalesce(of(i), F.lit(0)), i) for i in range(32)))
        return F.concat(*(F.lpad(F.lower(F.hex(half(of))), 8, "0") for of in (high, low)))

    return counted.select(*ids, F.concat(bits("a"), bits("b")).alias("fingerprint"))


def words_of(fingerprint: Column) -> list[Column]:
    """A fingerprint's four 32-bit parts as longs."""
    return [F.conv(F.substring(fingerprint, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(BITS // 32)]


def distance(a: Column, b: Column) -> Column:
    """Bits in which two fingerprints differ."""
    return reduce(add, (F.bit_count(x.bitwiseXOR(y)) for x, y in zip(words_of(a), words_of(b))))


def likeness(a: Column, b: Column) -> Column:
    """The cosine that two fingerprints suggest for the terms of their texts, from 0 to 1."""
    return F.greatest(F.cos(distance(a, b) * (3.141592653589793 / BITS)), F.lit(0.0))


def near_fingerprints(prints: DataFrame, radius: int = 7, fingerprint: str = "fingerprint") -> DataFrame:
    """All pairs of distinct fingerprints that differ in at most ``radius`` bits.

    The bits are cut into ``radius + 1`` blocks.  Two such fingerprints agree in one block at
    least, so there is one table for each block, keyed by it; a pair is reported by the first
    table that finds it.  Returns ``a < b`` and their ``distance``.
    """
    digits = BITS // 4
    edges = [digits * i // (radius + 1) for i in range(radius + 2)]
    if radius + 1 > digits:
        raise ValueError(f"radius can be {digits - 1} at most")
    distinct = prints.select(F.col(fingerprint).alias("f")).where("f IS NOT NULL").distinct()
    block = lambda f, i: F.substring(f, edges[i] + 1, edges[i + 1] - edges[i])
    keys = F.posexplode(F.array(*(block(F.col("f"), i) for i in range(radius + 1))))
    left = distinct.select(F.col("f").alias("a"), keys.alias("table", "key"))
    right = distinct.select(F.col("f").alias("b"), keys.alias("table", "key"))
    a, b = F.col("a"), F.col("b")
    first = F.expr("true")
    for i in range(radius):
        first = first & ((F.col("table") <= i) | (block(a, i) != block(b, i)))
    near = left.join(right, ["table", "key"]).where((a < b) & first & (distance(a, b) <= radius))
    return near.select("a", "b", distance(a, b).alias("distance"))
