"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A document is the set of its distinct five-word shingles; two are linked when their sets'
intersection is at least ``75 %`` of their union.  Every set gets a signature of 24 symbols
of 16 bits, each the smallest of its shingles under another hash.  Linked sets differ in few
symbols (6 are expected at a similarity of 0.75).

The signature is cut into 8 chunks of 3 symbols.  By the pigeonhole principle, two
signatures that differ in up to 15 symbols have a chunk with one differing symbol at most.
Each chunk is therefore filed three times, each time without another of its symbols, and such
signatures always meet under one key.  A link at exactly 0.75 is missed when it differs in 16
symbols or more: 2 in 100,000.

A sketch of 512 bits, one from the smallest shingle under each of 512 further hashes, then rejects
most pairs that are not similar before their sets are read.  Linked sets have 448 equal bits or
more on average; fewer than 410, the least allowed, are one in a million.

Copies and large groups never become all pairs.  Equal sets count as one document from the
start.  Each document is first compared with the smallest document under each of its keys;
only documents of one key that this has not connected are then compared with each other, block
against block, and each block returns no more links than it has documents.
Both times, links are confirmed on full shingle sets.

Words are runs of characters other than ASCII white space, with A-Z in lower case.  A text of
fewer than five words is one shingle.  Defined results: null, empty and blank texts have an
empty set and no link.  Rows without an id are kept and have no component.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from livegate.llm.common import saved, text_blocks
from livegate.llm.components import components
from livegate.llm.word_hashes import WordHasher, mixed, odd_numbers, text_bytes

SHINGLE_WORDS = 5
PERCENT = 75
SYMBOLS, CHUNKS = 24, 8
MOST_DIFFERENT = 2 * CHUNKS - 1
SKETCH_BITS, LEAST_EQUAL_BITS = 512, 410
KEY_BLOCK = 2000  # documents of one key that are compared with as many others in one place
SET_BLOCK = 500_000  # shingles of the same on full sets
BLOCK_BYTES = 1 << 18

_SKETCH = [f"k{i}" for i in range(SKETCH_BITS // 64)]
_PARTS = [f"s{i}" for i in range(SYMBOLS // 4)]  # four symbols of 16 bits in a long
_WORD_FACTORS, _FACTORS, _SHIFTS = odd_numbers(1, SHINGLE_WORDS + 1), odd_numbers(2, SYMBOLS), odd_numbers(3, SYMBOLS)
_SKETCH_FACTORS = odd_numbers(4, SKETCH_BITS)


class Shingler:
    """Hashes the shingles of a block of texts with array operations."""

    def __init__(self):
        self.hasher = WordHasher()

    def sets(self, column: pa.Array) -> list[np.ndarray]:
        """The distinct shingle hashes of every text, in order."""
        words, _, _, bounds = self.hasher.words(*text_bytes(column))
        many = max(0, len(words) - SHINGLE_WORDS + 1)
        runs = mixed(reduce(add, (words[i : i + many] * _WORD_FACTORS[i] for i in range(SHINGLE_WORDS))))
        out = []
        for start, end in zip(bounds, bounds[1:]):
            if end - start >= SHINGLE_WORDS:
                out.append(np.unique(runs[start : end - SHINGLE_WORDS + 1]))
            else:
                few = words[start:end] * _WORD_FACTORS[: end - start]
                out.append(mixed(few.sum(keepdims=True, dtype="uint64") + _WORD_FACTORS[-1])[: end - start])
        return out


def signatures(docs: DataFrame, text: str) -> DataFrame:
    """``doc_id``, ``n_shingles``, two hashes that stand for the whole set, the signature and the sketch."""

    def run(batches):
        shingler = Shingler()
        for block in text_blocks(batches, text, BLOCK_BYTES):
            sets = shingler.sets(block.column(text))
            sizes = np.array([len(s) for s in sets], "int64")
            out = {"doc_id": block.column("doc_id"), "n_shingles": sizes}
            full = np.flatnonzero(sizes)
            symbols = np.zeros((SYMBOLS, len(sets)), "uint64")
            sketch = np.zeros((len(_SKETCH), len(sets)), "uint64")
            whole = np.zeros((2, len(sets)), "uint64")
            if len(full):
                hashes = np.concatenate(sets)
                starts = (np.cumsum(sizes) - sizes)[full]
                whole[0, full] = np.add.reduceat(mixed(hashes), starts)
                whole[1, full] = np.add.reduceat(mixed(hashes + _FACTORS[0]), starts)
                for i in range(SYMBOLS):
                    least = np.minimum.reduceat(hashes * _FACTORS[i] + _SHIFTS[i], starts)
                    symbols[i, full] = mixed(least) & np.uint64(0xFFFF)
                for i, factor in enumerate(_SKETCH_FACTORS):
                    least = np.minimum.reduceat(hashes * factor, starts)
                    sketch[i // 64, full] |= (mixed(least) & np.uint64(1)) << np.uint64(i % 64)
            out |= {"set_a": whole[0].view("int64"), "set_b": whole[1].view("int64")}
            for i, part in enumerate(_PARTS):
                four = (symbols[4 * i + k] << np.uint64(16 * k) for k in range(4))
                out[part] = reduce(np.bitwise_or, four).view("int64")
            out |= dict(zip(_SKETCH, sketch.view("int64")))
            yield pa.RecordBatch.from_pydict(out)

    parts = ", ".join(f"{part} bigint" for part in [*_PARTS, *_SKETCH])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text).mapInArrow(
        run, f"doc_id {kind}, n_shingles bigint, set_a bigint, set_b bigint, {parts}"
    )


def chunk_keys() -> Column:
    """The keys of a signature: every chunk without each one of its symbols."""
    symbol = lambda i: F.shiftrightunsigned(_PARTS[i // 4], 16 * (i % 4)).bitwiseAND(F.lit(0xFFFF))
    size, keys = SYMBOLS // CHUNKS, []
    for chunk in range(CHUNKS):
        for left_out in range(size):
            first, second = (symbol(chunk * size + i) for i in range(size) if i != left_out)
            number = (chunk * size + left_out) << 32
            keys.append(F.lit(number) + F.shiftleft(first, 16) + second)
    return F.array(*keys)


def different_symbols(a: str, b: str) -> Column:
    """In how many symbols the signatures of the aliases ``a`` and ``b`` differ."""
    counts = []
    for part in _PARTS:
        x = F.col(f"{a}.{part}").bitwiseXOR(F.col(f"{b}.{part}"))
        for half in (8, 4, 2, 1):  # gathers the bits of each symbol in its lowest one
            x = x.bitwiseOR(F.shiftrightunsigned(x, half))
        counts.append(F.bit_count(x.bitwiseAND(F.lit(0x0001000100010001))))
    return reduce(add, counts)


def similar(a: str, b: str) -> Column:
    """Whether the sets of the aliases ``a`` and ``b`` can be linked, by size, signature and sketch."""
    sizes = F.least(f"{a}.n_shingles", f"{b}.n_shingles") * 100 >= F.greatest(f"{a}.n_shingles", f"{b}.n_shingles") * PERCENT
    different = reduce(add, (F.bit_count(F.col(f"{a}.{part}").bitwiseXOR(F.col(f"{b}.{part}"))) for part in _SKETCH))
    return sizes & (different <= SKETCH_BITS - LEAST_EQUAL_BITS) & (different_symbols(a, b) <= MOST_DIFFERENT)


def shingle_sets(docs: DataFrame, text: str, ids: DataFrame) -> DataFrame:
    """``id`` and ``shingles`` of the documents whose ``id`` is among ``ids``."""

    def run(batches):
        shingler = Shingler()
        for block in text_blocks(batches, text, BLOCK_BYTES):
            sets = shingler.sets(block.column(text))
            bounds = np.cumsum([0, *map(len, sets)]).astype("int32")
            flat = np.concatenate([np.zeros(0, "uint64"), *sets]).view("int64")
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat))
            yield pa.RecordBatch.from_pydict({"id": block.column("doc_id"), "shingles": lists})

    asked = docs.select("doc_id", text).join(ids.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return asked.mapInArrow(run, f"id {kind}, shingles array<bigint>")


def confirmed(pairs: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """Those of the pairs ``a, b`` of ids whose full shingle sets are similar enough."""
    pairs = saved(pairs, "near-pairs")

    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    sets = saved(shingle_sets(docs, text, ids), "near-sets")
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    both = both.withColumn("common", F.size(F.array_intersect("set_a", "set_b")))
    union = F.size("set_a") + F.size("set_b") - F.col("common")
    return both.where(F.col("common") * 100 >= union * PERCENT).select("a", "b")


def in_cells(rows: DataFrame, group: str) -> DataFrame:
    """Bring the rows of each ``group`` together in cells, so that every two of them meet in one.

    A group is dealt into ``blocks`` blocks and has a cell for every two blocks and one for each block
    alone.  ``side`` tells the two blocks of a cell apart and is 2 in the cell of one block.
    """
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    met = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    side = F.when(F.col("own") == F.col("other"), 2).otherwise((F.col("own") > F.col("other")).cast("int"))
    cell = F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other"))
    met = met.withColumn("cell", cell).withColumn("side", side).drop("own", "other", "blocks", group)
    return met.repartition("cell").sortWithinPartitions("cell")


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut sorted rows anew, so that the rows of a cell are never apart."""
    rest = None
    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rest, rows]) if rest else rows
            cells = rows.column("cell").to_numpy()
            cut = int(np.searchsorted(cells, cells[-1]))
            if cut:
                yield rows.slice(0, cut)
            rest = rows.slice(cut)
    if rest:
        yield rest


def close_pairs(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The places of all rows of one cell and different components that can be linked, by size, sketch and signature."""
    cells, side, component, sizes = (rows.column(c).to_numpy() for c in ("cell", "side", "component", "n_shingles"))
    sketch, symbols = (np.stack([rows.column(c).to_numpy() for c in part], 1) for part in (_SKETCH, _PARTS))
    ends = np.searchsorted(cells, cells, "right")
    at, step, found = np.arange(len(cells)), 0, [np.zeros((2, 0), "int64")]
    while len(at):
        step += 1  # compares every row with the one so many rows further on
        at = at[at + step < ends[at]]
        to = at + step
        able = (component[at] != component[to]) & ((side[at] != side[to]) | (side[at] == 2))
        able &= np.minimum(sizes[at], sizes[to]) * 100 >= np.maximum(sizes[at], sizes[to]) * PERCENT
        a, b = at[able], to[able]
        near = np.bitwise_count((sketch[a] ^ sketch[b]).view("uint64")).sum(1, "int64") <= SKETCH_BITS - LEAST_EQUAL_BITS
        a, b = a[near], b[near]
        near = np.count_nonzero((symbols[a] ^ symbols[b]).view("uint16"), axis=1) <= MOST_DIFFERENT
        found.append(np.stack([a[near], b[near]]))
    a, b = np.concatenate(found, 1)
    order = np.argsort(a, kind="stable")
    return a[order], b[order]


def joined_up(ids: pa.ChunkedArray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Links that connect the same rows as ``a`` with ``b``, at most one for each row."""
    least, before = np.arange(len(ids)), None
    while before is None or (least != before).any():
        before, low = least.copy(), np.minimum(least[a], least[b])
        np.minimum.at(least, a, low)
        np.minimum.at(least, b, low)
        least = least[least]
    moved = np.flatnonzero(least != np.arange(len(ids)))
    ends = (ids.take(pa.array(places)).combine_chunks() for places in (least[moved], moved))
    return pa.RecordBatch.from_arrays([e.chunk(0) if isinstance(e, pa.ChunkedArray) else e for e in ends], ["a", "b"])


def links_between(joined: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """Links ``a, b`` that connect the different components of ``joined`` wherever sets are similar enough.

    Sets that share a key and pass the sketch are gathered into groups of suspects.  Only these groups
    are compared on full sets, block against block, so a set travels once for a block and not for a pair.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    looks = joined.withColumn("component", F.xxhash64("component")).select("id", "component", "n_shingles", *_PARTS, *_SKETCH)

    def suspects(batches):
        for rows in whole_cells(batches):
            yield joined_up(rows.column("id"), *close_pairs(rows))

    def links(batches):
        for rows in whole_cells(batches):
            cells = rows.column("cell").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(cells)) + 1), len(cells)]
            for start, end in zip(cuts, cuts[1:]):
                cell = rows.slice(start, end - start)
                a, b = close_pairs(cell)
                sets = cell.column("shingles").combine_chunks()
                sets = sets.chunk(0) if isinstance(sets, pa.ChunkedArray) else sets
                bounds = np.cumsum([0, *pc.list_value_length(sets).to_numpy(zero_copy_only=False)])
                known, codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)
                inside, now, linked = np.zeros(len(known), bool), None, np.zeros(len(a), bool)
                for n, (x, y) in enumerate(zip(a.tolist(), b.tolist())):
                    if x != now:
                        inside[:] = False
                        inside[codes[bounds[x] : bounds[x + 1]]] = True
                        now = x
                    common = np.count_nonzero(inside[codes[bounds[y] : bounds[y + 1]]])
                    union = bounds[x + 1] - bounds[x] + bounds[y + 1] - bounds[y] - common
                    linked[n] = common * 100 >= union * PERCENT
                yield joined_up(cell.column("id"), a[linked], b[linked])

    keyed = joined.select("id", "component", F.explode(chunk_keys()).alias("key"))
    apart = keyed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
    apart = apart.where("low < high").select("key", F.ceil(F.col("n") / KEY_BLOCK).alias("blocks"))
    met = saved(keyed.drop("component").join(apart, "key"), "keys-apart")
    pairs = in_cells(met.join(looks, "id"), "key").mapInArrow(suspects, f"a {kind}, b {kind}")
    groups = components(pairs)
    groups = saved(groups.union(groups.select("component", "component").distinct()).toDF("id", "suspects"), "suspects")
    looks = groups.join(looks, "id")
    blocks = looks.groupBy("suspects").agg(F.ceil(F.sum("n_shingles") / SET_BLOCK).alias("blocks"))
    whole = looks.join(blocks, "suspects").join(shingle_sets(docs, text, groups), "id")
    return in_cells(whole, "suspects").mapInArrow(links, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    ``component_id`` is the smallest id that links lead to, and ``kept`` marks that document.
    """
    signed = saved(signatures(docs, text), "signatures")
    linkable = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    first = {part: F.min(part).alias(part) for part in ["n_shingles", *_PARTS, *_SKETCH]}
    distinct = linkable.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("id"), *first.values())
    distinct = saved(distinct, "distinct-sets")

    keyed = distinct.select("id", F.explode(chunk_keys()).alias("key"))
    smallest = keyed.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a < last")
    stars = keyed.join(smallest, "key").where("id > a").select("a", F.col("id").alias("b")).distinct()
    a, b = distinct.alias("a"), distinct.alias("b")
    close = similar("a", "b")
    stars = stars.alias("p").join(a, F.col("p.a") == F.col("a.id")).join(b, (F.col("p.b") == F.col("b.id")) & close)
    links = saved(confirmed(stars.select("p.a", "p.b"), docs, text), "near-links")

    # What the first comparison left apart under a common key.
    joined = distinct.join(components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
    joined = saved(joined, "near-components")
    links = links.unionByName(links_between(joined, docs, text))

    classes = distinct.select("set_a", "set_b", "id").join(components(links), "id", "left")
    classes = classes.select("set_a", "set_b", F.coalesce("component", "id").alias("component_id"))
    found = linkable.join(classes, ["set_a", "set_b"]).select("doc_id", "n_shingles", "component_id")
    alone = signed.where("n_shingles = 0 OR doc_id IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
