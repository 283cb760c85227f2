"""Mixing sources to target weights as a min-cost flow over membership patterns.

Documents may belong to several overlapping sources.  They are aggregated by the set of
sources they belong to, so the flow network has one node for each such pattern and each
source, whatever the number of documents.  Words flow from patterns to the quotas of their
sources; the first pass over a pattern is free and every further repetition costs more, so
repetition is spread evenly.  Each pattern then repeats its documents as whole passes, and a
seeded choice of whole documents makes up the rest.  Where there are very many sources and no
document belongs to two of them, each source takes its target and no flow is needed.

Defined results: a null source is a source of its own; a document without words is taken
zero times; no document is taken more than ``MAX_REPEATS`` times.  Rows with equal ids are
chosen together.  The same input and seed give the same result.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from livegate.llm.common import WORD, saved

MAX_REPEATS = 3
# The flow for overlapping sources is solved on the driver, for so many ways to combine them.
MAX_PATTERNS = 5_000
# The seeded order is cut into this many ranges, so only the range with the cut is sorted.
ORDER_BITS = 12
# Documents with more than one part in so many of the words to choose are decided before the others.
LONG_PART = 100


def word_count(text: Column) -> Column:
    """Words of a text, separated by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_by_weight(sizes: list[int], weights: list[float], most: float = MAX_REPEATS) -> list[float]:
    """Share the total of ``sizes`` by ``weights``, none above ``most`` times its size.

    What a full source can't take is shared again among the others by weight.
    """
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / total > most * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / total
            break
        for i in full:
            targets[i] = float(most * sizes[i])
        left -= sum(targets[i] for i in full)
        open_ -= set(full)
    return targets


def route(patterns: dict[tuple, int], quotas: dict, most: int = MAX_REPEATS) -> dict[tuple, int]:
    """Words to take from each pattern so that quotas are met with the least repetition.

    Successive shortest paths: the n-th pass over a pattern's words costs n - 1 for a word.
    """
    names = ["start", "end", *(("pattern", p) for p in patterns), *(("source", s) for s in quotas)]
    node = {name: i for i, name in enumerate(names)}
    to: list[int] = []
    room: list[int] = []
    cost: list[int] = []
    edges: list[list[int]] = [[] for _ in names]

    def connect(a: int, b: int, capacity: int, price: int) -> int:
        for x, y, c, p in ((a, b, capacity, price), (b, a, 0, -price)):
            edges[x].append(len(to))
            to.append(y)
            room.append(c)
            cost.append(p)
        return len(to) - 2

    passes = {p: [connect(0, node["pattern", p], size, n) for n in range(most)] for p, size in patterns.items()}
    for p, size in patterns.items():
        for source in p:
            connect(node["pattern", p], node["source", source], most * size, 0)
    for source, quota in quotas.items():
        connect(node["source", source], 1, quota, 0)

    while True:
        best, via, queue, queued = {0: 0}, {}, deque([0]), {0}
        while queue:
            here = queue.popleft()
            queued.discard(here)
            for e in edges[here]:
                if room[e] > 0 and best[here] + cost[e] < best.get(to[e], 1 << 60):
                    best[to[e]], via[to[e]] = best[here] + cost[e], e
                    if to[e] not in queued:
                        queue.append(to[e])
                        queued.add(to[e])
        if 1 not in via:
            break
        path, here = [], 1
        while here:
            path.append(via[here])
            here = to[via[here] ^ 1]
        amount = min(room[e] for e in path)
        for e in path:
            room[e] -= amount
            room[e ^ 1] += amount
    return {p: sum(room[e ^ 1] for e in arcs) for p, arcs in passes.items()}


def decide_long(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which long documents are taken; rows come pattern by pattern, longest first.

    Each is taken with the share of the undecided words that is still wanted, so length does not
    change a document's chance.  One that does not fit stays out, and one without which the
    others are too few is taken; where both hold, the choice that ends nearer to the goal is made.
    """
    now, wanted, others = None, 0, 0
    for batch in batches:
        chosen = []
        for pattern, size, rest, place, words in zip(*(column.to_pylist() for column in batch.columns)):
            if pattern != now:
                now, wanted, others = pattern, rest, size
            others -= words
            fits, enough = words <= wanted, others >= wanted
            if fits and enough:
                take = (place / 2**64 + 0.5) * (others + words) < wanted
            else:
                take = fits or (not enough and words - wanted < wanted - others)
            if take:
                wanted = max(wanted - words, 0)
            chosen.append(take)
        yield batch.select(["pattern", "rest", "place", "words"]).append_column("chosen", pa.array(chosen, pa.bool_()))


def choose(docs: DataFrame, seed: int) -> DataFrame:
    """Add ``taken``: whole passes, plus whole documents by a seeded choice up to the pattern's goal.

    ``docs`` has ``doc_id``, ``size``, ``pattern`` and, per pattern, ``pattern_size`` and ``goal``.
    Long documents are decided first.  The others follow in seeded order up to what is left, and
    the last gap is filled by the single document whose size comes nearest to it.
    """
    passes = F.when(F.col("pattern_size") > 0, F.floor(F.col("goal") / F.col("pattern_size"))).otherwise(0)
    docs = docs.withColumn("passes", F.least(passes, F.lit(MAX_REPEATS)))
    docs = docs.withColumn("rest", F.greatest(F.col("goal") - F.col("passes") * F.col("pattern_size"), F.lit(0)))
    docs = docs.withColumn("place", F.xxhash64(F.lit(seed), "doc_id"))

    # Rows with equal ids have one place and count as one document.
    units = docs.where("size > 0 AND rest > 0").groupBy("pattern", "pattern_size", "rest", "place").agg(F.sum("size").alias("words"))
    units = saved(units.withColumn("long", F.col("words") * LONG_PART > F.col("rest")), "mixing")
    decided = "pattern string, rest long, place long, words long, chosen boolean"
    long = units.where("long").select("pattern", "pattern_size", "rest", "place", "words")
    long = long.repartition("pattern").sortWithinPartitions("pattern", F.desc("words"), "place")
    long = saved(long.mapInArrow(decide_long, decided), "mixing")
    filled = long.where("chosen").groupBy("pattern").agg(F.sum("words").alias("filled"))
    short = units.where("NOT long").join(filled, "pattern", "left")
    short = short.withColumn("left", F.col("rest") - F.coalesce("filled", F.lit(0)))
    short = short.withColumn("range", F.shiftrightunsigned("place", 64 - ORDER_BITS))

    by_range = Window.partitionBy("pattern").orderBy("range")
    ranges = short.groupBy("pattern", "range", "left").agg(F.sum("words").alias("sum"))
    ranges = ranges.withColumn("ahead", F.sum("sum").over(by_range) - F.col("sum")).where("ahead <= left")
    ranges = ranges.select("pattern", "range", "ahead", (F.col("ahead") + F.col("sum") <= F.col("left")).alias("whole"))
    short = short.join(ranges, ["pattern", "range"], "left")

    by_place = Window.partitionBy("pattern").orderBy("place")
    cut = short.where("NOT whole").withColumn("chosen", F.col("ahead") + F.sum("words").over(by_place) <= F.col("left"))
    short = short.where("whole IS NULL OR whole").withColumn("chosen", F.col("whole").isNotNull()).unionByName(cut)
    units = saved(short.select(long.columns).unionByName(long), "mixing")

    # One row for each pattern, saved so that Spark knows whether they are few enough to broadcast.
    gap = F.first("rest") - F.sum(F.when(F.col("chosen"), F.col("words")).otherwise(0))
    gaps = saved(units.groupBy("pattern").agg(gap.alias("gap")), "mixing")
    left = units.where("NOT chosen").join(gaps, "pattern").where("abs(words - gap) < gap")
    fill = left.groupBy("pattern").agg(F.min_by("place", F.struct(F.abs(F.col("words") - F.col("gap")), "place")).alias("place"))
    more = units.where("chosen").select("pattern", "place").unionByName(fill).withColumn("more", F.lit(1))
    docs = docs.join(more, ["pattern", "place"], "left")
    return docs.withColumn("taken", (F.col("passes") + F.coalesce("more", F.lit(0))) * F.col("size"))


def plan_by_flow(found: list[Row], weight_cycle: tuple[float, ...]) -> list[tuple]:
    """``pattern``, its size and goal, and the first source's size and target, for overlapping sources."""
    patterns = {tuple(row["sources"]): row["size"] for row in found}
    sources = sorted({s for p in patterns for s in p}, key=lambda s: (s is None, s or ""))
    sizes = [sum(size for p, size in patterns.items() if s in p) for s in sources]
    weights = [weight_cycle[i % len(weight_cycle)] for i in range(len(sources))]
    all_words, members_words = sum(patterns.values()), sum(sizes)
    targets = share_by_weight(sizes, weights)
    if members_words > all_words:  # overlapping sources count shared documents more than once
        targets = [t * all_words / members_words for t in targets]
    taken = route(patterns, {s: round(t) for s, t in zip(sources, targets)})
    of = {s: (size, target) for s, size, target in zip(sources, sizes, targets)}
    return [(row["pattern"], row["size"], taken[p := tuple(row["sources"])], *(of[p[0]] if p else (0, 0.0))) for row in found]


def plan_by_source(groups: DataFrame, weight_cycle: tuple[float, ...]) -> DataFrame:
    """The same plan for any number of sources that do not overlap, each of which takes its target.

    A source's target is its weight times a level common to all, or ``MAX_REPEATS`` times its
    size if that is less.  The level rises until the targets add up to all words.
    """
    order = F.asc_nulls_last("source")
    named = groups.where("size(sources) = 1").select("pattern", "size", F.get("sources", F.lit(0)).alias("source"))
    named = saved(named.repartitionByRange(order).withColumn("part", F.spark_partition_id()), "mixing")
    parts = named.groupBy("part").agg(F.count("*").alias("rows"))
    parts = parts.select("part", (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("before"))
    number = F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy(order)) - 1
    weight = F.get(F.array(*map(F.lit, weight_cycle)), (number % len(weight_cycle)).cast("int"))
    named = saved(named.join(F.broadcast(parts), "part").select("pattern", "size", weight.alias("weight")), "mixing")

    most, level, full = F.col("size") * MAX_REPEATS, 0.0, -1
    while True:
        is_full = most < F.col("weight") * level
        words, held, weights, now_full = named.agg(
            F.sum("size"), F.sum(F.when(is_full, most).otherwise(0)), F.sum(F.when(is_full, 0.0).otherwise(F.col("weight"))), F.count_if(is_full)
        ).first()
        if now_full == full:
            break
        level, full = (words - held) / weights, now_full
    target = F.least(most.cast("double"), F.col("weight") * level)
    named = named.select("pattern", F.col("size").alias("source_size"), target.alias("target"))
    plan = groups.select("pattern", F.col("size").alias("pattern_size")).join(named, "pattern", "left")
    plan = plan.na.fill(0, ["source_size", "target"])  # documents without any source
    return saved(plan.select("pattern", "pattern_size", F.rint("target").cast("long").alias("goal"), "source_size", "target"), "mixing")


def mix(docs: DataFrame, weight_cycle: tuple[float, ...], seed: int = 0, members: str = "sources") -> DataFrame:
    """How many words of each document a mix takes.

    ``docs`` has ``doc_id``, ``size`` in words and the array ``members`` of its sources.
    Sources in code point order, null last, take the weights of ``weight_cycle`` in turn and
    share all words; none gets more than ``MAX_REPEATS`` times its size.  Returns ``doc_id``,
    ``size``, the first source's ``source_size`` and ``target``, and ``taken``.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "size", F.array_sort(F.array_distinct(members)).alias("sources"))
    docs = saved(docs.withColumn("pattern", F.to_json("sources", {"ignoreNullFields": "false"})), "mixing")
    groups = saved(docs.groupBy("pattern").agg(F.first("sources").alias("sources"), F.sum("size").alias("size")), "mixing")
    found = groups.limit(MAX_PATTERNS + 1).collect()
    if len(found) <= MAX_PATTERNS:
        columns = "pattern string, pattern_size long, goal long, source_size long, target double"
        plan = F.broadcast(spark.createDataFrame(plan_by_flow(found, weight_cycle), columns))
    elif groups.where("size(sources) > 1").isEmpty():
        plan = plan_by_source(groups, weight_cycle)
    else:
        raise ValueError(f"more than {MAX_PATTERNS} combinations of overlapping sources; merge sources before mixing")
    mixed = choose(docs.join(plan, "pattern"), seed)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
