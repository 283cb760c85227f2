"""Shows how document filters interact: what each removes in every order of applying them.

Every document fails some set of the filters.  Documents are counted by part and failed set
first, which leaves at most ``2^n`` cells a part.  Each cell is then folded over the array of all
orders of the filters with higher-order SQL functions, and the cells of a part are merged by sums
over the positions of these arrays.  The work on texts is one pass; all later steps depend on the
number of parts alone.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from livegate.llm.common import saved

TOO_SHORT, REPETITIVE, SHOUTING, SYMBOLS, COPY = "A", "B", "C", "D", "E"
FILTERS = TOO_SHORT + REPETITIVE + SHOUTING + SYMBOLS + COPY
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def _bit(name: str) -> int:
    return 1 << FILTERS.index(name)


def failed_text_filters(text: Column, words: Column) -> Column:
    """Bits of the filters that a text fails by itself: all of them but ``COPY``.

    ``words`` are the words of the text.  An empty text is too short and fails nothing else.
    """
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    failed = {
        TOO_SHORT: F.size(words) < 100,
        REPETITIVE: 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        SHOUTING: 100 * capitals.cast("long") > 10 * F.length(text).cast("long"),
        SYMBOLS: text.rlike("[#$%&*|]"),
    }
    bits = F.lit(0)
    for name, fails in failed.items():
        bits = bits + F.when(fails, _bit(name)).otherwise(0)
    return bits


def _cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed`` and the documents, good documents and toxic documents there."""
    text = F.coalesce("text", F.lit(""))
    spaced = F.translate(text, "\t\n\x0b\f\r", "     ")
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"), F.split(spaced, " ").alias("words"))
    rows = rows.select("*", F.array_remove("words", "").alias("found")).select(
        "doc_id", "part", failed_text_filters(F.col("text"), F.col("found")).alias("failed"), F.unhex(F.sha2("text", 256)).alias("digest")
    )
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    no = F.lit(False)
    rows = saved(
        rows.join(marks, "doc_id", "left").withColumns({"good": F.coalesce("good", no), "toxic": F.coalesce("toxic", no)}), "failed-filters"
    )
    # Every document counts as a copy, then the first document of each text is moved to those that are none.
    # Nothing has to be joined back by text, so a text that fills a third of the table costs a row a task.
    cell = ["part", "failed", "good", "toxic"]
    first = rows.groupBy("digest").agg(F.min(F.struct("doc_id", *cell)).alias("first")).groupBy(*[F.col(f"first.{c}").alias(c) for c in cell])
    first = first.agg(F.count("*").alias("n"))
    copies = F.col("failed") + _bit(COPY)
    counted = (
        rows.groupBy(*cell).agg(F.count("*").alias("n")).withColumn("failed", copies)
        .unionByName(first.withColumns({"failed": copies, "n": -F.col("n")}))
        .unionByName(first)
    )
    of = lambda flag: F.sum(F.when(F.col(flag), F.col("n")).otherwise(0))
    return counted.groupBy("part", "failed").agg(F.sum("n").alias("n"), of("good").alias("good"), of("toxic").alias("toxic"))


def _folded(orders: Column) -> Column:
    """One struct for every order and step: what the cell's documents count for there."""
    zero = F.lit(0).cast("long")

    def steps(order: Column) -> Column:
        def step(done: Column, i: Column) -> Column:
            name = F.substring(order, i, F.lit(1))
            bit = F.element_at(F.lit([_bit(known) for known in FILTERS]), F.instr(F.lit(FILTERS), name))
            fails, gone = F.col("failed").bitwiseAND(bit) != 0, done["gone"]
            count = lambda when, n="n": F.when(when, F.col(n)).otherwise(zero)
            row = F.struct(
                order.alias("filter_order"),
                i.alias("step"),
                count(~fails & ~gone).alias("kept"),
                count(fails & ~gone).alias("removed"),
                count(fails & gone).alias("redundant"),
                count(F.col("failed") == bit).alias("unique_fails"),
                count(fails & ~gone, "good").alias("good_lost"),
                count(fails & ~gone, "toxic").alias("toxic_lost"),
            )
            return F.struct(F.concat(done["rows"], F.array(row)).alias("rows"), (gone | fails).alias("gone"))

        longs = ", ".join(f"{c}: bigint" for c in COUNTS)
        nothing = F.array().cast(f"array<struct<filter_order: string, step: int, {longs}>>")
        start = F.struct(nothing.alias("rows"), F.lit(False).alias("gone"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(len(FILTERS))), start, step, lambda done: done["rows"])

    return F.flatten(F.transform(orders, steps))


def _added(a: Column, b: Column) -> Column:
    return F.struct(a["filter_order"].alias("filter_order"), a["step"].alias("step"), *[(a[c] + b[c]).alias(c) for c in COUNTS])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts of every step of every order of the filters, for each language of ``docs``.

    ``docs`` has ``doc_id, text, lang`` and ``labels`` has ``doc_id, quality, toxic``; other columns
    are ignored.  A document fails ``A`` with under 100 words, ``B`` if under 80 % of its words are
    distinct, ``C`` if over 10 % of its characters are capitals, ``D`` with any of ``#$%&*|``, and
    ``E`` if a smaller id has the same text.  One row per ``part, filter_order, step`` with the
    documents ``kept`` after the step, ``removed`` by it, ``redundant`` (fail it, but are gone),
    ``unique_fails`` (fail nothing else), ``good_lost`` and ``toxic_lost`` (labelled so, removed
    here), and ``shapley``, what its filter removes summed over all orders.

    A null text is empty and a null language is the part ``''``.  A null id is smaller than any
    other; of rows that repeat an id and a text, one is the original.  Documents without a label are
    neither good nor toxic; of repeated labels, any that says so counts.  Empty tables give no rows.
    """
    orders = F.lit(["".join(order) for order in permutations(FILTERS)])
    cells = _cells(docs, labels).select("part", _folded(orders).alias("rows"))
    # A part has at most 32 cells, so its list is short however many documents it has.
    merged = cells.groupBy("part").agg(F.collect_list("rows").alias("cells"))
    others = F.slice("cells", F.lit(2), F.size("cells"))
    merged = merged.select("part", F.aggregate(others, F.col("cells")[0], lambda a, b: F.zip_with(a, b, _added)).alias("rows"))
    steps = merged.select("part", F.inline("rows")).withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
    total = steps.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return steps.join(total, ["part", "filter"]).select("part", "filter_order", "step", *COUNTS, "shapley")


AUDIT_FILTERS_SQL = r"""
WITH texts AS (
    SELECT d.doc_id, coalesce(d.lang, '') AS part, coalesce(d.text, '') AS text,
           regexp_extract_all(coalesce(d.text, ''), '[^\x20\x09-\x0D]+') AS words,
           coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic
    FROM documents d LEFT JOIN labels l ON d.doc_id = l.doc_id
), failures AS (
    SELECT part, good, toxic, {
        'A': len(words) < 100,
        'B': 100 * len(list_distinct(words)) < 80 * len(words),
        'C': 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * length(text),
        'D': regexp_matches(text, '[#$%&*|]'),
        'E': doc_id > min(doc_id) OVER (PARTITION BY text)} AS f
    FROM texts
), cells AS (
    SELECT part, concat(CASE WHEN f.A THEN 'A' ELSE '' END, CASE WHEN f.B THEN 'B' ELSE '' END, CASE WHEN f.C THEN 'C' ELSE '' END,
                        CASE WHEN f.D THEN 'D' ELSE '' END, CASE WHEN f.E THEN 'E' ELSE '' END) AS failed,
           count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic
    FROM failures GROUP BY ALL
), letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), orders AS (
    SELECT concat(a.x, b.x, c.x, d.x, e.x) AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), steps AS (
    SELECT filter_order, step, filter_order[step] AS filter, filter_order[1:step - 1] AS earlier
    FROM orders, (SELECT unnest([1, 2, 3, 4, 5]) AS step)
), marked AS (
    SELECT part, filter_order, step, filter, n, good, toxic, failed = filter AS only_this,
           contains(failed, filter) AS fails, translate(failed, earlier, '') != failed AS gone
    FROM cells, steps
), counted AS (
    SELECT part, filter_order, CAST(step AS INT) AS step, filter,
           coalesce(sum(n) FILTER (NOT fails AND NOT gone), 0) AS kept,
           coalesce(sum(n) FILTER (fails AND NOT gone), 0) AS removed,
           coalesce(sum(n) FILTER (fails AND gone), 0) AS redundant,
           coalesce(sum(n) FILTER (only_this), 0) AS unique_fails,
           coalesce(sum(good) FILTER (fails AND NOT gone), 0) AS good_lost,
           coalesce(sum(toxic) FILTER (fails AND NOT gone), 0) AS toxic_lost
    FROM marked GROUP BY ALL
)
SELECT part, filter_order, step, CAST(kept AS BIGINT) AS kept, CAST(removed AS BIGINT) AS removed,
       CAST(redundant AS BIGINT) AS redundant, CAST(unique_fails AS BIGINT) AS unique_fails,
       CAST(good_lost AS BIGINT) AS good_lost, CAST(toxic_lost AS BIGINT) AS toxic_lost,
       CAST(sum(removed) OVER (PARTITION BY part, filter) AS BIGINT) AS shapley
FROM counted
"""
