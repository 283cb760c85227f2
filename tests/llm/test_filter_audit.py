"""The filter audit against its SQL form and against applying the filters one after another."""

import re
from itertools import permutations

import duckdb
import pytest

from livegate.llm.filter_audit import AUDIT_FILTERS_SQL, audit_filters

WORDS = [f"w{i}" for i in range(150)]
# Texts made up to fail every mix of filters, with nulls, copies, capitals at the limit and a long text.
TEXTS = [
    None, "", " ", "short", "short", "Short", " ".join(WORDS), " ".join(WORDS), " ".join(WORDS) + " #", "\t".join(WORDS[:100]),
    " ".join(WORDS[:80] + WORDS[:20]), " ".join(WORDS[:79] + WORDS[:21]), "A" + "b" * 9, "AB" + "b" * 9, "AB|" + "b" * 8,
    " ".join(WORDS).upper(), "% " + " ".join(WORDS).upper() * 2, "spam & eggs " * 100_000, "spam & eggs " * 100_000,
]
ROWS = [(i, text, [None, "en", "de", "en"][i % 4], "x") for i, text in enumerate(TEXTS * 2)]
LABELS = [(i, i % 2, (i // 3) % 2) for i in range(0, 30)] + [(31, None, 1), (99, 1, 1)]


def removed_in_turn(rows, labels):
    """Counts by applying each order of filters to the documents themselves."""
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    fails, first = {}, {}
    for doc_id, text, *_ in rows:
        first.setdefault(text or "", doc_id)
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": first[text] != doc_id,
        }
        fails[doc_id] = {name for name, failed in tests.items() if failed}
    counts = {}
    for part in {row[2] or "" for row in rows}:
        ids = {row[0] for row in rows if (row[2] or "") == part}
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, name in enumerate(order, 1):
                gone = {i for i in left if name in fails[i]}
                left -= gone
                redundant = sum(name in fails[i] for i in ids) - len(gone)
                alone = sum(fails[i] == {name} for i in ids)
                counts[part, "".join(order), step] = (len(left), len(gone), redundant, alone, len(gone & good), len(gone & toxic))
    return counts


def test_counts_equal_filters_applied_in_turn(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, part string").repartition(4)
    got = audit_filters(docs, spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")).collect()
    want = removed_in_turn(ROWS, LABELS)
    assert {tuple(r)[:3]: tuple(r)[3:9] for r in got} == want and len(got) == len(want) == 3 * 600
    for part in ("", "en", "de"):
        for name in "ABCDE":
            total = sum(counts[1] for (p, order, step), counts in want.items() if p == part and order[step - 1] == name)
            assert {r["shapley"] for r in got if r["part"] == part and r["filter_order"][r["step"] - 1] == name} == {total}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_counts_equal_sql(spark, data_root, folder):
    tables = {name: f"{data_root}/{folder}/{name}.parquet" for name in ("documents", "labels")}
    db = duckdb.connect()
    for name, path in tables.items():
        db.execute(f"CREATE VIEW {name} AS FROM '{path}'")
    got = audit_filters(*(spark.read.parquet(path) for path in tables.values()))
    assert sorted(map(tuple, got.collect())) == sorted(db.execute(AUDIT_FILTERS_SQL).fetchall())


def test_rows_without_id_repeated_rows_and_labels(spark):
    docs = spark.createDataFrame([(None, "a"), (1, "a"), (1, "a"), (2, None)], "doc_id long, text string").selectExpr("*", "'en' AS lang")
    labels = spark.createDataFrame([(1, 0, 0), (1, 1, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    step = {r["filter_order"]: r for r in audit_filters(docs, labels).where("step = 1").collect()}["EABCD"]
    assert (step["kept"], step["removed"], step["good_lost"], step["toxic_lost"]) == (2, 2, 2, 0)


def test_empty_tables(spark):
    docs, labels = spark.createDataFrame([], "doc_id long, text string, lang string"), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(docs, labels).collect() == []
