"""Exact duplicates against grouping in Python, on small rows made up for the test."""

from pyspark.sql import functions as F

from livegate.llm.exact_duplicates import exact_duplicates

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ROWS = [
    (1, "The same text", "x"), (2, "the SAME text", "y"), (3, "the same text ", None), (4, None, "x"), (5, "", "x"), (6, " ", "x"),
    (7, "É", None), (8, "é", None), (9, "long " * 200_000, None), (12, "LONG " * 200_000, None), (10, "once", None),
    (None, "no id", None), (None, "no id", None), (11, "No id", None), (13, "repeated row", None), (13, "repeated row", None),
]  # case, white space, nulls, accents, long texts, rows without an id and a repeated row


def written(spark, folder, rows):
    # "digest", "place" and "_metadata" are names that the operator uses itself.
    rows = [(*row, i) for i, row in enumerate(rows)]
    schema = "doc_id long, text string, digest string, _metadata int"
    spark.createDataFrame(rows, schema).repartition(3).write.mode("append").parquet(folder)
    return folder


def expected(rows):
    groups = {}
    for doc_id, text, _ in rows:
        groups.setdefault((text or "").translate(LOWER), []).append(doc_id)
    out = []
    for ids in groups.values():
        keep = max((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), i == keep) for i in ids]
    return sorted(out, key=str)


def found(df):
    return sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in df.collect()), key=str)


def test_largest_id_of_equal_texts_stays(spark, scratch):
    assert found(exact_duplicates(spark, written(spark, f"{scratch}/docs", ROWS))) == expected(ROWS)


def test_different_texts_of_one_digest_are_told_apart(spark, scratch):
    path = written(spark, f"{scratch}/docs", ROWS)
    first_letter = lambda text: F.substring(text, 1, 1).cast("binary")
    assert found(exact_duplicates(spark, path, digest=first_letter)) == expected(ROWS)


def test_a_later_run_remembers_earlier_texts(spark, scratch):
    path, more = written(spark, f"{scratch}/docs", ROWS), [(20, "the same TEXT", None), (21, "new", None)]
    exact_duplicates(spark, path, f"{scratch}/state")
    written(spark, path, more)
    assert found(exact_duplicates(spark, path, f"{scratch}/state")) == expected(ROWS + more)
    assert found(exact_duplicates(spark, path, f"{scratch}/state")) == expected(ROWS + more)  # nothing new to read


def test_empty_table(spark, scratch):
    assert found(exact_duplicates(spark, written(spark, f"{scratch}/docs", []))) == []
