"""The whole corpus pipeline on small rows made up for the test."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from livegate.llm.common import table


def test_documents_without_an_id_pass_all_stages(spark, scratch):
    words = "the old house near river was quiet and children were playing with their friends in garden behind school".split()
    texts = [" ".join(random.Random(i).choices(words, k=60)) for i in range(40)]
    rows = [(i if i > 2 else None, text, "web", "en") for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").write.parquet(f"{scratch}/documents.parquet")
    labels = spark.createDataFrame([(i, 1) for i in range(3, 40)], "doc_id long, quality int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    got = corpus_pipeline.run(spark, scratch).collect()
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in got) == sorted((r[0] is None, r[0] or 0) for r in rows)
    assert all(r["exact"] for r in got)


def test_long_texts_go_to_python_in_small_batches(spark, scratch):
    spark.range(0, 2000, 1, 1).select(F.repeat(F.lit("word "), 1000).alias("text")).write.parquet(f"{scratch}/documents.parquet")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes], "n": [batch.num_rows]})

    got = table(spark, scratch, "documents").mapInArrow(sizes, "size long, n long").collect()
    assert sum(r["n"] for r in got) == 2000 and max(r["size"] for r in got) < 2_000_000
