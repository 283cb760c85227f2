"""Exact duplicates of documents, found by a stream that remembers every text it has seen.

Documents arrive as files of a Parquet table.  A streaming aggregation keyed by the digest of the
text keeps, for every digest and without expiry, how many documents had it, the largest of their
ids and where the content of one of them lies.  The state is held on disk (RocksDB) and saved to the
query's checkpoint, so a later run reads only files that are new and a lost executor costs a retry.
Each task reduces its documents to one row a digest before anything is shuffled.

A digest that was seen before is a hit, not yet a duplicate: the full bytes of all documents behind
a hit are compared, and documents of one digest with different bytes are grouped by their text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from livegate.llm.common import saved
from livegate.streaming.storage import new_work_dir

FILES_PER_BATCH = 1000
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Each partition of the state would reserve megabytes for its logs, however small it is.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def lower_case_ascii(text: Column) -> Column:
    """The text with A-Z as lower case and every other character as it is; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _place(docs: DataFrame) -> Column:
    """Where a row's content lies: its file and its place in the file."""
    row = docs.metadataColumn("_metadata")
    return F.struct(row["file_path"].alias("file"), row["row_index"].alias("row"))


def remember_texts(docs: DataFrame, state_dir: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Add the documents of a stream to the state in ``state_dir`` and return the whole state.

    Columns: ``digest, group_size, keep_id`` (the largest id) and ``place`` (the content of one of them).
    """
    spark = docs.sparkSession
    seen = docs.select("doc_id", digest(lower_case_ascii(F.col("text"))).alias("digest"), _place(docs).alias("place"))
    seen = seen.groupBy("digest").agg(F.count("*"), F.max("doc_id"), F.min("place"))
    with _settings(spark, STATE_SETTINGS):
        # The state itself is the result, so the rows that each batch changes go nowhere.
        writer = seen.writeStream.outputMode("update").format("noop").option("checkpointLocation", state_dir)
        writer.trigger(availableNow=True).start().awaitTermination()
        state = spark.read.format("statestore").load(state_dir)
    return state.select("key.digest", "value.*").toDF("digest", "group_size", "keep_id", "place")


def exact_duplicates(
    spark: SparkSession, path: str, state_dir: str | None = None, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Which document of each group of equal texts stays, for every row of a Parquet table.

    The table has ``doc_id`` and ``text``; other columns are ignored.  Texts are equal if they are the
    same after lower-casing A-Z; null counts as empty.  Returns ``doc_id, keep_id, group_size, kept,
    digest``: the largest id of the group stays.  A null id is smaller than any other, and rows that
    repeat the largest id all stay.  An empty table gives no rows.

    ``state_dir`` keeps what was seen for later runs over the growing table; a new folder in the
    shared checkpoint folder is the default.
    """
    docs = spark.read.parquet(path)
    pattern = f"{path[:-1]}[{path[-1]}]"  # as a pattern it names one file as well as a folder of files
    arriving = spark.readStream.schema(docs.schema).option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(pattern)
    state = remember_texts(arriving, state_dir or new_work_dir(spark, "seen-texts"), digest)

    texts = docs.select("doc_id", lower_case_ascii(F.col("text")).alias("text"), _place(docs).alias("place"))
    rows = texts.select("doc_id", digest(F.col("text")).alias("digest"), "place")
    decided = saved(rows.join(state.drop("place"), "digest"), "equal-digests")

    # Places are unique, so this join has no hot key, and equal texts meet once a task before the next shuffle.
    hits = decided.where("group_size > 1").select("place", "digest")
    hits = texts.select("place", "text").join(hits, "place")
    differ = hits.groupBy("digest").agg((F.min("text") != F.max("text")).alias("differ")).where("differ").select("digest")
    differ = saved(differ, "digests-of-different-texts")
    columns = ["doc_id", "keep_id", "group_size", (F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"), "digest"]
    if differ.isEmpty():
        return decided.select(columns)
    same = decided.join(differ, "digest", "left_anti")
    others = texts.join(decided.join(differ, "digest").select("place", "digest"), "place")
    groups = others.groupBy("text").agg(F.count("*").alias("group_size"), F.max("doc_id").alias("keep_id"))
    return same.select(columns).unionByName(others.join(groups, "text").select(columns))
