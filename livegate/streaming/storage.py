"""Shared-folder helpers for streaming jobs: work folders, markers and versioned tables.

Paths go through Hadoop's FileSystem API, so they work the same on a local disk,
HDFS or an object store.  Nothing here deletes anything.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When a local session does not name one, a folder of our own is made and recorded in
    the session so later calls agree.  On a cluster the setting is required: executors
    do not share a machine's temporary folder.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="livegate-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    return root.rstrip("/")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` into the shared checkpoint folder and continue from those files."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{checkpoint_root(df.sparkSession)}/livegate-rdd")
    return df.checkpoint(eager=True)


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/livegate/{job}-{uuid.uuid4().hex[:12]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def is_complete(spark: SparkSession, table_dir: str) -> bool:
    """True when a Parquet folder was committed (Spark leaves a ``_SUCCESS`` marker)."""
    return exists(spark, f"{table_dir}/_SUCCESS")


def child_numbers(spark: SparkSession, parent: str, prefix: str) -> list[int]:
    """Numbers ``n`` of the child folders ``<parent>/<prefix><n>``, ascending."""
    fs, jpath = _fs_and_path(spark, parent)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit():
            found.append(int(name[len(prefix):]))
    return sorted(found)


def write_batch_folder(df: DataFrame, folder: str, fmt: str = "parquet") -> None:
    """Write one batch's rows to its own folder, replacing what a replay left there."""
    df.write.mode("overwrite").format(fmt).save(folder)


def write_partitions(df: DataFrame, table: str, by: list[str]) -> None:
    """Write rows into a partitioned table, replacing only the partitions that ``df`` has rows for."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(table)


def publish_tables(spark: SparkSession, folder: str, tables: dict[str, DataFrame]) -> None:
    """Write tables that belong together and make them the current ones of ``folder`` at once.

    Each call writes a subfolder of its own.  Readers follow a marker that is moved at the end, so they
    never see half of a run, and a run that fails leaves the tables of the one before in place.
    """
    run = f"run-{uuid.uuid4().hex[:12]}"
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{run}/{name}")
    write_text_marker(spark, f"{folder}/current", run)


def published_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of the last run that was published in ``folder``."""
    return spark.read.parquet(f"{folder}/{read_text_marker(spark, f'{folder}/current')}/{name}")


def write_text_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a one-line marker file (overwriting), e.g. which version a batch used."""
    fs, jpath = _fs_and_path(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_marker(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        return reader.readLine()
    finally:
        stream.close()
