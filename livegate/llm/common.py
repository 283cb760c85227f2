"""Helpers the corpus operators share: saved intermediate tables, text blocks, folds."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from livegate.streaming.storage import new_work_dir

# White space that separates words: space and U+0009 to U+000D.
WORD = r"[^\x20\x09-\x0D]+"
ARROW_BATCH_BYTES = 1 << 20  # of rows that go to a Python process together


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and continue from those files.

    Later stages then neither recompute it nor depend on the executors that made it.
    """
    folder = new_work_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder.

    Batches of rows for Python processes are limited by their size from then on: by number alone, a
    batch of long texts takes a large part of an executor's memory, several times over.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES))
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(doc_id: Column | str, folds: int) -> Column:
    """The fold a document belongs to: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def text_blocks(batches: Iterator[pa.RecordBatch], column: str, block_chars: int) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows holding about ``block_chars`` bytes of ``column``.

    One row longer than that makes a block of its own, so memory follows the longest
    text and not the number of rows in a batch.
    """
    import numpy as np
    import pyarrow.compute as pc

    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype="int64") // block_chars
        cuts = np.flatnonzero(np.diff(group)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(start, end - start)
