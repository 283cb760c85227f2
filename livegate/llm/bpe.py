"""Byte-level BPE encoding and decoding through a table of distinct words.

The tokenizer first splits text into words and then merges bytes inside each word, so the
ids of a text are the ids of its words in order.  Every task splits its documents into
words, encodes each distinct word once, and joins the ids back by position.  Decoding joins
ids to their byte pieces the same way.  Both joins are array gathers inside a task, and no
text or id is shuffled: joining the words of a whole corpus across machines would move
several times its size.

Defined results: a null text is encoded as an empty one; null ids decode to null; ids
outside the vocabulary decode to nothing, and bytes that are not UTF-8 to U+FFFD, as in the
library.  All other columns are kept; a column with the name of a result is replaced.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from livegate.llm.common import text_blocks

# How the byte-level tokenizer splits text into words.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    r"| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
BLOCK_BYTES = 2_000_000
TABLE_WORDS = 400_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary, as letter to byte.

    Printable Latin-1 bytes stand for themselves; the others take letters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def pieces_by_id(tokenizer_json: str) -> list[bytes]:
    """The bytes of every id; the last entry, for ids outside the vocabulary, is empty."""
    spec = json.loads(tokenizer_json)
    letters = byte_letters()
    added = {token["id"]: token["content"].encode() for token in spec["added_tokens"]}
    plain = {i: bytes(letters[c] for c in piece) for piece, i in spec["model"]["vocab"].items() if i not in added}
    known = plain | added
    return [known.get(i, b"") for i in range(max(known) + 2)]


class WordTable:
    """The distinct words seen so far, each with its ids.  It starts anew when it is large."""

    def __init__(self, tokenizer_json: str):
        from tiktoken import Encoding

        spec = json.loads(tokenizer_json)
        pieces = pieces_by_id(tokenizer_json)
        # Merges are made in the order of the ids they lead to, so ids serve as ranks.
        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        ranks = {pieces[i]: i for i in spec["model"]["vocab"].values() if i not in self.added.values()}
        whole_word = r"(?s).+"
        self.merge = Encoding("words", pat_str=whole_word, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.split = regex.compile(WORD_PATTERN).findall
        self.around_added = regex.compile("(" + ("|".join(map(regex.escape, self.added)) or "(?!)") + ")")
        self.restart = regex.compile(r"(?<=\P{White_Space})\p{White_Space}")
        self.clear()

    def clear(self) -> None:
        self.index: dict[str, int] = {}
        self.ids = np.zeros(0, "int32")
        self.starts = np.zeros(0, "int64")
        self.counts = np.zeros(0, "int64")

    def words(self, text: str) -> list[str]:
        """The words of a text; strings of added tokens are words of their own."""
        if not any(token in text for token in self.added):
            return self.split(text)
        parts = self.around_added.split(text)
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self.split(part))]

    def sections(self, text: str) -> Iterator[str]:
        """Cut a very long text where white space follows another character.

        A word never spans such a place, and what follows is split alike from there.
        """
        start = 0
        while len(text) - start > BLOCK_BYTES:
            cut = self.restart.search(text, start + BLOCK_BYTES)
            if not cut:
                break
            yield text[start : cut.start()]
            start = cut.start()
        yield text[start:] if start else text

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.index]
        found = [[self.added[w]] if w in self.added else self.merge(w) for w in new]
        counts = np.fromiter(map(len, found), "int64", len(found))
        self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
        self.counts = np.concatenate([self.counts, counts])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), "int32", int(counts.sum()))])

    def look_up(self, words: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of lists of words, one after another, and the number of ids of each list."""
        if len(self.index) > TABLE_WORDS:
            self.clear()
        self.learn(set().union(*words))
        lengths = np.fromiter(map(len, words), "int64", len(words))
        at = np.fromiter(map(self.index.__getitem__, chain.from_iterable(words)), "int64", int(lengths.sum()))
        counts = self.counts[at]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.repeat(self.starts[at] - ends[:-1], counts) + np.arange(ends[-1])]
        return ids, np.diff(ends[np.concatenate([[0], np.cumsum(lengths)])])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and where each text's ids begin and end."""
        if sum(map(len, texts)) <= 2 * BLOCK_BYTES:
            ids, lengths = self.look_up([self.words(text) for text in texts])
        else:  # holds a very long text: look up one section at a time
            found = [[self.look_up([self.words(part)])[0] for part in self.sections(text)] for text in texts]
            ids = np.concatenate([part for parts in found for part in parts])
            lengths = [sum(map(len, parts)) for parts in found]
        return ids, np.concatenate([[0], np.cumsum(lengths, dtype="int64")])


def _with(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    names = [n for n in batch.schema.names if n != name]
    return pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), column], [*names, name])


def _encoder(tokenizer_json, text: str, ids: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTable(tokenizer_json.value)
        for block in text_blocks(batches, text, BLOCK_BYTES):
            flat, bounds = words.encode([t or "" for t in block.column(text).to_pylist()])
            yield _with(block, ids, pa.ListArray.from_arrays(pa.array(bounds.astype("int32")), pa.array(flat)))

    return run


def _decoder(tokenizer_json, ids: str, text: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_by_id(tokenizer_json.value)
        table, unknown = pa.array(pieces, pa.large_binary()), len(pieces) - 1
        for batch in batches:
            lists = batch.column(ids)
            flat = lists.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
            joined = table.take(pa.array(np.where((flat < 0) | (flat > unknown), unknown, flat)))
            starts = np.frombuffer(joined.buffers()[1], "int64")[: len(flat) + 1] if len(flat) else np.zeros(1, "int64")
            data = memoryview(joined.buffers()[2] or b"")
            lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            bounds = starts[np.concatenate([[0], np.cumsum(lengths, dtype="int64")])]
            valid = lists.is_valid().to_pylist()
            decoded = [str(data[a:b], "utf-8", "replace") if ok else None for a, b, ok in zip(bounds, bounds[1:], valid)]
            yield _with(batch, text, pa.array(decoded, pa.string()))

    return run


def _schema(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*(f for f in df.schema if f.name != name), T.StructField(name, kind)])


def _shared_tokenizer(df: DataFrame, path: str):
    """The tokenizer file's text, read once by the driver and sent to every executor."""
    with open(path, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the array ``ids`` of token ids of the whole ``text``, without begin or end tokens."""
    run = _encoder(_shared_tokenizer(docs, tokenizer), text, ids)
    return docs.mapInArrow(run, _schema(docs, ids, T.ArrayType(T.IntegerType())))


def decode(encoded: DataFrame, tokenizer: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add the ``text`` that an array of token ids stands for."""
    run = _decoder(_shared_tokenizer(encoded, tokenizer), ids, text)
    return encoded.mapInArrow(run, _schema(encoded, text, T.StringType()))


def encode_and_decode(
    docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids", decoded: str = "decoded"
) -> DataFrame:
    """Both steps in one pass over the documents; the original ``text`` is left out."""
    shared = _shared_tokenizer(docs, tokenizer)
    into, back = _encoder(shared, text, ids), _decoder(shared, ids, decoded)
    kept = [f.name for f in docs.schema if f.name not in (text, ids, decoded)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from back(batch.select([*kept, ids]) for batch in into(batches))

    fields = [f for f in docs.schema if f.name in kept]
    added = [T.StructField(ids, T.ArrayType(T.IntegerType())), T.StructField(decoded, T.StringType())]
    return docs.mapInArrow(run, T.StructType(fields + added))
