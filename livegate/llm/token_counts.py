"""Token counts of whole documents, however long, under a tokenizer that drops white space.

White space always ends a word for such a tokenizer, so the tokens of a text are those of its words,
and each distinct word is encoded once per task.  Documents longer than ``chunk_chars`` are cut at
white space into chunks that any executor can count, and the counts are added up.

A null or empty text has no tokens.  Repeated rows each keep their count.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from livegate.llm.bpe import byte_letters
from livegate.llm.common import text_blocks

BLOCK_BYTES = 1 << 19
TABLE_CHARS = 1 << 22  # of words that a worker remembers
ENCODED_WORDS = 4_000  # in one call, as its result is held until the call ends
MERGED_CHARS = 500  # of a word; merging takes time by the square of its length
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 512
WHITE_SPACE = regex.compile(r"\p{White_Space}")
WORDS = regex.compile(r"\P{White_Space}+")
NOT_WHITE_SPACE = "\x1c\x1d\x1e\x1f"  # though ``str.split`` takes them for it


def _words(text: str) -> list[str]:
    return WORDS.findall(text) if any(c in text for c in NOT_WHITE_SPACE) else text.split()


def word_merger(tokenizer_json: str) -> Callable[[str], np.ndarray] | None:
    """A function that counts the tokens of normalized words, given as lines of one text.

    It merges the bytes of all words in one call, without the places and texts of tokens that the
    tokenizer itself returns.  None for a tokenizer other than byte pairs with a mark at the end of words.
    """
    from tiktoken import Encoding

    spec = json.loads(tokenizer_json)
    model, steps = spec["model"], (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    suffix = model.get("end_of_word_suffix")
    if not (spec["normalizer"] and suffix and [step["type"] for step in steps] == ["Split", "ByteLevel"]):
        return None
    # No word holds a space, so a space can stand for the mark.  Merges are made in the order of the
    # ids they lead to, so ids serve as ranks.
    letters, added = byte_letters(), {token["content"] for token in spec["added_tokens"]}
    ranks = {
        bytes(letters[c] for c in piece.removesuffix(suffix)) + b" " * piece.endswith(suffix): i
        for piece, i in model["vocab"].items()
        if piece not in added
    }
    merge = Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={}).encode_to_numpy
    pattern = steps[0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")
    pieces, line_end = regex.compile(f"\n|{pattern}").findall, ranks[b"\n "]

    def count(lines: str) -> np.ndarray:
        return np.diff(np.flatnonzero(merge(" ".join(pieces(lines)) + " ") == line_end), prepend=-1) - 1

    return count


class WordCounts:
    """Tokens of single words, remembered from task to task."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.merged = word_merger(tokenizer_json)
        self.known: dict[str, int] = {}
        self.known_chars = 0

    def of(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        words = [_words(text) for text in texts]
        if self.known_chars > TABLE_CHARS:
            self.known, self.known_chars = {}, 0
        new = [word for word in set().union(*words) if word not in self.known]
        whole = [word for word in new if not self._can_be_merged(word)]
        for some, count in ((whole, self._encoded), ([*set(new).difference(whole)], self._merged)):
            for at in range(0, len(some), ENCODED_WORDS):
                part = some[at : at + ENCODED_WORDS]
                self.known.update(zip(part, count(part)))
        self.known_chars += sum(map(len, new))
        return [sum(map(self.known.__getitem__, own)) for own in words]

    def _can_be_merged(self, word: str) -> bool:
        return self.merged is not None and len(word) <= MERGED_CHARS and not any(token in word for token in self.added)

    def _merged(self, words: list[str]) -> list[int]:
        """Tokens of each word, for words without white space and added tokens."""
        normal = self.tokenizer.normalizer.normalize_str(" ".join(words))
        return self.merged(normal.replace(" ", "\n") + "\n").tolist()

    def _encoded(self, words: list[str]) -> list[int]:
        """Tokens of each word, all encoded as one text, which costs far less than a text for each."""
        begins = np.cumsum([0, *(len(word) + 1 for word in words[:-1])])
        tokens = self.tokenizer.encode(" ".join(words), add_special_tokens=False).offsets
        places = np.searchsorted(begins, np.array([begin for begin, _ in tokens], "int64"), "right") - 1
        return np.bincount(places, minlength=len(words)).tolist()


@lru_cache(maxsize=1)
def _worker_counts(tokenizer_json: str) -> WordCounts:
    """One tokenizer for each worker process, whatever the number of its tasks."""
    return WordCounts(tokenizer_json)


def _with_counts(docs: DataFrame, shared, text: str) -> DataFrame:
    """Replace ``text`` by ``n_tokens``, adding up the tokens of its words."""
    kept = [f for f in docs.schema if f.name not in (text, "n_tokens")]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _worker_counts(shared.value)
        for block in text_blocks(batches, text, BLOCK_BYTES):
            counts = pa.array(words.of([t or "" for t in block.column(text).to_pylist()]), pa.int64())
            yield pa.RecordBatch.from_arrays([*(block.column(n) for n in names), counts], [*names, "n_tokens"])

    return docs.mapInArrow(run, T.StructType([*kept, T.StructField("n_tokens", T.LongType())]))


def _cut(texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Chunks of about ``chunk`` characters that end where white space is.

    A chunk without white space in the ``overlap`` characters after its end goes on to the next end.
    """

    def run(batches):
        for batch in batches:
            for key, text in zip(batch.column("text_key").to_pylist(), batch.column("text").to_pylist()):
                start = number = 0
                for end in range(chunk, len(text) + chunk, chunk):
                    found = WHITE_SPACE.search(text, end, end + overlap)
                    if found or end >= len(text):
                        cut = found.start() if found else len(text)
                        yield pa.RecordBatch.from_pydict({"text_key": [key], "chunk": [number], "text": [text[start:cut]]})
                        start, number = cut, number + 1

    return texts.mapInArrow(run, "text_key string, chunk bigint, text string")


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    text: str = "text",
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Replace ``text`` by ``n_tokens``, without begin, end or padding tokens.

    ``tokenizer`` is the path of a tokenizers file whose pre-tokenizer drops white space.  A chunk of a
    long text can be ``overlap_chars`` longer than ``chunk_chars`` to end at white space.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    long = F.length(text) > chunk_chars
    short = _with_counts(docs.where(~F.coalesce(long, F.lit(False))), shared, text)

    key = F.sha2(text, 256)
    texts = docs.where(long).select(key.alias("text_key"), F.col(text).alias("text"))
    chunks = _cut(texts, chunk_chars, overlap_chars).dropDuplicates(["text_key", "chunk"])
    counted = _with_counts(chunks, shared, "text").groupBy(F.col("text_key").alias("_text_key")).agg(F.sum("n_tokens").alias("n_tokens"))
    names = [c for c in docs.columns if c not in (text, "n_tokens")]
    keyed = docs.where(long).select(*names, key.alias("_text_key"))
    return short.unionByName(keyed.join(counted, "_text_key").select(*names, "n_tokens"))
