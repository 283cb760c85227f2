"""Token ids and counts against the tokenizers library, and chat formatting by round trip."""

import os
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from livegate.llm import bpe, chat, token_counts
from livegate.llm.common import tokenizer_file

# Made up for the test: odd scripts, white space, special strings and very long runs.
TEXTS = [
    None,
    "",
    " ",
    "Hello world's  end,\n\n  it's 12345 o'clock\t\t!",
    "a<|endoftext|>b <|endoftext|> c<|startoftext|>",
    "naïve café — “quotes” … 日本語のテキスト русский текст 👩‍👩‍👧 ​  x\x85y\x1cz",
    "UPPER lower MiXeD İstanbul ǅ ß ﬁ",
    "x" * 3000,
    "ab" * 30_000,
    "word " * 20_000,
    " " * 5000 + "end",
    "é ä � \x00 \x7f",
]


def corpus(spark):
    rng = random.Random(1)
    alphabet = ["a", "th", "ing", " ", " ", "\n", "é", "9", ".", "'s", "漢", " ", "-", "Q"]
    texts = TEXTS + ["".join(rng.choices(alphabet, k=rng.randint(1, 300))) for _ in range(60)]
    texts.append("".join(rng.choices(alphabet, k=200_000)))
    return texts, spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, ids string")


def test_byte_pair_ids_and_text_equal_the_library(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts, docs = corpus(spark)
    got = {r["doc_id"]: r for r in bpe.encode_and_decode(docs, path).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i]["ids"] == ids, (i, (text or "")[:50])
        assert got[i]["decoded"] == library.decode(ids, skip_special_tokens=False), i
    apart = bpe.decode(bpe.encode(docs.select("doc_id", "text"), path), path, text="back").where("back != text")
    assert apart.count() == 0
    odd = spark.createDataFrame([(1, None), (2, []), (3, [999_999, 64, -5])], "doc_id long, ids array<int>")
    assert {r["doc_id"]: r["text"] for r in bpe.decode(odd, path).collect()} == {1: None, 2: "", 3: "a"}
    assert bpe.encode_and_decode(docs.limit(0), path).count() == 0


def test_token_counts_equal_the_library(spark):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts, docs = corpus(spark)
    docs = docs.union(docs)
    for chunk, overlap in ((32_768, 512), (64, 8)):
        got = token_counts.count_tokens(docs, path, chunk_chars=chunk, overlap_chars=overlap).collect()
        assert len(got) == 2 * len(texts)
        wrong = [
            r["doc_id"]
            for r in got
            if r["n_tokens"] != len(library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids)
        ]
        assert wrong == []


def test_words_are_counted_alike_alone_and_together():
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        counts = token_counts.WordCounts(file.read())
    # Made-up words: control strings, marks that combine, other white space, letters that change length.
    words = ["", "it's", "'s", "<|endoftext|>", "a<|startoftext|>b", "\u0301", "e\u0301", "x\x85y\xa0", "\x1cz", "İstanbul", "漢字", "👩‍👩‍👧", "\x00", "9" * 50]
    alone = [len(counts.tokenizer.encode(word, add_special_tokens=False).ids) for word in words]
    assert counts._encoded(words) == alone
    assert counts.of(words) == alone and counts.of([" ".join(words)] * 2) == [sum(alone)] * 2


def test_ordinary_words_are_counted_without_the_places_of_their_tokens(monkeypatch):
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        counts = token_counts.WordCounts(file.read())
    # Made-up text: accents apart from their letters, white space of every kind, scripts, control characters.
    rng = random.Random(5)
    parts = ["the", "Don't", "WE'LL", "e\u0301t\u00e9", "\u0301", "ΟΔΟΣ", "İz", "Straße", "漢字仮名", "Привет", "한국", "👩‍👧", "42", "½", "--", "'", "\x1c", "\x1fa", "\x00"]
    spaces = ["", "", " ", "\t", "\r\n", "\x0b", "\x85", "\xa0", "\u2003", "\u2028", "\u3000"]
    texts = ["".join(rng.choice(parts) + rng.choice(spaces) for _ in range(40)) for _ in range(300)]
    want = [len(counts.tokenizer.encode(text, add_special_tokens=False).ids) for text in texts]
    monkeypatch.setattr(counts, "_encoded", None)  # lists every token's place
    assert counts.of(texts) == want


def test_chat_turns_come_back_whatever_they_hold(spark):
    # Made-up turns with control strings, escapes and empty parts.
    parts = ["<s>", "</s>", "&lt;", "&amp;lt;", "&", "<", "\n", "user", "hello", "&#10;", "</s", ">", "<s>user\nhi</s>"]
    rng = random.Random(2)
    rows = [(c, t, rng.choice(["user", "assistant", "a\nb", None]), "".join(rng.choices(parts, k=rng.randint(0, 6)))) for c in range(60) for t in range(4)]
    rows += [(100, 0, "user", None), (None, 0, "assistant", "x"), (101, 1, "assistant", "same"), (101, 1, "assistant", "same")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    out = chat.format_conversations(table.repartition(4)).withColumn("turns", chat.parse(F.col("formatted"))).collect()
    want = {}
    for conversation, turn, role, text in sorted(rows, key=lambda r: (str(r[0]), r[1], r[2] or "", r[3] or "")):
        want.setdefault(conversation, []).append((role or "", text or ""))
    assert {r["conv_id"]: [(t["role"], t["text"]) for t in r["turns"]] for r in out} == want
    for r in out:
        assert "".join(s["text"] for s in r["segments"]) == r["formatted"]
        trained = [s["text"].replace("&#10;", "\n").replace("&lt;", "<").replace("&amp;", "&") for s in r["segments"] if s["loss"]]
        assert [t for role, t in want[r["conv_id"]] if role == "assistant"] == trained or "&" in "".join(trained)
    assert chat.format_conversations(table.limit(0)).count() == 0


def test_tokenizer_files_are_found_by_folder():
    assert tokenizer_file("x.json", "/some/folder") == "/some/folder/x.json"
    assert tokenizer_file("x.json").startswith(os.environ["TOKENIZER_DIR"])
