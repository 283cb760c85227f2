"""Page extraction, quality, language and source mixing on small rows made up for the test."""

import base64
import math
import tracemalloc
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from livegate.llm import html_text, language, mixing, near_duplicates, quality, word_hashes
from livegate.llm.common import tokenizer_file

ENGLISH = "the old house near the river was quiet and the children were playing with their friends in the garden"
GERMAN = "das alte Haus am Fluss war ruhig und die Kinder spielten mit ihren Freunden im Garten hinter der Schule"


def test_article_without_its_surroundings(spark):
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body class='has-sidebar'><nav><a href=/>Home</a></nav>"
        "<div class=box><h1>Head {0}</h1><p>One &amp; <b>tw</b>o<p>Three\n  four {1}<script>'<p>no'</script></div>"
        "<div class='cookie-notice'>Accept</div><div id=comments><p>A reader writes much more than the article does here</p></div>"
        "<footer>&copy;</footer></body></html>"
    )
    rows = [(i, "http://a.example/x", page.replace("{0}", str(i)).replace("{1}", "word " * i)) for i in range(6)]
    rows += [(10, None, None), (11, "not a url", ""), (12, None, "plain <![x[ text"), (13, "http://b.example", "<nav>menu</nav>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in html_text.main_text(pages).collect()}
    want = {i: " ".join(f"Head {i} One & two Three four {'word ' * i}".split()) for i in range(6)}
    assert got == want | {10: "", 11: "", 12: "plain", 13: ""}
    assert html_text.main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("around", ['<form id="aspnetForm">%s</form>', '<article class="post tag-privacy category-social">%s</article>'])
def test_article_inside_what_only_looks_like_noise(around):
    page = html_text.Page(f"<body>{around % '<nav>Home</nav><p>The text</p><form id=search>Find</form>'}</body>")
    assert [segment["text"] for segment in page.segments()] == ["The text"]


@pytest.mark.parametrize("start", ['<div class="content print-area">', '<section id="legal-notice">'])
def test_doubtful_names_hide_notices_but_not_articles(start):
    article = "<h1>Title</h1><p>The first part</p><p>The second part</p>"
    texts = lambda html: " ".join(segment["text"] for segment in html_text.read_page(html).segments())
    comments = "<div class=comments><p>A reader writes more than the whole article has to say</p></div>"
    close = f"</{start[1:].split()[0]}>"
    assert texts(f"<body><nav>Home</nav>{start}{article}{comments}{close}</body>") == "Title The first part The second part"
    assert texts(f"<body><div>{article}</div>{start}<p>One</p><p>Two</p><p>Three</p>{close}</body>") == "Title The first part The second part"


def test_menus_nested_very_deeply_stay_out_and_cost_little():
    deep = "<div>" * 30_000 + "<p>Text<nav>Menu</nav></zz>" + "<div><p>More</p><aside>Aside</aside>" * 10_000
    assert [segment["text"] for segment in html_text.read_page(deep).segments()] == ["Text" + " More" * 10_000]


def test_quality_learns_from_labelled_rows_only(spark):
    words = ENGLISH.split()
    good = [" ".join(words[i % 7 :] + words[: i % 11]).capitalize() + "." for i in range(60)]
    bad = [" | ".join(words[i % 9 : i % 9 + 9]) + " $$$ ###" for i in range(60)]
    rows = list(enumerate(good + bad)) + [(500, None), (501, ""), (None, "x"), (0, good[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)] + [(0, 1), (None, 0), (900, 0)], "doc_id long, quality int")
    got = quality.score_quality(docs, quality.learn_quality(docs, labels)).collect()
    assert len(got) == len(rows) and all(0 <= r["score"] <= 1 for r in got)
    assert all((r["score"] >= 0.5) == (r["doc_id"] < 60) for r in got if r["doc_id"] is not None and r["doc_id"] < 120)
    nothing = quality.learn_quality(docs, labels.limit(0))
    assert {r["score"] for r in quality.score_quality(docs, nothing).collect()} == {0.5}


def test_languages_of_held_out_and_odd_texts(spark):
    pieces = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    cut = lambda text, i: " ".join(text.split()[i % 6 : i % 6 + 12])
    rows = [(i, cut(ENGLISH, i), "en") for i in range(20)] + [(100 + i, cut(GERMAN, i), "de") for i in range(20)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language.learn_languages(known, pieces)
    odd = [(1, None), (2, ""), (3, "123 !!"), (4, "the children were quiet"), (5, "die Kinder und der Fluss"), (6, "THE RIVER " * 4000), (7, "x" * 5000)]
    docs = spark.createDataFrame(odd, "doc_id long, text string")
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify(docs, models, pieces).collect()}
    assert [got[i] for i in (1, 2, 3)] == [("und", 0.0)] * 3
    assert [got[i][0] for i in (4, 5, 6)] == ["en", "de", "en"] and 0.5 <= got[7][1] <= 1
    none = language.learn_languages(known.limit(0), pieces)
    assert {r["lang_pred"] for r in language.identify(docs, none, pieces).collect()} == {"und"}


def test_learning_a_language_of_many_words_takes_little_memory():
    letters = np.random.default_rng(0).choice(list("etaoinshrdlu"), (100_000, 9))
    words = pa.array(sorted({"".join(row) for row in letters}))  # made up for the test
    pieces = language.vocabulary(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    tracemalloc.start()
    try:
        learned = language.learn(words, np.ones(len(words)), pieces, 1)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert math.isclose(learned.sum(), 1) and peak < 80e6


def test_languages_are_learned_from_whole_texts_beside_very_long_ones(spark):
    rows = [(i, ENGLISH, "en") for i in range(10)] + [(100 + i, GERMAN, "de") for i in range(10)]
    late = {"en": "whither thou goest", "de": "wohin du gehst"}  # at the end of long texts only
    rows += [(200 + i, "qqq zzz " * 5000 + late[lang], lang) for i, lang in enumerate(["en", "de"] * 3)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    pieces = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    learned = {r["lang"]: np.array(r["probabilities"]) for r in language.learn_languages(known, pieces).collect()}
    for order in (known.orderBy("doc_id"), known.orderBy(F.desc("doc_id"))):
        for r in language.learn_languages(order.coalesce(1), pieces).collect():
            assert np.allclose(r["probabilities"], learned[r["lang"]])
    texts = ["the children were quiet", "die Kinder und der Fluss", "whither goest thou", "wohin gehst du"]
    docs = spark.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string")
    found = language.identify(docs, language.learn_languages(known, pieces), pieces).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found if r["score"] > 0.99} == {1: "en", 2: "de", 3: "en", 4: "de"}


def test_likelihood_sums_all_segmentations_of_words_of_any_length(scratch):
    file = Path(scratch) / "pieces.tiktoken"
    pieces = [b" garden", b"gar", b"den", b"enga", b" the", b"the ", "\u6771\u4eac\u90fd".encode()]
    file.write_text("".join(f"{base64.b64encode(p).decode()} {i}\n" for i, p in enumerate(pieces)))
    vocabulary = language.vocabulary(str(file))
    known = {p.removeprefix(b" ") for p in pieces if p != b"the "}
    chance = Fraction(1, 26 + 26 + 128 + len(known))  # single letters and bytes from 0x80, and the pieces

    def likelihood(word):
        totals = [Fraction(1)]
        for end in range(1, len(word) + 1):
            starts = [i for i in range(end) if end - i == 1 or word[i:end] in known]
            totals.append(sum(totals[i] for i in starts) * chance)
        return math.log(totals[-1].numerator) - math.log(totals[-1].denominator)

    texts = ["garden", "the garden", "garden" * 40, "\u6771\u4eac\u90fd" * 30, "x" * 500]
    scorer = language.Scorer(vocabulary, np.full((26 + 26 + 128 + len(known), 1), float(chance)))
    want = [sum(likelihood(word) for word in text.encode().split()) for text in texts]
    assert scorer.score(pa.array(texts))[:, 0] == pytest.approx(want, rel=1e-9)


def test_long_texts_give_the_same_terms_and_words_in_sections(monkeypatch):
    texts = ["One two two, three!  \n\n " * 30 + "x" * 90 + " x\x01\x01 \x01 end end", "", "a b", "  ", "\u00e9t\u00e9 " * 40]
    whole = [(quality.TermCounter().rows(pa.array([t])), near_duplicates.Shingler().sets(pa.array([t]))[0]) for t in texts]
    together = near_duplicates.Shingler().sets(pa.array(texts))
    for size in (1, 7, 40):
        monkeypatch.setattr(word_hashes, "SECTION_BYTES", size)
        for text, (terms, shingles) in zip(texts, whole):
            assert np.array_equal(quality.TermCounter().rows(pa.array([text])), terms)
            assert np.array_equal(near_duplicates.Shingler().sets(pa.array([text]))[0], shingles)
        assert all(map(np.array_equal, near_duplicates.Shingler().sets(pa.array(texts)), together))
    assert np.allclose(quality.TermCounter().rows(pa.array(texts)), np.concatenate([terms for terms, _ in whole]))


def test_mix_meets_targets_with_overlapping_sources(spark):
    rows = [(i, 1 + i % 9, ["a"] if i % 3 else ["a", "b"]) for i in range(3000)] + [(i, 5, [None]) for i in range(3000, 3400)] + [(9000, 0, ["c"])]
    docs = spark.createDataFrame(rows, "doc_id long, size long, sources array<string>")
    got = mixing.mix(docs, (1.0, 3.0)).collect()
    assert len(got) == len(rows) and all(r["taken"] in {n * r["size"] for n in range(4)} for r in got)
    assert sum(r["taken"] for r in got) == pytest.approx(sum(r[1] for r in rows), rel=0.01)
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mix(docs.repartition(7), (1.0, 3.0)).collect()))


@pytest.mark.parametrize("weights", [(1.0, 2.0), (2.0, 1.0), (1.0, 1.2), (1.2, 1.0)])
def test_mix_meets_targets_beside_a_document_of_half_a_source(spark, weights):
    rows = [(i, 20 + i % 9, ["ab"[i % 2]]) for i in range(4000)] + [(9000, 48_000, ["a"]), (9001, 48_000, ["b"])]
    docs = spark.createDataFrame(rows, "doc_id long, size long, sources array<string>")
    for seed in range(3):
        got = mixing.mix(docs, weights, seed).groupBy("target").agg({"taken": "sum"}).collect()
        assert len(got) == 2 and all(r["sum(taken)"] == pytest.approx(r["target"], rel=0.002) for r in got)


def test_mix_of_many_sources_equals_the_mix_by_flow(spark, monkeypatch):
    rows = [(i, 1 + i % 7, [f"host{i * i % 211 % 60}"]) for i in range(3000)] + [(i, 5, [None]) for i in range(3000, 3040)]
    rows += [(9000, 0, ["empty"]), (9001, 4, []), (9002, 20_000, ["large"])]
    docs = spark.createDataFrame(rows, "doc_id long, size long, sources array<string>")
    by_id = lambda mixed: sorted((r["doc_id"], r["size"], r["source_size"], round(r["target"], 6), r["taken"]) for r in mixed.collect())
    want = by_id(mixing.mix(docs, (5.0, 2.0, 1.0)))
    monkeypatch.setattr(mixing, "MAX_PATTERNS", 10)
    assert by_id(mixing.mix(docs, (5.0, 2.0, 1.0))) == want
    both = spark.createDataFrame([(9003, 1, ["host1", "host2"])], docs.schema)
    with pytest.raises(ValueError, match="overlapping"):
        mixing.mix(docs.unionByName(both), (5.0, 2.0, 1.0))
