"""Periodic runs against a search of every period, on small texts made up for the test."""

import random
import re

import numpy as np

from livegate.llm.periodic_runs import collapse_runs, find_runs


def every_run(words):
    """All runs as ``start, length, period``, found by comparing all words one period apart."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            if at > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            at += at == start
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(rng, depth=0):
    """Words with runs inside runs, broken runs and noise."""
    kind = rng.randrange(5 if depth < 4 else 3)
    if kind == 0:
        return rng.choices(range(3), k=rng.randrange(1, 80))
    if kind == 1:
        unit = rng.choices(range(rng.choice([2, 3, 50])), k=rng.randrange(1, 40))
        return (unit * 12)[: rng.randrange(1, 12 * len(unit))]
    if kind == 2:
        return ([0] * rng.randrange(1, 30) + [1]) * rng.randrange(1, 7)
    if kind == 3:
        return sum((repetitive(rng, depth + 1) for _ in range(3)), [])
    words = repetitive(rng, depth + 1)[:100] * rng.randrange(1, 6)
    words[rng.randrange(len(words))] = 1
    return words


def test_runs_equal_a_search_of_every_period():
    rng, total = random.Random(5), 0
    for _ in range(500):
        words = repetitive(rng)[:500]
        want = every_run(words)
        assert [tuple(run) for run in find_runs(np.array(words)).tolist()] == want
        total += len(want)
    assert total > 500


def test_long_sequences():
    nested = np.array(([0] * 100 + [1]) * 2000)
    assert find_runs(nested).tolist()[:2] == [[0, 100, 1], [0, 202_000, 101]]
    assert find_runs(np.zeros(300_000, int)).tolist() == [[0, 300_000, 1]]
    assert find_runs(np.tile(np.arange(70_001), 4)).tolist() == [[0, 280_004, 70_001]]
    assert find_runs(np.arange(300_000)).tolist() == [] == find_runs(np.array([], int)).tolist()


def test_texts_of_a_table(spark):
    line = "Buy now, é 北京 only today!"
    texts = [None, "", " \n", "word", "no no no no no", "no no no no no no", "No no No no No no no no", "x " * 3 + "y", "x x x", "x x " * 9]
    texts += [f"start {line}\n" + f"{line}\t" * 7 + " end", f"  {(line + ' ') * 4}", (line + " ") * 50_000]
    texts += texts  # repeated rows stay apart
    rows = [(i % 5 or None, text, "old") for i, text in enumerate(texts)]
    found = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string").coalesce(1)).collect()
    assert len(found) == len(rows)
    for row, (doc_id, text, _) in zip(found, rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = every_run(words) if len(words) < 1000 else [(0, len(words), 6)]
        repeated = {i for start, length, period in want for i in range(start + period, start + length)}
        assert (row["doc_id"], row["text"], [tuple(run) for run in row["runs"]]) == (doc_id, text, want)
        assert row["collapsed"] == " ".join(word for i, word in enumerate(words) if i not in repeated)


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], "text string")).collect() == []
