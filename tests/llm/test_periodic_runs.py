"""Periodic runs against a comparison of all words at all distances, on made-up texts."""

import random

import numpy as np

from macropanel.llm.periodic_runs import collapse_runs, find_runs, strongest_run
from macropanel.llm.text import mix


def all_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end + period - at >= max(24, 3 * period):
                found.setdefault((at, end + period), period)
            at = end + 1
    return sorted((low, high - low, period) for (low, high), period in found.items())


def stuttering_words(size):
    words = []
    while len(words) < size:
        part = [random.randrange(random.choice([2, 5, 50])) for _ in range(random.randrange(1, 40))]
        words += (part * random.choice([1, 1, 2, 4, 9]))[: random.randrange(1, 300)]
    return words


def test_runs_equal_a_full_search():
    random.seed(13)
    for _ in range(400):
        words = stuttering_words(random.choice([10, 30, 100, 300]))
        assert find_runs(mix(np.array(words, np.uint64) + np.uint64(9))) == all_runs(words)


def test_one_word_repeated_very_often():
    assert find_runs(np.full(200_000, 3, np.uint64)) == [(0, 200_000, 1)]


def test_texts_collapse(spark, documents):
    random.seed(14)
    texts = [None, "", " \n", "one", "so " * 30, "a b c\t" * 8, "Ä  ö x " * 9, "no yes " * 300_000]
    texts += [" ".join(map(str, stuttering_words(200))) for _ in range(40)]
    rows = [(i // 2, text) for i, text in enumerate(texts)]
    found = collapse_runs(documents(rows).selectExpr("*", "text AS collapsed")).collect()
    assert len(found) == len(rows)
    for row in found:
        words = (row.text or "").encode().split()
        if len(words) > 10_000:
            assert [tuple(r) for r in row.runs] == [(0, 600_000, 2)] and row.collapsed == "no yes"
            continue
        runs = all_runs(words)
        kept = [w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs)]
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed.encode() == b" ".join(kept)
    assert collapse_runs(documents([])).count() == 0


def test_strongest_run(spark):
    rows = [([(0, 30, 10), (40, 61, 20), (200, 24, 8)],), ([(5, 24, 3), (40, 80, 10)],), ([],)]
    table = spark.createDataFrame(rows, "runs array<struct<start: bigint, length: bigint, period: bigint>>")
    best = [r[0] for r in table.select(strongest_run(table.runs)).collect()]
    assert [b and b.start for b in best] == [40, 5, None]
