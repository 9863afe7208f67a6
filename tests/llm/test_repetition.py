"""Runs of repeated words against a search of every period and place."""

import random

import numpy as np

from trestle.llm.repetition import repeats, runs


def searched(words):
    periods = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(6, 4 * period):
                periods.setdefault((start, at + period - start), period)
            at += 1
    return sorted([(s, n, p) for (s, n), p in periods.items()], key=lambda r: (r[0], r[2]))


def test_runs_match_a_full_search():
    draw = random.Random(3)
    for _ in range(1500):
        size = draw.choice([0, 1, 5, 6, 7, 20, 60, 150, 400])
        words = [draw.randrange(draw.choice([1, 2, 3, 30])) for _ in range(size)]
        for _ in range(2 if size > 8 else 0):
            period = draw.randrange(1, size // 4 + 1)
            start = draw.randrange(size - period)
            for i in range(start + period, draw.randrange(start, size)):
                words[i] = words[i - period]
        assert [tuple(r) for r in runs(np.array(words, np.int64)).tolist()] == searched(words)


def test_a_long_loop_ends_soon():
    assert runs(np.arange(300_000) % 7).tolist() == [[0, 300_000, 7]]


def test_repeats_of_odd_texts(spark):
    texts = ["a b\tc  a b c a b c a b c\nd", "x x x x x x", "x x x x x", "", None, " \n", "é É é É é É é É"]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id int, text string, repeats int")
    found = {r.doc_id: r.repeats for r in repeats(docs).collect()}
    assert [found[i].collapsed for i in range(7)] == ["a b c d", "x", "x x x x x", "", "", "", "é É"]
    assert [[tuple(r) for r in found[i].runs] for i in (0, 1, 2, 4)] == [[(0, 12, 3)], [(0, 6, 1)], [], []]
    assert found[0].strongest.asDict() == {"start": 0, "length": 12, "period": 3} and found[2].strongest is None
    assert repeats(docs.limit(0)).count() == 0
