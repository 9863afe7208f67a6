"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

from trestle.llm.spelling import spelling_variants, word_counts


def one_letter_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_variants_match_all_pairs(spark):
    draw = random.Random(8)
    base = ["".join(draw.choices("abcéß", k=draw.choice([7, 8, 9]))) for _ in range(60)]
    n = Counter({w: draw.choice([2, 30, 400]) for w in base})
    for word in base * 3:
        i = draw.randrange(len(word))
        n[draw.choice([word[:i] + word[i + 1 :], word[:i] + "x" + word[i:], word[:i] + "x" + word[i + 1 :]])] += draw.choice([1, 2, 20])
    n.update({"zzzzzzzz": 400, "zzzzzzzy": 30, "zzzzzzyy": 2})
    words = {w: c for w, c in n.items() if len(w) >= 7 and c >= 2}
    near = {w: [v for v in words if one_letter_apart(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in words if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= 10 * n[w]}

    def root(word):
        return root(form[word]) if word in form else word

    found = spelling_variants(spark.createDataFrame([*n.items(), (None, 5)], "word string, n bigint"))
    expected = [(w, form.get(w), root(w), n[w], len(near[w]), n[form[w]] if w in form else None) for w in words]
    assert any(root(w) != form[w] for w in form)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_words_of_odd_texts(spark):
    texts = [(1, "Über-ÜBER 7x\nx", 1), (2, None, 1), (3, "", 1), (4, "x" * 50_000, 1)]
    docs = spark.createDataFrame(texts, "word int, text string, n int")
    assert {r.word: r.n for r in word_counts(docs).collect()} == {"Über": 2, "x": 2, "x" * 50_000: 1}
    assert spelling_variants(word_counts(docs.limit(0))).count() == 0
