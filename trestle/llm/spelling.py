"""Spelling variants of frequent words, found by signatures of their letters.

A word's letters, each with its how-manieth occurrence, are a set. One inserted, deleted or
replaced letter changes at most two members of it. The members are dealt to ``PARTS`` parts, so
two such words agree in all parts but two. Every choice of the other parts is a signature, and
words that share a signature are compared letter by letter. One change also leaves one half of
a word as it is, so each signature comes with either half, which keeps anagrams apart.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trestle.session import materialize, ship_package

LETTERS = re.compile("[a-zÀ-ÿ]+")
PARTS = 4
CHANGES = 2


def words_of(text: bytes) -> list[str]:
    """Runs of Latin letters in a UTF-8 text; A to Z count as a to z, other letters as they are."""
    return LETTERS.findall(text.lower().decode())


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, n)`` over all whole texts; a null text has no words. Each task counts a batch of texts before the shuffle."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[str] = Counter()
            for text in batch.column(0).cast(pa.large_binary()).fill_null(b""):
                seen.update(words_of(text.as_py()))
            yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _part(k: int) -> Column:
    """The members dealt to part ``k``."""
    return F.filter("members", lambda member: F.pmod(member, F.lit(PARTS)) == k)


def _keys(length: Column, longer: int) -> Column:
    """Signatures under which a word meets words of its own length, or as the ``longer`` one those a letter shorter."""
    half = ((length - longer) / 2).cast("int")
    halves = [F.substring("word", F.lit(1), half), F.right("word", half)]
    return F.array(
        *[
            F.xxhash64(length - longer, F.lit(end), piece, F.lit(k), *[F.col("parts")[i] for i in chosen])
            for end, piece in enumerate(halves)
            for k, chosen in enumerate(combinations(range(PARTS), PARTS - CHANGES))
        ]
    )


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``(a, a_n, b, b_n)`` of words that differ by one inserted, deleted or replaced letter, each pair once.

    ``words`` has distinct ``word`` of at least two letters, and ``n``.
    """
    lettered = words.select("word", "n", F.length("word").alias("length"), F.array_sort(F.split("word", "")).alias("letters"))
    members = lettered.withColumn(
        "members", F.transform("letters", lambda x, i: F.xxhash64(x, i - F.array_position("letters", x)))
    )
    parts = members.withColumn("parts", F.array(*[F.xxhash64(_part(k)) for k in range(PARTS)]))
    level = parts.select("word", "n", F.explode(_keys(F.col("length"), 0)).alias("key"))
    longer = parts.select("word", "n", F.explode(_keys(F.col("length"), 1)).alias("key"))
    a = level.select("key", F.col("word").alias("a"), F.col("n").alias("a_n"))
    b = level.withColumn("longer", F.lit(False)).union(longer.withColumn("longer", F.lit(True)))
    b = b.select("key", F.col("word").alias("b"), F.col("n").alias("b_n"), "longer")
    met = a.join(b, "key").where((F.col("longer") | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1))
    return met.select("a", "a_n", "b", "b_n").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for each ``(word, form)``: the last word that the forms lead to.

    Each pass doubles the steps taken. Forms never lead in a circle, since each is more
    frequent than the word before it.
    """
    now = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = now.select("word", "root").join(ahead, "root", "left")
        now = materialize(step.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if now.where("moved").isEmpty():
            return now.select("word", "root")


def spelling_variants(words: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each word that is long and frequent enough.

    ``words`` has distinct ``word``, and ``n``, how often it occurs. ``n_near`` counts the words one letter
    away. ``form`` is the most frequent of them (of equals the first in code-point order) if it
    occurs at least ``ratio`` times as often, else null. ``root`` is where following the forms ends,
    the word itself if it has no form. Null words are left out.
    """
    words = materialize(words.where((F.length("word") >= least_length) & (F.col("n") >= least_count)).select("word", "n"), "words")
    pairs = near_words(words)
    both = pairs.union(pairs.select("b", "b_n", "a", "a_n")).toDF("word", "n", "near", "near_n")
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    best = best.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n"))
    found = words.join(best, "word", "left").withColumn("fits", F.coalesce(F.col("form_n") >= ratio * F.col("n"), F.lit(False)))
    found = materialize(
        found.select(
            "word",
            F.when(F.col("fits"), F.col("form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(F.col("fits"), F.col("form_n")).alias("form_n"),
        ),
        "variants",
    )
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
