"""Quality rules: how far a text's make-up lies from that of its language.

A text's histogram of character classes and its histogram of common words are compared with
those of each language, by Jensen-Shannon distance. Text in any of the languages is close to
one of them; symbol junk, lists of names or shouted text are close to none. Short texts have
ragged histograms, so each comparison needs a least number of words.

All work is done by built-in column functions within each row; nothing but the languages'
totals is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trestle.session import materialize
from trestle.sources.tables import table_path

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
CLASS_DISTANCE = 0.27
WORD_DISTANCE = 0.25
LEAST_WORDS_FOR_WORDS = 100

COMMON_WORDS = 10  # most frequent words of each language whose shares are compared

#: Patterns of all characters outside a class; what is left after removing them is counted.
OUTSIDE = {
    "space": "[^ \\t\\n\\x0B\\f\\r]+",
    "capital": "[^A-Z]+",
    "digit": "[^0-9]+",
    "mark": "[^.,;:!?'\"()-]+",
    "symbol": "[^#*$%&|<>]+",
}
SPACES = "[ \\t\\n\\x0B\\f\\r]+"
LETTERS = "[a-z\\x{80}-\\x{10FFFF}]+"
CLASSES = (*OUTSIDE, "extra byte", "other")


def _repeated_windows(frame: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words in runs of three that the text has more than once.

    Each window is one number, its hash in the high bits and its place in the low ones, of which there are as many as the text needs.
    After sorting, equal windows are neighbours; their words are compared to be sure.
    """
    frame = frame.withColumn("_low", F.expr("shiftleft(1L, int(ceil(log2(greatest(n_words, 2))))) - 1")).withColumn("_high", F.bitwise_not("_low"))
    word = lambda i, k: F.get("_hashes", (i.bitwiseAND(F.col("_low")) + k).cast("int"))
    packed = F.transform(
        F.slice("_hashes", F.lit(1), F.greatest(F.size("_hashes") - 2, F.lit(0))),
        lambda h, i: F.xxhash64(h, F.get("_hashes", i + 1), F.get("_hashes", i + 2)).bitwiseAND(F.col("_high")).bitwiseOR(i.cast("bigint")),
    )

    def same(a: Column, b: Column) -> Column:
        equal = a.bitwiseXOR(b).bitwiseAND(F.col("_high")) == 0
        return F.coalesce(reduce(lambda x, k: x & (word(a, k) == word(b, k)), range(3), equal), F.lit(False))

    twins = F.filter(
        F.transform("_sorted", lambda w, k: F.when(same(w, F.get("_sorted", k + 1)), k)), lambda k: k.isNotNull()
    )
    place = lambda k: F.get("_sorted", k).bitwiseAND(F.col("_low"))
    places = F.flatten(F.transform("_twins", lambda k: F.array(place(k), place(k + 1))))
    covered = lambda at, k: F.coalesce(F.least(F.get("_places", k + 1) - at, F.lit(3)), F.lit(3)).cast("bigint")
    return (
        frame.withColumn("_sorted", F.sort_array(packed))
        .withColumn("_twins", twins)
        .withColumn("_places", F.sort_array(F.array_distinct(places)))
        .withColumn("n_repeat_words", F.aggregate(F.transform("_places", covered), F.lit(0).cast("bigint"), lambda a, b: a + b))
        .drop("_sorted", "_twins", "_places", "_low", "_high")
    )


def common_words(docs: DataFrame, number: int = COMMON_WORDS) -> list[int]:
    """Hashes of the ``number`` most frequent words with a letter of each language, counted over all its texts.

    Words are counted per language before they are shuffled; only the chosen ones come to the driver.
    """
    words = docs.where("lang is not null").select("lang", F.explode(F.split("text", SPACES)).alias("word")).where("word <> ''")
    counts = words.groupBy("lang", "word").agg(F.count("*").alias("n")).where(F.col("word").rlike("\\p{L}"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    return sorted({r.word for r in counts.withColumn("place", place).where(F.col("place") <= number).select(F.xxhash64("word").alias("word")).collect()})


def text_measures(docs: DataFrame, vocabulary: list[int]) -> DataFrame:
    """``doc_id``, ``lang``, counts of words and characters, and both histograms of every row.

    ``vocabulary`` has the hashes of the words that the second histogram counts; the others count together.
    """
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike("[^ \\t\\x0B\\f\\r]"))
    left = [F.length(F.regexp_replace("_rest", pattern, "")).cast("bigint") for pattern in OUTSIDE.values()]
    known = [F.lit(w).cast("bigint") for w in vocabulary]
    frame = (
        docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("_text"))
        .withColumn("_hashes", F.transform(F.array_remove(F.split("_text", SPACES), ""), lambda w: F.xxhash64(w)))
        .withColumn("n_words", F.size("_hashes").cast("bigint"))
        .withColumn("_lines", lines)
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"))
        .withColumn("_rest", F.regexp_replace("_text", LETTERS, ""))
        .withColumn("_counts", F.array(*left))
        .withColumn("_common", F.filter("_hashes", lambda h: h.isin(*vocabulary)))
        .withColumn("_chars", F.length("_text").cast("bigint"))
        .withColumn("_bytes", F.octet_length("_text").cast("bigint"))
        .drop("_text", "_lines", "_rest")
    )
    count = {name: F.get("_counts", F.lit(k)) for k, name in enumerate(OUTSIDE)}
    other = F.col("_chars") - reduce(lambda a, b: a + b, count.values())
    occurs = lambda word: (F.size("_common") - F.size(F.array_remove("_common", word))).cast("bigint")
    tally = list(map(occurs, known))
    rest = F.col("n_words") - F.size("_common")
    return _repeated_windows(frame).select(
        "doc_id",
        "lang",
        "n_words",
        (F.col("_chars") - count["space"]).alias("word_chars"),
        count["symbol"].alias("n_symbols"),
        "n_dup_lines",
        "n_repeat_words",
        F.concat("_counts", F.array(F.col("_bytes") - F.col("_chars"), other)).alias("classes"),
        F.array(*tally, rest.cast("bigint")).alias("words"),
    )


def _references(measured: DataFrame, words: int) -> list[tuple[list[float], list[float]]]:
    """Class and word shares of each language over all its documents; one row per language."""
    sizes = {"classes": len(CLASSES), "words": words + 1}
    sums = [F.array(*[F.sum(F.get(c, F.lit(k))) for k in range(n)]).alias(c) for c, n in sizes.items()]
    rows = measured.where(F.col("lang").isNotNull() & (F.col("n_words") >= LEAST_WORDS)).groupBy("lang").agg(*sums).collect()
    share = lambda counts: [c / sum(counts) for c in counts]
    return [(share(r.classes), share(r.words)) for r in rows]


def divergence(counts: str, reference: list[float]) -> Column:
    """Jensen-Shannon distance (0 to 1) between an array of counts and a reference's shares."""
    total = F.aggregate(counts, F.lit(0).cast("bigint"), lambda a, b: a + b)
    part = lambda x, mean: F.when(x > 0, x * F.log2(x / mean)).otherwise(0.0)
    terms = F.zip_with(
        F.transform(counts, lambda c: c / total),
        F.array(*map(F.lit, reference)),
        lambda p, q: (part(p, (p + q) / 2) + part(q, (p + q) / 2)) / 2,
    )
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))


def text_rules(docs: DataFrame) -> DataFrame:
    """Measures and verdict for every row of ``docs``, from ``doc_id``, ``text`` and ``lang``.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated runs of three.
    ``class_distance`` and ``word_distance`` are those to the nearest language, null when the
    text is too short to tell or no language is known. ``kept`` is false if a rule fails. A
    null text counts as empty; repeated rows are judged one by one.
    """
    vocabulary = common_words(docs)
    measured = materialize(text_measures(docs, vocabulary), "measures")
    references = _references(measured, len(vocabulary))
    nearest = lambda column, k: F.array_min(F.array(*[divergence(column, r[k]) for r in references], F.lit(None).cast("double")))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    near = F.coalesce(F.col("class_distance") <= CLASS_DISTANCE, F.lit(True)) & F.coalesce(
        F.col("word_distance") <= WORD_DISTANCE, F.lit(True)
    )
    return (
        measured.withColumn("base_failed", failed)
        .withColumn("class_distance", F.when(F.col("n_words") >= LEAST_WORDS, nearest("classes", 0)))
        .withColumn("word_distance", F.when(F.col("n_words") >= LEAST_WORDS_FOR_WORDS, nearest("words", 1)))
        .withColumn("kept", ~F.col("base_failed") & near)
        .drop("lang", "classes", "words")
    )


def document_text_rules(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quality rules over every document."""
    return text_rules(spark.read.parquet(table_path(table_dir, "documents")))
