"""Documents that hold passages of benchmark items, by spaced-seed hashing.

Texts are compared as lower-case words of letters and digits. A seed is a fixed mask over
consecutive words that ignores some of them, so a copy still gives equal hashes when the
ignored words were changed. Where a document and an item share a seed hash, the words
around the hit are compared place by place, and enough equal ones make it a leak.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.llm.words import mix, odd_weights, word_hashes
from trestle.session import ship_package
from trestle.sources.tables import table_path

#: Words that count (1) and words that are ignored (0). However the changed words lie, a copy of
#: an item of 8 to 16 words with enough equal ones holds a seed, and so does a longer passage
#: with every third word or fewer changed at even distances.
MASKS = (
    *("101101011", "11010001011", "1110111", "1100100111", "111111"),
    *("11110011", "10011111", "1011111", "1111011"),
)
REACH = 16  # words compared on either side of a hit
LEAK_WORDS = 12  # equal words near a hit that make a leak
SHORT_SHARE = 0.8  # for an item with fewer words than that can give: this share of it
SHORT_WORDS = 6  # items with fewer words hold no seed and are found by all their words in a row
TINY_WORDS = 3  # with fewer than this, they must be the whole document
FILTER_BITS = 1 << 26  # 8 MB, however many items there are


def seed_hashes(words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per mask the hash at every word where the whole mask fits into the text, and that word."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    for number, mask in enumerate(MASKS):
        places = [i for i, c in enumerate(mask) if c == "1"]
        n = max(len(words) - len(mask) + 1, 0)
        sums = np.full(n, number, np.uint64)
        for place, weight in zip(places, odd_weights(len(places), 4), strict=True):
            sums += words[place : place + n] * weight
        at = np.flatnonzero(np.arange(n) + len(mask) <= ends[:n])
        yield mix(sums[at]), at


def short_hashes(words: np.ndarray, bounds: np.ndarray, items: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of short items as a whole, or of every place in documents where such an item could stand."""
    sizes = np.diff(bounds)
    for size in range(1, SHORT_WORDS):
        if items or size < TINY_WORDS:
            at = bounds[:-1][sizes == size]
        else:
            at = np.arange(max(len(words) - size + 1, 0))
            at = at[at + size <= np.repeat(bounds[1:], sizes)[at]]
        sums = np.full(len(at), len(MASKS) + size, np.uint64)
        for place, weight in enumerate(odd_weights(size, 5)):
            sums += words[at + place] * weight
        yield mix(sums), at


def _seed_rows(key: pa.Array, text: pa.Array, allowed: np.ndarray | None) -> pa.RecordBatch:
    """Seeds of a batch of texts, each with the words around it; zeros stand outside the text."""
    words, bounds = word_hashes(text, letters_only=True)
    found = []
    for hashes, at in (*seed_hashes(words, bounds), *short_hashes(words, bounds, items=allowed is None)):
        if allowed is not None:
            cell = hashes % np.uint64(FILTER_BITS)
            hit = (allowed[(cell >> np.uint64(3)).astype(np.int64)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1 == 1
            hashes, at = hashes[hit], at[hit]
        found.append((hashes, at))
    hashes, at = (np.concatenate(x) for x in zip(*found, strict=True))
    owner = np.searchsorted(bounds, at, side="right") - 1
    spots = at[:, None] + np.arange(-REACH, REACH + 1)
    inside = (spots >= bounds[owner][:, None]) & (spots < bounds[owner + 1][:, None])
    near = np.zeros(spots.shape, np.uint64)
    near[inside] = words[spots[inside]] | np.uint64(1)
    flat = pa.array(near.view(np.int64).ravel())
    width = 2 * REACH + 1
    offsets = pa.array(np.arange(len(at) + 1, dtype=np.int32) * width)
    columns = [key.take(pa.array(owner)), pa.array(hashes.view(np.int64)), pa.array(at - bounds[owner]), pa.ListArray.from_arrays(offsets, flat)]
    return pa.RecordBatch.from_arrays(columns, ["key", "seed", "word", "near"])


def _seeds(texts: DataFrame, allowed=None) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = allowed.value if allowed is not None else None
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield _seed_rows(part.column("key"), part.column("text"), bits)

    kind = texts.schema["key"].dataType.simpleString()
    return texts.select("key", "text").mapInArrow(rows, f"key {kind}, seed bigint, word bigint, near array<bigint>")


def _allowed_seeds(items: DataFrame) -> np.ndarray:
    """Bit table of the seeds that items have. Its size is fixed, so it can go to every worker."""
    cells = items.select(F.pmod(F.col("seed").cast("decimal(20,0)"), F.lit(FILTER_BITS)).cast("bigint").alias("cell"))
    packed = (
        cells.select((F.col("cell") / 8).cast("bigint").alias("byte"), F.expr("shiftleft(1, int(cell % 8))").alias("bit"))
        .groupBy("byte")
        .agg(F.bit_or("bit").alias("bits"))
        .toPandas()
    )
    table = np.zeros(FILTER_BITS // 8, np.uint8)
    table[packed["byte"].to_numpy(np.int64)] = packed["bits"].to_numpy(np.uint8)
    return table


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a passage of a benchmark item: ``doc_id``, ``item_id``, ``matched``, ``first_word``.

    ``matched`` is the most equal words found near one hit, and ``first_word`` the place in
    the document of the earliest hit. A pair comes once, also when rows or ids repeat; a
    document without leaks does not come. Null and empty texts have none. An item with fewer
    than six words is found where all its words stand in a row; one with fewer than three only
    where they are the whole document, since such words also meet by chance.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = _seeds(benchmark.select(F.col("item_id").alias("key"), "text"))
    allowed = spark.sparkContext.broadcast(_allowed_seeds(items))
    found = _seeds(docs.select(F.col("doc_id").alias("key"), "text"), allowed)
    items = items.select(F.col("key").alias("item_id"), "seed", F.col("near").alias("item_near"))
    equal = F.size(F.filter(F.zip_with("near", "item_near", lambda a, b: (a == b) & (b != 0)), lambda same: same))
    length = F.size(F.filter("item_near", lambda w: w != 0))
    needed = F.least(F.lit(float(LEAK_WORDS)), F.ceil(length * SHORT_SHARE))
    return (
        found.join(items, "seed")
        .select(F.col("key").alias("doc_id"), "item_id", "word", equal.alias("matched"), needed.alias("needed"))
        .where("matched >= needed")
        .groupBy("doc_id", "item_id")
        .agg(F.max("matched").alias("matched"), F.min("word").alias("first_word"))
    )


def leaking_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item."""
    return leaks(
        spark.read.parquet(table_path(table_dir, "documents")), spark.read.parquet(table_path(table_dir, "benchmark"))
    )
