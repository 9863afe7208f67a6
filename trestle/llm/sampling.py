"""Bounded, repeatable samples of texts for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sampled_texts(rows: DataFrame, text: Column, key: str, size: int) -> list[str | bytes]:
    """``text`` of the ``size`` rows with the smallest distinct hashes of column ``key``.

    The hashes are ranked first, by themselves, so tasks send the driver no texts but those of
    the sample, however many tasks there are. Copies of a text count once.
    """
    drawn = rows.withColumn("_draw", F.xxhash64(key))
    least = drawn.select("_draw").distinct().orderBy("_draw").limit(size).agg(F.max("_draw")).first()[0]
    if least is None:
        return []
    chosen = drawn.where(F.col("_draw") <= least).groupBy("_draw").agg(F.min(text).alias("text"))
    return [r.text for r in sorted(chosen.collect(), key=lambda r: r._draw)]


def samples_by_group(rows: DataFrame, group: str, text: Column, key: str, size: int) -> dict[str, list[str]]:
    """``text`` of about the ``size`` rows with the smallest hashes of column ``key`` in each ``group``, never more.

    Two passes over the rows, however many groups there are: the first estimates how many distinct hashes each group
    has, and the second fetches those below the bound that leaves enough of them. Copies of a text count once.
    """
    space = 1 << 52
    drawn = rows.withColumn("_draw", F.pmod(F.xxhash64(key), F.lit(space)))
    sizes = drawn.groupBy(group).agg(F.approx_count_distinct("_draw", 0.02).alias("n")).collect()
    found: dict[str, list[str]] = {r[group]: [] for r in sizes}
    if not found:
        return found
    bounds = [F.lit(x) for r in sizes for x in (r[group], min(int(1.2 * size / max(r.n, 1) * space), space))]
    few = drawn.where(F.col("_draw") <= F.create_map(*bounds)[F.col(group)])
    for r in sorted(few.groupBy(group, "_draw").agg(F.min(text).alias("text")).collect(), key=lambda r: r._draw):
        if len(found[r[group]]) < size:
            found[r[group]].append(r.text)
    return found
