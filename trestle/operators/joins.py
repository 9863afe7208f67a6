"""Equi-joins whose large side may hold a few very hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(big: DataFrame, key: str, share: float) -> DataFrame:
    """Keys holding more than ``share`` of the rows of ``big`` (at most ``1 / share`` keys).

    Counted with map-side partial aggregation over the key column only.
    """
    counts = big.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
    total = counts.agg(F.sum("_c").alias("_t"))
    # ``total`` is one row, so the cross join is a broadcast of a single row.
    return (
        counts.crossJoin(F.broadcast(total))
        .filter(F.col("_c") > F.col("_t") * share)
        .select(key, F.lit(True).alias("_hot"))
    )


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    salt_of: list[str],
    salts: int = 64,
    share: float = 0.01,
) -> DataFrame:
    """Inner join on ``key`` that spreads each hot key of ``big`` over ``salts`` tasks.

    Rows of a hot key on the big side get a salt from a hash of ``salt_of``; the matching
    rows of the small side are copied once per salt. Other keys keep salt 0 and are not
    copied, so the small side grows only by ``salts`` rows per hot key. The hot-key table
    has at most ``1 / share`` rows, which bounds both broadcasts.
    """
    hot = F.broadcast(hot_keys(big, key, share))
    flagged = big.join(hot, key, "left")
    salt = F.when(
        F.col("_hot"), F.pmod(F.xxhash64(*[F.col(c) for c in salt_of]), F.lit(salts))
    ).otherwise(F.lit(0))
    big_salted = flagged.withColumn("_salt", salt.cast("int")).drop("_hot")
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    small_salted = (
        small.join(hot, key, "left").withColumn("_salt", F.explode(copies)).drop("_hot")
    )
    return big_salted.join(small_salted, [key, "_salt"]).drop("_salt")
