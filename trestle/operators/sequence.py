"""Positions and running values along a total order, without a single-partition window.

A window with an ``orderBy`` but no ``partitionBy`` moves every row into one task. The
functions here instead

1. write the input once as a table in the shared work folder, so an expensive upstream
   step (such as JSON decoding) runs once and not again for sampling and shuffling;
2. range-partition the rows on the (unique) order, sort within partitions and take
   ``monotonically_increasing_id()`` (partition index and position in one number); a
   running maximum, which has no partition-preserving built-in, is the one pass done in
   ``mapInPandas``; the result is written as a table too, which cuts the lineage;
3. aggregate a small per-partition summary (one row per partition, or per partition and
   key), turn it into offsets with a window over that small table, and join the offsets
   back.

Range partitioning on a unique order splits any hot key or hot instant across tasks,
so no task ever holds more than its share of rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trestle.session import materialize, ship_package

PART = "_part"


ROW_BITS = 33  # monotonically_increasing_id = partition index << 33 | row index in partition


def ranged(df: DataFrame, order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned and sorted on ``order``, tagged with ``_mid``.

    ``_mid`` is ``monotonically_increasing_id()`` taken right after the sort: its high bits
    are the range partition and its low bits the row's position within it. Without
    ``partitions`` the range exchange starts from ``spark.sql.shuffle.partitions`` and
    adaptive execution may merge neighbouring ranges (which keeps the order), so the
    partition size follows the data. The order must be unique, so partitioning and row
    order are deterministic and a recomputed task gives the same ids.
    """
    spread = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    return spread.sortWithinPartitions(*order).withColumn("_mid", F.monotonically_increasing_id())


def _prior_max_pass(tagged: DataFrame, value: str) -> DataFrame:
    """Per partition, in order: the greatest ``value`` of the earlier rows (``_lmax``).

    A running maximum has no built-in form that keeps the partitioning, so this one
    pass runs over Arrow batches in ``mapInPandas``; the rows stay where they are.
    """
    schema = T.StructType(
        list(tagged.schema.fields) + [T.StructField("_lmax", tagged.schema[value].dataType)]
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        top = None
        for pdf in batches:
            vals = pdf[value]
            shifted = vals.cummax().ffill().shift(1)
            if top is not None:
                shifted = shifted.where(shifted.notna() & (shifted > top), top)
            pdf["_lmax"] = shifted
            m = vals.max()
            if pd.notna(m):
                top = m if top is None or m > top else top
            yield pdf

    ship_package(tagged.sparkSession)
    return tagged.mapInPandas(run, schema)


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    key: str | None = None,
    prior_max_of: str | None = None,
    partitions: int | None = None,
    drop: Sequence[str] = (),
    stored: bool = False,
    later: bool = False,
) -> DataFrame:
    """Add ``ordinal`` (1-based position in ``order``) and optional running values.

    ``order`` must identify rows uniquely. With ``key``, also adds ``key_ordinal``: the
    1-based position among rows of the same key, and with ``later`` also ``key_later``: how
    many rows of the key come after it. With ``prior_max_of``, also adds
    ``prior_max``: the greatest value of that column over all earlier rows (null for
    the first row). Columns in ``drop`` only serve the order and are left out of the result.
    With ``stored``, ``df`` is cheap to read again, so it is not written first.

    Positions are plain row ids taken inside each range partition. For ``key`` the
    partition is re-sorted locally by (key, order) and a second id is taken, so each
    key's rows are contiguous and their position is the id minus the key's first id.
    """
    staged = df if stored else materialize(df, "ordered-input")
    tagged = ranged(staged, order, partitions)
    if prior_max_of:
        tagged = _prior_max_pass(tagged, prior_max_of)
    if key:
        tagged = tagged.sortWithinPartitions(key, *order).withColumn(
            "_kmid", F.monotonically_increasing_id()
        )
    local = materialize(
        tagged.withColumn(PART, F.shiftright("_mid", ROW_BITS)).drop(*drop), "ordered-pass"
    )
    numbers = [
        F.count(F.lit(1)).alias("_n"),
        F.min("_mid").alias("_first"),
        *([F.max(prior_max_of).alias("_pmax")] if prior_max_of else []),
    ]
    if key:
        per_key = local.groupBy(PART, key).agg(*numbers, F.min("_kmid").alias("_kfirst"))
        same_key = Window.partitionBy(key)
        key_earlier = same_key.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
        key_offsets = per_key.withColumn("_kbefore", F.coalesce(F.sum("_n").over(key_earlier), F.lit(0)))
        if later:
            key_offsets = key_offsets.withColumn("_ktotal", F.sum("_n").over(same_key))
        # One row per (partition, key) present: at most partitions x distinct keys rows.
        # Stored, so that Spark knows their size and shuffles the numbered rows only if they are many,
        # and so that the numbers of each partition are summed up from here without another pass over its rows.
        ko = materialize(key_offsets.withColumnRenamed(PART, "_kpart").withColumnRenamed(key, "_kkey"), "key-offsets")
        per_part = ko.groupBy(F.col("_kpart").alias(PART)).agg(
            F.sum("_n").alias("_n"),
            F.min("_first").alias("_first"),
            *([F.max("_pmax").alias("_pmax")] if prior_max_of else []),
        )
    else:
        per_part = local.groupBy(PART).agg(*numbers)
    earlier = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        PART,
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        *([F.max("_pmax").over(earlier).alias("_pbefore")] if prior_max_of else []),
    )
    # One row per range partition: bounded by the partition count, safe to broadcast.
    out = local.join(F.broadcast(offsets), PART)
    cols = [c for c in df.columns if c not in drop]
    extra = [(F.col("_before") + (F.col("_mid") - F.col("_first")) + 1).alias("ordinal")]
    if key:
        # Null-safe on the key, so rows with a null key are numbered among themselves.
        places = ko.select("_kpart", "_kkey", "_kfirst", "_kbefore", *(["_ktotal"] if later else []))
        out = out.join(
            places, (F.col(PART) == F.col("_kpart")) & F.col(key).eqNullSafe(F.col("_kkey")), "left"
        ).drop("_kpart", "_kkey")
        position = F.col("_kbefore") + (F.col("_kmid") - F.col("_kfirst")) + 1
        extra.append(position.alias("key_ordinal"))
        if later:
            extra.append((F.col("_ktotal") - position).alias("key_later"))
    if prior_max_of:
        extra.append(F.greatest(F.col("_pbefore"), F.col("_lmax")).alias("prior_max"))
    return out.select(*cols, *extra)


def rolling_mean(
    df: DataFrame,
    key: str,
    position: str,
    value: str,
    n: int,
    block: int = 1 << 20,
    next_of: str | None = None,
    previous: bool = False,
) -> DataFrame:
    """Mean of each key's latest ``n`` values up to and including the row.

    ``position`` is the row's 1-based position within its key. Rows are cut into blocks of
    ``block`` positions per key; the last ``n - 1`` rows of a block are copied into the
    next block as context, so each block is a window partition of bounded size and a hot
    key spreads over many tasks. Adds ``window_rows`` and ``rolling_avg``. With
    ``next_of``, also adds ``next_<next_of>``: that column's value on the key's next row
    (the first row of each block is copied back as context for this). With ``previous``,
    also adds ``previous_avg``: the mean at the key's row before, null at its first row
    (this takes one row more of context).
    """
    pos0 = F.col(position) - 1
    own = F.floor(pos0 / block)
    offset = pos0 - own * block
    targets = F.array(own)
    context = n if previous else n - 1
    targets = F.when(offset >= block - context, F.array_union(targets, F.array(own + 1))).otherwise(
        targets
    )
    if next_of:
        targets = F.when((offset == 0) & (own > 0), F.array_union(targets, F.array(own - 1))).otherwise(
            targets
        )
    copies = df.withColumn("_own", own).withColumn("_blk", F.explode(targets))
    w = Window.partitionBy(key, "_blk").orderBy(position)
    frame = w.rowsBetween(-(n - 1), 0)
    result = copies.withColumn("rolling_avg", F.avg(value).over(frame))
    if next_of:
        result = result.withColumn(f"next_{next_of}", F.lead(next_of).over(w))
    if previous:
        result = result.withColumn("previous_avg", F.lag("rolling_avg").over(w))
    return result.filter(F.col("_blk") == F.col("_own")).drop("_own", "_blk").withColumn(
        "window_rows", F.least(F.col(position), F.lit(n)).cast("int")
    )


def snapshot_spans(
    rows: DataFrame, ordinal: str, next_ordinal: Column, total: Column, every: int, after: int = 0
) -> DataFrame:
    """The first and last report ordinal (``_lo``, ``_hi``; multiples of ``every``) that each row stays current for.

    A row at ordinal ``i`` whose key next appears at ordinal ``j`` (or never: ``total + 1``)
    is current for snapshots ``ceil(i / every) * every`` to ``floor((j - 1) / every) * every``.
    Reports up to ordinal ``after`` and rows without a report are left out.
    """
    end = F.coalesce(next_ordinal, total + 1) - 1
    lo = F.ceil(F.greatest(F.col(ordinal), F.lit(after + 1)) / every) * every
    hi = F.floor(end / every) * every
    return rows.withColumn("_lo", lo.cast("bigint")).withColumn("_hi", hi.cast("bigint")).filter(
        F.col("_lo") <= F.col("_hi")
    )


def expand_spans(spans: DataFrame, every: int, chunk: int = 4096) -> DataFrame:
    """One row per report of each span, with its ordinal as ``message_count``.

    Spans longer than ``chunk`` reports (idle keys) are first cut into chunks that are
    spread over tasks, so a single row never expands into an unbounded number of rows
    inside one task.
    """
    chunk = chunk * every
    short = spans.filter(F.col("_hi") - F.col("_lo") < chunk)
    long = spans.filter(F.col("_hi") - F.col("_lo") >= chunk)
    starts = F.sequence(F.col("_lo"), F.col("_hi"), F.lit(chunk).cast("bigint"))
    long = (
        long.withColumn("_start", F.explode(starts))
        .repartition("_start")
        .withColumn("_lo", F.col("_start"))
        .withColumn("_hi", F.least(F.col("_hi"), F.col("_start") + chunk - every))
        .drop("_start")
    )
    both = short.unionByName(long)
    return both.withColumn(
        "message_count", F.explode(F.sequence(F.col("_lo"), F.col("_hi"), F.lit(every).cast("bigint")))
    ).drop("_lo", "_hi")


def expand_in_order(spans: DataFrame, key: str, stamp: str, every: int, reports: int = 1024, lines: int = 1_000_000) -> DataFrame:
    """Like :func:`expand_spans`, in the order of ``message_count`` and ``key``, each row with its report's ``stamp``.

    A report's stamp is that of the row whose span begins with it, null in the others. Spans are cut into
    blocks of ``reports`` and dealt by ranges of about ``lines`` rows before they expand, so that only
    spans move between tasks and never the many rows that they stand for.
    """
    size = F.lit(every * reports).cast("bigint")
    rows = spans.agg(F.sum((F.col("_hi") - F.col("_lo")) / every + 1)).first()[0] or 0
    cut = spans.withColumn("_block", F.explode(F.sequence(F.floor(F.col("_lo") / size), F.floor(F.col("_hi") / size))))
    start = F.col("_block") * size
    cut = cut.withColumns(
        {
            stamp: F.when(F.col("_lo") >= start, F.col(stamp)),
            "_lo": F.greatest("_lo", start),
            "_hi": F.least(F.col("_hi"), start + size - every),
        }
    ).repartitionByRange(int(rows // lines) + 1, "_block")
    each = cut.withColumn("message_count", F.explode(F.sequence("_lo", "_hi", F.lit(every).cast("bigint"))))
    report = Window.partitionBy("_block", "message_count").orderBy(key)
    whole = report.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    own = F.when(F.col("message_count") == F.col("_lo"), F.col(stamp))
    return each.withColumn(stamp, own).withColumn(stamp, F.max(stamp).over(whole)).drop("_lo", "_hi", "_block")


def snapshot_ranges(
    rows: DataFrame,
    ordinal: str,
    next_ordinal: Column,
    total: Column,
    every: int,
    chunk: int = 4096,
    after: int = 0,
) -> DataFrame:
    """Expand each row into the report ordinals (multiples of ``every``) it stays current for."""
    return expand_spans(snapshot_spans(rows, ordinal, next_ordinal, total, every, after), every, chunk)
