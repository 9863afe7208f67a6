"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in a fixed shuffled order, and repeats when its
target is above its size. A document's virtual finish time is the words its queue has
sent up to its end, divided by the source's target. Documents of all queues are taken in
order of that time until the total budget is spent, so at every point of the mix each
source has had its share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trestle.operators.sequence import number_rows
from trestle.session import materialize
from trestle.sources.tables import table_path

MAX_EPOCHS = 3
WEIGHTS = (1, 2, 3)


def word_count(text: str = "text") -> Column:
    """Words of a text: runs of anything but space, tab and line ends. A null text has none."""
    spaced = F.translate(F.col(text), "\t\n\x0b\f\r", "     ")
    return F.coalesce(F.size(F.array_remove(F.split(spaced, " "), "")), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, epochs: float = MAX_EPOCHS) -> DataFrame:
    """``sources`` (``source``, ``source_size``) with the ``target`` of each; there can be any number of them.

    Sources in code-point order, null last, take the weights in turn and share the sum of all sizes.
    A target above ``epochs`` sizes stops there, and what it can't take is shared again among the others, until
    none is above. Only sums come to the driver.
    """
    ordered = number_rows(sources.withColumn("_last", F.col("source").isNull()), ["_last", "source"])
    turn = (F.col("ordinal") - 1) % len(weights) + 1
    weighed = materialize(ordered.withColumn("_weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn.cast("int"))), "sources")
    most = F.col("source_size") * float(epochs)
    total = float(weighed.agg(F.sum("source_size")).first()[0] or 0)
    level, capped = 0.0, None  # words for each unit of weight, and how many sources can't take as much
    while True:
        over = F.col("_weight") * level > most
        sums = weighed.agg(
            F.count_if(over), F.sum(F.when(over, most).otherwise(0.0)), F.sum(F.when(over, 0.0).otherwise(F.col("_weight")))
        )
        number, taken, weight = sums.first()
        if number == capped:
            return weighed.select("source", "source_size", F.least(F.col("_weight") * level, most).alias("target"))
        capped, level = number, (total - taken) / weight if weight else level


def _running(df: DataFrame, order: list[str], value: str, by: list[str]) -> DataFrame:
    """``df`` with ``before``, the sum of ``value`` over earlier rows of the same ``by`` group.

    Rows are range-partitioned on ``order``, so a large group spans many tasks; each task sums
    its own part, and the parts' totals, one row per task and group, give the offsets.
    """
    ranged = materialize(
        df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()), "queue"
    )
    keys = ["part", *by]
    earlier = Window.partitionBy(*by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(*keys).agg(F.sum(value).alias("sum")).withColumn("offset", F.coalesce(F.sum("sum").over(earlier), F.lit(0)))
    offsets = offsets.select(*[F.col(k).alias(f"_{k}") for k in keys], "offset")
    match = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    own = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("own", F.coalesce(F.sum(value).over(own), F.lit(0)))
        .join(offsets, match)
        .withColumn("before", F.col("own") + F.col("offset"))
        .drop("own", "offset", "part", *[f"_{k}" for k in keys])
    )


def _copies(queue: DataFrame, budget: float) -> DataFrame:
    """``_row`` and ``copies`` of every document that the mix takes."""
    queue = queue.where("_size > 0").select("_row", "_draw", "_size", "source", "source_size", "target")
    queue = _running(queue, ["source", "_draw", "_row"], "_size", ["source"])
    sent = F.col("before") + F.col("_size") + F.col("epoch") * F.col("source_size")
    finished = (
        queue.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.ceil(F.col("target") / F.col("source_size")).cast("int"))))
        .where(F.col("epoch") < MAX_EPOCHS)
        .select("_row", "epoch", "_size", (sent / F.col("target")).alias("finish"))
    )
    taken = _running(finished, ["finish", "_row", "epoch"], "_size", []).where(F.col("before") + F.col("_size") / 2 <= budget)
    return taken.groupBy("_row").agg(F.count("*").alias("copies"))


def mix_sources(docs: DataFrame, size: Column, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """``docs`` with a struct ``mix``: ``size``, ``source_size``, ``target`` and ``copies``.

    Reads ``doc_id`` and ``source``. Sources in code-point order, null last, take the weights
    in turn and share the size of all documents; no source is repeated more than three times,
    and what it can't take goes to the others. ``copies`` is how often the mix takes the row,
    0 to 3. The order in a queue follows a hash of ``doc_id``, so reruns agree. Rows that
    repeat an id are documents of their own, and rows of size 0 are not taken. A column
    ``mix`` that ``docs`` already has is replaced.
    """
    named = docs.drop("mix")
    document = F.struct(*[F.col(f"`{c}`") for c in named.columns]).alias("_document")
    rows = named.select(
        document, F.monotonically_increasing_id().alias("_row"), F.xxhash64("doc_id").alias("_draw"), size.alias("_size"), F.col("source").alias("_source")
    )
    rows = materialize(rows, "sized")
    sources = rows.groupBy(F.col("_source").alias("source")).agg(F.sum("_size").alias("source_size"))
    targets = materialize(source_targets(sources, weights), "targets")
    queue = rows.join(targets, F.col("_source").eqNullSafe(F.col("source")))
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    copies = _copies(queue.drop("_document", "_source"), budget)
    mix = F.struct(F.col("_size").alias("size"), "source_size", "target", F.coalesce("copies", F.lit(0)).alias("copies"))
    return queue.join(copies, "_row", "left").select("_document.*", mix.alias("mix"))


def document_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Size, source target and words taken of every document in a mix that weighs sources 1, 2, 3 in turn."""
    documents = spark.read.parquet(table_path(table_dir, "documents"))
    mixed = mix_sources(documents.select("doc_id", "source", word_count().alias("words")), F.col("words"))
    return mixed.select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken")
    )
