"""A lasting history of traffic at several time resolutions, extended run by run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trestle.operators.telemetry import ARRIVAL, accepted_readings
from trestle.session import materialize
from trestle.sources.versioned import VersionedTable

RESOLUTIONS = (10, 60, 3600)
RUNS_APART = 20  # runs that add only their own sums before all are written together
KEYS = ["resolution_s", "window_start", "Highway_ID"]


def window_totals(readings: DataFrame, resolutions: Sequence[int] = RESOLUTIONS) -> DataFrame:
    """Number, sum, least and greatest speed of readings per resolution, window and highway.

    Readings are first summed up per second, so the resolutions together cost little more than one.
    """
    sums = [F.sum("n").alias("n"), F.sum("total").alias("total"), F.min("low").alias("low"), F.max("high").alias("high")]
    one = readings.select("Highway_ID", F.unix_seconds("event_time").alias("second"), F.lit(1).alias("n"), *[F.col("Speed_KMH").alias(c) for c in ("total", "low", "high")])
    seconds = one.groupBy("Highway_ID", "second").agg(*sums)
    spread = seconds.withColumn("resolution_s", F.explode(F.array(*map(F.lit, resolutions))))
    start = F.timestamp_seconds(F.floor(F.col("second") / F.col("resolution_s")) * F.col("resolution_s"))
    return spread.withColumn("window_start", start).groupBy(*KEYS).agg(*sums)


def _stored(table: VersionedTable, base: int) -> DataFrame:
    """The sums of all runs since version ``base``, which holds those of all runs before it."""
    parts = [table.read(v, "windows") for v in table.versions() if v >= base]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    return every.groupBy(*KEYS).agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.min("low").alias("low"), F.max("high").alias("high"))


def extend_history(table: VersionedTable, messages: DataFrame, resolutions: Sequence[int] = RESOLUTIONS) -> None:
    """Add the messages that arrived since the last run.

    The place in the order of arrival that a run reached is committed with its sums. So a run that is repeated
    finds nothing new, one that breaks off leaves the old history in force, and late readings correct windows of any age.
    """
    last = table.latest("reached")
    last = last.first() if last else None
    if last:
        messages = messages.where(F.struct(*ARRIVAL) > F.struct(*[F.lit(last[c]).cast(messages.schema[c].dataType) for c in ARRIVAL]))
    reached = messages.agg(F.max(F.struct(*ARRIVAL)).alias("last")).first()["last"]
    if reached is None:
        return
    # what arrives while this run works is left to the next
    messages = messages.where(F.struct(*ARRIVAL) <= F.struct(*[F.lit(reached[c]).cast(messages.schema[c].dataType) for c in ARRIVAL]))
    fresh = window_totals(accepted_readings(messages), resolutions)
    version = (table.versions() or [0])[-1] + 1
    base = last.base if last else version
    if version - base >= RUNS_APART:
        fresh = _stored(table, base).unionByName(materialize(fresh, "fresh-windows"))
        base = version
    record = messages.sparkSession.createDataFrame([(*reached, base)], "ingest_ts timestamp, topic_partition int, topic_offset bigint, base bigint")
    table.commit({"windows": fresh, "reached": record}, version)


def read_history(table: VersionedTable) -> DataFrame | None:
    """One row per resolution, window and highway, or None before the first run."""
    last = table.latest("reached")
    if last is None:
        return None
    return _stored(table, last.first().base).select(
        F.col("resolution_s").cast("int").alias("resolution_s"), "window_start", "Highway_ID", F.col("n").alias("readings"),
        (F.col("total") / F.col("n")).alias("avg_speed"), F.col("low").alias("min_speed"), F.col("high").alias("max_speed"),
    )
