"""Traffic telemetry: message decoding and validation, window averages, lateness,
arrival-order ordinals, rolling means and snapshot reports.

Arrival order is ``(ingest_ts, topic_partition, topic_offset)``, which is unique per
message. Nothing here sorts the whole stream in one task: see
:mod:`trestle.operators.sequence`.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trestle.functions import two_decimals
from trestle.functions import telemetry as tf
from trestle.operators.sequence import expand_in_order, number_rows, rolling_mean, snapshot_ranges, snapshot_spans
from trestle.session import materialize, setting

ARRIVAL = ["ingest_ts", "topic_partition", "topic_offset"]


def _once(df: DataFrame, named: dict[str, F.Column]) -> DataFrame:
    """Add ``named`` columns, evaluated exactly once per row.

    The columns are produced by a one-element ``inline`` (a Generate), which the optimizer
    does not inline into later filters or projections; without it, a filter on a decoded
    field would re-run the JSON parse inside the filter for every field it references.
    """
    packed = F.array(F.struct(*[c.alias(n) for n, c in named.items()]))
    return df.select(*df.columns, F.inline(packed))


def decode_messages(messages: DataFrame, fields: Collection[str] | None = None) -> DataFrame:
    """Add the decoded payload fields to each message (see :func:`trestle.functions.telemetry.fields`).

    The payload is parsed once into a VARIANT column and every field is read from it. Of a
    repeated key the last value counts. With ``fields``, only the typed fields named there are made.
    """
    texts = _once(messages, {"_text": tf.payload_text("value")})
    with setting(messages.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):
        parsed = _once(texts, {"_v": tf.parse(F.col("_text"))})
    known = _once(parsed, {"parse_ok": tf.is_object(F.col("_text"), F.col("_v"))})
    raw = _once(known, tf.members(F.col("parse_ok"), F.col("_v"))).drop("_text", "_v")
    typed = {name: field for name, field in tf.typed_fields().items() if fields is None or name in fields}
    return _once(raw, typed).drop(*[f"_{k}" for k in tf.KEYS])


def telemetry_decode(messages: DataFrame) -> DataFrame:
    """One row per message: msg_id, parse_ok and the typed fields (null when they do not fit)."""
    return decode_messages(messages).select(
        "msg_id", "parse_ok", "Vehicle_ID", "Highway_ID", "Speed_KMH", "event_time"
    )


def _reason() -> F.Column:
    return (
        F.when(~F.col("parse_ok"), F.lit("not_json"))
        .when(F.col("Highway_ID").isNull(), F.lit("missing_highway"))
        .when(F.col("Speed_KMH").isNull(), F.lit("bad_speed"))
        .when(F.col("event_time").isNull(), F.lit("bad_time"))
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decoded messages with ``accepted`` and the first failing check as ``reason``."""
    return decode_messages(messages).withColumn("reason", _reason()).withColumn(
        "accepted", F.col("reason").isNull()
    )


def message_verdicts(messages: DataFrame) -> DataFrame:
    """One row per message: msg_id, accepted, reason (null when accepted). Never fails."""
    return validate_messages(messages).select("msg_id", "accepted", "reason")


def accepted_readings(messages: DataFrame) -> DataFrame:
    """Typed readings of the accepted messages, with their arrival columns."""
    return validate_messages(messages).filter("accepted").select(
        "msg_id", *ARRIVAL, "Vehicle_ID", "Highway_ID", "Speed_KMH", "event_time"
    )


def quarantine(messages: DataFrame) -> DataFrame:
    """Rejected messages with their raw bytes unchanged and the reason."""
    return validate_messages(messages).filter(~F.col("accepted")).select("msg_id", "reason", "value")


def counted_messages(messages: DataFrame) -> DataFrame:
    """Messages that count for the rolling reports: a JSON object with a string Highway_ID
    and a numeric Speed_KMH (fractions allowed); the time stamp is not checked."""
    return counted(decode_messages(messages))


def counted(decoded: DataFrame) -> DataFrame:
    """The decoded messages that count for the rolling reports."""
    return decoded.filter(
        F.col("parse_ok") & F.col("Highway_ID").isNotNull() & F.col("speed").isNotNull()
    ).select("msg_id", *ARRIVAL, "Highway_ID", "speed")


def window_sums(
    readings: DataFrame,
    key: str = "Highway_ID",
    value: str = "Speed_KMH",
    time: str = "event_time",
    size: str = "10 seconds",
) -> DataFrame:
    """Reading count and value sum per key per epoch-aligned tumbling window.

    Windows are ``[start, start + size)``; rows without a time are dropped. Works on
    batch and streaming DataFrames alike.
    """
    return (
        readings.filter(F.col(time).isNotNull())
        .groupBy(F.window(time, size).alias("w"), key)
        .agg(F.count(F.lit(1)).alias("readings"), F.sum(value).alias("_sum"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            key,
            "readings",
            "_sum",
        )
    )


def rounded_means(sums: DataFrame) -> DataFrame:
    """Replace ``_sum`` by ``avg_speed`` = _sum / readings rounded half away from zero to
    two decimals, computed exactly in integer arithmetic (2.675 gives 2.68)."""
    hundredths = F.expr("(abs(_sum) * 200 + readings) div (readings * 2)")
    avg = (F.signum(F.col("_sum")) * hundredths / 100).cast("double")
    return sums.withColumn("avg_speed", avg).drop("_sum")


def window_average(
    readings: DataFrame,
    key: str = "Highway_ID",
    value: str = "Speed_KMH",
    time: str = "event_time",
    size: str = "10 seconds",
) -> DataFrame:
    """Average per key per tumbling window, rounded half away from zero to 2 decimals."""
    return rounded_means(window_sums(readings, key, value, time, size))


def highway_summary(readings: DataFrame) -> DataFrame:
    """Per highway: readings, distinct vehicles, mean/min/max speed, first/last event time."""
    return readings.groupBy("Highway_ID").agg(
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct("Vehicle_ID").alias("vehicles"),
        F.avg("Speed_KMH").alias("avg_speed"),
        F.min("Speed_KMH").alias("min_speed"),
        F.max("Speed_KMH").alias("max_speed"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


def speed_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per highway: exact reading count and approximate median and 90th-percentile speed.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error about
    1 / accuracy), and its answers are always speeds that occur in the data.
    """
    return readings.groupBy("Highway_ID").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("Speed_KMH", 0.5, accuracy).alias("p50"),
        F.percentile_approx("Speed_KMH", 0.9, accuracy).alias("p90"),
    )


def distinct_vehicles_per_minute(readings: DataFrame) -> DataFrame:
    """Per highway and minute of event time: readings and the number of distinct vehicles.

    The count is exact, via two aggregations: first one row per (minute, highway,
    vehicle) with its reading count (partially aggregated before the shuffle), then a
    count per (minute, highway). A HyperLogLog sketch cannot promise a bounded error on
    every small group (two vehicles can share a register), while the vehicle id space is
    bounded, so the exact form is both safe and cheap.
    """
    per_vehicle = (
        readings.withColumn("minute_start", F.date_trunc("minute", "event_time"))
        .groupBy("minute_start", "Highway_ID", "Vehicle_ID")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_vehicle.groupBy("minute_start", "Highway_ID").agg(
        F.sum("n").alias("readings"),
        F.count("Vehicle_ID").cast("double").alias("vehicles_est"),
    )


def unique_readings(readings: DataFrame) -> DataFrame:
    """One row per distinct reading: ``msg_id`` of its first message by arrival, and ``copies``."""
    first = F.min(F.struct(*ARRIVAL, "msg_id")).alias("first")
    fields = ["Vehicle_ID", "Highway_ID", "Speed_KMH", "event_time"]
    found = readings.groupBy(*fields).agg(first, F.count(F.lit(1)).alias("copies"))
    return found.select("first.msg_id", *fields, "copies")


def late_readings(readings: DataFrame, delay_seconds: int = 10, size_seconds: int = 10) -> DataFrame:
    """Readings whose tumbling window had closed when they arrived.

    ``prior_max`` is the greatest event time among all earlier arrivals; a reading is late
    when its window end is at or before ``prior_max - delay``.
    """
    needed = readings.select("msg_id", *ARRIVAL, "Highway_ID", "event_time")
    numbered = number_rows(needed, ARRIVAL, prior_max_of="event_time")
    start = F.timestamp_seconds(
        F.floor(F.unix_seconds("event_time") / size_seconds) * size_seconds
    )
    return (
        numbered.withColumn("window_start", start)
        .filter(
            F.col("prior_max").isNotNull()
            & (
                F.unix_micros("window_start") + size_seconds * 1_000_000
                <= F.unix_micros("prior_max") - delay_seconds * 1_000_000
            )
        )
        .select(
            "msg_id",
            "Highway_ID",
            "event_time",
            "window_start",
            "prior_max",
            (F.unix_seconds("prior_max") - F.unix_seconds("event_time")).alias("lateness_seconds"),
        )
    )


def message_ordinals(counted: DataFrame, order: list[str] | None = None) -> DataFrame:
    """msg_id and its 1-based position among counted messages in arrival order."""
    return number_rows(counted, order or ARRIVAL).select("msg_id", "ordinal")


def rolling_speeds(
    counted: DataFrame,
    n: int = 50,
    order: list[str] | None = None,
    key: str = "Highway_ID",
    value: str = "speed",
    block: int = 1 << 20,
) -> DataFrame:
    """Each counted row with its global ordinal, per-key position and rolling mean of ``n``."""
    numbered = number_rows(counted, order or ARRIVAL, key=key)
    return rolling_mean(numbered, key, "key_ordinal", value, n, block=block)


def _snapshots_of(numbered: DataFrame, key: str, value: str, n: int, every: int, block: int, chunk: int) -> DataFrame:
    # The highest ordinal is the number of counted rows. It comes from the stored, numbered
    # rows, so neither the source nor the rolling means are computed again for it.
    total = numbered.agg(F.max("ordinal").alias("_total"))
    rolled = rolling_mean(numbered, key, "key_ordinal", value, n, block=block, next_of="ordinal")
    # One row: a broadcast of bounded size.
    return snapshot_ranges(
        rolled.crossJoin(F.broadcast(total)),
        "ordinal",
        F.col("next_ordinal"),
        F.col("_total"),
        every,
        chunk,
    ).select(
        "message_count",
        key,
        F.col("rolling_avg").alias("avg_speed"),
        two_decimals("rolling_avg").alias("avg_text"),
    )


def rolling_snapshots(
    counted: DataFrame,
    n: int = 50,
    every: int = 10,
    order: list[str] | None = None,
    key: str = "Highway_ID",
    value: str = "speed",
    block: int = 1 << 20,
    chunk: int = 4096,
) -> DataFrame:
    """At every ``every``-th counted row, the rolling mean of every key seen so far.

    A key's mean stays current from its row until its next row, so each row is expanded
    to the report ordinals in that span; idle keys repeat, keys never expire, and rows
    after the last multiple of ``every`` give no report.
    """
    numbered = number_rows(counted, order or ARRIVAL, key=key)
    return _snapshots_of(numbered, key, value, n, every, block, chunk)


def report_spans(rolled: DataFrame, total: F.Column, every: int = 10, after: int = 0) -> DataFrame:
    """The reports that each rolling mean is current for, as a stored table that report lines are made from.

    ``rolled`` are numbered rows with ``rolling_avg`` and ``next_ordinal``. ``T`` is the arrival time of the
    reporting message, on that message's own row.
    """
    spans = snapshot_spans(rolled, "ordinal", F.col("next_ordinal"), total, every, after)
    reporting = F.when(F.col("_lo") == F.col("ordinal"), F.col("ingest_ts")).alias("T")
    return materialize(spans.select("Highway_ID", F.col("rolling_avg").alias("avg_speed"), reporting, "_lo", "_hi"), "report-spans")


def timed_spans(counted: DataFrame, n: int = 50, every: int = 10) -> DataFrame:
    """:func:`report_spans` of all counted messages."""
    needed = counted.select(*ARRIVAL, "Highway_ID", "speed")
    numbered = number_rows(needed, ARRIVAL, key="Highway_ID", drop=["topic_partition", "topic_offset"])
    total = numbered.agg(F.max("ordinal").alias("_total"))
    rolled = rolling_mean(numbered, "Highway_ID", "key_ordinal", "speed", n, next_of="ordinal")
    # One row: a broadcast of bounded size.
    return report_spans(rolled.crossJoin(F.broadcast(total)), F.col("_total"), every)


def _padded(value: F.Column, width: int, pad) -> F.Column:
    return pad(value, F.greatest(F.length(value), F.lit(width)), F.lit(" "))


def speed_report_lines(spans: DataFrame, every: int = 10) -> DataFrame:
    """Fixed-width report lines in order: time ``T``, highway, average, message count.

    Padding never truncates a longer value.
    """
    line = F.concat_ws(
        " ",
        _padded(F.date_format("T", "yyyy-MM-dd HH:mm:ss"), 20, F.rpad),
        _padded(F.col("Highway_ID"), 15, F.rpad),
        _padded(two_decimals("avg_speed"), 18, F.lpad),
        _padded(F.col("message_count").cast("string"), 10, F.lpad),
    )
    return expand_in_order(spans, "Highway_ID", "T", every).select("message_count", "Highway_ID", line.alias("line"))


def limit_events(means: DataFrame, limits: DataFrame | None = None, default: float = 80.0) -> DataFrame:
    """Rows at which a highway's rolling mean goes over its limit (``raised``) or comes back (``cleared``).

    ``means`` are numbered rows with ``rolling_avg``, and ``limits`` has ``Highway_ID`` and ``limit``; other
    highways have the ``default``. A mean equal to the limit is within it. A highway is within its limit before its first row.
    Rows that already have ``previous_avg``, the mean at the highway's row before, are read once; others are joined with
    the row before them. Either way a busy highway spreads over tasks.
    """
    if "previous_avg" not in means.columns:
        before = means.select("Highway_ID", (F.col("key_ordinal") + 1).alias("key_ordinal"), F.col("rolling_avg").alias("previous_avg"))
        means = means.join(before, ["Highway_ID", "key_ordinal"], "left")
    limit = F.lit(default)
    if limits is not None:
        known = limits.where("limit is not null").groupBy("Highway_ID").agg(F.min("limit").cast("double").alias("_limit"))
        means, limit = means.join(known, "Highway_ID", "left"), F.coalesce("_limit", limit)
    over, was = F.col("rolling_avg") > limit, F.coalesce(F.col("previous_avg") > limit, F.lit(False))
    event = F.when(over, "raised").otherwise("cleared")
    return means.where(over != was).select("msg_id", "Highway_ID", event.alias("event"), F.col("rolling_avg").alias("avg_speed"), "ordinal")


def vehicle_trips(readings: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Each vehicle's readings split into trips wherever it was silent for ``gap_seconds`` or longer.

    Readings without a vehicle or a time are left out. Of readings at one time, the order of arrival tells which highway comes first.

    Readings of a vehicle in one stretch of ``gap_seconds`` on the clock are always in one trip, so they are summed up first,
    which also spreads a busy vehicle over tasks. They are dealt out before that, since a sum with its first and last
    place is much wider than a reading, and a vehicle may have few readings in a stretch.
    """
    stretch = F.floor(F.unix_seconds("event_time") / gap_seconds).alias("stretch")
    dealt = (
        readings.where("Vehicle_ID is not null and event_time is not null")
        .select("Vehicle_ID", stretch, "event_time", *ARRIVAL, "Highway_ID", "Speed_KMH")
        .repartition("Vehicle_ID", "stretch")
    )
    place = F.struct("event_time", *ARRIVAL, "Highway_ID")
    sums = dealt.groupBy("Vehicle_ID", "stretch").agg(
        F.min(place).alias("first"),
        F.max(place).alias("last"),
        F.count(F.lit(1)).alias("n"),
        F.collect_set("Highway_ID").alias("seen"),
        F.sum("Speed_KMH").alias("total"),
        F.count("Speed_KMH").alias("speeds"),
    ).select(
        "Vehicle_ID",
        *[F.col(f"{end}.{c}").alias(f"{end}_{c}") for end in ("first", "last") for c in ("event_time", "Highway_ID")],
        "n", "seen", "total", "speeds",
    )
    in_time = Window.partitionBy("Vehicle_ID").orderBy("first_event_time")
    silence = F.unix_micros("first_event_time") - F.unix_micros(F.lag("last_event_time").over(in_time))
    starts = F.when(silence < gap_seconds * 1_000_000, 0).otherwise(1)
    trips = sums.withColumn("starts", starts).withColumn("trip", F.sum("starts").over(in_time)).groupBy("Vehicle_ID", "trip").agg(
        F.min("first_event_time").alias("trip_start"),
        F.max("last_event_time").alias("trip_end"),
        F.min_by("first_Highway_ID", "first_event_time").alias("first_highway"),
        F.max_by("last_Highway_ID", "last_event_time").alias("last_highway"),
        F.sum("n").alias("readings"),
        F.size(F.array_distinct(F.flatten(F.collect_list("seen")))).cast("bigint").alias("highways"),
        (F.sum("total") / F.sum("speeds")).alias("avg_speed"),
    )
    return trips.drop("trip")


def match_by_time(sensor: DataFrame, readings: DataFrame, seconds: int = 10) -> DataFrame:
    """Each sensor row with the readings of its highway at most ``seconds`` apart: their number, mean, least and greatest speed.

    Event times are whole seconds, so readings are first summed up per highway and second. These sums and the
    seconds that sensors ask for meet in buckets of time, which also spreads a busy highway over tasks.
    """
    second = F.unix_seconds("event_time").alias("second")
    sums = readings.groupBy("Highway_ID", second).agg(
        F.count(F.lit(1)).alias("n"), F.sum("Speed_KMH").alias("total"), F.min("Speed_KMH").alias("low"), F.max("Speed_KMH").alias("high")
    ).withColumn("bucket", F.floor(F.col("second") / seconds))
    asked = sensor.select("Highway_ID", second.alias("asked")).distinct()
    asked = asked.withColumn("bucket", F.explode(F.sequence(F.floor((F.col("asked") - seconds) / seconds), F.floor((F.col("asked") + seconds) / seconds))))
    near = asked.join(sums, ["Highway_ID", "bucket"]).where(F.abs(F.col("second") - F.col("asked")) <= seconds)
    found = near.groupBy("Highway_ID", "asked").agg(
        F.sum("n").alias("matches"),
        (F.sum("total") / F.sum("n")).alias("topic_avg"),
        F.min("low").alias("topic_min"),
        F.max("high").alias("topic_max"),
    )
    return sensor.withColumn("asked", second).join(found, ["Highway_ID", "asked"], "left").select(
        "row_no", "Highway_ID", "event_time", "Speed_KMH", F.coalesce("matches", F.lit(0)).alias("matches"), "topic_avg", "topic_min", "topic_max"
    )
