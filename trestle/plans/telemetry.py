"""Traffic telemetry jobs over ``traffic_messages`` (the topic as delivered) and
``sensor_log`` (the roadside CSV log), in batch form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.functions.telemetry import utc_time
from trestle.operators import forecast as forecasts
from trestle.operators import history
from trestle.operators import telemetry as ops
from trestle.session import fresh_dir, intermediate_tables, materialize, use_utc
from trestle.sources.files import TIME_FORMAT, read_csv_text, write_csv
from trestle.sources.tables import read_table, spread_scan
from trestle.sources.versioned import VersionedTable


def _messages(spark: SparkSession, table_dir: str) -> DataFrame:
    use_utc(spark)
    return spread_scan(read_table(spark, table_dir, "traffic_messages"), "msg_id")


def _sensor(spark: SparkSession, table_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, table_dir, "sensor_log")


def telemetry_decode(spark: SparkSession, table_dir: str) -> DataFrame:
    """Typed fields of every message; fields that do not fit are null."""
    return ops.telemetry_decode(_messages(spark, table_dir))


def malformed_message_split(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Verdict per message; rejected messages are also written to a quarantine table.

    Messages are decoded once into a stored table (raw bytes kept only for rejected
    ones); the quarantine and the verdicts are both read from it.
    """
    checked = ops.validate_messages(_messages(spark, table_dir)).select(
        "msg_id",
        "accepted",
        "reason",
        F.when(~F.col("accepted"), F.col("value")).alias("value"),
    )
    stored = materialize(checked, "message-verdicts")
    stored.filter(~F.col("accepted")).select("msg_id", "reason", "value").write.mode(
        "overwrite"
    ).parquet(out or fresh_dir(spark, "quarantine"))
    return stored.select("msg_id", "accepted", "reason")


def tumbling_avg_speed(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean speed per highway per 10-second window, rounded half up."""
    return ops.window_average(ops.accepted_readings(_messages(spark, table_dir)))


def highway_speed_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-highway count, vehicles, mean, extremes and time range of readings."""
    return ops.highway_summary(ops.accepted_readings(_messages(spark, table_dir)))


def speed_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-highway reading count with approximate median and 90th-percentile speed."""
    return ops.speed_quantiles(ops.accepted_readings(_messages(spark, table_dir)))


def approx_distinct_vehicles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Readings and distinct vehicles per highway per minute of event time."""
    return ops.distinct_vehicles_per_minute(ops.accepted_readings(_messages(spark, table_dir)))


def telemetry_unique_readings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Readings with the producer's retries collapsed: the first message of each and its copies."""
    return ops.unique_readings(ops.accepted_readings(_messages(spark, table_dir)))


def late_readings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Readings that arrive after their 10-second window closed (10-second allowance)."""
    return ops.late_readings(ops.accepted_readings(_messages(spark, table_dir)))


def message_ordinal(spark: SparkSession, table_dir: str) -> DataFrame:
    """1-based position of each counted message in arrival order."""
    return ops.message_ordinals(ops.counted_messages(_messages(spark, table_dir)))


def rolling_avg_speed(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each counted message with its highway's mean of the latest 50 speeds."""
    rolled = ops.rolling_speeds(ops.counted_messages(_messages(spark, table_dir)), n=50)
    return rolled.select("msg_id", "Highway_ID", "window_rows", "rolling_avg")


def rolling_snapshots(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every highway's rolling 50-speed mean at every 10th counted message."""
    return ops.rolling_snapshots(ops.counted_messages(_messages(spark, table_dir)), n=50, every=10)


def speed_report_lines(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Snapshot report lines stamped with the arrival time of the reporting message;
    also written as text ordered by message count, then highway."""
    lines = ops.speed_report_lines(ops.timed_spans(ops.counted_messages(_messages(spark, table_dir))))
    lines.select(F.col("line").alias("value")).write.mode("overwrite").text(out or fresh_dir(spark, "speed-report"))
    return lines


def telemetry_csv_export(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Accepted readings written as headed CSV, returned as read back from the files."""
    readings = ops.accepted_readings(_messages(spark, table_dir)).select(
        "Vehicle_ID",
        "Highway_ID",
        "Speed_KMH",
        F.date_format("event_time", TIME_FORMAT).alias("Timestamp"),
    )
    out = out or fresh_dir(spark, "telemetry-csv")
    write_csv(readings, out)
    back = read_csv_text(spark, out, ["Vehicle_ID", "Highway_ID", "Speed_KMH", "Timestamp"])
    return back.select(
        "Vehicle_ID", "Highway_ID", F.col("Speed_KMH").try_cast("int").alias("Speed_KMH"), "Timestamp"
    )


# Sensor CSV log.


def sensor_readings(sensor: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantine)`` of sensor rows: valid rows need a highway, a speed and a
    ``yyyy-MM-dd HH:mm:ss`` time; text columns are kept exactly as stored."""
    event_time = utc_time(F.col("Timestamp"))
    reason = (
        F.when(F.col("Highway_ID").isNull(), F.lit("missing_highway"))
        .when(F.col("Speed_KMH").isNull(), F.lit("missing_speed"))
        .when(event_time.isNull(), F.lit("bad_time"))
    )
    checked = sensor.withColumn("event_time", event_time).withColumn("reason", reason)
    valid = checked.filter(F.col("reason").isNull()).select(
        "row_no", "Vehicle_ID", "Highway_ID", "Speed_KMH", "event_time"
    )
    bad = checked.filter(F.col("reason").isNotNull()).select(
        "row_no", "Vehicle_ID", "Highway_ID", "Speed_KMH", "Timestamp", "reason"
    )
    return valid, bad


def sensor_log_ingest(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Typed sensor rows written as a table; unusable rows go to a quarantine table."""
    valid, bad = sensor_readings(_sensor(spark, table_dir))
    out = out or fresh_dir(spark, "sensor-log")
    valid.write.mode("overwrite").parquet(f"{out}/valid")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/valid")


def sensor_log_window_avg(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean speed per highway per 10-second window over the sensor log."""
    valid, _ = sensor_readings(_sensor(spark, table_dir))
    return ops.window_average(valid)


def sensor_messages(sensor: DataFrame) -> DataFrame:
    """One JSON message per sensor row with a speed; text values as stored, null as null."""
    payload = F.to_json(
        F.struct("Vehicle_ID", "Highway_ID", "Speed_KMH", "Timestamp"),
        {"ignoreNullFields": "false"},
    )
    return sensor.filter(F.col("Speed_KMH").isNotNull()).select(
        "row_no", "Vehicle_ID", "Highway_ID", "Speed_KMH", "Timestamp", payload.alias("payload")
    )


def sensor_log_publish(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Messages for every sensor row with a speed, written to a topic folder in row order;
    rows left unpublished (no speed) are listed by row_no next to it."""
    sensor = _sensor(spark, table_dir)
    messages = sensor_messages(sensor)
    out = out or fresh_dir(spark, "sensor-topic")
    messages.orderBy("row_no").select(F.col("payload").alias("value")).write.mode("overwrite").text(
        f"{out}/topic"
    )
    sensor.filter(F.col("Speed_KMH").isNull()).select("row_no").write.mode("overwrite").parquet(
        f"{out}/unpublished"
    )
    return messages


def sensor_log_rolling_snapshots(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rolling-mean snapshots replayed from the sensor log in row order."""
    counted = (
        _sensor(spark, table_dir)
        .filter(F.col("Highway_ID").isNotNull() & F.col("Speed_KMH").isNotNull())
        .select(
            F.col("row_no").alias("msg_id"),
            "row_no",
            "Highway_ID",
            F.col("Speed_KMH").cast("double").alias("speed"),
        )
    )
    return ops.rolling_snapshots(counted, n=50, every=10, order=["row_no"])


def vehicle_trips(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trips of each vehicle: when and where they begin and end, with number and mean speed of their readings."""
    return ops.vehicle_trips(ops.accepted_readings(_messages(spark, table_dir)))


def sensor_topic_match(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each sensor reading beside what the topic says about its highway within ten seconds."""
    valid, _ = sensor_readings(_sensor(spark, table_dir))
    return ops.match_by_time(valid, ops.accepted_readings(_messages(spark, table_dir)))


def traffic_history_job(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Traffic per highway in windows of 10 seconds, a minute and an hour, kept at ``out``.

    Takes the messages in two runs, as they arrive; a call with the same ``out`` adds only what is new since.
    """
    messages = _messages(spark, table_dir)
    table = VersionedTable(spark, out or fresh_dir(spark, "traffic-history"))
    middle = messages.agg(F.timestamp_micros(F.expr("(min(unix_micros(ingest_ts)) + max(unix_micros(ingest_ts))) div 2"))).first()[0]
    with intermediate_tables(spark):
        history.extend_history(table, messages.where(F.col("ingest_ts") < F.lit(middle)))
        history.extend_history(table, messages)
    return history.read_history(table)


def congestion_forecast_job(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Whole job: forecast each highway's mean speed a minute ahead, over the last fifth of the time span.

    Saves the model under ``out/model`` (if any minute has a history to learn from), the forecasts under
    ``out/forecasts`` and their error beside that of the plain mean under ``out/metrics``.
    """
    out = out or fresh_dir(spark, "forecast")
    with intermediate_tables(spark):
        minutes = materialize(forecasts.minute_history(ops.accepted_readings(_messages(spark, table_dir))), "minute-history")
        train, test = forecasts.split_minutes(minutes)
        mean = train.agg(F.sum(F.col("readings") * F.col("actual_speed")) / F.sum("readings")).first()[0] or 0.0
        model = forecasts.train_forecast(train)
        if model:
            model.write().overwrite().save(f"{out}/model")
        forecasts.forecast(model, test, mean).write.mode("overwrite").parquet(f"{out}/forecasts")
    found = spark.read.parquet(f"{out}/forecasts")
    forecasts.forecast_error(found, mean).write.mode("overwrite").json(f"{out}/metrics")
    return found


# Reference SQL (DuckDB). The payload is decoded with DuckDB's JSON functions; messages
# whose bytes are not valid UTF-8 are treated as not JSON there.

_DECODED = """
WITH m AS (SELECT msg_id, ingest_ts::TIMESTAMP AS ingest_ts, topic_partition, topic_offset,
                  try(decode(value)) AS raw FROM traffic_messages),
v AS (SELECT *, CASE WHEN json_valid(raw) THEN raw END AS t FROM m),
j AS (SELECT *, coalesce(json_type(t) = 'OBJECT', false) AS ok FROM v)
SELECT msg_id, ingest_ts, topic_partition, topic_offset, ok AS parse_ok,
  CASE WHEN ok AND json_type(t, '$.Vehicle_ID') = 'VARCHAR' THEN json_extract_string(t, '$.Vehicle_ID') END AS Vehicle_ID,
  CASE WHEN ok AND json_type(t, '$.Highway_ID') = 'VARCHAR' THEN json_extract_string(t, '$.Highway_ID') END AS Highway_ID,
  CASE WHEN ok AND json_type(t, '$.Speed_KMH') IN ('UBIGINT', 'BIGINT')
       THEN TRY_CAST(json_extract_string(t, '$.Speed_KMH') AS INTEGER) END AS Speed_KMH,
  CASE WHEN ok AND json_type(t, '$.Speed_KMH') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
       THEN TRY_CAST(json_extract_string(t, '$.Speed_KMH') AS DOUBLE) END AS speed,
  CASE WHEN ok AND json_type(t, '$.Timestamp') = 'VARCHAR'
        AND regexp_full_match(json_extract_string(t, '$.Timestamp'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN TRY_STRPTIME(json_extract_string(t, '$.Timestamp'), '%Y-%m-%d %H:%M:%S') END AS event_time
FROM j"""

_ACCEPTED = f"""
SELECT * FROM ({_DECODED})
WHERE parse_ok AND Highway_ID IS NOT NULL AND Speed_KMH IS NOT NULL AND event_time IS NOT NULL"""

_COUNTED = f"SELECT * FROM ({_DECODED}) WHERE parse_ok AND Highway_ID IS NOT NULL AND speed IS NOT NULL"


def _window_sql(rows: str) -> str:
    return f"""
SELECT to_timestamp(floor(epoch(event_time) / 10) * 10)::TIMESTAMP AS window_start,
       to_timestamp(floor(epoch(event_time) / 10) * 10 + 10)::TIMESTAMP AS window_end,
       Highway_ID, count(*) AS readings,
       sign(sum(Speed_KMH)) * ((abs(sum(Speed_KMH)) * 200 + count(*)) // (2 * count(*))) / 100.0 AS avg_speed
FROM ({rows}) GROUP BY 1, 2, Highway_ID"""


WINDOW_AVERAGE_SQL = _window_sql(_ACCEPTED)

TRAFFIC_HISTORY_SQL = f"""
SELECT r::INT AS resolution_s, to_timestamp(floor(epoch(event_time) / r) * r)::TIMESTAMP AS window_start, Highway_ID,
       count(*) AS readings, avg(Speed_KMH) AS avg_speed, min(Speed_KMH) AS min_speed, max(Speed_KMH) AS max_speed
FROM ({_ACCEPTED}), (VALUES (10), (60), (3600)) AS t(r) GROUP BY ALL"""

HIGHWAY_SUMMARY_SQL = f"""
SELECT Highway_ID, count(*) AS readings, count(DISTINCT Vehicle_ID) AS vehicles,
       avg(Speed_KMH) AS avg_speed, min(Speed_KMH) AS min_speed, max(Speed_KMH) AS max_speed,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM ({_ACCEPTED}) GROUP BY Highway_ID"""

UNIQUE_READINGS_SQL = f"""
SELECT arg_min(msg_id, (ingest_ts, topic_partition, topic_offset)) AS msg_id,
       Vehicle_ID, Highway_ID, Speed_KMH, event_time, count(*) AS copies
FROM ({_ACCEPTED}) GROUP BY Vehicle_ID, Highway_ID, Speed_KMH, event_time"""

LATE_READINGS_SQL = f"""
WITH a AS (
  SELECT *, max(event_time) OVER (ORDER BY ingest_ts, topic_partition, topic_offset
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max,
         to_timestamp(floor(epoch(event_time) / 10) * 10)::TIMESTAMP AS window_start
  FROM ({_ACCEPTED}))
SELECT msg_id, Highway_ID, event_time, window_start, prior_max,
       CAST(epoch(prior_max) - epoch(event_time) AS BIGINT) AS lateness_seconds
FROM a WHERE prior_max IS NOT NULL AND window_start + INTERVAL 20 SECOND <= prior_max"""

_ORDINALS = f"""
SELECT *, row_number() OVER (ORDER BY ingest_ts, topic_partition, topic_offset) AS m FROM ({_COUNTED})"""

MESSAGE_ORDINAL_SQL = f"SELECT msg_id, m AS ordinal FROM ({_ORDINALS})"

ROLLING_AVG_SQL = f"""
SELECT msg_id, Highway_ID,
       CAST(least(row_number() OVER w, 50) AS INTEGER) AS window_rows,
       avg(speed) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS rolling_avg
FROM ({_ORDINALS}) WINDOW w AS (PARTITION BY Highway_ID ORDER BY m)"""


SPEED_ALERTS_SQL = f"""
WITH r AS (
  SELECT o.msg_id, o.m, o.Highway_ID, a.rolling_avg FROM ({_ORDINALS}) o JOIN ({ROLLING_AVG_SQL}) a USING (msg_id)),
s AS (SELECT *, lag(rolling_avg > 80, 1, false) OVER (PARTITION BY Highway_ID ORDER BY m) AS was FROM r)
SELECT msg_id, Highway_ID, CASE WHEN was THEN 'cleared' ELSE 'raised' END AS event, rolling_avg AS avg_speed
FROM s WHERE (rolling_avg > 80) <> was"""

VEHICLE_TRIPS_SQL = f"""
WITH r AS (SELECT * FROM ({_ACCEPTED}) WHERE Vehicle_ID IS NOT NULL),
b AS (SELECT *, coalesce(event_time - lag(event_time) OVER w >= INTERVAL 5 MINUTE, true) AS starts
      FROM r WINDOW w AS (PARTITION BY Vehicle_ID ORDER BY event_time, ingest_ts, topic_partition, topic_offset)),
t AS (SELECT *, sum(starts::INT) OVER (PARTITION BY Vehicle_ID
                                       ORDER BY event_time, ingest_ts, topic_partition, topic_offset) AS trip FROM b)
SELECT Vehicle_ID, min(event_time) AS trip_start, max(event_time) AS trip_end,
       arg_min(Highway_ID, (event_time, ingest_ts, topic_partition, topic_offset)) AS first_highway,
       arg_max(Highway_ID, (event_time, ingest_ts, topic_partition, topic_offset)) AS last_highway,
       count(*) AS readings, count(DISTINCT Highway_ID) AS highways, avg(Speed_KMH) AS avg_speed
FROM t GROUP BY Vehicle_ID, trip"""


def _snapshot_sql(ordered: str) -> str:
    return f"""
WITH r AS (
  SELECT m, Highway_ID,
         avg(speed) OVER (PARTITION BY Highway_ID ORDER BY m ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS a,
         lead(m) OVER (PARTITION BY Highway_ID ORDER BY m) AS nxt
  FROM ({ordered})),
tot AS (SELECT count(*) AS total FROM ({ordered})),
s AS (SELECT Highway_ID, a,
             unnest(range(CAST(ceil(m / 10.0) * 10 AS BIGINT),
                          CAST(floor((coalesce(nxt, total + 1) - 1) / 10.0) * 10 AS BIGINT) + 1, 10)) AS message_count
      FROM r, tot)
SELECT message_count, Highway_ID, a AS avg_speed, printf('%.2f', a) AS avg_text FROM s"""


ROLLING_SNAPSHOTS_SQL = _snapshot_sql(_ORDINALS)

SPEED_REPORT_LINES_SQL = f"""
WITH s AS ({ROLLING_SNAPSHOTS_SQL}), o AS ({_ORDINALS})
SELECT s.message_count, s.Highway_ID,
       printf('%-20s %-15s %18s %10d', strftime(o.ingest_ts, '%Y-%m-%d %H:%M:%S'), s.Highway_ID,
              s.avg_text, s.message_count) AS line
FROM s JOIN o ON o.m = s.message_count"""

CSV_EXPORT_SQL = f"""
SELECT Vehicle_ID, Highway_ID, Speed_KMH, strftime(event_time, '%Y-%m-%d %H:%M:%S') AS Timestamp
FROM ({_ACCEPTED})"""

_SENSOR_VALID = """
SELECT row_no, Vehicle_ID, Highway_ID, Speed_KMH,
       TRY_STRPTIME(Timestamp, '%Y-%m-%d %H:%M:%S') AS event_time
FROM sensor_log
WHERE Highway_ID IS NOT NULL AND Speed_KMH IS NOT NULL
  AND regexp_full_match(Timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND TRY_STRPTIME(Timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL"""

SENSOR_VALID_SQL = _SENSOR_VALID

SENSOR_MATCH_SQL = f"""
WITH t AS MATERIALIZED (SELECT Highway_ID AS h, event_time AS seen, Speed_KMH AS speed FROM ({_ACCEPTED}))
SELECT row_no, Highway_ID, event_time, Speed_KMH, count(speed) AS matches,
       avg(speed) AS topic_avg, min(speed) AS topic_min, max(speed) AS topic_max
FROM ({_SENSOR_VALID}) s
LEFT JOIN t ON h = Highway_ID AND seen BETWEEN event_time - INTERVAL 10 SECOND AND event_time + INTERVAL 10 SECOND
GROUP BY row_no, Highway_ID, event_time, Speed_KMH"""

SENSOR_WINDOW_AVERAGE_SQL = _window_sql(_SENSOR_VALID)

SENSOR_SNAPSHOTS_SQL = _snapshot_sql(
    """SELECT row_number() OVER (ORDER BY row_no) AS m, Highway_ID, CAST(Speed_KMH AS DOUBLE) AS speed
       FROM sensor_log WHERE Highway_ID IS NOT NULL AND Speed_KMH IS NOT NULL"""
)
