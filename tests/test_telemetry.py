import json
import re
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, duck
from trestle.operators import telemetry as ops
from trestle.plans import telemetry as pt
from trestle.sources.tables import read_table

SQL_CASES = [
    (pt.tumbling_avg_speed, pt.WINDOW_AVERAGE_SQL),
    (pt.highway_speed_summary, pt.HIGHWAY_SUMMARY_SQL),
    (pt.late_readings, pt.LATE_READINGS_SQL),
    (pt.message_ordinal, pt.MESSAGE_ORDINAL_SQL),
    (pt.rolling_avg_speed, pt.ROLLING_AVG_SQL),
    (pt.rolling_snapshots, pt.ROLLING_SNAPSHOTS_SQL),
    (pt.speed_report_lines, pt.SPEED_REPORT_LINES_SQL),
    (pt.telemetry_csv_export, pt.CSV_EXPORT_SQL),
    (pt.sensor_log_ingest, pt.SENSOR_VALID_SQL),
    (pt.sensor_log_window_avg, pt.SENSOR_WINDOW_AVERAGE_SQL),
    (pt.sensor_log_rolling_snapshots, pt.SENSOR_SNAPSHOTS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_telemetry_jobs_match_reference_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck(odd_dir), sql)


TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def python_decode(value):
    """Brute force decode of one payload with Python's json module."""
    if value is None:
        return False, None, None, None, None
    try:
        obj = json.loads(bytes(value).decode("utf-8", errors="replace"))
    except ValueError:
        return False, None, None, None, None
    if not isinstance(obj, dict):
        return False, None, None, None, None

    def text(k):
        v = obj.get(k)
        return v if isinstance(v, str) else None

    speed = obj.get("Speed_KMH")
    speed = speed if isinstance(speed, int) and not isinstance(speed, bool) else None
    ts = text("Timestamp")
    when = None
    if ts is not None and TIME.fullmatch(ts):
        try:
            when = datetime.strptime(ts, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            when = None
    return True, text("Vehicle_ID"), text("Highway_ID"), speed, when


def test_decode_matches_python_json(spark, odd_dir):
    rows = duckdb.sql(f"SELECT msg_id, value FROM '{odd_dir}/traffic_messages.parquet'").fetchall()
    want = {mid: python_decode(v) for mid, v in rows}
    got = {r.msg_id: (r.parse_ok, r.Vehicle_ID, r.Highway_ID, r.Speed_KMH, r.event_time)
           for r in pt.telemetry_decode(spark, odd_dir).collect()}
    assert got == want


def test_split_reasons_match_python(spark, odd_dir):
    rows = duckdb.sql(f"SELECT msg_id, value FROM '{odd_dir}/traffic_messages.parquet'").fetchall()
    want = {}
    for mid, v in rows:
        ok, _, highway, speed, when = python_decode(v)
        reason = ("not_json" if not ok else "missing_highway" if highway is None
                  else "bad_speed" if speed is None else "bad_time" if when is None else None)
        want[mid] = (reason is None, reason)
    got = {r.msg_id: (r.accepted, r.reason) for r in pt.malformed_message_split(spark, odd_dir).collect()}
    assert got == want


def test_payload_edge_cases(spark):
    # Made-up payloads for the test, one per edge case.
    payloads = [
        b'{"Highway_ID": "A", "Speed_KMH": 85, "Timestamp": "2026-05-04 06:00:00"}',
        b'{"Highway_ID": "A", "Speed_KMH": "85", "Timestamp": "2026-05-04 06:00:00"}',
        b'{"Highway_ID": "A", "Speed_KMH": 85.5, "Timestamp": "2026-05-04 06:00:00"}',
        b'{"Highway_ID": "A", "Speed_KMH": 85, "Timestamp": "x"}',
        b'{"Highway_ID": 7, "Speed_KMH": 85, "Timestamp": "2026-05-04 06:00:00"}',
        b"[1, 2]",
        b"",
        None,
        b'{"Vehicle_ID": "CAR_\xff", "Highway_ID": "B", "Speed_KMH": 1, "Timestamp": "2026-02-30 00:00:00"}',
    ]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "msg_id long, value binary")
    got = {r.msg_id: r.reason for r in ops.message_verdicts(df).collect()}
    assert got == {0: None, 1: "bad_speed", 2: "bad_speed", 3: "bad_time", 4: "missing_highway",
                   5: "not_json", 6: "not_json", 7: "not_json", 8: "bad_time"}
    decoded = {r.msg_id: r for r in ops.telemetry_decode(df).collect()}
    assert decoded[8].Vehicle_ID == "CAR_�"


def _rolling_brute_force(rows, n, every):
    """rows: (order, key, value) in any order. Returns rolling means and snapshots."""
    rows = sorted(rows)
    buffers, rolling, snaps = {}, {}, []
    for m, (_, key, value) in enumerate(rows, start=1):
        buf = buffers.setdefault(key, [])
        buf.append(value)
        del buf[:-n]
        rolling[m] = (key, len(buf), sum(buf) / len(buf))
        if m % every == 0:
            for k in sorted(buffers):
                snaps.append((m, k, round(sum(buffers[k][-n:]) / len(buffers[k][-n:]), 9)))
    return rolling, snaps


def test_rolling_with_small_blocks_and_chunks(spark):
    import random

    rng = random.Random(7)
    keys = ["hot"] * 60 + ["b", "c"] * 10 + ["rare"]
    rows = [(i * 3 + rng.randint(0, 2), rng.choice(keys), float(rng.randint(10, 120))) for i in range(400)]
    df = spark.createDataFrame(rows, "seq long, key string, v double").withColumn("msg_id", F.col("seq"))
    rolled = ops.rolling_speeds(df, n=5, order=["seq"], key="key", value="v", block=7)
    want, snaps = _rolling_brute_force(rows, 5, 3)
    got = {r.ordinal: (r.key, r.window_rows, r.rolling_avg)
           for r in rolled.select("ordinal", "key", "window_rows", "rolling_avg").collect()}
    assert got == want
    snap = ops.rolling_snapshots(df, n=5, every=3, order=["seq"], key="key", value="v", block=7, chunk=2)
    got_snaps = sorted((r.message_count, r.Highway_ID if "Highway_ID" in r else r.key, round(r.avg_speed, 9))
                       for r in snap.collect())
    assert got_snaps == sorted(snaps)


def test_ordinals_do_not_depend_on_partitioning(spark, odd_dir):
    counted = ops.counted_messages(pt._messages(spark, odd_dir))
    a = {r.msg_id: r.ordinal for r in ops.number_rows(counted, ops.ARRIVAL, partitions=3).collect()}
    b = {r.msg_id: r.ordinal for r in ops.number_rows(counted.repartition(11), ops.ARRIVAL, partitions=17).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, len(a) + 1))


def test_quantiles_within_rank_error(spark, odd_dir):
    con = duck(odd_dir)
    speeds = {}
    for h, s in con.execute(f"SELECT Highway_ID, Speed_KMH FROM ({pt._ACCEPTED})").fetchall():
        speeds.setdefault(h, []).append(s)
    for r in pt.speed_quantiles(spark, odd_dir).collect():
        values = speeds[r.Highway_ID]
        n = len(values)
        assert r.readings == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in values
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_distinct_vehicle_estimate_within_five_percent(spark, odd_dir):
    con = duck(odd_dir)
    exact = {
        (m, h): (n, d)
        for m, h, n, d in con.execute(
            f"SELECT date_trunc('minute', event_time), Highway_ID, count(*), count(DISTINCT Vehicle_ID) "
            f"FROM ({pt._ACCEPTED}) GROUP BY 1, 2").fetchall()
    }
    got = {(r.minute_start, r.Highway_ID): (r.readings, r.vehicles_est)
           for r in pt.approx_distinct_vehicles(spark, odd_dir).collect()}
    assert got.keys() == exact.keys()
    for k, (n, est) in got.items():
        assert n == exact[k][0]
        assert abs(est - exact[k][1]) <= 0.05 * exact[k][1]


def test_sensor_messages_parse_back(spark, odd_dir):
    rows = pt.sensor_log_publish(spark, odd_dir).collect()
    for r in rows:
        obj = json.loads(r.payload)
        assert set(obj) == {"Vehicle_ID", "Highway_ID", "Speed_KMH", "Timestamp"}
        assert (obj["Vehicle_ID"], obj["Highway_ID"], obj["Speed_KMH"], obj["Timestamp"]) == (
            r.Vehicle_ID, r.Highway_ID, r.Speed_KMH, r.Timestamp)
        assert isinstance(obj["Speed_KMH"], int)
    n = duckdb.sql(f"SELECT count(*) FROM '{odd_dir}/sensor_log.parquet' WHERE Speed_KMH IS NOT NULL").fetchall()[0]
    assert len(rows) == n[0]


def test_event_time_is_utc_in_any_session_zone(spark):
    import calendar

    from trestle.functions.telemetry import utc_time

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        df = spark.createDataFrame([("2026-05-04 06:00:00",), ("2026-02-30 00:00:00",), ("x",)], "t string")
        got = [r.s for r in df.select(F.unix_seconds(utc_time(F.col("t"))).alias("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [calendar.timegm((2026, 5, 4, 6, 0, 0)), None, None]


def test_snapshots_small_case(spark):
    # Made-up messages: A 10, B 100, a malformed one, A 20, A 30, A 40, A 50, B 60.
    speeds = [("A", 10), ("B", 100), None, ("A", 20), ("A", 30), ("A", 40), ("A", 50), ("B", 60)]
    rows = []
    for i, s in enumerate(speeds):
        value = b"not json" if s is None else f'{{"Highway_ID": "{s[0]}", "Speed_KMH": {s[1]}}}'.encode()
        rows.append((i, 0, i, datetime(2026, 1, 1, 0, 0, i), value))
    df = spark.createDataFrame(rows, "msg_id long, topic_partition int, topic_offset long, ingest_ts timestamp, value binary")
    snaps = ops.rolling_snapshots(ops.counted_messages(df), n=3, every=2)
    got = sorted((r.message_count, r.Highway_ID, r.avg_text) for r in snaps.collect())
    assert got == [(2, "A", "10.00"), (2, "B", "100.00"), (4, "A", "20.00"), (4, "B", "100.00"),
                   (6, "A", "40.00"), (6, "B", "100.00")]


def test_decoding_some_fields_gives_the_same_values(spark, odd_dir):
    messages = read_table(spark, odd_dir, "traffic_messages")
    wanted = ["msg_id", "parse_ok", "Highway_ID", "speed"]
    some = ops.decode_messages(messages, wanted)
    assert set(some.columns) == {*messages.columns, *wanted}
    whole = ops.decode_messages(messages).select(*wanted)
    assert some.select(*wanted).exceptAll(whole).isEmpty() and some.count() == whole.count()
