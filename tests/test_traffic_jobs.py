"""Trips, matches of sensors with the topic, history and forecasts."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from table_checks import as_bag, assert_same_rows, duck

from trestle.operators import forecast, history, telemetry
from trestle.plans import telemetry as plans
from trestle.sources.tables import read_table
from trestle.sources.versioned import VersionedTable

START = datetime(2026, 5, 4, 6)
READINGS = "Vehicle_ID string, Highway_ID string, Speed_KMH int, event_time timestamp, ingest_ts timestamp, topic_partition int, topic_offset bigint"


def test_trips_and_matches_equal_sql(spark, odd_dir):
    assert_same_rows(plans.vehicle_trips(spark, odd_dir), duck(odd_dir), plans.VEHICLE_TRIPS_SQL)
    assert_same_rows(plans.sensor_topic_match(spark, odd_dir), duck(odd_dir), plans.SENSOR_MATCH_SQL)


def test_history_is_the_same_wherever_runs_are_cut(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(history, "RUNS_APART", 2)
    assert_same_rows(plans.traffic_history_job(spark, odd_dir), duck(odd_dir), plans.TRAFFIC_HISTORY_SQL)
    messages = read_table(spark, odd_dir, "traffic_messages").orderBy(*telemetry.ARRIVAL).limit(900).persist()
    cuts = [messages.orderBy(*telemetry.ARRIVAL).limit(n).collect()[-1] for n in (1, 300, 301, 650)]
    table = VersionedTable(spark, str(tmp_path / "history"))
    assert history.read_history(table) is None
    for cut in [*cuts, cuts[-1]]:
        arrived = F.struct(*telemetry.ARRIVAL) <= F.struct(*[F.lit(cut[c]).cast(messages.schema[c].dataType) for c in telemetry.ARRIVAL])
        history.extend_history(table, messages.where(arrived))
    before = history.read_history(table).count()

    def breaks(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as failing, pytest.raises(OSError, match="made-up"):
        failing.setattr(VersionedTable, "commit", breaks)
        history.extend_history(table, messages)
    assert history.read_history(table).count() == before
    history.extend_history(table, messages)
    whole = VersionedTable(spark, str(tmp_path / "whole"))
    history.extend_history(whole, messages)
    assert as_bag(history.read_history(table).collect()) == as_bag(history.read_history(whole).collect())


def test_a_late_reading_joins_two_trips(spark):
    seconds = [(0, 0), (299, 1), (599, 2), (899, 4), (750, 9), (1199, 5)]
    rows = [("CAR_1", f"H{at}", 50, START + timedelta(seconds=at), START + timedelta(seconds=k), 0, k) for at, k in seconds]
    trips = telemetry.vehicle_trips(spark.createDataFrame([*rows, (None, "H", 1, START, START, 0, 10)], READINGS))
    found = sorted((r.first_highway, r.last_highway, r.readings) for r in trips.collect())
    assert found == [("H0", "H299", 2), ("H1199", "H1199", 1), ("H599", "H899", 3)]


def test_trips_move_readings_and_not_wide_sums(spark, capsys):
    at = lambda seconds: START + timedelta(seconds=seconds)
    rows = [("CAR_1", None, None, at(0), START, 0, 0), ("CAR_1", "B", None, at(0), START, 0, 1), ("CAR_1", "A", None, None, START, 0, 2)]
    rows += [("CAR_2", "A", 40, at(10), START, 0, 3), ("CAR_2", "B", 60, at(309), START, 0, 4), ("CAR_2", "B", None, at(309), START, 0, 4)]
    trips = telemetry.vehicle_trips(spark.createDataFrame(rows, READINGS))
    capsys.readouterr()
    trips.explain()
    plan = capsys.readouterr().out
    # read from below: the readings are dealt out by vehicle and time before anything is summed up
    assert "Exchange hashpartitioning(Vehicle_ID" in plan and plan.rindex("Aggregate(") < plan.rindex("Exchange hashpartitioning(Vehicle_ID")
    assert "stretch" in plan[plan.rindex("Exchange hashpartitioning(Vehicle_ID") :].split(")")[0]
    assert sorted(trips.collect()) == [
        ("CAR_1", at(0), at(0), None, "B", 2, 1, None),
        ("CAR_2", at(10), at(309), "A", "B", 3, 2, 50.0),
    ]


def test_forecasts_beat_or_equal_the_mean_and_ignore_the_future(spark, odd_dir, tmp_path):
    out = str(tmp_path / "forecast")
    plans.congestion_forecast_job(spark, odd_dir, out)
    error = spark.read.json(f"{out}/metrics").first()
    assert error.minutes > 500 and error.rmse**2 <= 1.05 * error.mean_rmse**2


def minutes(spark, speed, count=50):
    rows = [(f"H{h}", speed(h, m, k), START + timedelta(minutes=m, seconds=k)) for h in range(6) for m in range(count) for k in range(1 + h)]
    return spark.createDataFrame(rows, "Highway_ID string, Speed_KMH int, event_time timestamp")


def test_constant_speeds_are_foretold(spark):
    history = forecast.minute_history(minutes(spark, lambda h, m, k: 20 + 17 * h))
    train, test = forecast.split_minutes(history)
    found = forecast.forecast(forecast.train_forecast(train), test, 60.0)
    assert found.count() == 60
    assert found.where(F.abs(F.col("predicted_speed") - F.col("actual_speed")) > 0.1).count() == 0


def test_later_readings_change_no_feature(spark):
    def history(limit):
        readings = minutes(spark, lambda h, m, k: 20 + (h * m * 7 + k) % 90 + (200 if m >= limit else 0))
        rows = forecast.minute_history(readings).where(F.col("minute_start") <= F.lit(START + timedelta(minutes=20)))
        return sorted((r.Highway_ID, r.minute_start, r.usual_speed, r.recent_change) for r in rows.where("usual_speed is not null").collect())

    assert history(20) == history(99)


def test_forecast_without_history(spark):
    history = forecast.minute_history(minutes(spark, lambda h, m, k: 50, count=1))
    train, test = forecast.split_minutes(history)
    assert forecast.train_forecast(train) is None
    assert {r.predicted_speed for r in forecast.forecast(None, test, 0.0).collect()} == {0.0}
