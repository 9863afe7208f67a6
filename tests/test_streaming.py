import os

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F
from trestle.operators.sequence import rolling_mean, snapshot_ranges
from trestle.session import materialize
from trestle.operators.telemetry import limit_events


def stage_topic(table_dir, folder, files):
    """Split traffic_messages into `files` message files in arrival order, oldest first."""
    os.makedirs(folder, exist_ok=True)
    table = duckdb.sql(
        f"SELECT msg_id, topic_partition, topic_offset, ingest_ts::TIMESTAMP AS ingest_ts, value "
        f"FROM '{table_dir}/traffic_messages.parquet' "
        "ORDER BY ingest_ts, topic_partition, topic_offset").arrow()
    if isinstance(table, pa.RecordBatchReader):
        table = table.read_all()
    table = table.cast(pa.schema([
        ("msg_id", pa.int64()), ("topic_partition", pa.int32()), ("topic_offset", pa.int64()),
        ("ingest_ts", pa.timestamp("us", tz="UTC")), ("value", pa.binary())]))
    step = -(-table.num_rows // files)
    paths = []
    for i in range(files):
        path = f"{folder}/part-{i:04d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        t = 1_700_000_000 + i * 10
        os.utime(path, (t, t))
        paths.append(path)
    return paths


@pytest.fixture()
def topic_in_two_rounds(tmp_path, odd_dir):
    """A topic whose first half is visible first and second half later (a restart)."""
    staged = stage_topic(odd_dir, str(tmp_path / "staged"), 6)
    topic = tmp_path / "topic"
    topic.mkdir()

    def reveal(paths):
        for p in paths:
            os.link(p, topic / os.path.basename(p))

    return str(topic), lambda: reveal(staged[:3]), lambda: reveal(staged[3:])


def test_speed_limits_per_highway(spark):
    means = [(i, "A", i, i, speed) for i, speed in enumerate([50.0, 50.5, 60.0, 50.0], 1)] + [(9, "B", 9, 1, 80.0), (10, "B", 10, 2, 80.5)]
    rows = spark.createDataFrame(means, "msg_id int, Highway_ID string, ordinal int, key_ordinal int, rolling_avg double")
    limits = spark.createDataFrame([("A", 50.0), ("B", None), ("C", 1.0)], "Highway_ID string, limit double")
    events = limit_events(rows, limits).orderBy("msg_id").collect()
    assert [(r.msg_id, r.event) for r in events] == [(2, "raised"), (4, "cleared"), (10, "raised")]


def test_alerts_take_one_pass_over_the_means(spark, capsys):
    rows = spark.range(1, 200).selectExpr("id AS msg_id", "'A' AS Highway_ID", "id AS ordinal", "id AS key_ordinal", "id * 37 % 160 AS speed")
    plain = rolling_mean(rows, "Highway_ID", "key_ordinal", "speed", 3, block=16)
    events = limit_events(rolling_mean(rows, "Highway_ID", "key_ordinal", "speed", 3, block=16, previous=True))
    capsys.readouterr()
    events.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("Range") == 1 and "Join" not in plan
    assert events.count() > 10 and sorted(events.collect()) == sorted(limit_events(plain).collect())


def test_reports_before_the_batch_are_not_expanded(spark):
    rows = spark.createDataFrame([(3, 8), (8, None)], "ordinal long, next_ordinal long")
    spans = snapshot_ranges(rows, "ordinal", F.col("next_ordinal"), F.lit(1_000_000_040), 10, after=1_000_000_000)
    assert [r.message_count for r in spans.orderBy("message_count").collect()] == [1_000_000_000 + 10 * i for i in (1, 2, 3, 4)]
