"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema skips inference and keeps column types stable when a
folder holds files written by different producers. Parquet footers still drive column
pruning and predicate pushdown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MOVIE_CATALOG = T.StructType(
    [
        T.StructField("movieId", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

MOVIE_RATINGS = T.StructType(
    [
        T.StructField("userId", T.LongType()),
        T.StructField("movieId", T.LongType()),
        T.StructField("rating", T.StringType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

LANDING_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

NET_SESSIONS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("duration", T.IntegerType()),
        T.StructField("protocol_type", T.StringType()),
        T.StructField("src_bytes", T.IntegerType()),
        T.StructField("dst_bytes", T.IntegerType()),
        T.StructField("is_attack", T.IntegerType()),
    ]
)

SENSOR_LOG = T.StructType(
    [
        T.StructField("row_no", T.LongType()),
        T.StructField("Vehicle_ID", T.StringType()),
        T.StructField("Highway_ID", T.StringType()),
        T.StructField("Speed_KMH", T.IntegerType()),
        T.StructField("Timestamp", T.StringType()),
    ]
)

TRAFFIC_MESSAGES = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("topic_offset", T.LongType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

SCHEMAS = {
    "movie_catalog": MOVIE_CATALOG,
    "movie_ratings": MOVIE_RATINGS,
    "landing_lines": LANDING_LINES,
    "net_sessions": NET_SESSIONS,
    "sensor_log": SENSOR_LOG,
    "traffic_messages": TRAFFIC_MESSAGES,
}


def table_path(table_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def stream_path(table_dir: str, name: str) -> str:
    """Table ``name`` as a path for ``readStream``, which takes a lone file only by a pattern.

    The pattern matches the table's own name, be it one file or a folder of files.
    """
    return f"{table_path(table_dir, name)[:-1]}[t]"


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``table_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(table_dir, name))


def spread_scan(df: DataFrame, key: str) -> DataFrame:
    """Spread a scan that has fewer splits than the cluster has task slots.

    A file with few row groups is read by few tasks; when the work per row is heavy
    (such as JSON decoding) a spread over all slots pays for its shuffle. Rows are hashed
    on ``key`` (a unique column), which balances them without the extra sort a
    round-robin spread needs. On a large input, which already has more splits than
    slots, this returns ``df`` unchanged.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots, key) if df.rdd.getNumPartitions() < slots else df
