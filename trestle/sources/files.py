"""Text and CSV sources and sinks.

All writers use Spark's ``overwrite`` save mode, so a rerun replaces the earlier output
of the same job instead of adding to it.
"""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trestle.session import materialize

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
#: Stands for a CSV field without even quotes, so that it differs from an empty text.
NOTHING = "\0nothing\0"


def scan_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Every line of every matching file as one bag of rows ``[value]``."""
    return spark.read.text(paths)


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV and infer column types (costs an extra pass over the data).

    Prefer :func:`scan_csv_typed` for production reads; inference is for exploring files
    whose layout is not known yet.
    """
    return spark.read.csv(path, header=True, inferSchema=True)


def csv_headers(spark: SparkSession, path: str | list[str]) -> dict[tuple[str, ...], list[str]]:
    """The CSV files under ``path`` by their header line; empty files are left out.

    The driver reads the first line of each file, plain or compressed, several files at a
    time. The files are those that Spark itself lists for the path.
    """
    files = spark.read.text(path).inputFiles()
    conf = spark._jsc.hadoopConfiguration()
    java = spark._jvm.java.io
    codecs = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def header(file: str) -> tuple[str, ...]:
        place = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(file))
        stream, codec = place.getFileSystem(conf).open(place), codecs.getCodec(place)
        lines = java.BufferedReader(java.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
        try:
            line = lines.readLine() or ""
        finally:
            lines.close()
        return tuple(name.strip() for name in next(csv.reader([line.removeprefix("\ufeff")]), []))

    found: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(16) as pool:
        for file, names in zip(files, pool.map(header, files), strict=True):
            if names:
                found.setdefault(names, []).append(file)
    return found


def scan_csv_text(spark: SparkSession, path: str | list[str], columns: list[str]) -> DataFrame:
    """``columns`` of headed CSV files as text, each file read by the names in its own header.

    Files may differ in the order of their columns and have more of them; a column that a
    file lacks is null there. Quoted fields may hold commas, doubled quotes and line breaks,
    and an empty quoted field is an empty text, while nothing at all is null. ``_file`` is the file's
    name, and ``_bad_line`` the text of a line whose number of fields differs from the header's, else null.
    """
    parts = []
    for names, files in csv_headers(spark, path).items():
        fields = [T.StructField(f"_{i}", T.StringType()) for i in range(len(names))]
        rows = (
            spark.read.schema(T.StructType([*fields, T.StructField("_bad_line", T.StringType())]))
            .options(header=True, escape='"', multiLine=True, nullValue=NOTHING, emptyValue="", columnNameOfCorruptRecord="_bad_line")
            .csv([unquote(file) for file in files])
        )
        chosen = [F.col(f"_{names.index(c)}") if c in names else F.lit(None).cast("string") for c in columns]
        parts.append(
            rows.select(*[value.alias(c) for value, c in zip(chosen, columns, strict=True)], F.col("_metadata.file_path").alias("_file"), "_bad_line")
        )
    if not parts:
        return spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in [*columns, "_file", "_bad_line"]]))
    return reduce(DataFrame.union, parts)


def typed(column: str, kind: T.DataType) -> Column:
    """A text column in its declared type, null where it doesn't fit. Whole numbers take digits only."""
    text = F.col(f"`{column}`")
    if isinstance(kind, T.IntegralType):
        text = F.when(text.rlike(r"^\s*[+-]?[0-9]+\s*$"), text)
    return text.try_cast(kind)


def scan_csv_typed(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Headed CSV files in the declared schema, each read by its own header (see :func:`scan_csv_text`).

    Values that do not fit their type become null. To keep bad lines apart, use :func:`ingest_csv`.
    """
    rows = scan_csv_text(spark, path, schema.names)
    return rows.select(*[typed(f.name, f.dataType).alias(f.name) for f in schema.fields])


def ingest_csv(spark: SparkSession, path: str | list[str], schema: T.StructType, required: list[str], out: str) -> DataFrame:
    """Read CSV exports by column name, write good rows to ``out/valid`` and bad lines to ``out/quarantine``.

    A line is bad if it has a field too many or too few, if a ``required`` column is missing, or
    if a value doesn't fit its declared type. The quarantine table has ``file``, ``reason`` and
    ``line``, the line's text or, where it could be read, its values as JSON. Returns the valid rows.
    """
    values = {f.name: typed(f.name, f.dataType) for f in schema.fields}
    misfit = [F.when(F.col(f"`{n}`").isNotNull() & v.isNull(), F.lit(f"bad_{n}")) for n, v in values.items()]
    missing = [F.when(F.col(f"`{n}`").isNull(), F.lit(f"missing_{n}")) for n in required]
    reason = F.coalesce(F.when(F.col("_bad_line").isNotNull(), F.lit("field_count")), *missing, *misfit)
    read = scan_csv_text(spark, path, schema.names).withColumn("_reason", reason)
    text = F.coalesce("_bad_line", F.to_json(F.struct(*schema.names)))
    checked = materialize(
        read.select(
            *[v.alias(n) for n, v in values.items()],
            F.when(F.col("_reason").isNotNull(), F.struct(F.col("_file").alias("file"), F.col("_reason").alias("reason"), text.alias("line"))).alias("_bad"),
        ),
        "csv-lines",
    )
    checked.where("_bad is null").drop("_bad").write.mode("overwrite").parquet(f"{out}/valid")
    checked.where("_bad is not null").select("_bad.*").write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.schema(schema).parquet(f"{out}/valid")


def write_report_lines(lines: DataFrame, path: str) -> None:
    """Write ``value`` lines ordered by ``key`` into one headerless text file.

    One task sorts and writes them, which is what a one-file report needs; it spills to disk
    where the lines don't fit into memory.
    """
    lines.coalesce(1).sortWithinPartitions("key").select("value").write.mode("overwrite").text(path)


def write_text_sharded(lines: DataFrame, path: str, shards: int = 10) -> None:
    """Spread ``value`` lines round-robin over at most ``shards`` files, in no order."""
    lines.select("value").repartition(shards).write.mode("overwrite").text(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with one header per file, quoting only where needed, doubled inner quotes."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("timestampFormat", TIME_FORMAT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
        .csv(path)
    )


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read headed CSV written by ``write_csv`` back as text columns."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", "\u0000")
        .schema(schema)
        .csv(path)
    )
