"""Session helpers: time zone, shared work folders and checkpoint location."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Event times in the telemetry are UTC wall-clock text; read and print them as UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Hold a session setting while a plan is made, then put the caller's value back."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, state tables and job output of this session.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which every
    executor can reach. Only a local session without that setting gets a private
    temporary folder, which is then also registered as its checkpoint directory.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    sc = spark.sparkContext
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"{CHECKPOINT_CONF} is not set; set it to a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="trestle-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the work root for one run of one job."""
    return f"{work_root(spark)}/trestle/{label}-{uuid.uuid4().hex[:12]}"


_INTERMEDIATE: ContextVar[list[str] | None] = ContextVar("intermediate", default=None)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has made, on whatever file system it lies."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that :func:`materialize` writes inside the block when the block ends.

    For work that is repeated for as long as a stream runs. Results must be written
    elsewhere before the block ends.
    """
    made: list[str] = []
    token = _INTERMEDIATE.set(made)
    try:
        yield
    finally:
        _INTERMEDIATE.reset(token)
        for path in made:
            remove_folder(spark, path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a parquet table in a fresh folder of the work root and read it back.

    Later passes start from the stored rows instead of recomputing them, and a lost
    executor does not send the job back to its sources.
    """
    path = fresh_dir(df.sparkSession, label)
    if (made := _INTERMEDIATE.get()) is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers, as ``--py-files`` would.

    Functions that run in Python workers (state functions, user-code hooks) refer to
    this package, so the workers need it on their path. The package is zipped once per
    application and added with ``addPyFile``, which serves it to every executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="trestle-code-"), "trestle.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, names in os.walk(package):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
