"""Keyed merges (upserts) that can be replayed without changing the result.

Both merges are copy-on-write over a :class:`~trestle.sources.versioned.VersionedTable`:
the new version is computed from the previous one plus the batch and committed
atomically together with the record of what was applied, so replaying a batch that is
already recorded is a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trestle.operators.movies import rating_totals
from trestle.session import materialize
from trestle.sources.versioned import VersionedTable

CATALOG_COLUMNS = ["movieId", "title", "genres", "file_name", "line_no", "versions"]


def upsert_catalog_lines(table: VersionedTable, lines: DataFrame) -> int:
    """Merge typed movie lines into a catalogue keyed by movieId; later lines win.

    "Later" is ascending ``(file_name, line_no)``; the winner is chosen by that order,
    not by arrival, so batches may be applied in any order. Lines already applied (same
    file and line number) are ignored, which makes a replay a no-op. ``versions`` counts
    the applied lines of each id. Returns the committed version, or the current one when
    nothing was new.
    """
    applied = table.history("lines")
    incoming = lines.select("file_name", "line_no", "movieId", "title", "genres").dropDuplicates(
        ["file_name", "line_no"]
    )
    new = incoming if applied is None else incoming.join(
        applied.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti"
    )
    new = new.persist()
    try:
        if new.isEmpty():
            return table.versions()[-1] if table.versions() else 0
        batch = new.groupBy("movieId").agg(
            F.max(F.struct("file_name", "line_no", "title", "genres")).alias("w"),
            F.count(F.lit(1)).alias("versions"),
        )
        current = table.latest("catalog")
        if current is None:
            merged = batch.select(
                "movieId", "w.title", "w.genres", "w.file_name", "w.line_no", "versions"
            )
        else:
            old = current.select(
                "movieId",
                F.struct("file_name", "line_no", "title", "genres").alias("w"),
                "versions",
            )
            j = old.alias("o").join(batch.alias("b"), "movieId", "full_outer")
            win = F.greatest(F.col("o.w"), F.col("b.w"))
            merged = j.select(
                "movieId",
                win.alias("w"),
                (F.coalesce(F.col("o.versions"), F.lit(0)) + F.coalesce(F.col("b.versions"), F.lit(0))).alias(
                    "versions"
                ),
            ).select("movieId", "w.title", "w.genres", "w.file_name", "w.line_no", "versions")
        # Applied lines are stored by file, so the anti-join of a later batch reads only
        # the folders of the files it carries (dynamic partition pruning). A task writes a
        # million lines of a file at most.
        block = F.floor(F.col("line_no") / 1_000_000)
        return table.commit(
            {"catalog": merged.select(*CATALOG_COLUMNS), "lines": new.repartition("file_name", block)},
            partition_by={"lines": ["file_name"]},
        )
    finally:
        new.unpersist()


def rating_batches(ratings: DataFrame) -> DataFrame:
    """Tag each rating with its batch: the UTC calendar year of ``timestamp``, null last."""
    # Day number since the epoch -> DATE; independent of the session time zone.
    year = F.year(F.date_from_unix_date(F.floor(F.col("timestamp") / 86400).cast("int")))
    return ratings.withColumn("batch", F.coalesce(year.cast("string"), F.lit("none")))


def upsert_rating_batch(table: VersionedTable, batch_id: str, ratings: DataFrame) -> int:
    """Bring one batch's share of the per-movie sums and counts up to date.

    Each commit holds the new totals, the batch's share and how many ratings it counts. A batch that counts as
    many as before is skipped; one that has grown replaces its earlier share. ``batches`` counts the batches
    that touched each id.
    """
    share = materialize(rating_totals(ratings).select("movieId", F.col("rating_sum").alias("s"), F.col("rating_count").alias("n")), "rating-share")
    rows = share.agg(F.sum("n")).first()[0] or 0
    log = table.latest("batches")
    done = {r.batch: r for r in log.collect()} if log is not None else {}  # one row for each batch
    before = done.get(batch_id)
    if before and before.rows == rows:
        return table.versions()[-1]
    change = share.withColumn("batches", F.lit(1))
    if before:
        earlier = table.read(before.version, "share").select("movieId", (-F.col("s")).alias("s"), (-F.col("n")).alias("n"), F.lit(-1).alias("batches"))
        change = change.union(earlier)
    current = table.latest("totals")
    if current is not None:
        change = change.union(current.select("movieId", "rating_sum", "rating_count", "batches"))
    merged = change.groupBy("movieId").agg(
        F.sum("s").alias("rating_sum"), F.sum("n").alias("rating_count"), F.sum("batches").cast("int").alias("batches")
    )
    version = (table.versions() or [0])[-1] + 1
    done[batch_id] = (batch_id, rows, version)
    record = ratings.sparkSession.createDataFrame([tuple(r) for r in done.values()], "batch string, rows bigint, version bigint").coalesce(1)
    return table.commit({"totals": merged.where("rating_count > 0"), "share": share, "batches": record}, version)
