"""A folder-backed table that is replaced version by version, with atomic commits.

Each version lives in ``<root>/v<NNNNNNNN>/<part>``. It only counts once a row for it has
been appended to the commit log ``<root>/_commits`` (a JSON table written by Spark's own
job commit), so a job that dies half-way leaves the previous version in force and a rerun
simply redoes the lost version. Readers never read the folder being written, so a merge
can read version n and write version n + 1.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    """Named parts (sub-tables) committed together as numbered versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _dir(self, version: int) -> str:
        return f"{self.root}/v{version:08d}"

    def versions(self) -> list[int]:
        """Committed version numbers in ascending order (read from the small commit log)."""
        try:
            log = self.spark.read.schema("version long").json(f"{self.root}/_commits")
            return sorted({r.version for r in log.collect()})
        except AnalysisException:
            return []

    def read(self, version: int, part: str) -> DataFrame:
        """``part`` of a given (committed) version."""
        return self.spark.read.parquet(f"{self._dir(version)}/{part}")

    def latest(self, part: str, before: int | None = None) -> DataFrame | None:
        """``part`` of the latest committed version (below ``before`` when given), or None."""
        v = [n for n in self.versions() if before is None or n < before]
        return self.spark.read.parquet(f"{self._dir(v[-1])}/{part}") if v else None

    def history(self, part: str) -> DataFrame | None:
        """Union of ``part`` over all committed versions (for append-only logs)."""
        v = self.versions()
        if not v:
            return None
        # One read per version keeps each version's folder partitions (if any) intact.
        frames = [self.spark.read.parquet(f"{self._dir(n)}/{part}") for n in v]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def commit(
        self,
        parts: dict[str, DataFrame],
        version: int | None = None,
        partition_by: dict[str, list[str]] | None = None,
    ) -> int:
        """Write every part as the next version (or as ``version``), then log the commit.

        Writing an explicit version again replaces it, which is what a replayed
        micro-batch needs. ``partition_by`` names folder-partition columns per part, so
        later joins on them read only the matching folders.
        """
        if version is None:
            v = self.versions()
            version = (v[-1] + 1) if v else 1
        base = self._dir(version)
        for name, df in parts.items():
            writer = df.write.mode("overwrite")
            if partition_by and name in partition_by:
                writer = writer.partitionBy(*partition_by[name])
            writer.parquet(f"{base}/{name}")
        entry = self.spark.createDataFrame([(version,)], "version long")
        entry.coalesce(1).write.mode("append").json(f"{self.root}/_commits")
        return version
