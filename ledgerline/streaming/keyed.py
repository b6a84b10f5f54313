"""A keyed Parquet table updated by merge (upsert), whose merges cost what they bring.

Spark's Parquet sink only appends, and a table cannot be overwritten while it is being read. Each
merge therefore writes a new run, ``<path>/run=<version>``, that holds the merged rows only, and a
reader takes each key from its newest run. So that readers meet few runs, every fourth run is
written together with the three before it, every sixteenth with the fifteen before it, and so on.
A row is thus written again a logarithmic number of times, however many merges follow, and the
files of earlier versions take that much room at most.

A merge counts once its row is in the log, ``<path>/_log.parquet``, which holds the latest
versions. One that stopped before leaves the table as it was. Merging an earlier version again
takes the table back to it, so that a replayed batch gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.tables import read_optional_table, table_path

# So many runs of equal span are joined into one.
FOLD = 4
# Versions that can be read or merged again.
KEPT_VERSIONS = 64
LOG_SCHEMA = "version long, first_version long, merges long, attempt long, runs array<struct<version: long, span: long>>, place int"


class KeyedTable:
    """The keyed table at ``path``.

    With ``copies``, the rows of a merge may hold copies of a key's row. They are stored as they come, without a
    shuffle, and left out where runs are joined or read, which shuffles rows by key anyway.
    """

    def __init__(self, spark: SparkSession, path: str, key: list[str], schema: T.StructType, copies: bool = False):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.schema = schema
        self.copies = copies

    def _commits(self) -> list[Row]:
        """The versions that can be read, oldest first."""
        log = read_optional_table(self.spark, self.path, "_log")
        rows = sorted(log.collect(), key=lambda r: r.attempt) if log is not None else []  # KEPT_VERSIONS rows at most
        return [r for i, r in enumerate(rows) if all(later.version > r.version for later in rows[i + 1:])]

    def _run_path(self, version: int) -> str:
        return f"{self.path}/run={version:012d}"

    def _newest(self, runs: list[DataFrame]) -> DataFrame:
        """Each key's row from the last of ``runs`` that has it."""
        if len(runs) == 1 and not self.copies:
            return runs[0]
        rows = runs[0].withColumn("_run", F.lit(0))
        for i, run in enumerate(runs[1:], 1):
            rows = rows.unionByName(run.withColumn("_run", F.lit(i)))
        # A window shuffles each row as it is; an aggregate of whole rows would carry the key twice.
        newest_first = Window.partitionBy(*self.key).orderBy(F.desc("_run"))
        return rows.withColumn("_place", F.row_number().over(newest_first)).where("_place = 1").select(*self.schema.fieldNames())

    def _stored(self, runs: list[Row]) -> list[DataFrame]:
        return [self.spark.read.schema(self.schema).parquet(self._run_path(r.version)) for r in runs]

    def read(self, version: int | None = None) -> DataFrame:
        """The table at ``version`` (default: the current one); empty before the first merge."""
        commits = self._commits()
        if version is None and not commits:
            return self.spark.createDataFrame([], self.schema)
        chosen = commits[-1:] if version is None else [c for c in commits if c.version == version]
        if not chosen:
            raise ValueError(f"{self.path} has no version {version} among its latest {KEPT_VERSIONS}")
        return self._newest(self._stored(chosen[0].runs))

    def merge(self, updates: DataFrame, version: int | None = None) -> int:
        """Upsert ``updates`` (one row per key, or copies of it) and commit the result as ``version``.

        Without ``version`` the merge applies to the current table and commits the next number. With ``version``
        (a stream's batch id) it applies to the latest version below it, and later versions are gone.
        """
        commits = self._commits()
        base = next((c for c in reversed(commits) if version is None or c.version < version), None)
        if version is None:
            version = base.version + 1 if base else 0
        elif base is None and commits and version > commits[0].first_version:
            raise ValueError(f"{self.path} no longer keeps the version before {version}")
        runs, span = list(base.runs) if base else [], 1
        folded = []
        while len(runs) >= FOLD - 1 and all(r.span == span for r in runs[1 - FOLD:]):
            runs, folded, span = runs[:1 - FOLD], runs[1 - FOLD:] + folded, span * FOLD
        rows = updates.select(*self.schema.fieldNames())
        if folded:
            rows = self._newest([*self._stored(folded), rows])
        rows.write.mode("overwrite").parquet(self._run_path(version))

        merges = base.merges + 1 if base else 0
        commit = (version, base.first_version if base else version, merges, max((c.attempt for c in commits), default=-1) + 1,
                  [(r.version, r.span) for r in runs] + [(version, span)], merges % KEPT_VERSIONS)
        log = self.spark.createDataFrame([commit], LOG_SCHEMA).coalesce(1).write.mode("overwrite").partitionBy("place")
        log.option("partitionOverwriteMode", "dynamic").parquet(table_path(self.path, "_log"))
        return version
