"""Parquet tables and the layered lake the jobs write to.

A table folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
The raw input folder follows that layout, and so does every layer this
library writes (``raw``, ``clean``, ``mart``, ``stream``), so a written layer
can be read back with the same reader.

The lake root is a shared, cluster-visible folder.  It is taken from the
session setting ``spark.ledgerline.lake.dir``; when that is unset, from the
session's warehouse folder (``spark.sql.warehouse.dir``).
"""

from __future__ import annotations

import hashlib
import os
import re
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

LAKE_SETTING = "spark.ledgerline.lake.dir"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a whole stored table; a missing table raises ``AnalysisException``."""
    return spark.read.parquet(table_path(folder, name))


def is_missing_path_error(err: AnalysisException) -> bool:
    cond = err.getCondition() if hasattr(err, "getCondition") else None
    return cond == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err)


def read_optional_table(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Read a table, or return None when it does not exist.

    Only the not-found error is tolerated; any other failure propagates.
    """
    try:
        return read_table(spark, folder, name)
    except AnalysisException as err:
        if is_missing_path_error(err):
            return None
        raise


def write_table(df: DataFrame, folder: str, name: str) -> str:
    """Replace a table's schema and rows (Parquet, overwrite mode)."""
    path = table_path(folder, name)
    df.write.mode("overwrite").parquet(path)
    return path


def stored_row_count(spark: SparkSession, folder: str, name: str) -> int:
    """Rows of a written table, counted from the stored files."""
    return read_table(spark, folder, name).count()


@dataclass(frozen=True)
class Lake:
    """Folders of the written layers under one root."""

    root: str

    def layer(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def raw(self) -> str:
        return self.layer("raw")

    @property
    def clean(self) -> str:
        return self.layer("clean")

    @property
    def mart(self) -> str:
        return self.layer("mart")

    @property
    def quarantine(self) -> str:
        return self.layer("quarantine")

    @property
    def export(self) -> str:
        return self.layer("export")

    @property
    def stream(self) -> str:
        return self.layer("stream")

    @property
    def checkpoints(self) -> str:
        return self.layer("_checkpoints")


def lake_root(spark: SparkSession) -> str:
    root = spark.conf.get(LAKE_SETTING, None)
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/ledgerline"
    return root


def lake_for(spark: SparkSession, source_folder: str) -> Lake:
    """The lake holding the layers built from one source folder.

    Layers built from different sources live side by side, named after the
    source folder and a hash of its whole path, so that one source's run never
    replaces another's tables.
    """
    path = source_folder.rstrip("/")
    base = f"{os.path.basename(path) or 'source'}-{hashlib.sha256(path.encode()).hexdigest()[:8]}"
    return Lake(f"{lake_root(spark).rstrip('/')}/{re.sub(r'[^A-Za-z0-9_.-]', '_', base)}")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Falls back to a folder in the lake when the setting is absent, and
    registers it with the SparkContext so ``DataFrame.checkpoint`` can use it.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = f"{lake_root(spark).rstrip('/')}/_checkpoints"
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder
