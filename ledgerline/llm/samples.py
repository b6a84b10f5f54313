"""Bounded samples of labelled rows, for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: a checksum of its id's digits."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def labelled_sample(rows: DataFrame, label: str, most: int) -> tuple[DataFrame, dict]:
    """About ``most`` rows in equal parts from each label, chosen by a hash of ``doc_id``, and the rows of each label.

    Labels with fewer rows are taken whole. The choice depends on ids alone, so reruns agree.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}  # one row a label
    part = most / max(1, len(counts))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    wanted = F.lit(False)
    for value, n in counts.items():
        wanted = wanted | ((F.col(label) == F.lit(value)) & (draw < F.lit(part / n)))
    return rows.where(wanted), counts
