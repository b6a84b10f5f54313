"""Deduplication of re-delivered transactions.

About 0.3% of transaction rows are delivered twice as exact copies with the
same ``trans_id``.  Because copies are identical, de-duplicating the columns
a job needs (``trans_id`` always among them) with ``distinct()`` equals
de-duplicating by ``trans_id``; it plans as a hash aggregate on grouping keys
only and shuffles just those columns.  The shuffle key includes
``trans_id``, so it stays balanced even when one account holds a large share
of all rows; per-account aggregates then run after it with map-side partial
aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import packed_date

# A table beyond the first count is shuffled into parts of about the second, so a task's memory is bounded.
MANY_ROWS = 2_000_000
ROWS_PER_PART = 250_000


def parts_for(df: DataFrame) -> int | None:
    """How many parts keep each task's rows few; None for a table that needs no more than Spark's own choice.

    Spark joins small shuffle parts by their compressed size, and rows of a few bytes unpack to many times that in
    hash tables and sorts. A stated number of parts is kept. The rows of a Parquet table are counted from its footers.
    """
    rows = df.count()
    if rows <= MANY_ROWS:
        return None
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_PART))


def spread(df: DataFrame, parts: int | None, *keys: str) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` into ``parts``, or as many as Spark chooses."""
    return df.repartition(parts, *keys) if parts else df.repartition(*keys)


def distinct_transactions(trans: DataFrame, *columns: str) -> DataFrame:
    """One row per ``trans_id``, keeping ``columns`` (all columns when none are named)."""
    parts = parts_for(trans)
    rows = trans.select("trans_id", *[c for c in columns if c != "trans_id"]) if columns else trans
    # Without a shuffle before it, each task would first hold the distinct rows of its whole part of the table.
    return (spread(rows, parts, "trans_id") if parts else rows).distinct()


def dated_by_day(trans: DataFrame, *columns: str) -> DataFrame:
    """Distinct dated transactions, hash-partitioned by (account_id, booking_date).

    Keeps ``trans_id``, ``account_id``, ``columns`` and the decoded
    ``booking_date``; rows whose date does not decode, or that lack an id or
    an account, are left out.  Stating these filters here keeps every
    branch built on this input identical, so Spark runs its shuffle once
    and reuses it.  Copies
    of a transaction share its account and date, so the de-duplication after
    this shuffle needs no other, and windows and aggregates keyed by account
    and day reuse the same partitioning.  The key spreads one account's rows
    over its days, so a dominant account does not land in a single task.
    """
    keep = ["trans_id", "account_id", *[c for c in columns if c not in ("trans_id", "account_id")]]
    rows = trans.select(*keep, packed_date("date").alias("booking_date")).where(
        F.col("booking_date").isNotNull() & F.col("account_id").isNotNull() & F.col("trans_id").isNotNull()
    )
    return spread(rows, parts_for(trans), "account_id", "booking_date").distinct()
